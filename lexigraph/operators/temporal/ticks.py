"""Conversion of times and durations to integer ticks, and column validation for temporal joins."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, TimestampType

Duration = timedelta | int


def to_ticks(df: DataFrame, time_col: str) -> Column:
    """Convert a timestamp or date column to epoch microseconds, or cast an integer one to long."""
    data_type = df.schema[time_col].dataType
    if isinstance(data_type, TimestampType):
        return F.unix_micros(time_col)
    if isinstance(data_type, DateType):
        return F.unix_date(time_col) * duration_to_ticks(timedelta(days=1))
    if isinstance(data_type, IntegralType):
        return F.col(time_col).cast("long")
    raise TypeError(f"{time_col} holds neither timestamps, dates nor whole numbers")


def duration_to_ticks(duration: Duration) -> int:
    """Convert a non-negative duration to the unit used by ``to_ticks``."""
    n_ticks = (
        duration // timedelta(microseconds=1)
        if isinstance(duration, timedelta)
        else duration
    )
    if n_ticks < 0:
        raise ValueError("a duration must not be negative")
    return n_ticks


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp. Unlike a calendar interval, this ignores DST changes."""
    return F.timestamp_micros(F.unix_micros(timestamp) + duration_to_ticks(duration))


def get_added_columns(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[str]:
    """Return the non-key columns of ``right``, raising if any name also exists in ``left``."""
    added_cols = [name for name in right.columns if name not in keys]
    if conflicts := sorted(set(added_cols) & set(left.columns)):
        raise ValueError(f"both sides have the columns {conflicts}")
    return added_cols
