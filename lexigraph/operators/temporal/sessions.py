"""Sessionization: split each key's events into sessions wherever the inactivity gap is exceeded.

Spark's built-in session window sorts all events of a key in one task. This implementation
pre-aggregates events into buckets as wide as the gap and merges them across partitions, so a hot
key spans multiple tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.operators.temporal.ticks import Duration, duration_to_ticks, to_ticks
from lexigraph.plans.scans import add_preceding_max


def sessions(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: Duration,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Group events into sessions and return ``(*keys, started_at, ended_at, n_events)`` for each.

    Events exactly ``gap`` apart belong to the same session. Events with a null key or time are
    dropped. ``earlier`` holds sessions computed from other events, which the new events may extend
    or merge.
    """
    bucket = F.call_function(
        "div", to_ticks(events, time_col) + 2**61, F.lit(duration_to_ticks(gap) + 1)
    )
    intervals = (
        events.dropna(subset=[*keys, time_col])
        .groupBy(*keys, bucket.alias("_bucket"))
        .agg(F.min(time_col), F.max(time_col), F.count("*"))
        .drop("_bucket")
        .toDF(*keys, "started_at", "ended_at", "n_events")
    )
    return _merged(
        intervals if earlier is None else intervals.unionByName(earlier), keys, gap
    )


def _merged(intervals: DataFrame, keys: Sequence[str], gap: Duration) -> DataFrame:
    """Merge intervals into sessions.

    An interval starts a new session if all preceding intervals ended more than ``gap`` before it.
    """
    order_by = ["started_at", "ended_at"]
    start, end = (to_ticks(intervals, bound) for bound in order_by)
    within_gap = start - F.col("_reached") <= duration_to_ticks(gap)
    session_start = F.when(within_gap, None).otherwise(start)
    intervals = add_preceding_max(intervals, order_by, end, "_reached", keys)
    return (
        add_preceding_max(
            intervals, [*order_by, "_reached"], session_start, "_opened", keys
        )
        .groupBy(*keys, F.coalesce(session_start, "_opened").alias("_session"))
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_events").alias("n_events"),
        )
        .drop("_session")
    )
