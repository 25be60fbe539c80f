"""As-of join: match each row to the version of its key that was current at the row's time.

Rows and versions are unioned into one sorted timeline, and each version is forward-filled into the
rows that follow it. The timeline is split into even partitions, so a hot key spans multiple tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.operators.temporal.ticks import (
    Duration,
    duration_to_ticks,
    get_added_columns,
    to_ticks,
)
from lexigraph.plans.scans import add_preceding_max


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    version_time_col: str,
    *,
    ties: Sequence[str] = (),
    forward: bool = False,
    strict: bool = False,
    tolerance: Duration | None = None,
) -> DataFrame:
    """Left join each row to the latest version of its key at or before the row's time.

    Every input row is returned exactly once. ``forward`` selects the earliest version at or after
    the row's time instead. ``strict`` excludes exact time matches, and ``tolerance`` limits the
    time difference. Among versions with the same time, the greatest ``ties`` values win, followed
    by the greatest values across all columns. Null keys and times never match. The columns of
    ``versions`` must be orderable.
    """
    added_cols = get_added_columns(df, versions, keys)
    direction = F.bitwise_not if forward else F.positive
    row_time = direction(to_ticks(df, time_col))
    version_time = direction(to_ticks(versions, version_time_col))
    version = F.struct(
        version_time.alias("time"),
        F.struct(F.lit(0), *ties),
        F.struct(*added_cols).alias("columns"),
    )
    row_entries = df.select(*keys, row_time.alias("_time"), F.struct("*").alias("_row"))
    version_entries = versions.dropna(subset=[*keys, version_time_col]).select(
        *keys, version_time.alias("_time"), version.alias("_version")
    )
    timeline = row_entries.unionByName(version_entries, allowMissingColumns=True)
    # Use the source partition ID to spread entries with the same key and time across partitions.
    timeline = timeline.withColumn("_origin", F.spark_partition_id())
    order_by = ["_time", F.col("_row").isNull() == strict, "_origin"]
    matched = F.col("_found")
    if tolerance is not None:
        matched = F.when(
            F.col("_time") - matched["time"] <= duration_to_ticks(tolerance), matched
        )
    return (
        add_preceding_max(timeline, order_by, F.col("_version"), "_found", keys)
        .filter(F.col("_row").isNotNull())
        .select(
            "_row.*", *(matched["columns"][name].alias(name) for name in added_cols)
        )
    )
