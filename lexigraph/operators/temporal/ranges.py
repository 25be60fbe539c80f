"""Point-in-interval range joins, and per-interval counts that avoid materializing the matches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.arrays import stack_rows
from lexigraph.operators.temporal.ticks import get_added_columns, to_ticks
from lexigraph.plans.lineage import checkpoint
from lexigraph.plans.ordering import add_running_total
from lexigraph.plans.skew import choose_join_strategy

# Sentinel for an unbounded endpoint. All times must be smaller in magnitude, which holds for any
# timestamp with a four-digit year.
_UNBOUNDED_TICK = 2**61

# Bucket width grows by a factor of 2**_LEVEL_BITS from one level to the next.
_LEVEL_BITS = 2


def range_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start_col: str,
    end_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join each point to the intervals with the same key where ``start_col <= time_col < end_col``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. A null start or end is
    unbounded. Null keys, null times and empty intervals never match. Intervals may overlap.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unknown kind of join: {how}")
    added_cols = get_added_columns(points, intervals, keys)
    if how != "inner":
        points = checkpoint(
            points.withColumn("_point", F.monotonically_increasing_id())
        )
    candidates = find_candidate_pairs(
        points, intervals, keys, time_col, start_col, end_col
    )
    matches = candidates.filter(
        to_ticks(points, time_col).between(F.col("_first"), F.col("_last"))
    )
    if how == "inner":
        return matches.select(*points.columns, *added_cols)
    return points.join(matches.select("_point", *added_cols), "_point", how).drop(
        "_point"
    )


def find_candidate_pairs(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Return candidate pairs for ``range_join``, with the interval's ``_first`` and ``_last`` tick.

    Each interval is assigned to the level whose buckets are just wider than it, so it spans at most
    two buckets. Each point probes one bucket on every level used by its key. If intervals do not
    overlap, a bucket holds only a few of them, regardless of their duration.
    """
    first_tick = F.col("_first")
    last_tick = F.col("_last")
    level = F.col("_level")
    n_bits = F.length(F.bin(last_tick - first_tick))

    def to_bucket(tick: Column) -> Column:
        return F.call_function("shiftright", tick, level)

    bucketed_intervals = checkpoint(
        intervals.dropna(subset=keys)
        .withColumn(
            "_first",
            F.coalesce(to_ticks(intervals, start_col), F.lit(-_UNBOUNDED_TICK)),
        )
        .withColumn(
            "_last",
            F.coalesce(to_ticks(intervals, end_col), F.lit(_UNBOUNDED_TICK)) - 1,
        )
        .filter(first_tick <= last_tick)
        .withColumn("_level", n_bits + F.pmod(-n_bits, _LEVEL_BITS))
        .withColumn(
            "_bucket",
            F.explode(F.sequence(to_bucket(first_tick), to_bucket(last_tick))),
        )
    )
    levels = bucketed_intervals.groupBy(*keys).agg(F.collect_set(level).alias("_level"))
    join = choose_join_strategy(bucketed_intervals)
    probes = join(points.dropna(subset=time_col), levels, keys).withColumn(
        "_level", F.explode(level)
    )
    probes = probes.withColumn("_bucket", to_bucket(to_ticks(points, time_col)))
    return join(probes, bucketed_intervals, [*keys, "_level", "_bucket"])


def count_between(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the count of same-key points with ``start_col <= time_col <= end_col``.

    The count is the difference of two running totals, so the cost does not depend on the number of
    matches. A null start or end is unbounded. Null keys and times never match.
    """
    intervals = checkpoint(
        intervals.withColumn("_interval", F.monotonically_increasing_id())
    )
    bounds = stack_rows(
        (
            F.coalesce(to_ticks(intervals, start_col), F.lit(-_UNBOUNDED_TICK)),
            F.lit(-1),
        ),
        (F.coalesce(to_ticks(intervals, end_col), F.lit(_UNBOUNDED_TICK)), F.lit(1)),
    )
    point_counts = (
        points.dropna(subset=[*keys, time_col])
        .groupBy(*keys, to_ticks(points, time_col).alias("_time"))
        .agg(F.count("*").alias("_n"), F.lit(0).alias("_sign"))
    )
    timeline = intervals.select(
        *keys, "_interval", bounds.alias("_time", "_sign")
    ).unionByName(point_counts, allowMissingColumns=True)
    n_points = F.coalesce("_n", F.lit(0))
    order_by = ["_time", "_sign", "_interval"]
    interval_counts = (
        add_running_total(timeline, order_by, n_points, "_total", keys)
        .dropna(subset="_interval")
        .groupBy("_interval")
        .agg(
            F.greatest(F.sum(F.col("_sign") * F.col("_total")), F.lit(0)).alias(
                output_col
            )
        )
    )
    return intervals.join(interval_counts, "_interval").drop("_interval")
