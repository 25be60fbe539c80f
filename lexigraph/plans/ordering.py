"""Row numbering and running totals that avoid sorting a whole table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.plans.lineage import checkpoint

Order = Sequence[Column | str]

NUMBERS_PER_ROW = 10_000

_SLICE_COL = "_slice"
_CARRY_COL = "_carried"


def get_top_rows(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with ``position`` prepended. Each task emits only its own top k."""
    position = F.row_number().over(Window.orderBy(*order)).cast("long")
    return df.orderBy(*order).limit(k).select(position.alias("position"), "*")


def get_top_per_group(df: DataFrame, group: str, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows of each group, with their ``position`` in the group.

    Spark also applies the limit before the shuffle (for k up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a skewed group shuffles k rows per task.
    """
    position = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return (
        df.withColumn("position", position)
        .filter(F.col("position") <= k)
        .withColumn("position", F.col("position").cast("long"))
    )


def add_running_total(
    df: DataFrame, order: Order, amount: Column, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add column ``name`` with the inclusive running total of ``amount`` per non-null group.

    The rows are range-partitioned, so a large group spans several partitions. Each partition
    computes a local running total and adds the group's total from the preceding partitions.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*within, *order).withColumn(
            _SLICE_COL, F.spark_partition_id()
        )
    )
    offset_window = (
        Window.partitionBy(*within)
        .orderBy(_SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can have an offset, so there is at most one row per partition.
    offsets = (
        partitioned.groupBy(_SLICE_COL, *within)
        .agg(F.sum(amount).alias(_CARRY_COL))
        .withColumn(_CARRY_COL, F.sum(_CARRY_COL).over(offset_window))
        .filter(F.col(_CARRY_COL).isNotNull())
    )
    local_window = (
        Window.partitionBy(_SLICE_COL, *within)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = F.coalesce(_CARRY_COL, F.lit(0)) + F.sum(amount).over(local_window)
    return partitioned.join(F.broadcast(offsets), [_SLICE_COL, *within], "left").select(
        *df.columns, running_total.alias(name)
    )


def numbered(
    df: DataFrame, order: Order, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add column ``name`` with the 1-based row number within each non-null group."""
    return add_running_total(df, order, F.lit(1), name, within)


def expand_range(df: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last``, inclusive.

    Requires ``first <= last``. Long ranges are split into chunks and repartitioned across tasks
    before they are exploded.
    """
    chunk_starts = F.sequence(first, last, F.lit(NUMBERS_PER_ROW))
    chunks = df.withColumn(name, F.explode(chunk_starts)).repartition(*df.columns, name)
    chunk_end = F.least(F.col(name) + (NUMBERS_PER_ROW - 1), last)
    return chunks.withColumn(name, F.explode(F.sequence(name, chunk_end)))
