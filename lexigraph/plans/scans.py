"""Distributed prefix scans that avoid sorting a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.plans.lineage import checkpoint
from lexigraph.plans.ordering import Order
from lexigraph.plans.skew import fits_broadcast

_SLICE_COL = "_slice"
_CARRY_COL = "_carried"


def range_slices(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition ``df`` by ``order`` and checkpoint it with each row's partition id."""
    return checkpoint(
        df.repartitionByRange(*order).withColumn(_SLICE_COL, F.spark_partition_id())
    )


def add_preceding_max(
    df: DataFrame, order: Order, value: Column, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add column ``name`` with the maximum ``value`` of the group's preceding rows, or null.

    A large group spans several range partitions. Each partition scans its own rows and receives a
    single carry-over value for its first group from all preceding partitions.
    """
    partitioned = range_slices(df, [*within, *order])
    group_key = F.struct(F.lit(0), *within)
    last_group_max = F.max(
        F.struct(group_key.alias("group"), value.alias("value"))
    ).alias(_CARRY_COL)
    # This global window holds only one row per range partition.
    carry_window = Window.partitionBy(F.col(_SLICE_COL) >= 0).orderBy(_SLICE_COL)
    carry_df = checkpoint(
        partitioned.groupBy(_SLICE_COL)
        .agg(last_group_max)
        .select(
            F.lead(_SLICE_COL).over(carry_window), F.max(_CARRY_COL).over(carry_window)
        )
        .toDF(_SLICE_COL, _CARRY_COL)
    )
    local_window = (
        Window.partitionBy(_SLICE_COL, *within)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_value = F.when(
        F.col(_CARRY_COL)["group"] == group_key, F.col(_CARRY_COL)["value"]
    )
    preceding_max = F.greatest(F.max(value).over(local_window), carry_value)
    carry_df = F.broadcast(carry_df) if fits_broadcast(carry_df) else carry_df
    return partitioned.join(carry_df, _SLICE_COL, "left").select(
        *df.columns, preceding_max.alias(name)
    )
