"""Helpers for partitioning tables into shards and blocks that fit in memory, and joining them."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.plans.lineage import fresh_table
from lexigraph.plans.skew import fits_broadcast, size_aware_join


def shard_count(spark: SparkSession, total_size: int, per_shard: int) -> int:
    """Return a shard count that averages at most ``per_shard`` each and keeps all cores busy."""
    return max(
        math.ceil(total_size / per_shard), 2 * spark.sparkContext.defaultParallelism
    )


def with_blocks(
    df: DataFrame, group_col: str, hash_col: str, block_rows: Column | int
) -> DataFrame:
    """Add ``block``, hash-partitioning each group into blocks of up to about ``block_rows``."""
    n_blocks = F.ceil(F.count("*") / block_rows).alias("n_blocks")
    block_counts = fresh_table(df.groupBy(group_col).agg(n_blocks))
    block = F.pmod(F.xxhash64(hash_col), "n_blocks").alias("block")
    return size_aware_join(df, block_counts, [group_col]).select(*df.columns, block)


def join_blocks_with_queries(
    blocks: DataFrame, queries: DataFrame, group_col: str
) -> DataFrame:
    """Join each stored block ``(group_col, block, ...)`` to its ``(group_col, guest, ...)`` queries.

    The queries are broadcast if their measured size allows it. Otherwise each block-query pair gets
    its own shuffle key, so a group with many blocks is spread across as many tasks.
    """
    if fits_broadcast(queries):
        return blocks.join(F.broadcast(queries), group_col)
    key_pairs = blocks.select(group_col, "block").join(
        queries.select(group_col, "guest"), group_col
    )
    return blocks.join(key_pairs, [group_col, "block"]).join(
        queries.join(key_pairs, [group_col, "guest"]).hint("merge"),
        [group_col, "block", "guest"],
    )
