"""Operators on ``(pair_id, src, dst)`` edge lists, whose rows may be delivered more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_sightings(sightings: DataFrame) -> DataFrame:
    """Return one ``(src, dst)`` row per ``pair_id``, keeping identical links with different ids."""
    return sightings.select("pair_id", "src", "dst").distinct().drop("pair_id")


def build_adjacency_from_sightings(sightings: DataFrame) -> DataFrame:
    """Return ``(page, links)`` for every source and destination, with the links in byte order.

    Identical links are run-length encoded, and the links of a high-degree page are
    range-partitioned and sorted by several tasks. The sorted chunks are concatenated only at the
    end, because an adjacency has one row per page. If a page's links do not fit in one row, rank
    the sightings directly with ``compute_sighting_ranks``.
    """
    runs = F.sort_array(
        F.collect_list(F.struct("dst", F.col("count").cast("int").alias("times")))
    )
    chunk = F.flatten(F.transform(runs, lambda run: F.array_repeat(run.dst, run.times)))
    chunks = (
        deduplicate_sightings(sightings)
        .groupBy("src", "dst")
        .count()
        .repartitionByRange("src", "dst")
        .withColumn("range", F.spark_partition_id())
        .groupBy(F.col("src").alias("page"), "range")
        .agg(chunk.alias("piece"))
        .drop("range")
    )
    targets = sightings.select("dst").distinct().withColumn("piece", F.lit(None))
    sorted_links = F.flatten(F.sort_array(F.collect_list("piece")))
    return chunks.union(targets).groupBy("page").agg(sorted_links.alias("links"))
