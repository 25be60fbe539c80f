"""Basic adjacency operations: node count, edge list and link lists deduplicated by page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.arrays import coalesce_empty_array


def drop_null_pages_and_links(adjacency: DataFrame) -> DataFrame:
    """Drop null pages and null links, and replace null link lists with empty arrays."""
    links = F.col("links")
    if adjacency.schema["links"].dataType.containsNull:
        links = F.array_compact(links)
    return adjacency.dropna(subset="page").withColumn(
        "links", coalesce_empty_array(links)
    )


def node_count(adjacency: DataFrame) -> int:
    """Return N in the PageRank formula: the number of rows with a non-null page.

    Duplicate pages are counted; pages that appear only as link targets are not.
    """
    return adjacency.dropna(subset="page").count()


def edges(adjacency: DataFrame) -> DataFrame:
    """Return one ``(src, dst, out_degree)`` row per link, including duplicates and self-loops."""
    return (
        drop_null_pages_and_links(adjacency)
        .withColumn("out_degree", F.size("links").cast("long"))
        .select(
            F.col("page").alias("src"), F.explode("links").alias("dst"), "out_degree"
        )
    )


def one_list_per_page(adjacency: DataFrame) -> DataFrame:
    """Deduplicate ``(page, links)`` by page, keeping the lexicographically greatest link list.

    Lists are not merged. Taking the maximum makes the result independent of row order.
    """
    return (
        drop_null_pages_and_links(adjacency)
        .groupBy("page")
        .agg(F.max("links").alias("links"))
    )


def explode_page_names(adjacency: DataFrame) -> DataFrame:
    """Return ``(page, declared, length)`` for each name in each row, with the row's link count."""
    names = F.posexplode(F.concat(F.array("page"), "links")).alias("place", "page")
    return (
        drop_null_pages_and_links(adjacency)
        .withColumn("length", F.size("links").cast("long"))
        .select(names, "length")
        .select("page", (F.col("place") == 0).alias("declared"), "length")
    )
