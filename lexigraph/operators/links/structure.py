"""Non-iterative link graph profiling: data quality metrics, degrees and in-links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.arrays import drop_first
from lexigraph.operators.links.adjacency import explode_page_names, one_list_per_page
from lexigraph.plans.lineage import checkpoint
from lexigraph.plans.ordering import numbered
from lexigraph.sources.link_files import parse_adjacency

SOURCES_PER_BLOCK = 1_000


def audit_adjacency(lines: DataFrame) -> DataFrame:
    """Return one row of data quality metrics for the raw ``line`` values of an adjacency file.

    * ``n_skipped``, ``n_lines``: null or blank lines, and the remaining lines
    * ``n_declared``: pages that start a line; of those, ``n_repeated`` start several lines,
      ``n_conflicting`` have differing link lists and ``n_dangling`` have no links on any line
    * ``n_target_only``: pages that appear only as link targets
    * ``n_links``: links on all lines; of those, ``n_self_links`` point to their own page and
      ``n_repeated_links`` duplicate an earlier link on the same line
    """
    adjacency = parse_adjacency(lines)
    link_count = F.size("links")
    page_stats = adjacency.groupBy("page").agg(
        F.count("*").alias("n_lines"),
        (F.min("links") != F.max("links")).alias("conflicting"),
        F.sum(link_count).alias("n_links"),
        F.sum(link_count - F.size(F.array_remove("links", F.col("page")))).alias(
            "n_self_links"
        ),
        F.sum(link_count - F.size(F.array_distinct("links"))).alias("n_repeated_links"),
    )
    targets = adjacency.select(F.explode("links").alias("page")).distinct()
    counts = page_stats.join(targets, "page", "full").agg(
        F.sum("n_lines").alias("n_lines"),
        F.count("n_lines").alias("n_declared"),
        F.count_if(F.col("n_lines") > 1).alias("n_repeated"),
        F.count_if("conflicting").alias("n_conflicting"),
        F.count_if(F.col("n_links") == 0).alias("n_dangling"),
        F.count_if(F.col("n_lines").isNull()).alias("n_target_only"),
        *(
            F.sum(name).alias(name)
            for name in ("n_links", "n_self_links", "n_repeated_links")
        ),
    )
    n_rows = lines.select(F.count("*")).scalar()
    return counts.fillna(0).select((n_rows - F.col("n_lines")).alias("n_skipped"), "*")


def get_distinct_links(adjacency: DataFrame) -> DataFrame:
    """Return the distinct ``(src, dst)`` links of the deduplicated lists, including self-links."""
    return one_list_per_page(adjacency).select(
        F.col("page").alias("src"), F.explode(F.array_distinct("links")).alias("dst")
    )


def compute_degrees(adjacency: DataFrame) -> DataFrame:
    """Return ``(page, declared, out_degree, in_degree, in_pages)``, using one link list per page.

    The degrees include duplicate links and self-links. ``in_pages`` counts distinct source pages.
    """
    adjacency = checkpoint(adjacency.select("page", "links"))
    link_lists = one_list_per_page(adjacency)
    out_degrees = link_lists.select("page", F.size("links").alias("sent"))
    # Flag the last of each run of duplicates in the sorted list, so each source is counted once.
    in_links = (
        link_lists.select(F.sort_array("links").alias("links"))
        .select(
            F.inline(F.arrays_zip("links", drop_first("links", 1))).alias(
                "page", "next"
            )
        )
        .select("page", (~F.col("page").eqNullSafe(F.col("next"))).alias("is_last"))
    )
    return (
        explode_page_names(adjacency)
        .unionByName(out_degrees, allowMissingColumns=True)
        .unionByName(in_links, allowMissingColumns=True)
        .groupBy("page")
        .agg(
            F.bool_or("declared").alias("declared"),
            F.coalesce(F.sum("sent"), F.lit(0)).alias("out_degree"),
            F.count("is_last").alias("in_degree"),
            F.count_if("is_last").alias("in_pages"),
        )
    )


def build_inlink_blocks(
    adjacency: DataFrame, block_size: int = SOURCES_PER_BLOCK
) -> DataFrame:
    """Return ``(page, block, sources)``: each page's in-link sources in byte order, in blocks.

    Row numbering for a page with a high in-degree is distributed across tasks, and no row holds
    more than ``block_size`` sources.
    """
    links = get_distinct_links(adjacency).withColumnRenamed("dst", "page")
    block = F.floor((F.col("place") - 1) / block_size) + 1
    return (
        numbered(links, ["src"], "place", within=["page"])
        .groupBy("page", block.alias("block"))
        .agg(F.sort_array(F.collect_list("src")).alias("sources"))
    )
