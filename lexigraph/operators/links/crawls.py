"""Link graph change tracking: crawl diffs, latest fetches, link history and broken links.

A fetch is a row of ``(change_id, fetched_at, gone, page, links)``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.arrays import stack_rows
from lexigraph.operators.links.adjacency import edges, one_list_per_page
from lexigraph.operators.words.common import side_counts
from lexigraph.operators.words.tokens import tag_union
from lexigraph.plans.lineage import checkpoint
from lexigraph.plans.ordering import numbered
from lexigraph.plans.skew import size_aware_join


def count_link_changes(old_crawl: DataFrame, new_crawl: DataFrame) -> DataFrame:
    """Return ``(page, n_common, n_added, n_removed)`` for every page declared in either crawl.

    Each crawl is deduplicated by page, and the link lists are compared as multisets: a link that
    appeared twice and now appears once counts once as common and once as removed.
    """
    links = tag_union(
        one_list_per_page(old_crawl), one_list_per_page(new_crawl)
    ).select("side", "page", F.explode_outer("links").alias("link"))
    n_common = F.least("n_left", "n_right")
    metrics = {
        "n_common": n_common,
        "n_added": F.col("n_right") - n_common,
        "n_removed": F.col("n_left") - n_common,
    }
    is_link = F.col("link").isNotNull()
    return (
        side_counts(links, ["page", "link"])
        .groupBy("page")
        .agg(
            *(
                F.sum(F.when(is_link, n).otherwise(0)).alias(name)
                for name, n in metrics.items()
            )
        )
    )


def get_fetch_order() -> Column:
    """Return the sort key for a page's fetches: ``fetched_at`` (nulls first), then ``change_id``."""
    return F.struct("fetched_at", "change_id")


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return each page's latest fetch as ``(page, fetched_at, change_id, gone, links, n_fetches)``.

    A null ``gone`` is treated as false, and a deleted page has no links. ``n_fetches`` counts the
    page's input rows. Streaming DataFrames are also supported.
    """
    is_deleted = F.coalesce("gone", F.lit(False))
    links = F.when(is_deleted, F.array()).otherwise(F.col("links"))
    fetch = F.struct(
        get_fetch_order().alias("order"), is_deleted.alias("gone"), links.alias("links")
    )
    return (
        fetches.groupBy("page")
        .agg(F.max(fetch).alias("newest"), F.count("*").alias("n_fetches"))
        .select("page", "newest.order.*", "newest.gone", "newest.links", "n_fetches")
    )


def build_link_periods(fetches: DataFrame) -> DataFrame:
    """Return ``(src, dst, valid_from, valid_to, n_versions)`` for each validity period of a link.

    A page has one version per fetch timestamp: the fetch with the highest ``change_id``.
    ``valid_to`` is the timestamp of the first version without the link, or null if the link is
    still current. Fetches with a null timestamp are dropped. To handle skew, the versions of a
    frequently fetched page are numbered across multiple tasks.
    """
    links = F.when(F.col("gone"), F.array()).otherwise(F.array_distinct("links"))
    deduplicated = (
        fetches.dropna(subset="fetched_at")
        .groupBy(F.col("page").alias("src"), "fetched_at")
        .agg(F.max_by(links, "change_id").alias("links"))
    )
    versions = checkpoint(
        numbered(deduplicated, ["fetched_at"], "version", within=["src"])
    )
    # Emit +1 at each version that has the link and -1 at the next. These cancel within a period.
    deltas = stack_rows(("version", F.lit(1)), (F.col("version") + 1, F.lit(-1)))
    boundaries = (
        versions.select("src", "version", F.explode("links").alias("dst"))
        .select("src", "dst", deltas.alias("version", "turn"))
        .groupBy("src", "dst", "version")
        .agg(F.sum("turn").alias("turn"))
        .filter(F.col("turn") != 0)
        .join(versions.drop("links"), ["src", "version"], "left")
    )
    is_start = F.col("turn") > 0
    fetched_at = F.col("fetched_at")
    return (
        numbered(boundaries, ["version"], "place", within=["src", "dst"])
        .groupBy("src", "dst", F.ceil(F.col("place") / 2).alias("period"))
        .agg(
            F.max(F.when(is_start, fetched_at)).alias("valid_from"),
            F.max(F.when(~is_start, fetched_at)).alias("valid_to"),
            (F.max("version") - F.min("version")).alias("n_versions"),
        )
        .drop("period")
    )


def find_broken_targets(
    adjacency: DataFrame, fetches: DataFrame, ranks: DataFrame
) -> DataFrame:
    """Return ``(page, n_sources, n_links, lost_rank)`` for deleted pages that still have in-links.

    Links are taken from the graph after applying the fetches. ``lost_rank`` is the portion of the
    source pages' ``(page, rank)`` sent along the broken links, which helps prioritise redirects.
    """
    latest_fetches = checkpoint(get_latest_fetches(fetches))
    unchanged = one_list_per_page(adjacency).join(latest_fetches, "page", "left_anti")
    links = (
        edges(unchanged.union(latest_fetches.select("page", "links")))
        .groupBy("src", "dst")
        .agg(
            F.count("*").alias("n_links"), F.sum(1 / F.col("out_degree")).alias("share")
        )
    )
    deleted_pages = latest_fetches.filter("gone").select(F.col("page").alias("dst"))
    broken_links = checkpoint(
        size_aware_join(links, deleted_pages, ["dst"], "left_semi")
    )
    return (
        size_aware_join(
            broken_links,
            ranks.select(F.col("page").alias("src"), "rank"),
            ["src"],
            "left",
        )
        .fillna({"rank": 0.0})
        .groupBy(F.col("dst").alias("page"))
        .agg(
            F.count("*").alias("n_sources"),
            F.sum("n_links").alias("n_links"),
            F.sum(F.col("rank") * F.col("share")).alias("lost_rank"),
        )
    )
