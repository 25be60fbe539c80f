"""Link prediction: suggest the links that each page is likely to add.

The model has two stages. An author first decides whether to link within the site, based on the
site's historical share of internal links. They then choose a target from the matching candidate
pool (the site's pages or all pages), in proportion to its past link count within that pool.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.arrays import stack_rows
from lexigraph.functions.names import extract_site
from lexigraph.operators.links.adjacency import edges, explode_page_names
from lexigraph.plans.lineage import checkpoint
from lexigraph.plans.ordering import expand_range, numbered, get_top_per_group
from lexigraph.plans.skew import size_aware_join

# Pseudo-count that smooths each site's internal link rate towards the global rate.
PRIOR_LINKS = 10

# Key of the global candidate pool. It cannot collide with a site name.
_GLOBAL_SCOPE = "/"


def suggest_links(crawl: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` new links per declared page as ``(page, position, target, chance)``.

    Every page name in the crawl is a candidate, except the page itself and the targets it already
    links to on any input line. The result is exact without scoring all pairs: a pool has the same
    ranking for every page, so each page scans only enough of it to skip its existing links and
    find ``k`` new ones.
    """
    links = checkpoint(
        _get_distinct_links(crawl).filter(F.col("page") != F.col("target"))
    )
    page_stats = checkpoint(_count_links(crawl, links))
    pool_lookups = expand_range(
        _assign_candidate_pools(page_stats), F.lit(1), F.col("n_known") + 1 + k, "place"
    )
    # Existing links are unioned in with a null chance, which excludes them from the candidates.
    candidates = (
        size_aware_join(
            pool_lookups.drop("n_known"),
            checkpoint(_build_candidate_pools(page_stats)),
            ["menu", "place"],
        )
        .filter(F.col("page") != F.col("target"))
        .select("page", "target", (F.col("scale") * F.col("picks")).alias("chance"))
        .unionByName(links, allowMissingColumns=True)
        .groupBy("page", "target")
        .agg(
            F.when(F.every(F.col("chance").isNotNull()), F.max("chance")).alias(
                "chance"
            )
        )
        .dropna()
    )
    top_k = get_top_per_group(candidates, "page", [F.desc("chance"), "target"], k)
    return top_k.select("page", "position", "target", "chance")


def mark_hits(suggestions: DataFrame, later_crawl: DataFrame) -> DataFrame:
    """Add a ``hit`` column: whether ``page`` links to ``target`` anywhere in the later crawl."""
    actual_links = _get_distinct_links(later_crawl).withColumn("hit", F.lit(True))
    marked = suggestions.join(actual_links, ["page", "target"], "left").fillna(
        {"hit": False}
    )
    return marked.select(*suggestions.columns, "hit")


def _get_distinct_links(crawl: DataFrame) -> DataFrame:
    return edges(crawl).select("src", "dst").distinct().toDF("page", "target")


def _count_links(crawl: DataFrame, links: DataFrame) -> DataFrame:
    """Return each page's ``site`` and its out-degree and in-degree, both total and same-site."""
    is_local = extract_site("page") == extract_site("target")
    out_links = links.select("page", is_local.alias("sent"))
    in_links = links.select(F.col("target").alias("page"), is_local.alias("received"))
    return (
        explode_page_names(crawl)
        .unionByName(out_links, allowMissingColumns=True)
        .unionByName(in_links, allowMissingColumns=True)
        .groupBy("page")
        .agg(
            extract_site("page").alias("site"),
            F.bool_or("declared").alias("declared"),
            F.count("sent").alias("n_sent"),
            F.count_if("sent").alias("n_sent_local"),
            F.count("received").alias("n_received"),
            F.count_if("received").alias("n_received_local"),
        )
    )


def _build_candidate_pools(page_stats: DataFrame) -> DataFrame:
    """Return ranked pools as ``(menu, picks, target, place)``, with add-one smoothed counts."""
    local_in_degree = F.col("n_received_local")
    entries = stack_rows(
        ("site", local_in_degree + 1),
        (F.lit(_GLOBAL_SCOPE), F.col("n_received") - local_in_degree + 1),
    )
    pools = page_stats.select(
        entries.alias("menu", "picks"), F.col("page").alias("target")
    )
    return numbered(pools, [F.desc("picks"), "target"], "place", within=["menu"])


def _assign_candidate_pools(page_stats: DataFrame) -> DataFrame:
    """Return ``(page, menu, scale, n_known)`` for each declared page's site and global pools.

    ``scale`` converts a target's link count (``picks``) to a probability. ``n_known`` is the number
    of pool entries that the page already links to.
    """
    n_pages = F.count("*")
    n_sent = F.sum("n_sent")
    n_local = F.sum("n_sent_local")
    total_pages, total_sent, total_local = (
        n or 0 for n in page_stats.agg(n_pages, n_sent, n_local).first()
    )
    p_local = (n_local + PRIOR_LINKS * (total_local + 1) / (total_sent + 2)) / (
        n_sent + PRIOR_LINKS
    )
    site_scales = page_stats.groupBy("site").agg(
        (p_local / (n_local + n_pages)).alias("local_scale"),
        ((1 - p_local) / max(total_sent - total_local + total_pages, 1)).alias(
            "wide_scale"
        ),
    )
    pools = stack_rows(
        ("site", "local_scale", "n_sent_local"),
        (F.lit(_GLOBAL_SCOPE), "wide_scale", "n_sent"),
    )
    return size_aware_join(
        page_stats.filter("declared"), checkpoint(site_scales), ["site"]
    ).select("page", pools.alias("menu", "scale", "n_known"))
