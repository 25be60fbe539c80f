"""Reports on final ``(page, rank)`` tables and persisted rank states."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.names import extract_site
from lexigraph.functions.numbers import round_rank
from lexigraph.operators.links.pagerank import credits
from lexigraph.plans.lineage import checkpoint
from lexigraph.plans.ordering import add_running_total, get_top_per_group, get_top_rows
from lexigraph.plans.skew import salted_join

# A percentile cutoff is within n_pages / QUANTILE_ACCURACY rows of its exact position.
QUANTILE_ACCURACY = 10_000


def get_max_ranks(state: DataFrame) -> DataFrame:
    """Return ``(page, rank)`` with the maximum rank of each page in a persisted state."""
    return state.groupBy("page").agg(F.max("rank").alias("rank"))


def get_top_pages(ranks: DataFrame, k: int = 20) -> DataFrame:
    """Return ``(position, rank, page)`` for the ``k`` highest-ranked pages."""
    top_pages = get_top_rows(
        ranks.withColumn("level", round_rank("rank")), _order_by_rank_desc("page"), k
    )
    return top_pages.select("position", "rank", "page")


def get_top_pages_per_site(ranks: DataFrame, k: int = 3) -> DataFrame:
    """Return ``(site, position, page, rank)`` for the ``k`` highest-ranked pages of each site."""
    pages = ranks.withColumns(
        {"site": extract_site("page"), "level": round_rank("rank")}
    )
    top_pages = get_top_per_group(pages, "site", _order_by_rank_desc("page"), k)
    return top_pages.select("site", "position", "page", "rank")


def get_top_contributors(state: DataFrame, k: int = 3) -> DataFrame:
    """Return ``(page, position, src, credit, total)`` for each page's top ``k`` rank contributors.

    ``total`` is the sum of all contributions to the page, including those outside the top ``k``.
    """
    contributions = (
        credits(state)
        .groupBy(F.col("dst").alias("page"), "src")
        .agg(F.sum("credit").alias("credit"))
    )
    totals = contributions.groupBy("page").agg(F.sum("credit").alias("total"))
    contributors = contributions.withColumn("level", round_rank("credit"))
    top_contributors = get_top_per_group(
        contributors, "page", _order_by_rank_desc("src"), k
    )
    return top_contributors.join(totals, "page").select(
        "page", "position", "src", "credit", "total"
    )


def compute_site_totals(ranks: DataFrame) -> DataFrame:
    """Aggregate ranks by site, returning ``(site, n_pages, total_rank, share, top_page)``.

    ``share`` is null if the ranks of all pages sum to 0.
    """
    grand_total = ranks.select(F.sum("rank")).scalar()
    return (
        ranks.groupBy(extract_site("page").alias("site"))
        .agg(
            F.count("*").alias("n_pages"),
            F.sum("rank").alias("total_rank"),
            F.min(F.struct(-F.col("rank"), "page")).page.alias("top_page"),
        )
        .withColumn("share", F.try_divide("total_rank", grand_total))
        .select("site", "n_pages", "total_rank", "share", "top_page")
    )


def compute_position_changes(old_ranks: DataFrame, new_ranks: DataFrame) -> DataFrame:
    """Return ``(page, old_position, new_position, gain)`` among the pages in both rankings.

    Tied pages share a position, so only the distinct ranks are sorted.
    """
    rounded_ranks = checkpoint(
        old_ranks.select("page", round_rank("rank").alias("old"))
        .join(new_ranks.select("page", round_rank("rank").alias("new")), "page")
        .unpivot("page", ["old", "new"], "era", "level")
    )
    tie_counts = rounded_ranks.groupBy("era", "level").count()
    positions = add_running_total(
        tie_counts, [F.desc("level")], F.col("count"), "last", ["era"]
    ).select("era", "level", (F.col("last") - F.col("count") + 1).alias("position"))
    position_cols = [
        F.max(F.when(F.col("era") == version, F.col("position"))).alias(
            f"{version}_position"
        )
        for version in ("old", "new")
    ]
    return (
        salted_join(rounded_ranks, positions, ["era", "level"])
        .groupBy("page")
        .agg(*position_cols)
        .withColumn("gain", F.col("old_position") - F.col("new_position"))
    )


def compute_rank_percentiles(ranks: DataFrame) -> DataFrame:
    """Return ``(pct, cutoff, n_pages)`` for percentiles 1 to 99, using a sketch to avoid a sort."""
    fractions = [pct / 100 for pct in range(1, 100)]
    cutoffs = F.percentile_approx("rank", fractions, QUANTILE_ACCURACY)
    return (
        ranks.agg(cutoffs.alias("cutoffs"), F.count("*").alias("n_pages"))
        .select(F.posexplode("cutoffs").alias("place", "cutoff"), "n_pages")
        .select((F.col("place") + 1).alias("pct"), "cutoff", "n_pages")
    )


def _order_by_rank_desc(tiebreak_col: str) -> list[Column | str]:
    return [F.desc("level"), tiebreak_col]
