"""Queries for PageRank on the current crawl, its variants, and reports on the stored rank state."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.functions.arrays import join_with_spaces
from lexigraph.jobs.ranks import (
    advance_state,
    get_latest_state,
    resume_run,
    run_all_stages,
    run_pagerank,
    seed_run,
    sort_state,
    list_stored_states,
)
from lexigraph.operators.links import (
    personalised,
    rank_reports,
    rank_variants,
    weighted_ranks,
)
from lexigraph.operators.links.adjacency import one_list_per_page
from lexigraph.operators.links.pagerank import (
    attach_links,
    credit_sums,
    credits,
    page_ranks,
)
from lexigraph.operators.links.rank_reports import get_max_ranks
from lexigraph.operators.links.reviews import get_trusted_pages
from lexigraph.operators.links.sections import (
    find_heavy_sections,
    compute_section_totals,
)
from lexigraph.plans.lineage import scratch_folder, new_work_folder
from lexigraph.sources.lines import export_lines, filter_rejected
from lexigraph.sources.link_files import parse_rank_state, read_rank_state
from lexigraph.sources.ranked_files import (
    RANKED_PAGES_SCHEMA,
    read_ranked,
    read_ranked_with_positions,
)
from lexigraph.sources.tables import Tables


def pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Run the PageRank job end to end on adjacency files and return the ranking it writes."""
    work_dir = new_work_folder(spark, "ranks")
    with _export_temp_text_files(spark, folder, "adjacency_lines") as adjacency_path:
        run_pagerank(spark, adjacency_path, f"{work_dir}/ranked")
    return read_ranked(spark, f"{work_dir}/ranked", RANKED_PAGES_SCHEMA)


def seed_rank_state(spark: SparkSession, folder: str) -> DataFrame:
    """Run only the initialization stage and return the seed state with its line count."""
    work_dir = new_work_folder(spark, "ranks")
    with _export_temp_text_files(spark, folder, "adjacency_lines") as adjacency_path:
        n_nodes = seed_run(spark, adjacency_path, f"{work_dir}/run")
    _, seed_path = get_latest_state(spark, f"{work_dir}/run")
    return _load_rank_state(spark, seed_path).withColumn(
        "n_nodes", F.lit(n_nodes).cast("long")
    )


def pagerank_round(spark: SparkSession, folder: str) -> DataFrame:
    """Run a single iteration on the stored state and return the next state."""
    work_dir = new_work_folder(spark, "ranks")
    with _export_temp_text_files(spark, folder, "rank_state_lines") as state_path:
        advance_state(
            spark, state_path, f"{work_dir}/next", quarantine=f"{work_dir}/quarantine"
        )
    return _load_rank_state(spark, f"{work_dir}/next")


def sort_rank_state(spark: SparkSession, folder: str) -> DataFrame:
    """Run only the sort stage on the stored state and return the ranking with line positions."""
    work_dir = new_work_folder(spark, "ranks")
    with _export_temp_text_files(spark, folder, "rank_state_lines") as state_path:
        sort_state(
            spark, state_path, f"{work_dir}/ranked", quarantine=f"{work_dir}/quarantine"
        )
    return read_ranked_with_positions(spark, f"{work_dir}/ranked", RANKED_PAGES_SCHEMA)


def pagerank_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a run after four iterations, resume it from its directory and return the final state."""
    work_dir = new_work_folder(spark, "ranks")
    with _export_temp_text_files(spark, folder, "adjacency_lines") as adjacency_path:
        seed_run(spark, adjacency_path, f"{work_dir}/run")
    resume_run(spark, f"{work_dir}/run", iterations=4)
    resume_run(spark, f"{work_dir}/run")
    _, final_path = get_latest_state(spark, f"{work_dir}/run")
    return _load_rank_state(spark, final_path)


def pagerank_all_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages in one call and return the stored state of every iteration."""
    work_dir = new_work_folder(spark, "ranks")
    with _export_temp_text_files(spark, folder, "adjacency_lines") as adjacency_path:
        run_all_stages(spark, adjacency_path, f"{work_dir}/run", f"{work_dir}/ranked")
    n_links = F.size("links").cast("long").alias("n_links")
    _seed_state, *intermediate_states, final_state = (
        read_rank_state(spark, path).select(
            F.lit(iteration).alias("round_no"), "page", "rank", n_links
        )
        for iteration, path in list_stored_states(spark, f"{work_dir}/run").items()
    )
    positions = read_ranked_with_positions(
        spark, f"{work_dir}/ranked", RANKED_PAGES_SCHEMA
    ).drop("rank")
    ranked = final_state.join(positions, "page", "left")
    return reduce(DataFrame.union, intermediate_states).unionByName(
        ranked, allowMissingColumns=True
    )


def rank_state_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored state lines that a restart would reject, with the rejection reason."""
    parsed = parse_rank_state(Tables(spark, folder).read("rank_state_lines"))
    return filter_rejected(parsed).select("line_id", "line", "reason")


def link_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rank contribution of each link in the stored state (an iteration's map step)."""
    return credits(Tables(spark, folder).rank_state())


def incoming_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's retained link list and undamped contribution total (the reduce step)."""
    state = Tables(spark, folder).rank_state()
    pages = attach_links(one_list_per_page(state), credit_sums(credits(state)))
    return pages.select("page", join_with_spaces("links"), "total")


def pagerank_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 highest-ranked pages."""
    return rank_reports.get_top_pages(page_ranks(Tables(spark, folder).adjacency()))


def top_pages_per_site(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three highest-ranked pages of each site."""
    return rank_reports.get_top_pages_per_site(
        page_ranks(Tables(spark, folder).adjacency())
    )


def pagerank_damping_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ranks with damping factors of 50, 85 and 95 percent."""
    return rank_variants.run_damping_sweep(Tables(spark, folder).adjacency())


def pagerank_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Return convergence metrics per iteration, including total, dangling and changed rank."""
    return rank_variants.trace_rank_convergence(Tables(spark, folder).adjacency())


def pagerank_converged(spark: SparkSession, folder: str) -> DataFrame:
    """Run PageRank until convergence and return the ranks."""
    return rank_variants.compute_converged_ranks(Tables(spark, folder).adjacency())


def pagerank_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ranks as probabilities that sum to 1, for comparison across graphs."""
    return rank_variants.compute_normalized_ranks(Tables(spark, folder).adjacency())


def pagerank_warm_start(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ranks for the current crawl, warm-started from the stored ranks."""
    tables = Tables(spark, folder)
    return rank_variants.compute_warm_started_ranks(
        tables.adjacency(), get_max_ranks(tables.rank_state())
    )


def pagerank_from_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ranks directly from the edge list, weighting each link by its sighting count."""
    return weighted_ranks.compute_sighting_ranks(Tables(spark, folder).sightings())


def pagerank_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Compute site-level ranks from cross-site links."""
    return weighted_ranks.compute_site_ranks(Tables(spark, folder).adjacency())


def pagerank_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Compute topic-sensitive PageRank, using each topic's reviewed pages as its teleport set."""
    tables = Tables(spark, folder)
    return personalised.compute_topic_ranks(tables.adjacency(), tables.reviews())


def pagerank_trusted_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each page's rank that originates from trusted pages."""
    tables = Tables(spark, folder)
    return personalised.compute_trusted_share(
        tables.adjacency(), get_trusted_pages(tables.reviews())
    )


def rank_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three rank contributors for each page in the stored state."""
    return rank_reports.get_top_contributors(Tables(spark, folder).rank_state())


def site_rank_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the stored ranks by site."""
    return rank_reports.compute_site_totals(
        get_max_ranks(Tables(spark, folder).rank_state())
    )


def section_rank_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the stored ranks to every page path prefix."""
    return compute_section_totals(get_max_ranks(Tables(spark, folder).rank_state()))


def heavy_rank_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Find the hierarchical heavy hitters among path prefixes.

    A prefix qualifies if it holds at least 0.5% of the stored rank, excluding heavy descendants.
    """
    return find_heavy_sections(get_max_ranks(Tables(spark, folder).rank_state()))


def rank_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's change in position between the stored ranking and the current crawl."""
    tables = Tables(spark, folder)
    return rank_reports.compute_position_changes(
        get_max_ranks(tables.rank_state()), page_ranks(tables.adjacency())
    )


def approx_rank_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles of the stored ranks, for bucketing pages into tiers."""
    return rank_reports.compute_rank_percentiles(
        get_max_ranks(Tables(spark, folder).rank_state())
    )


@contextmanager
def _export_temp_text_files(
    spark: SparkSession, folder: str, table: str
) -> Iterator[str]:
    """Export a table of lines to temporary text files and yield their directory."""
    with scratch_folder(spark, "lines") as temp_dir:
        yield export_lines(Tables(spark, folder).read(table), "line", temp_dir)


def _load_rank_state(spark: SparkSession, path: str) -> DataFrame:
    return read_rank_state(spark, path).select(
        "page", "rank", join_with_spaces("links")
    )
