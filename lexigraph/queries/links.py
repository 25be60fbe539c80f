"""Queries that analyse the structure of the link graph and apply incremental updates to it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.functions.arrays import join_with_spaces
from lexigraph.jobs.link_lists import build_adjacency, write_inlink_lists
from lexigraph.jobs.stored_graph import StoredGraph
from lexigraph.operators.links import (
    crawls,
    hits,
    neighbourhoods,
    paths,
    structure,
    timelines,
)
from lexigraph.operators.links.adjacency import edges, one_list_per_page
from lexigraph.operators.links.bow_tie import bow_tie
from lexigraph.operators.links.components import find_connected_components
from lexigraph.operators.links.cores import compute_core_numbers
from lexigraph.operators.links.pagerank import page_ranks
from lexigraph.operators.links.pruning import prune_dead_ends
from lexigraph.operators.links.reviews import get_reported_pages, get_trusted_pages
from lexigraph.operators.links.triangles import count_triangles
from lexigraph.plans.lineage import new_work_folder
from lexigraph.sources.link_files import read_adjacency
from lexigraph.sources.tables import Tables


def link_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per link in the current crawl, with the out-degree of its adjacency line."""
    return edges(Tables(spark, folder).adjacency())


def kept_link_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the adjacency lists used for ranking, deduplicated to one per declared page."""
    return one_list_per_page(Tables(spark, folder).adjacency()).select(
        "page", join_with_spaces("links")
    )


def adjacency_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the data quality issues in the adjacency lines that affect ranks."""
    return structure.audit_adjacency(Tables(spark, folder).read("adjacency_lines"))


def page_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Return the in-degree and out-degree of each page."""
    return structure.compute_degrees(Tables(spark, folder).adjacency())


def inlink_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each page's inlinks, in blocks of at most 1,000 sources."""
    blocks = write_inlink_lists(
        Tables(spark, folder).adjacency(), new_work_folder(spark, "inlinks")
    )
    n_sources = F.size("sources").cast("long").alias("n_sources")
    return blocks.select("page", "block", n_sources, join_with_spaces("sources"))


def adjacency_from_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Build adjacency files from the raw edge list and return their contents."""
    work_dir = new_work_folder(spark, "adjacency")
    sightings = Tables(spark, folder).read("link_pairs")
    build_adjacency(sightings, f"{work_dir}/adjacency", f"{work_dir}/quarantine")
    out_degree = F.size("links").cast("long").alias("out_degree")
    return read_adjacency(spark, f"{work_dir}/adjacency").select(
        "page", out_degree, join_with_spaces("links")
    )


def adjacency_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the recrawl into the stored graph and return the result."""
    tables = Tables(spark, folder)
    graph = StoredGraph(spark, new_work_folder(spark, "graph"))
    graph.load(tables.adjacency())
    graph.merge(tables.fetches())
    return graph.pages().select("page", join_with_spaces("links"), "status")


def crawl_common_links(spark: SparkSession, folder: str) -> DataFrame:
    """Count each page's unchanged, added and removed links relative to the stored state."""
    tables = Tables(spark, folder)
    return crawls.count_link_changes(tables.rank_state(), tables.adjacency())


def link_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each link's validity periods (SCD Type 2), derived from the recrawl."""
    periods = crawls.build_link_periods(Tables(spark, folder).fetches())
    output_path = new_work_folder(spark, "link-history")
    periods.sortWithinPartitions("src", "dst", "valid_from").write.parquet(output_path)
    return spark.read.schema(periods.schema).parquet(output_path)


def link_period_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sightings of each link within each of its validity periods."""
    tables = Tables(spark, folder)
    return timelines.count_sightings_per_period(
        tables.sightings(), crawls.build_link_periods(tables.fetches())
    )


def stray_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sightings that fall outside every validity period of their link."""
    tables = Tables(spark, folder)
    return timelines.find_out_of_period_sightings(
        tables.sightings(), crawls.build_link_periods(tables.fetches())
    )


def link_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each page's inlink sightings into bursts with gaps of at most 30 minutes."""
    return timelines.find_link_bursts(Tables(spark, folder).sightings())


def broken_link_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Return pages marked gone by the recrawl, with their remaining inlink counts and lost rank."""
    tables = Tables(spark, folder)
    adjacency = tables.adjacency()
    return crawls.find_broken_targets(
        adjacency, tables.fetches(), page_ranks(adjacency)
    )


def hubs_and_authorities(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the HITS hub and authority scores of each page."""
    return hits.compute_hits(Tables(spark, folder).adjacency())


def link_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the weakly connected components of the graph. No rank flows between them."""
    return find_connected_components(Tables(spark, folder).adjacency())


def link_bow_tie(spark: SparkSession, folder: str) -> DataFrame:
    """Find strongly connected components and the pages upstream or downstream of the largest."""
    return bow_tie(Tables(spark, folder).adjacency())


def link_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the triangle count and local clustering coefficient of each page."""
    return count_triangles(Tables(spark, folder).adjacency())


def link_cores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each page's core number: the largest k for which it belongs to the k-core."""
    return compute_core_numbers(Tables(spark, folder).adjacency())


def rank_traps(spark: SparkSession, folder: str) -> DataFrame:
    """Find spider traps: closed cycles of pages that receive rank but never link out."""
    return paths.traps(Tables(spark, folder).adjacency())


def dead_end_pruning(spark: SparkSession, folder: str) -> DataFrame:
    """Return the graph after iteratively pruning dead ends (pages with no outlinks)."""
    pruned = prune_dead_ends(Tables(spark, folder).adjacency())
    return pruned.select("page", "removed_in", join_with_spaces("links"))


def link_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the shortest-path distance, in hops, from the nearest trusted page to each page."""
    tables = Tables(spark, folder)
    return paths.distances(tables.adjacency(), get_trusted_pages(tables.reviews()))


def approx_page_supporters(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of pages that can reach each page within three hops."""
    return neighbourhoods.estimate_supporters(Tables(spark, folder).adjacency())


def approx_related_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Find the pages most closely related to each page reported as spam."""
    tables = Tables(spark, folder)
    return neighbourhoods.find_related_pages(
        tables.adjacency(), get_reported_pages(tables.reviews())
    )
