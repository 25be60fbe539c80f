"""Weakly connected components of a link graph: pages connected by links in either direction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.operators.links.graph import build_graph_from_adjacency
from lexigraph.operators.links.passes import (
    held_links,
    iterate,
    reverse_edges,
    add_self_loops,
)
from lexigraph.plans.lineage import checkpoint, fresh_table, release_tables
from lexigraph.plans.skew import size_aware_join

MERGE_RADIUS = 6


def find_connected_components(adjacency: DataFrame) -> DataFrame:
    """Return ``(page, component, n_pages)``, labelling components by first page in byte order."""
    graph = build_graph_from_adjacency(adjacency)
    edges = checkpoint(graph.edges.select("src", "dst"))
    leaders = find_component_leaders(graph.nodes.select("id"), edges)
    pages = checkpoint(graph.named(leaders).drop("id"))
    components = pages.groupBy("leader").agg(
        F.min("page").alias("component"), F.count("*").alias("n_pages")
    )
    return size_aware_join(pages, checkpoint(components), ["leader"]).drop("leader")


def find_component_leaders(
    nodes: DataFrame, edges: DataFrame, level: int = 0
) -> DataFrame:
    """Return ``(id, leader)``, with one leader per component, using randomised contraction.

    Each node is assigned to the node within ``MERGE_RADIUS`` hops that comes first in a random
    order. Contracting each group into its leader gives a graph several times smaller, regardless of
    topology, so the recursion depth is logarithmic.
    """
    min_hash_leader = F.min_by("leader", F.xxhash64(F.lit(level), "leader")).alias(
        "leader"
    )
    with held_links(add_self_loops(edges.union(reverse_edges(edges)), nodes)) as links:
        initial_leaders = nodes.withColumn("leader", F.col("id"))
        assignments = checkpoint(
            iterate(links.step(min_hash_leader), initial_leaders, MERGE_RADIUS)
        )
        neighbour_leaders = checkpoint(
            links.send(assignments).select("dst", "leader").distinct()
        )
    contracted_edges = fresh_table(
        size_aware_join(
            neighbour_leaders.toDF("id", "src"), assignments.toDF("id", "dst"), ["id"]
        )
        .filter(F.col("src") < F.col("dst"))
        .select("src", "dst")
        .distinct()
    )
    if contracted_edges.isEmpty():
        release_tables(contracted_edges)
        return assignments
    contracted_nodes = contracted_edges.select(
        F.explode(F.array("src", "dst")).alias("id")
    ).distinct()
    root_leaders = checkpoint(
        find_component_leaders(contracted_nodes, contracted_edges, level + 1).toDF(
            "leader", "above"
        )
    )
    release_tables(contracted_edges)
    return size_aware_join(assignments, root_leaders, ["leader"], "left").select(
        "id", F.coalesce("above", "leader").alias("leader")
    )
