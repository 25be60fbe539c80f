"""Triangle counts and local clustering coefficients for pages.

Each undirected edge is oriented from its lower-degree to its higher-degree endpoint (Schank and
Wagner, 2005). This keeps the out-degree of hubs low and bounds every out-degree by
``sqrt(2 * n_edges)``, so adjacency lists can be intersected within a row. Each triangle is found
once, without enumerating pairs of neighbours.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.operators.links.graph import build_graph_from_adjacency
from lexigraph.plans.lineage import checkpoint
from lexigraph.plans.skew import choose_join_strategy, size_aware_join


def count_triangles(adjacency: DataFrame) -> DataFrame:
    """Return ``(page, n_neighbours, n_triangles, clustering)`` for every page.

    Two distinct pages are neighbours if either has a retained link to the other. ``clustering`` is
    the fraction of a page's neighbour pairs that are connected, or null if it has fewer than two
    neighbours.
    """
    graph = build_graph_from_adjacency(adjacency)
    edges = checkpoint(
        graph.edges.filter(F.col("src") != F.col("dst"))
        .select(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        .distinct()
    )
    endpoints = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    degrees = checkpoint(
        endpoints.groupBy("id").agg(F.count("*").alias("n_neighbours"))
    )
    counts = degrees.join(
        _count_node_triangles(_build_oriented_adjacency(edges, degrees)), "id", "left"
    )
    n_pairs = F.col("n_neighbours") / 2 * (F.col("n_neighbours") - 1)
    pages = graph.named(counts).drop("id").fillna(0)
    return pages.withColumn("clustering", F.try_divide("n_triangles", n_pairs))


def _build_oriented_adjacency(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Return ``(id, above)``, listing the neighbours that sort after each node by (degree, id)."""
    join = choose_join_strategy(degrees)
    for endpoint in ("src", "dst"):
        edges = join(edges, degrees.toDF(endpoint, f"{endpoint}_degree"), [endpoint])
    src_is_lower = F.col("src_degree") <= F.col("dst_degree")
    src = F.col("src")
    dst = F.col("dst")
    lower = F.when(src_is_lower, src).otherwise(dst)
    upper = F.when(src_is_lower, dst).otherwise(src)
    return checkpoint(
        edges.groupBy(lower.alias("id")).agg(F.collect_list(upper).alias("above"))
    )


def _count_node_triangles(oriented_adjacency: DataFrame) -> DataFrame:
    """Return ``(id, n_triangles)`` by intersecting the adjacency lists of each edge's endpoints.

    Each common out-neighbour closes one triangle, which is counted for all three vertices.
    """
    edges = oriented_adjacency.select(
        F.col("id").alias("lower"),
        F.col("above").alias("others"),
        F.explode("above").alias("id"),
    )
    vertices = F.posexplode(F.concat(F.array("lower", "id"), "closing")).alias(
        "place", "id"
    )
    triangles_per_vertex = F.when(F.col("place") < 2, F.col("n_closing")).otherwise(1)
    return (
        size_aware_join(edges, oriented_adjacency, ["id"])
        .select("lower", "id", F.array_intersect("others", "above").alias("closing"))
        .withColumn("n_closing", F.size("closing"))
        .select(vertices, "n_closing")
        .groupBy("id")
        .agg(F.sum(triangles_per_vertex).alias("n_triangles"))
    )
