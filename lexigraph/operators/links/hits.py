"""HITS hub and authority scores (Kleinberg, 1999)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.operators.links.flow import ITERATIONS, validate_iterations
from lexigraph.operators.links.graph import build_graph_from_adjacency
from lexigraph.operators.links.passes import (
    STEPS_PER_CHECKPOINT,
    LinkTable,
    reverse_edges,
)
from lexigraph.plans.layout import fixed_layout
from lexigraph.plans.lineage import checkpoint


def compute_hits(adjacency: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Return ``(page, hub, authority)``. Each score sums to 1, or is all 0 if there are no links.

    Each iteration sets a page's authority to the sum of the hub scores over its in-links, and its
    hub score to the sum of the authorities over its out-links. The update is linear, so normalising
    only at checkpoints gives the same scores as normalising in every iteration.
    """
    validate_iterations(iterations)
    graph = build_graph_from_adjacency(adjacency).with_stored_edges()
    edges = graph.edges.select("src", "dst")
    score_sum = F.sum("score").alias("score")
    with fixed_layout(adjacency.sparkSession, graph.sending.n_rows) as layout:
        forward = LinkTable(layout, edges, graph.sending).step(score_sum)
        backward = LinkTable(layout, reverse_edges(edges), graph.receiving).step(
            score_sum
        )
        authorities = forward(graph.nodes.select("id", F.lit(1.0).alias("score")))
        for iteration in range(1, iterations):
            if 2 * iteration % STEPS_PER_CHECKPOINT == 0:
                authorities = _normalize_scores(authorities)
            authorities = forward(backward(authorities))
        authorities = _normalize_scores(authorities)
        hubs = _normalize_scores(backward(authorities))
    return (
        graph.named(hubs.toDF("id", "hub"))
        .join(authorities.toDF("id", "authority"), "id", "left")
        .select("page", "hub", "authority")
        .fillna(0.0)
    )


def _normalize_scores(scores: DataFrame) -> DataFrame:
    scores = checkpoint(scores)
    total = scores.agg(F.sum("score")).first()[0] or 1.0
    return scores.withColumn("score", F.col("score") / total)
