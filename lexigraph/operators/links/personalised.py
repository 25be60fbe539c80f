"""Personalised PageRank, seeded from trusted pages or from pages reviewed under a topic."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.operators.links.flow import (
    DAMPING,
    ITERATIONS,
    RankRule,
    validate_iterations,
    get_restart_probability,
    run_rankings,
)
from lexigraph.operators.links.graph import Graph, build_graph_from_adjacency
from lexigraph.operators.links.pagerank import credit_sums, credits, init_ranks
from lexigraph.operators.links.passes import held_links, iterate
from lexigraph.plans.lineage import checkpoint
from lexigraph.plans.ordering import numbered
from lexigraph.plans.skew import size_aware_join

# Topics are propagated in batches of up to this size, with one column per topic in a single row.
TOPICS_PER_ROW = 8


def compute_trusted_share(
    adjacency: DataFrame,
    trusted_pages: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Return ``(page, rank, trusted_rank, trusted_share)``, given distinct ``trusted_pages``.

    ``trusted_rank`` is the portion of the rank that originates at trusted pages. A high rank with a
    low trusted share indicates a link farm (Gyongyi et al., 2006).
    """
    validate_iterations(iterations)
    trusted_pages = checkpoint(trusted_pages.select("page"))
    trusted_inflow = credit_sums(
        credits(init_ranks(size_aware_join(adjacency, trusted_pages, ["page"])))
    )
    graph = build_graph_from_adjacency(adjacency).with_page_columns(
        trusted_pages.withColumn("trusted", F.lit(True)).join(
            trusted_inflow, "page", "full"
        )
    )
    rule = RankRule.uniform(graph.n_lines, damping)
    trusted_rule = RankRule(F.when(F.col("trusted"), rule.base).otherwise(0.0), damping)
    ranks = run_rankings(
        graph.with_sender_column("trusted"),
        {"rank": rule, "trusted_rank": trusted_rule},
        {
            "rank": rule.apply(F.col("inflow")),
            "trusted_rank": trusted_rule.apply(F.col("total")),
        },
        iterations - 1,
    )
    # Clamp trusted_rank, since floating-point error could push it slightly above rank.
    ranks = ranks.select(
        "page", "rank", F.least("trusted_rank", "rank").alias("trusted_rank")
    )
    return ranks.withColumn("trusted_share", F.try_divide("trusted_rank", "rank"))


def compute_topic_ranks(
    adjacency: DataFrame,
    seeds: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Compute topic-sensitive PageRank (Haveliwala, 2002).

    Returns ``(topic, page, rank)`` for positive ranks only. ``seeds`` holds ``(topic, page)``. Each
    topic splits a total rank of 1 evenly among its seed pages that are in the graph, and restarts
    at those pages. All topics are computed in a single run, however many there are.
    """
    validate_iterations(iterations)
    graph = build_graph_from_adjacency(adjacency)
    seeds = seeds.select("topic", "page").dropna().distinct()
    seeds = checkpoint(seeds.join(graph.nodes, "page").select("topic", "id"))
    topics = checkpoint(numbered(seeds.groupBy("topic").count(), ["topic"], "number"))
    n_topics = max(topics.count(), 1)
    rank_cols = [f"lane_{i}" for i in range(min(n_topics, TOPICS_PER_ROW))]
    topic_index = F.col("number") - 1
    topics = topics.select(
        "topic",
        F.floor(topic_index / len(rank_cols)).alias("bundle"),
        F.get(F.lit(rank_cols), (topic_index % len(rank_cols)).cast("int")).alias(
            "lane"
        ),
        (1 / F.col("count")).alias("base"),
    )
    seed_exprs = [
        F.when(F.col("lane") == c, F.col("base")).otherwise(0.0).alias(c)
        for c in rank_cols
    ]
    seed_ranks = size_aware_join(seeds, topics, ["topic"]).select(
        "id", "bundle", *seed_exprs
    )
    n_batches = math.ceil(n_topics / len(rank_cols))
    ranks = (
        _propagate_topic_bundles(
            graph, checkpoint(seed_ranks), n_batches, iterations, damping
        )
        .join(graph.nodes.select("id", "page"), "id")
        .unpivot(["page", "bundle"], rank_cols, "lane", "rank")
        .filter(F.col("rank") > 0)
    )
    return size_aware_join(ranks, topics, ["bundle", "lane"]).select(
        "topic", "page", "rank"
    )


def _propagate_topic_bundles(
    graph: Graph, seed_ranks: DataFrame, n_batches: int, iterations: int, damping: float
) -> DataFrame:
    """Run PageRank iterations on ``(id, bundle, *rank_cols)``, where ``bundle`` is a topic batch.

    The state is sparse: a page has a row for a batch only once rank from that batch reaches it.
    """
    rank_cols = seed_ranks.columns[2:]
    restarts = seed_ranks.withColumns(
        {c: F.col(c) * get_restart_probability(damping) for c in rank_cols}
    )
    contributions = [F.col(c) * F.col("share") * damping for c in rank_cols]
    sums = [F.sum(c).alias(c) for c in rank_cols]
    with held_links(graph.edges, graph.sending, weight=n_batches) as links:

        def step(state: DataFrame) -> DataFrame:
            messages = restarts.union(
                links.send(state).select("dst", "bundle", *contributions)
            )
            return messages.groupBy("id", "bundle").agg(*sums)

        return checkpoint(iterate(step, seed_ranks, iterations))
