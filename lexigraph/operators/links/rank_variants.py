"""PageRank variants: damping sweeps, warm starts, normalisation, and convergence runs and traces."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.operators.links.block_flow import block_flow
from lexigraph.operators.links.flow import (
    DAMPING,
    INITIAL_RANK,
    ITERATIONS,
    RankRule,
    make_credit_step,
    compute_ranks_from_credit,
    validate_damping,
    validate_iterations,
    run_rankings,
    make_rank_step,
)
from lexigraph.operators.links.graph import build_graph_from_adjacency
from lexigraph.operators.links.passes import STEPS_PER_CHECKPOINT, held_links, iterate
from lexigraph.plans.lineage import checkpoint

# When iterating to convergence, rank deltas are rounded to this fraction of the tolerance.
_ROUNDING_TOLERANCE = 1e-8


def run_damping_sweep(
    adjacency: DataFrame,
    damping_pcts: Sequence[int] = (50, 85, 95),
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Return ``(damping_pct, page, rank)`` for each damping factor, computed in a single run."""
    validate_iterations(iterations)
    graph = build_graph_from_adjacency(adjacency)
    rules = {
        str(pct): RankRule.uniform(graph.n_lines, pct / 100) for pct in damping_pcts
    }
    first_ranks = {name: rule.apply(F.col("inflow")) for name, rule in rules.items()}
    return (
        run_rankings(graph, rules, first_ranks, iterations - 1)
        .unpivot("page", list(rules), "damping_pct", "rank")
        .select(F.col("damping_pct").cast("int"), "page", "rank")
    )


def compute_warm_started_ranks(
    adjacency: DataFrame,
    earlier: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Return ``(page, rank)``, warm-started from the ``(page, rank)`` output of an earlier run.

    Pages missing from ``earlier`` start at rank 1.
    """
    validate_iterations(iterations)
    graph = build_graph_from_adjacency(adjacency).with_page_columns(
        earlier.select("page", F.col("rank").alias("earlier"))
    )
    rules = {"rank": RankRule.uniform(graph.n_lines, damping)}
    initial_ranks = {"rank": F.coalesce("earlier", F.lit(INITIAL_RANK))}
    return run_rankings(graph, rules, initial_ranks, iterations).drop("id")


def compute_normalized_ranks(
    adjacency: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return ``(page, rank)`` as probabilities, redistributing the rank of dangling pages.

    The ranks sum to 1, so any mass not propagated along a link is split evenly among all pages.
    """
    validate_iterations(iterations)
    validate_damping(damping)
    graph = build_graph_from_adjacency(adjacency)
    n_pages = max(graph.n_pages, 1)
    ranks = graph.nodes.withColumn("rank", F.lit(1 / n_pages))
    with held_links(graph.edges, graph.sending) as links:
        step = make_rank_step(links, {"rank": F.col("rank")})
        nodes = checkpoint(graph.nodes.select("id").repartition("id"))
        for _ in range(iterations):
            credit = checkpoint(step(ranks))
            propagated_mass = damping * (credit.agg(F.sum("rank")).first()[0] or 0.0)
            rules = {"rank": RankRule(F.lit((1 - propagated_mass) / n_pages), damping)}
            ranks = compute_ranks_from_credit(nodes, credit, rules)
        return checkpoint(
            compute_ranks_from_credit(graph.nodes, credit, rules).select("page", "rank")
        )


def compute_converged_ranks(
    adjacency: DataFrame,
    tolerance: float = 1e-4,
    damping: float = DAMPING,
    max_iterations: int = 2_000,
) -> DataFrame:
    """Return ``(page, rank)``, with every rank within a relative ``tolerance`` of the fixed point.

    Starting from zero, the ranks increase monotonically: the true ranks are the deltas from the
    first block of iterations, propagated repeatedly and summed. So once every page's delta in a
    later block is at most ``tolerance`` times its delta in the first, the remaining iterations add
    at most that fraction of the true rank.
    """
    if damping >= 1:
        raise ValueError("ranks converge only for a damping below 1")
    graph = build_graph_from_adjacency(adjacency)
    rule = RankRule.uniform(graph.n_lines, damping)
    max_relative_delta = F.max(
        damping * (F.col("rank") - F.col("before")) / rule.apply(F.col("first"))
    )
    with block_flow(graph, graph.n_lines, damping) as flow:
        messages = checkpoint(iterate(flow.next_pass, None, STEPS_PER_CHECKPOINT - 1))
        credit = first_credit = checkpoint(flow.credit(messages))
        propagate_deltas = partial(
            flow.pass_gains_on,
            max(tolerance, _ROUNDING_TOLERANCE**2) * _ROUNDING_TOLERANCE,
        )
        for block_index in range(max_iterations // STEPS_PER_CHECKPOINT - 1):
            messages = (
                propagate_deltas(messages) if block_index else flow.next_pass(messages)
            )
            messages = checkpoint(
                iterate(propagate_deltas, messages, STEPS_PER_CHECKPOINT - 1)
            )
            history = _join_on_id(
                {"before": credit, "more": flow.credit(messages), "first": first_credit}
            )
            history = checkpoint(
                history.withColumn("rank", F.col("before") + F.col("more"))
            )
            credit = history.select("id", "rank")
            if (history.agg(max_relative_delta).first()[0] or 0.0) <= tolerance:
                ranks = compute_ranks_from_credit(graph.nodes, credit, {"rank": rule})
                return checkpoint(ranks.select("page", "rank"))
    raise RuntimeError(f"ranks did not converge within {max_iterations} iterations")


def trace_rank_convergence(
    adjacency: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return ``(round_no, total_rank, max_rank, dangling_rank, total_change)`` for each iteration.

    ``dangling_rank`` is the rank of pages without out-links, which is lost in the next iteration.
    ``total_change`` is the L1 distance from the previous ranks. It is null for the first iteration,
    because not every page has an initial rank.
    """
    validate_iterations(iterations)
    graph = build_graph_from_adjacency(adjacency)
    rule = RankRule.uniform(graph.n_lines, damping)
    with held_links(graph.edges, graph.sending) as links:
        step = make_credit_step(links, {"rank": rule})
        credits = [graph.nodes.select("id", F.col("inflow").alias("rank"))]
        while len(credits) < iterations:
            credits.append(checkpoint(step(credits[-1])))
        credits_by_name = {f"credit_{i}": credit for i, credit in enumerate(credits)}
        history = _join_on_id(
            {"n_out": graph.nodes.select("id", "n_out"), **credits_by_name}
        )
        ranks = F.array(*(rule.apply(F.col(name)) for name in credits_by_name))
        rank = F.col("rank")
        previous_rank = F.get("ranks", F.col("done") - 1)
        return checkpoint(
            history.select("n_out", ranks.alias("ranks"))
            .select("*", F.posexplode("ranks").alias("done", "rank"))
            .groupBy((F.col("done") + 1).alias("round_no"))
            .agg(
                F.sum(rank).alias("total_rank"),
                F.max(rank).alias("max_rank"),
                F.sum(F.when(F.col("n_out") == 0, rank).otherwise(0.0)).alias(
                    "dangling_rank"
                ),
                F.sum(F.abs(rank - previous_rank)).alias("total_change"),
            )
        )


def _join_on_id(tables: dict[str, DataFrame]) -> DataFrame:
    """Left join ``(id, value)`` tables onto the first, naming each value column by its dict key."""
    renamed = [table.toDF("id", name) for name, table in tables.items()]
    return reduce(
        lambda left, right: left.join(right.hint("shuffle_hash"), "id", "left"), renamed
    )
