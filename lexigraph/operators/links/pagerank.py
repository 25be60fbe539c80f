"""PageRank without normalisation.

With N the number of adjacency lines, and every line starting at rank 1, an iteration computes::

    rank(v) = (1 - damping) / N + damping * sum(rank(u) / out_degree(u) for each link u -> v)

Rank that reaches a dangling page is not redistributed, and the ranks do not sum to 1. If a page is
declared on several lines, all of them contribute in the first iteration; later iterations use only
the list kept after deduplication.

``pagerank_step`` runs one iteration on a rank state that can be persisted. ``pagerank`` gives the
same ranks as calling it repeatedly, but shuffles only numeric values and not the links.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.arrays import coalesce_empty_array
from lexigraph.operators.links.adjacency import (
    one_list_per_page,
    drop_null_pages_and_links,
)
from lexigraph.operators.links.flow import (
    DAMPING,
    INITIAL_RANK,
    ITERATIONS,
    RankRule,
    validate_iterations,
)
from lexigraph.operators.links.graph import Graph, build_graph_from_adjacency
from lexigraph.operators.links.uniform_ranks import compute_uniform_ranks


def init_ranks(adjacency: DataFrame, initial_rank: float = INITIAL_RANK) -> DataFrame:
    """Return the initial ``(page, rank, links)`` state, with one row per adjacency line."""
    rank = F.lit(float(initial_rank)).alias("rank")
    return drop_null_pages_and_links(adjacency).select("page", rank, "links")


def credits(state: DataFrame) -> DataFrame:
    """Split each row's rank equally among its links, returning ``(src, dst, credit)``."""
    return (
        drop_null_pages_and_links(state)
        .withColumn("credit", F.try_divide("rank", F.size("links")))
        .select(F.col("page").alias("src"), F.explode("links").alias("dst"), "credit")
    )


def credit_sums(contributions: DataFrame) -> DataFrame:
    """Sum the rank contributions by destination page, returning ``(page, total)``."""
    return contributions.groupBy(F.col("dst").alias("page")).agg(
        F.sum("credit").alias("total")
    )


def attach_links(
    link_lists: DataFrame, totals: DataFrame, by_page: bool = False
) -> DataFrame:
    """Full outer join link lists with contribution totals, returning ``(page, links, total)``.

    A full outer join does not preserve partitioning. With ``by_page``, it is replaced by the union
    of a left join and an anti join. This reads both inputs twice but, within a ``fixed_layout``,
    leaves the result partitioned by page.
    """
    if by_page:
        target_only = totals.join(link_lists, "page", "left_anti")
        pages = link_lists.join(totals, "page", "left").unionByName(
            target_only, allowMissingColumns=True
        )
    else:
        pages = link_lists.join(totals, "page", "full")
    return pages.select(
        "page",
        coalesce_empty_array("links").alias("links"),
        F.coalesce("total", F.lit(0.0)).alias("total"),
    )


def damped_rank(total: Column, n_nodes: int, damping: float = DAMPING) -> Column:
    """Return the updated rank of a page whose incoming contributions sum to ``total``."""
    return RankRule.uniform(n_nodes, damping).apply(total)


def pagerank_step(
    state: DataFrame,
    n_nodes: int,
    damping: float = DAMPING,
    complete: bool = False,
    by_page: bool = False,
) -> DataFrame:
    """Run one iteration and return the next ``(page, rank, links)`` state, with one row per page.

    ``n_nodes`` is the line count of the original adjacency. It cannot be derived from a later
    state, which also has rows for pages that appear only as link targets. A state is ``complete``
    if it has exactly one row for every page it references, as every result of this function does.
    If a complete state is partitioned by page, its link lists are not shuffled. For incomplete
    states, ``by_page`` is passed to ``attach_links``.
    """
    totals = credit_sums(credits(state))
    if complete:
        pages = state.select("page", "links").join(totals, "page", "left")
    else:
        pages = attach_links(one_list_per_page(state), totals, by_page)
    rank = damped_rank(F.col("total"), n_nodes, damping)
    return pages.select("page", rank.alias("rank"), "links")


def compute_graph_ranks(
    graph: Graph,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    initial_rank: float = INITIAL_RANK,
) -> DataFrame:
    """Return ``(id, page, rank)`` for a graph from ``build_graph_from_adjacency``.

    The first iteration is derived from the graph's ``inflow`` column.
    """
    validate_iterations(iterations)
    rule = RankRule.uniform(graph.n_lines, damping)
    first_rank = rule.apply(F.col("inflow") * initial_rank)
    return compute_uniform_ranks(
        graph, graph.n_lines, damping, first_rank, iterations - 1
    )


def page_ranks(
    adjacency: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    initial_rank: float = INITIAL_RANK,
) -> DataFrame:
    """Return unsorted ``(page, rank)`` rows for every declared page and link target."""
    return compute_graph_ranks(
        build_graph_from_adjacency(adjacency), iterations, damping, initial_rank
    ).drop("id")


def rank_pages(ranks: DataFrame, k: int | None = None) -> DataFrame:
    """Sort ``(rank, page)`` by descending rank, then page byte order. Keep the top ``k`` if set."""
    ranked = ranks.select("rank", "page").orderBy(F.desc("rank"), "page")
    return ranked if k is None else ranked.limit(k)


def pagerank(
    adjacency: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    initial_rank: float = INITIAL_RANK,
    k: int | None = None,
) -> DataFrame:
    """Compute PageRank and return ``(rank, page)`` sorted by descending rank."""
    return rank_pages(page_ranks(adjacency, iterations, damping, initial_rank), k)
