"""Fixed-iteration PageRank with the uniform rule, using the data layout that suits the graph."""

from pyspark.sql import Column, DataFrame

from lexigraph.operators.links.block_flow import block_flow
from lexigraph.operators.links.flow import (
    RankRule,
    compute_ranks_from_credit,
    run_rankings,
)
from lexigraph.operators.links.graph import Graph
from lexigraph.operators.links.passes import iterate
from lexigraph.plans.blocks import BLOCK_LINKS
from lexigraph.plans.lineage import checkpoint

# Below this edge count, Python task startup overhead outweighs the block layout's shuffle savings.
BLOCKS_FROM_EDGES = 1_000_000


def compute_uniform_ranks(
    graph: Graph, n_nodes: int, damping: float, start: Column, iterations: int
) -> DataFrame:
    """Return ``(id, page, rank)`` after the given number of iterations.

    ``start`` is the initial rank, as an expression over the node table. Large graphs use the block
    layout, unless the outgoing links of a single page would exceed the block size.
    """
    rules = {"rank": RankRule.uniform(n_nodes, damping)}
    if (
        iterations == 0
        or graph.n_edges < BLOCKS_FROM_EDGES
        or graph.most_out > BLOCK_LINKS
    ):
        return run_rankings(graph, rules, {"rank": start}, iterations)
    with block_flow(graph, n_nodes, damping) as flow:
        messages = flow.first_pass(graph.nodes.select("id", start))
        contributions = flow.credit(iterate(flow.next_pass, messages, iterations - 1))
        ranks = compute_ranks_from_credit(graph.nodes, contributions, rules)
        return checkpoint(ranks.select("id", "page", "rank"))
