"""The rank iteration shared by all PageRank variants."""

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.operators.links.graph import Graph
from lexigraph.operators.links.passes import LinkTable, Step, held_links, iterate
from lexigraph.plans.lineage import checkpoint

# Defaults: ten iterations from an initial rank of 1, with 85% of a page's rank sent along its links.
ITERATIONS = 10
INITIAL_RANK = 1.0
DAMPING = 0.85


def validate_iterations(iterations: int) -> None:
    """Raise ``ValueError`` if there are too few iterations to give every page a value."""
    if iterations < 1:
        raise ValueError(f"at least one iteration is needed, not {iterations}")


def validate_damping(damping: float) -> None:
    """Raise ``ValueError`` if the damping factor is outside [0, 1]."""
    if not 0 <= damping <= 1:
        raise ValueError(f"damping must be between 0 and 1, not {damping}")


def get_restart_probability(damping: float) -> float:
    """Return ``1 - damping``, using decimal arithmetic so that 0.85 gives exactly 0.15."""
    validate_damping(damping)
    return float(1 - Decimal(str(damping)))


@dataclass(frozen=True)
class RankRule:
    """Update rule ``rank = base + damping * received``; ``base`` may use a source node column."""

    base: Column
    damping: float

    @classmethod
    def uniform(cls, n_nodes: int, damping: float) -> Self:
        """Create a rule with base ``(1 - damping) / n_nodes``. The base is unused on empty graphs."""
        return cls(F.lit(get_restart_probability(damping) / max(n_nodes, 1)), damping)

    def apply(self, received: Column) -> Column:
        """Return a page's updated rank; ``received`` is null if the page has no in-links."""
        return self.base + self.damping * F.coalesce(received, F.lit(0.0))


RankRules = Mapping[str, RankRule]


def make_rank_step(
    links: LinkTable, ranks: Mapping[str, Column], how: str = "inner"
) -> Step:
    """Build a step that sums the contributions to each link target, one column per ranking."""
    contributions = (
        F.sum(rank * F.col("share")).alias(name) for name, rank in ranks.items()
    )
    return links.step(*contributions, how=how)


def make_credit_step(links: LinkTable, rules: RankRules) -> Step:
    """Build a step that computes the next iteration's contributions from the current ones.

    A source page's rank is computed on its edges, so pages without in-links need no row and the
    node table is not joined inside the loop.
    """
    return make_rank_step(links, _build_rank_columns(rules), how="left")


def compute_ranks_from_credit(
    nodes: DataFrame, contributions: DataFrame, rules: RankRules
) -> DataFrame:
    """Join the summed contributions to the nodes and compute one rank column per rule."""
    return nodes.join(contributions.hint("shuffle_hash"), "id", "left").withColumns(
        _build_rank_columns(rules)
    )


def run_rankings(
    graph: Graph, rules: RankRules, initial_ranks: Mapping[str, Column], iterations: int
) -> DataFrame:
    """Return ``(id, page, *rankings)`` after the given number of iterations.

    ``initial_ranks`` holds expressions over the node columns. All rankings share each pass over the
    edges.
    """
    ranks = graph.nodes.withColumns(dict(initial_ranks))
    if iterations == 0:
        return ranks.select("id", "page", *rules)
    with held_links(graph.edges, graph.sending) as links:
        first_step = make_rank_step(links, {name: F.col(name) for name in rules})
        contributions = first_step(ranks.select("id", *rules))
        contributions = iterate(
            make_credit_step(links, rules), contributions, iterations - 1
        )
        ranks = compute_ranks_from_credit(graph.nodes, contributions, rules)
        return checkpoint(ranks.select("id", "page", *rules))


def _build_rank_columns(rules: RankRules) -> dict[str, Column]:
    return {name: rule.apply(F.col(name)) for name, rule in rules.items()}
