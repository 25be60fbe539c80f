"""PageRank iteration on block-partitioned edges. Each pass shuffles partial sums without ids."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from lexigraph.operators.links.flow import get_restart_probability
from lexigraph.operators.links.graph import Graph
from lexigraph.plans.blocks import (
    Arrays,
    Block,
    BlockGraph,
    MessageBatch,
    held_blocks,
    lookup_values,
)


@dataclass(frozen=True)
class BlockRankPropagator:
    """Iterates ``rank = base + damping * received``, passing rank contributions as messages."""

    blocks: BlockGraph
    base: float
    damping: float

    def first_pass(self, ranks: DataFrame) -> DataFrame:
        """Return the contributions sent by pages with the given initial ``(id, rank)``."""
        return self.blocks.step(
            self.blocks.with_values(None, ranks), _send_initial_ranks
        )

    def next_pass(self, mail: DataFrame | None) -> DataFrame:
        """Update the ranks from the incoming messages, if any, and return the new contributions."""
        return self.blocks.step(
            mail, partial(_send_updated_ranks, self.base, self.damping)
        )

    def pass_gains_on(self, precision: float, mail: DataFrame) -> DataFrame:
        """Propagate rank deltas one hop, like ``next_pass`` but without the base term.

        Sums are rounded to a unit of at most ``precision`` times the minimum rank. As the deltas
        shrink they need fewer significant digits, which makes the messages smaller.
        """
        unit = math.ldexp(0.5, math.frexp(self.base * precision)[1])
        return self.blocks.step(mail, partial(_send_rank_deltas, unit, self.damping))

    def credit(self, mail: DataFrame) -> DataFrame:
        """Return ``(id, rank)`` with the total contribution per link target, partitioned by id."""
        return self.blocks.rows(
            mail, _sum_received, "id long, rank double"
        ).repartition("id")


@contextmanager
def block_flow(
    graph: Graph, n_nodes: int, damping: float
) -> Iterator[BlockRankPropagator]:
    """Persist the graph as blocks for uniform PageRank. Checkpoint the result before exiting."""
    base = get_restart_probability(damping) / max(n_nodes, 1)
    with held_blocks(
        graph.edges.select("src", "dst", "share"), graph.n_edges
    ) as blocks:
        yield BlockRankPropagator(blocks, base, damping)


def _sum_received(block: Block, mail: MessageBatch) -> Arrays:
    return block.linked, block.added_up(mail)


def _send_initial_ranks(block: Block, mail: MessageBatch) -> MessageBatch:
    return _send_contributions(block, lookup_values(block.ids, *mail.given))


def _send_updated_ranks(
    base: float, damping: float, block: Block, mail: MessageBatch
) -> MessageBatch:
    return _send_contributions(
        block, base + damping * lookup_values(block.ids, *_sum_received(block, mail))
    )


def _send_rank_deltas(
    unit: float, damping: float, block: Block, mail: MessageBatch
) -> MessageBatch:
    deltas = damping * lookup_values(block.ids, *_sum_received(block, mail))
    return MessageBatch(
        block.to_homes(np.rint(_sum_contributions(block, deltas) / unit) * unit)
    )


def _send_contributions(block: Block, ranks: np.ndarray) -> MessageBatch:
    return MessageBatch(block.to_homes(_sum_contributions(block, ranks)))


def _sum_contributions(block: Block, ranks: np.ndarray) -> np.ndarray:
    return np.bincount(block.targets, block.on_links(ranks) * block.weights)
