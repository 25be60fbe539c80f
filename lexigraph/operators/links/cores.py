"""K-core decomposition: nested subgraphs in which every page has at least k neighbours.

Each page's estimate starts at its degree and is repeatedly replaced by the h-index of its
neighbours' estimates. Estimates never increase and converge to the core numbers (Montresor et al.,
2013). The undirected edges stay in blocks, and each pass sends a page's estimate, a small integer,
once to every block that contains one of its neighbours.
"""

import itertools
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.arrays import stack_rows
from lexigraph.operators.links.components import find_component_leaders
from lexigraph.operators.links.graph import build_graph_from_adjacency
from lexigraph.operators.links.passes import STEPS_PER_CHECKPOINT, iterate
from lexigraph.plans.blocks import (
    Arrays,
    Block,
    BlockGraph,
    MessageBatch,
    held_blocks,
    lookup_values,
    downcast_unsigned,
)
from lexigraph.plans.lineage import checkpoint, fresh_table, release_tables
from lexigraph.plans.skew import size_aware_join

# Most graphs converge within this many phases. Otherwise, decrements are cascaded along long chains
# at this interval, which costs about as much as the phases in between.
_PLAIN_PHASES = 4

_STATE_SCHEMA = "id long, core long, before long, support long"


def compute_core_numbers(adjacency: DataFrame) -> DataFrame:
    """Return ``(page, core, n_core_neighbours)`` for every page.

    Two distinct pages are neighbours if either one's deduplicated link list contains the other.
    ``core`` is the largest k whose k-core contains the page, and ``n_core_neighbours`` counts its
    neighbours in that core. Both are 0 for an isolated page.
    """
    graph = build_graph_from_adjacency(adjacency)
    edges = graph.edges.select("src", "dst").filter(F.col("src") != F.col("dst"))
    both_directions = stack_rows(("src", "dst"), ("dst", "src")).alias("src", "dst")
    with held_blocks(
        edges.distinct().select(both_directions, F.lit(1)), 2 * graph.n_edges
    ) as blocks:
        messages = blocks.step(
            None, lambda block, _: _send_values(block, block.n_links)
        )
        for phase in itertools.count(1):
            messages = checkpoint(
                iterate(partial(_lowered, blocks), messages, STEPS_PER_CHECKPOINT)
            )
            if blocks.totals(messages) == [0]:
                break
            if phase % _PLAIN_PHASES == 0:
                messages = _cascade_core_decrements(blocks, messages)
        state = checkpoint(blocks.rows(messages, _compute_h_indices, _STATE_SCHEMA))
    page_cores = graph.named(state).select(
        "page", "core", F.col("support").alias("n_core_neighbours")
    )
    return page_cores.fillna(0)


def _lowered(ties: BlockGraph, told: DataFrame) -> DataFrame:
    """Run one h-index pass, reporting the number of decreased estimates in ``figures``."""

    def update_estimates(block: Block, messages: MessageBatch) -> MessageBatch:
        _, core, prev_core, _ = _compute_h_indices(block, messages)
        return _send_values(block, core)._replace(
            figures=[np.count_nonzero(core < prev_core)]
        )

    return ties.step(told, update_estimates)


def _send_values(block: Block, values: np.ndarray) -> MessageBatch:
    values = downcast_unsigned(values)
    return MessageBatch(block.to_linkers(values), [values])


def _compute_h_indices(block: Block, told: MessageBatch) -> Arrays:
    """Return ``(id, core, before, support)``; ``support`` counts neighbours at or above ``before``."""
    (prev_core,), neighbour_cores = told.kept, told.gathered().take(block.targets)
    support = block.sum_by_sender(neighbour_cores >= block.on_links(prev_core))
    needs_update = support < prev_core
    neighbour_cores = neighbour_cores[block.on_links(needs_update)].astype(np.int64)
    degrees = block.n_links[needs_update]
    page_index = np.repeat(np.arange(len(degrees)), degrees)
    sort_offsets = page_index * (neighbour_cores.max(initial=0) + 1)
    sorted_desc = sort_offsets - np.sort(sort_offsets - neighbour_cores)
    positions = (
        np.arange(len(neighbour_cores)) - (np.cumsum(degrees) - degrees)[page_index]
    )
    core = prev_core.copy()
    core[needs_update] = np.bincount(
        page_index[sorted_desc > positions], minlength=len(degrees)
    )
    return block.ids, core, prev_core, support


def _cascade_core_decrements(ties: BlockGraph, told: DataFrame) -> DataFrame:
    """Return the estimates after propagating each decrement along its whole chain.

    A page is critical if it has no surplus support, so its estimate drops as soon as a supporting
    neighbour's does. Connected critical pages with the same estimate therefore drop together, which
    regular passes would only discover one hop at a time.
    """
    decreased = fresh_table(
        ties.rows(told, _compute_h_indices, _STATE_SCHEMA).filter("core < before")
    )
    critical_edges = ties.rows(
        ties.step(told, _send_critical_nodes),
        _get_critical_edges,
        "src long, dst long, before long",
    )
    critical_edges = fresh_table(
        size_aware_join(
            critical_edges, decreased.select("before").distinct(), ["before"]
        )
    )
    critical_nodes = critical_edges.select(
        F.explode(F.array("src", "dst")).alias("id")
    ).distinct()
    components = checkpoint(
        find_component_leaders(
            checkpoint(critical_nodes), critical_edges.select("src", "dst")
        )
    )
    affected_components = checkpoint(
        components.join(decreased, "id").select("leader", "before").distinct()
    )
    affected_nodes = size_aware_join(components, affected_components, ["leader"])
    upper_bounds = fresh_table(
        affected_nodes.select("id", (F.col("before") - 1).alias("ceiling"))
    )
    told = checkpoint(
        ties.step(ties.with_values(told, upper_bounds), _send_capped_cores)
    )
    release_tables(decreased, critical_edges, upper_bounds)
    return told


def _send_critical_nodes(block: Block, told: MessageBatch) -> MessageBatch:
    """Send the estimates and ids of pages with no surplus support, and zeros for all others."""
    ids, _, prev_core, support = _compute_h_indices(block, told)
    is_critical = support <= prev_core
    return MessageBatch(
        block.to_linkers(prev_core * is_critical, ids * is_critical),
        [prev_core * is_critical],
    )


def _get_critical_edges(block: Block, told: MessageBatch) -> Arrays:
    src = block.on_links(block.ids)
    src_core = block.on_links(*told.kept)
    dst_core, dst = (told.gathered(column).take(block.targets) for column in range(2))
    is_critical = (src_core > 0) & (src_core == dst_core) & (src < dst)
    return src[is_critical], dst[is_critical], src_core[is_critical]


def _send_capped_cores(block: Block, told: MessageBatch) -> MessageBatch:
    ids, core, _, _ = _compute_h_indices(block, told)
    return _send_values(
        block, np.minimum(core, lookup_values(ids, *told.given, otherwise=core))
    )
