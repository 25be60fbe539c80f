"""Community detection using a parallel variant of the Louvain method (Blondel et al., 2008).

Links are deduplicated and treated as undirected. Each page moves to the neighbouring community with
the highest modularity gain; each community is then collapsed into one node and the process repeats.

The edges of each level stay partitioned into blocks. A sweep sends a node's community and that
community's volume (total weighted degree) once to each block that holds one of its neighbours.
"""

from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.numbers import round_rank
from lexigraph.operators.links.graph import build_graph_from_adjacency
from lexigraph.operators.links.pagerank import compute_graph_ranks
from lexigraph.operators.links.passes import reverse_edges
from lexigraph.plans.blocks import (
    Arrays,
    Block,
    BlockGraph,
    MessageBatch,
    Marker,
    partition_ids_by_block,
    split_into_messages,
    held_blocks,
    downcast_unsigned,
    sum_weights_by_pair,
)
from lexigraph.plans.lineage import checkpoint, fresh_table, release_tables
from lexigraph.plans.skew import size_aware_join

# Percentage of nodes that may move per sweep. Moving all at once would make neighbours oscillate.
MOVING_PERCENT = 70

# A level has converged once the total modularity gain of all nodes' best moves is below this.
MIN_GAIN = 1e-3

# The job fails if a level has not converged after this many sweeps.
SWEEP_LIMIT = 1_000

_TIE_MARGIN = 1e-6


def detect_communities(adjacency: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Return ``(page, community, n_pages, best_page, best_rank)`` for every page.

    Each community is labelled with its first page in byte order, and ``best_page`` is the member
    with the highest PageRank. A higher ``resolution`` gives smaller communities. The result is
    deterministic.
    """
    graph = build_graph_from_adjacency(adjacency).with_stored_edges()
    links = (
        graph.edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    )
    groups = _run_louvain(
        checkpoint(links.withColumn("weight", F.lit(1).cast("long"))), resolution
    )
    pages = checkpoint(
        compute_graph_ranks(graph)
        .join(groups, "id", "left")
        .select("page", "rank", F.coalesce("group", "id").alias("group"))
    )
    top_page = F.min(F.struct(-round_rank("rank"), "page", "rank"))
    summary = pages.groupBy("group").agg(
        F.min("page").alias("community"),
        F.count("*").alias("n_pages"),
        top_page.page.alias("best_page"),
        top_page["rank"].alias("best_rank"),
    )
    return size_aware_join(pages.drop("rank"), checkpoint(summary), ["group"]).drop(
        "group"
    )


def _run_louvain(links: DataFrame, resolution: float) -> DataFrame:
    """Return the ``(id, group)`` assignment of every node in the ``(src, dst, weight)`` links."""
    edges = links.union(reverse_edges(links))
    total_volume = 2 * links.count()
    levels, n_edges = [], total_volume
    while True:
        with held_blocks(edges, n_edges) as blocks:
            release_tables(edges)
            state, n_sweeps = _move_nodes(blocks, resolution, max(total_volume, 1))
            levels.append(
                checkpoint(blocks.rows(state, _members, "id long, group long"))
            )
            if n_sweeps == 1:
                break
            edges = _build_community_edges(blocks, state)
        n_edges = edges.count()
    return reduce(_propagate_communities, reversed(levels))


def _propagate_communities(above: DataFrame, groups: DataFrame) -> DataFrame:
    """Map each node in ``groups`` to its parent community in the coarser level ``above``."""
    merged = size_aware_join(groups, above.toDF("group", "merged"), ["group"])
    return checkpoint(merged.select("id", F.col("merged").alias("group")))


def _build_community_edges(blocks: BlockGraph, state: DataFrame) -> DataFrame:
    """Aggregate edges by community pair. Intra-community edges collapse into one self-loop."""
    messages = blocks.step(
        state, lambda block, mail: MessageBatch(block.to_linkers(*mail.kept), mail.kept)
    )
    edges = blocks.rows(
        messages, _aggregate_community_edges, "src long, dst long, weight long"
    )
    return fresh_table(edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")))


def _move_nodes(
    blocks: BlockGraph, resolution: float, total_volume: int
) -> tuple[DataFrame, int]:
    """Run one level to convergence and return the community assignment state and sweep count."""
    messages = blocks.step(
        None,
        lambda block, _: _send_community_state(
            block, block.ids, _compute_weighted_degrees(block)
        ),
    )
    for sweep in range(SWEEP_LIMIT):
        move_fn = partial(_move, resolution / total_volume)
        state = checkpoint(
            blocks.step(messages, move_fn, marks=_make_move_marker(sweep))
        )
        if 2 * blocks.totals(state)[0] / total_volume < MIN_GAIN:
            return state, sweep + 1
        messages = blocks.step(
            blocks.step(state, _aggregate_volumes), _send_updated_communities
        )
    raise RuntimeError(f"the communities did not settle in {SWEEP_LIMIT} sweeps")


def _make_move_marker(sweep: int) -> Marker:
    return (
        lambda node: F.pmod(F.xxhash64(node, F.lit(sweep)), F.lit(100)) < MOVING_PERCENT
    )


def _compute_weighted_degrees(block: Block) -> np.ndarray:
    return block.sum_by_sender(block.weights)


def _send_community_state(
    block: Block, groups: np.ndarray, volumes: np.ndarray
) -> MessageBatch:
    state = groups, downcast_unsigned(volumes)
    return MessageBatch(block.to_linkers(*state), state)


def _move(penalty: float, block: Block, offers: MessageBatch) -> MessageBatch:
    """Move the marked nodes and send each community's partial volume to the block that owns it."""
    degrees = _compute_weighted_degrees(block)
    best_groups, gains = _find_best_communities(penalty, block, degrees, offers)
    groups = np.where(block.marks, best_groups, offers.kept[0])
    group_ids, inverse, bounds = partition_ids_by_block(groups, block.n_blocks)
    partial_volumes = np.zeros(len(group_ids), np.int64)
    np.add.at(partial_volumes, inverse, degrees)
    return MessageBatch(
        split_into_messages(bounds, group_ids, downcast_unsigned(partial_volumes)),
        [groups],
        [gains.sum()],
    )


def _find_best_communities(
    penalty: float, block: Block, degrees: np.ndarray, offers: MessageBatch
) -> Arrays:
    """Return each node's best community, scored by edge weight and volume, and the move's gain."""
    nodes, (groups, volumes) = np.arange(len(block.ids)), offers.kept
    codes, group_ids = pd.factorize(np.concatenate([groups, offers.gathered(0)]))
    volume_by_code = np.empty(len(group_ids), np.int64)
    volume_by_code[codes] = np.concatenate([volumes, offers.gathered(1)])
    # Always include the node's current community as a candidate, excluding its self-loop weight.
    node, code, weight = sum_weights_by_pair(
        np.concatenate([nodes, block.on_links(nodes)]),
        np.concatenate([codes[nodes], codes[len(nodes) :][block.targets]]),
        np.concatenate([-block.loops, block.weights]),
    )
    is_current = code == codes[node]
    degree = degrees[node]
    group = group_ids[code]
    volume = volume_by_code[code]
    gain = weight - penalty * degree * (volume - is_current * degree)
    # Break ties independently of row order: prefer the current community, then the highest id.
    score = gain + np.where(is_current, 1.0, group / 2.0**63) * _TIE_MARGIN
    # To stop two singletons from swapping, only the smaller (by degree, then id) may move.
    is_allowed = (
        is_current
        | (volume > degree)
        | ((volume == degree) & (group > block.ids[node]))
    )
    score[(volumes == degrees)[node] & ~is_allowed] = -np.inf
    best_idx = np.flatnonzero(
        score == np.maximum.reduceat(score, node.searchsorted(nodes))[node]
    )
    best_idx = best_idx[node[best_idx].searchsorted(nodes)]
    return group[best_idx], gain[best_idx] - gain[is_current]


def _aggregate_volumes(block: Block, mail: MessageBatch) -> MessageBatch:
    """Sum the partial volumes and reply to each sender with the totals for its communities."""
    volumes = np.zeros(len(block.ids), np.uint64)
    indices = {
        sender: block.ids.searchsorted(group_ids)
        for sender, (group_ids, _) in mail.letters.items()
    }
    for sender, (_, partial_volumes) in mail.letters.items():
        volumes[indices[sender]] += partial_volumes
    return MessageBatch(
        {sender: [downcast_unsigned(volumes[idx])] for sender, idx in indices.items()},
        mail.kept,
    )


def _send_updated_communities(block: Block, answers: MessageBatch) -> MessageBatch:
    (groups,) = answers.kept
    _, inverse, _ = partition_ids_by_block(groups, block.n_blocks)
    return _send_community_state(block, groups, answers.gathered()[inverse])


def _members(block: Block, state: MessageBatch) -> Arrays:
    return block.ids, *state.kept


def _aggregate_community_edges(block: Block, told: MessageBatch) -> Arrays:
    codes, group_ids = pd.factorize(np.concatenate([*told.kept, told.gathered()]))
    src_codes, dst_codes = np.split(codes, [len(block.ids)])
    src, dst, weights = sum_weights_by_pair(
        block.on_links(src_codes), dst_codes[block.targets], block.weights
    )
    return group_ids[src], group_ids[dst], weights
