"""Test that block iteration shuffles one message per block pair and matches single-block results."""

import numpy as np

from lexigraph.models import communities as louvain
from lexigraph.plans import blocks
from tests import brute_force
from tests.calls import spy_on
from tests.frames import adjacency, collect_by_key, create_df


def test_routes_sums_to_owner_blocks_and_values_to_source_blocks_with_empty_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_LINKS", 1)
    rows = [(0, 1, 2), (0, 1, 3), (-5, 1, 1), (2, 2, 7), (2, -4, 300)]

    def send_weights(block, _):
        sums = np.bincount(block.targets, block.weights)
        return blocks.MessageBatch(block.to_homes(sums), figures=[len(block.targets)])

    def reply_with_totals(block, messages):
        return blocks.MessageBatch(block.to_linkers(block.added_up(messages)))

    def build_columns(block, messages):
        return (
            block.ids,
            block.sum_by_sender(messages.gathered()[block.targets]),
            block.loops,
        )

    with blocks.held_blocks(
        create_df(spark, rows, "src long, dst long, n long"), 5
    ) as graph:
        sent = graph.step(None, send_weights).checkpoint()
        result = graph.rows(
            graph.step(sent, reply_with_totals),
            build_columns,
            "id long, seen double, loop long",
        )
        assert graph.totals(sent) == [4]
        assert collect_by_key(result) == {0: (6, 0), -5: (6, 0), 2: (307, 7)}


def test_louvain_shuffles_block_messages_instead_of_one_row_per_page(
    spark, monkeypatch
):
    links = adjacency(
        spark, brute_force.generate_adjacency_lines(seed=6, n_pages=40, most_links=4)
    )
    single_block_result = collect_by_key(
        louvain.detect_communities(links).drop("best_rank")
    )
    monkeypatch.setattr(blocks, "BLOCK_LINKS", 60)
    levels = spy_on(monkeypatch, louvain, "_move_nodes")
    assert (
        collect_by_key(louvain.detect_communities(links).drop("best_rank"))
        == single_block_result
    )
    assert 2 < levels[0][0].count() < len(single_block_result)
