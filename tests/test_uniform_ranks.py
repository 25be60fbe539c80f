"""Test that block-partitioned PageRank for large graphs matches the reference implementation."""

import pytest

from lexigraph.operators.links import uniform_ranks
from lexigraph.operators.links.graph import build_graph_from_adjacency
from lexigraph.operators.links.pagerank import page_ranks
from tests import brute_force
from tests.calls import spy_on
from tests.frames import adjacency, collect_by_key
from tests.test_plan_shapes import operators


def test_block_pagerank_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(uniform_ranks, "BLOCKS_FROM_EDGES", 1)
    monkeypatch.setattr("lexigraph.plans.blocks.BLOCK_LINKS", 30)
    block_flow_calls = spy_on(monkeypatch, uniform_ranks, "block_flow")
    lines = [
        *brute_force.generate_adjacency_lines(seed=8, n_pages=50, most_links=3),
        "alone",
        "s0/0\tz\tz",
    ]
    expected = brute_force.pagerank(lines, iterations=13)
    result = page_ranks(adjacency(spark, lines), iterations=13)
    assert (
        collect_by_key(result) == pytest.approx(expected, rel=1e-12)
        and len(block_flow_calls) == 1
    )


def test_adjacency_lists_are_not_shuffled_when_pages_are_unique(spark):
    graph = build_graph_from_adjacency(adjacency(spark, ["a\tb\tb", "b\tc"]))
    assert "Exchange" not in operators(graph.edges) and graph.edges.count() == 3
