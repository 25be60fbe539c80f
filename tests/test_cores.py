"""Test core numbers from h-index iteration against a reference k-core peeling algorithm."""

from lexigraph.operators.links import cores
from lexigraph.plans import blocks
from tests import brute_force
from tests.calls import spy_on
from tests.frames import adjacency, collect_by_key


def assert_matches_reference_cores(spark, lines):
    expected = brute_force.compute_k_cores(brute_force.build_adjacency_lists(lines))
    assert (
        collect_by_key(cores.compute_core_numbers(adjacency(spark, lines))) == expected
    )


def test_crawl_graph_with_clique(spark, tiny_tables):
    clique = ["\t".join(f"member-{other}" for other in range(n, 40)) for n in range(40)]
    assert_matches_reference_cores(
        spark, brute_force.read_table_lines(tiny_tables, "adjacency_lines") + clique
    )


def test_edge_case_lines(spark, awkward_tables, as_if_large):
    assert_matches_reference_cores(
        spark, brute_force.read_table_lines(awkward_tables, "adjacency_lines")
    )


def test_long_chain_attached_to_cycle_converges_in_few_iterations(spark, monkeypatch):
    monkeypatch.setattr(cores, "_PLAIN_PHASES", 1)
    iterations = spy_on(monkeypatch, cores, "_lowered")
    lines = [f"chain-{n}\tchain-{n + 1}" for n in range(1_000)] + ["chain-1000\tring-0"]
    assert_matches_reference_cores(
        spark, lines + [f"ring-{n}\tring-{(n + 1) % 200}" for n in range(200)]
    )
    assert len(iterations) <= 20


def test_iteration_shuffles_block_messages_instead_of_one_row_per_page(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_LINKS", 500)
    iterations = spy_on(monkeypatch, cores, "_lowered")
    assert_matches_reference_cores(
        spark, brute_force.generate_adjacency_lines(seed=7, n_pages=200, most_links=6)
    )
    assert 2 < iterations[0].count() < 50


def test_empty_graph(spark):
    assert_matches_reference_cores(spark, [])
