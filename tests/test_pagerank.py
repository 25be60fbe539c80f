"""Check PageRank and its variants against worked examples and a pure-Python reference."""

import pytest
from pyspark.sql import functions as F

from lexigraph import init_ranks, node_count, page_ranks, pagerank, pagerank_step
from lexigraph.operators.links import graph, passes, personalised, rank_variants
from lexigraph.plans import blocks
from tests import brute_force
from tests.calls import spy_on
from tests.frames import adjacency, collect_by_key, create_df, collect_rows

# Each example holds adjacency lines and the expected rank per page after 1 and 10 iterations.
EXAMPLES = {
    "closed graph": (
        ["A\tB\tC", "B\tC", "C\tA"],
        {
            "A": (0.9, 0.548873512328),
            "B": (0.475, 0.292345922314),
            "C": (1.325, 0.552529374039),
        },
    ),
    "ranks start at 1": (
        ["A\tB", "B\tA"],
        {"A": (0.925, 0.59843720217), "B": (0.925, 0.59843720217)},
    ),
    "repeated link, self-link, dead end and a page that is only linked to": (
        ["A\tB\tB\tC", "B\tB\tX", "C", "D\tA"],
        {
            "A": (0.8875, 0.069375),
            "B": (1.029166666667, 0.134485563794),
            "C": (0.320833333333, 0.05715625),
            "D": (0.0375, 0.0375),
            "X": (0.4625, 0.095173063794),
        },
    ),
    "both lines of a page send once, then its greatest list is kept": (
        ["A\tB", "A\tC", "C\tA"],
        {"A": (0.9, 0.464582936227), "B": (0.9, 0.05), "C": (0.9, 0.464582936227)},
    ),
    "the rank of a dead end is lost": (["A"], {"A": (0.15, 0.15)}),
}


def approx_ranks(ranks):
    return pytest.approx(ranks, abs=1e-11)


@pytest.mark.parametrize("example", EXAMPLES)
def test_worked_example(spark, example):
    lines, expected = EXAMPLES[example]
    links = adjacency(spark, lines)
    first_step = pagerank_step(init_ranks(links), node_count(links)).drop("links")
    assert collect_by_key(first_step) == approx_ranks(
        {page: ranks[0] for page, ranks in expected.items()}
    )
    ranking = collect_rows(pagerank(links))
    assert ranking == sorted(ranking, key=lambda row: (-row[0], row[1]))
    final_ranks = {page: rank for rank, page in ranking}
    assert final_ranks == approx_ranks(
        {page: ranks[1] for page, ranks in expected.items()}
    )


def test_empty_graph_returns_no_ranks(spark):
    assert collect_rows(pagerank(adjacency(spark, [None, " "]))) == []


def test_ignores_null_pages_lists_and_links(spark):
    rows = [("A", ["B", None]), ("B", None), (None, ["C"])]
    result = page_ranks(
        create_df(spark, rows, "page string, links array<string>"), iterations=2
    )
    assert collect_by_key(result) == approx_ranks(
        brute_force.pagerank(["A\tB", "B"], iterations=2)
    )


def test_custom_parameters_and_top_k(spark):
    ring = adjacency(spark, ["A\tB", "B\tC", "C\tA"])
    result = pagerank(ring, iterations=2, damping=0.5, initial_rank=3, k=2)
    assert collect_rows(result) == [(approx_ranks(1.0), "A"), (approx_ranks(1.0), "B")]


@pytest.mark.parametrize(
    "wrong", [{"iterations": 0}, {"damping": 1.5}, {"damping": -0.1}]
)
def test_rejects_invalid_parameters(spark, wrong):
    with pytest.raises(ValueError):
        pagerank(adjacency(spark, ["A"]), **wrong)


def test_skewed_graph_across_checkpoint_boundary(spark, as_if_large):
    lines = brute_force.generate_adjacency_lines(seed=1, n_pages=40, most_links=3)
    lines.append("\t".join(["s0/0", *[f"s{i % 7}/{i}" for i in range(40)] * 8]))
    expected = brute_force.pagerank(lines, iterations=13)
    assert collect_by_key(
        page_ranks(adjacency(spark, lines), iterations=13)
    ) == approx_ranks(expected)


def test_hash_collisions_do_not_merge_pages(spark, monkeypatch):
    def weak_hash(name, attempt):
        return F.pmod(F.xxhash64(F.lit(attempt), name), F.lit(200))

    monkeypatch.setattr(graph, "_name_hash", weak_hash)
    lines = brute_force.generate_adjacency_lines(seed=2, n_pages=60, most_links=3)
    pages_df = adjacency(spark, lines).select("page").distinct()
    assert pages_df.select(weak_hash("page", 0)).distinct().count() < pages_df.count()
    result = page_ranks(adjacency(spark, lines), iterations=3)
    assert collect_by_key(result) == approx_ranks(
        brute_force.pagerank(lines, iterations=3)
    )


def test_recovers_from_losing_all_shuffle_files(spark, monkeypatch):
    env = spark._jvm.org.apache.spark.SparkEnv.get()
    lost_executors = []

    def checkpoint_and_drop_shuffle_outputs(state):
        checkpointed_df = state.checkpoint()
        env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
        lost_executors.append(env.executorId())
        return checkpointed_df

    monkeypatch.setattr(passes, "STEPS_PER_CHECKPOINT", 3)
    monkeypatch.setattr(passes, "checkpoint", checkpoint_and_drop_shuffle_outputs)
    lines = brute_force.generate_adjacency_lines(seed=4, n_pages=30, most_links=3)
    assert collect_by_key(page_ranks(adjacency(spark, lines))) == approx_ranks(
        brute_force.pagerank(lines)
    )
    assert lost_executors


def test_does_not_leak_session_config_or_cached_rdds(spark):
    conf_before = spark.conf.getAll
    n_cached_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    page_ranks(adjacency(spark, ["A\tB"]), iterations=2)
    assert spark.conf.getAll == conf_before
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= n_cached_before


def test_converged_ranks_solve_the_linear_system(spark):
    lines = brute_force.generate_adjacency_lines(seed=3, n_pages=80, most_links=3)
    lines += [f"fan-{i}\tring-0" for i in range(200)]
    lines += [f"ring-{i}\tring-{(i + 1) % 7}" for i in range(7)]
    exact = (
        brute_force.compute_expected_visits(
            brute_force.build_adjacency_lists(lines)
        ).sum()
        * 0.15
        / len(lines)
    )
    result = rank_variants.compute_converged_ranks(adjacency(spark, lines))
    assert collect_by_key(result) == pytest.approx(exact.to_dict(), rel=1e-4)


def test_converged_ranks_use_block_messages_instead_of_per_page_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_LINKS", 100)
    iterate_results = spy_on(monkeypatch, rank_variants, "iterate")
    lines = [f"ring-{i}\tring-{(i + 1) % 90}\tleaf" for i in range(90)]
    ring_rank = 0.15 / 90 / (1 - 0.85 / 2)
    exact = {f"ring-{i}": ring_rank for i in range(90)} | {
        "leaf": 0.15 / 90 + 0.85 * 45 * ring_rank
    }
    result = rank_variants.compute_converged_ranks(adjacency(spark, lines))
    assert collect_by_key(result) == pytest.approx(exact, rel=1e-9)
    assert iterate_results[0].count() == 6


def test_raises_if_not_converged(spark):
    with pytest.raises(RuntimeError, match="did not converge"):
        rank_variants.compute_converged_ranks(
            adjacency(spark, ["A\tA", "B\tA"]), max_iterations=10
        )


def test_topic_ranks_stay_independent_when_topics_span_multiple_rows(spark):
    n_topics = 2 * personalised.TOPICS_PER_ROW + 1
    links = adjacency(spark, [f"{i}\tcentre" for i in range(n_topics)])
    rows = [(f"t{i}", str(i)) for i in range(n_topics)]
    seed_pages = create_df(spark, rows, "topic string, page string")
    result = personalised.compute_topic_ranks(links, seed_pages, iterations=2)
    assert {
        (topic, page): rank for topic, page, rank in collect_rows(result)
    } == approx_ranks(
        {(f"t{i}", str(i)): 0.15 for i in range(n_topics)}
        | {(f"t{i}", "centre"): 0.85 * 0.15 for i in range(n_topics)}
    )
