"""Test that stored runs shuffle adjacency lists only in the first iteration and compress state."""

import gzip

import pytest

from lexigraph.jobs import ranks
from lexigraph.plans import layout
from lexigraph.sources.link_files import read_rank_state
from tests import brute_force
from tests.frames import collect_by_key, write_text_file
from tests.test_plan_shapes import operators

ADJACENCY_LINES = ["a\tb\tc", "b\ta", "b\tc\ta", "d\ta"]


def test_later_iterations_shuffle_only_contributions(
    spark, tmp_path, as_if_large, monkeypatch
):
    step_results = []
    original_step = ranks.pagerank_step

    def record_step(*args, **kwargs):
        step_results.append(original_step(*args, **kwargs))
        return step_results[-1]

    monkeypatch.setattr(ranks, "pagerank_step", record_step)
    graph_path = write_text_file(tmp_path / "graph", "\n".join(ADJACENCY_LINES))
    run_dir = str(tmp_path / "run")
    ranks.run_all_stages(
        spark, graph_path, run_dir, str(tmp_path / "ranked"), iterations=3
    )
    assert [operators(df).count("Exchange") for df in step_results[1:]] == [1, 1]
    final_ranks = read_rank_state(
        spark, ranks.get_latest_state(spark, run_dir)[1]
    ).drop("links")
    assert collect_by_key(final_ranks) == pytest.approx(
        brute_force.pagerank(ADJACENCY_LINES, iterations=3)
    )


def test_each_resume_shuffles_adjacency_lists_once(
    spark, tmp_path, as_if_large, monkeypatch
):
    def count_list_shuffles(node):
        is_list_shuffle = (
            node.nodeName() == "Exchange" and "array" in node.schema().simpleString()
        )
        children = map(node.children().apply, range(node.children().size()))
        return is_list_shuffle + sum(map(count_list_shuffles, children))

    shuffle_counts = []
    original_checkpoint = layout.checkpoint

    def record_checkpoint(df):
        shuffle_counts.append(
            count_list_shuffles(df._jdf.queryExecution().executedPlan())
        )
        return original_checkpoint(df)

    monkeypatch.setattr(layout, "checkpoint", record_checkpoint)
    run_dir = str(tmp_path / "run")
    ranks.seed_run(
        spark, write_text_file(tmp_path / "graph", "\n".join(ADJACENCY_LINES)), run_dir
    )
    ranks.resume_run(spark, run_dir, iterations=2)
    ranks.resume_run(spark, run_dir, iterations=4)
    assert shuffle_counts == [1, 1]
    final_ranks = read_rank_state(
        spark, ranks.get_latest_state(spark, run_dir)[1]
    ).drop("links")
    assert collect_by_key(final_ranks) == pytest.approx(
        brute_force.pagerank(ADJACENCY_LINES, iterations=4)
    )


def test_state_is_written_as_gzipped_text(spark, tmp_path):
    ranks.seed_run(
        spark,
        write_text_file(tmp_path / "graph", ADJACENCY_LINES[0]),
        str(tmp_path / "run"),
    )
    parts = (tmp_path / "run" / "state-00000").glob("part-*")
    assert (
        b"".join(gzip.decompress(part.read_bytes()) for part in parts)
        == b"a\t1.0\tb\tc\n"
    )
