"""Test the file-based jobs through the command-line interface."""

import pytest

from lexigraph.cli import main
from tests import brute_force
from tests.frames import read_part_files, read_output_lines, write_text_file

GRAPH = ["A\tB\tB\tC", "B\tB\tX", "", "C", "D\tA", "D\tB"]


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args])


@pytest.fixture
def graph(tmp_path):
    return write_text_file(tmp_path / "graph", "\n".join(GRAPH))


def assert_ranking(output_dir, iterations=10, damping=0.85):
    expected = brute_force.pagerank(GRAPH, iterations, damping)
    ranking = [line.split("\t") for line in read_output_lines(output_dir)]
    assert [page for _, page in ranking] == sorted(
        expected, key=lambda p: (-expected[p], p)
    )
    assert {page: float(rank) for rank, page in ranking} == pytest.approx(expected)


def test_common_words(run, tmp_path):
    left = write_text_file(tmp_path / "left", 'the cat "dog"\r\ncat\rfish')
    right = write_text_file(tmp_path / "right", '"dog" the cat cat cat\n')
    stopwords = write_text_file(tmp_path / "stop", "the\r\n")
    outputs = tmp_path / "counts", tmp_path / "ranked"
    assert run("common-words", left, right, *outputs, "--stop-list", stopwords) == 0
    assert read_output_lines(outputs[0]) == ['"dog"\t1', "cat\t2"]
    assert read_output_lines(outputs[1]) == ["2\tcat", '1\t"dog"']


def test_counting_and_sorting_as_separate_commands(run, tmp_path):
    text = write_text_file(tmp_path / "text", "a b b")
    old_counts = write_text_file(tmp_path / "older", "a\t+05")
    assert run("count-words", text, text, tmp_path / "counts") == 0
    assert run("sort-counts", tmp_path / "counts", old_counts, tmp_path / "ranked") == 0
    assert read_output_lines(tmp_path / "ranked") == ["5\ta", "2\tb", "1\ta"]


def test_sort_spreads_duplicate_lines_across_partitions(run, tmp_path, as_if_large):
    assert (
        run(
            "sort-counts",
            write_text_file(tmp_path / "in", "a\t1\n" * 400),
            tmp_path / "out",
        )
        == 0
    )
    assert read_output_lines(tmp_path / "out") == ["1\ta"] * 400
    assert max(map(len, read_part_files(tmp_path / "out"))) < 200


def test_pagerank(run, graph, tmp_path):
    assert run("pagerank", graph, tmp_path / "ranked") == 0
    assert_ranking(tmp_path / "ranked")


def test_resume_continues_from_last_complete_state(run, graph, tmp_path):
    run_dir = tmp_path / "run"
    assert run("seed", graph, run_dir, "--damping", 0.5) == 0
    assert run("resume", run_dir, "--iterations", 2) == 0
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in run_dir.rglob("part-*")
    }

    # Simulate a changed input and a crash that leaves the next state partially written.
    write_text_file(tmp_path / "graph", "other\tgraph")
    (run_dir / "state-00003").mkdir()
    write_text_file(run_dir / "state-00003" / "part-00000", "A\t99.0\tB\n")

    assert (
        run("resume", run_dir, "--iterations", 3, "--ranked-folder", tmp_path / "third")
        == 0
    )
    assert_ranking(tmp_path / "third", iterations=3, damping=0.5)
    assert run("resume", run_dir, "--iterations", 4) == 0
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in original_mtimes.items()
    )
    assert run("sort-state", run_dir / "state-00004", tmp_path / "ranked") == 0
    assert_ranking(tmp_path / "ranked", iterations=4, damping=0.5)
    assert run("resume", run_dir, "--iterations", 3) == 1
    assert run("seed", graph, run_dir) == 1


def test_all_stages_starts_or_resumes_a_run(run, graph, tmp_path):
    def run_all_stages(output_name, *options):
        return run(
            "all-stages", graph, tmp_path / "run", tmp_path / output_name, *options
        )

    assert run_all_stages("early", "--iterations", 1) == 0
    assert run_all_stages("early", "--iterations", 2) == 1
    assert run_all_stages("late", "--iterations", 2, "--damping", 0.5) == 1
    assert run_all_stages("late", "--iterations", 2) == 0
    assert_ranking(tmp_path / "late", iterations=2)
    assert len(list((tmp_path / "run").iterdir())) == 3


def test_step_accepts_node_count_argument(run, tmp_path):
    state = write_text_file(tmp_path / "state", "A\t1\tB\n")
    assert run("step", state, tmp_path / "next", "--n-nodes", 2, "--damping", 0.5) == 0
    assert read_output_lines(tmp_path / "next") == ["A\t0.25\tB", "B\t0.75\t"]


@pytest.mark.parametrize("command", ["sort-counts", "sort-state", "step"])
def test_invalid_line_fails_job_unless_quarantined(run, tmp_path, command):
    input_path = write_text_file(tmp_path / "lines", "A\t1\nmade-up-bad-line\n")
    assert run(command, input_path, tmp_path / "out") == 1
    assert not (tmp_path / "out").exists()
    assert (
        run(command, input_path, tmp_path / "out", "--quarantine", tmp_path / "bad")
        == 0
    )
    assert len(read_output_lines(tmp_path / "out")) == 1


def test_invalid_paths_fail_before_writing_output(run, graph, tmp_path, capsys):
    new_dir = tmp_path / "new"
    missing_path = tmp_path / "missing"
    for args, expected_error in [
        (("pagerank", missing_path, new_dir), "does not exist"),
        (("pagerank", graph, tmp_path), "already exists"),
        (
            ("common-words", graph, missing_path, new_dir, tmp_path / "other"),
            "does not exist",
        ),
        (
            ("count-words", graph, graph, new_dir, "--stop-list", missing_path),
            "does not exist",
        ),
        (("common-words", graph, graph, new_dir, tmp_path), "already exists"),
        (("common-words", graph, graph, new_dir, new_dir / "inside"), "overlaps"),
        (("all-stages", missing_path, new_dir, tmp_path / "other"), "does not exist"),
        (("all-stages", graph, new_dir, new_dir / "inside"), "overlaps"),
        (("resume", new_dir), "no complete rank state"),
    ]:
        assert run(*args) == 1
        assert expected_error in capsys.readouterr().err
    assert [path.name for path in tmp_path.iterdir()] == ["graph"]


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["common-words", "a", "b", "c"],
        ["pagerank", "a", "b", "c"],
        ["pagerank", "a", "b", "--iterations", "0"],
        ["pagerank", "a", "b", "--damping", "2"],
        ["query", "unknown", "a", "b"],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2


def test_named_query_writes_parquet(spark, run, tiny_tables, tmp_path):
    assert run("query", "common_words_top_k", tiny_tables, tmp_path / "top") == 0
    assert spark.read.parquet(f"{tmp_path}/top").count() == 20
