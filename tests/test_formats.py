"""Tests for the text format readers and writers. The malformed lines are synthetic."""

import gzip

import pytest
from pyspark.errors import AnalysisException, PySparkException

import lexigraph
from lexigraph.plans.settings import session_settings
from lexigraph.sources.ranked_files import (
    RANKED_WORDS_SCHEMA,
    read_ranked_with_positions,
)
from tests.frames import (
    read_part_files,
    create_df,
    read_output_lines,
    collect_rows,
    write_text_file,
)

STATE_SCHEMA = "page string, rank double, links array<string>"


def test_read_lines_handles_mixed_line_endings_and_bom(spark, tmp_path):
    path = write_text_file(tmp_path / "text", "\ufeffa\r\nb\rc\n\nd")
    assert [row.text for row in lexigraph.read_lines(spark, path).collect()] == [
        *"abc",
        "",
        "d",
    ]


def test_read_lines_supports_directories_globs_and_gzip(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    write_text_file(tmp_path / "one.txt", "a\n")
    write_text_file(tmp_path / "_SUCCESS", "not data\n")
    (tmp_path / "deep" / "two.gz").write_bytes(gzip.compress(b"b\n"))
    assert sorted(collect_rows(lexigraph.read_lines(spark, str(tmp_path)))) == [
        ("a",),
        ("b",),
    ]
    assert collect_rows(lexigraph.read_lines(spark, f"{tmp_path}/*.txt")) == [("a",)]


def test_read_stopwords_preserves_whitespace_and_case(spark, tmp_path):
    path = write_text_file(tmp_path / "stop", "the\nthe\nThe\nof \n")
    assert sorted(collect_rows(lexigraph.read_stopwords(spark, path))) == [
        ("The",),
        ("of ",),
        ("the",),
    ]
    with pytest.raises(FileNotFoundError):
        lexigraph.read_stopwords(spark, f"{tmp_path}/missing")


def test_read_and_write_adjacency(spark, tmp_path):
    path = write_text_file(
        tmp_path / "graph", "A\tB\t\nA\t\tB\n A B\n \t\n1\t01\t1\nZ\n"
    )
    expected = [*[("A", ["B"])] * 3, ("1", ["01", "1"]), ("Z", [])]
    adjacency_df = lexigraph.read_adjacency(spark, path)
    assert collect_rows(adjacency_df) == expected
    lexigraph.write_adjacency(adjacency_df, f"{tmp_path}/copy")
    assert read_output_lines(tmp_path / "copy") == [*["A\tB"] * 3, "1\t01\t1", "Z"]


@pytest.mark.parametrize(
    ("read", "line", "reason"),
    [
        (lexigraph.read_counts, "cat", "no_tab"),
        (lexigraph.read_counts, "cat\tx", "not_integer"),
        (lexigraph.read_counts, f"cat\t{2**63}", "overflow"),
        (lexigraph.read_rank_state, " ", "blank"),
        (lexigraph.read_rank_state, "A", "no_rank"),
        (lexigraph.read_rank_state, "A\tInfinity", "not_finite"),
        (lexigraph.read_rank_state, "A\tB", "not_number"),
    ],
)
def test_invalid_line_raises_or_is_quarantined(spark, tmp_path, read, line, reason):
    path = write_text_file(tmp_path / "lines", f"good\t2\n{line}\n")
    with pytest.raises(PySparkException, match=reason):
        read(spark, path).count()
    assert [row[:2] for row in collect_rows(read(spark, path, f"{tmp_path}/bad"))] == [
        ("good", 2)
    ]
    assert collect_rows(spark.read.parquet(f"{tmp_path}/bad")) == [
        (f"file:{path}", line, reason)
    ]


def test_rank_state_is_sorted_by_page_and_round_trips(spark, tmp_path):
    rows = [
        ("B", 1.0, ['"x"', "B", '"x"']),
        ("A", 0.0001, []),
        ("C", 0.1 + 0.2, ["\\"]),
    ]
    lexigraph.write_rank_state(
        create_df(spark, rows, STATE_SCHEMA).coalesce(1), f"{tmp_path}/state"
    )
    expected = ["A\t1.0E-4\t", 'B\t1.0\t"x"\tB\t"x"', "C\t0.30000000000000004\t\\"]
    assert read_output_lines(tmp_path / "state") == expected
    assert collect_rows(
        lexigraph.read_rank_state(spark, f"{tmp_path}/state")
    ) == sorted(rows)


def test_write_counts_sorts_each_part_file_bytewise(spark, tmp_path):
    rows = [(f"{letter}{i}", i) for i in range(8) for letter in 'a"Z\uff5e\U00010400']
    counts_df = create_df(spark, rows, "word string, n long").repartition(3)
    lexigraph.write_counts(counts_df, f"{tmp_path}/counts")
    part_files = read_part_files(tmp_path / "counts")
    assert len(part_files) == 3 and all(
        lines == sorted(lines, key=str.encode) for lines in part_files
    )
    assert sorted(
        collect_rows(lexigraph.read_counts(spark, f"{tmp_path}/counts"))
    ) == sorted(rows)


def test_words_starting_with_bom_round_trip(spark, tmp_path):
    rows = [("\ufeffa", 1), ("\ufeffb", 2)]
    lexigraph.write_counts(
        create_df(spark, rows, "word string, n long").coalesce(1), f"{tmp_path}/c"
    )
    assert collect_rows(lexigraph.read_counts(spark, f"{tmp_path}/c")) == rows


def test_ranking_is_sorted_and_numbered_across_files_and_splits(
    spark, tmp_path, as_if_large
):
    rows = [(i * 7 % 13 - 3, f"word {i}") for i in range(300)]
    lexigraph.write_ranked(
        create_df(spark, rows, "n long, word string"), f"{tmp_path}/ranked"
    )
    rows.sort(key=lambda row: (-row[0], row[1]))
    assert len(read_part_files(tmp_path / "ranked")) > 1
    assert read_output_lines(tmp_path / "ranked") == [
        f"{n}\t{word}" for n, word in rows
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 300}):
        numbered_rows = collect_rows(
            read_ranked_with_positions(spark, f"{tmp_path}/ranked", RANKED_WORDS_SCHEMA)
        )
    assert sorted(numbered_rows) == [(i, *row) for i, row in enumerate(rows, start=1)]


@pytest.mark.parametrize(
    "write",
    [lexigraph.write_counts, lexigraph.write_ranked, lexigraph.write_rank_state],
)
def test_writers_raise_if_output_path_exists(spark, tmp_path, write):
    df = create_df(
        spark, [(1, "w", "A", 1.0, [])], f"n long, word string, {STATE_SCHEMA}"
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write(df, str(tmp_path))
