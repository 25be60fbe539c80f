"""Test that merges into stored tables are idempotent and atomic."""

from lexigraph import read_adjacency
from lexigraph.jobs.link_lists import build_adjacency, write_inlink_lists
from lexigraph.jobs.stored_graph import StoredGraph
from lexigraph.jobs.word_totals import WordTotals
from lexigraph.sources import keyed_table
from lexigraph.sources.keyed_table import KeyedTable
from tests.frames import (
    adjacency,
    collect_by_key,
    create_df,
    read_output_lines,
    collect_rows,
)
from tests.small_tables import march_utc

COUNT_SCHEMA = "word string, n long"
FETCH_SCHEMA = "change_id long, fetched_at timestamp, gone boolean, page string, links array<string>"


def test_upsert_replaces_rows_and_is_idempotent_per_version(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "CHANGES_PER_SNAPSHOT", 2)
    table = KeyedTable(spark, str(tmp_path), COUNT_SCHEMA, ["word"])
    assert collect_rows(table.read()) == []
    for version in range(4):
        table.upsert(
            create_df(spark, [("all", version), (f"only {version}", 0)], COUNT_SCHEMA),
            version,
        )
    table.upsert(create_df(spark, [("all", 99)], COUNT_SCHEMA), 3)
    assert (tmp_path / "snapshot-00002").exists()
    assert collect_by_key(table.read()) == {
        "all": 3,
        "only 0": 0,
        "only 1": 0,
        "only 2": 0,
        "only 3": 0,
    }
    assert collect_by_key(table.read(before=2)) == {"all": 1, "only 0": 0, "only 1": 0}


def test_uncommitted_version_is_ignored_and_can_be_rewritten(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COUNT_SCHEMA, ["word"])
    create_df(spark, [("half-written", 1)], COUNT_SCHEMA).write.parquet(
        f"{tmp_path}/change-00000"
    )
    assert collect_rows(table.read()) == []
    table.upsert(create_df(spark, [("whole", 1)], COUNT_SCHEMA), 0)
    assert collect_rows(table.read()) == [("whole", 1)]


def test_word_totals_merge_is_idempotent_per_run(spark, tmp_path):
    runs = {"first": [("a", 1), ("a", 2), ("b", 5)], "second": [("a", 10), ("c", 1)]}
    for run in ("first", "second", "second", "first"):
        WordTotals(spark, str(tmp_path)).merge(
            create_df(spark, runs[run], COUNT_SCHEMA), run
        )
    totals = WordTotals(spark, str(tmp_path))
    assert totals.runs() == ["first", "second"]
    assert collect_by_key(totals.report()) == {
        "a": (3, 10, 13),
        "b": (5, 0, 5),
        "c": (0, 1, 1),
    }


def test_duplicate_or_stale_recrawl_is_ignored(spark, tmp_path):
    graph = StoredGraph(spark, str(tmp_path))
    graph.load(adjacency(spark, ["kept\tgone", "changed\tx", "gone\tx"]))
    recrawl = [
        (5, march_utc(2), None, "changed", ["y"]),
        (6, march_utc(2), True, "gone", []),
        (7, None, False, "new", []),
    ]
    stale_recrawl = [
        (8, march_utc(1), False, "gone", ["back"]),
        (4, march_utc(2), True, "changed", []),
    ]
    for fetches in (recrawl, recrawl, stale_recrawl):
        graph.merge(create_df(spark, fetches, FETCH_SCHEMA))
        assert graph.version() == 1
    assert collect_by_key(graph.pages()) == {
        "kept": (["gone"], "kept"),
        "changed": (["y"], "replaced"),
        "new": ([], "added"),
    }


def test_invalid_sightings_are_quarantined(spark, tmp_path):
    rows = [(1, "a", "c"), (1, "a", "c"), (2, "a", "c"), (3, "a", "b")]
    rows += [(4, "a ", "b"), (5, "a", "")]
    sightings = create_df(spark, rows, "pair_id long, src string, dst string")
    build_adjacency(sightings, f"{tmp_path}/graph", f"{tmp_path}/bad")
    assert sorted(read_output_lines(tmp_path / "graph")) == ["a\tb\tc\tc", "b", "c"]
    assert read_adjacency(spark, f"{tmp_path}/graph").count() == 3
    quarantined = spark.read.parquet(f"{tmp_path}/bad").select("pair_id", "reason")
    assert collect_by_key(quarantined) == {4: "bad_src", 5: "bad_dst"}


def test_inlink_lists_are_split_into_blocks(spark, tmp_path, as_if_large):
    links = adjacency(spark, [f"{page}\thub\thub" for page in "edcba"])
    write_inlink_lists(links, f"{tmp_path}/inlinks", block_size=2)
    assert sorted(read_output_lines(tmp_path / "inlinks")) == [
        "hub\ta\tb",
        "hub\tc\td",
        "hub\te",
    ]
