"""Test streaming jobs across micro-batches and crash recovery."""

import pytest

from lexigraph.sources.tables import CORPUS_SCHEMA, FETCH_SCHEMA, SIGHTING_SCHEMA
from lexigraph.streaming.copies import deduplicate_stream
from lexigraph.streaming.job import TableUpsertJob
from lexigraph.streaming.recrawls import RankRefreshJob, latest_adjacency_job
from lexigraph.streaming.sightings import NewInlinksJob, hourly_inlinks_job
from lexigraph.streaming.words import (
    common_words_job,
    daily_common_words_job,
    first_shared_job,
)
from tests import brute_force
from tests.frames import adjacency, collect_by_key, create_df, collect_rows
from tests.small_tables import march_utc
from tests.streams import FileStreamSource, crash_before_commit


@pytest.fixture
def corpora(spark, tmp_path):
    return [
        FileStreamSource(spark, tmp_path / side, CORPUS_SCHEMA)
        for side in ("left", "right")
    ]


def test_word_counts_recover_from_crash_without_double_counting(corpora, tmp_path):
    left, right = corpora

    def create_job():
        return common_words_job(left.stream, right.stream, None, f"{tmp_path}/job")

    left.send((1, None, None, "a a b"))
    right.send((1, None, None, "a"))
    crash_before_commit(create_job())
    assert collect_by_key(create_job().result()) == {"a": (2, 1, 1)}
    right.send((2, None, None, "a b"))
    create_job().catch_up()
    assert collect_by_key(create_job().result()) == {"a": (2, 2, 2), "b": (1, 1, 1)}


def test_daily_counts_include_late_data_and_ignore_redelivery(corpora, tmp_path):
    left, right = corpora
    job = daily_common_words_job(left.stream, right.stream, None, f"{tmp_path}/job")
    left.send((1, None, march_utc(1), "a"), (2, None, march_utc(28), "later"))
    right.send((1, None, march_utc(1), "a a a a"))
    query = job.start()
    try:
        query.processAllAvailable()
        assert collect_rows(job.result()) == [(march_utc(1).date(), "a", 1)]
        left.send((1, None, march_utc(1), "a"), (3, None, march_utc(1), "a"))
        query.processAllAvailable()
        assert collect_rows(job.result()) == [(march_utc(1).date(), "a", 2)]
    finally:
        query.stop()


def test_out_of_order_line_updates_first_side(corpora, tmp_path):
    left, right = corpora
    job = first_shared_job(left.stream, right.stream, None, f"{tmp_path}/job")
    left.send((1, None, march_utc(2), "a"))
    for day, first_side in ((3, "left"), (1, "right")):
        right.send((day, None, march_utc(day), "a"))
        job.catch_up()
        assert collect_by_key(job.result().select("word", "first_side")) == {
            "a": first_side
        }


def test_new_inlinks_are_added_exactly_once_after_crash(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "links", SIGHTING_SCHEMA)
    state = create_df(
        spark, [("a", 0.5, ["old"])], "page string, rank double, links array<string>"
    )

    def create_job():
        return NewInlinksJob(source.stream, state, f"{tmp_path}/job")

    source.send((1, None, "a", "old"), (2, None, "a", "x"), (3, None, "x", "x"))
    crash_before_commit(create_job())
    source.send((4, None, "a", "x"), (5, None, "unranked", "x"))
    job = create_job()
    job.catch_up()
    assert collect_by_key(job.result()) == {"x": (2, 0.5)}


def test_hourly_inlinks_count_sightings_exactly_once_after_crash(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "links", SIGHTING_SCHEMA)
    source.send((1, march_utc(1), "a", "x"), (2, march_utc(1), "a", "x"))
    crash_before_commit(hourly_inlinks_job(source.stream, f"{tmp_path}/job"))
    source.send((1, march_utc(1), "a", "x"), (3, march_utc(1), "b", "x"))
    job = hourly_inlinks_job(source.stream, f"{tmp_path}/job")
    job.catch_up()
    assert collect_by_key(job.result().drop("hour_start")) == {"x": (3, 2)}


def test_latest_fetch_is_retained_after_crash(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "fetches", FETCH_SCHEMA)
    source.send((2, march_utc(2), None, "a\tnew"))
    crash_before_commit(latest_adjacency_job(source.stream, f"{tmp_path}/job"))
    source.send((1, march_utc(1), False, "a\told"), (2, march_utc(2), None, "a\tnew"))
    job = latest_adjacency_job(source.stream, f"{tmp_path}/job")
    job.catch_up()
    assert collect_by_key(job.result()) == {"a": (2, False, ["new"], 2)}


def test_rank_refresh_does_not_modify_caller_session_conf(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "fetches", FETCH_SCHEMA)
    source.send((1, march_utc(1), False, "b\ta"))
    original_conf = spark.conf.getAll
    job = RankRefreshJob(source.stream, adjacency(spark, ["a\tb"]), f"{tmp_path}/job")
    query = job.start(state_rows=1, availableNow=True)
    while not query.awaitTermination(0.05):
        assert spark.conf.getAll == original_conf
    assert spark.conf.getAll == original_conf and job.result().count() == 2


def test_most_duplicates_are_dropped_before_state_store(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "rows", "id long")
    source.send(*[(2**62,)] * 5_000, (2**62 + 1,), (None,))
    job = TableUpsertJob(deduplicate_stream(source.stream), f"{tmp_path}/job", ["id"])
    query = job.start(availableNow=True)
    query.awaitTermination()
    assert set(collect_rows(job.result())) == {(2**62,), (2**62 + 1,), (None,)}
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 5
    )


def test_each_batch_publishes_complete_ranking(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "fetches", FETCH_SCHEMA)

    def create_job():
        return RankRefreshJob(
            source.stream, adjacency(spark, ["a\tb", "b\ta"]), f"{tmp_path}/job"
        )

    source.send((2, march_utc(2), True, "b"))
    crash_before_commit(create_job())
    assert collect_by_key(create_job().result()) == pytest.approx(
        brute_force.pagerank(["a\tb"])
    )
    source.send((1, march_utc(1), False, "b\ta"), (3, None, None, "c\ta"))
    job = create_job()
    job.catch_up()
    assert collect_by_key(job.result()) == pytest.approx(
        brute_force.pagerank(["a\tb", "c\ta"])
    )
    assert list(job.rankings.complete()) == [1, 2]
