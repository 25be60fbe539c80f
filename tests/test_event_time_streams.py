"""Micro-batch tests for the watermarked log, session windows, interval join and timers."""

from datetime import UTC, timedelta

import pytest

from lexigraph.sources.tables import FETCH_SCHEMA, SIGHTING_SCHEMA
from lexigraph.streaming.bursts import LinkBurstsJob
from lexigraph.streaming.confirmations import ConfirmedSightingsJob
from lexigraph.streaming.sighting_log import SightingLogJob
from lexigraph.streaming.silences import InactivePagesJob
from tests.frames import collect_by_key, collect_rows
from tests.small_tables import march_utc
from tests.streams import FileStreamSource, crash_before_commit, crash_before_publishing

TICK = timedelta(microseconds=1)


@pytest.fixture
def sightings(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "sightings", SIGHTING_SCHEMA)


@pytest.fixture
def fetches(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "fetches", FETCH_SCHEMA)


def test_log_is_append_only_with_constant_size_state_and_no_data_loss(
    sightings, tmp_path
):
    def create_job():
        return SightingLogJob(sightings.stream, f"{tmp_path}/job")

    def read_batch_files():
        return {
            path: path.read_bytes() for path in tmp_path.glob("job/batches/*/*/part-*")
        }

    first_batch = [
        (1, march_utc(3), "a", "b"),
        (2, march_utc(2), "a", "b"),
        (3, march_utc(2) - TICK, "a", "a"),
    ]
    first_batch += [(4, march_utc(28), "a b", "c"), (6, None, "a", "b")]
    assert create_job().result().isEmpty()
    sightings.send(*first_batch, first_batch[0])
    crash_before_commit(create_job())
    files_before = read_batch_files()

    sightings.send(
        *first_batch, (5, march_utc(27), "never", "sent"), (7, march_utc(1), "a", "b")
    )
    sightings.send((9, march_utc(2), "a", "b"), (8, march_utc(4), "a", "b"))
    job = create_job()
    job.catch_up()
    assert sorted(row.pair_id for row in job.log().collect()) == [1, 2, 8]
    rejected = collect_by_key(job.set_aside().select("pair_id", "status"))
    assert rejected == {3: "late", 4: "invalid", 6: "invalid", 7: "late", 9: "late"}
    assert [row.pair_id for row in job.out_of_order().collect()] == [5]
    assert job.state() == {
        "last_id": 9,
        "latest_time": march_utc(4).timestamp() * 10**6,
    }
    assert files_before and files_before.items() < read_batch_files().items()
    assert not list(tmp_path.glob("job/progress/state/*"))


def test_late_sighting_merges_two_bursts_after_crash(sightings, tmp_path):
    def make_sighting(pair_id, minute):
        return pair_id, march_utc(1) + timedelta(minutes=minute), "a", "x"

    def collect_bursts(job):
        return sorted(
            (
                *(
                    (time.astimezone(UTC) - march_utc(1)).seconds // 60
                    for time in times
                ),
                n_sightings,
            )
            for _, *times, n_sightings in collect_rows(job.result())
        )

    sightings.send(
        make_sighting(1, 10),
        make_sighting(2, 70),
        make_sighting(3, 75),
        make_sighting(4, 200),
    )
    crash_before_commit(LinkBurstsJob(sightings.stream, f"{tmp_path}/job"))
    job = LinkBurstsJob(sightings.stream, f"{tmp_path}/job")
    assert collect_bursts(job) == [(10, 10, 1), (70, 75, 2), (200, 200, 1)]
    sightings.send(make_sighting(5, 40), make_sighting(6, 190), make_sighting(2, 70))
    job.catch_up()
    assert collect_bursts(job) == [(10, 75, 4), (190, 200, 2)]


def test_sightings_join_fetches_regardless_of_arrival_order(
    sightings, fetches, tmp_path
):
    def create_job():
        return ConfirmedSightingsJob(
            sightings.stream, fetches.stream, f"{tmp_path}/job"
        )

    def collect_statuses():
        return collect_by_key(
            create_job().result().select("pair_id", "status", "n_checks")
        )

    early_fetch = (1, march_utc(21), None, "b x")
    sightings.send(
        (1, march_utc(2), "a", "x"),
        (2, march_utc(2), "a", "y"),
        (3, march_utc(9), "a", "x"),
    )
    fetches.send(early_fetch, (2, march_utc(2), True, "a x y"))
    crash_before_commit(create_job())
    assert collect_statuses() == {
        1: ("refuted", 1),
        2: ("refuted", 1),
        3: ("unchecked", 0),
    }

    sightings.send((4, march_utc(20), "b", "x"), (1, march_utc(2), "a", "x"))
    fetches.send(
        early_fetch,
        (3, march_utc(3), False, "a x"),
        (4, march_utc(3) + TICK, False, "a y"),
    )
    crash_before_publishing(create_job())
    create_job().catch_up()
    confirmed = {1: ("confirmed", 2), 4: ("confirmed", 1)}
    assert collect_statuses() == confirmed | {2: ("refuted", 2), 3: ("unchecked", 0)}


def test_alerts_fire_exactly_once_across_crashes_and_are_updated_by_late_fetches(
    fetches, tmp_path
):
    def create_job():
        return InactivePagesJob(fetches.stream, f"{tmp_path}/job")

    pages = ["quiet", "resumes", "was-fetched", "vanished", "gone"]
    initial_fetches = [
        (n, march_utc(1), page == "gone", page) for n, page in enumerate(pages)
    ]
    fetches.send(*initial_fetches, (5, march_utc(8), None, "clock"))
    create_job().catch_up()
    fetches.send((6, march_utc(8) + TICK, None, "clock"))
    crash_before_publishing(create_job())
    crash_before_commit(create_job())

    late_fetches = [
        (7, march_utc(8), True, "was-fetched"),
        (8, march_utc(1), True, "vanished"),
    ]
    fetches.send(*initial_fetches, *late_fetches, (9, march_utc(10), None, "resumes"))
    job = create_job()
    job.catch_up()
    assert sorted(collect_rows(job.events().select("version", "event", "page"))) == [
        *((1, "raised", page) for page in sorted(pages[:4])),
        (2, "corrected", "resumes"),
        (2, "withdrawn", "vanished"),
        (2, "withdrawn", "was-fetched"),
    ]
    resumed_at = {row.page: row.resumed_at for row in job.result().collect()}
    assert resumed_at.pop("resumes").astimezone(UTC) == march_utc(
        10
    ) and resumed_at == {"quiet": None}
