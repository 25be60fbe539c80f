"""Test that temporal joins and windows match brute-force results and spread hot keys over tasks."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from lexigraph.jobs.dated_lines import read_dated_lines, write_dated_lines
from lexigraph.operators.temporal.as_of import as_of_join
from lexigraph.operators.temporal.ranges import (
    find_candidate_pairs,
    count_between,
    range_join,
)
from lexigraph.operators.temporal.sessions import sessions
from lexigraph.plans import scans
from lexigraph.sources.link_files import parse_adjacency
from lexigraph.sources.tables import CORPUS_SCHEMA, FETCH_SCHEMA
from tests.calls import spy_on
from tests.frames import collect_by_key, create_df, collect_rows
from tests.small_tables import march_utc

pytestmark = pytest.mark.usefixtures("as_if_large")

POINT_SCHEMA = "key string, at long"
INTERVAL_SCHEMA = "key string, start long, end long"


def generate_rows(seed, n_rows, n_times):
    """Generate (key, *times) rows that include a hot key, ties, duplicates and nulls."""
    rng = random.Random(seed)
    keys = [*["hot"] * 6, "a", "b", f"only-{seed}", None]
    times = [*range(-20, 20), None, None]
    return [(rng.choice(keys), *rng.choices(times, k=n_times)) for _ in range(n_rows)]


def largest_slice(sliced):
    return max(Counter(row[-1] for row in collect_rows(sliced)).values())


@pytest.mark.parametrize(
    ("forward", "strict", "tolerance"),
    [(False, False, None), (False, True, 3), (True, False, 0), (True, True, None)],
)
def test_as_of_join(spark, forward, strict, tolerance):
    rows = generate_rows(1, 200, 1)
    versions = [(*row, n % 7) for n, row in enumerate(generate_rows(2, 60, 1))]

    def find_as_of_match(key, at):
        key_versions = [
            row for row in versions if row[0] == key and None not in (key, at, row[1])
        ]
        candidates = [
            ((since - at) * (1 if forward else -1), since, tie)
            for _, since, tie in key_versions
        ]
        candidates = [
            row
            for row in candidates
            if strict <= row[0] <= (99 if tolerance is None else tolerance)
        ]
        return min(candidates, key=lambda row: (row[0], -row[2]), default=(None,) * 3)[
            1:
        ]

    inputs = create_df(spark, rows, POINT_SCHEMA), create_df(
        spark, versions, "key string, since long, tie long"
    )
    options = {"forward": forward, "strict": strict, "tolerance": tolerance}
    joined = as_of_join(*inputs, ["key"], "at", "since", ties=["tie"], **options)
    assert Counter(collect_rows(joined)) == Counter(
        (*row, *find_as_of_match(*row)) for row in rows
    )


def test_fetch_is_forward_filled_across_hot_page_partitions(
    spark, tmp_path, monkeypatch
):
    partitioned_dfs = spy_on(monkeypatch, scans, "range_slices")
    lines = [
        (n, "hot", march_utc(2) + timedelta(seconds=n), None) for n in range(-1, 2_000)
    ]
    left = create_df(spark, lines, CORPUS_SCHEMA)
    right = create_df(spark, [(7, "other", march_utc(9), "text")] * 2, CORPUS_SCHEMA)
    rows = [
        (2, march_utc(2), None, "hot a a"),
        (1, march_utc(2), True, "hot"),
        (3, None, None, "hot"),
    ]
    fetches = parse_adjacency(create_df(spark, rows, FETCH_SCHEMA))
    output_dir = f"{tmp_path}/lines"
    write_dated_lines(left, right, fetches, output_dir)

    stored = read_dated_lines(spark, output_dir, ["hot"]).select(
        "line_id", "state", "n_links"
    )
    assert collect_by_key(stored) == {-1: ("unknown", None)} | dict.fromkeys(
        range(2_000), ("live", 2)
    )
    assert (
        read_dated_lines(spark, output_dir).count() == 2_002
        and largest_slice(partitioned_dfs[0]) < 800
    )
    with pytest.raises(FileExistsError):
        write_dated_lines(left, right, fetches, output_dir)


def test_as_of_join_on_dates_with_tolerance_and_no_join_keys(spark):
    points = create_df(spark, [(date(2025, 3, day),) for day in (1, 3, 4)], "at date")
    versions = create_df(spark, [(date(2025, 3, 2), "x")], "since date, name string")
    joined = as_of_join(
        points, versions, [], "at", "since", tolerance=timedelta(days=1)
    )
    assert collect_by_key(joined.select(F.day("at"), "name")) == {
        1: None,
        3: "x",
        4: None,
    }


def test_rejects_invalid_arguments(spark):
    points = create_df(spark, [], POINT_SCHEMA)
    intervals = create_df(spark, [], INTERVAL_SCHEMA)
    with pytest.raises(ValueError, match="both sides"):
        as_of_join(points, points, ["key"], "at", "at")
    with pytest.raises(ValueError, match="kind of join"):
        range_join(points, intervals, ["key"], "at", "start", "end", "full")
    with pytest.raises(TypeError, match="neither"):
        sessions(points, [], "key", 1)
    with pytest.raises(ValueError, match="negative"):
        sessions(points, ["key"], "at", -1)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_range_join_with_unbounded_and_overlapping_intervals(spark, how):
    points = [*generate_rows(3, 120, 1), ("hot", -(2**60)), ("hot", 2**60)]
    intervals = [
        *generate_rows(4, 50, 2),
        ("a", None, None),
        ("hot", None, -18),
        ("hot", 18, None),
    ]
    expected = Counter()
    for key, at in points:
        matches = [
            (key, at, start, end)
            for interval_key, start, end in intervals
            if key == interval_key and None not in (key, at)
            if (start is None or start <= at) and (end is None or at < end)
        ]
        semi_or_anti_rows = [(key, at)] * (bool(matches) == (how == "left_semi"))
        rows_by_join_type = {
            "inner": matches,
            "left": matches or [(key, at, None, None)],
        }
        expected.update(rows_by_join_type.get(how, semi_or_anti_rows))
    inputs = create_df(spark, points, POINT_SCHEMA), create_df(
        spark, intervals, INTERVAL_SCHEMA
    )
    assert (
        Counter(collect_rows(range_join(*inputs, ["key"], "at", "start", "end", how)))
        == expected
    )


def test_range_join_generates_few_candidates_per_point(spark):
    bounds = [None, *(n**3 for n in range(2_000)), None]
    intervals = create_df(
        spark,
        [("hot", *endpoints) for endpoints in zip(bounds, bounds[1:])],
        INTERVAL_SCHEMA,
    )
    points = create_df(
        spark, [("hot", n**3 + n) for n in range(-5, 2_005)], POINT_SCHEMA
    )
    assert (
        find_candidate_pairs(points, intervals, ["key"], "at", "start", "end").count()
        < 6 * 2_010
    )


def test_count_between_uses_inclusive_bounds(spark):
    points = generate_rows(5, 200, 1)
    intervals = [*generate_rows(6, 60, 2), ("hot", 3, 3), ("hot", None, None)]

    def count_points(key, start, end):
        times = [
            at for point_key, at in points if point_key == key and None not in (key, at)
        ]
        return sum(
            (start is None or start <= at) and (end is None or at <= end)
            for at in times
        )

    inputs = create_df(spark, intervals, INTERVAL_SCHEMA), create_df(
        spark, points, POINT_SCHEMA
    )
    counts = count_between(*inputs, ["key"], "start", "end", "at", "n")
    assert Counter(collect_rows(counts)) == Counter(
        (*row, count_points(*row)) for row in intervals
    )


def reference_sessions(events, gap):
    result = []
    for key, at in sorted(event for event in events if None not in event):
        if result and result[-1][0] == key and at - result[-1][2] <= gap:
            result[-1] = (*result[-1][:2], at, result[-1][3] + 1)
        else:
            result.append((key, at, at, 1))
    return result


@pytest.mark.parametrize("gap", [0, 2])
def test_new_events_merge_into_existing_sessions(spark, gap):
    old_events = generate_rows(7, 40, 1)
    new_events = generate_rows(8, 40, 1)
    schema = "key string, started_at long, ended_at long, n_events long"
    existing_sessions = create_df(spark, reference_sessions(old_events, gap), schema)
    merged = sessions(
        create_df(spark, new_events, POINT_SCHEMA),
        ["key"],
        "at",
        gap,
        existing_sessions,
    )
    assert sorted(collect_rows(merged)) == reference_sessions(
        old_events + new_events, gap
    )


def test_hot_key_session_spans_partitions(spark, monkeypatch):
    partitioned_dfs = spy_on(monkeypatch, scans, "range_slices")
    events = create_df(
        spark, [("hot", 10 * n) for n in range(2_000)] + [("hot", 20_001)], POINT_SCHEMA
    )
    actual = sorted(collect_rows(sessions(events, ["key"], "at", 10)))
    assert actual == [("hot", 0, 19_990, 2_000), ("hot", 20_001, 20_001, 1)]
    assert max(map(largest_slice, partitioned_dfs)) < 800
