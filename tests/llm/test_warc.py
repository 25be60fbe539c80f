"""Test WARC write/read round trips and the sort order of the capture index."""

import gzip
import hashlib
import itertools
import random
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from lexigraph.llm import queries, queries_sql
from lexigraph.llm.capture_index import (
    with_capture_number,
    build_capture_index,
    loser_tree_merge,
    url_key,
)
from lexigraph.llm.warc import read_warc, write_warc
from lexigraph.plans.settings import separate_session, session_settings
from tests.duck import assert_matches_sql
from tests.frames import collect_by_key, create_df, create_string_df
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "page_id long, url string, html string, seen long"
SEEN_AT = "timestamp_seconds(seen)"


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=9))
def test_loser_tree_merge_is_stable(runs):
    keys = list(itertools.chain(*runs))
    bounds = [0, *itertools.accumulate(map(len, runs))]
    assert list(loser_tree_merge(keys, bounds)) == sorted(
        range(len(keys)), key=keys.__getitem__
    )


def test_url_keys(spark):
    expected = {
        "https://User@WWW.Example.com:443/A?b=2&a=1#top": "com,example)/a?a=1&b=2",
        "http://m.example.org:8080": "org,example,m:8080)/",
        "Not a URL": "not a url",
        None: "",
    }
    assert (
        collect_by_key(
            create_string_df(spark, "url", expected).select(
                "url", url_key(F.col("url"))
            )
        )
        == expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_round_trip(spark, tmp_path):
    # This synthetic payload mimics the boundary between two WARC records.
    fake_boundary = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 20_000
    payloads = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        fake_boundary,
        *["hot " * 30] * 12,
    ]
    rows = [(n, f"http://a.example/{n}", html, n) for n, html in enumerate(payloads)]
    rows += [
        (-1, "http://a.example/\r\nWARC-Type: x", fake_boundary, None),
        (50, None, "", 0),
        rows[5],
    ]
    pages = with_conflicting_columns(
        create_df(spark, [*rows, (None, "u", "left out", 0)], SCHEMA)
    )
    write_warc(pages, str(tmp_path / "out"), F.expr(SEEN_AT), archive_bytes=200_000)
    records = read_warc(spark, str(tmp_path / "out")).collect()

    assert sorted(record.page_id for record in records) == sorted(
        row[0] for row in rows
    )
    records_by_id = {record.page_id: record for record in records}
    original_ids = {5: 4, 6: -1} | dict.fromkeys(range(8, 19), 7)
    for page_id, _, html, seen in rows:
        record, payload = records_by_id[page_id], (html or "").encode()
        assert record.refers_to == original_ids.get(page_id)
        assert record.record_type == (
            "revisit" if page_id in original_ids else "response"
        )
        assert records_by_id[original_ids.get(page_id, page_id)].payload == payload
        assert record.payload_bytes == len(payload)
        assert record.payload_digest == hashlib.sha256(payload).hexdigest()
        assert record.captured_at.astimezone(UTC) == datetime.fromtimestamp(
            seen or 0, UTC
        )
        raw_record = Path(urlparse(record.archive).path).read_bytes()[record.offset :][
            : record.length
        ]
        assert (
            raw_record.startswith(b"WARC/1.1\r\n")
            and record.record_id.encode() in raw_record
        )
    assert records_by_id[-1].url == "http://a.example/%0D%0AWARC-Type: x"


def test_archives_respect_target_size_and_are_not_split_on_read(spark, tmp_path):
    rng = random.Random(0)
    sizes = [10] * 500 + [20_000] * 12 + [10] * 500
    rows = [
        (n, "u", "".join(rng.choices("\r\nx", k=size)), 0)
        for n, size in enumerate(sizes)
    ]
    write_warc(
        create_df(spark, rows, SCHEMA),
        f"{tmp_path}/out",
        F.expr(SEEN_AT),
        archive_bytes=50_000,
    )
    assert (
        50_000
        < max(file.stat().st_size for file in tmp_path.glob("out/part-*"))
        < 70_500
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 5_000}):
        payloads = collect_by_key(
            read_warc(spark, f"{tmp_path}/out").select("page_id", "payload")
        )
    assert payloads == {page_id: html.encode() for page_id, _, html, _ in rows}


def test_reads_whole_archives_when_split_size_cannot_be_overridden(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    rows = [(n, "u", "".join(rng.choices("\r\nx", k=900)), 0) for n in range(30)]
    write_warc(create_df(spark, rows, SCHEMA), f"{tmp_path}/out", F.expr(SEEN_AT))
    fixed_split_session = separate_session(
        spark, {"spark.sql.files.maxPartitionBytes": 2_000}
    )
    monkeypatch.setattr(
        "lexigraph.llm.warc.separate_session", lambda *_: fixed_split_session
    )
    payloads = collect_by_key(
        read_warc(spark, f"{tmp_path}/out").select("page_id", "payload")
    )
    assert payloads == {page_id: html.encode() for page_id, _, html, _ in rows}


def test_reads_gzipped_archives_and_rejects_truncated_archives(spark, tmp_path):
    record = b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(record) * 2)
    assert [row.payload for row in read_warc(spark, str(tmp_path)).collect()] == [
        b"hi"
    ] * 2
    # This archive is deliberately truncated.
    (tmp_path / "cut.warc").write_bytes(record[:-5])
    with pytest.raises(PythonException, match="broken record"):
        read_warc(spark, str(tmp_path / "cut.warc")).collect()


def test_captures_are_sorted_and_numbered_across_partitions(spark, tmp_path):
    rng = random.Random(0)
    hosts = [
        "hot" if n % 3 == 0 else rng.choice("abcdé～\U0001f600") for n in range(900)
    ]
    rows = [
        (n, f"http://{host}.example", "", rng.randrange(50))
        for n, host in enumerate(hosts)
    ]
    write_warc(create_df(spark, rows, SCHEMA), str(tmp_path / "out"), F.expr(SEEN_AT))
    index = build_capture_index(
        read_warc(spark, str(tmp_path / "out")), part_captures=60
    )
    captures = sorted(
        with_capture_number(index).collect(), key=lambda row: (row.part, row.position)
    )

    expected = sorted(
        (f"example,{host})/", row[3]) for host, row in zip(hosts, rows, strict=True)
    )
    assert [(row.url_key, row.captured_at.timestamp()) for row in captures] == expected
    hot_key_captures = [row for row in captures if row.url_key == "example,hot)/"]
    assert [row.capture for row in hot_key_captures] == list(range(1, 301))
    assert len({row.part for row in hot_key_captures}) > 2


def test_empty_input(spark, tmp_path):
    write_warc(create_df(spark, [], SCHEMA), str(tmp_path / "out"), F.expr(SEEN_AT))
    assert build_capture_index(read_warc(spark, str(tmp_path / "out"))).isEmpty()


def test_query_matches_sql(spark, tiny_tables):
    result = queries.warc_round_trip(spark, tiny_tables).drop(
        "url_key", "part", "position"
    )
    assert_matches_sql(result, queries_sql.ARCHIVE_RECORDS, tiny_tables)


def test_query_with_revisits_and_duplicate_urls_matches_brute_force(spark, tmp_path):
    rng = random.Random(1)
    payloads = [None, "short", *(letter * 100 for letter in "abé")]
    rows = [
        (n, f"http://{rng.choice('xyz')}.example", rng.choice(payloads), 0)
        for n in range(80)
    ]
    create_df(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    first_id_by_payload, expected = {}, {}
    for page_id, url, html, _ in rows:
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        digest = hashlib.sha256(payload).hexdigest()
        expected[page_id] = (len(payload), digest, *type_and_ref, f"example,{url[7]})/")
    actual = collect_by_key(queries.warc_round_trip(spark, str(tmp_path)))
    assert {page_id: row[:-2] for page_id, row in actual.items()} == expected
    url_keys = [row[-3] for row in sorted(actual.values(), key=lambda row: row[-2:])]
    assert url_keys == sorted(url_keys)
