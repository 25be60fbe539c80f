"""Tests that exact deduplication matches grouping by the full text."""

import hashlib

import pytest

from lexigraph.llm import key_filter, queries, queries_sql
from lexigraph.llm.exact_copies import drop_exact_duplicates, find_exact_duplicates
from tests.calls import spy_on
from tests.duck import assert_matches_sql
from tests.frames import collect_by_key, collect_rows
from tests.llm.corpora import create_documents_df, has_no_python_udfs

LONG_TEXT = "x" * 300_000
ROWS = [
    (1, "same"),
    (2, "same"),
    (2, "same"),
    (3, "Same"),
    (4, "same "),
    (5, None),
    (6, ""),
    (7, LONG_TEXT + "a"),
    (8, LONG_TEXT + "b"),
    (9, LONG_TEXT + "a"),
    (10, "é"),
    (11, "é"),
    (12, "twice but alone"),
    (12, "twice but alone"),
    (None, "same"),
]


def expected_duplicate_groups(rows):
    texts = {doc_id: text or "" for doc_id, text in rows if doc_id is not None}
    groups = {
        doc_id: [d for d in texts if texts[d] == text] for doc_id, text in texts.items()
    }
    return {
        doc_id: (max(ids), len(ids), doc_id == max(ids))
        for doc_id, ids in groups.items()
    }


def test_distinguishes_texts_with_same_length_or_prefix(spark):
    result = find_exact_duplicates(create_documents_df(spark, ROWS))
    assert collect_by_key(result) == expected_duplicate_groups(ROWS)
    assert has_no_python_udfs(result)


@pytest.mark.usefixtures("as_if_large")
def test_handles_hot_key_and_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(key_filter, "BITMAP_WORDS", 1)
    rows = [(n, "hot" if n % 3 == 0 else f"text {n // 2}") for n in range(300)]
    assert collect_by_key(
        find_exact_duplicates(create_documents_df(spark, rows))
    ) == expected_duplicate_groups(rows)


@pytest.mark.parametrize(("max_bitmaps", "most_strangers"), [(16, 150), (1, 0)])
def test_false_positives_are_bounded_when_keys_exceed_bitmap_capacity(
    spark, monkeypatch, max_bitmaps, most_strangers
):
    monkeypatch.setattr(key_filter, "BITMAP_WORDS", 8)
    monkeypatch.setattr(key_filter, "MAX_BITMAPS", max_bitmaps)
    splits = spy_on(monkeypatch, key_filter.BloomFilter, "split")
    rows = [(n, f"text {n // 2}" if n < 400 else f"own {n}") for n in range(2000)]
    assert collect_by_key(
        find_exact_duplicates(create_documents_df(spark, rows))
    ) == expected_duplicate_groups(rows)
    assert 400 <= splits[-1][0].count() <= 400 + most_strangers


def test_duplicate_id_gets_group_and_digest_per_text(spark):
    groups = {(1, "a"): (2, 2), (1, "b"): (1, 2), (1, "alone"): (1, 1)}
    groups |= {(2, "a"): (2, 2), (0, "b"): (1, 2)}
    assert sorted(
        collect_rows(
            find_exact_duplicates(create_documents_df(spark, groups), with_digests=True)
        )
    ) == sorted(
        (
            doc_id,
            keep_id,
            size,
            doc_id == keep_id,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), (keep_id, size) in groups.items()
    )


def test_drop_duplicates_keeps_one_full_row_per_text(spark):
    docs = create_documents_df(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row[0] for row in collect_rows(deduplicated)) == [
        2,
        3,
        4,
        6,
        8,
        9,
        10,
        11,
        12,
    ]


@pytest.mark.parametrize("large", [False, True])
def test_drop_duplicates_keeps_distinct_texts_sharing_an_id(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rows = [(1, "a"), (1, "b"), (1, "alone"), (2, "a"), (0, "b")]
    rows += [(3, "c"), (3, "c"), (3, "d"), (4, None), (4, "e"), (5, ""), (5, None)]
    docs = create_documents_df(spark, rows)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(1, "alone"), (1, "b"), (2, "a"), (3, "c"), (3, "d"), (4, "e"), (5, "")]
    assert (
        sorted((row.doc_id, row.text or "") for row in deduplicated.collect())
        == expected
    )


def test_empty_input(spark):
    assert drop_exact_duplicates(create_documents_df(spark, [])).isEmpty()


def test_query_matches_sql_and_brute_force(spark, tiny_tables):
    result = queries.exact_dedup(spark, tiny_tables)
    assert_matches_sql(result, queries_sql.EXACT_DUPLICATES, tiny_tables)
    docs = queries.read_table(spark, tiny_tables, "documents").select("doc_id", "text")
    assert collect_by_key(result.drop("text_sha256")) == expected_duplicate_groups(
        docs.collect()
    )
