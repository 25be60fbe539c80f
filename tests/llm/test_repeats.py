"""Test repeated passage removal against a brute-force reference that stores every window in a set."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexigraph.llm import queries, repeats
from lexigraph.llm.documents import deduplicate_texts, hash_fraction
from lexigraph.llm.recompression import NO_ANCHOR, window_anchors
from lexigraph.llm.repeats import remove_repeated_passages
from lexigraph.llm.words import WordSpans
from tests.frames import collect_by_key
from tests.llm.corpora import create_documents_df, generate_text, split_words


def brute_force(rows, window):
    seen, result = set(), {}
    distinct_rows = {
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    }
    for doc_id, text in sorted(distinct_rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        starts = sorted(pos for pos in removed if pos - 1 not in removed)
        ends = sorted(pos + 1 for pos in removed if pos + 1 not in removed)
        result[doc_id] = (
            len(words),
            len(removed),
            deduplicated_text,
            list(zip(starts, ends, strict=True)),
        )
    return result


def encode_words(words):
    return WordSpans.between_spaces(pa.array([" ".join(words)])).names()


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("ab \t\x0b\x00é \U0001f600", max_size=40), min_size=1, max_size=6)
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = WordSpans.between_spaces(pa.array(texts))
    expected = [word for text in texts for word in split_words(text)]
    assert len(set(zip(expected, words.names(), strict=True))) == len(
        set(words.names())
    )
    assert len(set(words.names())) == len(set(expected))
    keep_mask = np.ones(len(expected), bool)
    assert words.joined(keep_mask).to_pylist() == [
        " ".join(split_words(text)) for text in texts
    ]


@pytest.mark.parametrize("window", [2, 7, 20, 50])
@pytest.mark.parametrize("vocabulary", [2, 3, 30])
def test_equal_windows_have_equal_anchors_regardless_of_context(window, vocabulary):
    rng = random.Random(window * vocabulary)
    words = generate_text(rng, 200, vocabulary).split()
    for _ in range(150):
        start = rng.randrange(len(words))
        words += words[start : start + rng.randint(1, 2 * window)] * rng.randint(1, 2)
    anchors, repeated_anchors = window_anchors(encode_words(words), window)
    first_occurrences = {}
    for start in range(len(words) - window + 1):
        first_start = first_occurrences.setdefault(
            tuple(words[start : start + window]), start
        )
        assert anchors[start] == anchors[first_start]
        assert (
            start == first_start
            or anchors[start] == NO_ANCHOR
            or anchors[start] in repeated_anchors
        )
    for start in rng.sample(range(len(words) - window + 1), 30):
        isolated_anchors, _ = window_anchors(
            encode_words(words[start : start + window]), window
        )
        assert isolated_anchors[0] == anchors[start]


def test_few_anchors_cover_typical_text():
    anchors, repeated_anchors = window_anchors(
        encode_words(generate_text(random.Random(0), 20_000).split()), 20
    )
    assert len(set(anchors)) < len(anchors) / 6
    assert np.mean(anchors == NO_ANCHOR) < 0.01 and not len(repeated_anchors)


@pytest.mark.parametrize("window", [3, 20])
def test_removal_matches_brute_force(spark, window):
    rng = random.Random(window)
    passage = generate_text(rng, 60)
    short_passage = generate_text(rng, window - 1)
    texts = [
        None,
        "",
        " \n",
        "a " * 19,
        "b " * 20,
        "c " * 21,
        "x y " * 40,
        short_passage,
        short_passage,
    ]
    texts += [
        f"{generate_text(rng, rng.randrange(30))} {passage}\t{generate_text(rng, 5)}"
        for _ in range(40)
    ]
    texts += [generate_text(rng, 400, vocabulary=2, stem="é") for _ in range(40)]
    texts += [generate_text(rng, 40_000), "z" * 100_000, passage.upper()]
    rows = list(zip(rng.sample(range(-50, 2**40), len(texts)), texts, strict=True))
    rows += [rows[12], (None, passage)]
    result = remove_repeated_passages(
        create_documents_df(spark, rows), window, shard_bytes=20_000
    )
    assert collect_by_key(result) == brute_force(rows, window)


def test_hash_collision_is_not_treated_as_a_repeat(spark):
    colliding_words = ["w13076", "{e^I392v"]
    assert len(set(encode_words(colliding_words))) == 1
    prefix = " ".join(f"x{n}" for n in range(19))
    docs = create_documents_df(
        spark, enumerate(f"{prefix} {word}" for word in colliding_words)
    )
    assert collect_by_key(
        remove_repeated_passages(docs).select("doc_id", "n_removed")
    ) == {0: 0, 1: 0}


@pytest.mark.parametrize("hot_anchor", [5, 10**6])
def test_result_is_unaffected_by_two_bit_hash_and_hot_anchors(
    spark, monkeypatch, hot_anchor
):
    original_hash_fn = WordSpans.names
    monkeypatch.setattr(WordSpans, "names", lambda words: original_hash_fn(words) & 3)
    monkeypatch.setattr(repeats, "HOT_ANCHOR", hot_anchor)
    rng = random.Random(0)
    phrases = [generate_text(rng, rng.randint(3, 15), vocabulary=6) for _ in range(8)]
    rows = [(n, " ".join(rng.choices(phrases, k=rng.randrange(8)))) for n in range(150)]
    result = remove_repeated_passages(
        create_documents_df(spark, rows), shard_bytes=2_000
    )
    assert collect_by_key(result) == brute_force(rows, 20)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_or_null_text(spark, rows):
    assert collect_by_key(
        remove_repeated_passages(create_documents_df(spark, rows))
    ) == brute_force(rows, 20)


def test_query_matches_brute_force(spark, medium_tables):
    docs = queries.read_table(spark, medium_tables, "documents").select(
        "doc_id", "text"
    )
    assert collect_by_key(queries.substring_dedup(spark, medium_tables)) == {
        doc_id: (n_words, n_removed, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, (n_words, n_removed, text, _) in brute_force(
            docs.collect(), 20
        ).items()
    }


@pytest.mark.parametrize("shard_bytes", [500, 10**6])
def test_text_order_for_skewed_id_is_independent_of_shard_count(spark, shard_bytes):
    docs = create_documents_df(
        spark, [(7, f"own{n} a b c") for n in range(300)] + [(8, "a b c")]
    )
    first_text = (
        docs.filter("doc_id = 7").orderBy(hash_fraction("doc_id", "text")).first().text
    )
    expected = {f"own{n}" for n in range(300)} - {first_text.split()[0]} | {
        first_text,
        "",
    }
    actual = [
        row.text for row in remove_repeated_passages(docs, 3, shard_bytes).collect()
    ]
    assert sorted(actual) == sorted(expected)


def test_duplicate_rows_are_deduplicated_before_sharding(spark):
    rows = [(1, "a b c")] * 500 + [(2, None), (2, ""), (3, "a b c"), (None, "a b c")]
    docs = create_documents_df(spark, rows)
    assert collect_by_key(deduplicate_texts(docs)) == {1: "a b c", 2: "", 3: "a b c"}
    assert collect_by_key(
        remove_repeated_passages(docs, 2).select("doc_id", "n_removed")
    ) == {1: 0, 2: 0, 3: 3}
