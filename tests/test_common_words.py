"""Test the common-words operators against worked examples and brute-force counts."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexigraph import (
    common_counts,
    common_words,
    remove_stopwords,
    shared_words,
    tokenize,
)
from lexigraph.operators.words import many_corpora, statistics
from lexigraph.operators.words.common import find_common_normalized_words, vocabulary
from tests import brute_force
from tests.frames import collect_by_key, create_df, collect_rows, create_string_df

EXAMPLES = {
    "the smaller count wins, and case and punctuation are kept": (
        ["the cat sat on the mat", "the cat ate the fish", "Cat dog dog dog"],
        ["a dog and a cat", "dog cat cat fish.", "the mat Cat"],
        ["the", "a", "on", "and"],
        [(2, "cat"), (2, "dog"), (1, "Cat"), (1, "mat")],
    ),
    "tab and form feed split, vertical tab and no-break space do not": (
        ["  a\tb\fc  ", "", None, "x\vy p\u00a0q"],
        ["a b c x y p q", "x\vy"],
        [],
        [(1, "a"), (1, "b"), (1, "c"), (1, "x\vy")],
    ),
    "stop words match exactly": (
        ["The the of to, to"],
        ["The the of to, to"],
        ["the", "of ", "to", "to", "", None],
        [(1, "The"), (1, "of"), (1, "to,")],
    ),
    "nothing shared": (["a a b"], ["c"], [], []),
    "ties are in byte order": (
        ['\U00010400 \uff5e é a Z "hi"'],
        ['"hi" Z a é \uff5e \U00010400'],
        [],
        [(1, '"hi"'), (1, "Z"), (1, "a"), (1, "é"), (1, "\uff5e"), (1, "\U00010400")],
    ),
}

texts = st.lists(st.text("abA, \t\n\v\f", max_size=30), max_size=6)


def create_corpus_df(spark, *lines):
    return create_string_df(spark, "text", lines)


@pytest.mark.parametrize("example", EXAMPLES)
def test_worked_example(spark, example):
    left, right, stopwords, expected = EXAMPLES[example]
    inputs = (
        create_corpus_df(spark, *left),
        create_corpus_df(spark, *right),
        create_string_df(spark, "word", stopwords),
    )
    assert collect_rows(common_words(*inputs)) == expected
    assert collect_rows(common_words(*inputs, k=1)) == expected[:1]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(texts, texts)
def test_matches_multiset_intersection_in_either_argument_order(spark, left, right):
    word_counts = [
        Counter(brute_force.words(" ".join(lines))) for lines in (left, right)
    ]
    for first, second in ((left, right), (right, left)):
        result = common_words(
            create_corpus_df(spark, *first), create_corpus_df(spark, *second)
        )
        assert (
            collect_by_key(result.select("word", "n"))
            == word_counts[0] & word_counts[1]
        )


def test_self_intersection_returns_word_counts(spark):
    corpus_df = create_corpus_df(spark, "a b a", "c a")
    assert collect_rows(common_words(corpus_df, corpus_df)) == [
        (3, "a"),
        (1, "b"),
        (1, "c"),
    ]


def test_pipeline_steps_can_be_called_individually(spark):
    stopwords_df = create_string_df(spark, "word", ["the"])
    left = remove_stopwords(
        tokenize(create_corpus_df(spark, "the a a a b c")), stopwords_df
    )
    right = tokenize(create_string_df(spark, "body", ["the a b b d"]), "body")
    assert collect_by_key(shared_words(left, right)) == {"a": (3, 1), "b": (1, 2)}
    intersection = left.intersectAll(right).groupBy("word").count()
    assert (
        collect_by_key(common_counts(left, right))
        == collect_by_key(intersection)
        == {"a": 1, "b": 1}
    )


def test_normalization_strips_only_leading_and_trailing_punctuation(spark):
    left = create_corpus_df(
        spark, "“It's” \U00010100A-b\U00010100 $5! ... THE " + "!" * 50_000
    )
    right = create_corpus_df(spark, "it's a-B $5 ... the")
    result = find_common_normalized_words(
        left, right, create_string_df(spark, "word", ["The,"])
    )
    assert collect_by_key(result) == {"it's": 1, "a-b": 1, "$5": 1}


def test_statistics_with_empty_corpus(spark):
    counts = vocabulary(create_corpus_df(spark, "a a b"), create_corpus_df(spark))
    assert collect_rows(statistics.compute_similarity(counts)) == [
        (2, 0, 0, 0, 0.0, 0.0, None)
    ]
    assert collect_rows(statistics.find_distinctive_words(counts)) == []
    fits = collect_by_key(statistics.fit_power_law(counts))
    assert fits == {
        "left": pytest.approx((2, 0.69314718, 1, 1)),
        "right": (0, None, None, None),
    }


def test_similarity_does_not_overflow_on_large_counts(spark):
    counts = create_df(
        spark, [("a", 10**12, 10**12)], "word string, n_left long, n_right long"
    )
    assert statistics.compute_similarity(counts).first().cosine == pytest.approx(1)


def test_overlap_matrix_spans_tiles_and_includes_empty_sources(spark, monkeypatch):
    monkeypatch.setattr(many_corpora, "TILE_WIDTH", 2)
    documents = {"a": "x x y", "b": "x z", "c": None, "d": "y y x x x", "e": "w"}
    word_counts = {
        source: Counter(brute_force.words(text)) for source, text in documents.items()
    }
    documents_df = create_df(spark, documents.items(), "source string, text string")
    assert sorted(collect_rows(many_corpora.compute_overlap_matrix(documents_df))) == [
        (
            a,
            b,
            len(word_counts[a] & word_counts[b]),
            (word_counts[a] & word_counts[b]).total(),
        )
        for a in word_counts
        for b in word_counts
        if a < b
    ]
    assert collect_rows(many_corpora.find_words_in_all_sources(documents_df)) == []
