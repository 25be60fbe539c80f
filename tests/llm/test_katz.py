"""Tests that the partitioned Katz model matches a dict-based reference that sums to one."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lexigraph.llm import grams as gram_blocks
from lexigraph.llm import queries
from lexigraph.llm.grams import (
    count_ngrams,
    unique_ngrams,
    lookup_ngrams,
    pack_grams,
    unpack_grams,
)
from lexigraph.llm.katz import fit_katz
from lexigraph.llm.katz_tables import good_turing_discounts
from lexigraph.plans import skew
from tests.duck import assert_same_rows
from tests.frames import collect_rows
from tests.llm.corpora import create_documents_df, split_words

# Words are encoded as bytes, so they can't collide with these string boundary tokens.
START, END = "start", "end"


def extract_ngrams(text, order):
    tokens = [
        *[START] * (order - 1),
        *(word.encode().lower() for word in split_words(text)),
        END,
    ]
    return [
        (tuple(tokens[n - order + 1 : n]), tokens[n])
        for n in range(order - 1, len(tokens))
    ]


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        self.shares = []
        for length in range(1, order + 1):
            counts = Counter(
                ngram for text in texts for ngram in extract_ngrams(text, length)
            )
            for (context, word), count in counts.items():
                self.after[context][word] = count
            count_of_counts = Counter(counts.values())
            discounts = good_turing_discounts(
                [count_of_counts[count] for count in range(7)]
            )
            self.shares.append(dict(enumerate(discounts)))
        self.seen, self.backoff = cache(self.seen), cache(self.backoff)

    def seen(self, context):
        counts = self.after[context]
        discounts = self.shares[len(context)]
        total = counts.total() + all(discounts.get(n, 1) == 1 for n in counts.values())
        return {word: n * discounts.get(n, 1) / total for word, n in counts.items()}

    def backoff(self, context):
        lower_order_mass = math.fsum(
            self.probability(context[1:], word) for word in self.seen(context)
        )
        return (1 - math.fsum(self.seen(context).values())) / (
            1 - lower_order_mass if context else 1
        )

    def probability(self, context, word):
        if word in self.seen(context):
            return self.seen(context)[word]
        return self.backoff(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def row(self, doc_id, text):
        ngrams = extract_ngrams(text, self.order)
        unigrams = self.after[()]
        counts = [unigrams[word] for _, word in ngrams]
        total = unigrams.total() + 0.1 * (len(unigrams) + 1)
        baseline = math.fsum(math.log10((count + 0.1) / total) for count in counts)
        score = math.fsum(math.log10(self.probability(*ngram)) for ngram in ngrams)
        return doc_id, len(ngrams), sum(map(bool, counts)), baseline, score


def generate_skewed_text(rng, n_words):
    return " ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(n_words))


def test_discounted_mass_equals_singleton_count():
    count_of_counts = [0, 1000, 400, 200, 120, 80, 55]
    discounts = good_turing_discounts(count_of_counts)
    assert (
        discounts[1] == pytest.approx((0.8 - 0.33) / (1 - 0.33)) and discounts[6] == 1
    )
    assert sum(
        r * n * (1 - discounts[r]) for r, n in enumerate(count_of_counts)
    ) == pytest.approx(1000)


@given(st.lists(st.integers(0, 30), min_size=2, max_size=7))
def test_irregular_counts_yield_valid_discounts(count_of_counts):
    discounts = good_turing_discounts([0, *count_of_counts])
    assert (
        (discounts > 0) & (discounts <= 1)
    ).all() and discounts.min() < 1 == discounts[-1]


trigram_lists = st.lists(
    st.tuples(*[st.sampled_from([0, 1, 300, 2**22, 2**40])] * 3), max_size=40
)


@given(trigram_lists, trigram_lists)
def test_ngram_blocks_match_sorted_lists(indexed, queried):
    block, query_block = (
        np.array(ngrams, np.int64).reshape(-1, 3).T for ngrams in (indexed, queried)
    )
    distinct, inverse = unique_ngrams(block)
    expected = sorted(set(indexed))
    assert [*map(tuple, unpack_grams(pack_grams(distinct)).T)] == expected
    assert [expected[i] for i in inverse] == indexed
    expected_indices = [
        expected.index(ngram) if ngram in expected else -1 for ngram in queried
    ]
    assert lookup_ngrams(distinct, query_block).tolist() == expected_indices


@pytest.mark.parametrize(
    "widths", [(0, 0), (23, 23, 23), (50, 0, 50), (0, 50), (62, 1, 62, 13)]
)
def test_sort_count_and_lookup_support_any_id_bit_width(widths):
    rng = np.random.default_rng(0)
    pool = np.stack([rng.integers(0, 2**width, 7000) for width in widths])
    block = pool.take(rng.integers(0, 5000, 8000), axis=1)
    counts = rng.integers(1, 9, 8000)
    expected, inverse = np.unique(block, axis=1, return_inverse=True)
    assert all(map(np.array_equal, unique_ngrams(block), (expected, inverse)))
    assert np.array_equal(count_ngrams(block), [*expected, np.bincount(inverse)])
    totals = np.bincount(inverse, counts).astype(np.int64)
    assert np.array_equal(count_ngrams(block, counts), [*expected, totals])
    ngram_index = {ngram: i for i, ngram in enumerate(map(tuple, expected.T))}
    assert lookup_ngrams(expected, pool).tolist() == [
        ngram_index.get(tuple(ngram), -1) for ngram in pool.T
    ]


def test_large_vocabulary_bigrams_are_counted_in_one_pass(monkeypatch):
    original_digits, passes = gram_blocks._digits, []

    def record_digits(*args):
        passes.extend(original_digits(*args))
        return passes

    monkeypatch.setattr(gram_blocks, "_digits", record_digits)
    ngram_counts = count_ngrams(np.random.default_rng(1).integers(0, 2**28, (2, 5000)))
    assert ngram_counts[-1].sum() == 5000 and len(passes) == 1


def test_reference_probabilities_sum_to_one_for_every_context():
    rng = random.Random(0)
    model = ReferenceKatzModel(
        [generate_skewed_text(rng, 30) for _ in range(30)] + ["always the same"] * 9, 3
    )
    words = [*model.after[()], b"unknown"]
    for context in [*model.after, (b"unknown", b"w1")]:
        assert math.fsum(
            model.probability(context, word) for word in words
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "hot_count"), [(1, 10**6), (3, 10**6), (3, 20), (4, 300)]
)
def test_scores_match_reference_model(spark, monkeypatch, order, hot_count):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", hot_count)
    rng = random.Random(order)
    edge_cases = [
        None,
        "",
        " \t",
        "W1 É é\x0bw1 w2",
        "start end <s> </s>",
        "x" * 50_000,
    ]
    texts = [*edge_cases, *["always the same"] * 9, generate_skewed_text(rng, 20_000)]
    training = [
        *enumerate(
            texts + [generate_skewed_text(rng, rng.randrange(40)) for _ in range(200)]
        )
    ]
    training.append(training[-1])
    test_texts = [
        *edge_cases,
        "always the other",
        "never seen",
        *(generate_skewed_text(rng, 50) for _ in range(50)),
    ]
    rows = [*training, *enumerate(test_texts, start=1000)]

    model = fit_katz(
        create_documents_df(spark, [*training, (None, "w1")]), order, shard_bytes=20_000
    )
    reference = ReferenceKatzModel([text for _, text in training], order)
    scores = model.score(create_documents_df(spark, [*rows, (None, "w1")]))
    assert_same_rows(collect_rows(scores), [reference.row(*row) for row in rows])


def test_hot_context_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 100)
    docs = create_documents_df(spark, [(n, f"hot own{n}") for n in range(3000)])
    partitions = fit_katz(docs, order=2, shard_bytes=16_000).tables[-1].parts.collect()
    sizes = [unpack_grams(partition.grams).shape[1] for partition in partitions]
    assert sum(sizes) == 6001 and max(sizes) < 1000


def test_scoring_skips_partitions_without_lookups(spark):
    rng = random.Random(0)
    texts = [generate_skewed_text(rng, 30) for _ in range(100)]
    model = fit_katz(
        create_documents_df(spark, enumerate(texts)), order=2, shard_bytes=2_000
    )
    scores = model.score(create_documents_df(spark, [(0, "w1 unseen")]))
    assert_same_rows(
        collect_rows(scores), [ReferenceKatzModel(texts, 2).row(0, "w1 unseen")]
    )


def test_empty_input(spark):
    model = fit_katz(create_documents_df(spark, []), order=2)
    assert model.score(create_documents_df(spark, [])).isEmpty()
    assert collect_rows(model.score(create_documents_df(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0.0, 0.0)
    ]


def test_query_matches_reference_model_and_beats_baseline(spark, tiny_tables):
    rows = (
        queries.read_table(spark, tiny_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    held_out = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceKatzModel(
        [text for doc_id, text in rows if doc_id not in held_out], 3
    )
    expected = [
        (
            doc_id,
            doc_id in held_out,
            n_tokens,
            n_known,
            reference.after[()].total(),
            baseline,
            score,
        )
        for doc_id, n_tokens, n_known, baseline, score in (
            reference.row(*row) for row in rows
        )
    ]
    assert_same_rows(collect_rows(queries.katz_scores(spark, tiny_tables)), expected)
    assert (
        sum(
            score - baseline
            for _, is_held_out, *_, baseline, score in expected
            if is_held_out
        )
        > 0
    )
