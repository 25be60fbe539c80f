"""Tests that query block scores and rankings are exact however the work is partitioned."""

from types import SimpleNamespace

import numpy as np
import pytest

from lexigraph.llm import block_scores, block_search
from lexigraph.llm.blobs import from_blob, to_blob
from lexigraph.llm.block_scores import SCORE_UNIT, QueryBlock
from lexigraph.llm.bm25 import Bm25Index, inverse_document_frequency
from lexigraph.llm.retrieval import POSITION_BITS
from tests.calls import spy_on

VOCABULARY_SIZE = 400


def generate_texts(rng, languages, max_words=80):
    """Generate synthetic texts as arrays of term IDs, with a disjoint vocabulary per language."""
    lengths = rng.integers(max_words // 2, max_words + 1, len(languages))
    terms = [rng.zipf(1.3, length) % VOCABULARY_SIZE for length in lengths]
    return [
        text_terms + language * VOCABULARY_SIZE
        for text_terms, language in zip(terms, languages)
    ]


def build_index(texts, scale=1):
    term_ids, terms = np.unique(np.concatenate(texts), return_inverse=True)
    lengths = np.array([*map(len, texts)])
    doc_freqs = np.unique(np.concatenate([*map(np.unique, texts)]), return_counts=True)[
        1
    ]
    idf = scale * inverse_document_frequency(doc_freqs, len(texts))
    doc_indices = np.repeat(np.arange(len(texts)), lengths)
    return Bm25Index.build(doc_indices, terms, idf, lengths / 60, 1), term_ids


def build_query_block(texts):
    queries = [*map(np.unique, texts)]
    return QueryBlock.build(np.concatenate(queries), np.array([*map(len, queries)]))


def score_all_pairs(index, term_ids, queries):
    terms = np.repeat(np.arange(len(term_ids)), index.n_holding)
    weights = np.rint(index.weights(terms, np.arange(len(terms))) / SCORE_UNIT)
    matched_weights = (weights * np.isin(term_ids, query)[terms] for query in queries)
    return np.stack(
        [np.bincount(index.holders, w, len(index.saturation)) for w in matched_weights],
        1,
    )


@pytest.mark.parametrize("cells_per_posting", [0, 3, 10**6])
@pytest.mark.parametrize("n_queries", [1, 250, 301])
def test_scores_match_brute_force(monkeypatch, n_queries, cells_per_posting):
    monkeypatch.setattr(block_scores, "_CELLS_PER_POSTING", cells_per_posting)
    monkeypatch.setattr(block_scores, "_CACHED_ROWS", 500)
    rng = np.random.default_rng(n_queries)
    docs = generate_texts(rng, np.arange(400) % 3)
    queries = generate_texts(rng, np.arange(n_queries) % 3 + 1)
    for texts in (docs, queries):
        texts[::20] = [
            np.append(text, (text + VOCABULARY_SIZE) % 1200) for text in texts[::20]
        ]
        texts[5::50] = [text[:0] for text in texts[5::50]]
    block = build_query_block(queries)
    positions = np.flatnonzero(rng.random(len(docs)) < 0.8)
    scores = block.scores(*build_index(docs), positions)[:, block.columns]
    assert (
        np.array_equal(scores, score_all_pairs(*build_index(docs), queries)[positions])
        and scores.any()
    )


@pytest.mark.parametrize(("doc_words", "query_words"), [(0, 0), (0, 20), (20, 0)])
def test_empty_texts_score_zero(doc_words, query_words):
    rng = np.random.default_rng(0)
    docs = generate_texts(rng, [0] * 5, doc_words)
    queries = generate_texts(rng, [0] * 200, query_words)
    scores = build_query_block(queries).scores(*build_index(docs), np.arange(5))
    assert np.array_equal(scores, np.zeros((5, 200)))


def test_scores_beyond_single_precision_stay_exact():
    docs = generate_texts(np.random.default_rng(1), [0] * 100)
    block = build_query_block(docs)
    index = build_index(docs, scale=1000)
    expected = score_all_pairs(*index, docs)
    assert expected.max() > 2**24
    assert np.array_equal(
        block.scores(*index, np.arange(100))[:, block.columns], expected
    )


def test_queries_are_multiplied_only_with_same_language_documents(monkeypatch):
    skipped_postings = spy_on(monkeypatch, block_scores, "_multiply")
    rng = np.random.default_rng(2)
    languages = np.arange(768) % 3
    docs = generate_texts(rng, languages)
    block = build_query_block(generate_texts(rng, languages))
    group_ids = block.groups.searchsorted(block.columns, "right")
    assert len(set(zip(group_ids, languages))) == len(set(group_ids)) == 3

    # One term from another language must not add a document to that language's matrix product.
    docs[0] = np.append(docs[0], VOCABULARY_SIZE + 30)
    block.scores(*build_index(docs), np.arange(len(docs)))
    skipped_docs, _, _ = skipped_postings[group_ids[1] - 1]
    assert skipped_docs[languages[skipped_docs] != 1].tolist() == [0]
    assert len(skipped_docs) < 0.01 * sum(len(set(text)) for text in docs[1::3])


@pytest.mark.parametrize("n_values", [1, 3, 10**6])
@pytest.mark.parametrize(
    ("n_docs", "depth"), [(1, 4), (30, 40), (30, 4), (503, 1), (503, 7)]
)
def test_shard_top_k_matches_full_sort(n_docs, depth, n_values):
    rng = np.random.default_rng(3)
    scores = rng.integers(-1, n_values, (n_docs, 200)).astype(np.float32)
    positions = np.sort(rng.choice(1000, n_docs, replace=False))
    expected = np.sort((scores.T.astype(np.int64) << POSITION_BITS) - positions)[
        :, -depth:
    ]
    assert np.array_equal(
        np.sort(block_search._top_k_keys(scores, positions, depth)), expected
    )


def test_top_k_avoids_sorting_most_scores(monkeypatch):
    sort_keys = spy_on(monkeypatch, block_search, "_keys")
    scores = np.random.default_rng(4).integers(0, 10**6, (2000, 10)).astype(np.float32)
    block_search._top_k_keys(scores, np.arange(2000), 6)
    assert sum(keys.size for keys in sort_keys) < scores.size / 7


def test_rank_shard_deduplicates_ids_and_excludes_self_matches(monkeypatch):
    monkeypatch.setattr(block_search, "_DOCS_AT_ONCE", 160)
    texts = generate_texts(np.random.default_rng(5), np.arange(300) % 3)
    doc_ids = np.arange(600) // 2
    index, term_ids = build_index([texts[doc_id] for doc_id in doc_ids])
    shard = {"shard": 0, "doc": [*range(600)], "length": [9] * 600}
    shard["index"] = to_blob(doc_ids, term_ids, *index)
    block = block_search._QueryBlock(
        np.arange(300), np.ones(300, int), build_query_block(texts)
    )
    (payload,) = block_search._rank_shard(SimpleNamespace(value=block), 5, 1, shard)[
        "letter"
    ].to_pylist()
    min_scores, scores, positions, _ = (n.reshape(300, -1) for n in from_blob(payload))

    expected = score_all_pairs(index, term_ids, texts)[::2].T
    np.fill_diagonal(expected, -1)
    top_k = np.argsort(-expected, kind="stable")[:, :5]
    assert np.array_equal(positions, 2 * top_k) and len(block.queries.n_dense) == 3
    assert np.array_equal(scores, np.take_along_axis(expected, top_k, axis=1))
    assert np.array_equal(min_scores, scores[:, -1:])
