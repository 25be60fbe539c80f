"""BM25 scoring of a set of documents against a block of queries.

The queries are inverted once, so each document visits only the queries it shares a term with. Terms
shared by most query-document pairs are cheaper to score by matrix multiplication, which is applied
only between a group of queries with a common vocabulary (such as a language) and the documents that
use it. Both paths add the same integer weight per term, so the choice affects only the runtime.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

from lexigraph.llm.arrays import lengths_to_offsets, ranges, slices, stable_argsort
from lexigraph.llm.bm25 import Bm25Index

# Weights are quantized to integer multiples of this unit, so sums are exact and equal scores tie.
SCORE_UNIT = 2.0**-10

# A group's most frequent terms are eligible for matrix multiplication if they occur in about one in
# _DENSE_THRESHOLD queries or more. _CELLS_PER_POSTING matrix cells cost as much as one sparse add.
_MAX_DENSE_TERMS = 2048
_DENSE_THRESHOLD = 12
_CELLS_PER_POSTING = 160
_DOCS_PER_MATMUL = 256

# Queries are bisected on their most frequent terms until the halves get too small or too similar.
_MAX_CLUSTERING_TERMS = 1024
_MIN_GROUP_SIZE = 64
_SIMILARITY_THRESHOLD = 0.7
_POWER_ITERATIONS = 8

# NumPy copies a row of this width about as fast as it looks up a single element.
_ROW_WIDTH = 8
_CACHED_ROWS = 2**14


class QueryBlock(NamedTuple):
    """An inverted index from terms to queries. Query ``n`` is scored in column ``columns[n]``.

    ``groups`` holds the column offsets of the query groups. Each group has ``n_dense`` entries in
    ``dense_terms``, each with a bitmap row in ``is_asked``. There is one list of query columns per
    dense term, followed by one per entry of ``term_ids`` for that term's remaining queries. The
    lists are stored in ``askers`` as fixed-width rows, starting at the ``first_rows`` offsets and
    padded with dummy columns.
    """

    term_ids: np.ndarray
    columns: np.ndarray
    groups: np.ndarray
    n_dense: np.ndarray
    dense_terms: np.ndarray
    is_asked: np.ndarray
    first_rows: np.ndarray
    askers: np.ndarray

    @classmethod
    def build(cls, term_ids: np.ndarray, n_terms: np.ndarray) -> "QueryBlock":
        """Build a block from concatenated queries; query ``i`` has ``n_terms[i]`` distinct terms."""
        terms, term_ids = pd.factorize(term_ids, sort=True, size_hint=len(n_terms))
        terms = terms.astype(np.int32)
        query_idx = np.repeat(np.arange(len(n_terms), dtype=np.int32), n_terms)
        feature_terms = _most_frequent_terms(
            terms, len(term_ids), 2, _MAX_CLUSTERING_TERMS
        )
        clusters = _cluster_queries(
            _build_indicator_matrix(
                feature_terms, len(term_ids), terms, query_idx, len(n_terms)
            )[0].T
        )
        columns = np.argsort(np.concatenate(clusters)).astype(np.int32)
        column_idx = columns.take(query_idx)
        groups = lengths_to_offsets([*map(len, clusters)])

        dense_terms = []
        bitmaps = []
        list_ids = np.full(len(terms), -1, np.int32)
        for start, end in pairwise(groups):
            in_group = np.flatnonzero((column_idx >= start) & (column_idx < end))
            group_terms = terms.take(in_group)
            min_count = 1 + (end - start) / _DENSE_THRESHOLD
            top_terms = _most_frequent_terms(
                group_terms, len(term_ids), min_count, _MAX_DENSE_TERMS
            )
            indicator, rows = _build_indicator_matrix(
                top_terms,
                len(term_ids),
                group_terms,
                column_idx.take(in_group) - start,
                end - start,
            )
            list_ids[in_group] = np.where(
                rows < 0, -1, rows + sum(map(len, dense_terms))
            )
            dense_terms.append(top_terms)
            bitmaps.append(np.packbits(indicator, axis=1).ravel())
        n_dense = np.array([*map(len, dense_terms)])
        dense_terms = np.concatenate(dense_terms)
        list_ids = np.where(list_ids < 0, terms + len(dense_terms), list_ids)
        rows = _pack_lists_into_rows(
            list_ids, column_idx, len(dense_terms) + len(term_ids), len(columns)
        )
        return cls(
            term_ids,
            columns,
            groups,
            n_dense,
            dense_terms,
            np.concatenate(bitmaps),
            *rows,
        )

    def scores(
        self, index: Bm25Index, term_ids: np.ndarray, places: np.ndarray
    ) -> np.ndarray:
        """Return a row of scores, in units of ``SCORE_UNIT``, per document position in ``places``.

        ``term_ids`` holds the ids of the terms in ``index``.
        """
        postings = _Postings.of(index, term_ids, places, self.term_ids)
        fits_float32 = np.bincount(postings.docs, postings.weights, 1).max() < 2**24
        weights = postings.weights.astype(np.float32 if fits_float32 else np.float64)
        scores = np.zeros((len(places), len(self.columns) + _ROW_WIDTH), weights.dtype)

        sparse_postings = [
            (postings.docs, postings.terms + len(self.dense_terms), weights)
        ]
        n_rows = np.diff(self.first_rows)
        list_offsets = lengths_to_offsets(self.n_dense)
        bitmap_offsets = lengths_to_offsets(
            self.n_dense * -(-np.diff(self.groups) // 8)
        )
        for group in np.flatnonzero(self.n_dense):
            column_slice, list_slice, bitmap_slice = (
                slice(*offsets[group : group + 2])
                for offsets in (self.groups, list_offsets, bitmap_offsets)
            )
            term, posting_idx = postings.listed(self.dense_terms[list_slice])
            group_postings = (
                postings.docs.take(posting_idx),
                term,
                weights.take(posting_idx),
            )
            query_mask = self.is_asked[bitmap_slice].reshape(self.n_dense[group], -1)
            doc, term, weight = _multiply(
                scores[:, column_slice], query_mask, n_rows[list_slice], *group_postings
            )
            sparse_postings.append((doc, term + list_slice.start, weight))
        _accumulate_scores(
            scores,
            self.first_rows,
            self.askers,
            *map(np.concatenate, zip(*sparse_postings)),
        )
        return scores[:, : len(self.columns)]


class _Postings(NamedTuple):
    """The postings that match a query block. Those of block term ``n`` start at ``firsts[n]``."""

    docs: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(
        cls,
        index: Bm25Index,
        term_ids: np.ndarray,
        places: np.ndarray,
        query_term_ids: np.ndarray,
    ) -> "_Postings":
        """Select the postings of the query terms for the documents at ``places``.

        Both term id arrays must be sorted ascending. Documents are renumbered in ``places`` order.
        """
        block_term_idx = query_term_ids.searchsorted(term_ids)
        is_query_term = np.append(query_term_ids, -1).take(block_term_idx) == term_ids
        doc_to_row = np.full(
            len(index.saturation), len(places), np.min_scalar_type(len(places))
        )
        doc_to_row[places] = np.arange(len(places))
        docs = doc_to_row.take(index.holders)
        terms = np.repeat(
            np.where(is_query_term, np.arange(len(term_ids)), -1), index.n_holding
        )
        selected = np.flatnonzero((docs < len(places)) & (terms >= 0))
        terms = terms.take(selected)
        weights = np.rint(index.weights(terms, selected) / SCORE_UNIT)
        terms = block_term_idx.take(terms)
        offsets = lengths_to_offsets(np.bincount(terms, minlength=len(query_term_ids)))
        return cls(docs.take(selected), terms, weights, offsets)

    def listed(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``terms`` and the position of every posting of those terms."""
        counts = self.firsts[terms + 1] - self.firsts[terms]
        return np.repeat(np.arange(len(terms)), counts), ranges(
            self.firsts[terms], counts
        )


def _multiply(
    scores: np.ndarray,
    query_mask: np.ndarray,
    n_rows: np.ndarray,
    docs: np.ndarray,
    terms: np.ndarray,
    weights: np.ndarray,
) -> list[np.ndarray]:
    """Set a group's scores by matrix multiplication where cheaper; return the remaining postings.

    Documents are batched by how much they overlap with the group. Each batch is multiplied over the
    prefix of the most frequent terms that maximizes the estimated savings.
    """
    order = np.argsort(-np.bincount(docs, n_rows.take(terms), len(scores)))
    rows = np.argsort(order).take(docs)
    batch_starts = np.arange(0, len(order), _DOCS_PER_MATMUL)
    cells = rows // _DOCS_PER_MATMUL * len(n_rows) + terms
    doc_freqs = np.bincount(cells, minlength=len(batch_starts) * len(n_rows)).reshape(
        len(batch_starts), -1
    )
    dense = np.zeros((len(scores), len(n_rows)), scores.dtype)
    dense[rows, terms] = weights
    query_mask = np.unpackbits(query_mask, axis=1, count=scores.shape[1]).astype(
        scores.dtype
    )
    n_multiplied = np.zeros(len(scores), terms.dtype)
    for start, n_updates in zip(
        batch_starts, doc_freqs * n_rows * _ROW_WIDTH, strict=True
    ):
        batch = order[start : start + _DOCS_PER_MATMUL]
        savings = lengths_to_offsets(
            n_updates * _CELLS_PER_POSTING - len(batch) * scores.shape[1]
        )
        if n_terms := savings.argmax():
            scores[batch] = (
                dense[start : start + len(batch), :n_terms] @ query_mask[:n_terms]
            )
            n_multiplied[batch] = n_terms
    remaining = np.flatnonzero(terms >= n_multiplied.take(docs))
    return [column.take(remaining) for column in (docs, terms, weights)]


def _accumulate_scores(
    scores: np.ndarray,
    row_offsets: np.ndarray,
    query_columns: np.ndarray,
    docs: np.ndarray,
    list_ids: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Add each weight to every query in its list, one document at a time for cache locality."""
    doc_order = np.argsort(docs, kind="stable")
    query_columns = query_columns.reshape(-1, _ROW_WIDTH)
    starts, n_rows = (
        arr.take(list_ids).take(doc_order)
        for arr in (row_offsets, np.diff(row_offsets))
    )
    weights = weights.take(doc_order)
    doc_offsets = lengths_to_offsets(np.bincount(docs, minlength=len(scores)))
    bounds = lengths_to_offsets(n_rows).take(doc_offsets)
    for batch in slices(np.diff(bounds), _CACHED_ROWS):
        posting_slice = slice(doc_offsets[batch.start], doc_offsets[batch.stop])
        columns = (
            query_columns.take(
                ranges(starts[posting_slice], n_rows[posting_slice]), axis=0
            )
            .ravel()
            .astype(np.intp)
        )
        increments = (
            weights[posting_slice]
            .repeat(_ROW_WIDTH)
            .reshape(-1, _ROW_WIDTH)
            .repeat(n_rows[posting_slice], axis=0)
            .ravel()
        )
        offsets = (
            bounds[batch.start : batch.stop + 1] - bounds[batch.start]
        ) * _ROW_WIDTH
        for row, (start, end) in zip(
            scores[batch], pairwise(offsets.tolist()), strict=True
        ):
            np.add.at(row, columns[start:end], increments[start:end])


def _most_frequent_terms(
    terms: np.ndarray, n_terms: int, min_count: float, limit: int
) -> np.ndarray:
    """Return up to ``limit`` terms occurring at least ``min_count`` times, most frequent first."""
    counts = np.bincount(terms, minlength=n_terms)
    frequent = np.flatnonzero(counts >= min_count)
    return frequent[np.argsort(-counts[frequent], kind="stable")[:limit]]


def _build_indicator_matrix(
    selected_terms: np.ndarray,
    n_terms: int,
    terms: np.ndarray,
    columns: np.ndarray,
    n_columns: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a boolean term-by-column matrix, and each entry's row (-1 for unselected terms)."""
    term_to_row = np.full(n_terms, -1, np.int32)
    term_to_row[selected_terms] = np.arange(len(selected_terms))
    indicator = np.zeros((len(selected_terms) + 1, n_columns), bool)
    rows = term_to_row.take(terms)
    indicator[rows, columns] = True
    return indicator[:-1], rows


def _cluster_queries(has_term: np.ndarray) -> list[np.ndarray]:
    """Cluster queries by vocabulary, recursively bisecting along the first principal component."""
    single_cluster = [np.arange(len(has_term))]
    if len(has_term) < 2 * _MIN_GROUP_SIZE:
        return single_cluster
    vectors = has_term / np.sqrt(
        has_term.sum(axis=1, keepdims=True, dtype=np.float32) + 1
    )
    vectors -= vectors.mean(axis=0)
    projection = vectors @ vectors[has_term.sum(axis=1).argmax()]
    for _ in range(_POWER_ITERATIONS):
        projection = vectors @ (projection @ vectors) / (np.abs(projection).max() or 1)
    del vectors
    halves = np.flatnonzero(projection > 0), np.flatnonzero(projection <= 0)
    left_counts, right_counts = (has_term[half].sum(axis=0) for half in halves)
    is_similar = left_counts @ right_counts >= _SIMILARITY_THRESHOLD * np.linalg.norm(
        left_counts
    ) * np.linalg.norm(right_counts)
    if is_similar or min(map(len, halves)) < _MIN_GROUP_SIZE:
        return single_cluster
    return [
        half[group] for half in halves for group in _cluster_queries(has_term[half])
    ]


def _pack_lists_into_rows(
    list_ids: np.ndarray, columns: np.ndarray, n_lists: int, n_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each list's columns into padded fixed-width rows; return the row offsets and rows."""
    lengths = np.bincount(list_ids, minlength=n_lists)
    row_offsets = lengths_to_offsets(-(-lengths // _ROW_WIDTH))
    padding = np.arange(
        n_columns,
        n_columns + _ROW_WIDTH,
        dtype=np.min_scalar_type(n_columns + _ROW_WIDTH),
    )
    rows = np.tile(padding, row_offsets[-1])
    rows[ranges(row_offsets[:-1] * _ROW_WIDTH, lengths)] = columns.take(
        stable_argsort(list_ids)
    )
    return row_offsets.astype(np.int32), rows
