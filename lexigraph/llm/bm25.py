"""BM25 inverted index for a single shard of documents (Robertson and Zaragoza, 2009)."""

from typing import NamedTuple

import numpy as np

from lexigraph.llm.arrays import (
    lengths_to_offsets,
    ranges,
    run_start_mask,
    stable_argsort,
)

K1 = 1.2
B = 0.75

# Weights are quantized to multiples of this, so sums are exact in any order and equal scores tie.
_WEIGHT_UNIT = 2.0**-28


def inverse_document_frequency(doc_freq: np.ndarray, n_documents: int) -> np.ndarray:
    """Return the IDF of terms that occur in ``doc_freq`` out of ``n_documents`` documents."""
    return np.log1p((n_documents - doc_freq + 0.5) / (doc_freq + 0.5))


def term_frequencies(
    documents: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct (term, document) pairs in ascending order, with their counts."""
    pairs = np.sort(terms.astype(np.int64) << 32 | documents)
    run_starts = np.flatnonzero(run_start_mask(pairs))
    distinct = pairs.take(run_starts)
    return distinct >> 32, distinct & 0xFFFFFFFF, np.diff(run_starts, append=len(pairs))


class Bm25Index(NamedTuple):
    """Postings sorted by term, then document. ``n_holding`` is the number of postings per term.

    ``holders`` stores each posting's document and ``counts`` its term frequency. ``queries`` holds
    the indices of the postings for each document's rarest terms.
    """

    idf: np.ndarray
    saturation: np.ndarray
    n_holding: np.ndarray
    holders: np.ndarray
    counts: np.ndarray
    queries: np.ndarray

    @classmethod
    def build(
        cls,
        documents: np.ndarray,
        terms: np.ndarray,
        idf: np.ndarray,
        relative_lengths: np.ndarray,
        n_query_terms: int,
    ) -> "Bm25Index":
        """Index term occurrences. Each document's query is its ``n_query_terms`` rarest terms.

        ``idf`` has one entry per term, and ``relative_lengths`` is each document's length divided
        by the corpus mean. Ties in IDF are broken in favor of the smaller term index.
        """
        term, document, count = term_frequencies(documents, terms)
        doc_dtype = np.min_scalar_type(len(relative_lengths))
        index = cls(
            idf.astype(np.float32),
            (K1 * (1 - B + B * relative_lengths)).astype(np.float32),
            np.bincount(term, minlength=len(idf)).astype(doc_dtype),
            document.astype(doc_dtype),
            count.astype(np.min_scalar_type(count.max(initial=0))),
            np.arange(len(term), dtype=np.int32),
        )
        # The bit patterns of positive floats sort in the same order as their values.
        idf_order = stable_argsort((2**31 - 1 - index.idf.view(np.int32)).take(term))
        idf_order = idf_order.take(
            np.argsort(index.holders.take(idf_order), kind="stable")
        )
        n_terms = np.bincount(document)
        query_postings = idf_order[
            ranges(lengths_to_offsets(n_terms)[:-1], np.minimum(n_terms, n_query_terms))
        ]
        return index._replace(queries=np.sort(query_postings).astype(np.int32))

    def weights(self, terms: np.ndarray, postings: np.ndarray) -> np.ndarray:
        """Return each posting's BM25 score contribution; ``terms`` gives each posting's term."""
        term_freq = self.counts.take(postings).astype(np.float32)
        saturation = self.saturation.take(self.holders.take(postings))
        weight = self.idf.take(terms) * term_freq * (K1 + 1) / (term_freq + saturation)
        return np.ceil(weight / _WEIGHT_UNIT).astype(float) * _WEIGHT_UNIT
