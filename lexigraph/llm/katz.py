"""Score texts with a Katz backoff language model (Katz, 1987) of any size.

    P(word | context) = discount * count(context word) / count(context)   if that n-gram was seen
                        backoff(context) * P(word | shorter context)      otherwise

Discounts are Good-Turing estimates, and a backoff weight normalizes its context's probabilities to
sum to exactly one. The probability mass left over by the unigrams goes to the unknown word. Every
training n-gram is kept, in one partitioned table per order that is never shuffled once materialized.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lexigraph.llm import mail
from lexigraph.llm.blobs import from_blob, pack_numbers, to_blob, unpack_numbers
from lexigraph.llm.katz_tables import (
    LookupResult,
    NgramTable,
    Layout,
    build_ngram_table,
)
from lexigraph.llm.vocabulary import (
    END,
    START,
    EncodedTexts,
    SplitTexts,
    Vocabulary,
    split_texts,
)
from lexigraph.plans.lineage import release_tables

ORDER = 3
MAX_DISCOUNTED_COUNT = 5
SHARD_BYTES = 6 * 1024 * 1024

# Additive smoothing for the unigram baseline, applied to every token and to the unknown word.
BASE_SMOOTHING = 0.1

_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_TOKENS_SCHEMA = "shard long, scores binary, tokens binary, waiting binary"


@dataclass(frozen=True)
class KatzModel:
    """A model fitted on ``n_texts`` texts: a vocabulary and n-gram tables from unigrams up."""

    vocabulary: Vocabulary
    tables: tuple[NgramTable, ...]
    n_texts: int
    shard_bytes: int

    @property
    def n_tokens(self) -> int:
        """The number of training tokens, including one end marker per text."""
        return self.vocabulary.n_occurrences + self.n_texts

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_tokens, n_known, base_score, score)`` for each text.

        Scores are log10 probabilities of the whole text. ``n_known`` counts the tokens seen in
        training, and ``base_score`` comes from a smoothed unigram baseline, for comparison.
        Tokenization and edge cases are handled as in ``fit_katz``, so duplicate rows are each
        scored and an empty table gives an empty result.
        """
        texts = split_texts(docs, self.shard_bytes)
        tokens = _store_tokens(texts, self.vocabulary, self.n_texts, len(self.tables))
        scored = self._backed_off(tokens, len(self.tables), texts.n_shards)
        return mail.map_shards(scored.select("scores"), _unpack_scores, _SCORES_SCHEMA)

    def _backed_off(self, shards: DataFrame, order: int, n_shards: int) -> DataFrame:
        """Score the pending tokens, backing off to the next lower order for unseen n-grams."""
        if order == 0:
            return shards
        get_ngrams = partial(_get_pending_ngrams, order)
        apply_results = partial(_apply_lookup_results, order)
        updated_shards = self.tables[order - 1].look_up(
            shards, get_ngrams, apply_results, _TOKENS_SCHEMA
        )
        updated_shards = mail.store_shards(updated_shards, n_shards)
        release_tables(shards)
        return self._backed_off(updated_shards, order - 1, n_shards)


def fit_katz(
    docs: DataFrame,
    order: int = ORDER,
    max_discounted: int = MAX_DISCOUNTED_COUNT,
    shard_bytes: int = SHARD_BYTES,
) -> KatzModel:
    """Fit a model on n-grams of up to ``order`` tokens, discounting counts up to ``max_discounted``.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end marker is appended; start
    markers pad the context of the first tokens. A null or empty text is therefore one token.
    Duplicate rows are each counted, rows without an id are dropped, and other columns are ignored.
    A model fitted on an empty table contains only the unknown word and scores every text 0.
    Texts may be of any length, provided the task has 200 bytes of memory per word.
    """
    if order < 1 or max_discounted < 1:
        raise ValueError(
            "the order and the largest discounted count must be at least 1"
        )
    texts = split_texts(docs, shard_bytes)
    vocabulary = Vocabulary.of(texts)
    tokens = _store_tokens(texts, vocabulary, texts.n_texts, order)
    tables = []
    table = None
    layout = Layout.for_unigrams(texts.n_shards)
    for ngram_order in range(1, order + 1):
        get_ngrams = partial(_get_pending_ngrams, ngram_order)
        table, layout = build_ngram_table(
            tokens, get_ngrams, layout, table, max_discounted, texts.n_texts
        )
        tables.append(table)
    release_tables(tokens)
    return KatzModel(vocabulary, tuple(tables), texts.n_texts, shard_bytes)


def _store_tokens(
    texts: SplitTexts, vocabulary: Vocabulary, n_ends: int, order: int
) -> DataFrame:
    """Materialize shards of token ids, all pending a score, and release the split texts."""
    vocab_size = vocabulary.n_words + (n_ends > 0) + 1
    base_total = vocabulary.n_occurrences + n_ends + BASE_SMOOTHING * vocab_size
    tokens = vocabulary.encode(
        texts, partial(_tokenize_shard, order, n_ends, base_total), _TOKENS_SCHEMA
    )
    tokens = mail.store_shards(tokens, texts.n_shards)
    release_tables(texts.shards)
    return tokens


def _tokenize_shard(
    order: int, n_ends: int, base_total: float, texts: EncodedTexts
) -> pa.RecordBatch:
    ends = texts.offsets[1:]
    starts = texts.offsets[:-1] + np.arange(len(texts.doc_ids))
    counts = np.insert(texts.counts, ends, n_ends)
    n_known = np.add.reduceat(counts > 0, starts, dtype=np.int64)
    base_score = np.add.reduceat(
        np.log10((counts + BASE_SMOOTHING) / base_total), starts
    )
    tokens = np.insert(
        np.insert(texts.ids, ends, END), np.repeat(starts, order - 1), START
    )
    scores = (
        texts.doc_ids,
        np.diff(texts.offsets) + 1,
        n_known,
        base_score,
        np.zeros_like(base_score),
    )
    return _build_token_row(texts.shard, scores, tokens, tokens != START)


def _build_token_row(
    shard: int, scores: tuple, tokens: np.ndarray, is_pending: np.ndarray
) -> pa.RecordBatch:
    return mail.shard_row(
        shard=shard,
        scores=to_blob(*scores),
        tokens=pack_numbers(tokens[None]),
        waiting=to_blob(np.packbits(is_pending)),
    )


def _waiting(shard: mail.Shard) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's tokens and the positions of those still pending a score."""
    is_pending = np.unpackbits(*from_blob(shard["waiting"])).view(bool)
    return unpack_numbers(shard["tokens"])[0], np.flatnonzero(is_pending)


def _get_pending_ngrams(order: int, shard: mail.Shard) -> np.ndarray:
    tokens, positions = _waiting(shard)
    grams = np.empty((order, len(positions)), np.int64)
    starts = positions - (order - 1)
    for offset, ids in enumerate(grams):
        tokens[offset:].take(starts, out=ids, mode="clip")
    return grams


def _apply_lookup_results(
    order: int, shard: mail.Shard, found: LookupResult
) -> pa.RecordBatch:
    """Add the lookup results to the scores.

    Only tokens with an unseen n-gram, their contexts and the end markers are retained.
    """
    tokens, positions = _waiting(shard)
    *other_columns, score = from_blob(shard["scores"])
    keep_mask = tokens == END
    text_indices = (np.cumsum(keep_mask) - keep_mask).take(positions)
    score = score + np.bincount(text_indices, found.log_weight, len(score))
    unseen = positions[~found.is_seen]
    is_pending = np.zeros_like(keep_mask)
    is_pending[unseen] = True
    for lag in range(order - 1):
        keep_mask[unseen - lag] = True
    return _build_token_row(
        shard["shard"],
        (*other_columns, score),
        tokens[keep_mask],
        is_pending[keep_mask],
    )


def _unpack_scores(shard: mail.Shard) -> pa.RecordBatch:
    return pa.record_batch(from_blob(shard["scores"]), _SCORES_SCHEMA.split()[::2])
