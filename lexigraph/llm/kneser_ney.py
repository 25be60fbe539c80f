"""Two interpolated Kneser-Ney bigram models, one per class, that back off to shared counts.

    per-class bigram counts  ->  word continuation counts  ->  stem counts  ->  shared counts

Every count is discounted, and the discounted mass passes to the next level (Kneser and Ney, 1995).
``PLAIN_SMOOTHING`` does nothing more: each class is estimated from its own counts, and only the
last level is shared.

When a few words in a long text determine its class, sampling noise from all the other words can
outweigh them. ``CONTRASTIVE_SMOOTHING`` therefore also discounts each count by as much as the other
class's count can explain. Rare expressions, and those that both classes use, move entirely to the
shared level, so a chance occurrence, or a language that is slightly more common in one class, does
not count as evidence.

A stem (the first few bytes of a word) pools the mass discounted from its words. This lets the model
recognize a family of inflected forms even if each form is rare or was never seen in training.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from lexigraph.llm.arrays import mix64
from lexigraph.llm.words import WordSpans

# Stem lengths in bytes, in backoff order.
STEM_BYTES = (7, 6, 5, 4)

_TEXT_BOUNDARY = 0
_LENGTH_SHIFT = 56


class Smoothing(NamedTuple):
    """Discounting parameters for each backoff level.

    With a nonzero ``contrast``, a class keeps only the count in excess of ``contrast`` times the
    other class's frequency, and the discounts of the larger class scale with its size.
    ``ordinary_share`` is the weight with which the class 0 model is mixed into class 1, so that
    ordinary passages cannot outweigh the rest. With ``discounts_repeats``, repeats of a bigram
    within one text, such as from a looping line, are discounted entirely.
    """

    pair_discount: float = 0.75
    word_discount: float = 0.75
    stem_discount: float = np.inf
    contrast: float = 0
    ordinary_share: float = 0
    discounts_repeats: bool = False


PLAIN_SMOOTHING = Smoothing()
CONTRASTIVE_SMOOTHING = Smoothing(
    3, 2, 3, contrast=4, ordinary_share=0.8, discounts_repeats=True
)


class Bigrams(NamedTuple):
    """The words and end markers of a batch of texts, each with its longest stem."""

    words: np.ndarray
    stems: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Bigrams":
        """Extract bigrams of lowercased words with punctuation removed."""
        spans = WordSpans.folded(texts)
        word_ids, stems = (
            np.insert(values, spans.offsets[1:], _TEXT_BOUNDARY).view(np.int64)
            for values in (spans.names(), spans.heads(STEM_BYTES[0]))
        )
        return cls(word_ids, stems, spans.offsets + np.arange(len(spans.offsets)))

    @property
    def contexts(self) -> np.ndarray:
        """The word preceding each word. A text's end marker is also the next text's start marker."""
        return np.roll(self.words, 1)


class ClassModels(NamedTuple):
    """The models of both classes. Arrays have a column per class and a last row for unseen entries.

    The rows for ``words`` are followed by rows for ``stems``, each covering that stem's unseen words.
    """

    words: pd.Index
    stems: pd.Index
    word_probability: np.ndarray
    backoff_weight: np.ndarray
    pairs: pd.Index
    pair_probability: np.ndarray
    ordinary_share: float

    @classmethod
    def estimate(
        cls, words: pa.Table, pairs: pa.Table, smoothing: Smoothing
    ) -> "ClassModels":
        """Estimate both models from count columns suffixed with their class label, 0 or 1.

        ``words`` has each ``word``'s longest ``stem``, its count as a bigram context (``leads``),
        and its number of distinct predecessors (``follows``). ``pairs`` has the count ``n`` of each
        ``(context, word)`` bigram that exceeds the discount; all others are discounted to zero.
        """
        word_index = pd.Index(words["word"].to_numpy())
        continuation_counts = _stack_class_counts(words, "follows")
        stems, word_probability = _estimate_lower_orders(
            continuation_counts, words["stem"].to_numpy(), smoothing
        )
        context_counts = np.vstack(
            [_stack_class_counts(words, "leads"), np.zeros((len(stems), 2)), np.ones(2)]
        )

        contexts = pairs["context"].to_numpy()
        context_rows = word_index.get_indexer(contexts)
        discounted = _discount_counts(
            _stack_class_counts(pairs, "n"),
            context_counts.sum(axis=0),
            smoothing.pair_discount,
            smoothing,
        )
        pair_probability = discounted / np.maximum(context_counts[context_rows], 1)
        backoff_weight = np.ones_like(context_counts)
        np.subtract.at(backoff_weight, context_rows, pair_probability)
        return cls(
            word_index,
            pd.Index(stems),
            word_probability.astype(np.float32),
            backoff_weight.astype(np.float32),
            pd.Index(_bigram_keys(contexts, pairs["word"].to_numpy())),
            np.vstack([pair_probability, np.zeros(2)]).astype(np.float32),
            smoothing.ordinary_share,
        )

    def probabilities(self, bigrams: Bigrams) -> np.ndarray:
        """Return the probability of each word given its context, for each class."""
        word_rows = self._rows(bigrams)
        pair_rows = self.pairs.get_indexer(
            _bigram_keys(bigrams.contexts, bigrams.words)
        )
        backoff = self.backoff_weight.take(np.roll(word_rows, 1), axis=0)
        lower_order_probs = self.word_probability.take(word_rows, axis=0)
        probs = (
            self.pair_probability.take(pair_rows, axis=0) + backoff * lower_order_probs
        )
        probs[:, 1] += self.ordinary_share * (probs[:, 0] - probs[:, 1])
        return probs

    def log_ratios(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean per-word log-likelihood ratio of class 1 to class 0."""
        bigrams = Bigrams.of(texts)
        likelihood = self.probabilities(bigrams)
        ratios = np.log(likelihood[:, 1] / likelihood[:, 0])
        return np.add.reduceat(ratios, bigrams.offsets[:-1], dtype=float) / np.diff(
            bigrams.offsets
        )

    def _rows(self, bigrams: Bigrams) -> np.ndarray:
        """Return each word's row index, falling back to its longest known stem and then to -1."""
        rows = self.words.get_indexer(bigrams.words)
        unseen = np.flatnonzero(rows < 0)
        for n_bytes in STEM_BYTES:
            stem_indices = self.stems.get_indexer(
                _stem_keys(bigrams.stems[unseen], n_bytes)
            )
            rows[unseen[stem_indices >= 0]] = (
                len(self.words) + stem_indices[stem_indices >= 0]
            )
            unseen = unseen[stem_indices < 0]
        return rows


def _estimate_lower_orders(
    continuation_counts: np.ndarray, stems: np.ndarray, smoothing: Smoothing
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stems that survive discounting, and probabilities for words, stems and unknowns.

    A stem's discounted count is distributed over its words, and the leftover mass over all words,
    in both cases in proportion to the mass discounted from each word across both classes.
    """
    class_sizes = continuation_counts.sum(axis=0) + 1
    discounted = _discount_counts(
        continuation_counts, class_sizes, smoothing.word_discount, smoothing
    )
    levels = list(
        _stem_counts(continuation_counts - discounted, stems, class_sizes, smoothing)
    )
    retained_stems = np.concatenate([keys for keys, _ in levels])

    shared_mass = np.append(
        (continuation_counts - discounted).sum(axis=1), np.ones(len(retained_stems) + 1)
    )
    counts = np.vstack([discounted, np.zeros((len(retained_stems) + 1, 2))])
    for n_bytes, (keys, stem_counts) in zip(STEM_BYTES, levels, strict=True):
        stem_indices = pd.Index(keys).get_indexer(
            _stem_keys(np.append(stems, retained_stems), n_bytes)
        )
        matched_rows = np.flatnonzero(stem_indices >= 0)
        stem_indices = stem_indices[stem_indices >= 0]
        weights = (
            shared_mass[matched_rows]
            / np.bincount(stem_indices, shared_mass[matched_rows])[stem_indices]
        )
        counts[matched_rows] += stem_counts[stem_indices] * weights[:, None]
    counts += np.outer(
        shared_mass / shared_mass.sum(), class_sizes - counts.sum(axis=0)
    )
    return retained_stems, counts / class_sizes


def _stem_counts(
    backoff_mass: np.ndarray,
    stems: np.ndarray,
    class_sizes: np.ndarray,
    smoothing: Smoothing,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each stem length, yield the stems that survive discounting and their discounted counts.

    Each level pools the mass that was discounted from the previous level.
    """
    for n_bytes in STEM_BYTES:
        stems, stem_indices = np.unique(_stem_keys(stems, n_bytes), return_inverse=True)
        pooled = np.column_stack(
            [np.bincount(stem_indices, counts) for counts in backoff_mass.T]
        )
        discounted = _discount_counts(
            pooled, class_sizes, smoothing.stem_discount, smoothing
        )
        backoff_mass = pooled - discounted
        yield stems[discounted.any(axis=1)], discounted[discounted.any(axis=1)]


def _stem_keys(stems: np.ndarray, n_bytes: int) -> np.ndarray:
    """Truncate stems to ``n_bytes`` and store that length in the most significant byte."""
    return stems & ((1 << 8 * n_bytes) - 1) | n_bytes << _LENGTH_SHIFT


def _discount_counts(
    counts: np.ndarray, class_sizes: np.ndarray, discount: float, smoothing: Smoothing
) -> np.ndarray:
    scale = class_sizes / class_sizes.min() if smoothing.contrast else 1
    other_class_counts = (counts / scale)[:, ::-1]
    return np.maximum(
        counts - scale * (discount + smoothing.contrast * other_class_counts), 0
    )


def _stack_class_counts(counts: pa.Table, column_prefix: str) -> np.ndarray:
    return np.column_stack(
        [counts[f"{column_prefix}_{label}"].to_numpy() for label in (0, 1)]
    ).astype(float)


def _bigram_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix64(contexts.view(np.uint64)).view(np.int64) + words
