"""Recompression (Jeż, 2015): each round replaces runs, then pairs, of symbols with new symbols.

A new symbol's ID is a hash of its level and its children, and a hash of that ID decides whether it
is the left or right half of a pair. All tasks thus assign the same IDs without a shared dictionary.

Each symbol also records its context: the words inspected to form it. The symbol appears wherever
those words do. Identical text windows therefore have the same interior symbols (those whose
context lies inside the window), even if their boundaries are parsed differently.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from lexigraph.llm.arrays import run_start_mask, mix64
from lexigraph.llm.grams import unique_ngrams

NO_ANCHOR = 0

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_RANK_BITS = 8


class Symbols(NamedTuple):
    """Symbol arrays: ID ``name``, word span ``[start, end)`` and context span ``[low, high)``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def at(self, indices: np.ndarray) -> "Symbols":
        """Return the symbols at the given indices."""
        return Symbols(*(column[indices] for column in self))


def window_anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor of the window at each word, and the sorted anchors that occur repeatedly.

    An anchor identifies a window's top-ranked interior symbol and its context, or is ``NO_ANCHOR``.
    It depends only on the window's words, so windows with different anchors cannot be equal.
    """
    target_length = max(window // 5, 2)
    # Sparse table: entry i of row k is a candidate anchor for the 2**k windows starting at i.
    candidates = np.full((window.bit_length(), len(words)), NO_ANCHOR, np.uint64)
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words)])
    all_anchors = []
    for symbols in _iter_new_symbols(
        words, rounds=math.ceil(math.log(target_length, 4 / 3)) + 1
    ):
        symbol_ids, start, end, low, high = symbols.at(
            np.flatnonzero(
                (symbols.high - symbols.low <= window)
                & (symbols.low >= 0)
                & (symbols.high <= len(words))
            )
        )
        # Prefer longer symbols, then narrower contexts, which fit into the most windows.
        slack = (window - (high - low)) * 15 // window
        rank = np.minimum(end - start, target_length) * 15 // target_length * 16 + slack
        anchor = mix64(symbol_ids + prefix_sums[high] - prefix_sums[low]) >> _RANK_BITS
        anchor |= rank.astype(np.uint64) << (64 - _RANK_BITS)
        first_window = np.maximum(high - window, 0)
        row = np.log2(low + 1 - first_window).astype(np.int64)
        for position in (first_window, low + 1 - (1 << row)):
            np.maximum.at(candidates.reshape(-1), row * len(words) + position, anchor)
        all_anchors.append(anchor)
    for row in range(len(candidates) - 1, 0, -1):
        half = 1 << (row - 1)
        np.maximum(candidates[row - 1], candidates[row], out=candidates[row - 1])
        np.maximum(
            candidates[row - 1, half:],
            candidates[row, :-half],
            out=candidates[row - 1, half:],
        )
    all_anchors = np.sort(np.concatenate(all_anchors))
    duplicates = all_anchors[~run_start_mask(all_anchors)]
    return candidates[0].copy(), duplicates[run_start_mask(duplicates)]


def window_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """Return a 64-bit hash of each full window, deterministic across tasks."""
    return _label_by_doubling(words, window, _hash_pair)


def window_class_ids(words: np.ndarray, window: int) -> np.ndarray:
    """Given word IDs, assign each full window an ID that only identical windows share."""

    def encode_pairs(left: np.ndarray, right: np.ndarray, _: int) -> np.ndarray:
        return unique_ngrams(np.stack([left, right], dtype=np.int64))[1]

    return _label_by_doubling(words, window, encode_pairs)


def _label_by_doubling(
    labels: np.ndarray, window: int, combine: Callable
) -> np.ndarray:
    """Label windows by prefix doubling, combining the labels of two possibly overlapping halves."""
    length = 1
    while length < window:
        step = min(length, window - length)
        labels = combine(labels[:-step], labels[step:], length)
        length = length + step
    return labels


def _iter_new_symbols(words: np.ndarray, rounds: int) -> Iterator[Symbols]:
    """Yield the symbols created by each step. Contexts near either end extend out of bounds."""
    sentinel = np.zeros(1, np.uint64)
    padded_words = np.concatenate([sentinel, words, sentinel])
    positions = np.arange(-1, len(words) + 1, dtype=np.int32)
    symbols = Symbols(
        padded_words.copy(), positions, positions + 1, positions.copy(), positions + 1
    )
    for round_number in range(1, rounds + 1):
        symbols, runs = _compress_runs(symbols, padded_words, 2 * round_number)
        yield runs
        symbols, pairs = _compress_pairs(symbols, 2 * round_number + 1)
        yield pairs


def _compress_runs(
    symbols: Symbols, padded_words: np.ndarray, salt: int
) -> tuple[Symbols, Symbols]:
    """Collapse each maximal run of equal symbols and return ``(all symbols, new symbols)``."""
    symbol_ids, start, end, _, _ = symbols
    # One word of context on each side usually shows that a neighbour differs. Otherwise the
    # neighbour's entire context is needed.
    low = np.minimum(symbols.low, start - 1)
    high = np.maximum(symbols.high, end + 1)
    first_words = padded_words[start + 1]
    last_words = padded_words[end]
    matches_next = np.flatnonzero(first_words[:-1] == first_words[1:])
    matches_previous = np.flatnonzero(last_words[:-1] == last_words[1:]) + 1
    for indices, step in ((matches_next, 1), (matches_previous, -1)):
        low[indices] = np.minimum(low[indices], symbols.low[indices + step])
        high[indices] = np.maximum(high[indices], symbols.high[indices + step])

    is_run_start = run_start_mask(symbol_ids)
    repeats = np.flatnonzero(~is_run_start)
    first = repeats[is_run_start[repeats - 1]] - 1
    last = repeats[np.append(is_run_start, True)[repeats + 1]]
    symbol_ids[first], end[first] = (
        _hash_pair(symbol_ids[first], (last - first).view(np.uint64), salt),
        end[last],
    )
    run_starts = np.repeat(first, last - first)
    np.minimum.at(low, run_starts, low[repeats])
    np.maximum.at(high, run_starts, high[repeats])
    symbols = Symbols(symbol_ids, start, end, low, high)
    return (
        symbols.at(np.flatnonzero(is_run_start)) if len(repeats) else symbols
    ), symbols.at(first)


def _compress_pairs(symbols: Symbols, salt: int) -> tuple[Symbols, Symbols]:
    """Merge each adjacent left-right pair of symbols and return ``(all symbols, new symbols)``."""
    symbol_ids, _, end, low, high = symbols
    is_left = (symbol_ids * (_HASH_MULTIPLIER**salt % 2**64)).view(np.int64) < 0
    # Merged or not, a symbol depends on the one neighbour it could pair with, so add that context.
    neighbour = np.arange(-1, len(symbol_ids) - 1) + 2 * is_left
    symbols = symbols._replace(
        low=np.minimum(low, low.take(neighbour, mode="clip")),
        high=np.maximum(high, high.take(neighbour, mode="clip")),
    )
    is_pair_start = is_left[:-1] & ~is_left[1:]
    first = np.flatnonzero(is_pair_start)
    symbol_ids[first], end[first] = (
        _hash_pair(symbol_ids[first], symbol_ids[first + 1], salt),
        end[first + 1],
    )
    return symbols.at(np.flatnonzero(np.append(True, ~is_pair_start))), symbols.at(
        first
    )


def _hash_pair(left: np.ndarray, right: np.ndarray, salt: int) -> np.ndarray:
    return mix64(mix64(left + _HASH_MULTIPLIER * salt % 2**64) + right)
