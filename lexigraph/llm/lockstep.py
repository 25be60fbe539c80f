"""Vectorized two-pointer merge of two tokenizations of the same bytes, over a batch of documents.

A state vector holds an A pointer and a B pointer for every document. Each iteration links the two
current tokens and advances the pointer whose token ends first. Both pointers advance at a cut, a
token boundary shared by A and B. Finished documents are dropped from the vector.
"""

from typing import NamedTuple

import numpy as np

# A long document would need many iterations after the rest of the batch has finished. To avoid
# this, check A tokens at this interval and start a new segment after each one that ends at a cut.
_RESTART_TOKENS = 128


class TokenBatch(NamedTuple):
    """Flattened tokens of a batch. Document ``n`` spans ``offsets[n]`` to ``offsets[n + 1]``."""

    ids: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TokenLinks(NamedTuple):
    """Batch indices of overlapping token pairs, and whether both tokens end at the same byte."""

    a: np.ndarray
    b: np.ndarray
    is_cut: np.ndarray


def merge(a_tokens: TokenBatch, b_tokens: TokenBatch) -> TokenLinks:
    """Return all token links in iteration order. ``ends`` must be batch-level byte offsets."""
    a, b, stop = _init_pointers(a_tokens, b_tokens)
    links = [TokenLinks(a[:0], b[:0], np.empty(0, bool))]
    while len(a):
        end_diff = a_tokens.ends.take(a) - b_tokens.ends.take(b)
        links.append(TokenLinks(a, b, end_diff == 0))
        a, b = a + (end_diff <= 0), b + (end_diff >= 0)
        if not (active := a < stop).all():
            a, b, stop = a[active], b[active], stop[active]
    return TokenLinks(*map(np.concatenate, zip(*links, strict=True)))


def _init_pointers(
    a_tokens: TokenBatch, b_tokens: TokenBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's start index in A, start index in B and exclusive stop index in A."""
    a_last = np.arange(_RESTART_TOKENS, len(a_tokens.ends), _RESTART_TOKENS)
    b_last = b_tokens.ends.searchsorted(a_tokens.ends[a_last])
    is_cut = a_tokens.ends[a_last] == b_tokens.ends[b_last]
    a_bounds = np.union1d(a_tokens.offsets, a_last[is_cut] + 1)
    return (
        a_bounds[:-1],
        np.union1d(b_tokens.offsets, b_last[is_cut] + 1)[:-1],
        a_bounds[1:],
    )
