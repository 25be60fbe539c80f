"""Operations on n-gram blocks: word id matrices with a row per position and a column per n-gram."""

from collections.abc import Iterator

import numpy as np

from lexigraph.llm.arrays import lengths_to_offsets, run_start_mask
from lexigraph.llm.blobs import SMALL_BLOB_BYTES, pack_numbers, unpack_numbers

_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_MIN_SLOT_BITS = 14


def unique_ngrams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and the index of each input n-gram among them."""
    distinct, order, run_starts = _sort_ngrams(grams)
    inverse = np.empty_like(order)
    inverse[order] = np.repeat(
        np.arange(len(run_starts)), np.diff(run_starts, append=len(order))
    )
    return distinct, inverse


def count_ngrams(grams: np.ndarray, counts: np.ndarray | None = None) -> np.ndarray:
    """Return the sorted distinct n-grams with an extra row of summed ``counts`` (default 1 each)."""
    distinct, order, run_starts = _sort_ngrams(grams, counts is not None)
    bounds = np.append(run_starts, grams.shape[1])
    cumulative_counts = (
        bounds
        if counts is None
        else lengths_to_offsets(counts.take(order)).take(bounds)
    )
    return np.vstack([distinct, np.diff(cumulative_counts)])


def lookup_ngrams(
    known: np.ndarray, queries: np.ndarray, attempt: int = 0
) -> np.ndarray:
    """Return the index of each query among the distinct ``known`` n-grams, or -1 if it is absent.

    Builds a hash table of the known n-grams. The few that are overwritten by a collision are
    searched recursively with the next hash function.
    """
    n_known = known.shape[1]
    if not (n_known and queries.shape[1]):
        return np.full(queries.shape[1], -1)
    n_bits = max(n_known.bit_length() + 1, _MIN_SLOT_BITS)
    hash_table = np.full(1 << n_bits, -1, np.min_scalar_type(-n_known))
    slots = _hash_to_slots(known, attempt, n_bits)
    known_indices = np.arange(n_known, dtype=hash_table.dtype)
    hash_table[slots] = known_indices
    collided = np.flatnonzero(hash_table.take(slots) != known_indices)

    indices = hash_table.take(_hash_to_slots(queries, attempt, n_bits)).astype(np.int64)
    is_mismatch = np.zeros(len(indices), bool)
    for known_ids, query_ids in zip(known, queries, strict=True):
        is_mismatch |= known_ids.take(indices) != query_ids
    misses = np.flatnonzero(is_mismatch & (indices >= 0))
    retry_indices = lookup_ngrams(
        known.take(collided, axis=1), queries.take(misses, axis=1), attempt + 1
    )
    indices[misses] = np.append(collided, -1).take(retry_indices)
    return indices


def context_start_mask(grams: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first of the sorted n-grams for each context."""
    return run_start_mask(np.zeros(grams.shape[1], bool), *grams[:-1])


def hash_ngrams(grams: np.ndarray) -> np.ndarray:
    """Hash each n-gram to an integer in [0, 2**30)."""
    return _hash_to_slots(grams, 0, 30).astype(np.int32)


def pack_grams(grams: np.ndarray) -> bytes:
    """Serialize sorted n-grams and any extra rows, delta-encoding all but small blocks."""
    if grams.nbytes < SMALL_BLOB_BYTES:
        return pack_numbers(grams)
    deltas = grams.copy()
    same_prefix = np.ones(grams.shape[1] - 1, bool)
    for delta, ids in zip(deltas, grams):
        delta[1:] -= ids[:-1] * same_prefix
        same_prefix &= delta[1:] == 0
    return pack_numbers(deltas)


def unpack_grams(blob: bytes) -> np.ndarray:
    """Deserialize a block written by ``pack_grams``."""
    grams = unpack_numbers(blob)
    if grams.nbytes < SMALL_BLOB_BYTES:
        return grams
    prefix_changed = grams[0] != 0
    np.cumsum(grams[0], out=grams[0])
    for ids in grams[1:]:
        if prefix_changed[1:].all():
            break
        running_totals = np.cumsum(ids)
        run_offsets = running_totals - ids
        run_offsets *= prefix_changed
        prefix_changed |= ids != 0
        np.subtract(
            running_totals, np.maximum.accumulate(run_offsets, out=run_offsets), out=ids
        )
    return grams


def _sort_ngrams(
    grams: np.ndarray, with_order: bool = True
) -> tuple[np.ndarray, np.ndarray | None, np.ndarray]:
    """Return the distinct n-grams, the sort order, and where each distinct n-gram starts in it.

    Sorting integers is many times faster than an argsort, so this is a radix sort with the widest
    digits that fit into one integer alongside each n-gram's index. The distinct n-grams are decoded
    from the sorted digits, since gathering them from the block by random access would cost more.
    """
    widths = [int(ids.max(initial=0)).bit_length() for ids in grams]
    index_bits = grams.shape[1].bit_length() if with_order or sum(widths) > 63 else 0
    index_mask, passes = (1 << index_bits) - 1, []
    for digit in _digits(grams, widths, 63 - index_bits):
        keys = (digit.take(passes[0] & index_mask) if passes else digit) << index_bits
        if index_bits:
            keys |= np.arange(len(keys))
        keys.sort()
        passes = [*(prev_keys.take(keys & index_mask) for prev_keys in passes), keys]
    order = passes[0] & index_mask if with_order else None
    for keys in passes:
        keys >>= index_bits
    run_starts = np.flatnonzero(run_start_mask(*passes))
    digits = [keys.take(run_starts) for keys in passes]
    return _decode_digits(digits, widths, 63 - index_bits), order, run_starts


def _digits(grams: np.ndarray, widths: list[int], n_bits: int) -> Iterator[np.ndarray]:
    """Concatenate the bits of each n-gram's ids and yield radix digits, least significant first."""
    digit, used_bits = 0, 0
    for ids, width in zip(reversed(grams), reversed(widths), strict=True):
        while (free_bits := n_bits - used_bits) < width:
            yield digit | (ids & ((1 << free_bits) - 1)) << used_bits
            ids = ids >> free_bits
            width = width - free_bits
            digit = 0
            used_bits = 0
        digit = digit | ids << used_bits if used_bits else ids
        used_bits = used_bits + width
    yield digit


def _decode_digits(
    digits: list[np.ndarray], widths: list[int], n_bits: int
) -> np.ndarray:
    """Reconstruct n-grams from the digits produced by ``_digits``."""
    grams = np.zeros((len(widths), len(digits[0])), np.int64)
    bit_offset = sum(widths)
    for ids, width in zip(grams, widths, strict=True):
        bit_offset -= width
        for digit_index, digit in enumerate(digits):
            if -n_bits < (shift := digit_index * n_bits - bit_offset) < width:
                ids |= digit << shift if shift > 0 else digit >> -shift
        ids &= (1 << width) - 1
    return grams


def _hash_to_slots(grams: np.ndarray, attempt: int, n_bits: int) -> np.ndarray:
    hashes = np.zeros(grams.shape[1], np.uint64)
    for ids in grams:
        hashes += ids.view(np.uint64)
        hashes *= pow(_GOLDEN_RATIO, attempt + 1, 2**64)
    hashes >>= 64 - n_bits
    return hashes.view(np.int64)
