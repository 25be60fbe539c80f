"""A suffix array and a wavelet tree over it, both supporting vectorized batch queries.

The suffixes that share a prefix form a contiguous range of the suffix array. Finding the next
occurrence of that prefix after a given position is a successor query on the range's values.
"""

import numpy as np

from lexigraph.llm.arrays import lengths_to_offsets, run_start_mask

NO_POSITION = np.iinfo(np.int64).max // 2


class SuffixArray:
    """Suffix array of ``symbols``, built by prefix doubling (Manber and Myers, 1993).

    The last symbol must be unique. ``order`` holds the sorted suffixes, and ``ranks[k][i]`` is the
    index in ``order`` of the first suffix that shares its first ``2**k`` symbols with suffix ``i``.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.order = np.arange(len(symbols), dtype=np.int32)
        self.ranks: list[np.ndarray] = []
        rank = np.empty_like(self.order)
        tied = self.order.copy()
        keys = symbols
        while len(tied):
            sort_order = np.argsort(keys)
            suffixes = self.order[tied[sort_order]]
            is_run_start = run_start_mask(keys[sort_order])
            self.order[tied], rank = suffixes, rank.copy()
            rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
            still_tied = np.flatnonzero(
                ~(is_run_start & np.append(is_run_start[1:], True))
            )
            tied = tied[still_tied]
            suffixes = suffixes[still_tied]
            keys = (
                rank[suffixes].astype(np.int64) << 32
                | rank[suffixes + (1 << len(self.ranks))]
            )
            self.ranks.append(rank)

    def ranges(self, starts: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of ``order`` matching the ``2**level`` symbols at each start."""
        low = self.ranks[level][starts].astype(np.int64)
        return low, low + np.bincount(self.ranks[level])[low]

    def common_after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length for each pair of distinct positions."""
        length = np.zeros_like(left)
        for level, rank in reversed([*enumerate(self.ranks)]):
            length += (rank[left + length] == rank[right + length]) * (1 << level)
        return length

    def common_before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common suffix length before each pair of positions ``left < right``."""
        length = np.zeros_like(left)
        for level, rank in reversed([*enumerate(self.ranks)]):
            extended = length + (1 << level)
            matches = rank.take(left - extended, mode="clip") == rank.take(
                right - extended, mode="clip"
            )
            length = np.where(matches & (extended <= left), extended, length)
        return length


class WaveletTree:
    """Wavelet tree over non-negative integers, with one bit vector per level, highest bit first.

    Each level's nodes are stored contiguously, as in the wavelet matrix (Claude and Navarro, 2012).
    """

    def __init__(self, values: np.ndarray) -> None:
        self._limit = int(values.max(initial=0)) + 1
        self._levels = []
        for bit in reversed(range(self._limit.bit_length())):
            is_set = values & (1 << bit) != 0
            self._levels.append((bit, _BitVector(is_set)))
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])

    def successor(
        self, low: np.ndarray, high: np.ndarray, min_value: np.ndarray
    ) -> np.ndarray:
        """Return the smallest value ``>= min_value`` in ``values[low:high]``, or ``NO_POSITION``."""
        n_below = self._count_below(
            np.stack([low, high]), np.minimum(min_value, self._limit)
        )
        return np.where(
            n_below < high - low,
            self._select(np.stack([low, high]), n_below),
            NO_POSITION,
        )

    def _count_below(self, bounds: np.ndarray, limit: np.ndarray) -> np.ndarray:
        count = np.zeros_like(limit)
        for bit, vector in self._levels:
            zeros, ones = vector.children(bounds)
            is_set = limit & (1 << bit) != 0
            count += is_set * (zeros[1] - zeros[0])
            bounds = np.where(is_set, ones, zeros)
        return count

    def _select(self, bounds: np.ndarray, rank: np.ndarray) -> np.ndarray:
        value = np.zeros_like(rank)
        for bit, vector in self._levels:
            zeros, ones = vector.children(bounds)
            is_set = rank >= zeros[1] - zeros[0]
            rank = rank - is_set * (zeros[1] - zeros[0])
            value += is_set * (1 << bit)
            bounds = np.where(is_set, ones, zeros)
        return value


class _BitVector:
    def __init__(self, bits: np.ndarray) -> None:
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self._n_zeros = len(bits) - self._ones_before[-1]

    def children(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its positions in the next level's zero and one branches."""
        word_idx = positions >> 6
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        n_ones = self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )
        return positions - n_ones, self._n_zeros + n_ones
