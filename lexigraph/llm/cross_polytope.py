"""Cross-polytope locality-sensitive hashing (LSH) of unit vectors (Andoni et al., 2015).

Three rounds of random sign flips and fast Hadamard transforms approximate a random rotation, and
the rotated vector is hashed to the nearest signed axis. Each table concatenates as many of these
hashes as needed to produce bucket codes with the requested number of bits.
"""

from dataclasses import dataclass

import numpy as np

# A full cross-polytope has 64 axes, giving 2**7 signed axes.
_POLYTOPE_BITS = 7


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Hash functions for ``n_tables`` tables, derived from the seed so they match across tasks."""

    n_tables: int = 32
    seed: int = 0

    def cells(
        self, unit_vectors: np.ndarray, n_bits: int, n_probes: int = 1
    ) -> np.ndarray:
        """Return up to ``n_probes`` nearest buckets for each vector and table, nearest first.

        Buckets are returned as cell ids, unique across tables. The first is the vector's own bucket.
        """
        tables = range(self.n_tables)
        codes = (
            self._nearest(unit_vectors, table, n_bits, n_probes) for table in tables
        )
        return np.stack(
            [code * self.n_tables + table for table, code in enumerate(codes)], axis=1
        )

    def _nearest(
        self, unit_vectors: np.ndarray, table: int, n_bits: int, n_probes: int
    ) -> np.ndarray:
        """Return the top bucket codes, ranked by the sum of projections onto their signed axes."""
        rng = np.random.default_rng([self.seed, table])
        codes, scores = np.zeros((len(unit_vectors), 1), np.int64), np.zeros(
            (len(unit_vectors), 1), np.float32
        )
        for bits_left in range(n_bits, 0, -_POLYTOPE_BITS):
            rotated = _rotate_randomly(unit_vectors, rng)[
                :, : 1 << min(bits_left, _POLYTOPE_BITS) - 1
            ]
            projections, axes = _top_k(np.hstack([rotated, -rotated]), n_probes)
            # The i-th best code combined with the j-th best axis ranks no better than (i * j)-th.
            ranks = (
                np.arange(1, candidates.shape[1] + 1) for candidates in (codes, axes)
            )
            code_idx, axis_idx = np.nonzero(np.outer(*ranks) <= n_probes)
            scores, top_idx = _top_k(
                scores[:, code_idx] + projections[:, axis_idx], n_probes
            )
            extended_codes = (
                codes[:, code_idx] * 2 * rotated.shape[1] + axes[:, axis_idx]
            )
            codes = np.take_along_axis(extended_codes, top_idx, axis=1)
        return codes


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Return the orthonormal Hadamard transform of each column, whose length must be a power of 2."""
    size = len(columns)
    result = columns * size**-0.5
    for level in range(size.bit_length() - 1):
        upper, lower = result.reshape(1 << level, 2, -1).swapaxes(0, 1)
        difference = upper - lower
        upper += lower
        lower[:] = difference
    return result


def _rotate_randomly(unit_vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    padded_dim = 1 << max((unit_vectors.shape[1] - 1).bit_length(), _POLYTOPE_BITS - 1)
    rotated = np.zeros((padded_dim, len(unit_vectors)), np.float32)
    rotated[: unit_vectors.shape[1]] = unit_vectors.T
    for signs in rng.choice(np.float32([-1, 1]), (3, padded_dim, 1)):
        rotated = hadamard_transform(rotated * signs)
    return rotated.T


def _top_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest values of each row in descending order, and their indices."""
    indices = values.argmax(axis=1)[:, None] if k == 1 else np.argsort(-values)[:, :k]
    return np.take_along_axis(values, indices, axis=1), indices
