"""Vectorized, array-backed BK-trees (Burkhard and Keller, 1973) over 64-bit fingerprints.

A node's children are keyed by their Hamming distance to it. If a probe is at distance d from a
node, the triangle inequality limits the search to edges from d - radius to d + radius.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lexigraph.llm.arrays import ranges, run_start_mask, mix64

_NUM_DISTANCES = 65
_VISITS_PER_BATCH = 2**16


class Forest(NamedTuple):
    """One BK-tree per key. Nodes are sorted by ``edges``: parent * 65 + distance, or -1 for a root.

    ``numbers`` holds the node ids used to reference parents. Roots come first, sorted by key.
    """

    keys: np.ndarray
    fingerprints: np.ndarray
    numbers: np.ndarray
    edges: np.ndarray

    @classmethod
    def grow(cls, keys: np.ndarray, fingerprints: np.ndarray) -> "Forest":
        """Build the trees level by level, inserting fingerprints in pseudo-random order."""
        order = np.lexsort((mix64(fingerprints.view(np.uint64)), keys))
        keys = keys[order]
        fingerprints = fingerprints[order]
        is_root = run_start_mask(keys)
        edges = np.full(len(keys), -1, np.int32)
        pending = np.flatnonzero(~is_root)
        parents = np.flatnonzero(is_root)[np.cumsum(is_root)[pending] - 1]
        while len(pending):
            candidate_edges = parents * _NUM_DISTANCES + _hamming_distances(
                fingerprints[pending], fingerprints[parents]
            )
            unique_edges, first_idx, inverse_idx = np.unique(
                candidate_edges, return_index=True, return_inverse=True
            )
            edges[pending[first_idx]] = unique_edges
            parents = pending[first_idx][inverse_idx]
            pending, parents = pending[parents != pending], parents[parents != pending]
        order = np.argsort(edges, kind="stable")
        return cls(
            keys[order], fingerprints[order], order.astype(np.int32), edges[order]
        )

    def search(
        self, keys: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe, node) indices for all in-radius matches in each probe's tree."""
        root_keys = self.keys[: np.searchsorted(self.edges, 0)]
        probes = np.flatnonzero(np.isin(keys, root_keys))
        stack = [(probes, np.searchsorted(root_keys, keys[probes]))]
        while stack:
            probes, nodes = stack.pop()
            if len(probes) > _VISITS_PER_BATCH:
                stack += zip(
                    np.array_split(probes, 2), np.array_split(nodes, 2), strict=True
                )
            elif len(probes):
                distances = _hamming_distances(
                    fingerprints[probes], self.fingerprints[nodes]
                )
                yield probes[distances <= radius], nodes[distances <= radius]
                edge_base = self.numbers[nodes] * _NUM_DISTANCES
                bounds = np.clip(
                    [distances - radius, distances + radius + 1], 0, _NUM_DISTANCES
                )
                start, end = np.searchsorted(self.edges, edge_base + bounds)
                stack.append(
                    (np.repeat(probes, end - start), ranges(start, end - start))
                )


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int32)
