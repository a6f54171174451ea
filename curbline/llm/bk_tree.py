"""BK-trees over 64-bit values under Hamming distance (Burkhard and Keller, 1973)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from curbline.functions.runs import enumerate_runs

_NUM_DISTANCES = 65
_PROBE_BATCH_SIZE = 256


class Forest(NamedTuple):
    """One BK-tree per key, stored in flat arrays.

    Nodes are sorted by tree key, root first. Children are keyed by their distance to the parent:
    `edges` is sorted and holds `parent * 65 + distance` for the corresponding node in `children`.
    """

    keys: np.ndarray
    values: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "Forest":
        """Build the trees by bulk-inserting all values, one level at a time."""
        order = np.lexsort((values, keys))
        keys, values = keys[order], values[order]
        edge_to = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        parents = np.searchsorted(keys, keys)
        while (is_pending := pending != parents).any():
            pending = pending[is_pending]
            parents = parents[is_pending]
            edge_to[pending] = parents * _NUM_DISTANCES + _distance(
                values[pending], values[parents]
            )
            _, first_indices, inverse = np.unique(
                edge_to[pending], return_index=True, return_inverse=True
            )
            parents = pending[first_indices][inverse]
        children = np.argsort(edge_to)[np.count_nonzero(edge_to < 0) :]
        return cls(keys, values, edge_to[children], children)

    def within(
        self, radius: int, keys: np.ndarray, values: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe, node) indices that share a key and are at most `radius` apart.

        By the triangle inequality, a subtree can only contain a match if its edge distance is
        within `radius` of the probe's distance to the parent, so all other subtrees are pruned.
        """
        probes_with_tree = np.flatnonzero(np.isin(keys, self.keys))
        for batch_start in range(0, len(probes_with_tree), _PROBE_BATCH_SIZE):
            probes = probes_with_tree[batch_start : batch_start + _PROBE_BATCH_SIZE]
            nodes = np.searchsorted(self.keys, keys[probes])
            while len(probes):
                distances = _distance(values[probes], self.values[nodes])
                yield probes[distances <= radius], nodes[distances <= radius]
                low, high = (
                    np.searchsorted(
                        self.edges,
                        nodes * _NUM_DISTANCES + bound.clip(0, _NUM_DISTANCES),
                    )
                    for bound in (distances - radius, distances + radius + 1)
                )
                pair_indices, edge_offsets = enumerate_runs(high - low)
                probes, nodes = (
                    probes[pair_indices],
                    self.children[low[pair_indices] + edge_offsets],
                )


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)
