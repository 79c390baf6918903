"""An R-tree over count vectors for pruning candidates in set similarity search.

Each set's tokens are hashed into groups, and the per-group counts form a point. The overlap of two
sets is at most the sum of the element-wise minimum of their points. A bounding box's upper corner
bounds that sum for every point inside it, so entire subtrees can be pruned (Zhang et al., "An
Efficient Framework for Exact Set Similarity Search Using Tree Structure Indexes", 2017).
"""

import numpy as np

NUM_TOKEN_GROUPS = 128
_FANOUT = 8


def count_vector(tokens: np.ndarray) -> np.ndarray:
    """Count the hashed tokens in each group."""
    return np.bincount(
        (tokens % NUM_TOKEN_GROUPS).astype(int), minlength=NUM_TOKEN_GROUPS
    ).astype(np.int32)


def is_similar(overlap, left_size, right_size, threshold_percent: int):
    """Check whether the Jaccard similarity meets the threshold. Accepts arrays or Spark columns."""
    return 100 * overlap >= threshold_percent * (left_size + right_size - overlap)


class CountTree:
    """A packed R-tree. Each level stores the upper corner and minimum set size of every node."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self._order = _compute_packing_order(points, np.arange(len(points)))
        self._levels = [(points[self._order], sizes[self._order])]
        while len(self._levels[0][1]) > 1:
            upper_corners, min_sizes = self._levels[0]
            starts = np.arange(0, len(min_sizes), _FANOUT)
            parent_level = np.maximum.reduceat(
                upper_corners, starts
            ), np.minimum.reduceat(min_sizes, starts)
            self._levels.insert(0, parent_level)

    def search(
        self, points: np.ndarray, sizes: np.ndarray, threshold_percent: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (query, entry) pairs, sorted by query and descending similarity bound."""
        queries = np.arange(len(points))
        nodes = np.zeros(len(points), int)
        for upper_corners, min_sizes in self._levels:
            children = (_FANOUT * nodes[:, None] + np.arange(_FANOUT)).reshape(-1)
            exists = children < len(min_sizes)
            queries = np.repeat(queries, _FANOUT)[exists]
            nodes = children[exists]
            max_overlap = np.minimum(points[queries], upper_corners[nodes]).sum(axis=1)
            # A set cannot be smaller than its overlap with the query.
            candidate_sizes = np.maximum(min_sizes[nodes], max_overlap)
            is_candidate = is_similar(
                max_overlap, sizes[queries], candidate_sizes, threshold_percent
            )
            scores = (max_overlap / (sizes[queries] + candidate_sizes))[is_candidate]
            queries = queries[is_candidate]
            nodes = nodes[is_candidate]
        order = np.lexsort((-scores, queries))
        return queries[order], self._order[nodes[order]]


def _compute_packing_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Recursively split points on their widest dimension, at a power of two, down to leaf size."""
    if len(indices) <= _FANOUT:
        return indices
    subset = points[indices]
    indices = indices[
        np.argsort(subset[:, np.ptp(subset, axis=0).argmax()], kind="stable")
    ]
    split_index = 1 << ((len(indices) - 1).bit_length() - 1)
    return np.concatenate(
        [
            _compute_packing_order(points, part)
            for part in np.split(indices, [split_index])
        ]
    )
