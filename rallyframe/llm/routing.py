"""Learned partitions of a vector space (Dong et al., "Learning Space Partitions for Nearest
Neighbor Search", 2020).

The k-NN graph of a sample is split into balanced partitions with few edges between them. A small
neural network is then trained to predict, from a vector's direction, which partitions contain its
neighbours. Each partition can be subdivided in the same way, using its own sample.
"""

from dataclasses import dataclass

import numpy as np

from rallyframe.llm import ragged
from rallyframe.llm.subwords import softmax

_GRAPH_NEIGHBOURS = 15
_MIN_SAMPLES_PER_PARTITION = 32
_ROWS_AT_ONCE = 512
_SMOOTHING_STEPS, _REFINING_STEPS = 30, 10
_HIDDEN_UNITS = 128
_BATCH_ROWS = 256
_TRAINING_STEPS = 600
_RATE = 0.01


@dataclass(frozen=True)
class Router:
    """A multilayer perceptron with one ReLU hidden layer."""

    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: np.ndarray

    @property
    def partitions(self) -> int:
        return len(self.outer_bias)

    def hidden(self, inputs: np.ndarray) -> np.ndarray:
        return np.maximum(inputs @ self.inner + self.inner_bias, 0)

    def log_chances(self, points: np.ndarray) -> np.ndarray:
        logits = self.hidden(points) @ self.outer + self.outer_bias
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class RoutingTree:
    """A two-level tree: a ``top`` router, plus child routers that subdivide some of its branches.

    Partitions are numbered consecutively by branch. A branch with no child router in ``below`` is
    a single partition.
    """

    top: Router
    below: dict[int, Router]

    @property
    def offsets(self) -> np.ndarray:
        partition_counts = np.ones(self.top.partitions, int)
        for branch, router in self.below.items():
            partition_counts[branch] = router.partitions
        return ragged.lengths_to_offsets(partition_counts)

    @property
    def partitions(self) -> int:
        return int(self.offsets[-1])

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to the most probable partition within its most probable branch."""
        points = l2_normalize(vectors)
        branches = self.top.log_chances(points).argmax(axis=1)
        partitions = self.offsets[branches]
        for branch, router in self.below.items():
            partitions[branches == branch] += router.log_chances(
                points[branches == branch]
            ).argmax(axis=1)
        return partitions

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        points = l2_normalize(vectors)
        offsets = self.offsets
        log_probs = np.repeat(self.top.log_chances(points), np.diff(offsets), axis=1)
        for branch, router in self.below.items():
            log_probs[:, offsets[branch] : offsets[branch + 1]] += router.log_chances(
                points
            )
        return np.argsort(-log_probs, axis=1, kind="stable").astype(np.int32)


def fit_router(sample: np.ndarray, max_partitions: int, seed: int) -> Router:
    """Fit a router on a sample of non-zero vectors.

    The partition count is the largest power of two allowed by the sample size and
    ``max_partitions``.
    """
    # Deduplicate first: duplicates would be each other's only neighbours and cannot be separated.
    rng = np.random.default_rng(seed)
    points = l2_normalize(np.unique(sample, axis=0))
    supported_partitions = len(points) // _MIN_SAMPLES_PER_PARTITION
    depth = max(1, min(max_partitions, supported_partitions)).bit_length() - 1
    router = Router(
        rng.normal(size=(points.shape[1], _HIDDEN_UNITS)).astype(np.float32),
        np.zeros(_HIDDEN_UNITS, np.float32),
        np.zeros((_HIDDEN_UNITS, 2**depth), np.float32),
        np.zeros(2**depth, np.float32),
    )
    if depth:
        graph = build_knn_graph(points, min(_GRAPH_NEIGHBOURS, len(points) - 1))
        partitions = partition_graph(graph, depth, rng)
        _train(router, points, np.column_stack([partitions, partitions[graph]]), rng)
    return router


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def build_knn_graph(points: np.ndarray, k: int) -> np.ndarray:
    """Return each point's ``k`` nearest neighbours by inner product, excluding the point itself."""
    graph = np.empty((len(points), k), int)
    for start in range(0, len(points), _ROWS_AT_ONCE):
        batch = slice(start, start + _ROWS_AT_ONCE)
        scores = points[batch] @ points.T
        np.fill_diagonal(scores[:, batch], -np.inf)
        graph[batch] = np.argpartition(scores, -k, axis=1)[:, -k:]
    return graph


def partition_graph(
    graph: np.ndarray, depth: int, rng: np.random.Generator
) -> np.ndarray:
    """Return each node's partition after ``depth`` rounds of recursive bisection.

    Partition sizes differ by at most one. Smoothing random noise along the edges within a
    partition approximates its spectral bisection. The median cut is then refined by moving nodes
    towards the side that holds most of their neighbours.
    """
    nodes = np.repeat(np.arange(len(graph)), graph.shape[1])
    src, dst = np.append(nodes, graph), np.append(graph, nodes)
    partitions = np.zeros(len(graph), int)

    def is_upper_half(values: np.ndarray) -> np.ndarray:
        order = np.lexsort((values, partitions))
        sizes = np.bincount(partitions)
        ranks = np.empty(len(partitions), int)
        ranks[order] = (
            np.arange(len(partitions))
            - ragged.lengths_to_offsets(sizes)[partitions[order]]
        )
        return 2 * ranks >= sizes[partitions]

    def average_neighbours(values: np.ndarray) -> np.ndarray:
        return (np.bincount(src, values[dst], len(partitions)) + values) / (degrees + 1)

    for _ in range(depth):
        is_internal = partitions[src] == partitions[dst]
        src, dst = src[is_internal], dst[is_internal]
        degrees, values = np.bincount(src, minlength=len(partitions)), rng.normal(
            size=len(partitions)
        )
        for _ in range(_SMOOTHING_STEPS):
            values = average_neighbours(values)
            values -= (np.bincount(partitions, values) / np.bincount(partitions))[
                partitions
            ]
        values = is_upper_half(values).astype(float)
        for _ in range(_REFINING_STEPS):
            values = values / 4 + average_neighbours(
                is_upper_half(values).astype(float)
            )
        partitions = 2 * partitions + is_upper_half(values)
    return partitions


def _train(
    router: Router,
    points: np.ndarray,
    neighbour_partitions: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Train the router in place with Adam, using neighbour partition frequencies as soft labels."""
    weights = [router.inner, router.inner_bias, router.outer, router.outer_bias]
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.integers(len(points), size=_BATCH_ROWS)
        hidden = router.hidden(points[batch])
        error = softmax(hidden @ router.outer + router.outer_bias)
        target_indices = (np.arange(_BATCH_ROWS)[:, None], neighbour_partitions[batch])
        np.subtract.at(
            error, target_indices, np.float32(1 / neighbour_partitions.shape[1])
        )
        hidden_error = (error @ router.outer.T) * (hidden > 0)
        grads = (
            points[batch].T @ hidden_error,
            hidden_error.sum(0),
            hidden.T @ error,
            error.sum(0),
        )
        lr = (
            _RATE
            * (1 - step / _TRAINING_STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, m, v, grad in zip(
            weights, first_moments, second_moments, grads, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            weight -= lr * m / (np.sqrt(v) + 1e-8)
