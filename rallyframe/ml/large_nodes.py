"""Distributed, histogram-based splitting of forest nodes that are too large for a single task.

A node is identified by its ``tree`` and a path of L and R. Rows are materialized once, with their
quantized label (``units``) and per-tree bootstrap ``weights``, and are not shuffled. Candidates,
gain and tie-breaking match `rallyframe.ml.trees`, and all sums are integers, so a node gets the
same split here as it would in a single task.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyframe.functions.aggregates import to_aliased_columns
from rallyframe.functions.arrays import chunks, from_lists, to_matrix, to_vector
from rallyframe.ml.encoding import TERMS
from rallyframe.ml.trees import (
    LEAF_MARKER,
    TrainingBlock,
    Trees,
    build_histogram,
    split_gains,
    split_threshold,
    tie_break_rank,
)
from rallyframe.sources.workspace import materialize

NODE_KEYS = ["tree", "node"]
SPLITS_SCHEMA = "tree int, node string, feature int, value double"
CHUNK_ROWS = 2**17

NodeKey = tuple[int, str]

_MAX_WEIGHTS_PER_CHUNK = 2**23
# A feature's histogram is merged in spans (value ranges) of about this many rows each.
_SPAN_ROWS = 2**21
_SPAN_KEYS = [*NODE_KEYS, "feature", "span"]
_SUM_COLUMNS = ("size", "weight", "units")
_HISTOGRAMS_SCHEMA = (
    "tree bigint, node string, feature bigint, span bigint, size bigint, weight bigint, "
    "units bigint, first double, bins bigint, values binary, sums binary, low double, "
    "high double, total double"
)
_CANDIDATES_SCHEMA = (
    "tree bigint, node string, gain double, rank bigint, feature bigint, value double, "
    "left_size bigint"
)


class FeatureSpec(NamedTuple):
    """The feature columns that trees split on, and the number of category indices they can hold."""

    columns: list[str]
    places: int

    @property
    def dtype(self) -> type:
        """The narrowest float type that represents every feature value exactly."""
        return np.float32 if self.places <= 2**24 else np.float64

    def of(self, table: pa.Table) -> np.ndarray:
        return np.ascontiguousarray(to_matrix(table, self.columns, self.dtype))

    def from_bytes(self, parts: Iterable[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(parts), self.dtype).reshape(-1, len(self.columns))


class Split(NamedTuple):
    """A candidate split of a node on one feature. The maximum in tuple order is chosen."""

    gain: float
    rank: int
    feature: int
    value: float
    left_size: int


class TopTrees:
    """The large-node splits of every tree. A *frontier node* is a node directly below them."""

    def __init__(self, trees: int, cuts: Iterable[tuple]):
        splits_by_node = {(tree, node): split for tree, node, *split in cuts}
        self.trees, self._tops = trees, []
        for tree in range(trees):
            paths, nodes = [""], []
            while len(nodes) < len(paths):
                path = paths[len(nodes)]
                nodes.append(
                    (*splits_by_node.get((tree, path), (LEAF_MARKER, 0.0)), len(paths))
                )
                if (tree, path) in splits_by_node:
                    paths += [f"{path}L", f"{path}R"]
            self._tops.append((Trees(1, *map(np.array, zip(*nodes))), paths))

    def deal(
        self, block: TrainingBlock, tree: int, rows: np.ndarray
    ) -> Iterator[tuple[NodeKey, np.ndarray]]:
        """Route rows through a tree, yielding each frontier node reached and its row indices."""
        top_tree, paths = self._tops[tree]
        leaf_ids = block.leaves(top_tree, rows).astype(np.min_scalar_type(len(paths)))
        sizes = np.bincount(leaf_ids)
        sorted_rows = rows.take(leaf_ids.argsort(kind="stable"))
        (frontier_ids,) = sizes.nonzero()
        for node_id, node_rows in zip(
            frontier_ids, np.split(sorted_rows, sizes[frontier_ids].cumsum())
        ):
            yield (tree, paths[node_id]), node_rows

    def deal_drawn(
        self, block: TrainingBlock, table: pa.Table, target_nodes: Mapping
    ) -> Iterator[tuple]:
        """Yield each target node with the sampled rows that reach it and their weights."""
        weights = from_lists(table, "weights", (self.trees,))
        for tree in sorted({tree for tree, _ in target_nodes}):
            tree_weights = weights[:, tree].astype(np.int64)
            for node, rows in self.deal(block, tree, np.flatnonzero(tree_weights > 0)):
                if node in target_nodes:
                    yield node, rows, tree_weights.take(rows)

    def chunks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Rebatch sampled rows into tables that stay small even with a weight for every tree."""
        return chunks(
            batches, max(1, min(CHUNK_ROWS, _MAX_WEIGHTS_PER_CHUNK // self.trees))
        )


def compute_span_boundaries(
    samples_df: DataFrame, inputs: FeatureSpec, row_count: int
) -> list[np.ndarray]:
    """Return each feature's span boundaries. They partition the work and never affect a split."""
    num_spans = math.ceil(row_count / _SPAN_ROWS)
    if num_spans == 1:
        return [np.zeros(0)] * len(inputs.columns)
    probabilities = [i / num_spans for i in range(1, num_spans)]
    return [
        np.unique(quantiles)
        for quantiles in samples_df.approxQuantile(
            inputs.columns, probabilities, 0.1 / num_spans
        )
    ]


def _pack_bins(values: np.ndarray, sums: np.ndarray) -> dict:
    totals = dict(zip(_SUM_COLUMNS, sums.sum(axis=1).tolist()))
    serialized = {"values": values.tobytes(), "sums": sums.tobytes()}
    return totals | {"first": values[0], "bins": len(values)} | serialized


def read_bins(record: dict) -> tuple[np.ndarray, np.ndarray]:
    sums = np.frombuffer(record["sums"], np.int64).reshape(len(_SUM_COLUMNS), -1)
    return np.frombuffer(record["values"]), sums


def _count(
    inputs: FeatureSpec,
    crown: TopTrees,
    large: Mapping,
    limits: list,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's histograms. A node's first record also has its label range and sum."""
    for table in crown.chunks(batches):
        block = TrainingBlock(inputs.of(table), len(TERMS))
        labels = to_vector(table, "label")
        quantized_labels = to_vector(table, "units", np.int64)
        for node, rows, weights in crown.deal_drawn(block, table, large):
            row_stats = np.array(
                [np.ones_like(weights), weights, weights * quantized_labels.take(rows)]
            )
            node_labels, records = labels.take(rows), []
            summary = {
                "low": node_labels.min(),
                "high": node_labels.max(),
                "total": (weights * node_labels).sum(),
            }
            for feature, (values, ranks) in enumerate(block.ranked):
                bin_ranks, sums = build_histogram(
                    ranks.take(rows).astype(np.intp), row_stats, len(values)
                )
                bin_values = values.take(bin_ranks)
                bounds = np.array(
                    [0, *bin_values.searchsorted(limits[feature]), len(bin_values)]
                )
                for span in np.flatnonzero(bounds[1:] > bounds[:-1]):
                    span_slice = slice(*bounds[span : span + 2])
                    key = dict(zip(_SPAN_KEYS, (*node, feature, span)))
                    records.append(
                        key
                        | _pack_bins(bin_values[span_slice], sums[:, span_slice])
                        | summary
                    )
                    summary = {}
            yield pa.RecordBatch.from_pylist(records)


def _merge(table: pa.Table) -> pa.Table:
    records = table.to_pylist()
    values, sums = map(np.hstack, zip(*map(read_bins, records)))
    merged = records[0] | _pack_bins(*build_histogram(values, sums))
    if summaries := [record for record in records if record["total"] is not None]:
        for name, combine in (("low", min), ("high", max), ("total", math.fsum)):
            merged[name] = combine(summary[name] for summary in summaries)
    return pa.Table.from_pylist([merged], table.schema)


def find_best_split(
    feature: int,
    bins: tuple[np.ndarray, np.ndarray],
    totals: tuple[int, int],
    min_leaf: int,
    preceding_sums: tuple[int, ...] = (0, 0, 0),
    next_value: float = np.inf,
) -> Split:
    """Return the best split in these bins, given the sums before them and the value after them."""
    (values, left_sums), is_numeric = bins, feature < len(TERMS)
    if is_numeric:
        left_sums = left_sums.cumsum(axis=1) + np.array(preceding_sums)[:, None]
    gains = split_gains(left_sums[1:].astype(float), np.array(totals, float), min_leaf)
    best_bin = gains.argmax()
    low = values[best_bin]
    high = values[best_bin + 1] if best_bin + 1 < len(values) else next_value
    value = float(split_threshold(low, high) if is_numeric else low)
    return Split(
        gains[best_bin],
        tie_break_rank(*totals, feature),
        feature,
        value,
        left_sums[0, best_bin],
    )


def _find_best_split_in_span(span: dict, min_leaf: int) -> dict:
    totals = span["node_weight"], span["node_units"]
    span_context = (
        tuple(span[f"{name}_below"] for name in _SUM_COLUMNS),
        span["following"],
    )
    best = find_best_split(
        span["feature"], read_bins(span), totals, min_leaf, *span_context
    )
    return {name: span[name] for name in NODE_KEYS} | best._asdict()


def build_span_histograms(
    samples_df: DataFrame,
    inputs: FeatureSpec,
    crown: TopTrees,
    large: Mapping,
    limits: list,
) -> DataFrame:
    """Materialize the large nodes' histograms, with one row per node, feature and span."""
    partial_histograms_df = samples_df.mapInArrow(
        partial(_count, inputs, crown, large, limits), _HISTOGRAMS_SCHEMA
    )
    return materialize(
        partial_histograms_df.groupBy(*_SPAN_KEYS).applyInArrow(
            _merge, _HISTOGRAMS_SCHEMA
        )
    )


def best_cuts(spans: DataFrame, min_leaf: int) -> DataFrame:
    """Return each large node's ``mean`` label, number of ``bins`` and best split across all bins.

    ``can_split`` is false for a node whose labels are all equal or that has no valid split.
    """

    def find_candidate_splits(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            records = (batch[i : i + 1].to_pylist()[0] for i in range(len(batch)))
            yield pa.RecordBatch.from_pylist(
                [_find_best_split_in_span(span, min_leaf) for span in records]
            )

    partition_clause = "PARTITION BY tree, node, feature"
    span_context_df = spans.selectExpr(
        *_SPAN_KEYS,
        *[
            f"sum({name}) OVER ({partition_clause} ORDER BY span) - {name} AS {name}_below"
            for name in _SUM_COLUMNS
        ],
        *[
            f"sum({name}) OVER ({partition_clause}) AS node_{name}"
            for name in ("weight", "units")
        ],
        f"coalesce(lead(first) OVER ({partition_clause} ORDER BY span), double('inf')) AS following",
    )
    best_splits_df = (
        spans.join(F.broadcast(span_context_df), _SPAN_KEYS)
        .mapInArrow(find_candidate_splits, _CANDIDATES_SCHEMA)
        .groupBy(*NODE_KEYS)
        .agg(
            *to_aliased_columns(
                best="max(struct(gain, rank, feature, value, left_size))"
            )
        )
    )
    mean_sql = "sum(total) / sum(IF(feature = 0, weight, 0))"
    summary_columns = to_aliased_columns(
        mean=mean_sql, bins="sum(bins)", varies="min(low) < max(high)"
    )
    return best_splits_df.join(
        spans.groupBy(*NODE_KEYS).agg(*summary_columns), NODE_KEYS
    ).selectExpr(
        *NODE_KEYS, "mean", "bins", "varies AND best.gain >= 0 AS can_split", "best.*"
    )
