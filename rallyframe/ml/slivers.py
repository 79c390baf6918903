"""Find consecutive, highly unbalanced splits of a large tree node in a single pass.

Trees often split off one player at a time, so a full scan per split would cost one pass per level.
Instead, a task receives the node's histograms and the few candidate rows likely to be split off
next. It repeatedly picks the best split and subtracts the removed rows from the histograms, until it
needs rows it did not receive. The candidates affect how many splits it finds, never which is chosen.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rallyframe.functions.arrays import to_vector
from rallyframe.ml.encoding import TERMS
from rallyframe.ml.large_nodes import (
    NODE_KEYS,
    TopTrees,
    FeatureSpec,
    NodeKey,
    find_best_split,
    read_bins,
)
from rallyframe.ml.trees import TrainingBlock, split_gains
from rallyframe.sources.tables import create_small_dataframe

# A node with more bins than this is too large for one task, and is split once per pass.
_MAX_BINS = 2**21
_ROWS_PER_FEATURE = 2**14
_LEVELS_PER_FEATURE = 2**10

_NODE_KEY_SCHEMA = "tree bigint, node string"
_SPLIT_TYPES = {"feature": pa.int64(), "value": pa.float64(), "left_size": pa.int64()}
_SPLIT_SCHEMA = pa.schema({"tree": pa.int64(), "node": pa.string(), **_SPLIT_TYPES})


def _group_by_feature(spans: pa.Table) -> list[tuple[np.ndarray, ...]]:
    bins_by_feature = defaultdict(list)
    for span in sorted(
        spans.to_pylist(), key=lambda span: (span["feature"], span["span"])
    ):
        bins_by_feature[span["feature"]].append(read_bins(span))
    return [tuple(map(np.hstack, zip(*bins))) for bins in bins_by_feature.values()]


def _subtract_from_bins(
    bins: tuple, removed_values: np.ndarray, removed_stats: np.ndarray
) -> tuple:
    values, sums = bins
    for bin_totals, deltas in zip(sums, removed_stats):
        np.subtract.at(bin_totals, values.searchsorted(removed_values), deltas)
    (non_empty,) = (sums[0] > 0).nonzero()
    return values.take(non_empty), sums.take(non_empty, axis=1)


class ChunkedSplitSearch(NamedTuple):
    """Split search for one forest. No task receives more than ``node_rows`` rows."""

    inputs: FeatureSpec
    node_rows: int
    max_depth: int
    min_leaf: int

    def further_cuts(
        self,
        sampled_df: DataFrame,
        top_trees: TopTrees,
        spans_df: DataFrame,
        splits: list[Row],
        node_sizes: Mapping,
    ) -> list[Row]:
        """Return the splits that follow each highly unbalanced split in ``splits``, ordered by depth."""
        unbalanced_nodes = [
            (split.tree, split.node)
            for split in splits
            if self._is_thin(split, node_sizes)
        ]
        if not unbalanced_nodes:
            return []
        nodes_df = F.broadcast(
            create_small_dataframe(
                spans_df.sparkSession, unbalanced_nodes, _NODE_KEY_SCHEMA
            )
        )
        by_node = spans_df.join(nodes_df, NODE_KEYS, "left_semi").groupBy(*NODE_KEYS)
        node_filters = {}
        filters_df = by_node.applyInArrow(
            lambda spans: self._guess(spans), f"{_NODE_KEY_SCHEMA}, own array<binary>"
        )
        for tree, path, serialized_filters in filters_df.collect():
            node_filters[tree, path] = [
                np.frombuffer(values) for values in serialized_filters
            ]
        select_candidates = partial(self._send, top_trees, node_filters)
        candidates_df = sampled_df.mapInArrow(
            select_candidates, f"{_NODE_KEY_SCHEMA}, inputs binary, amounts binary"
        )
        splits_df = by_node.cogroup(candidates_df.groupBy(*NODE_KEYS)).applyInArrow(
            lambda spans, candidates: self._follow(spans, candidates),
            f"{_NODE_KEY_SCHEMA}, feature bigint, value double, left_size bigint",
        )
        return sorted(splits_df.collect(), key=lambda split: len(split.node))

    @property
    def _sliver_rows(self) -> int:
        return min(_ROWS_PER_FEATURE, self.node_rows // len(self.inputs.columns)) // 2

    def _is_thin(self, split: Row, node_sizes: Mapping[NodeKey, int]) -> bool:
        smaller_size, larger_size = sorted(
            [split.left_size, node_sizes[split.tree, split.node] - split.left_size]
        )
        return (
            smaller_size <= self._sliver_rows
            and larger_size > self.node_rows
            and split.bins <= _MAX_BINS
        )

    def _guess(self, spans: pa.Table) -> pa.Table:
        """Build candidate row filters: tail cutoffs per numeric feature, top-gain levels per category."""
        filters, max_rows = [], self._sliver_rows
        for feature, (values, sums) in enumerate(_group_by_feature(spans)):
            if feature < len(TERMS):
                low, high = (
                    (counts.cumsum()[:-1] <= max_rows).sum()
                    for counts in (sums[0], sums[0, ::-1])
                )
                selected_bins = [low, -1 - high]
            else:
                left_sums = sums[1:].astype(float)
                order = (
                    -split_gains(left_sums, left_sums.sum(axis=1), self.min_leaf)
                ).argsort(kind="stable")
                order = order[sums[0, order] <= max_rows][:_LEVELS_PER_FEATURE]
                selected_bins = order[sums[0, order].cumsum() <= 2 * max_rows]
            filters.append(values[selected_bins].tobytes())
        return (
            spans.select(NODE_KEYS)
            .slice(0, 1)
            .append_column("own", pa.array([filters]))
        )

    def _send(
        self,
        top_trees: TopTrees,
        node_filters: Mapping,
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in top_trees.chunks(batches):
            values = self.inputs.of(table)
            units = to_vector(table, "units", np.int64)
            for node, indices, weights in top_trees.deal_drawn(
                TrainingBlock(values, len(TERMS)), table, node_filters
            ):
                node_values = values.take(indices, axis=0)
                is_candidate = np.zeros(len(indices), bool)
                for feature, (column, filter_values) in enumerate(
                    zip(node_values.T, node_filters[node])
                ):
                    if feature < len(TERMS):
                        is_candidate |= (column < filter_values[0]) | (
                            column > filter_values[1]
                        )
                    else:
                        is_candidate |= np.isin(
                            column.astype(np.int64), filter_values.astype(np.int64)
                        )
                row_stats = np.column_stack(
                    [np.ones_like(weights), weights, weights * units[indices]]
                )
                fields = (
                    *node,
                    node_values[is_candidate].tobytes(),
                    row_stats[is_candidate].tobytes(),
                )
                yield pa.record_batch(
                    [[field] for field in fields], [*NODE_KEYS, "inputs", "amounts"]
                )

    def _follow(self, spans: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return the splits after the node's first. A split with no gain is deferred to the next pass."""
        (tree, path), splits = [spans[name][0].as_py() for name in NODE_KEYS], []
        histograms = _group_by_feature(spans)
        columns = self.inputs.from_bytes(candidates["inputs"].to_pylist()).T.astype(
            float, order="C"
        )
        row_stats = np.frombuffer(
            b"".join(candidates["amounts"].to_pylist()), np.int64
        ).reshape(-1, 3)
        in_node = np.ones(len(row_stats), bool)
        while len(path) < self.max_depth:
            size, *totals = histograms[0][1].sum(axis=1).tolist()
            best_split = max(
                find_best_split(*pair, totals, self.min_leaf)
                for pair in enumerate(histograms)
            )
            if size <= self.node_rows or best_split.gain <= 0:
                break
            splits.append({"tree": tree, "node": path} | best_split._asdict())
            column = columns[best_split.feature]
            left_is_smaller = 2 * best_split.left_size < size
            goes_left = (
                column <= best_split.value
                if best_split.feature < len(TERMS)
                else column == best_split.value
            )
            (removed,) = (in_node & (goes_left == left_is_smaller)).nonzero()
            if len(removed) < min(best_split.left_size, size - best_split.left_size):
                break
            removed_stats = row_stats[removed].T
            histograms = [
                _subtract_from_bins(*pair, removed_stats)
                for pair in zip(histograms, columns[:, removed])
            ]
            in_node[removed], path = False, path + ("R" if left_is_smaller else "L")
        return pa.Table.from_pylist(splits[1:], _SPLIT_SCHEMA)
