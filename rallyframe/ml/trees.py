"""Executor-side random forest code: tree training and prediction within one node of bounded size.

Splitting is vectorized over all nodes at the same depth in a batch of trees. A categorical feature
is one column of category indices; splitting on an index is equivalent to a one-hot split.
"""

from collections.abc import Callable
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np

LEAF_MARKER = -1
# A histogram bin key packs the node ID into the high bits and the value's rank into the low bits.
_NODE_SHIFT = 32
_RANK_MASK = (1 << _NODE_SHIFT) - 1
# Up to this many possible keys per row, dense aggregation is cheaper than sorting the rows.
_DENSE_KEY_FACTOR = 4
# Categorical features above this cardinality get an inverted index from category to rows.
_LOW_CARDINALITY_LIMIT = 64
# Histograms are compacted once the fraction of unused bins exceeds this threshold.
_UNUSED_SHARE = 0.125
_STEPS_PER_CHECK = 4
# The modulus and the multiplier of the Park-Miller generator.
_MODULUS, _MULTIPLIER = 2**31 - 1, 48_271


def gain(left_weight, left_label_sum, weight, label_sum):
    """Return a split's squared error reduction, scaled by node weight. Inputs must be doubles."""
    score = left_label_sum * weight
    denominator = weight - left_weight
    score -= label_sum * left_weight
    score *= score
    denominator *= left_weight
    score /= denominator
    return score


def tie_break_rank(weight, label_sum, feature):
    """Return a rank that breaks ties between features with equal gain. Inputs must be integers.

    Features often split a small node identically. Hashing the node's sums diversifies the trees.
    """
    node_hash = (weight % _MODULUS * _MULTIPLIER + label_sum) % _MODULUS
    state = (node_hash + feature) * _MULTIPLIER % _MODULUS
    return state * state % _MODULUS


def build_histogram(
    keys: np.ndarray, stats: np.ndarray, limit: float = np.inf
) -> tuple:
    """Return the sorted distinct keys and each row of ``stats`` summed by key.

    The first row must be positive. If ``limit`` is given, keys must be integers in ``[0, limit)``.
    """
    if limit <= _DENSE_KEY_FACTOR * len(keys):
        sums = _sums(keys, stats, limit)
        (present,) = (sums[0] > 0).nonzero()
        return present, sums.take(present, axis=1)
    bits = len(keys).bit_length()
    if limit < 2 ** (63 - bits):
        packed = keys << bits | np.arange(len(keys))
        packed.sort()
        keys = packed >> bits
        order = packed & (1 << bits) - 1
    else:
        order = keys.argsort()
        keys = keys.take(order)
    (group_ends,) = np.append(keys[1:] != keys[:-1], True).nonzero()
    totals = stats.take(order, axis=1).cumsum(axis=1).take(group_ends, axis=1)
    totals[:, 1:] -= totals[:, :-1]
    return keys.take(group_ends), totals


def _sums(groups: np.ndarray, stats: np.ndarray, n_groups: int) -> np.ndarray:
    sums = np.zeros((len(stats), n_groups), np.int64)
    for total, stat in zip(sums, stats):
        np.add.at(total, groups, stat)
    return sums


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + (starts + lengths - lengths.cumsum()).repeat(
        lengths
    )


def split_gains(left: np.ndarray, totals: np.ndarray, min_leaf: int) -> np.ndarray:
    """Return the `gain` from weights and label sums, or -1 if a child is below ``min_leaf``."""
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = gain(*left, *totals)
    if min_leaf > 1:
        gains[np.minimum(left[0], totals[0] - left[0]) < min_leaf] = -1.0
    else:
        gains[np.isnan(gains)] = -1.0
    return gains


def split_threshold(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the split threshold between two adjacent feature values."""
    midpoint = (low + high) / 2
    return np.where(midpoint < high, midpoint, low)


class Trees(NamedTuple):
    """The nodes of several trees as parallel arrays, with the roots first.

    ``value`` is a leaf's prediction, the left child's inclusive numeric threshold, or the category
    index routed left. ``left`` is the left child's index; the right child is at ``left + 1``.
    """

    count: int
    feature: np.ndarray
    value: np.ndarray
    left: np.ndarray

    @classmethod
    def leaf(cls, value: float) -> "Trees":
        return cls(
            1,
            np.array([LEAF_MARKER], np.int8),
            np.array([value]),
            np.zeros(1, np.int32),
        )


class TrainingBlock:
    """A block of rows with ``n_numeric`` numeric features followed by category indices."""

    def __init__(self, inputs: np.ndarray, n_numeric: int):
        self._columns = np.ascontiguousarray(inputs.T)
        self._numeric = n_numeric

    def _tests(self, features: np.ndarray, values: np.ndarray) -> tuple:
        """Return each node's feature column offset and the bounds of the values routed left."""
        offsets = np.maximum(features, 0).astype(np.intp) * self._columns.shape[1]
        low = np.where(features >= self._numeric, values, -np.inf)
        return offsets, low, np.where(features == LEAF_MARKER, np.inf, values)

    def _goes_right(
        self, rows: np.ndarray, nodes: np.ndarray, tests: tuple
    ) -> np.ndarray:
        offsets, low, high = tests
        values = self._columns.take(offsets.take(nodes) + rows).astype(
            float, copy=False
        )
        return (values > high.take(nodes)) | (values < low.take(nodes))

    def leaves(self, trees: Trees, rows: np.ndarray, root: int = 0) -> np.ndarray:
        """Return the index of the leaf that each row reaches from ``root``."""
        tests = self._tests(trees.feature, trees.value)
        is_internal = trees.feature != LEAF_MARKER
        # Leaves point to themselves, so finished rows need not be filtered out at every step.
        left = np.where(is_internal, trees.left, np.arange(len(is_internal)))
        row_nodes = np.full(len(rows), root)
        active = np.arange(len(rows) * is_internal[root])
        while len(active):
            active_rows = rows.take(active)
            nodes = row_nodes.take(active)
            for _ in range(_STEPS_PER_CHECK):
                nodes = left.take(nodes) + self._goes_right(active_rows, nodes, tests)
            row_nodes[active] = nodes
            active = active[is_internal.take(nodes)]
        return row_nodes

    def total_prediction(self, trees: Trees) -> np.ndarray:
        """Return each row's predictions summed over all trees."""
        rows = np.arange(self._columns.shape[1])
        return sum(
            trees.value.take(self.leaves(trees, rows, root))
            for root in range(trees.count)
        )

    def grow(
        self,
        labels: np.ndarray,
        int_labels: np.ndarray,
        bag_counts: np.ndarray,
        max_depth: int,
        min_leaf: int = 1,
    ) -> Trees:
        """Fit one least-squares tree per row of ``bag_counts``, the bootstrap sample counts.

        Splits use ``int_labels``, the labels as integers, whose sums are exact in any order.
        Open nodes have one histogram per feature. After a split, only one child's histograms are
        rebuilt, usually the smaller child's. The other child reuses the parent's ID and gets its
        histograms by subtraction, so splitting off one player reads no other player's rows.
        """
        dest, row = np.nonzero(bag_counts)
        weights = bag_counts[dest, row]
        labels = labels[row]
        codes = np.unique(labels).searchsorted(labels)
        stats = np.array(
            [weights, weights * int_labels[row], np.ones_like(row), codes, codes**2]
        )
        canonical = self._alike_features()
        max_nodes = len(bag_counts) + len(row)
        histograms = {
            feature: _Histograms(feature < self._numeric) for feature in set(canonical)
        }
        row_index = _NodeRowIndex(
            row, dest.copy(), max_nodes, self.ranked, self._numeric
        )
        totals = np.zeros((len(stats), max_nodes), np.int64)
        output_ids = np.arange(max_nodes)
        is_open = np.zeros(max_nodes, bool)
        parents = np.zeros(0, np.intp)
        moved = np.arange(len(row))
        new_nodes = np.arange(len(bag_counts))
        n_nodes = len(bag_counts)
        levels = []
        while True:
            moved_rows = row.take(moved)
            moved_stats = stats.take(moved, axis=1)
            totals[:, new_nodes] = moved_totals = _sums(
                dest, moved_stats, len(new_nodes)
            )
            totals[:, parents] -= moved_totals[:, : len(parents)]
            nodes = np.append(np.sort(parents), new_nodes)
            weight, _, size, code_sum, code_sq_sum = totals.take(nodes, axis=1)
            is_impure = code_sq_sum != size * (code_sum // size.clip(1)) ** 2
            is_open[nodes] = is_impure & (weight >= 2 * min_leaf)
            nodes = nodes[is_open.take(nodes)]
            if len(levels) >= max_depth or not len(nodes):
                break

            row_index.move(moved, dest, new_nodes)
            for feature, hist in histograms.items():
                values, ranks = self.ranked[feature]
                hist.move(
                    dest,
                    ranks.take(moved_rows),
                    len(values),
                    moved_stats[:2],
                    new_nodes,
                    parents,
                )
                hist.keep(is_open)
            best = self._best_splits(histograms, canonical, nodes, totals[:2], min_leaf)
            is_open[nodes] = is_split = best[0] != LEAF_MARKER
            if not is_split.any():
                break

            nodes, features, thresholds, ranks = [
                field[is_split] for field in (nodes, *best)
            ]
            goes_right = partial(
                self._goes_right, tests=self._tests(features, thresholds)
            )
            order, moved, sizes, new_is_right = row_index.split(
                nodes, features, ranks, goes_right
            )
            offsets = np.arange(len(nodes))
            parents = nodes[order]
            new_nodes = new_nodes[-1] + 1 + offsets
            dest = offsets.repeat(sizes)
            left = n_nodes + 2 * offsets
            n_nodes = n_nodes + 2 * len(nodes)
            levels.append(
                (output_ids[parents], features[order], thresholds[order], left)
            )
            output_ids[parents], output_ids[new_nodes] = (
                left + ~new_is_right,
                left + new_is_right,
            )
            row_index.node[moved] = new_nodes.take(dest)

        feature, value = np.full(n_nodes, LEAF_MARKER, np.int8), np.zeros(n_nodes)
        left = np.zeros(n_nodes, np.int32)
        for internal_ids, *fields in levels:
            feature[internal_ids], value[internal_ids], left[internal_ids] = fields
        # Sum labels in a fixed order so that leaf means do not depend on the input row order.
        order = np.lexsort([weights, codes])
        n_leaves = new_nodes[-1] + 1
        sums = np.bincount(row_index.node[order], (weights * labels)[order], n_leaves)
        value[output_ids[:n_leaves]] = sums / totals[0, :n_leaves].clip(1)
        return Trees(len(bag_counts), feature, value, left)

    def _best_splits(
        self,
        histograms: dict,
        canonical: list,
        nodes: np.ndarray,
        totals: np.ndarray,
        min_leaf: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's best split feature (`LEAF_MARKER` if none), threshold and rank."""
        results = {
            key: hist.search(nodes, totals, min_leaf)
            for key, hist in histograms.items()
        }
        gains = np.array([results[key] for key in canonical])
        features = np.arange(len(canonical))[:, None]
        best = gains.max(axis=0)
        tie_ranks = tie_break_rank(*totals.take(nodes, axis=1), features)
        priority = np.where(gains == best, tie_ranks * len(canonical) + features, -1)
        chosen = np.where(best < 0, LEAF_MARKER, priority.max(axis=0) % len(canonical))
        thresholds = np.zeros(len(nodes))
        ranks = np.zeros(len(nodes), np.int64)
        for feature in np.unique(chosen[chosen != LEAF_MARKER]):
            (idx,) = (chosen == feature).nonzero()
            values, hist = self.ranked[feature][0], histograms[canonical[feature]]
            bins = hist.first_bins(nodes[idx], best[idx])
            ranks[idx] = hist.ranks(bins)
            thresholds[idx] = low = values[ranks[idx]]
            if feature < self._numeric:
                thresholds[idx] = split_threshold(
                    low, values[hist.ranks(hist.next_bins(bins))]
                )
        return chosen, thresholds, ranks

    def _alike_features(self) -> list[int]:
        """Map each feature to a canonical feature whose histograms it can share.

        A numeric feature maps to the first one that ranks the rows identically, as a positive
        value and its square do. Categorical features map to themselves.
        """
        ranks = [ranks for _, ranks in self.ranked[: self._numeric]]
        canonical = [
            [np.array_equal(col, other) for other in ranks].index(True) for col in ranks
        ]
        return [*canonical, *range(self._numeric, len(self._columns))]

    @cached_property
    def ranked(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """The sorted distinct values of each feature and each row's dense rank among them."""
        distinct = (np.unique(column, return_inverse=True) for column in self._columns)
        return [
            (values.astype(float), ranks.astype(np.int32)) for values, ranks in distinct
        ]


class _GrowableIntArray:
    """An integer array that over-allocates to avoid copying on every append."""

    def __init__(self):
        self.values = self._room = np.zeros(0, np.int64)

    def extend(self, new_values: np.ndarray) -> None:
        start = len(self.values)
        end = len(self.values) + len(new_values)
        if end > len(self._room):
            self._room = np.empty(2 * end, np.int64)
            self._room[:start] = self.values
        self._room[start:end] = new_values
        self.values = self._room[:end]


class _NodeRowIndex:
    """An index of sampled rows by node, and also by category for high-cardinality features.

    Entries can go stale when a row moves to another node; ``node`` holds its current assignment.
    """

    def __init__(
        self,
        row: np.ndarray,
        node: np.ndarray,
        max_nodes: int,
        ranked: list,
        n_numeric: int,
    ):
        self._row, self.node = row, node
        self._listed, (self._starts, self._lengths) = _GrowableIntArray(), np.zeros(
            (2, max_nodes), np.intp
        )
        # Each index entry packs the node ID, category rank and sample index into one integer.
        self._bits = max(max_nodes, len(ranked[0][1])).bit_length()
        self._indexes = {
            feature: (ranks, _GrowableIntArray())
            for feature, (values, ranks) in enumerate(ranked)
            if feature >= n_numeric
            and len(values) > _LOW_CARDINALITY_LIMIT
            and 3 * self._bits < 63
        }

    def move(self, moved: np.ndarray, dest: np.ndarray, new_nodes: np.ndarray) -> None:
        """Index the rows of new nodes. ``dest`` holds sorted indices into ``new_nodes``."""
        self._lengths[new_nodes] = sizes = np.bincount(dest, minlength=len(new_nodes))
        self._starts[new_nodes] = len(self._listed.values) + sizes.cumsum() - sizes
        self._listed.extend(moved)
        for ranks, index in self._indexes.values():
            keys = new_nodes.take(dest) << self._bits | ranks.take(
                self._row.take(moved)
            )
            index.extend(np.sort(keys << self._bits | moved))

    def split(
        self,
        nodes: np.ndarray,
        features: np.ndarray,
        ranks: np.ndarray,
        goes_right: Callable,
    ) -> list[np.ndarray]:
        """Select the rows that move from each node to its new child.

        Returns a permutation of the nodes and, in that order, the moved rows, their count per
        node, and whether each new child is the right child.
        """
        (unindexed,) = np.isin(features, list(self._indexes), invert=True).nonzero()
        parts = [
            (unindexed, *self._smaller_sides(nodes[unindexed], unindexed, goes_right))
        ]
        for feature, (_, index) in self._indexes.items():
            (selected,) = (features == feature).nonzero()
            keys = nodes[selected] << self._bits | ranks[selected]
            starts, ends = index.values.searchsorted(
                [keys << self._bits, keys + 1 << self._bits]
            )
            entries = (
                index.values.take(_concat_ranges(starts, ends - starts))
                & (1 << self._bits) - 1
            )
            samples, groups = self._still_in(nodes[selected], entries, ends - starts)
            sizes = np.bincount(groups, minlength=len(selected))
            parts.append((selected, samples, sizes, np.zeros(len(selected), bool)))
        return [np.concatenate(field) for field in zip(*parts)]

    def _still_in(
        self, nodes: np.ndarray, entries: np.ndarray, lengths: np.ndarray
    ) -> tuple:
        (valid,) = (self.node.take(entries) == nodes.repeat(lengths)).nonzero()
        return entries.take(valid), np.arange(len(nodes)).repeat(lengths).take(valid)

    def _smaller_sides(
        self, nodes: np.ndarray, tests: np.ndarray, goes_right: Callable
    ) -> tuple:
        starts = self._starts[nodes]
        lengths = self._lengths[nodes]
        entries = self._listed.values
        samples, groups = self._still_in(
            nodes, entries.take(_concat_ranges(starts, lengths)), lengths
        )
        is_right = goes_right(self._row.take(samples), tests.take(groups))
        child_sizes = np.bincount(
            2 * groups + is_right, minlength=2 * len(nodes)
        ).reshape(-1, 2)
        new_is_right = child_sizes[:, 1] < child_sizes[:, 0]
        is_moved = is_right == new_is_right.take(groups)
        self._lengths[nodes] = n_remaining = child_sizes.max(axis=1)
        entries[_concat_ranges(starts, n_remaining)] = samples.compress(~is_moved)
        return samples.compress(is_moved), child_sizes.min(axis=1), new_is_right


class _Histograms:
    """Weight and label sums for each value of one feature, sorted by node and then by value."""

    def __init__(self, is_numeric: bool):
        self._is_numeric = is_numeric
        self._keys = np.zeros(0, np.int64)
        self._sums = np.zeros((2, 0), np.int64)
        self._nodes = self._firsts = self._runs = np.zeros(0, np.intp)
        self._gains, self._emptied = np.zeros(0), 0

    def move(
        self,
        dest: np.ndarray,
        ranks: np.ndarray,
        cardinality: int,
        stats: np.ndarray,
        new_nodes: np.ndarray,
        parents: np.ndarray,
    ) -> None:
        """Append histograms for ``new_nodes`` and subtract them from their parents' histograms.

        ``dest`` holds each row's index into ``new_nodes``.
        """
        bits = (cardinality - 1).bit_length()
        keys, sums = build_histogram(
            dest << bits | ranks, stats, len(new_nodes) << bits
        )
        nodes = keys >> bits
        ranks = keys & (1 << bits) - 1
        if len(parents):
            parent_bins = self._keys.searchsorted(
                (parents << _NODE_SHIFT).take(nodes) | ranks
            )
            for totals, child_sums in zip(self._sums, sums):
                np.subtract.at(totals, parent_bins, child_sums)
            self._emptied += len(parent_bins) - np.count_nonzero(
                self._sums[0].take(parent_bins)
            )
        self._keys = np.concatenate(
            [self._keys, (new_nodes << _NODE_SHIFT).take(nodes) | ranks]
        )
        self._sums = np.concatenate([self._sums, sums], axis=1)
        bins_per_node = np.bincount(nodes, minlength=len(new_nodes))
        self._nodes = np.concatenate([self._nodes, new_nodes[bins_per_node > 0]])
        self._runs = np.concatenate([self._runs, bins_per_node[bins_per_node > 0]])

    def keep(self, is_open: np.ndarray) -> None:
        """Drop closed nodes and empty bins once the unused fraction exceeds `_UNUSED_SHARE`."""
        open_mask = is_open.take(self._nodes)
        if self._emptied + self._runs[~open_mask].sum() > _UNUSED_SHARE * len(
            self._keys
        ):
            (used_bins,) = (
                open_mask.repeat(self._runs) & (self._sums[0] > 0)
            ).nonzero()
            self._runs = np.diff(
                used_bins.searchsorted(self._runs.cumsum()[open_mask]), prepend=0
            )
            self._keys, self._sums = self._keys.take(used_bins), self._sums.take(
                used_bins, axis=1
            )
            self._nodes, self._emptied = self._nodes[open_mask], 0
        self._firsts = self._runs.cumsum() - self._runs

    def search(
        self, nodes: np.ndarray, totals: np.ndarray, min_leaf: int
    ) -> np.ndarray:
        """Return the maximum split gain for each of the given nodes."""
        left = self._sums
        totals = totals.take(self._nodes, axis=1)
        if self._is_numeric:
            left = left.copy()
            left[:, self._firsts[1:]] -= totals[:, :-1]
            left.cumsum(axis=1, out=left)
        repeated_totals = totals.astype(float).repeat(self._runs, axis=1)
        self._gains = split_gains(left.astype(float), repeated_totals, min_leaf)
        return np.maximum.reduceat(self._gains, self._firsts).take(
            self._nodes.searchsorted(nodes)
        )

    def first_bins(self, nodes: np.ndarray, gains: np.ndarray) -> np.ndarray:
        """Return each node's first bin with this gain in the last `search`; never an empty bin."""
        node_idx = self._nodes.searchsorted(nodes)
        starts = self._firsts[node_idx]
        lengths = self._runs[node_idx]
        bins = _concat_ranges(starts, lengths)
        matching_bins = bins[self._gains.take(bins) == gains.repeat(lengths)]
        return matching_bins.take(matching_bins.searchsorted(starts))

    def next_bins(self, bins: np.ndarray) -> np.ndarray:
        """Return the next non-empty bin after each of the given bins."""
        if self._sums[0].take(bins + 1).all():
            return bins + 1
        (non_empty,) = (self._sums[0] > 0).nonzero()
        return non_empty.take(non_empty.searchsorted(bins + 1))

    def ranks(self, bins: np.ndarray) -> np.ndarray:
        return self._keys.take(bins) & _RANK_MASK
