"""The design matrix: encoded training rows, shared by all models fitted on them.

Every model uses the same feature indices (``places``): the numeric terms, the intercept, two slots
for a neural network's output layer, and then the category levels, starting at `HEADER_WIDTH`.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyframe.functions.aggregates import to_aliased_columns
from rallyframe.functions.arrays import to_matrix, to_vector
from rallyframe.functions.scalars import all_not_null
from rallyframe.ml.blocks import Blocks
from rallyframe.ml.encoding import NUMERIC_COLUMNS, TERMS, Encoder
from rallyframe.ml.weights import (
    WeightArray,
    WeightSpace,
    exceeds_collect_limit,
    choose_weight_space,
)
from rallyframe.sources.workspace import materialize

INTERCEPT_INDEX = len(TERMS)
DENSE_WIDTH = INTERCEPT_INDEX + 1
OUTPUT_WEIGHTS = DENSE_WIDTH
OUTPUT_BIAS = DENSE_WIDTH + 1
HEADER_WIDTH = DENSE_WIDTH + 2

_ROWS_PER_TASK = 100_000
# Rows with the same category level are colocated in chunks of up to roughly this size.
_ROWS_PER_CHUNK = 1000


class Rows(NamedTuple):
    """A block of rows. ``codes`` has shape (categories, rows) and indexes into ``places``."""

    places: np.ndarray
    codes: np.ndarray
    dense: np.ndarray
    label: np.ndarray
    copies: np.ndarray
    fold: np.ndarray

    def take(self, indices: np.ndarray) -> "Rows":
        return Rows(self.places, *[field.take(indices, axis=-1) for field in self[1:]])

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the design matrix by ``weights``, returning an array of shape (units, rows)."""
        weights_by_unit = np.ascontiguousarray(weights.T)
        sums = weights_by_unit[:, :DENSE_WIDTH] @ self.dense
        for codes in self.codes:
            sums += weights_by_unit.take(codes, axis=1)
        return sums

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Apply the transpose of `times` to ``values``, returning shape (features, units)."""
        sums = np.zeros((len(values), len(self.places)))
        sums[:, :DENSE_WIDTH] = values @ self.dense.T
        unit_offsets = np.arange(len(values))[:, None] * len(self.places)
        for codes in self.codes:
            np.add.at(sums.ravel(), (unit_offsets + codes).ravel(), values.ravel())
        return sums.T

    def uses(self) -> np.ndarray:
        """Count the rows that use each feature, returning shape (features, 1)."""
        counts = self.spread(self.copies[None])
        counts[:HEADER_WIDTH] = self.copies.sum()
        return counts

    def batches(self, batch_size: int, rng: np.random.Generator) -> Iterator["Rows"]:
        """Yield shuffled mini-batches whose ``places`` index into this block's ``places``.

        A row whose weight (``copies``) is far above the mean is repeated, with the weight split
        evenly across the repeats.
        """
        repeats = np.ceil(self.copies / (2 * self.copies.mean())).astype(int)
        reweighted = self._replace(copies=self.copies / repeats)
        order = rng.permutation(np.arange(len(repeats)).repeat(repeats))
        for start in range(0, len(order), batch_size):
            batch = reweighted.take(order[start : start + batch_size])
            yield Rows(*_compact_indices(batch.codes), *batch[2:])


def _compact_indices(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_indices, codes = np.unique(indices, return_inverse=True)
    return (
        np.concatenate([np.arange(HEADER_WIDTH), unique_indices]),
        codes.reshape(indices.shape) + HEADER_WIDTH,
    )


def _pack_design_block(place_columns: list[str], table: pa.Table) -> tuple:
    return (
        *_compact_indices(to_matrix(table, place_columns, np.int64).T + HEADER_WIDTH),
        np.vstack([to_matrix(table, list(TERMS)).T, np.ones(table.num_rows)]),
        to_vector(table, "label"),
        to_vector(table, "copies"),
        to_vector(table, "fold", np.int16),
    )


class TrainingSplit(NamedTuple):
    """The training set of one fit: every fold except ``held_out`` (0 means no holdout).

    ``products`` is the Gram matrix of the terms, the intercept and the label. ``shift`` and
    ``scale`` re-standardize the terms over this split's rows only; a constant term has scale 0.
    """

    held_out: int
    products: np.ndarray
    shift: np.ndarray
    scale: np.ndarray

    @property
    def row_count(self) -> int:
        return round(self.products[INTERCEPT_INDEX, INTERCEPT_INDEX])

    @property
    def label_mean(self) -> float:
        return self.products[INTERCEPT_INDEX, DENSE_WIDTH] / self.row_count

    def rows(self, block: Rows, held_out: bool = False) -> Rows:
        """Return the block's training or held-out rows, standardized for this split."""
        if not self.held_out:
            return block
        rows = block.take(np.flatnonzero((block.fold == self.held_out) == held_out))
        rows.dense[:INTERCEPT_INDEX] = (
            rows.dense[:INTERCEPT_INDEX] - self.shift[:, None]
        ) * self.scale[:, None]
        return rows


@dataclass(frozen=True)
class Design:
    """Distinct encoded rows with their ``label``, duplicate count (``copies``) and ``fold``.

    Rows are deduplicated first, so every model sees a set of duplicates as one weighted row.
    ``key`` is a hash of a row's raw values, which unlike its encoding do not depend on other rows.
    """

    label: str
    encoder: Encoder
    rows: DataFrame
    distinct_rows: int
    label_range: tuple[float, float]
    fold_rows: dict[int, int]
    label_variances: dict[int, float]
    fits: list[TrainingSplit]

    @classmethod
    def build(
        cls,
        df: DataFrame,
        label: str,
        categories: Sequence[str],
        fold: str | None = None,
        encoder: Encoder | None = None,
    ) -> "Design":
        """Deduplicate and encode rows, which must contain no nulls or NaNs.

        Given a 1-based ``fold`` column, build one training split per held-out fold.
        """
        encoder = encoder or Encoder.fit(df, categories)
        deduplicated = df.groupBy(
            *NUMERIC_COLUMNS,
            *categories,
            *to_aliased_columns(label=f"double({label})", fold=fold or "int(1)"),
        ).agg(*to_aliased_columns(copies="count(*)"))
        columns = [*TERMS, *encoder.vocabulary.place_columns, "label", "copies", "fold"]
        key_expr = (
            f"xxhash64({', '.join([*NUMERIC_COLUMNS, *categories])}, label) AS key"
        )
        encoded = materialize(
            encoder.transform(deduplicated).selectExpr(*columns, key_expr)
        )

        fold_stats = _summarize_folds(encoded)
        if any(stats.incomplete for stats in fold_stats):
            raise ValueError(f"Rows for fitting {label} must have no null or NaN")
        if len(fold_stats) < (2 if fold else 1):
            raise ValueError(f"Too few rows to fit {label}")
        return cls(
            label,
            encoder,
            encoded,
            sum(stats.distinct_rows for stats in fold_stats),
            (
                min(stats.low[-1] for stats in fold_stats),
                max(stats.high[-1] for stats in fold_stats),
            ),
            {stats.fold: stats.row_count for stats in fold_stats},
            {stats.fold: stats.variance for stats in fold_stats},
            [
                _build_training_split(fold_id, fold_stats)
                for fold_id in ([s.fold for s in fold_stats] if fold else [0])
            ],
        )

    @property
    def place_columns(self) -> list[str]:
        return self.encoder.vocabulary.place_columns

    @property
    def places(self) -> int:
        return HEADER_WIDTH + self.encoder.vocabulary.width

    @property
    def tasks(self) -> int:
        """Task count for stages that fan out rows, which AQE would give too few partitions."""
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        return max(parallelism, self.distinct_rows // _ROWS_PER_TASK)

    def blocks(self, units: int = 0, in_any_order: bool = False) -> Blocks:
        """Pack the rows into blocks cached on the executors.

        Blocks are random samples, unless the passes are order-independent sums (``in_any_order``)
        and there are many weights. In that case rows are colocated by the highest-cardinality
        category (the player), so that each task needs only a small subset of the weights.
        """
        pack_fn = partial(_pack_design_block, self.place_columns)
        if not (
            in_any_order and exceeds_collect_limit(self.places * len(self.fits) * units)
        ):
            return Blocks(self.rows, self.distinct_rows, pack_fn, wide=True)
        _, colocation_key = max(
            zip(self.encoder.vocabulary.sizes.values(), self.place_columns)
        )
        chunk_counts = self.rows.groupBy(colocation_key).agg(
            *to_aliased_columns(pieces=f"ceil(count(*) / {_ROWS_PER_CHUNK})")
        )
        salted = self.rows.join(
            F.broadcast(chunk_counts.filter("pieces > 1")), colocation_key, "left"
        ).selectExpr(
            *self.rows.columns,
            f"xxhash64({colocation_key}, pmod(key, coalesce(pieces, 1))) AS piece",
        )
        return Blocks(salted, self.distinct_rows, pack_fn, wide=True, together="piece")

    @contextmanager
    def open(self, units: int, in_any_order: bool = False) -> Iterator[WeightSpace]:
        """Cache the rows on the executors for repeated passes with ``units`` weights per feature."""
        with self.blocks(units, in_any_order) as blocks:
            yield choose_weight_space(blocks, self.places, len(self.fits) * units)

    def scan(
        self,
        space: WeightSpace,
        kernel: Callable,
        weights: WeightArray,
        held_out: bool = False,
    ) -> tuple[np.ndarray, WeightArray]:
        """Run one pass, calling ``kernel(rows, weights, split_index)`` for each block and split.

        Returns the kernel's summed totals, one row per split, and its summed updates.
        """
        splits = self.fits

        def scan_block(
            block: tuple, block_weights: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            results = [
                kernel(
                    split.rows(Rows(*block), held_out),
                    block_weights[:, split_index],
                    split_index,
                )
                for split_index, split in enumerate(splits)
            ]
            totals, updates = zip(*results)
            return np.array(totals), np.stack(updates, axis=1)

        totals, updates = space.scan(scan_block, weights)
        return totals.reshape(len(splits), -1), updates

    def uses(self, space: WeightSpace) -> WeightArray:
        """Count the training rows that use each feature, per split."""
        zero_weights = array_from_header(
            space, np.zeros((HEADER_WIDTH, len(self.fits), 1))
        )
        return self.scan(space, lambda rows, *_: (0.0, rows.uses()), zero_weights)[1]


def array_from_header(
    space: WeightSpace, header: np.ndarray, fill_value: float | np.ndarray = 0.0
) -> WeightArray:
    """Create an array with ``header`` in the first `HEADER_WIDTH` slots, then ``fill_value``."""
    table = np.concatenate(
        [header, np.broadcast_to(fill_value, (1, *header.shape[1:]))]
    )
    return space.create(lambda indices: table[np.minimum(indices, HEADER_WIDTH)])


def _summarize_folds(encoded: DataFrame) -> list:
    value_columns = [*TERMS, "label"]
    factors = [*TERMS, "1D", "label"]
    pairs = zip(*np.triu_indices(len(factors)))
    products = ", ".join(f"sum(copies * {factors[i]} * {factors[j]})" for i, j in pairs)
    is_complete = (
        f"{all_not_null(encoded.columns)} AND NOT isnan({' + '.join(value_columns)})"
    )
    mean = "sum(copies * label) / sum(copies)"
    variance = f"sum(copies * label * label) / sum(copies) - pow({mean}, 2)"
    aggregations = to_aliased_columns(
        distinct_rows="count(*)",
        row_count="sum(copies)",
        variance=f"IF(min(label) < max(label), {variance}, 0D)",
        incomplete=f"count_if(NOT ({is_complete}))",
        products=f"array({products})",
        low=f"array({', '.join(f'min({name})' for name in value_columns)})",
        high=f"array({', '.join(f'max({name})' for name in value_columns)})",
    )
    return sorted(
        encoded.groupBy("fold").agg(*aggregations).collect(),
        key=lambda row: row.fold or 0,
    )


def _build_training_split(held_out: int, fold_stats: list) -> TrainingSplit:
    train_stats = [stats for stats in fold_stats if stats.fold != held_out]
    upper = np.zeros((DENSE_WIDTH + 1, DENSE_WIDTH + 1))
    upper[np.triu_indices(DENSE_WIDTH + 1)] = np.sum(
        [stats.products for stats in train_stats], axis=0
    )
    gram = upper + np.triu(upper, 1).T
    moments = gram / gram[INTERCEPT_INDEX, INTERCEPT_INDEX]
    means = moments[INTERCEPT_INDEX, :INTERCEPT_INDEX]
    stddevs = np.sqrt(np.maximum(moments.diagonal()[:INTERCEPT_INDEX] - means**2, 0))
    min_values = np.min([stats.low[:INTERCEPT_INDEX] for stats in train_stats], axis=0)
    max_values = np.max([stats.high[:INTERCEPT_INDEX] for stats in train_stats], axis=0)
    has_variance = (min_values < max_values) & (stddevs > 0)
    return TrainingSplit(
        held_out,
        gram,
        means,
        np.divide(1, stddevs, np.zeros(INTERCEPT_INDEX), where=has_variance),
    )
