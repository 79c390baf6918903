"""Pearson correlations for all column pairs, using pairwise-complete observations.

Hundreds of SQL aggregates would be too many to compile, and MLlib cannot exclude nulls pairwise.
Instead, each task computes all pairwise moments with a few matrix products, and Spark pools them.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rallyframe.functions.aggregates import to_aliased_columns
from rallyframe.functions.arrays import chunks, to_matrix
from rallyframe.sources.tables import create_small_dataframe
from rallyframe.sources.workspace import materialize

_CHUNK_ROWS = 250_000
# Correlations below this magnitude are treated as floating-point error and set to zero.
_NOISE_TOLERANCE = 1e-7
_MOMENTS = (
    "n",
    "mean_x",
    "mean_y",
    "xx",
    "yy",
    "xy",
    "min_x",
    "max_x",
    "min_y",
    "max_y",
)


def _pairwise_moments(values: np.ndarray) -> list[np.ndarray]:
    """Return the `_MOMENTS` as matrices where entry (i, j) uses column i as x and column j as y."""
    not_null = ~np.isnan(values)
    indicators = not_null.astype(float)
    n = indicators.T @ indicators
    shift = np.nansum(values, axis=0) / np.maximum(n.diagonal(), 1)
    centred = np.where(not_null, values - shift, 0.0)
    mean = centred.T @ indicators / np.maximum(n, 1)
    xx = (centred * centred).T @ indicators - n * mean * mean
    xy = centred.T @ centred - n * mean * mean.T

    # Cache min/max by null pattern: equal patterns select the same rows, and there are usually few.
    mins = np.empty_like(n)
    maxs = np.empty_like(n)
    extrema_cache = {}
    for column, row_mask in enumerate(not_null.T):
        null_pattern = np.packbits(row_mask).tobytes()
        if null_pattern not in extrema_cache:
            rows = values[row_mask]
            extrema_cache[null_pattern] = (
                np.fmin.reduce(rows, axis=0, initial=np.inf),
                np.fmax.reduce(rows, axis=0, initial=-np.inf),
            )
        mins[:, column], maxs[:, column] = extrema_cache[null_pattern]
    mean += shift[:, None]
    return [n, mean, mean.T, xx, xx.T, xy, mins, maxs, mins.T, maxs.T]


def _chunk_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, _CHUNK_ROWS):
        i, j = np.triu_indices(chunk.num_columns)
        moments = _pairwise_moments(to_matrix(chunk, chunk.column_names))
        yield pa.record_batch(
            [i, j, *[moment[i, j] for moment in moments]], ["i", "j", *_MOMENTS]
        )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return ``(x, y, n, r)`` for every ordered pair of columns (default: all numeric columns).

    ``r`` is null if either column is constant over the rows where both are non-null.
    """
    if columns is None:
        columns = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
    schema = ", ".join(
        ["i bigint", "j bigint", *[f"{name} double" for name in _MOMENTS]]
    )
    partial_moments = materialize(
        df.selectExpr(*[f"double(`{name}`) AS `{name}`" for name in columns])
        .mapInArrow(_chunk_moments, schema)
        .filter("n > 0")
    )
    global_means = partial_moments.groupBy("i", "j").agg(
        *to_aliased_columns(
            all_x="sum(n * mean_x) / sum(n)", all_y="sum(n * mean_y) / sum(n)"
        )
    )

    def comoment(a: str, b: str) -> str:
        return f"sum({a}{b} + n * (mean_{a} - all_{a}) * (mean_{b} - all_{b}))"

    has_variance = "min(min_x) < max(max_x) AND min(min_y) < max(max_y)"
    r = f"try_divide({comoment('x', 'y')}, sqrt({comoment('x', 'x')} * {comoment('y', 'y')}))"
    correlations = (
        partial_moments.join(F.broadcast(global_means), ["i", "j"])
        .groupBy("i", "j")
        .agg(
            *to_aliased_columns(n="sum(bigint(n))", r=f"IF({has_variance}, {r}, NULL)")
        )
    )
    pairs = [
        (x, y, min(i, j), max(i, j))
        for i, x in enumerate(columns)
        for j, y in enumerate(columns)
    ]
    return (
        create_small_dataframe(
            df.sparkSession, pairs, "x string, y string, i bigint, j bigint"
        )
        .join(F.broadcast(correlations), ["i", "j"], "left")
        .selectExpr(
            "x",
            "y",
            "coalesce(n, 0) AS n",
            f"CASE WHEN abs(r) < {_NOISE_TOLERANCE} THEN 0D WHEN abs(r) > 1 THEN sign(r) ELSE r END AS r",
        )
    )
