"""Exact k-nearest-neighbour search over the model features, using equi-joins on small grid cells.

The squared distance is a numeric component plus a categorical penalty: 2 per mismatched category,
or 1 if the query's level is unseen. The search therefore runs once per *scope*, a subset of the
categories on which a candidate matches the query. Within a scope only the numeric component varies.

Candidates with the same levels in a scope form a group, and large groups are indexed by a grid.
A query first searches its own cells to get an upper bound on the k-th neighbour's distance. It then
searches every cell, in every scope, that could contain a candidate within that bound.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyframe.functions.aggregates import to_aliased_columns
from rallyframe.functions.scalars import all_not_null, squared_distance
from rallyframe.ml.base import FittedModel, Regressor
from rallyframe.ml.encoding import NUMERIC_COLUMNS, TERMS, Encoder
from rallyframe.operators.joins import lookup_join
from rallyframe.operators.ordering import top_n_per_group
from rallyframe.operators.sizing import ensure_min_parallelism
from rallyframe.sources.workspace import materialize

# Correlated terms share an axis. No term is on two axes, so the axes are orthonormal and the
# projected distance never exceeds the true distance.
_GRID_AXES = {
    "x": ("age_z", "age_age_z", "age_ht_z"),
    "y": ("minutes_z", "minutes_minutes_z", "minutes_ht_z", "age_minutes_z"),
    "z": ("ht_z", "ht_ht_z"),
}
_ROWS_PER_CELL = 32
# Squared distances are compared to this many decimals, and ties go to the smaller key.
_DECIMALS = 9


def _explode_scopes(encoded_df: DataFrame, index_cols: list[str]) -> DataFrame:
    """Explode to one row per scope (a category bitmask), adding the group hash and grid coordinates."""
    group_keys = ", ".join(
        f"IF(getbit(scope, {n}) = 1, {column}, -1)"
        for n, column in enumerate(index_cols)
    )
    axes = [
        f"({' + '.join(terms)}) / sqrt({len(terms)}) AS {axis}"
        for axis, terms in _GRID_AXES.items()
    ]
    scope_expr = f"explode(sequence(0, {2 ** len(index_cols) - 1})) AS scope"
    scoped_df = encoded_df.selectExpr("*", *axes, scope_expr)
    return scoped_df.selectExpr("*", f"xxhash64(scope, {group_keys}) AS group")


def _compute_grid_params(scoped_df: DataFrame, rows_per_cell: int) -> DataFrame:
    """Compute the mean, standard deviation and cell count per axis for each large group.

    Cells have roughly equal sides, so a low-variance axis gets few cells or just one.
    """
    statistics = {
        f"{axis}_{f}": f"{f}({axis})"
        for axis in _GRID_AXES
        for f in ("avg", "stddev_pop")
    }
    sorted_stddevs = f"sort_array(array({', '.join(f'{axis}_stddev_pop' for axis in _GRID_AXES)}), false)"
    cell_width = (
        "greatest(spreads[0] / cells, sqrt(spreads[0] * spreads[1] / cells), "
        "cbrt(spreads[0] * spreads[1] * spreads[2] / cells))"
    )
    cell_counts = [
        f"int(rint(try_divide({axis}_stddev_pop, {cell_width}))) AS {axis}_cells"
        for axis in _GRID_AXES
    ]
    return (
        scoped_df.groupBy("group")
        .agg(*to_aliased_columns(cells=f"count(*) / {rows_per_cell}", **statistics))
        .filter("cells > 1.5")
        .withColumn("spreads", F.expr(sorted_stddevs))
        .selectExpr("group", *statistics, *cell_counts)
    )


def _cell_index_expr(axis: str, offset: str = "0", steps: str = "0") -> str:
    """Build SQL for the cell index at ``offset`` from the row on one axis, shifted by ``steps`` cells.

    A logistic transform widens the outer cells to keep row counts roughly balanced.
    """
    quantile = (
        f"1 / (1 + exp(-1.7 * ({axis} + {offset} - {axis}_avg) / {axis}_stddev_pop))"
    )
    cell_index = f"greatest(0, least({axis}_cells - 1, int({axis}_cells * {quantile}) + {steps}))"
    return f"IF({axis}_cells > 1, {cell_index}, 0)"


class NeighbourModel(FittedModel):
    """Grid-indexed k-NN model that predicts the unweighted mean label of the nearest neighbours."""

    kind = "neighbours"

    def _transform(self, dataset: DataFrame) -> DataFrame:
        keyed_df = materialize(
            dataset.withColumn("_row", F.monotonically_increasing_id())
        )
        means_df = (
            self.nearest(keyed_df, "_row")
            .groupBy("_row")
            .agg(*to_aliased_columns(prediction="avg(label)"))
        )
        return keyed_df.join(means_df, "_row", "left").drop("_row")

    def nearest(self, df: DataFrame, key: str, reach: float = 1.0) -> DataFrame:
        """Return ``(key, neighbour, label, distance)`` for each complete row. The key must be unique.

        A ``reach`` below 1 searches only that fraction of the bounding radius. This is faster but
        may miss a neighbour, though never one whose numeric distance is within the reduced radius.
        """
        vocabulary = self.encoder.vocabulary
        input_cols = [*NUMERIC_COLUMNS, *vocabulary.categories]
        complete_df = df.selectExpr(f"`{key}` AS query", *input_cols).filter(
            all_not_null(input_cols)
        )
        queries_df = self.encoder.transform(complete_df).drop(*input_cols)
        radius = f"{reach}D * sqrt(bound - penalty + 1e-{_DECIMALS})"
        probes_df = self._probes(self._with_bounds(materialize(queries_df))).filter(
            "penalty <= bound"
        )
        neighbours_df = self._closest(
            self._pairs(probes_df, radius).filter("rounded <= bound")
        )
        distance_expr = "sqrt(exact) AS distance"
        return neighbours_df.selectExpr(
            f"query AS `{key}`", "neighbour", "label", distance_expr
        )

    def _with_bounds(self, queries_df: DataFrame) -> DataFrame:
        """Add each query's squared-distance ``bound`` and the ``ring`` of cells searched to find it."""
        k = self.settings["neighbours"]
        bounded_dfs = []
        ring = 0
        while True:
            attempt_df = queries_df.withColumn("ring", F.lit(ring))
            bounds_df = (
                self._closest(self._pairs(self._probes(attempt_df), "0"))
                .groupBy("query")
                .agg(
                    *to_aliased_columns(bound=f"IF(count(*) = {k}, max(rounded), NULL)")
                )
            )
            attempt_df = materialize(attempt_df.join(bounds_df, "query", "left"))
            bounded_dfs.append(attempt_df.filter("bound IS NOT NULL"))
            queries_df = attempt_df.filter("bound IS NULL").drop("bound")
            if ring >= self.settings["widest_grid"] or queries_df.isEmpty():
                return reduce(DataFrame.union, bounded_dfs)
            ring = 2 * ring + 2

    def _probes(self, queries_df: DataFrame) -> DataFrame:
        """Expand each query to the scopes with known levels, adding the penalty and grid parameters."""
        index_cols = self.encoder.vocabulary.place_columns
        penalty_expr = " + ".join(
            f"IF(getbit(scope, {n}) = 1, nvl2({column}, 0, NULL), nvl2({column}, 2, 1))"
            for n, column in enumerate(index_cols)
        )
        scoped_df = _explode_scopes(queries_df, index_cols).withColumn(
            "penalty", F.expr(penalty_expr)
        )
        return lookup_join(
            scoped_df.filter("penalty >= 0"), self.tables["grids"], ["group"], "left"
        )

    def _pairs(self, probes_df: DataFrame, radius: str) -> DataFrame:
        """Join probes to the candidates in their ring or radius. Each pair matches in only one scope."""
        index_cols = self.encoder.vocabulary.place_columns
        for axis in _GRID_AXES:
            first_cell = f"least({_cell_index_expr(axis, f'-{radius}')}, {_cell_index_expr(axis, '0', '-ring')})"
            last_cell = f"greatest({_cell_index_expr(axis, radius)}, {_cell_index_expr(axis, '0', 'ring')})"
            probes_df = probes_df.selectExpr(
                "*", f"explode(sequence({first_cell}, {last_cell})) AS {axis}_cell"
            )
        cell_expr = f"xxhash64(group, {', '.join(f'{axis}_cell' for axis in _GRID_AXES)}) AS cell"
        probe_cols = sorted(
            {"query", "scope", "penalty", "bound"} & set(probes_df.columns)
        )
        match_mask = " + ".join(
            f"IF({c} = their_{c}, {2**n}, 0)" for n, c in enumerate(index_cols)
        )
        numeric_distance = squared_distance(TERMS, [f"their_{term}" for term in TERMS])
        candidates_df = self.tables["candidates"]
        return (
            lookup_join(
                probes_df.selectExpr(cell_expr, *probe_cols, *TERMS, *index_cols),
                candidates_df,
                ["cell"],
            )
            .filter(f"scope = {match_mask}")
            .withColumn("exact", F.expr(f"{numeric_distance} + penalty"))
            .withColumn(
                "rounded", F.expr(f"rint(exact * 1e{_DECIMALS}) / 1e{_DECIMALS}")
            )
        )

    def _closest(self, pairs_df: DataFrame) -> DataFrame:
        distances_df = pairs_df.select(
            "query", "neighbour", "label", "exact", "rounded"
        )
        return top_n_per_group(
            distances_df,
            ["query"],
            ["rounded", "neighbour"],
            self.settings["neighbours"],
        )


@dataclass(eq=False)
class NearestNeighbours(Regressor):
    """k-NN regressor that indexes complete rows. ``key`` identifies each row and breaks ties."""

    neighbours: int = 4
    key: str = "row_id"
    cell_rows: int = _ROWS_PER_CELL

    def _fit(self, dataset: DataFrame) -> NeighbourModel:
        encoder = Encoder.fit(dataset, self.categories)
        index_cols = encoder.vocabulary.place_columns
        encoded_df = encoder.transform(ensure_min_parallelism(dataset)).selectExpr(
            f"{self.key} AS neighbour", f"{self.label} AS label", *TERMS, *index_cols
        )
        # Among a group's rows with identical coordinates, only the first k by key can be neighbours.
        point_cols = ["group", *[f"{name}_z" for name in NUMERIC_COLUMNS]]
        scoped_df = materialize(
            top_n_per_group(
                _explode_scopes(encoded_df, index_cols),
                point_cols,
                ["neighbour"],
                self.neighbours,
            )
        )
        grids_df = materialize(_compute_grid_params(scoped_df, self.cell_rows))
        candidates_df = lookup_join(scoped_df, grids_df, ["group"], "left").selectExpr(
            f"xxhash64(group, {', '.join(map(_cell_index_expr, _GRID_AXES))}) AS cell",
            "neighbour",
            "label",
            *[f"{name} AS their_{name}" for name in (*TERMS, *index_cols)],
        )
        row_count = dataset.count()
        settings = {
            "neighbours": min(self.neighbours, row_count),
            "widest_grid": math.ceil(row_count / self.cell_rows),
        }
        tables = {"candidates": candidates_df, "grids": grids_df}
        return NeighbourModel(self.label, encoder, row_count, settings, tables)
