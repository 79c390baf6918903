"""Check grid-based nearest-neighbour search against brute-force pairwise distances."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from rallyframe.ml.neighbours import NearestNeighbours
from rallyframe.plans.models import SET_CATEGORIES
from rallyframe.queries import experiments
from tests import brute_force
from tests.support import run_sql, collect_sorted_tuples


def test_fine_grids_are_exact_with_ties_outliers_and_unseen_levels(spark):
    candidates = brute_force.generate_synthetic_rows(900)
    candidates.iloc[600:, 1:] = candidates.iloc[10, 1:]
    queries = brute_force.generate_synthetic_rows(120, circuits=4, seed=1)
    queries.iloc[6, 1:] = candidates.iloc[10, 1:]
    queries.loc[7:9, ["minutes", "ht"]] = [[900.0, 180.0], [1.0, 72.0], [120.0, 184.0]]
    queries.loc[8:12, list(SET_CATEGORIES)] = "Unknown"

    estimator = NearestNeighbours("y", SET_CATEGORIES, cell_rows=1)
    model = estimator.fit(spark.createDataFrame(candidates))
    actual = model.nearest(spark.createDataFrame(queries), "row_id")
    distances = brute_force.compute_squared_distances(
        candidates, queries, SET_CATEGORIES
    ).round(9)
    nearest_ids = np.argsort(distances, axis=1, kind="stable")[:, :4]
    expected = [
        (query_id, neighbour_id)
        for query_id, row in enumerate(nearest_ids.tolist())
        for neighbour_id in row
    ]
    assert sorted(collect_sorted_tuples(actual, "row_id", "neighbour")) == sorted(
        expected
    )


def test_approximate_search_has_high_recall(spark, larger_tables):
    candidates = brute_force.load_split_rows(larger_tables).set_index("row_id")
    requests = run_sql(
        "SELECT DISTINCT * FROM forecast_requests", larger_tables
    ).to_pandas()
    requests = requests.dropna().set_index("request_id")
    distances = np.sqrt(
        brute_force.compute_squared_distances(candidates, requests, SET_CATEGORIES)
    )

    actual = experiments.approx_nearest_rows(spark, larger_tables).toPandas()
    actual = actual.sort_values(["request_id", "distance", "row_id"])
    request_indices = requests.index.get_indexer(actual.request_id)
    neighbour_indices = candidates.index.get_indexer(actual.row_id)
    assert list(actual.place) == [1, 2, 3, 4] * len(requests)
    assert not actual.duplicated(["request_id", "row_id"]).any()
    assert_allclose(
        actual.distance, distances[request_indices, neighbour_indices], atol=1e-9
    )
    assert (
        np.mean(actual.distance <= np.sort(distances)[request_indices, 3] + 1e-9) >= 0.9
    )
