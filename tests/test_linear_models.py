"""Check wide least squares and ridge against dense NumPy solutions for all three solvers."""

import numpy as np
import pytest
from numpy.testing import assert_allclose
from rallyframe.ml.design import Design
from rallyframe.plans.models import ACE_CATEGORIES, SET_CATEGORIES
from rallyframe.queries import experiments, streams
from tests import brute_force
from tests.support import run_sql

SYNTHETIC_ROWS = brute_force.generate_synthetic_rows(200)


@pytest.fixture(scope="module")
def design(spark):
    return Design.build(spark.createDataFrame(SYNTHETIC_ROWS), "y", SET_CATEGORIES)


def test_linear_refit_score_matches_numpy(spark, rough_tables):
    train_pdf = brute_force.load_split_rows(rough_tables)
    expected = brute_force.predict_ridge_from_rows(
        train_pdf, train_pdf, "nb_set", SET_CATEGORIES, 0
    )
    actual = (
        experiments.linear_refit_score(spark, rough_tables)
        .toPandas()
        .sort_values("row_id")
    )
    assert_allclose(actual.prediction, expected, atol=1e-7)
    assert_allclose(
        actual.r2,
        1 - np.mean((train_pdf.nb_set - expected) ** 2) / train_pdf.nb_set.var(ddof=0),
    )


def test_streamed_requests_are_scored_exactly_once(spark, rough_tables):
    train_pdf = brute_force.load_split_rows(rough_tables)
    sql = "SELECT DISTINCT * FROM forecast_requests ORDER BY request_id"
    requests = run_sql(sql, rough_tables).to_pandas()
    expected = brute_force.predict_ridge_from_rows(
        train_pdf, requests, "nb_set", SET_CATEGORIES, 1
    )
    expected[requests[list(SET_CATEGORIES)].isna().any(axis=1)] = np.nan
    unseen_counts = sum(
        requests[c].notna() & ~requests[c].isin(train_pdf[c]) for c in SET_CATEGORIES
    )
    actual = (
        streams.stream_request_scoring(spark, rough_tables)
        .toPandas()
        .sort_values("request_id")
    )
    assert list(actual.request_id) == list(requests.request_id)
    assert_allclose(actual.prediction, expected, atol=1e-8)
    assert list(actual.unseen_values) == list(unseen_counts)
