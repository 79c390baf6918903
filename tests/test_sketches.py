"""Check that sketch estimates are within their stated error bounds of the exact results."""

import pytest

from rallyframe.operators import sketches
from rallyframe.queries import reports
from rallyframe.queries.features_sql import PLAYER_SIDES
from tests.support import run_sql, collect_sorted_tuples


@pytest.fixture(scope="module")
def sides(rough_tables):
    return run_sql(PLAYER_SIDES, rough_tables).to_pandas().dropna(subset="name")


def test_approx_quantiles_are_observed_values_within_rank_error(
    spark, rough_tables, sides
):
    estimates = reports.approx_measure_quantiles(spark, rough_tables).collect()
    assert len(estimates) == sides.annee.nunique() * 25
    for year, measure, percentile, n, estimate in estimates:
        values = sides[measure][sides.annee == year].dropna()
        assert n == len(values) and (values == estimate).any()
        assert (values <= estimate).sum() + 1 >= (percentile - 0.5) / 100 * n
        assert (values < estimate).sum() - 1 <= (percentile + 0.5) / 100 * n


def test_approx_distinct_counts_are_within_tolerance(spark, rough_tables, sides):
    for year, count, *estimates in reports.approx_level_counts(
        spark, rough_tables
    ).collect():
        exact_counts = [
            len(pdf.groupby(keys))
            for pdf in (sides[sides.annee == year], sides[sides.annee <= year])
            for keys in (["name"], ["name", "advers"])
        ]
        assert count == (sides.annee == year).sum()
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_finds_heavy_hitters_within_error_bounds(spark, rough_tables, sides):
    exact_counts = sides.name.value_counts()
    actual = reports.approx_busiest_players(spark, rough_tables).collect()
    assert {row.name for row in actual} >= set(
        exact_counts.index[exact_counts >= 0.002 * len(sides)]
    )
    for name, estimate, total in actual:
        assert total == len(sides) and exact_counts[name] >= 0.001 * total
        assert abs(estimate - exact_counts[name]) <= 0.001 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 1500 IN (1, 2, 4) THEN 'just enough'
                   WHEN id % 1500 = 5 THEN 'too rare' ELSE string(id) END AS name"""
    actual = sketches.approx_frequent_players(
        spark.range(1_500_000).selectExpr(name_expr)
    )
    expected = {"hot": 500_000, "just enough": 3000}
    assert dict(
        collect_sorted_tuples(actual, "name", "estimated_sides")
    ) == pytest.approx(expected, abs=1500)
