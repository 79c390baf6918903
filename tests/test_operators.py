"""Check operators against hand-computed results on small match datasets."""

import datetime

import pytest
from pyspark.sql import functions as F
from rallyframe.operators import baselines, describe, quality, training_sets
from rallyframe.operators.correlation import correlation_matrix
from rallyframe.operators.preparation import (
    complete_matches,
    complete_sides,
    prepare_features,
)
from rallyframe.operators.sides import named_sides, player_sides
from rallyframe.sources.tables import create_small_dataframe
from tests.support import create_matches_df, collect_sorted_tuples


@pytest.fixture(scope="module")
def matches(spark):
    columns = "annee winner_name loser_name winner_seed loser_seed score minutes w_ace l_ace".split()
    rows = [
        (2000, "A", "B", 1, None, "6-4 6-4", 80, 10, 2),
        (2000, "B", "A", None, 1, "7-6(5) 4-6 6-2", 140, 4, 6),
        (2000, "A", " C", 1, 100, "W/O", None, None, None),
        (2001, "A", "B", 2, 99, "6-4 2-1 RET", 50, 2, 0),
        (2001, " C", None, None, None, None, 90, 5, 3),
    ]
    return create_matches_df(
        spark, *[dict(zip(columns, row), match_num=n) for n, row in enumerate(rows)]
    )


def test_player_sides_counts_sets_and_preserves_all_rows(matches):
    sides_df = player_sides(matches, ["match_num"])
    assert sides_df.count() == 10
    assert dict(collect_sorted_tuples(sides_df, "match_num", "nb_set")) == {
        0: 2,
        1: 3,
        2: 0,
        3: 2,
        4: None,
    }


def test_baselines_ignore_nulls_per_column_and_weight_matches_equally(matches):
    features_df = baselines.build_feature_table(matches)
    assert features_df.count() == 9
    row = features_df.filter("name = 'A' AND minutes = 80").first()
    assert (row.minutes_sea, row.ace_sea, row.nb_set_sea) == (110, 8, 5 / 3)
    assert (row.minutes_car, row.ace_car, row.nb_set_car) == (90, 6, 1.75)
    assert (row.ace_diff_s, row.ace_diff_c) == (2, 4)
    walkover_only_df = features_df.filter("name = ' C' AND annee = 2000")
    assert collect_sorted_tuples(walkover_only_df, "ace_sea", "ace_car") == [(None, 5)]


def test_prepare_features_retains_unseeded_players(matches):
    prepared_df = prepare_features(baselines.build_feature_table(matches))
    assert sorted(
        collect_sorted_tuples(prepared_df.filter("name = 'B'"), "seed", "classe", "win")
    ) == [
        (99, True, 0),
        (100, False, 0),
        (100, False, 1),
    ]
    assert prepared_df.count() == complete_sides(matches).count() == 6
    assert collect_sorted_tuples(complete_matches(matches), "match_num") == [
        (0,),
        (1,),
        (3,),
    ]


def test_recent_form_window_includes_day_363_and_skips_invalid_dates(spark):
    dates = [20010101, 20011230, 20011231, 20010230, 2001011, None]
    sides_df = named_sides(
        create_matches_df(spark, *[{"tourney_date": date} for date in dates])
    )
    assert dict(
        collect_sorted_tuples(
            baselines.recent_form(sides_df).filter("name = 'A'"), "form_date", "wins"
        )
    ) == {
        datetime.date(2001, 1, 1): 1,
        datetime.date(2001, 12, 30): 2,
        datetime.date(2001, 12, 31): 2,
    }


def test_reports_all_failed_rules_per_match(spark):
    invalid_match = {
        "tourney_id": None,
        "loser_name": "A",
        "minutes": 0,
        "score": "6–4 6–4",
    }
    valid_match = {"score": "W/O", "minutes": None, "w_ace": None, "match_num": 2}
    validated_df = quality.with_failed_rules(
        create_matches_df(spark, invalid_match, valid_match)
    )
    assert dict(collect_sorted_tuples(validated_df, "match_num", "failed_rules")) == {
        1: ["missing_key", "same_player", "not_positive", "no_sets"],
        2: [],
    }


def test_unmatched_rows_count_toward_minimum_except_for_rivalries(spark):
    partnered_match = {"winner_age": 27.0}
    prepared_df = complete_sides(
        create_matches_df(spark, partnered_match, {}, *[{"loser_age": 30.0}] * 5)
    )
    clusters_df = prepared_df.selectExpr("name AS advers", "age", "3 AS cluster")
    partnered_df = training_sets.with_partners(prepared_df, clusters_df)
    assert (
        collect_sorted_tuples(
            training_sets.ace_training_set(partnered_df), "name", "cluster"
        )
        == [("A", 3)] * 2
    )
    assert (
        collect_sorted_tuples(
            training_sets.win_training_set(partnered_df), "name", "count"
        )
        == [("A", 8)] * 2
    )
    assert training_sets.rivalry_training_set(partnered_df).isEmpty()


def test_histogram_edges_constants_and_empty_measures(spark):
    df = create_small_dataframe(
        spark, zip([0, 0.3 - 1e-12, 0.3 - 1e-6, 1, None]), "x double"
    )
    bins_df = describe.compute_histograms(
        df, {"x": "x", "flat": "0 * x + 7", "none": "ln(-x)"}
    )
    assert bins_df.count() == 20
    non_empty_bins = collect_sorted_tuples(
        bins_df.filter("n > 0"), "measure", "bin", "n"
    )
    assert sorted(non_empty_bins) == [
        ("flat", 6, 4),
        ("x", 1, 1),
        ("x", 3, 1),
        ("x", 4, 1),
        ("x", 10, 1),
    ]
    assert collect_sorted_tuples(
        bins_df.filter("measure = 'flat' AND bin = 1"), "lo", "hi"
    ) == [(6.5, 6.6)]


def test_correlation_uses_pairwise_complete_rows_and_is_null_for_zero_variance(spark):
    records = [
        (1e9 + 1, 0.1, 5, None),
        (1e9 + 2, 0.1, 3, None),
        (1e9 + 3, 0.1, 1, None),
    ]
    df = create_small_dataframe(
        spark, [*records, (None, 9, 0, None)], "a double, b double, c int, d double"
    )
    matrix = {
        (x, y): (n, r)
        for x, y, n, r in collect_sorted_tuples(correlation_matrix(df.repartition(3)))
    }
    assert len(matrix) == 16
    assert matrix["a", "c"] == matrix["c", "a"] == (3, pytest.approx(-1))
    assert matrix["a", "b"] == (3, None) and matrix["b", "b"] == (4, pytest.approx(1))
    assert matrix["a", "d"] == (0, None)


def test_player_history_matches_filtered_feature_table(matches):
    features_df = baselines.build_feature_table(matches)
    for name in ("A", " C", "C"):
        expected = collect_sorted_tuples(features_df.filter(F.col("name") == name))
        assert (
            collect_sorted_tuples(baselines.player_history(matches, name)) == expected
        )


def test_group_counts_ignore_nulls_per_column(spark):
    records = [(1, "a", None), (1, None, None), (1, "b", 2.0), (None, "c", None)]
    df = spark.createDataFrame(records, "cluster int, name string, ht double")
    expected = [(1, "ht", 1), (1, "name", 2), (None, "ht", 0), (None, "name", 1)]
    assert (
        collect_sorted_tuples(describe.count_non_null_by_group(df, "cluster"))
        == expected
    )
