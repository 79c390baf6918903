"""Check the explanatory regressions against NumPy fits on the same data."""

import math

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from rallyframe.ml import weights
from rallyframe.ml.ratings import fit_player_strengths
from rallyframe.queries import regressions
from tests import brute_force
from tests.support import create_matches_df, run_sql, collect_sorted_tuples


@pytest.fixture(scope="module")
def rows(tables):
    return brute_force.load_prepared_rows(tables).query(
        "age > 0 and ht > 0 and minutes > 0"
    )


def build_design_matrix(pdf, factors=()):
    columns = {
        "intercept": 1.0,
        **{f"log_{c}": np.log(pdf[c]) for c in ("age", "ht", "minutes")},
    }
    columns["df"] = pdf.df
    for factor in factors:
        values = (
            pdf[factor].astype(str).str.lower() if factor == "classe" else pdf[factor]
        )
        columns.update(
            {f"{factor}={level}": values == level for level in sorted(set(values))[1:]}
        )
    return pd.DataFrame(columns).astype(float)


def fit_least_squares(x, y):
    return np.linalg.lstsq(x.to_numpy(), y.to_numpy())[0]


def test_season_fits_and_backtest_match_numpy(spark, tables, rows):
    fits = regressions.ace_ols_by_season(spark, tables).toPandas().set_index("annee")
    backtest = regressions.season_backtest(spark, tables).toPandas().set_index("annee")
    assert sorted(backtest.index) == sorted(set(rows.annee))[1:]
    for year, season in rows.groupby("annee"):
        coefficients = fit_least_squares(build_design_matrix(season), season.ace)
        assert_allclose(
            fits.loc[year].iloc[:-1], [len(season), *coefficients], rtol=1e-7
        )
        if len(prior_seasons := rows[rows.annee < year]):
            errors = season.ace - build_design_matrix(season) @ fit_least_squares(
                build_design_matrix(prior_seasons), prior_seasons.ace
            )
            mse = np.mean(errors**2)
            metrics = [mse, errors.abs().mean(), 1 - mse / season.ace.var(ddof=0)]
            assert_allclose(
                backtest.loc[year],
                [len(prior_seasons), len(season), *metrics],
                rtol=1e-7,
            )


def test_log_strength_equals_wins_minus_expected_wins(spark, rough_tables):
    ratings = (
        regressions.player_strength_logit(spark, rough_tables)
        .toPandas()
        .set_index("name")
    )
    matches = run_sql(
        "FROM tour_matches WHERE winner_name <> loser_name", rough_tables
    ).to_pandas()
    name_columns = matches.winner_name, matches.loser_name
    winner_strengths, loser_strengths = [
        ratings.strength[names].to_numpy() for names in name_columns
    ]
    residuals = pd.Series(loser_strengths / (winner_strengths + loser_strengths))
    win_residuals, loss_residuals = [
        residuals.groupby(names).sum() for names in name_columns
    ]
    assert_allclose(
        np.log(ratings.strength),
        win_residuals.sub(loss_residuals, fill_value=0)[ratings.index],
        atol=1e-6,
    )
    assert ratings.wins.sum() == ratings.losses.sum() == len(matches)


def test_ratings_are_unchanged_above_broadcast_threshold(spark, monkeypatch):
    upset = {"winner_name": "B", "loser_name": "A"}
    matches_df = create_matches_df(spark, {}, {}, upset, {"loser_name": "A"})
    expected = dict(
        collect_sorted_tuples(fit_player_strengths(matches_df), "name", "strength")
    )
    monkeypatch.setattr(weights, "MOST_BROADCAST_VALUES", 0)
    assert dict(
        collect_sorted_tuples(fit_player_strengths(matches_df), "name", "strength")
    ) == pytest.approx(expected)
