"""Regression queries: OLS models for aces and logistic models for wins."""

from pyspark.sql import DataFrame, SparkSession

from rallyframe.ml import logit, ols
from rallyframe.ml.ratings import fit_player_strengths
from rallyframe.ml.significance import run_significance_tests
from rallyframe.ml.terms import regression_rows
from rallyframe.operators.preparation import complete_sides
from rallyframe.queries import inputs


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression_rows(complete_sides(inputs.load_matches(spark, data_dir)))


def ace_ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of age, height, match length and conditions on aces, with uncertainty."""
    return ols.coefficient_table(spark, ols.fit_models(_rows(spark, data_dir)))


def ace_ols_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ace regression's goodness of fit with and without the match result."""
    return ols.fit_statistics(spark, ols.fit_models(_rows(spark, data_dir)))


def ace_ols_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the ace regressions' residuals for normality, which the confidence intervals assume."""
    return ols.residual_diagnostics(_rows(spark, data_dir))


def ace_ols_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the numeric ace regression per season to track coefficient drift."""
    return ols.fits_by_season(_rows(spark, data_dir))


def player_ace_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize residuals by player to show who serves more or fewer aces than predicted."""
    return ols.player_residuals(_rows(spark, data_dir))


def season_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the numeric ace regression on each season, training on earlier seasons."""
    return ols.season_backtest(_rows(spark, data_dir))


def win_logit_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each term's effect on the odds of winning, with uncertainty."""
    return logit.coefficient_table(spark, logit.fit_logit(_rows(spark, data_dir)))


def win_logit_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logistic win model with an intercept-only model."""
    return logit.fit_statistics(spark, logit.fit_logit(_rows(spark, data_dir)))


def win_logit_season_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well the predicted probabilities separate winners from losers in each season."""
    regression_df = _rows(spark, data_dir)
    return logit.evaluate_by_season(regression_df, logit.fit_logit(regression_df))


def player_strength_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an opponent-adjusted strength rating for each player."""
    return fit_player_strengths(inputs.load_matches(spark, data_dir))


def regression_significance_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the ace regressions and the logistic win model against intercept-only models."""
    regression_df = _rows(spark, data_dir)
    ols_fits = ols.fit_models(regression_df)
    ace_fits = {f"ace_{name}": ols_fits.get(name) for name in ols.ACE_MODELS}
    return run_significance_tests(
        spark, ace_fits, {"win": logit.fit_logit(regression_df)}
    )
