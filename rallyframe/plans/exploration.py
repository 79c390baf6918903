"""Exploratory analysis of the feature table: profiling, correlations, histograms and regressions."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from rallyframe.ml import logit, ols
from rallyframe.ml.terms import regression_rows
from rallyframe.operators import describe
from rallyframe.operators.baselines import build_feature_table
from rallyframe.operators.correlation import correlation_matrix
from rallyframe.operators.preparation import fill_missing_seeds, prepare_features
from rallyframe.session import run_concurrently
from rallyframe.sources.tables import create_small_dataframe, store

# Takes the feature table and returns one or more reports, keyed by name.
Analysis = Callable[[DataFrame], dict[str, DataFrame]]


def _run_ace_regressions(features: DataFrame) -> dict[str, DataFrame]:
    fits = ols.fit_models(regression_rows(prepare_features(features)))
    return {
        "ace_ols_coefficients": ols.coefficient_table(features.sparkSession, fits),
        "ace_ols_fit_statistics": ols.fit_statistics(features.sparkSession, fits),
    }


def _run_win_regression(features: DataFrame) -> dict[str, DataFrame]:
    fit = logit.fit_logit(regression_rows(prepare_features(features)))
    return {
        "win_logit_coefficients": logit.coefficient_table(features.sparkSession, fit),
        "win_logit_fit_statistics": logit.fit_statistics(features.sparkSession, fit),
    }


ANALYSES: tuple[Analysis, ...] = (
    lambda features: {"profile_columns": describe.profile_columns(features)},
    lambda features: {
        "correlation_matrix": correlation_matrix(fill_missing_seeds(features))
    },
    lambda features: {"serve_histograms": describe.compute_histograms(features)},
    lambda features: {"category_levels": describe.category_levels(features)},
    _run_ace_regressions,
    _run_win_regression,
)


def run_exploration(
    matches: DataFrame, output_dir: str, analyses: tuple[Analysis, ...] = ANALYSES
) -> DataFrame:
    """Write ``features``, then each report under its name, and return the reports' row counts.

    The analyses are independent. If one fails the others still finish, and then the job fails.
    """
    spark = matches.sparkSession
    features = store(build_feature_table(matches), f"{output_dir}/features")
    feature_row_count = features.count()

    def run_analysis(analysis: Analysis) -> list[tuple]:
        return [
            (name, store(report, f"{output_dir}/{name}").count(), feature_row_count)
            for name, report in analysis(features).items()
        ]

    results = run_concurrently(
        spark, {analysis: partial(run_analysis, analysis) for analysis in analyses}
    )
    summary_rows = [row for rows in results.values() for row in rows]
    return create_small_dataframe(
        spark, summary_rows, "report string, row_count bigint, feature_rows bigint"
    )
