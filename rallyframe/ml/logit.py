"""Unpenalized logistic regression with statistical inference, for explaining wins.

Each Newton step is one pass that sums the score and the information matrix over the blocks. Unlike
MLlib's solver, this one terminates cleanly when a rare level has only wins or terms are collinear.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyframe.functions.aggregates import to_aliased_columns
from rallyframe.functions.arrays import to_matrix, to_vector
from rallyframe.functions.distributions import NORMAL_CRITICAL, normal_two_sided
from rallyframe.ml.blocks import Blocks
from rallyframe.ml.solvers.algebra import finite, symmetric_inverse
from rallyframe.ml.solvers.optimize import NotConverged
from rallyframe.ml.terms import (
    FACTORS,
    MOST_COMBINATIONS,
    NUMERIC_TERMS,
    Terms,
    reported_p_value,
)
from rallyframe.operators.ordering import with_exclusive_running_sum
from rallyframe.sources.tables import collect_bounded, create_small_dataframe
from rallyframe.sources.workspace import materialize

_MAX_PASSES = 100
# The fit has converged when a step moves the estimates by less than this many standard errors.
_CONVERGENCE_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LogitResult:
    """A fitted logistic regression, with the intercept-only log-likelihood for comparison."""

    terms: Terms
    n: int
    coefficients: np.ndarray
    std_errors: np.ndarray
    log_likelihood: float
    null_log_likelihood: float


def _pack_block(terms: Terms, table: pa.Table) -> tuple:
    indicators = [
        pc.equal(table.column(name), level).to_numpy()
        for name, level in terms.indicators
    ]
    return (
        to_matrix(table, terms.numeric).T,
        np.array(indicators, bool).reshape(len(indicators), table.num_rows),
        to_vector(table, "copies"),
        to_vector(table, "successes"),
    )


def _log_likelihood_derivatives(coefficients: np.ndarray, block: tuple) -> tuple:
    numeric, indicators, trials, successes = block
    features = np.vstack([np.ones(len(trials)), numeric, indicators])
    log_odds = coefficients @ features
    normalizer = np.logaddexp(0, log_odds)
    probabilities = np.exp(log_odds - normalizer)
    return (
        successes @ log_odds - trials @ normalizer,
        features @ (successes - trials * probabilities),
        features * (trials * probabilities * np.exp(-normalizer)) @ features.T,
    )


def fit_logit(
    rows: DataFrame,
    label: str = "win",
    numeric: Sequence[str] = NUMERIC_TERMS,
    factors: Sequence[str] = FACTORS,
) -> LogitResult | None:
    """Fit a 0/1 label by maximum likelihood, or return None if there are no rows.

    Raises `NotConverged` if the likelihood is still increasing after the maximum number of passes.
    """
    aggregated_df = materialize(
        rows.groupBy(*numeric, *factors).agg(
            *to_aliased_columns(copies="count(*)", successes=f"sum({label})")
        )
    )
    counts_df = aggregated_df.groupBy(*factors).agg(
        *to_aliased_columns(
            size="count(*)", n="sum(copies)", successes="sum(successes)"
        )
    )
    groups = collect_bounded(
        counts_df.filter("n > 0"), MOST_COMBINATIONS, "combinations of levels"
    )
    if not groups:
        return None
    terms = Terms.of(numeric, factors, groups)
    n = sum(group.n for group in groups)
    successes = sum(group.successes for group in groups)

    coefficients = step = np.zeros(len(terms.names))
    best_loglik = -math.inf
    with Blocks(
        aggregated_df, sum(group.size for group in groups), partial(_pack_block, terms)
    ) as blocks:
        for _ in range(_MAX_PASSES):
            loglik, score, information = blocks.reduce(
                partial(_log_likelihood_derivatives, coefficients + step)
            )
            if loglik < best_loglik * (1 + 1e-12):
                step = step / 2
                continue
            best_loglik, coefficients = loglik, coefficients + step
            covariance, _ = symmetric_inverse(information)
            step = covariance @ score
            expected_gain = step @ score
            if expected_gain < _CONVERGENCE_TOLERANCE**2:
                coefficients = coefficients + step
                break
        else:
            # Separable outcomes have no finite maximum, so only the likelihood can converge.
            if expected_gain > _CONVERGENCE_TOLERANCE:
                raise NotConverged(
                    f"The fit of {label} has not settled in {_MAX_PASSES} passes"
                )
    null_loglik = sum(
        count * math.log(count / n) for count in (successes, n - successes) if count
    )
    return LogitResult(
        terms,
        n,
        coefficients,
        np.sqrt(covariance.diagonal()),
        float(best_loglik),
        null_loglik,
    )


@np.errstate(all="ignore")
def coefficient_table(spark: SparkSession, fit: LogitResult | None) -> DataFrame:
    """Return each term's log-odds coefficient, standard error, z-test and 95% confidence interval."""
    records = []
    estimates = zip(fit.terms.names, fit.coefficients, fit.std_errors) if fit else ()
    for term, estimate, std_error in estimates:
        z = estimate / std_error
        margin = NORMAL_CRITICAL * std_error
        p = reported_p_value(normal_two_sided(z))
        statistics = (estimate, std_error, z, p, estimate - margin, estimate + margin)
        records.append((term, *map(finite, statistics)))
    return create_small_dataframe(
        spark,
        records,
        "term string, coefficient double, std_error double, z_value double, p_value double, "
        "ci_low double, ci_high double",
    )


def fit_statistics(spark: SparkSession, fit: LogitResult | None) -> DataFrame:
    """Return one row of goodness-of-fit statistics comparing the model with the null model."""
    record = (0, 1 + len(NUMERIC_TERMS), *[None] * 6)
    if fit:
        p = len(fit.coefficients)
        loglik = fit.log_likelihood
        null_loglik = fit.null_log_likelihood
        fit_metrics = (
            1 - loglik / null_loglik if null_loglik else None,
            2 * (loglik - null_loglik),
        )
        information_criteria = (2 * p - 2 * loglik, p * math.log(fit.n) - 2 * loglik)
        record = (fit.n, p, loglik, null_loglik, *fit_metrics, *information_criteria)
    return create_small_dataframe(
        spark,
        [record],
        "n bigint, p int, log_likelihood double, null_log_likelihood double, pseudo_r2 double, "
        "lr_statistic double, aic double, bic double",
    )


def evaluate_by_season(rows: DataFrame, fit: LogitResult | None) -> DataFrame:
    """Evaluate calibration and discrimination of the predicted win probabilities per season.

    The ROC AUC is exact. It uses a running count of losses with a lower predicted probability,
    which avoids comparing rows pairwise.
    """
    log_odds = fit.terms.linear_predictor(fit.coefficients) if fit else F.lit(0.0)
    outcomes_df = materialize(
        rows.groupBy("annee", log_odds.alias("log_odds")).agg(
            *to_aliased_columns(wins="sum(win)", losses="sum(1 - win)")
        )
    )
    ranked_df = with_exclusive_running_sum(
        outcomes_df, ["annee"], "log_odds", F.col("losses"), "losses_below"
    )
    normalizer = "(greatest(log_odds, 0) + log1p(exp(-abs(log_odds))))"
    metric_exprs = {
        "win_rate": "wins",
        "chance_mean": "(wins + losses) * chance",
        "brier": "wins * pow(1 - chance, 2) + losses * pow(chance, 2)",
        "log_loss": f"(wins + losses) * {normalizer} - wins * log_odds",
    }
    return (
        ranked_df.withColumn("chance", F.expr("1 / (1 + exp(-log_odds))"))
        .groupBy("annee")
        .agg(
            *to_aliased_columns(
                n="bigint(sum(wins + losses))",
                **{
                    name: f"sum({expr}) / sum(wins + losses)"
                    for name, expr in metric_exprs.items()
                },
                auc="try_divide(sum(wins * (losses_below + losses / 2)), sum(wins) * sum(losses))",
            )
        )
    )
