"""Overall significance tests of regression models against the intercept-only model."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rallyframe.functions.distributions import log_chi_squared_tail, log_f_tail
from rallyframe.ml.logit import LogitResult
from rallyframe.ml.ols import LeastSquares
from rallyframe.ml.terms import reported_p_value
from rallyframe.sources.tables import create_small_dataframe


def run_significance_tests(
    spark: SparkSession,
    ols_fits: Mapping[str, LeastSquares | None],
    logit_fits: Mapping[str, LogitResult | None],
) -> DataFrame:
    """Run an F-test on each named OLS fit and a likelihood-ratio test on each named logit fit.

    ``log10_p`` stays finite when the p-value underflows a double. Undefined values are null.
    """
    records = []
    for test_name, fits in (("f", ols_fits), ("likelihood_ratio", logit_fits)):
        for model_name, fit in fits.items():
            records.append(
                (
                    model_name,
                    test_name,
                    *(_test_significance(fit) if fit else (0, *[None] * 5)),
                )
            )
    return create_small_dataframe(
        spark,
        records,
        "model string, test string, n bigint, df_model int, df_residual bigint, statistic double, "
        "p_value double, log10_p double",
    )


def _test_significance(fit: LeastSquares | LogitResult) -> tuple:
    model_dof = len(fit.coefficients) - 1
    residual_dof = fit.n - len(fit.coefficients)
    if isinstance(fit, LogitResult):
        statistic = 2 * (fit.log_likelihood - fit.null_log_likelihood)
        log_p = log_chi_squared_tail(statistic, model_dof)
    elif residual_dof > 0 and fit.rss > 0:
        statistic = float((fit.tss - fit.rss) / model_dof / (fit.rss / residual_dof))
        log_p = log_f_tail(statistic, model_dof, residual_dof)
    else:
        return fit.n, model_dof, residual_dof, None, None, None
    p_value = reported_p_value(math.exp(log_p))
    return fit.n, model_dof, residual_dof, statistic, p_value, log_p / math.log(10)
