"""Aggregate expressions shared by the reports and the model evaluations."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, each aliased to its keyword name."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in expressions.items()]


def means(columns: Iterable[str], suffix: str) -> list[Column]:
    """Return the mean of each column's non-null values, aliased as ``<column>_<suffix>``."""
    return to_aliased_columns(
        **{f"{column}_{suffix}": f"avg({column})" for column in columns}
    )


def variance(expr: str) -> str:
    """Return SQL for the population variance, which is exactly 0 for constant input.

    Spark's ``var_pop`` can be slightly above zero due to rounding when partitions are merged.
    """
    return f"IF(min({expr}) < max({expr}), var_pop({expr}), 0D)"


def error_metrics(label: str, prediction: str) -> dict[str, str]:
    """Return SQL expressions for MSE, MAE and R-squared (null for a constant label)."""
    mse = f"avg(pow({label} - {prediction}, 2))"
    return {
        "mse": mse,
        "mae": f"avg(abs({label} - {prediction}))",
        "r2": f"1 - try_divide({mse}, {variance(label)})",
    }
