"""Scoring for one-hidden-layer networks and for linear models, treated as single-unit networks."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from rallyframe.functions.scalars import all_not_null, double, sum_by_fold, weighted_sum
from rallyframe.ml.base import FittedModel
from rallyframe.ml.design import (
    DENSE_WIDTH,
    HEADER_WIDTH,
    OUTPUT_BIAS,
    OUTPUT_WEIGHTS,
    Design,
)
from rallyframe.ml.encoding import NUMERIC_COLUMNS, TERMS
from rallyframe.sources.workspace import materialize


class Activation(NamedTuple):
    """An activation function in SQL and in NumPy, and its derivative in terms of its output."""

    sql: str
    response: Callable[[np.ndarray], np.ndarray]
    slope: Callable[[np.ndarray], np.ndarray | float]


ACTIVATIONS = {
    "identity": Activation("({})", lambda x: x, lambda y: 1.0),
    "logistic": Activation(
        "(0.5D + 0.5D * tanh(0.5D * ({})))",
        lambda x: 0.5 + 0.5 * np.tanh(0.5 * x),
        lambda y: y * (1 - y),
    ),
    "tanh": Activation("tanh({})", np.tanh, lambda y: 1 - y * y),
    "relu": Activation("greatest({}, 0D)", lambda x: np.maximum(x, 0), lambda y: y > 0),
}


class LayerModel(FittedModel):
    """Scores in SQL, with numeric weights inlined as literals and categorical weights joined in."""

    kind = "layer"

    @classmethod
    def network(
        cls,
        design: Design,
        activation: str,
        header_weights: np.ndarray,
        weights_df: DataFrame,
    ) -> "LayerModel":
        """Build from each unit's first `HEADER_WIDTH` weights and a ``(place, weights)`` table."""
        level_weights_df = design.encoder.vocabulary.levels.join(
            weights_df.selectExpr(f"place - {HEADER_WIDTH} AS place", "weights").hint(
                "merge"
            ),
            "place",
        )
        settings = {
            "activation": activation,
            "dense": header_weights[:DENSE_WIDTH].T.tolist(),
            "output": header_weights[OUTPUT_WEIGHTS].tolist(),
            "bias": float(header_weights[OUTPUT_BIAS, 0]),
        }
        tables = {"weights": materialize(level_weights_df.drop("place"))}
        return cls(
            design.label, design.encoder, design.fits[0].row_count, settings, tables
        )

    @classmethod
    def linear(
        cls, design: Design, dense_weights: np.ndarray, weights_df: DataFrame
    ) -> "LayerModel":
        """Build from the term weights and intercept, and a ``(place, weights)`` table."""
        return cls.network(
            design,
            "identity",
            np.array([*dense_weights, 1.0, 0.0])[:, None],
            weights_df,
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.score(dataset).drop("unseen_values")

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``unseen_values``, the number of levels not seen in training."""
        vocabulary = self.encoder.vocabulary
        settings = self.settings
        dense_inputs = [*[f"coalesce({term}, 0D)" for term in TERMS], "1D"]
        unit_outputs = []
        for unit, (dense_weights, output_weight) in enumerate(
            zip(settings["dense"], settings["output"])
        ):
            level_weights = [
                f"coalesce({name}_weights[{unit}], 0D)"
                for name in vocabulary.categories
            ]
            pre_activation_sql = " + ".join(
                [weighted_sum(dense_inputs, dense_weights), *level_weights]
            )
            activation_sql = ACTIVATIONS[settings["activation"]].sql.format(
                pre_activation_sql
            )
            unit_outputs.append(f"{activation_sql} * {double(output_weight)}")
        sum_sql = (
            sum_by_fold(unit_outputs) if len(unit_outputs) > 1 else unit_outputs[0]
        )
        prediction_sql = f"{sum_sql} + {double(settings['bias'])}"
        joined_df = vocabulary.look_up(df, self.tables["weights"], "weights")
        return self.encoder.scaling.transform(joined_df).selectExpr(
            *[f"`{column}`" for column in df.columns],
            f"IF({all_not_null([*NUMERIC_COLUMNS, *vocabulary.categories])}, {prediction_sql}, NULL) AS prediction",
            f"{vocabulary.unseen_values('weights')} AS unseen_values",
        )
