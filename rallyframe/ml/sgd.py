"""Linear regression by stochastic gradient descent, with parameter averaging across blocks.

Each block runs SGD on its rows from the same initial weights, and the results are averaged (Zinkevich
et al., 2010). Each parameter's average is weighted by the blocks' shares of the rows that use it, so
a rare player's weight is not diluted by blocks that do not contain that player.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from rallyframe.ml.base import DesignRegressor
from rallyframe.ml.design import (
    INTERCEPT_INDEX,
    DENSE_WIDTH,
    HEADER_WIDTH,
    Design,
    Rows,
    array_from_header,
)
from rallyframe.ml.encoding import Encoder, Vocabulary
from rallyframe.ml.layers import LayerModel
from rallyframe.ml.weights import WeightArray, WeightSpace
from rallyframe.sources.tables import create_small_dataframe
from rallyframe.sources.workspace import materialize

_BATCH_SIZE = 64
_LEVEL_KEY = ["category", "level"]


def run_averaged_pass(
    design: Design,
    space: WeightSpace,
    train: Callable,
    weights: WeightArray,
    usage_counts: WeightArray,
) -> tuple[np.ndarray, WeightArray]:
    """Run ``train`` on every block and return each fit's mean loss and averaged weights.

    ``train(rows, weights, fit_index)`` updates the weights in place and returns its total loss.
    """

    def train_block(
        rows: Rows, initial_weights: np.ndarray, fit_index: int
    ) -> tuple[float, np.ndarray]:
        trained_weights = initial_weights.copy()
        loss = train(rows, trained_weights, fit_index) if len(rows.label) else 0.0
        return loss, (trained_weights - initial_weights) * rows.uses()

    losses, deltas = design.scan(space, train_block, weights)
    averaged_weights = space.map(
        lambda w, delta, n: w + delta / np.maximum(n, 1), weights, deltas, usage_counts
    )
    return losses[:, 0] / [fit.row_count for fit in design.fits], averaged_weights


def _run_sgd_epoch(
    rows: Rows,
    weights: np.ndarray,
    _: int,
    alpha: float,
    rate: float,
    epoch: float,
    seed: int,
) -> float:
    rows_seen = epoch * len(rows.label)
    loss = 0.0
    shrinkage = 0.0
    mean_sample_weight = rows.copies.mean()
    for batch in rows.batches(_BATCH_SIZE, np.random.default_rng([seed, int(epoch)])):
        rows_seen += len(batch.label)
        errors = batch.times(weights[batch.places])[0] - batch.label
        loss += batch.copies @ errors**2 / 2
        step_sizes = batch.copies / mean_sample_weight * rate / rows_seen**0.25
        # Divide by the batch's curvature to avoid overshooting on outliers or heavily weighted rows.
        step_sizes /= max(
            1.0, step_sizes @ ((batch.dense**2).sum(axis=0) + len(batch.codes))
        )
        weights[batch.places] -= batch.spread((step_sizes * errors)[None])
        shrinkage += alpha * step_sizes.sum()
    weights[np.arange(len(weights)) != INTERCEPT_INDEX] *= np.exp(-shrinkage)
    return loss


@dataclass(eq=False)
class SGDRegression(DesignRegressor):
    """Minimizes mean squared error plus an L2 penalty of strength ``alpha``, excluding the intercept.

    The step size is ``rate`` divided by the fourth root of the number of rows seen. Training stops
    once ``patience`` consecutive epochs fail to improve the best loss by ``tolerance``.
    """

    alpha: float = 0.0001
    rate: float = 0.01
    max_epochs: int = 1000
    tolerance: float = 0.001
    patience: int = 5
    seed: int = 0

    def fit_design(self, design: Design) -> LayerModel:
        header = np.zeros((HEADER_WIDTH, 1, 1))
        header[INTERCEPT_INDEX] = design.fits[0].label_mean
        with design.open(units=1) as space:
            return self._train(
                design, space, array_from_header(space, header), 0, self.max_epochs
            )

    def update(self, model: LayerModel, rows: DataFrame, epochs: int = 1) -> LayerModel:
        """Incrementally train a fitted model on new rows only.

        The original feature scaling is reused. New levels are added to the model, and the weights
        of levels absent from these rows are unchanged.
        """
        encoder = Encoder(model.encoder.scaling, Vocabulary.fit(rows, self.categories))
        design = Design.build(rows, self.label, self.categories, encoder=encoder)
        # Use a sort-merge join: a broadcast would collect the whole model in one process per batch.
        existing_df = model.tables["weights"].hint("merge")
        header = [
            [weight]
            for weight in [
                *model.settings["dense"][0],
                *[0.0] * (HEADER_WIDTH - DENSE_WIDTH),
            ]
        ]
        initial_weights = (
            encoder.vocabulary.levels.join(existing_df, _LEVEL_KEY, "left")
            .selectExpr(
                f"place + {HEADER_WIDTH} AS place",
                "coalesce(weights, array(0D)) AS weights",
            )
            .union(
                create_small_dataframe(
                    rows.sparkSession, enumerate(header), "p bigint, w array<double>"
                )
            )
        )
        epochs_seen = model.row_count / design.fits[0].row_count
        with design.open(units=1) as space:
            initial_weights = space.from_table(initial_weights, (1, 1))
            trained_model = self._train(
                design, space, initial_weights, epochs_seen, epochs
            )
        updated_df = trained_model.tables["weights"]
        weights_df = materialize(
            updated_df.unionByName(
                existing_df.join(updated_df, _LEVEL_KEY, "left_anti")
            )
        )
        vocabulary = Vocabulary.of_levels(
            weights_df.select(*_LEVEL_KEY), self.categories
        )
        return replace(
            trained_model,
            encoder=Encoder(encoder.scaling, vocabulary),
            row_count=model.row_count + trained_model.row_count,
            tables={"weights": weights_df},
        )

    def _train(
        self,
        design: Design,
        space: WeightSpace,
        weights: WeightArray,
        epochs_seen: float,
        epochs: int,
    ) -> LayerModel:
        usage_counts = design.uses(space)
        run_epoch = partial(
            _run_sgd_epoch, alpha=self.alpha, rate=self.rate, seed=self.seed
        )
        best_loss, stalled_epochs = np.inf, 0
        for epoch in range(epochs):
            train = partial(run_epoch, epoch=epochs_seen + epoch)
            (loss,), weights = run_averaged_pass(
                design, space, train, weights, usage_counts
            )
            best_loss, stalled_epochs = (
                (loss, 0)
                if loss < best_loss - self.tolerance
                else (best_loss, stalled_epochs + 1)
            )
            if stalled_epochs == self.patience:
                break
        dense_weights = space.head(weights, DENSE_WIDTH).ravel()
        return LayerModel.linear(design, dense_weights, space.to_table(weights))
