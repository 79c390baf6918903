"""Neural network regression with one hidden layer. MLlib's perceptron only supports classification."""

import math
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np

from rallyframe.ml.base import DesignRegressor
from rallyframe.ml.design import (
    INTERCEPT_INDEX,
    DENSE_WIDTH,
    HEADER_WIDTH,
    OUTPUT_BIAS,
    OUTPUT_WEIGHTS,
    Design,
    Rows,
    array_from_header,
)
from rallyframe.ml.layers import ACTIVATIONS, Activation, LayerModel
from rallyframe.ml.sgd import run_averaged_pass
from rallyframe.ml.solvers.optimize import lbfgs
from rallyframe.ml.weights import WeightArray, WeightSpace, choose_weight_space

# Values each solver stores per weight: the weight, a velocity or first moment, and a second moment.
SOLVER_SLOTS = {"lbfgs": 1, "sgd": 2, "adam": 3}
SCHEDULES = ("constant", "invscaling", "adaptive")
# Maximum number of solver state values across all fits that are trained together.
MOST_SHARED_VALUES = 2**26

# Number of solver state arrays held at once, including history and temporaries.
_STATE_ARRAY_COUNTS = {"lbfgs": 32, "sgd": 6, "adam": 6}
_BIASES = [INTERCEPT_INDEX, OUTPUT_BIAS]
_BATCH_SIZE = 200
_EPOCHS_PER_PASS = 5
_MOMENTUM = 0.9
_SECOND_MOMENT_DECAY = 0.999
_MIN_LEARNING_RATE = 1e-6
# Pseudo-count added to each level's row count when scaling its steps, so that rare levels are not
# overfitted before the effects shared by all rows are learned.
_PRIOR_ROWS = 1000


def _forward_pass(
    rows: Rows, weights: np.ndarray, activation: Activation
) -> tuple[np.ndarray, np.ndarray]:
    hidden = activation.response(rows.times(weights))
    return (
        hidden,
        weights[OUTPUT_WEIGHTS] @ hidden + weights[OUTPUT_BIAS, 0] - rows.label,
    )


def squared_error_and_gradient(
    rows: Rows, weights: np.ndarray, activation: Activation
) -> tuple[float, np.ndarray]:
    """Return half the sum of squared errors and its gradient."""
    hidden, errors = _forward_pass(rows, weights, activation)
    weighted_errors = rows.copies * errors
    gradient = rows.spread(
        activation.slope(hidden) * np.outer(weights[OUTPUT_WEIGHTS], weighted_errors)
    )
    gradient[OUTPUT_WEIGHTS] = hidden @ weighted_errors
    gradient[OUTPUT_BIAS, 0] = weighted_errors.sum()
    return weighted_errors @ errors / 2, gradient


class _MiniBatchTrainer(NamedTuple):
    """Runs a few mini-batch epochs on one block. Each step updates only the weights its batch uses.

    ``rates`` holds a learning rate per fit and epoch. Finished fits have zeros and are skipped.
    """

    solver: str
    unit: Activation
    alpha: float
    seed: int
    first: int
    rates: np.ndarray

    def __call__(self, rows: Rows, state: np.ndarray, fit_index: int) -> float:
        step_count = self.first * math.ceil(len(rows.label) / _BATCH_SIZE)
        rng = np.random.default_rng([self.seed, self.first])
        mean_sample_weight = rows.copies.mean()
        slots = [
            slot.copy() for slot in np.split(state, SOLVER_SLOTS[self.solver], axis=1)
        ]
        loss = 0.0
        for rate in filter(None, self.rates[fit_index]):
            loss = 0.0
            for batch in rows.batches(_BATCH_SIZE, rng):
                step_count += 1
                weights, *moments = batch_slots = [
                    slot.take(batch.places, axis=0) for slot in slots
                ]
                batch_loss, gradient = squared_error_and_gradient(
                    batch, weights, self.unit
                )
                penalty = self.alpha * weights
                penalty[_BIASES] = 0
                gradient = (gradient / mean_sample_weight + penalty) / len(batch.label)
                weights -= rate * self._direction(gradient, moments, step_count)
                for slot, values in zip(slots, batch_slots):
                    slot[batch.places] = values
                loss += batch_loss
        state[:] = np.hstack(slots)
        return loss

    def _direction(
        self, gradient: np.ndarray, moments: list[np.ndarray], step_count: int
    ) -> np.ndarray:
        """Return the Nesterov or Adam (Kingma and Ba, 2015) direction, updating ``moments`` in place."""
        if self.solver == "sgd":
            (velocity,) = moments
            velocity[:] = _MOMENTUM * velocity + gradient
            return _MOMENTUM * velocity + gradient
        first_moment, second_moment = moments
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SECOND_MOMENT_DECAY) * (gradient**2 - second_moment)
        bias_correction = np.sqrt(1 - _SECOND_MOMENT_DECAY**step_count) / (
            1 - _MOMENTUM**step_count
        )
        return bias_correction * first_moment / (np.sqrt(np.abs(second_moment)) + 1e-8)


@dataclass(eq=False)
class NeuralNetwork(DesignRegressor):
    """Minimizes the sum of squared errors plus an L2 penalty of strength ``alpha``, excluding biases.

    Training stops after ``max_iterations``, or once ``patience`` iterations improve the loss by less
    than ``tolerance`` each. ``lbfgs`` sums the exact gradient over all blocks. ``sgd`` and ``adam``
    train each block on mini-batches, apply the penalty per batch, and average the blocks every few
    epochs. The learning rate ``schedule`` applies to ``sgd`` only.
    """

    hidden_units: int = 10
    activation: str = "tanh"
    solver: str = "lbfgs"
    alpha: float = 0.001
    schedule: str = "constant"
    rate: float = 0.001
    max_iterations: int = 200
    tolerance: float = 0.0001
    patience: int = 10
    seed: int = 0

    def __post_init__(self) -> None:
        super().__post_init__()
        options = {
            "activation": ACTIVATIONS,
            "solver": SOLVER_SLOTS,
            "schedule": SCHEDULES,
        }
        for name, allowed in options.items():
            if getattr(self, name) not in allowed:
                raise ValueError(f"{name} must be one of {', '.join(allowed)}")

    def fit_design(self, design: Design) -> LayerModel:
        with design.open(
            self._values_per_place, in_any_order=self.solver == "lbfgs"
        ) as space:
            weights = self._train(design, space)
            header = space.head(weights, HEADER_WIDTH)[:, 0]
            return LayerModel.network(
                design, self.activation, header, space.to_table(weights)
            )

    def held_out_errors(self, design: Design) -> dict[int, float]:
        """Return each fold's sum of squared errors after training on the other folds.

        Up to `fits_at_once` fits share each pass, which does not affect the results.
        """
        activation = ACTIVATIONS[self.activation]

        def evaluate(
            rows: Rows, weights: np.ndarray, _: int
        ) -> tuple[float, np.ndarray]:
            return rows.copies @ _forward_pass(rows, weights, activation)[
                1
            ] ** 2, np.zeros_like(weights)

        errors = []
        fits_per_pass = self.fits_at_once(design)
        with design.blocks(
            self._values_per_place, in_any_order=self.solver == "lbfgs"
        ) as blocks:
            for start in range(0, len(design.fits), fits_per_pass):
                subset = replace(
                    design, fits=design.fits[start : start + fits_per_pass]
                )
                space = choose_weight_space(
                    blocks, subset.places, len(subset.fits) * self._values_per_place
                )
                errors.extend(
                    subset.scan(
                        space, evaluate, self._train(subset, space), held_out=True
                    )[0]
                )
        return {
            fit.held_out: float(error) for fit, (error,) in zip(design.fits, errors)
        }

    def fits_at_once(self, design: Design) -> int:
        """How many fits on this design stay within `MOST_SHARED_VALUES`, and at least one."""
        values_per_fit = (
            design.places * self._values_per_place * _STATE_ARRAY_COUNTS[self.solver]
        )
        return max(1, MOST_SHARED_VALUES // values_per_fit)

    @property
    def _values_per_place(self) -> int:
        return self.hidden_units * SOLVER_SLOTS[self.solver]

    def _train(self, design: Design, space: WeightSpace) -> WeightArray:
        # Initialize level weights to zero so that levels unseen during a fit have no effect.
        units = self.hidden_units
        rng = np.random.default_rng(self.seed)
        fan_in = INTERCEPT_INDEX + len(self.categories)
        header = np.zeros((HEADER_WIDTH, len(design.fits), self._values_per_place))
        header[:DENSE_WIDTH, :, :units] = rng.normal(
            0, (fan_in + units) ** -0.5, (DENSE_WIDTH, 1, units)
        )
        header[OUTPUT_WEIGHTS, :, :units] = rng.normal(0, (units + 1) ** -0.5, units)
        header[OUTPUT_BIAS, :, 0] = [fit.label_mean for fit in design.fits]
        train = (
            self._train_on_all_rows
            if self.solver == "lbfgs"
            else self._train_on_batches
        )
        return train(design, space, array_from_header(space, header))

    def _train_on_all_rows(
        self, design: Design, space: WeightSpace, initial_weights: WeightArray
    ) -> WeightArray:
        activation = ACTIVATIONS[self.activation]
        row_counts = np.array([[fit.row_count] for fit in design.fits], float)
        penalties = np.full((HEADER_WIDTH, 1, 1), self.alpha, float)
        penalties[_BIASES] = 0
        penalties = array_from_header(space, penalties, self.alpha)

        def objective(weights: WeightArray) -> tuple[np.ndarray, WeightArray]:
            errors, grads = design.scan(
                space,
                lambda r, w, _: squared_error_and_gradient(r, w, activation),
                weights,
            )
            penalty = space.sum(
                lambda w, p: (p * w * w).sum(axis=(0, 2)) / 2, weights, penalties
            )
            gradient = space.map(
                lambda g, w, p: (g + p * w) / row_counts, grads, weights, penalties
            )
            return (errors[:, 0] + penalty) / row_counts[:, 0], gradient

        def has_stalled(
            losses: list[np.ndarray], gradient_norm: np.ndarray
        ) -> np.ndarray:
            earlier_loss = (
                losses[-1 - self.patience] if len(losses) > self.patience else np.inf
            )
            return (earlier_loss - losses[-1] < self.patience * self.tolerance) | (
                gradient_norm == 0
            )

        scale = space.map(
            lambda usage_counts: np.sqrt(row_counts / (usage_counts + _PRIOR_ROWS)),
            design.uses(space),
        )
        return lbfgs(
            space, objective, initial_weights, scale, self.max_iterations, has_stalled
        )[0]

    def _train_on_batches(
        self, design: Design, space: WeightSpace, state: WeightArray
    ) -> WeightArray:
        schedule = self.schedule if self.solver == "sgd" else "constant"
        row_counts = np.array([[fit.row_count] for fit in design.fits], float)
        make_trainer = partial(
            _MiniBatchTrainer,
            self.solver,
            ACTIVATIONS[self.activation],
            self.alpha,
            self.seed,
        )
        usage_counts = design.uses(space)
        rates = np.full(len(row_counts), self.rate)
        best_losses = np.full(len(row_counts), np.inf)
        stalled_epochs = np.zeros(len(row_counts))
        for first_epoch in range(0, self.max_iterations, _EPOCHS_PER_PASS):
            epochs = np.arange(
                first_epoch, min(first_epoch + _EPOCHS_PER_PASS, self.max_iterations)
            )
            decay = (1 + epochs * row_counts) ** (
                -0.5 if schedule == "invscaling" else 0
            )
            trainer = make_trainer(first_epoch, rates[:, None] * decay)
            losses, state = run_averaged_pass(
                design, space, trainer, state, usage_counts
            )

            improved = losses < best_losses - len(epochs) * self.tolerance
            best_losses = np.fmin(best_losses, losses)
            stalled_epochs = np.where(improved, 0, stalled_epochs + len(epochs))
            plateaued = stalled_epochs >= self.patience
            can_reduce_rate = (schedule == "adaptive") & (rates > _MIN_LEARNING_RATE)
            rates = np.where(plateaued, np.where(can_reduce_rate, rates / 5, 0), rates)
            stalled_epochs[plateaued] = 0
            if not rates.any():
                break
        units = self.hidden_units
        return space.map(lambda values: values[:, :, :units], state)
