"""Iterative solvers that make one Spark pass over the data per iteration.

Arrays have shape (features, fits, units). The fits, such as cross-validation folds, are
independent problems batched into the same pass.
"""

from collections.abc import Callable
from functools import partial

import numpy as np

from rallyframe.ml.weights import WeightArray, WeightSpace

_REMEMBERED_STEPS = 10
_SUFFICIENT_DECREASE = 1e-4
# Near the minimum, a real improvement is smaller than the rounding error of the summed loss.
_LOSS_NOISE = 1e-13


class NotConverged(RuntimeError):
    """Raised when a solver that is required to converge reaches its iteration limit."""


def _inner_products(*basis: np.ndarray) -> np.ndarray:
    n_features, n_fits, n_units = basis[0].shape
    by_fit = np.empty((n_fits, len(basis), n_features, n_units))
    for i, array in enumerate(basis):
        by_fit[:, i] = array.swapaxes(0, 1)
    return np.array([flat @ flat.T for flat in by_fit.reshape(n_fits, len(basis), -1)])


def _linear_combination(shares: np.ndarray, *basis: np.ndarray) -> np.ndarray:
    return sum(coef[:, None] * array for coef, array in zip(shares.T, basis))


def _take_step(
    start: np.ndarray, direction: np.ndarray, length: np.ndarray
) -> np.ndarray:
    return start + length * direction


def _trial_point(
    shares: np.ndarray, point: np.ndarray, scale: np.ndarray, *basis: np.ndarray
) -> np.ndarray:
    return _take_step(point, _linear_combination(shares, *basis), scale)


def _next_state(
    shares: np.ndarray,
    better: np.ndarray,
    unscaled_gradient: np.ndarray,
    *state: np.ndarray,
) -> list[np.ndarray]:
    """Return the next point, scale and basis, accepting the trial step for fits in ``better``."""
    point, scale, *history, gradient = state
    step = _linear_combination(shares, *history, gradient)
    trial_gradient = unscaled_gradient * scale
    # A rejected step still provides curvature information along its direction.
    history = [*history, step, trial_gradient - gradient][-2 * _REMEMBERED_STEPS :]
    where_accepted = partial(np.where, better[:, None])
    point = where_accepted(_take_step(point, step, scale), point)
    return [point, scale, *history, where_accepted(trial_gradient, gradient)]


def _direction(products: np.ndarray) -> np.ndarray:
    """Compute the quasi-Newton direction as basis coefficients, using the two-loop recursion.

    The basis consists of (step, gradient difference) pairs followed by the gradient. Only its
    inner products are needed (Chen, Wang and Zhou, 2014).
    """
    coefs = np.zeros(len(products))
    coefs[-1] = -1.0
    norms = np.sqrt(products.diagonal())
    curvature_pairs = [
        (step, step + 1)
        for step in range(0, len(products) - 1, 2)
        if products[step, step + 1] > 1e-10 * norms[step] * norms[step + 1]
    ]
    if not curvature_pairs:
        return coefs / max(1.0, norms[-1])
    alphas = {}
    for step, grad_diff in reversed(curvature_pairs):
        alphas[step] = products[step] @ coefs / products[step, grad_diff]
        coefs[grad_diff] -= alphas[step]
    step, grad_diff = curvature_pairs[-1]
    coefs *= products[step, grad_diff] / products[grad_diff, grad_diff]
    for step, grad_diff in curvature_pairs:
        coefs[step] += (
            alphas[step] - products[grad_diff] @ coefs / products[step, grad_diff]
        )
    return coefs


def lbfgs(
    space: WeightSpace,
    objective: Callable[[WeightArray], tuple[np.ndarray, WeightArray]],
    start: WeightArray,
    scale: WeightArray,
    max_passes: int,
    has_converged: Callable[[list[np.ndarray], np.ndarray], np.ndarray],
) -> tuple[WeightArray, bool]:
    """Minimize with L-BFGS, returning the best point and whether all fits converged.

    ``objective`` returns the per-fit loss and the gradient. ``scale`` is a per-weight step size,
    which lets rare and frequent players converge at similar rates. ``has_converged`` checks each
    fit using its loss history and the norm of its scaled gradient.

    The point, scale and basis are stored together, so an iteration joins them to only one array.
    """
    loss, gradient = objective(start)
    point, scale, *basis = space.map_together(
        lambda p, s, g: [p, s, g * s], start, scale, gradient
    )
    losses = [loss]
    step_size = np.ones(len(loss))
    done = np.zeros(len(loss), bool)
    for _ in range(max_passes):
        products = space.sum(_inner_products, *basis)
        done |= has_converged(losses, np.sqrt(products[:, -1, -1]))
        if done.all():
            break
        coefs = (
            np.stack([_direction(gram) for gram in products])
            * (step_size * ~done)[:, None]
        )
        trial = space.map(partial(_trial_point, coefs), point, scale, *basis)
        trial_loss, gradient = objective(trial)

        slope = (coefs * products[:, -1]).sum(axis=1)
        accepted = (
            trial_loss
            <= loss + _SUFFICIENT_DECREASE * slope + _LOSS_NOISE * np.abs(loss)
        )
        update_state = partial(_next_state, coefs, accepted)
        point, scale, *basis = space.map_together(
            update_state, gradient, point, scale, *basis
        )
        loss = np.where(accepted, trial_loss, loss)
        losses.append(loss)
        step_size = np.where(accepted, 1.0, step_size / 2)
    return point, bool(done.all())


def conjugate_gradients(
    space: WeightSpace,
    matvec: Callable[[WeightArray], WeightArray],
    rhs: WeightArray,
    diagonal: WeightArray,
    tolerance: float = 1e-11,
    max_passes: int = 5000,
) -> WeightArray:
    """Solve ``matvec(x) = rhs`` for every fit and unit, using a diagonal preconditioner.

    The matrix must be symmetric and positive semi-definite, with ``rhs`` in its range.
    """

    def dot(a: WeightArray, b: WeightArray) -> np.ndarray:
        return space.sum(lambda x, y: (x * y).sum(axis=0), a, b)

    solution = space.map(np.zeros_like, rhs)
    residual = rhs
    direction = space.map(np.divide, residual, diagonal)
    sq_norm = initial_sq_norm = dot(residual, direction)
    for _ in range(max_passes):
        active = sq_norm > tolerance**2 * initial_sq_norm
        if not active.any():
            return solution
        product = matvec(direction)
        alpha = np.divide(
            sq_norm, dot(direction, product), np.zeros_like(sq_norm), where=active
        )
        solution = space.map(partial(_take_step, length=alpha), solution, direction)
        residual = space.map(partial(_take_step, length=-alpha), residual, product)
        preconditioned = space.map(np.divide, residual, diagonal)
        sq_norm, prev_sq_norm = dot(residual, preconditioned), sq_norm
        beta = np.divide(sq_norm, prev_sq_norm, np.zeros_like(sq_norm), where=active)
        direction = space.map(
            partial(_take_step, length=beta), preconditioned, direction
        )
    raise NotConverged(f"No solution within {max_passes} passes")
