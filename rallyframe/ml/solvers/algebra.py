"""Dense linear algebra on the small matrices that Spark has aggregated."""

import math

import numpy as np

# After scaling to a unit diagonal, eigenvalues up to this size are treated as rounding noise.
_RANK_TOLERANCE = 1e-11


def symmetric_inverse(
    matrix: np.ndarray, diagonal: np.ndarray | None = None
) -> tuple[np.ndarray, int]:
    """Return a generalized inverse and the rank of a positive semi-definite matrix.

    Rank is computed after scaling by ``diagonal``, by default the matrix's own, so that it does not
    depend on the columns' units or frequencies.
    """
    diagonal = matrix.diagonal() if diagonal is None else diagonal
    eigvals, eigvecs = _scaled_eigenpairs(matrix, diagonal)
    is_nonzero = eigvals > _RANK_TOLERANCE
    return (eigvecs[:, is_nonzero] / eigvals[is_nonzero]) @ eigvecs[
        :, is_nonzero
    ].T, int(is_nonzero.sum())


def null_space(matrix: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
    """Return the null vectors `symmetric_inverse` drops, as columns; entries are 0 where ``diagonal`` is 0."""
    eigvals, eigvecs = _scaled_eigenpairs(matrix, diagonal)
    return eigvecs[:, eigvals <= _RANK_TOLERANCE]


def _scaled_eigenpairs(
    matrix: np.ndarray, diagonal: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    scale = np.divide(
        1, np.sqrt(np.abs(diagonal)), np.zeros(len(matrix)), where=diagonal > 0
    )
    eigvals, eigvecs = np.linalg.eigh(matrix * scale * scale[:, None])
    return eigvals, eigvecs * scale[:, None]


def finite(value: float) -> float | None:
    """Return the value as a float, or None if it is NaN or infinite."""
    return float(value) if math.isfinite(value) else None
