"""A linear support vector machine with the squared hinge loss, fitted in the primal."""

from collections.abc import Callable

import numpy as np

_TOLERANCE = 1e-3
_MAX_NEWTON_STEPS = 200


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a linear SVM with balanced class weights and no intercept, and return its weights.

    Minimises ``penalty / 2 * |w|^2`` plus half the mean squared hinge loss of each class, using
    Newton's method on the samples that violate the margin (Keerthi and DeCoste, 2005).
    """
    labels = np.where(is_positive, 1, -1).astype(features.dtype)
    sample_weights = (1 / np.bincount(is_positive)[is_positive.astype(np.intp)]).astype(
        features.dtype
    )

    def compute_hinge_losses(weights: np.ndarray) -> np.ndarray:
        return np.maximum(1 - labels * (features @ weights), 0)

    def compute_loss(weights: np.ndarray) -> float:
        return penalty * float(weights @ weights) + float(
            sample_weights @ compute_hinge_losses(weights) ** 2
        )

    weights = np.zeros(features.shape[1], features.dtype)
    for _ in range(_MAX_NEWTON_STEPS):
        hinge_losses = compute_hinge_losses(weights)
        neg_gradient = (
            sample_weights * labels * hinge_losses
        ) @ features - penalty * weights
        step = _solve_conjugate_gradient(
            _hessian_operator(features, sample_weights * (hinge_losses > 0), penalty),
            neg_gradient,
        )
        prev_loss = compute_loss(weights)
        while (new_loss := compute_loss(weights + step)) > prev_loss:
            step /= 2
        weights += step
        if prev_loss - new_loss <= _TOLERANCE * prev_loss:
            return weights
    raise ArithmeticError(f"The fit did not settle within {_MAX_NEWTON_STEPS} steps.")


def _hessian_operator(
    features: np.ndarray, sample_weights: np.ndarray, penalty: float
) -> Callable:
    """Return a Hessian-vector product function. Samples with zero weight do not contribute."""
    if not sample_weights.all():
        features, sample_weights = (
            features[sample_weights > 0],
            sample_weights[sample_weights > 0],
        )
    return (
        lambda vector: penalty * vector
        + (sample_weights * (features @ vector)) @ features
    )


def _solve_conjugate_gradient(matvec: Callable, rhs: np.ndarray) -> np.ndarray:
    """Solve a linear system by conjugate gradients, to 1% of the initial residual norm."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = rhs.copy()
    sq_norm = initial_sq_norm = float(residual @ residual)
    for _ in rhs:
        if sq_norm <= max(1e-4 * initial_sq_norm, 1e-20):
            break
        product = matvec(direction)
        step_size = sq_norm / float(direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        sq_norm, prev_sq_norm = float(residual @ residual), sq_norm
        direction = residual + sq_norm / prev_sq_norm * direction
    return solution
