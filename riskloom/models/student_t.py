"""Row-wise Student's t fitting and quantiles for matrices in which NaN marks a missing value."""

import math

import numpy as np
import pandas as pd

# Candidate degrees of freedom for a fit. All are above 2, so every variance is finite.
DEGREES_OF_FREEDOM_GRID = np.array([2.5, 3, 4, 5, 6, 8, 12, 20, 50])
_NORMAL_APPROX_DOF = 1000
_FIT_ITERATIONS = 25


def fit(samples: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit each row's maximum-likelihood location, scale and degrees of freedom by reweighting."""
    observed = np.isfinite(samples)
    values = np.nan_to_num(samples)
    loc = np.nanmedian(samples, axis=1, keepdims=True)
    abs_deviations = np.ma.masked_equal(np.abs(values - loc) * observed, 0)
    scale = np.ma.median(abs_deviations, axis=1, keepdims=True).filled(0) + 1e-12
    # When most values are equal, the likelihood is unbounded as the scale approaches zero.
    min_scale = scale / 20
    fits = []
    for dof in DEGREES_OF_FREEDOM_GRID:
        for _ in range(_FIT_ITERATIONS):
            weights = observed / (dof + ((values - loc) / scale) ** 2)
            weights /= weights.sum(axis=1, keepdims=True)
            loc = (weights * values).sum(axis=1, keepdims=True)
            weighted_std = np.sqrt(
                (weights * (values - loc) ** 2).sum(axis=1, keepdims=True)
            )
            scale = np.maximum(weighted_std, min_scale)
        log_normaliser = (
            math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(dof) / 2
        )
        mean_log_term = np.nanmean(
            np.log1p(((samples - loc) / scale) ** 2 / dof), axis=1
        )
        log_likelihood = (
            log_normaliser - np.log(scale[:, 0]) - (dof + 1) / 2 * mean_log_term
        )
        fits.append((log_likelihood, loc[:, 0], scale[:, 0]))
    log_likelihoods, locs, scales = np.stack(fits, axis=1)
    best_idx = log_likelihoods.argmax(axis=0)
    row_idx = np.arange(len(samples))
    return (
        locs[best_idx, row_idx],
        scales[best_idx, row_idx],
        DEGREES_OF_FREEDOM_GRID[best_idx],
    )


def quantiles(
    probs: np.ndarray, locs: np.ndarray, scales: np.ndarray, dofs: np.ndarray
) -> np.ndarray:
    """Evaluate the inverse CDF at a matrix of probabilities, with one distribution per row."""
    standard = np.empty_like(probs)
    for dof in np.unique(dofs):
        standard[dofs == dof] = _standard_quantiles(probs[dofs == dof], dof)
    return locs[:, None] + scales[:, None] * standard


def normal_scores(samples: np.ndarray) -> np.ndarray:
    """Replace each value with the normal quantile of its rank within its row."""
    ranks = pd.DataFrame(samples).rank(axis=1).to_numpy()
    probs = (ranks - 0.5) / np.isfinite(samples).sum(axis=1, keepdims=True)
    return normal_quantiles(probs)


def normal_quantiles(probs: np.ndarray) -> np.ndarray:
    return _standard_quantiles(probs, _NORMAL_APPROX_DOF)


def _standard_quantiles(probs: np.ndarray, dof: float) -> np.ndarray:
    """Compute standard t quantiles by numerically inverting the CDF.

    Integrates over ``angle = atan(x / sqrt(dof))``, whose density is proportional to
    ``cos(angle) ** (dof - 1)``.
    """
    edges = np.linspace(-math.pi / 2, math.pi / 2, 8193)
    cumulative_mass = np.append(
        0, np.cos((edges[1:] + edges[:-1]) / 2) ** (dof - 1)
    ).cumsum()
    return math.sqrt(dof) * np.tan(
        np.interp(probs, cumulative_mass / cumulative_mass[-1], edges)
    )
