"""Long-only portfolio weight solvers. ``returns`` has a row per date and a column per symbol.

A solver that reaches its iteration limit raises an error rather than return unconverged weights.
"""

import numpy as np

from riskloom.models.convergence import iterate_or_raise

_MOST_STEPS = 1000


def least_variance(returns: np.ndarray) -> np.ndarray:
    """Compute minimum-variance weights with Lawson and Hanson's active-set method."""
    is_constant = np.ptp(returns, axis=0) == 0
    if is_constant.any():
        return is_constant / is_constant.sum()
    # Up to scale, the solution is the non-negative y that minimises y'(R + bb')y - 2b'y.
    correlation, scale = _correlation_and_scale(returns)
    target = scale.min() / scale
    gram = correlation + np.outer(target, target)
    y = np.zeros(len(target))
    is_free = np.zeros(len(target), dtype=bool)
    for _ in iterate_or_raise(_MOST_STEPS * len(target), "least variance"):
        neg_gradient = np.where(is_free, 0, target - gram @ y)
        if neg_gradient.max() < 1e-12:
            break
        is_free[neg_gradient.argmax()] = True
        while True:
            candidate = np.zeros_like(y)
            candidate[is_free] = np.linalg.lstsq(
                gram[is_free][:, is_free], target[is_free]
            )[0]
            infeasible = np.flatnonzero(candidate < 0)
            if not infeasible.size:
                break
            step_sizes = y[infeasible] / (y[infeasible] - candidate[infeasible])
            y = np.maximum(y + step_sizes.min() * (candidate - y), 0)
            is_free[infeasible[step_sizes.argmin()]] = False
        y = candidate
    return _normalise_weights(y / scale)


def equal_risk(returns: np.ndarray) -> np.ndarray | None:
    """Compute risk parity (equal risk contribution) weights, or return None if none exist.

    Uses damped Newton steps on Spinu's convex formulation, which has no minimum if and only if
    some long-only portfolio has zero variance.
    """
    if (np.ptp(returns, axis=0) == 0).any():
        return None
    correlation, scale = _correlation_and_scale(returns)
    y = 1 / np.sqrt(np.abs(correlation).sum(axis=1))
    for _ in iterate_or_raise(_MOST_STEPS, "equal risk"):
        gradient = correlation @ y - 1 / y
        if np.abs(gradient * y).max() < 1e-9 + 1e-14 * y.max() ** 2:
            return _normalise_weights(y / scale)
        step = np.linalg.solve(correlation + np.diag(y**-2), gradient)
        y -= step / (1 + np.abs(step / y).max())
        # The iterates diverge only in the direction of a zero-variance portfolio.
        if y.max() > 1e5:
            break
    return None


def solve_min_shortfall(returns: np.ndarray, n_tail: int) -> np.ndarray:
    """Compute the weights that minimise expected shortfall over their ``n_tail`` worst days.

    Uses a primal-dual interior-point method on Rockafellar and Uryasev's linear programme: minimise
    ``level + sum(excess) / n_tail`` with ``slack = returns @ weights + level + excess >= 0``. All
    iterates are feasible, so their duality gap bounds the distance from the optimum.
    """
    n_dates, n_symbols = returns.shape
    design = np.column_stack([returns, np.ones(n_dates)])
    weights = np.full(n_symbols, 1 / n_symbols)
    slack_dual = np.full(n_dates, 1 / n_dates)
    excess = np.maximum(-returns @ weights, 0) + 1
    means = slack_dual @ returns
    primal = np.concatenate([weights, returns @ weights + excess, excess])
    dual = np.concatenate(
        [means.max() + 1 - means, slack_dual, 1 / n_tail - slack_dual]
    )
    weights, slack, excess = np.split(primal, [n_symbols, n_symbols + n_dates])
    weight_dual, slack_dual, excess_dual = np.split(
        dual, [n_symbols, n_symbols + n_dates]
    )
    kkt_matrix = np.zeros((n_symbols + 2, n_symbols + 2))
    diagonal = np.arange(n_symbols)
    kkt_matrix[:n_symbols, -1], kkt_matrix[-1, :n_symbols] = -1, 1

    for _ in iterate_or_raise(_MOST_STEPS, "least shortfall"):
        gap = primal @ dual
        if gap < 1e-4 * (1 + abs(slack_dual @ returns @ weights)):
            break
        barrier = 0.15 * gap / len(primal)
        scaling = 1 / (slack / slack_dual + excess / excess_dual)
        scaled_residual = scaling * (
            barrier / slack_dual - slack - barrier / excess_dual + excess
        )
        kkt_matrix[:-1, :-1] = (design.T * scaling) @ design
        kkt_matrix[diagonal, diagonal] += weight_dual / weights
        rhs = np.append(scaled_residual @ design, 0)
        rhs[:n_symbols] += barrier / weights - weight_dual
        step = np.linalg.solve(kkt_matrix, rhs)
        projected_step = design @ step[:-1]
        d_slack_dual = scaled_residual - scaling * projected_step
        d_excess = (barrier + excess * d_slack_dual) / excess_dual - excess
        _apply_bounded_step(
            primal,
            np.concatenate([step[:n_symbols], projected_step + d_excess, d_excess]),
        )
        _apply_bounded_step(
            dual,
            np.concatenate(
                [-d_slack_dual @ returns - step[-1], d_slack_dual, -d_slack_dual]
            ),
        )
    return _normalise_weights(weights)


def _apply_bounded_step(values: np.ndarray, step: np.ndarray) -> None:
    """Add ``step`` to positive ``values`` in place, scaled down as needed to keep them positive."""
    values += step / max(1, -(step / values).min() / 0.95)


def _correlation_and_scale(returns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    centred = returns - returns.mean(axis=0)
    scale = np.linalg.norm(centred, axis=0)
    return (centred / scale).T @ (centred / scale), scale


def _normalise_weights(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum()
