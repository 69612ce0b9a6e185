"""Test optimised weights against optimality conditions and brute-force search."""

import itertools
import math

import numpy as np
import pytest

from riskloom.models import solvers
from riskloom.operators.book import WIDE_PORTFOLIO_SETTING
from riskloom.plans import models
from tests.compare import (
    assert_same_rows,
    load_returns_by_symbol,
    select,
    load_ticker_lists,
)


def eligible_portfolios(result, data_dir):
    """Check that all eligible portfolios are present, then yield each one's rows and returns."""
    returns = load_returns_by_symbol(data_dir)
    returns_by_portfolio = {
        portfolio_id: returns.reindex(columns=symbols).dropna()
        for portfolio_id, symbols in load_ticker_lists(data_dir).items()
    }
    expected = [
        (portfolio_id, symbol, len(aligned_returns))
        for portfolio_id, aligned_returns in returns_by_portfolio.items()
        for symbol in aligned_returns
        if len(aligned_returns) >= max(60, 2 * aligned_returns.shape[1])
    ]
    assert_same_rows(result.select(range(3)), expected)
    for portfolio_id, rows in result.to_pandas().groupby("portfolio_id"):
        yield rows, returns_by_portfolio[portfolio_id][rows.symbol].to_numpy()


def assert_long_only(weights):
    assert weights.min() >= 0 and abs(weights.sum() - 1) < 1e-9


def expected_shortfall(returns):
    return -np.sort(returns, axis=0)[: math.ceil(len(returns) / 20)].mean(axis=0)


def edge_case_returns():
    rng = np.random.default_rng(3)
    a, b, c = rng.standard_t(3, (3, 90))
    spike = np.where(np.arange(90) == 5, 900, 0)
    cases = {
        "plain": [a, a + b, 3 * c],
        "single": [a],
        "copies": [a, a, b],
        "hedged": [a, -2 * a, b],
        "constant": [a, 0 * a, b],
        "all constant": [0 * a, 0 * a + 1],
        "outlier": [a + spike, b - spike, c],
        "tiny and huge": [1e-4 * a, b, 1e3 * c],
        "always gaining": [a + 50, b + 50.1],
    }
    return [
        pytest.param(np.array(columns).T, id=name) for name, columns in cases.items()
    ]


def make_weight_grid(n_symbols, steps=60):
    grid_points = itertools.product(range(steps + 1), repeat=n_symbols)
    return np.array([point for point in grid_points if sum(point) == steps]).T / steps


@pytest.mark.parametrize("returns", edge_case_returns())
def test_solvers_are_no_worse_than_grid_search(returns):
    grid_returns = returns @ make_weight_grid(returns.shape[1])
    min_variance_weights = solvers.least_variance(returns)
    min_shortfall_weights = solvers.solve_min_shortfall(returns, 5)
    assert_long_only(min_variance_weights)
    assert_long_only(min_shortfall_weights)
    best_grid_shortfall = expected_shortfall(grid_returns).min()
    assert (
        np.var(returns @ min_variance_weights) <= grid_returns.var(axis=0).min() + 1e-12
    )
    assert expected_shortfall(
        returns @ min_shortfall_weights
    ) <= best_grid_shortfall + 1e-3 * (1 + abs(best_grid_shortfall))


@pytest.mark.query("min_variance_weights")
def test_min_variance_weights(result, data_dir):
    for rows, returns in eligible_portfolios(result, data_dir):
        weights = rows.weight.to_numpy()
        covariance = np.atleast_2d(np.cov(returns.T))
        variance = weights @ covariance @ weights
        assert_long_only(weights)
        assert np.allclose(rows.best_variance, variance)
        assert np.allclose(rows.equal_variance, covariance.mean())
        # At the minimum, shifting weight towards any single symbol cannot lower the variance.
        assert (covariance @ weights).min() >= variance * (1 - 1e-6) - 1e-9


@pytest.mark.query("risk_parity_weights")
def test_risk_parity_weights(result, data_dir):
    for rows, returns in eligible_portfolios(result, data_dir):
        if np.var(returns @ solvers.least_variance(returns)) < 1e-12:
            assert rows.weight.isna().all() and rows.risk_share.isna().all()
            continue
        weights = rows.weight.to_numpy()
        risk_contributions = weights * (np.atleast_2d(np.cov(returns.T)) @ weights)
        assert_long_only(weights)
        assert np.allclose(risk_contributions / risk_contributions.sum(), 1 / len(rows))
        assert np.allclose(rows.risk_share, 1 / len(rows))


@pytest.mark.query("min_shortfall_weights")
def test_min_shortfall_weights(result, data_dir):
    rng = np.random.default_rng(0)
    for rows, returns in eligible_portfolios(result, data_dir):
        weights = rows.weight.to_numpy()
        assert_long_only(weights)
        assert np.allclose(
            rows.best_shortfall_bp, 100 * expected_shortfall(returns @ weights)
        )
        assert np.allclose(
            rows.equal_shortfall_bp, 100 * expected_shortfall(returns.mean(axis=1))
        )
        targets = rng.dirichlet(np.full(len(rows), 0.3), 500).T
        perturbed_weights = weights[:, None] + np.geomspace(1e-3, 1, 500) * (
            targets - weights[:, None]
        )
        assert (
            rows.best_shortfall_bp.max()
            <= 100 * expected_shortfall(returns @ perturbed_weights).min() + 0.2
        )


def reference_bisection_weights(data_dir):
    positions = select(data_dir, "SELECT * FROM position_days").to_pandas()
    for portfolio_id, position_days in positions.groupby("portfolio_id"):
        returns = position_days.pivot(
            index="trade_date", columns="symbol", values="return_pct"
        ).fillna(0)
        weights = position_days.groupby("symbol").weight.first()
        halvings = dict.fromkeys(weights.index, 0)
        while True:
            returns_bp = np.ceil(100 * (returns @ weights) - 1e-6).astype(int)
            tail = returns_bp.sort_values(kind="stable").head(
                math.ceil(len(returns_bp) / 20)
            )
            tail_cutoff_bp = int(tail.max())
            if tail_cutoff_bp >= -150 or sum(halvings.values()) == 10:
                break
            worst_symbol = (returns.loc[tail.index] * weights).sum().idxmin()
            weights[worst_symbol] /= 2
            halvings[worst_symbol] += 1
        for symbol, weight in weights.items():
            yield portfolio_id, symbol, halvings[
                symbol
            ], weight, tail_cutoff_bp, tail_cutoff_bp >= -150


@pytest.mark.query("rebalance_to_limit")
def test_rebalance_to_limit(result, data_dir):
    assert_same_rows(result, reference_bisection_weights(data_dir))


def test_rebalance_to_limit_matches_reference_for_wide_portfolios(
    spark, odd_dir, configure
):
    configure({WIDE_PORTFOLIO_SETTING: "1"})
    assert_same_rows(
        models.rebalance_to_limit(spark, odd_dir), reference_bisection_weights(odd_dir)
    )
