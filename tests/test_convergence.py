"""Tests that a fit raises an error if it reaches the iteration limit before converging."""

import numpy as np
import pytest

from riskloom.models import regimes, risk_groups, solvers
from riskloom.models.convergence import NotConvergedError
from riskloom.plans import models


@pytest.mark.parametrize(
    "solve",
    [
        solvers.least_variance,
        solvers.equal_risk,
        lambda returns: solvers.solve_min_shortfall(returns, 5),
    ],
)
def test_solvers_raise_when_not_converged(solve, monkeypatch):
    monkeypatch.setattr(solvers, "_MOST_STEPS", 1)
    with pytest.raises(NotConvergedError):
        solve(np.random.default_rng(1).normal(size=(100, 6)))


@pytest.mark.parametrize(
    ("module", "query"),
    [(regimes, models.market_regimes), (risk_groups, models.symbol_risk_groups)],
)
def test_market_models_raise_when_not_converged(
    spark, sample_dir, monkeypatch, module, query
):
    monkeypatch.setattr(module, "_MOST_PASSES", 1)
    with pytest.raises(NotConvergedError):
        query(spark, sample_dir)
