"""Portfolio weight optimisation over each portfolio's listed symbols.

A portfolio is optimised over the dates on which all its symbols have a return, and only if it has
at least 60 such dates and two per symbol. Both dimensions of its return matrix are therefore
bounded by the calendar length. Wider portfolios are filtered out before the series are joined.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from riskloom.models import solvers
from riskloom.models.matrices import map_groups, nullable, align_to_calendar
from riskloom.operators.allocation import (
    portfolio_symbols,
    filter_complete_portfolios,
    with_scenario_counts,
)
from riskloom.operators.book import Book
from riskloom.operators.series import SeriesTable

MIN_DATES = 60
MIN_DATES_PER_SYMBOL = 2


def min_variance_weights(portfolios: DataFrame, history: SeriesTable) -> DataFrame:
    """Compute long-only minimum-variance weights, with the equal-weight variance as a baseline."""

    def solve(returns: np.ndarray) -> tuple:
        weights = solvers.least_variance(returns)
        return (
            weights,
            np.var(returns @ weights, ddof=1),
            np.var(returns.mean(axis=1), ddof=1),
        )

    return _optimise_portfolios(
        portfolios, history, solve, ["weight", "best_variance", "equal_variance"]
    )


def risk_parity_weights(portfolios: DataFrame, history: SeriesTable) -> DataFrame:
    """Compute weights that give every symbol the same ``risk_share``, or null if none exist."""

    def solve(returns: np.ndarray) -> tuple:
        weights = solvers.equal_risk(returns)
        if weights is None:
            return np.nan, np.nan
        centred = returns - returns.mean(axis=0)
        risk_contributions = weights * (centred @ weights @ centred)
        return weights, risk_contributions / risk_contributions.sum()

    return _optimise_portfolios(portfolios, history, solve, ["weight", "risk_share"])


def min_shortfall_weights(portfolios: DataFrame, history: SeriesTable) -> DataFrame:
    """Compute long-only weights that minimise expected shortfall on the worst 5 percent of days."""

    def solve(returns: np.ndarray) -> tuple:
        n_tail = math.ceil(len(returns) / 20)
        weights = solvers.solve_min_shortfall(returns, n_tail)
        sorted_returns = np.sort([returns @ weights, returns.mean(axis=1)])
        return weights, *(-100 * sorted_returns[:, :n_tail].mean(axis=1))

    columns = ["weight", "best_shortfall_bp", "equal_shortfall_bp"]
    return _optimise_portfolios(portfolios, history, solve, columns)


def _optimise_portfolios(
    portfolios: DataFrame,
    history: SeriesTable,
    solve: Callable[[np.ndarray], tuple],
    columns: Sequence[str],
) -> DataFrame:
    """Run ``solve`` on each eligible portfolio. It must return a scalar or vector per column."""
    min_dates = greatest(lit(MIN_DATES), col("n_symbols") * MIN_DATES_PER_SYMBOL)
    positions = with_scenario_counts(portfolio_symbols(portfolios), history).withColumn(
        "n_needed", min_dates
    )
    candidates = filter_complete_portfolios(
        positions.filter("n_scenarios >= n_needed")
    ).select("portfolio_id", "symbol", "n_symbols", "n_needed")
    series = Book.of(
        candidates, history.select("dates", "returns")
    ).series_by_portfolio()

    def optimise_batch(batch: pa.RecordBatch, portfolio_slices: list[slice]) -> dict:
        matrix = align_to_calendar(batch)
        n_needed = batch["n_needed"].to_numpy()
        n_dates = np.zeros(batch.num_rows, dtype=np.int64)
        results = np.full((len(columns), batch.num_rows), np.nan)
        for rows in portfolio_slices:
            returns = matrix[rows, np.isfinite(matrix[rows]).all(axis=0)].T
            n_dates[rows] = len(returns)
            if len(returns) >= n_needed[rows.start]:
                for column, value in zip(results, solve(returns), strict=True):
                    column[rows] = value
        passthrough = {
            name: batch[name] for name in ("portfolio_id", "symbol", "n_needed")
        }
        return dict(
            passthrough,
            n_dates=n_dates,
            **dict(zip(columns, map(nullable, results), strict=True)),
        )

    optimised = map_groups(
        series.select("portfolio_id", "symbol", "n_needed", "dates", "returns"),
        ["portfolio_id"],
        optimise_batch,
        "portfolio_id long, symbol string, n_needed long, n_dates long, "
        + ", ".join(f"{name} double" for name in columns),
    )
    return optimised.filter("n_dates >= n_needed").drop("n_needed")
