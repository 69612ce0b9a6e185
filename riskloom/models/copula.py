"""Monte Carlo simulation of portfolio losses with a Student t factor copula.

Each symbol has its own fat-tailed marginal distribution. Dependence comes from a few common factors
and one common scale per day, which produces tail dependence. Given those shared draws, every symbol
is fitted and simulated independently, so the work is partitioned by symbol and no covariance matrix
is built. A symbol's draws depend only on its few parameters, so only the parameters are shuffled
and the scenarios are generated in the task that uses them.
"""

import math
from collections.abc import Callable, Sequence
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, count_if, lit, sequence, size

from riskloom.functions.numeric import BP_TOLERANCE
from riskloom.functions.variates import make_rng_key
from riskloom.models import student_t
from riskloom.models.factors import compute_principal_factors
from riskloom.models.matrices import (
    as_lists,
    build_calendar,
    flatten_lists,
    to_numpy_arrays,
    map_groups,
    map_slices,
    align_to_calendar,
    sum_slices,
)
from riskloom.operators.book import Book
from riskloom.operators.measures import (
    CONFIDENCE_LEVELS,
    var_from_sorted_changes,
    value_at_risk,
)
from riskloom.operators.resampling import SEED
from riskloom.operators.scenarios import portfolio_daily_returns
from riskloom.operators.series import SeriesTable
from riskloom.operators.skew import semi_join

DEFAULT_N_SCENARIOS = 10_000
MIN_DATES = 20
# Levels at which quantiles are averaged across symbols to form the pooled market distribution.
_POOLED_QUANTILE_LEVELS = (np.arange(100) + 0.5) / 100
_SYMBOLS_PER_MATMUL = 32

#: Maps each row of fitted parameters to a row of simulated returns.
Simulator = Callable[[pa.RecordBatch], np.ndarray]


def copula_portfolio_risk(
    portfolios: DataFrame,
    holdings: DataFrame,
    history: SeriesTable,
    n_scenarios: int = DEFAULT_N_SCENARIOS,
    confidences: Sequence[float] = CONFIDENCE_LEVELS,
    seed: int = SEED,
) -> DataFrame:
    """Compute value at risk and expected shortfall over simulated scenarios.

    A portfolio's symbols need no overlapping dates, but each needs at least one return.
    ``n_pooled`` counts those with too few returns to fit, which use the pooled market parameters.
    """
    fitted, simulate = fit_market(history, n_scenarios, seed)
    book = Book.held(portfolios, holdings, fitted)
    narrow, wide = book.split_by_width()
    tail_size = math.ceil(n_scenarios * (100 - min(confidences)) / 100)
    risk = var_from_sorted_changes(
        _simulate_tail_changes(narrow, simulate, tail_size), confidences
    )
    if wide is not None:
        simulated = _simulate_returns(
            semi_join(fitted.rows, wide.positions, "symbol"), simulate
        )
        daily_returns = portfolio_daily_returns(
            wide.with_history(_to_history_table(simulated))
        )
        risk = risk.unionByName(value_at_risk(daily_returns, confidences))
    positions = fitted.select("is_pooled").lookup(book.positions)
    pooled_counts = positions.groupBy("portfolio_id").agg(
        count_if("is_pooled").alias("n_pooled")
    )
    return risk.withColumnRenamed("n_dates", "n_scenarios").join(
        pooled_counts, "portfolio_id"
    )


def fit_return_distributions(
    history: SeriesTable, min_dates: int = MIN_DATES
) -> DataFrame:
    """Fit a Student t distribution to each symbol. Low degrees of freedom indicate fat tails."""

    def fit_batch(batch: pa.RecordBatch) -> dict:
        centre, scale, dof = student_t.fit(align_to_calendar(batch))
        params = dict(centre_pct=centre, scale_pct=scale, degrees_of_freedom=dof)
        return dict(symbol=batch["symbol"], n_dates=batch["n_dates"], **params)

    series = history.rows.withColumn("n_dates", size("dates").cast("long"))
    return map_slices(
        series.filter(col("n_dates") >= min_dates).drop("counts"),
        fit_batch,
        "symbol string, n_dates long, centre_pct double, scale_pct double,"
        " degrees_of_freedom double",
    )


def simulate_market(
    history: SeriesTable,
    n_scenarios: int = DEFAULT_N_SCENARIOS,
    seed: int = SEED,
    min_dates: int = MIN_DATES,
) -> SeriesTable:
    """Simulate ``n_scenarios`` ``returns`` for every symbol fitted by :func:`fit_market`."""
    fitted, simulate = fit_market(history, n_scenarios, seed, min_dates)
    return _simulate_returns(fitted.rows, simulate)


def fit_market(
    history: SeriesTable,
    n_scenarios: int = DEFAULT_N_SCENARIOS,
    seed: int = SEED,
    min_dates: int = MIN_DATES,
) -> tuple[SeriesTable, Simulator]:
    """Fit the copula and return per-symbol parameters and a simulator of ``n_scenarios`` days.

    A symbol with fewer than ``min_dates`` observed returns is flagged ``is_pooled`` and uses the
    mean quantiles and loadings of the other symbols. If no symbol reaches ``min_dates``, all are
    fitted on the returns available.
    """
    if not history.n_series:
        empty_table = history.select(lit(False).alias("is_pooled"))
        return empty_table, lambda _: np.empty((0, n_scenarios), dtype=np.float32)
    series = history.rows.drop("counts").withColumn(
        "is_pooled", size("dates") < min_dates
    )
    unpooled = series.filter("NOT is_pooled")
    if unpooled.isEmpty():
        return fit_market(history, n_scenarios, seed, min_dates=1)
    calendar = build_calendar(series)

    def compute_scores(batch: pa.RecordBatch) -> np.ndarray:
        return student_t.normal_scores(align_to_calendar(batch, calendar))

    variance_ratios, factors = compute_principal_factors(
        unpooled, lambda batch: np.nan_to_num(compute_scores(batch)), len(calendar)
    )

    def compute_partial_sums(batch: pa.RecordBatch) -> np.ndarray:
        scores = compute_scores(batch)
        returns = to_numpy_arrays(batch["returns"])
        quantile_sums = sum(
            np.quantile(values, _POOLED_QUANTILE_LEVELS) for values in returns
        )
        loading_sums = _estimate_loadings(scores, factors).sum(axis=0)
        return np.hstack(
            [len(scores), quantile_sums, loading_sums, *_compute_daily_moments(scores)]
        )[None]

    n_fitted, quantile_sums, loading_sums, moments = np.split(
        sum_slices(unpooled, compute_partial_sums)[0],
        np.cumsum([1, len(_POOLED_QUANTILE_LEVELS), len(variance_ratios)]),
    )
    pooled_marginal = student_t.fit(quantile_sums[None] / n_fitted)
    copula_dof = _estimate_copula_dof(moments.reshape(3, -1), variance_ratios)

    def fit_batch(batch: pa.RecordBatch) -> dict:
        is_pooled = np.asarray(batch["is_pooled"])
        loadings = _estimate_loadings(compute_scores(batch), factors)
        loadings[is_pooled] = loading_sums / n_fitted
        marginals = np.where(
            is_pooled, pooled_marginal, student_t.fit(align_to_calendar(batch))
        )
        passthrough_columns = {
            name: batch[name] for name in ("symbol", "is_pooled", "key")
        }
        return dict(
            passthrough_columns, parameters=as_lists(np.hstack([marginals.T, loadings]))
        )

    keyed_series = series.withColumn("key", make_rng_key(seed, "copula", "symbol"))
    schema = "symbol string, is_pooled boolean, key long, parameters array<double>"
    simulate = _make_simulator(
        *_draw_common_factors(len(variance_ratios), copula_dof, n_scenarios, seed)
    )
    return SeriesTable.store(map_slices(keyed_series, fit_batch, schema)), simulate


def _make_simulator(factor_draws: np.ndarray, scenario_scales: np.ndarray) -> Simulator:
    """Build a simulator that draws returns from each row's RNG ``key`` and ``parameters``.

    ``parameters`` holds the centre, scale, degrees of freedom and factor loadings, in that order.
    """
    n_scenarios = len(scenario_scales)
    dof_grid = student_t.DEGREES_OF_FREEDOM_GRID
    levels = np.tile((np.arange(n_scenarios) + 0.5) / n_scenarios, (len(dof_grid), 1))
    t_quantiles = student_t.quantiles(
        levels, np.zeros_like(dof_grid), np.ones_like(dof_grid), dof_grid
    )
    quantiles_by_dof = dict(zip(dof_grid, t_quantiles, strict=True))

    def simulate(batch: pa.RecordBatch) -> np.ndarray:
        marginals, loadings = np.hsplit(
            flatten_lists(batch["parameters"]).reshape(len(batch), -1), [3]
        )
        noise_weights = np.sqrt(np.maximum(1 - (loadings**2).sum(axis=1), 0))
        returns = np.empty((len(batch), n_scenarios), dtype=np.float32)
        for row, key in enumerate(batch["key"].tolist()):
            if row % _SYMBOLS_PER_MATMUL == 0:
                systematic = loadings[row : row + _SYMBOLS_PER_MATMUL] @ factor_draws
            noise = np.random.default_rng(key % 2**64).standard_normal(n_scenarios)
            latent = (
                systematic[row % _SYMBOLS_PER_MATMUL] + noise_weights[row] * noise
            ) * scenario_scales
            # Only the ranks of the latent values are used, so each symbol's returns are evenly
            # spaced quantiles of its marginal distribution, which adds no sampling noise.
            centre, scale, dof = marginals[row]
            sorted_returns = np.maximum(centre + scale * quantiles_by_dof[dof], -100)
            returns[row][latent.argsort()] = sorted_returns.astype(np.float32)
        return returns

    return simulate


def _simulate_returns(fitted: DataFrame, simulate: Simulator) -> SeriesTable:
    def simulate_batch(batch: pa.RecordBatch) -> dict:
        returns = as_lists(simulate(batch))
        return dict(
            symbol=batch["symbol"], is_pooled=batch["is_pooled"], returns=returns
        )

    schema = "symbol string, is_pooled boolean, returns array<float>"
    return SeriesTable.store(map_slices(fitted, simulate_batch, schema))


def _simulate_tail_changes(
    book: Book, simulate: Simulator, tail_size: int
) -> DataFrame:
    """Return each portfolio's ``tail_size`` lowest simulated changes, in ascending order.

    Simulated returns have no missing values, so a portfolio's scenarios are one matrix product.
    """

    def compute_tails(batch: pa.RecordBatch, portfolio_slices: list[slice]) -> dict:
        symbol_indices = batch["symbol"].dictionary_encode().indices.to_numpy()
        returns = simulate(batch.take(np.unique(symbol_indices, return_index=True)[1]))
        weights = batch["weight"].to_numpy()
        offsets = [rows.start for rows in portfolio_slices]
        changes = (
            weights[rows] @ returns[symbol_indices[rows]] for rows in portfolio_slices
        )
        tails = np.array(
            [
                np.sort(np.partition(values, tail_size - 1)[:tail_size])
                for values in changes
            ]
        )
        return {
            "portfolio_id": batch["portfolio_id"].take(offsets),
            "total_amount": batch["total_amount"].take(offsets),
            "n_dates": np.full(len(offsets), returns.shape[1]),
            "ascending": as_lists(np.ceil(100 * tails - BP_TOLERANCE).astype(np.int64)),
        }

    schema = "portfolio_id long, total_amount long, n_dates long, ascending array<long>"
    return map_groups(
        book.series_by_portfolio(), ["portfolio_id"], compute_tails, schema
    )


def _to_history_table(simulated: SeriesTable) -> SeriesTable:
    """Convert simulated returns to a history table with sequential dates and one quote per date."""
    n_days = size("returns")
    dates = sequence(lit(1), n_days)
    counts = array_repeat(lit(1), n_days)
    return simulated.select("returns", dates.alias("dates"), counts.alias("counts"))


def _draw_common_factors(
    n_factors: int, dof: float, n_scenarios: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Draw the factor values and the common scale of each scenario.

    Sampling noise in these would shift all portfolios' results in the same direction, so they come
    from a low-discrepancy sequence (a randomly shifted Kronecker sequence in the unit cube).
    """
    rng = np.random.default_rng(seed % 2**64)
    primes = (
        number
        for number in count(2)
        if all(number % divisor for divisor in range(2, number))
    )
    steps = np.sqrt(list(islice(primes, n_factors + 1)))[:, None]
    levels = (rng.random(steps.shape) + steps * np.arange(n_scenarios)) % 1
    chi_squared = np.quantile(rng.chisquare(dof, 200_000), levels[0])
    return student_t.normal_quantiles(levels[1:]), np.sqrt(dof / chi_squared)


def _estimate_loadings(scores: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Return each symbol's factor correlations over its observed dates, with norm capped at 1."""
    is_observed = np.isfinite(scores)
    values = np.nan_to_num(scores)
    squared_norms = (values**2).sum(axis=1, keepdims=True) * (is_observed @ factors**2)
    loadings = values @ factors / np.sqrt(squared_norms + 1e-12)
    return loadings / np.maximum(np.linalg.norm(loadings, axis=1, keepdims=True), 1)


def _compute_daily_moments(scores: np.ndarray) -> np.ndarray:
    """Return the count of scores and the sums of their second and fourth powers for each date."""
    powers = (np.isfinite(scores), scores**2, scores**4)
    return np.array([np.nansum(power, axis=0) for power in powers], dtype=float)


def _estimate_copula_dof(moments: np.ndarray, variance_ratios: np.ndarray) -> float:
    """Estimate the copula's degrees of freedom from the same-day covariance of squared scores.

    With v degrees of freedom and correlation r, the squared normal scores of two symbols have a
    covariance of about ``2 * r**2 + 2 * (1 - r**2) / v``. The factors give the mean of ``r**2``.
    """
    counts, sum_squares, sum_fourth_powers = moments
    n_pairs = (counts * (counts - 1)).sum()
    if not n_pairs or not sum_squares.any():
        return student_t.DEGREES_OF_FREEDOM_GRID[-1]
    covariance = (sum_squares**2 - sum_fourth_powers).sum() / n_pairs / (
        sum_squares.sum() / counts.sum()
    ) ** 2 - 1
    r_squared = (variance_ratios**2).sum()
    dof = 2 * (1 - r_squared) / max(covariance - 2 * r_squared, 1e-9)
    return float(
        np.clip(
            dof,
            student_t.DEGREES_OF_FREEDOM_GRID[0],
            student_t.DEGREES_OF_FREEDOM_GRID[-1],
        )
    )
