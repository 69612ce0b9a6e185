"""Detect calm and stressed market regimes, and compute portfolio risk per regime.

Spark aggregates all symbols into two features per date. A two-state hidden Markov model is then
fitted to that series on the driver, since its length is bounded by the calendar.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    broadcast,
    col,
    count,
    exists,
    least,
    lit,
    signum,
    stddev_pop,
    transform,
    when,
)

from riskloom.functions.quantiles import (
    SCENARIO_VALUE_QUANTILES,
    SCENARIO_BP_QUANTILES,
    median_of_sorted,
    sort_non_null,
)
from riskloom.models.convergence import iterate_or_raise
from riskloom.operators.outcomes import with_outcome_values
from riskloom.operators.resampling import portfolio_risk
from riskloom.operators.series import SeriesTable, unpack

# In multiples of a symbol's median absolute return, so splits and bad prices don't look like stress.
_MAX_RELATIVE_MOVE = 8.0
# A market without regimes has a nearly flat likelihood, so the fit converges slowly.
_MOST_PASSES = 20_000
_SCHEMA = "trade_date date, n_symbols long, turbulence double, stress_chance double"


def detect_market_regimes(history: SeriesTable) -> DataFrame:
    """Return each date's ``turbulence``, ``stress_chance`` and ``regime`` (calm or stressed).

    Returns are scaled by their symbol's median non-zero absolute return. Turbulence is their
    cross-sectional standard deviation. The model also uses their mean, the market's direction,
    which varies more under stress.
    """
    abs_returns = array_remove(transform("returns", lambda value: F.abs(value)), 0.0)
    nonzero_series = history.rows.filter(exists("returns", lambda value: value != 0))
    with_scale = nonzero_series.withColumn(
        "sizes", sort_non_null(abs_returns)
    ).withColumn("typical", median_of_sorted(col("sizes")))
    magnitude = least(F.abs("return_pct") / col("typical"), lit(_MAX_RELATIVE_MOVE))
    scaled_return = magnitude * signum("return_pct")
    daily_stats = (
        unpack(with_scale, return_pct="returns")
        .groupBy("trade_date")
        .agg(
            count("*").alias("n_symbols"),
            stddev_pop(scaled_return).alias("turbulence"),
            avg(scaled_return).alias("direction"),
        )
        .toArrow()
        .sort_by("trade_date")
    )
    n_symbols, turbulence, direction = (
        column.to_numpy() for column in daily_stats.columns[1:]
    )
    stress_probs = _estimate_stress_probabilities(
        np.column_stack([np.log(turbulence + 0.1), direction]), n_symbols
    )
    fitted = daily_stats.drop_columns("direction").append_column(
        "stress_chance", pa.array(stress_probs)
    )
    return history.rows.sparkSession.createDataFrame(fitted, _SCHEMA).withColumn(
        "regime", when(col("stress_chance") > 0.5, "stressed").otherwise("calm")
    )


def regime_portfolio_risk(daily_changes: DataFrame, regimes: DataFrame) -> DataFrame:
    """Compute each portfolio's worst, most likely and best daily outcome per regime."""
    # The regimes table has one row per date, so it is small enough to broadcast.
    labelled = daily_changes.join(
        broadcast(regimes.select("trade_date", "regime")), "trade_date"
    )
    risk = portfolio_risk(
        labelled, trials=None, keys=["portfolio_id", "total_amount", "regime"]
    )
    return with_outcome_values(risk).select(
        "portfolio_id",
        "regime",
        "n_dates",
        *SCENARIO_BP_QUANTILES,
        *SCENARIO_VALUE_QUANTILES,
    )


def _estimate_stress_probabilities(
    features: np.ndarray, n_symbols: np.ndarray
) -> np.ndarray:
    """Fit a Gaussian HMM with Baum-Welch and return each date's stressed-state probability.

    The stressed state is the one with the higher mean of the first feature. Sparsely quoted dates
    are down-weighted, so they follow neighbouring dates rather than their own noise.
    """
    if len(features) < 2 or np.ptp(features[:, 0]) < 1e-9:
        return np.zeros(len(features))
    coverage = np.minimum(n_symbols / np.median(n_symbols), 1)[:, None]
    above_mean = features[:, 0] > features[:, 0].mean()
    posteriors = np.column_stack([~above_mean, above_mean]).astype(float)
    transitions = np.array([[0.95, 0.05], [0.05, 0.95]])
    variance_floor = 0.02 * features.var(axis=0) + 1e-12
    for _ in iterate_or_raise(_MOST_PASSES, "market regimes"):
        weights = (posteriors + 1e-12) * coverage
        weights /= weights.sum(axis=0)
        means = weights.T @ features
        squared_errors = (features[:, None, :] - means) ** 2
        variances = np.einsum("ts,tsf->sf", weights, squared_errors) + variance_floor
        log_lik = (
            -0.5
            * coverage
            * (squared_errors / variances + np.log(variances)).sum(axis=2)
        )
        previous = posteriors
        posteriors, transitions = _forward_backward(
            np.exp(log_lik - log_lik.max(axis=1, keepdims=True)), transitions
        )
        if np.abs(posteriors - previous).max() < 1e-4:
            break
    return posteriors[:, means[:, 0].argmax()]


def _forward_backward(
    likelihoods: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each date's posterior state probabilities and the updated transition matrix."""
    forward = np.empty_like(likelihoods)
    backward = np.ones_like(likelihoods)
    prior = np.full(2, 0.5)
    for day, likelihood in enumerate(likelihoods):
        forward[day] = prior * likelihood / (prior @ likelihood)
        prior = forward[day] @ transitions
    for day in range(len(likelihoods) - 1, 0, -1):
        unnormalised = transitions @ (likelihoods[day] * backward[day])
        backward[day - 1] = unnormalised / unnormalised.sum()
    joint_probs = (
        forward[:-1, :, None] * transitions * (likelihoods * backward)[1:, None, :]
    )
    counts = (joint_probs / joint_probs.sum(axis=(1, 2), keepdims=True)).sum(
        axis=0
    ) + 0.5
    posteriors = forward * backward
    return posteriors / posteriors.sum(axis=1, keepdims=True), counts / counts.sum(
        axis=1, keepdims=True
    )
