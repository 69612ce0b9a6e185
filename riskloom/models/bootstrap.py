"""Bootstrap estimates over a portfolio's daily changes that require simulating each trial.

Trials exist only in task memory; each portfolio is one input row and one output row.
"""

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.functions.quantiles import SCENARIO_BP_QUANTILES, WORST, quantile_rank
from riskloom.functions.variates import make_rng_key
from riskloom.models.matrices import to_numpy_arrays, map_slices
from riskloom.operators.resampling import SEED, collect_sorted_changes


def var_confidence_interval(
    daily_changes: DataFrame, n_replicates: int = 1000, seed: int = SEED
) -> DataFrame:
    """Return each portfolio's VaR (5th percentile) with a 95% bootstrap confidence interval.

    A replicate is the k-th order statistic of n resampled days. Its relative position among the
    sorted days follows a Beta(k, n - k + 1) distribution, so it takes one draw instead of n.
    """
    bound_indices = [
        math.ceil(n_replicates * numerator / 40) - 1 for numerator in (1, 39)
    ]

    def compute_interval(
        sorted_changes: np.ndarray, rank: int, rng_key: int
    ) -> np.ndarray:
        n_dates = len(sorted_changes)
        positions = np.random.default_rng(rng_key % 2**64).beta(
            rank, n_dates - rank + 1, n_replicates
        )
        low, high = np.minimum(
            np.sort(positions)[bound_indices] * n_dates, n_dates - 1
        ).astype(int)
        return sorted_changes[[rank - 1, low, high]]

    def process_batch(batch: pa.RecordBatch) -> dict:
        arguments = (
            to_numpy_arrays(batch["ascending"]),
            batch["rank"].tolist(),
            batch["key"].tolist(),
        )
        p05, low, high = np.array(list(map(compute_interval, *arguments))).T
        return dict(
            portfolio_id=batch["portfolio_id"], p05_bp=p05, low_bp=low, high_bp=high
        )

    rng_key = make_rng_key(seed, "interval", "portfolio_id")
    rank = quantile_rank(WORST, col("n_dates"))
    portfolios = collect_sorted_changes(daily_changes).withColumns(
        {"rank": rank, "key": rng_key}
    )
    return map_slices(
        portfolios,
        process_batch,
        "portfolio_id long, p05_bp long, low_bp long, high_bp long",
    )


def multi_day_bootstrap(
    daily_changes: DataFrame,
    horizon: int = 10,
    n_trials: int = 30_000,
    seed: int = SEED,
) -> DataFrame:
    """Estimate the p05, p50 and p95 of the sum of ``horizon`` independently resampled days.

    Portfolios with the same number of dates share one matrix of sample indices (common random
    numbers), which saves most of the work and keeps sampling noise out of comparisons between them.
    """
    quantile_indices = [
        math.ceil(n_trials * p) - 1 for p in SCENARIO_BP_QUANTILES.values()
    ]

    def process_batch(batch: pa.RecordBatch) -> dict:
        @lru_cache(maxsize=1)
        def sample_indices(n_dates: int) -> np.ndarray:
            rng = np.random.default_rng([seed % 2**64, n_dates])
            return rng.integers(n_dates, size=(horizon, n_trials))

        def compute_quantiles(sorted_changes: np.ndarray) -> np.ndarray:
            sums = sum(
                sorted_changes.take(indices)
                for indices in sample_indices(len(sorted_changes))
            )
            return np.sort(sums)[quantile_indices]

        batch = batch.sort_by("n_dates")
        quantiles = np.array(
            [
                compute_quantiles(values)
                for values in to_numpy_arrays(batch["ascending"])
            ],
            dtype=float,
        )
        return {
            "portfolio_id": batch["portfolio_id"],
            "n_dates": batch["n_dates"],
            **dict(zip(SCENARIO_BP_QUANTILES, quantiles.T, strict=True)),
        }

    schema = (
        "portfolio_id long, n_dates long, p05_bp double, p50_bp double, p95_bp double"
    )
    return map_slices(collect_sorted_changes(daily_changes), process_batch, schema)
