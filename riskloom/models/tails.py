"""Extrapolate losses beyond the history with a generalised Pareto fit to each portfolio's tail."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expm1,
    log,
    size,
    transform,
    try_divide,
)

from riskloom.functions.quantiles import nearest_rank_percentile, collect_sorted
from riskloom.models.matrices import map_slices, to_padded_matrix

_SHAPE_RANGE = (-0.5, 1.0)
_GRID_POINTS = 48
_GRID_REFINEMENTS = 3


def tail_model_var(
    daily_changes: DataFrame,
    tail_probability: float = 0.001,
    threshold: float = 0.9,
    min_excesses: int = 20,
) -> DataFrame:
    """Estimate each portfolio's VaR, the daily loss exceeded with probability ``tail_probability``.

    The model is fitted to the losses above the ``threshold`` quantile (peaks over threshold).
    """
    threshold_bp = col("threshold_bp")
    shape = col("tail_shape")
    scale = col("tail_scale")
    exceedances = F.filter("losses", lambda loss: loss > threshold_bp)
    tails = (
        daily_changes.groupBy("portfolio_id")
        .agg(
            count("*").alias("n_dates"),
            collect_sorted(-col("change_bp")).alias("losses"),
        )
        .withColumn("threshold_bp", nearest_rank_percentile(col("losses"), threshold))
        .withColumn(
            "excesses", transform(exceedances, lambda loss: loss - threshold_bp)
        )
        .drop("losses")
        .filter(size("excesses") >= min_excesses)
    )

    def fit_batch(batch: pa.RecordBatch) -> dict:
        excesses, counts = to_padded_matrix(batch["excesses"])
        shapes, scales = _fit_generalised_pareto(excesses, counts)
        passthrough = {
            name: batch[name] for name in ("portfolio_id", "n_dates", "threshold_bp")
        }
        return dict(
            passthrough,
            n_excess=counts.astype(np.int64),
            tail_shape=shapes,
            tail_scale=scales,
        )

    fitted = map_slices(
        tails,
        fit_batch,
        "portfolio_id long, n_dates long, threshold_bp long, n_excess long,"
        " tail_shape double, tail_scale double",
    )
    neg_log_survival = -log(tail_probability * col("n_dates") / col("n_excess"))
    standard_quantile = coalesce(
        try_divide(expm1(shape * neg_log_survival), shape), neg_log_survival
    )
    return fitted.withColumn("var_bp", threshold_bp + scale * standard_quantile).drop(
        "n_dates"
    )


def _fit_generalised_pareto(
    excesses: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the maximum-likelihood shape and scale for each zero-padded row of integer excesses.

    Given the ratio of shape to scale, the optimal shape has a closed form (Grimshaw, Technometrics,
    1993). This reduces the fit to a 1-D grid search over ``log(1 + ratio * max_excess)``.
    """
    row_idx = np.arange(len(counts))
    max_excess = excesses.max(axis=1)
    low = -np.log(counts) - 3
    high = np.log1p(max_excess) + 1
    for _ in range(_GRID_REFINEMENTS):
        grid = np.linspace(low, high, _GRID_POINTS, axis=1)
        ratio = np.expm1(np.where(grid == 0, 1e-9, grid)) / max_excess[:, None]
        mean_log = (
            np.log1p(ratio[:, :, None] * excesses[:, None, :]).sum(axis=2)
            / counts[:, None]
        )
        shape = np.clip(mean_log, *_SHAPE_RANGE)
        best_idx = (np.log(shape / ratio) + (1 + 1 / shape) * mean_log).argmin(axis=1)
        step = (high - low) / (_GRID_POINTS - 1)
        low = grid[row_idx, best_idx] - step
        high = grid[row_idx, best_idx] + step
    return shape[row_idx, best_idx], (shape / ratio)[row_idx, best_idx]
