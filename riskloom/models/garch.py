"""Per-symbol GARCH(1, 1) volatility with variance targeting (long-run variance from the sample)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists, size

from riskloom.models.matrices import to_numpy_arrays, map_slices
from riskloom.operators.returns import clip_returns
from riskloom.operators.series import pack

# The likelihood often has several local maxima, so grid search every pair with alpha + beta < 1.
_PARAM_GRID = np.arange(100) / 100

_FIT_COLUMNS = ("alpha", "beta", "loss", "next_volatility")


def garch_volatility(returns: DataFrame, min_dates: int = 250) -> DataFrame:
    """Fit each symbol and return its ``alpha``, ``beta``, ``loss`` and ``next_volatility``."""

    def fit_batch(batch: pa.RecordBatch) -> dict:
        fits = np.array(
            [_fit_garch(series) for series in to_numpy_arrays(batch["returns"])]
        )
        return {
            "symbol": batch["symbol"],
            "n_dates": batch["n_dates"],
            **dict(zip(_FIT_COLUMNS, fits.T, strict=True)),
        }

    series = (
        pack(clip_returns(returns), ["symbol"], returns="return_pct")
        .select("symbol", size("returns").cast("long").alias("n_dates"), "returns")
        .filter(
            (col("n_dates") >= min_dates) & exists("returns", lambda value: value != 0)
        )
    )
    schema = "symbol string, n_dates long, " + ", ".join(
        f"{name} double" for name in _FIT_COLUMNS
    )
    return map_slices(series, fit_batch, schema)


def _fit_garch(returns: np.ndarray) -> tuple[float, float, float, float]:
    """Fit one series by grid search and return alpha, beta, loss and next-day volatility.

    Relative to its long-run level, the variance is ``1 + alpha * decayed_shocks``. The shocks'
    decay depends only on beta, so the recursion runs once per beta rather than once per pair.
    """
    long_run_variance = np.mean(returns**2)
    scaled_squares = returns**2 / long_run_variance
    decayed_shocks = np.zeros((len(scaled_squares) + 1, len(_PARAM_GRID)))
    for day, shock in enumerate(scaled_squares - 1):
        decayed_shocks[day + 1] = shock + _PARAM_GRID * decayed_shocks[day]

    shocks_by_beta = np.ascontiguousarray(decayed_shocks[:-1].T, dtype=np.float32)
    observed = scaled_squares.astype(np.float32)
    losses = np.full((len(_PARAM_GRID), len(_PARAM_GRID)), np.inf)
    for i, alpha in enumerate(_PARAM_GRID.tolist()):
        variance = 1 + alpha * shocks_by_beta[: len(_PARAM_GRID) - i]
        losses[i, : len(variance)] = (np.log(variance) + observed / variance).sum(
            axis=1
        )

    alpha_index, beta_index = np.unravel_index(losses.argmin(), losses.shape)
    fitted_variance = long_run_variance * (
        1 + _PARAM_GRID[alpha_index] * decayed_shocks[:, beta_index]
    )
    loss = np.mean(np.log(fitted_variance[:-1]) + returns**2 / fitted_variance[:-1])
    return (
        _PARAM_GRID[alpha_index],
        _PARAM_GRID[beta_index],
        loss,
        np.sqrt(fitted_variance[-1]),
    )
