"""Impute missing returns with a factor model of other symbols' same-day returns."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    broadcast,
    col,
    dayofmonth,
    element_at,
    inline,
    unix_date,
    when,
)

from riskloom.models.factors import compute_principal_factors
from riskloom.models.matrices import map_slices, align_to_calendar, sum_slices
from riskloom.operators.returns import clip_returns
from riskloom.operators.series import SeriesTable, pack

# Ridge penalty on a symbol's loadings, equivalent to this many days without any signal.
_PRIOR_DAYS = 20
_HOLDOUT_MODULUS = 20
# Maximum number of values a task sums in one pass (32 MB).
_VALUES_PER_PASS = 1 << 22
_ESTIMATES_SCHEMA = (
    "symbol string, trade_date date, actual_pct double, estimate_pct double"
)


def impute_missing_returns(returns: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Return an ``estimate_pct`` for each trading day missing within a symbol's date range.

    One in twenty observed returns is held out, estimated and returned with its ``actual_pct``,
    so every run can be evaluated against ``baseline_pct``, the day's mean return.
    """
    is_holdout = (dayofmonth("trade_date") + F.ascii("symbol")) % _HOLDOUT_MODULUS == 0
    # The calendar has one row per date, so it is small enough to broadcast.
    flagged = (
        clip_returns(returns)
        .join(broadcast(trading_days), "trade_date", "left_semi")
        .withColumn("hidden", is_holdout.cast("int"))
    )
    history = SeriesTable.store(
        pack(flagged, ["symbol"], returns="return_pct", hidden="hidden")
    )
    daily_returns = history.rows.select(
        inline(arrays_zip("dates", "returns", "hidden"))
    )
    baselines = daily_returns.groupBy(col("dates").alias("trade_date")).agg(
        avg(when(col("hidden") == 0, col("returns"))).alias("baseline_pct")
    )
    return (
        _estimate_returns(history, trading_days)
        .join(broadcast(baselines), "trade_date", "left")
        .fillna(0.0, "baseline_pct")
        .select("symbol", "trade_date", "actual_pct", "baseline_pct", "estimate_pct")
    )


def _estimate_returns(history: SeriesTable, trading_days: DataFrame) -> DataFrame:
    if not history.n_series:
        return history.rows.sparkSession.createDataFrame([], _ESTIMATES_SCHEMA)
    start_date = history.rows.agg(F.min(element_at("dates", 1))).scalar()
    end_date = history.rows.agg(F.max(element_at("dates", -1))).scalar()
    days_in_range = trading_days.where(col("trade_date").between(start_date, end_date))
    calendar = np.sort(
        days_in_range.select(unix_date("trade_date")).toArrow()[0].to_numpy()
    )
    factors = _fit_factors(history, calendar)

    def impute_batch(batch: pa.RecordBatch) -> dict:
        actual = align_to_calendar(batch, calendar)
        values, observed, scale = _standardise_returns(batch, calendar)
        estimate = _fit_loadings(values, observed, factors) @ factors.T * scale
        running_count = np.isfinite(actual).cumsum(axis=1)
        in_range = (running_count > 0) & (running_count < running_count[:, -1:])
        row_idx, col_idx = np.nonzero(~observed & (in_range | np.isfinite(actual)))
        return {
            "symbol": batch["symbol"].take(row_idx),
            "trade_date": pa.array(calendar[col_idx], pa.date32()),
            "actual_pct": pa.array(actual[row_idx, col_idx], from_pandas=True),
            "estimate_pct": estimate[row_idx, col_idx],
        }

    return map_slices(history.rows, impute_batch, _ESTIMATES_SCHEMA)


def _fit_factors(history: SeriesTable, calendar: np.ndarray) -> np.ndarray:
    """Fit daily factors to the observed returns.

    Principal factors treat missing returns as zero and so understate sparsely quoted days. Each
    day is therefore refitted by weighted least squares over only the symbols observed on it. This
    needs one Gram matrix per day, so the calendar is processed in chunks to bound memory use.
    """
    variance_shares, factors = compute_principal_factors(
        history.rows,
        lambda rows: _standardise_returns(rows, calendar)[0],
        len(calendar),
    )
    factors = factors * np.sqrt(len(calendar))
    chunk_size = max(_VALUES_PER_PASS // len(variance_shares) ** 2, 1)
    chunks = (
        slice(start, start + chunk_size)
        for start in range(0, len(calendar), chunk_size)
    )
    return np.vstack([_refit(history, calendar, factors, days) for days in chunks])


def _refit(
    history: SeriesTable, calendar: np.ndarray, factors: np.ndarray, days: slice
) -> np.ndarray:
    def build_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        values, observed, _ = _standardise_returns(batch, calendar)
        loadings = _fit_loadings(values, observed, factors)
        rss = ((values - loadings @ factors.T) ** 2 * observed).sum(
            axis=1, keepdims=True
        )
        precision = (observed.sum(axis=1, keepdims=True) + _PRIOR_DAYS) / (
            rss + _PRIOR_DAYS
        )
        targets = values[:, days].T @ (loadings * precision)
        grams = [
            gram.ravel()
            for gram in _weighted_gram_matrices(
                loadings, (observed[:, days] * precision).T
            )
        ]
        return np.hstack([targets, grams])

    n_factors = factors.shape[1]
    targets, grams = np.hsplit(
        sum_slices(history.rows, build_normal_equations), [n_factors]
    )
    return _solve_ridge(grams.reshape(-1, n_factors, n_factors), targets, penalty=1)


def _standardise_returns(
    batch: pa.RecordBatch, calendar: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return scaled returns (zero if missing or held out), the observed mask and symbol scales."""
    observed = align_to_calendar(batch, calendar, "hidden", 1) == 0
    values = np.where(observed, align_to_calendar(batch, calendar), 0)
    sum_squares = (values**2).sum(axis=1, keepdims=True)
    scale = np.sqrt((sum_squares + 1) / (observed.sum(axis=1, keepdims=True) + 1))
    return values / scale, observed, scale


def _fit_loadings(
    values: np.ndarray, observed: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    return _solve_ridge(
        _weighted_gram_matrices(factors, observed), values @ factors, _PRIOR_DAYS
    )


def _weighted_gram_matrices(
    rows: np.ndarray, weight_vectors: np.ndarray
) -> Iterator[np.ndarray]:
    """Lazily compute the weighted Gram matrix of ``rows`` for each weight vector."""
    return ((rows.T * weights) @ rows for weights in weight_vectors)


def _solve_ridge(
    grams: Iterable[np.ndarray], targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Solve one ridge regression for each Gram matrix and right-hand side."""
    penalty_matrix = penalty * np.eye(targets.shape[1])
    systems = zip(grams, targets, strict=True)
    return np.array(
        [np.linalg.solve(gram + penalty_matrix, target) for gram, target in systems]
    )
