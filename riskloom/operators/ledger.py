"""Historical portfolio performance and risk, based on lots traded at daily closing prices.

``closes`` has one positive ``close_price`` per symbol and date. A lot's share count is its amount
divided by the latest close as of its trade date. Lots without an amount, a date or an as-of close
are excluded.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lag,
    lit,
    posexplode,
    product,
    trunc,
    unix_date,
    when,
)

from riskloom.functions.numeric import is_finite
from riskloom.functions.quantiles import WORST, nearest_rank_percentile, collect_sorted
from riskloom.models.matrices import (
    as_lists,
    flatten_lists,
    to_numpy_arrays,
    map_groups,
    map_slices,
)
from riskloom.operators.book import Book
from riskloom.operators.closes import get_closes_as_of
from riskloom.operators.returns import SYMBOL_DATE_KEYS
from riskloom.operators.series import SeriesTable, pack
from riskloom.operators.skew import join_lookup
from riskloom.workspace import checkpoint

RISK_WINDOW_DAYS = 250
# The run that supplies each step's (lots, prices, history): 0 = previous run, 1 = current run.
_ATTRIBUTION_STEPS = {
    "old_var": (0, 0, 0),
    "after_history": (0, 0, 1),
    "after_prices": (0, 1, 1),
    "new_var": (1, 1, 1),
}
_NULL_DATE_SENTINEL = -(2**31)


def portfolio_performance(
    holdings: DataFrame, closes: DataFrame, trading_days: DataFrame
) -> DataFrame:
    """Compute each portfolio's market value and ``growth`` per trading day, up to the last close.

    Growth is time-weighted: each day's net cash flow is added to that day's base value, so it does
    not count as a gain or loss. Growth is unchanged on days with a base value below one dollar.
    """
    lots = _net_lots_with_cost(holdings, closes)
    first_day = lots.agg(F.min("bought_on")).scalar()
    last_day = closes.agg(F.max("trade_date")).scalar()
    days = trading_days.filter(col("trade_date").between(first_day, last_day))
    series = pack(
        _forward_fill_closes(lots, closes, days), ["symbol"], closes="close_price"
    )
    book = Book.of(_with_symbol_count(lots), SeriesTable.store(series)).unfolding(
        close_price="closes"
    )

    is_held = col("bought_on") <= col("trade_date")
    daily_totals = book.sum_by_date(
        n_lots=when(is_held, col("n_lots")),
        invested=when(is_held, col("amount")),
        market_value=when(
            is_held, col("amount") * col("close_price") / col("cost_close")
        ),
    )
    date_window = Window.partitionBy("portfolio_id").orderBy("trade_date")
    net_cash_flow = col("invested") - lag("invested", default=0).over(date_window)
    base_value = lag("market_value", default=0).over(date_window) + net_cash_flow
    factor = when(
        base_value >= 1, greatest(col("market_value") / base_value, lit(0))
    ).otherwise(1)
    return (
        daily_totals.filter("n_lots > 0")
        .withColumn("factor", factor)
        .withColumn("growth", product("factor").over(date_window))
        .drop("n_symbols", "factor")
    )


def month_end_runs(trading_days: DataFrame) -> DataFrame:
    """Return each month's last trading day as ``run_date``, along with its ``previous_run``."""
    months = trading_days.groupBy(trunc("trade_date", "month"))
    runs = months.agg(F.max("trade_date").alias("run_date")).select("run_date")
    return runs.withColumn(
        "previous_run", lag("run_date").over(Window.orderBy("run_date"))
    )


def month_end_risk_changes(
    holdings: DataFrame, closes: DataFrame, trading_days: DataFrame, runs: DataFrame
) -> DataFrame:
    """Compute each portfolio's dollar value at risk (VaR) per run and attribute its change.

    Starting from ``old_var``, the previous run's VaR, the inputs are updated one at a time: the
    250-day history, then the prices, then the lots. ``closes`` must also have ``pct_change``;
    missing returns are treated as zero. Runs are independent, so any can be computed on its own.
    """
    lots = _net_lots_with_cost(holdings, closes)
    first_day = lots.agg(F.min("bought_on")).scalar()
    runs = runs.filter(col("previous_run").isNotNull() & (col("run_date") >= first_day))
    run_days = _to_epoch_days(runs, "previous_run", "run_date")
    if not len(run_days):
        return lots.sparkSession.createDataFrame([], _run_schema("double"))
    calendar = _to_epoch_days(trading_days, "trade_date").ravel()
    start_idx, end_idx = np.searchsorted(
        calendar, [run_days.min(), run_days.max()], side="right"
    )
    calendar = calendar[max(start_idx - RISK_WINDOW_DAYS, 0) : end_idx]

    held_closes = closes.join(lots.select("symbol").distinct(), "symbol", "left_semi")
    book = Book.of(
        _with_symbol_count(lots),
        _build_run_series(held_closes, calendar, np.unique(run_days)),
    )
    narrow_book, wide_book = book.split_by_width()
    narrow_var = _replay_runs(
        narrow_book.series_by_portfolio(), calendar, run_days, in_parts=False
    )
    if wide_book is None:
        return narrow_var
    partial_pnl = _replay_runs(
        wide_book.series_by_part(), calendar, run_days, in_parts=True
    )
    pnl_aggs = (F.sum(col("sums")[name]).alias(name) for name in _ATTRIBUTION_STEPS)
    var_aggs = (
        (0 - nearest_rank_percentile(collect_sorted(name), WORST)).alias(name)
        for name in _ATTRIBUTION_STEPS
    )
    return narrow_var.unionByName(
        partial_pnl.select(
            "*", posexplode(arrays_zip(*_ATTRIBUTION_STEPS)).alias("day", "sums")
        )
        .groupBy("portfolio_id", "run_date", "day")
        .agg(F.sum("n_lots").alias("n_lots"), *pnl_aggs)
        .groupBy("portfolio_id", "run_date")
        .agg(F.max("n_lots").alias("n_lots"), *var_aggs)
    )


def _to_epoch_days(calendar: DataFrame, *date_cols: str) -> np.ndarray:
    """Collect the distinct non-null rows of ``date_cols``, sorted, as days since 1970-01-01."""
    days = (
        calendar.dropna(subset=date_cols).select(*map(unix_date, date_cols)).distinct()
    )
    return np.array(sorted(days.collect()), dtype=np.int32)


def _build_run_series(
    closes: DataFrame, calendar: np.ndarray, price_days: np.ndarray
) -> SeriesTable:
    """Build ``figures`` per symbol: returns on ``calendar``, then closes as of ``price_days``.

    The series is shared by all runs. Missing values are filled with 0.
    """

    def align_series(
        days: np.ndarray, returns: np.ndarray, prices: np.ndarray
    ) -> np.ndarray:
        indices = np.searchsorted(days, calendar).clip(max=len(days) - 1)
        as_of_prices = np.append(0.0, prices)[
            np.searchsorted(days, price_days, side="right")
        ]
        return np.append(
            np.where(days[indices] == calendar, returns[indices], 0.0), as_of_prices
        )

    def process_batch(batch: pa.RecordBatch) -> dict:
        arrays = (
            to_numpy_arrays(batch[name]) for name in ("dates", "returns", "closes")
        )
        return dict(
            symbol=batch["symbol"],
            figures=as_lists(np.array([*map(align_series, *arrays)])),
        )

    epoch_day = coalesce(unix_date("trade_date"), lit(_NULL_DATE_SENTINEL))
    closes_by_epoch_day = closes.withColumn("trade_date", epoch_day).fillna(
        0.0, "pct_change"
    )
    packed = pack(
        closes_by_epoch_day, ["symbol"], returns="pct_change", closes="close_price"
    )
    return SeriesTable.store(
        map_slices(packed, process_batch, "symbol string, figures array<double>")
    )


def _replay_runs(
    lots: DataFrame, calendar: np.ndarray, run_days: np.ndarray, in_parts: bool
) -> DataFrame:
    """Compute VaR per portfolio, run and attribution step, or partial daily P&L if ``in_parts``."""
    lot_days, price_days, history_days = (
        run_days[:, list(_ATTRIBUTION_STEPS.values())].reshape(-1, 3).T
    )
    price_indices = len(calendar) + np.searchsorted(np.unique(run_days), price_days)
    window_ends = np.searchsorted(calendar, history_days, side="right")
    window_starts = np.maximum(window_ends - RISK_WINDOW_DAYS, 0)

    def finalize_step(pnl: np.ndarray) -> pa.Array:
        if in_parts:
            return as_lists(pnl)
        quantile_idx = math.ceil(pnl.shape[1] / 20) - 1
        return pa.array(0 - np.partition(pnl, quantile_idx)[:, quantile_idx])

    def process_batch(batch: pa.RecordBatch, groups: list[slice]) -> dict:
        market_data = flatten_lists(batch["figures"]).reshape(batch.num_rows, -1)
        bought_on = batch["bought_on"].cast(pa.int32()).to_numpy()[:, None]
        shares = (batch["amount"].to_numpy() / batch["cost_close"].to_numpy())[:, None]
        exposures = np.where(
            bought_on <= lot_days, shares * market_data[:, price_indices] / 100, 0.0
        )
        step_results, group_starts = [], [rows.start for rows in groups]
        for step_indices in np.arange(len(window_ends)).reshape(len(run_days), -1):
            offset = window_starts[step_indices[0]]
            run_exposures, returns = (
                exposures[:, step_indices].T,
                market_data[:, offset : window_ends[step_indices[-1]]],
            )
            pnl = np.stack(
                [run_exposures[:, rows] @ returns[rows] for rows in groups], axis=1
            )
            windows = zip(
                pnl,
                window_starts[step_indices] - offset,
                window_ends[step_indices] - offset,
                strict=True,
            )
            step_results += [
                finalize_step(step_pnl[:, start:end])
                for step_pnl, start, end in windows
            ]
        lot_counts = (bought_on <= run_days[:, 1]) * batch["n_lots"].to_numpy()[:, None]
        return {
            "portfolio_id": batch["portfolio_id"].take(group_starts * len(run_days)),
            "run_date": pa.array(run_days[:, 1].repeat(len(groups))).cast(pa.date32()),
            "n_lots": np.add.reduceat(lot_counts, group_starts).T.ravel(),
            **{
                name: pa.concat_arrays(step_results[k :: len(_ATTRIBUTION_STEPS)])
                for k, name in enumerate(_ATTRIBUTION_STEPS)
            },
        }

    group_keys = ["portfolio_id", "part"] if in_parts else ["portfolio_id"]
    schema = _run_schema("array<double>" if in_parts else "double")
    return map_groups(lots, group_keys, process_batch, schema).filter("n_lots > 0")


def _run_schema(data_type: str) -> str:
    step_fields = ", ".join(f"{name} {data_type}" for name in _ATTRIBUTION_STEPS)
    return f"portfolio_id long, run_date date, n_lots long, {step_fields}"


def _net_lots_with_cost(holdings: DataFrame, closes: DataFrame) -> DataFrame:
    """Net valid lots by portfolio, symbol and date, and add the as-of close as ``cost_close``."""
    lots = (
        holdings.filter(is_finite(col("amount")) & col("bought_on").isNotNull())
        .groupBy("portfolio_id", "symbol", col("bought_on").alias("trade_date"))
        .agg(count("*").alias("n_lots"), F.sum("amount").alias("amount"))
    )
    cost_prices = get_closes_as_of(closes, lots).filter("close_price IS NOT NULL")
    column_renames = {"trade_date": "bought_on", "close_price": "cost_close"}
    return checkpoint(
        join_lookup(lots, cost_prices, SYMBOL_DATE_KEYS).withColumnsRenamed(
            column_renames
        )
    )


def _forward_fill_closes(
    lots: DataFrame, closes: DataFrame, days: DataFrame
) -> DataFrame:
    """Return the as-of close of every held symbol for each date in ``days``."""
    trade_date = explode(days.agg(collect_set("trade_date")).scalar()).alias(
        "trade_date"
    )
    return get_closes_as_of(
        closes, lots.select("symbol").distinct().select("symbol", trade_date)
    )


def _with_symbol_count(positions: DataFrame) -> DataFrame:
    """Add each portfolio's row count as ``n_symbols``, which ``Book`` uses to split wide ones."""
    row_counts = positions.groupBy("portfolio_id").agg(count("*").alias("n_symbols"))
    return join_lookup(positions, row_counts, ["portfolio_id"])
