"""Attribute portfolio risk to individual positions.

Tail operators first find a portfolio's worst dates, then look them up in each position's series.
Operators that need every date process a portfolio as one matrix, in the task that holds its series.
Portfolios too wide for a single task are processed with their positions distributed across tasks.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    size,
    sqrt,
    struct,
    transform,
    zip_with,
)
from pyspark.sql.types import StructType

from riskloom.functions.arrays import array_mean, array_sum, evaluate_once
from riskloom.functions.numeric import BP_TOLERANCE, holding_value, to_basis_points
from riskloom.functions.quantiles import (
    WORST,
    lower_tail_values,
    nearest_rank_percentile,
    sort_non_null,
    collect_sorted,
)
from riskloom.models.matrices import map_groups, align_to_calendar
from riskloom.operators.book import Book
from riskloom.operators.returns import index_by_day, get_return_on
from riskloom.operators.scenarios import portfolio_daily_returns
from riskloom.operators.series import SeriesTable, pack
from riskloom.operators.skew import join_lookup
from riskloom.workspace import checkpoint


def sum_tail_returns(book: Book) -> DataFrame:
    """Sum each position's returns over its portfolio's worst 5 percent of days.

    ``tail`` lists those days, worst first, and ``tail_pct`` is the sum of the symbol's returns.
    """
    tails = _with_tail_returns(book, lower_tail_values(col("days"), WORST))
    return tails.withColumn("tail_pct", array_sum(array_compact("tail_returns")))


def tail_contributions(book: Book) -> DataFrame:
    """Attribute each portfolio's expected shortfall (worst 5 percent of days) to its positions."""
    n_tail = size("tail").cast("long")
    loss_bp = 0 - 100 * col("weight") * col("tail_pct") / n_tail
    return sum_tail_returns(book).select(
        "portfolio_id",
        "symbol",
        "weight",
        n_tail.alias("n_tail"),
        loss_bp.alias("loss_bp"),
    )


def worst_days(book: Book, n_days: int = 5) -> DataFrame:
    """Return each portfolio's ``n_days`` worst days and the worst contributor on each."""
    rank = col("place")
    contribution = struct(
        (col("weight") * col("return_pct")).alias("change_pct"), "symbol"
    )
    return (
        _with_tail_returns(book, F.slice("days", 1, n_days))
        .select("*", posexplode("tail_returns").alias("place", "return_pct"))
        .filter(col("return_pct").isNotNull())
        .groupBy("portfolio_id", "total_amount", rank, col("tail")[rank].alias("day"))
        .agg(F.min(contribution)["symbol"].alias("worst_symbol"))
        .select(
            "portfolio_id",
            (rank + 1).alias("place"),
            "day.trade_date",
            "day.change_bp",
            holding_value(col("total_amount"), col("day.change_bp")).alias(
                "holding_value"
            ),
            "worst_symbol",
        )
    )


def incremental_var(book: Book) -> DataFrame:
    """Compute the reduction in portfolio value at risk from selling each position for cash."""

    def compute_local(position_changes: np.ndarray, totals: np.ndarray) -> tuple:
        return _row_var_bp(totals), _row_var_bp(totals - position_changes)

    def compute_distributed(wide_book: Book) -> DataFrame:
        totals_without_position = zip_with(
            "totals", "own", lambda total, change: total - change
        )
        changes = _join_position_changes(wide_book, _totals_with_var(wide_book))
        return changes.withColumn("var_without_bp", _var_bp(totals_without_position))

    metrics = _compute_position_metrics(
        book, compute_local, compute_distributed, "var_bp long, var_without_bp long"
    )
    return metrics.withColumn("incremental_bp", col("var_bp") - col("var_without_bp"))


def diversification_benefit(book: Book) -> DataFrame:
    """Compare the sum of the positions' standalone value at risk with the portfolio's."""

    def compute_local(position_changes: np.ndarray, totals: np.ndarray) -> tuple:
        return _row_var_bp(totals), _row_var_bp(position_changes)

    def compute_distributed(wide_book: Book) -> DataFrame:
        changes = _join_position_changes(
            wide_book, _totals_with_var(wide_book).drop("totals")
        )
        return changes.withColumn("own_var_bp", _var_bp(col("own")))

    return (
        _compute_position_metrics(
            book, compute_local, compute_distributed, "var_bp long, own_var_bp long"
        )
        .groupBy("portfolio_id", "var_bp")
        .agg(F.sum("own_var_bp").alias("standalone_bp"))
        .withColumn("benefit_bp", col("standalone_bp") - col("var_bp"))
    )


def volatility_contributions(book: Book) -> DataFrame:
    """Attribute each portfolio's daily volatility to its positions; hedges contribute negatively.

    A position's contribution is its covariance with the portfolio divided by the portfolio's
    standard deviation, so contributions sum to the total. Zero-variance portfolios are omitted.
    """

    def compute_local(position_changes: np.ndarray, totals: np.ndarray) -> tuple | None:
        if totals.min() == totals.max():
            return None
        centred = totals - totals.mean()
        dof = len(totals) - 1
        volatility_bp = 100 * np.sqrt(centred @ centred / dof)
        return (
            volatility_bp,
            100**2 * (position_changes @ centred / dof) / volatility_bp,
        )

    metrics_ddl = "volatility_bp double, contribution_bp double"
    metrics = _compute_position_metrics(
        book, compute_local, _volatility_contributions_distributed, metrics_ddl
    )
    return metrics.withColumn(
        "risk_share", col("contribution_bp") / col("volatility_bp")
    )


def _volatility_contributions_distributed(book: Book) -> DataFrame:
    def subtract_mean(mean: Column) -> Column:
        return transform("totals", lambda total: total - mean)

    def covariance(col_name: str) -> Column:
        products = zip_with(col_name, "centred", lambda x, y: x * y)
        return array_sum(products) / (size("centred") - 1)

    totals = (
        _pack_daily_totals(book)
        .filter(array_min("totals") < array_max("totals"))
        .withColumn("centred", evaluate_once(array_mean(col("totals")), subtract_mean))
        .withColumn("volatility_bp", 100 * sqrt(covariance("centred")))
        .drop("totals")
    )
    contribution_bp = 100**2 * covariance("own") / col("volatility_bp")
    return _join_position_changes(book, totals).withColumn(
        "contribution_bp", contribution_bp
    )


def _with_tail_returns(book: Book, tail_expr: Column) -> DataFrame:
    """Add ``tail`` to each position: the portfolio's sorted ``days`` selected by ``tail_expr``.

    ``tail_returns`` holds the symbol's return on each of those days, or null where it is missing.
    """
    tails = checkpoint(
        portfolio_daily_returns(book)
        .groupBy("portfolio_id")
        .agg(collect_sorted(struct("change_bp", "trade_date")).alias("days"))
        .select("portfolio_id", tail_expr.alias("tail"))
    )
    positions = join_lookup(book.positions, tails, ["portfolio_id"])
    tail_returns = transform(
        "tail.trade_date",
        lambda date: get("returns", array_position("dates", date) - 1),
    )
    series = book.with_positions(positions).series()
    return series.select(*positions.columns, tail_returns.alias("tail_returns"))


def _compute_position_metrics(
    book: Book,
    compute_local: Callable[[np.ndarray, np.ndarray], tuple | None],
    compute_distributed: Callable[[Book], DataFrame],
    metrics_ddl: str,
) -> DataFrame:
    """Compute per-position metrics over each portfolio's complete dates.

    ``compute_local`` receives the weighted percent changes, one row per position, and their daily
    totals. It returns a scalar or vector for each column in ``metrics_ddl``, or None to omit the
    portfolio. ``compute_distributed`` computes the same columns for wide portfolios.
    """
    schema = StructType.fromDDL(metrics_ddl)
    metric_names = schema.names

    def compute_batch(batch: pa.RecordBatch, portfolio_slices: list[slice]) -> dict:
        returns, counts = (
            align_to_calendar(batch, None, name, 0.0) for name in ("returns", "counts")
        )
        changes = batch["weight"].to_numpy()[:, None] * returns
        n_symbols = batch["n_symbols"].to_numpy()
        metrics = np.zeros((len(metric_names), len(batch)))
        has_result = np.zeros(len(batch), dtype=bool)
        for rows in portfolio_slices:
            position_changes = changes[rows].compress(
                counts[rows].sum(axis=0) >= n_symbols[rows.start], axis=1
            )
            if position_changes.size and (
                values := compute_local(position_changes, position_changes.sum(axis=0))
            ):
                has_result[rows] = True
                for metric, value in zip(metrics, values, strict=True):
                    metric[rows] = value
        keys = {
            name: batch[name].filter(has_result) for name in ("portfolio_id", "symbol")
        }
        return keys | dict(zip(metric_names, metrics[:, has_result], strict=True))

    narrow, wide = book.split_by_width()
    batch_schema = ", ".join(
        [
            "portfolio_id long, symbol string",
            *(f"{name} double" for name in metric_names),
        ]
    )
    casts = {field.name: col(field.name).cast(field.dataType) for field in schema}
    series = narrow.with_small_counts().series_by_portfolio()
    result = map_groups(
        series, ["portfolio_id"], compute_batch, batch_schema
    ).withColumns(casts)
    return (
        result
        if wide is None
        else result.union(compute_distributed(wide).select(*result.columns))
    )


def _row_var_bp(changes_pct: np.ndarray) -> np.ndarray:
    quantile_index = math.ceil(changes_pct.shape[-1] / 20) - 1
    return -np.ceil(
        np.partition(changes_pct, quantile_index)[..., quantile_index] * 100
        - BP_TOLERANCE
    )


def _pack_daily_totals(book: Book) -> DataFrame:
    """Collect each portfolio's percent changes on its complete ``dates`` into a ``totals`` array."""
    return pack(portfolio_daily_returns(book), ["portfolio_id"], totals="change_pct")


def _totals_with_var(book: Book) -> DataFrame:
    return _pack_daily_totals(book).withColumn("var_bp", _var_bp(col("totals")))


def _join_position_changes(book: Book, portfolios: DataFrame) -> DataFrame:
    """Join each position to its portfolio's packed row, adding its weighted changes as ``own``."""
    totals = SeriesTable.store(portfolios, "portfolio_id")
    series = book.with_history(index_by_day(book.history.rows)).series()
    position_changes = transform(
        "dates", lambda date: col("weight") * coalesce(get_return_on(date), lit(0.0))
    )
    return totals.attach(series, book.n_positions, ["symbol"]).withColumn(
        "own", position_changes
    )


def _var_bp(changes_pct: Column) -> Column:
    return -to_basis_points(nearest_rank_percentile(sort_non_null(changes_pct), WORST))
