"""Risk measures over user-specified historical periods.

Periods are query parameters rather than market data, and the output grows with each one. They are
processed in bounded batches, each passed as a single array that is used to slice every symbol's
packed series without a join.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    transform,
    unix_date,
    when,
    xxhash64,
)

from riskloom.functions.arrays import evaluate_once
from riskloom.functions.numeric import (
    growth_factor,
    holding_value,
    is_losing,
    to_basis_points,
)
from riskloom.functions.quantiles import (
    SCENARIO_VALUE_QUANTILES,
    SCENARIO_BP_QUANTILES,
    LIKELY,
    nearest_rank_percentile,
    sort_non_null,
    collect_sorted,
)
from riskloom.operators.allocation import equal_allocation
from riskloom.operators.book import Book
from riskloom.operators.rebalancing import rebalance
from riskloom.operators.returns import build_market_history
from riskloom.operators.series import SeriesTable
from riskloom.operators.weightings import cases_by_weighting
from riskloom.workspace import checkpoint

PERIODS_PER_PASS = 16
_REPLAYS_PER_PASS = 16_384
_UNBOUNDED_DAY = 2**31 - 1


class Period(NamedTuple):
    """An inclusive date range, expressed in days since 1970-01-01."""

    period_id: int
    first_day: int
    last_day: int


def iter_period_batches(
    periods: DataFrame, batch_size: int = PERIODS_PER_PASS
) -> Iterator[list[Period]]:
    """Yield periods in batches of up to ``batch_size``. A null start or end date is unbounded."""
    rows = _to_epoch_day_bounds(periods).toLocalIterator()
    while batch := [Period(*row) for row in islice(rows, batch_size)]:
        yield batch


def get_bounding_period(periods: DataFrame) -> Period:
    """Return the smallest period that covers all of ``periods``, which must not be empty."""
    return Period(
        *_to_epoch_day_bounds(periods)
        .agg(lit(0), F.min("first_day"), F.max("last_day"))
        .first()
    )


def filter_to_period_bounds(df: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Filter to the overall date range of ``periods``, using predicates that can be pushed down."""
    first_day = min(period.first_day for period in periods)
    last_day = max(period.last_day for period in periods)
    if first_day > -_UNBOUNDED_DAY:
        df = df.filter(col("trade_date") >= date_from_unix_date(lit(first_day)))
    if last_day < _UNBOUNDED_DAY:
        df = df.filter(col("trade_date") <= date_from_unix_date(lit(last_day)))
    return df


def outcomes_by_period(
    portfolios: DataFrame, returns: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Compute exact (unsampled) rebalanced outcomes, classifying losers separately per period.

    Periods differ only in their weights and dates, so a single pass over the history covers all of
    them, with one sum per period.
    """
    history = build_market_history(
        filter_to_period_bounds(returns, periods), equal_allocation(portfolios)
    )
    book = Book.of(_weights_by_period(portfolios, history, periods), history)
    day_ranges = [(period.first_day, period.last_day) for period in periods]
    period_idx = col("weighting")
    outcome_values = (
        holding_value(col("total_amount"), col(bp_col)).alias(value_col)
        for value_col, bp_col in zip(
            SCENARIO_VALUE_QUANTILES, SCENARIO_BP_QUANTILES, strict=True
        )
    )
    return cases_by_weighting(book, day_ranges, ["total_amount", "n_losers"]).select(
        _periods_to_array_literal(periods)["period_id"][period_idx].alias("period_id"),
        "portfolio_id",
        col("n_losers")[period_idx].alias("n_losers"),
        "n_dates",
        *outcome_values,
    )


def stress_replay(
    positions: DataFrame, history: SeriesTable, periods: DataFrame
) -> DataFrame:
    """Compute each portfolio's buy-and-hold value at the end of each period.

    The periods are counted eagerly, then passed to tasks as one array via a scalar subquery, so the
    query plan does not grow with their number. Extra passes are needed only from about 16,000 up.
    """
    n_passes = periods.count() // _REPLAYS_PER_PASS + 1

    def replay_bucket(bucket: int) -> DataFrame:
        bucket_periods = _to_epoch_day_bounds(periods).filter(
            pmod(xxhash64("period_id"), n_passes) == bucket
        )
        return _replay_periods(
            positions, history, bucket_periods.agg(collect_sorted(struct("*"))).scalar()
        )

    result = replay_bucket(0)
    for bucket in range(1, n_passes):
        result = checkpoint(result).union(replay_bucket(bucket))
    return result


def _to_epoch_day_bounds(periods: DataFrame) -> DataFrame:
    return periods.select(
        "period_id",
        coalesce(unix_date("start_date"), lit(-_UNBOUNDED_DAY)).alias("first_day"),
        coalesce(unix_date("end_date"), lit(_UNBOUNDED_DAY)).alias("last_day"),
    )


def _weights_by_period(
    portfolios: DataFrame, history: SeriesTable, periods: Sequence[Period]
) -> DataFrame:
    """Compute each position's ``weight_K`` for period K and its portfolio's ``n_losers`` array.

    Both are null for a period in which any of the portfolio's symbols has no returns.
    """
    medians = _aggregate_by_period(
        history,
        _periods_to_array_literal(periods),
        lambda returns: nearest_rank_percentile(sort_non_null(returns), LIKELY),
    )
    position_keys = ["portfolio_id", "symbol", "n_symbols", "total_amount"]
    classified_positions = (
        Book.of(equal_allocation(portfolios), medians)
        .series_by_portfolio()
        .select(*position_keys, posexplode("figures").alias("period_no", "median"))
        .filter(col("median").isNotNull())
        .withColumn(
            "is_loser", is_losing(to_basis_points(col("median") / col("n_symbols")))
        )
    )

    def pivot_by_period(col_name: str) -> list[Column]:
        return [
            F.max(when(col("period_no") == k, col(col_name)))
            for k in range(len(periods))
        ]

    weights = (
        weight.alias(f"weight_{k}")
        for k, weight in enumerate(pivot_by_period("weight"))
    )
    n_losers = array(*pivot_by_period("n_losers")).alias("n_losers")
    return (
        rebalance(classified_positions, scope=["period_no"])
        .groupBy(*position_keys)
        .agg(n_losers, *weights)
    )


def _replay_periods(
    positions: DataFrame, history: SeriesTable, periods: Column
) -> DataFrame:
    def compound_returns(returns: Column) -> Column:
        return aggregate(
            returns, lit(1.0), lambda acc, change: acc * growth_factor(change)
        )

    growth_factors = _aggregate_by_period(history, periods, compound_returns)
    growth = col("figures")[col("period_no")]
    return (
        growth_factors.lookup(positions, "left")
        .withColumn("periods", periods)
        .select("*", posexplode("periods.period_id").alias("period_no", "period_id"))
        .groupBy("period_id", "portfolio_id")
        .agg(
            F.sum("amount").alias("start_value"),
            F.sum(col("amount") * coalesce(growth, lit(1.0))).alias("end_value"),
            count_if(growth.isNull()).alias("n_unquoted"),
        )
    )


def _periods_to_array_literal(periods: Sequence[Period]) -> Column:
    structs = (struct(*map(lit, period)) for period in periods)
    return array(*structs).cast(
        "array<struct<period_id long, first_day int, last_day int>>"
    )


def _aggregate_by_period(
    history: SeriesTable, periods: Column, agg_func: Callable[[Column], Column]
) -> SeriesTable:
    """Apply ``agg_func`` to each symbol's returns per period, as ``figures`` (null if no returns)."""

    def aggregate_period(period: Column) -> Column:
        start_idx = size(
            F.filter("dates", lambda date: unix_date(date) < period["first_day"])
        )
        end_idx = size(
            F.filter("dates", lambda date: unix_date(date) <= period["last_day"])
        )
        period_returns = F.slice(
            F.slice("returns", 1, end_idx), start_idx + 1, size("returns")
        )
        return evaluate_once(
            period_returns, lambda returns: when(size(returns) > 0, agg_func(returns))
        )

    aggregates = transform("periods", aggregate_period).alias("figures")
    return SeriesTable.store(
        history.rows.withColumn("periods", periods).select("symbol", aggregates)
    )
