"""Apply the rebalancing rule month by month, carrying holdings forward.

Daily returns are first aggregated to one growth factor and gain flag per symbol and month. Each
month depends on the previous one, so a portfolio is computed as a fold over its symbols' monthly
moves. Portfolios too wide for one task are pre-aggregated in chunks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    first,
    inline,
    lit,
    map_from_entries,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from riskloom.functions.arrays import array_sum, evaluate_once, named_struct
from riskloom.functions.numeric import has_majority_up_days
from riskloom.functions.quantiles import collect_sorted
from riskloom.models.matrices import map_groups, to_padded_matrix
from riskloom.operators.allocation import equal_allocation
from riskloom.operators.book import Book
from riskloom.operators.rebalancing import SELL_FRACTION
from riskloom.operators.returns import aggregate_monthly_returns
from riskloom.operators.series import SeriesTable
from riskloom.workspace import checkpoint

_MONTH_END_SCHEMA = "month_start date, n_losers long, cash double, total_value double, hold_value double"
_FLOW_NAMES = ("sold", "held", "untraded", "n_quoted")
_SYMBOLS_PER_CHUNK = 1000


def compounded_rebalancing(
    portfolios: DataFrame, returns: DataFrame, sell_fraction: float = SELL_FRACTION
) -> DataFrame:
    """Compute each portfolio's monthly post-trade cash and value, and its buy-and-hold value."""
    narrow, wide = Book.of(
        equal_allocation(portfolios), _build_monthly_series(returns)
    ).split_by_width()
    month_ends = _compound_narrow_portfolios(narrow, sell_fraction)
    return (
        month_ends
        if wide is None
        else month_ends.unionByName(_compound_wide_portfolios(wide, sell_fraction))
    )


def _compound_narrow_portfolios(book: Book, sell_fraction: float) -> DataFrame:
    portfolio_series = (
        book.series_by_portfolio()
        .groupBy("portfolio_id", "n_symbols")
        .agg(
            first("amount").alias("amount"),
            first("months").alias("months"),
            collect_sorted(struct("symbol", "growths", "gains")).alias("symbols"),
        )
        .where(size("symbols") == col("n_symbols"))
    )

    def build_month(start: Column, index: Column) -> Column:
        moves = transform(
            "symbols",
            lambda series: named_struct(
                growth=series["growths"][index], gains=series["gains"][index]
            ),
        )
        n_gainers = size(F.filter("symbols", lambda series: series["gains"][index]))
        return named_struct(start=start, moves=moves, n_gainers=n_gainers)

    initial_amounts = array_repeat("amount", size("symbols"))
    empty_month_ends = array().cast(f"array<struct<{_MONTH_END_SCHEMA}>>")
    final_state = aggregate(
        transform("months", build_month),
        named_struct(
            amounts=initial_amounts,
            untraded=initial_amounts,
            cash=lit(0.0),
            ends=empty_month_ends,
        ),
        lambda state, month: _rebalance_month(state, month, sell_fraction),
    )
    return portfolio_series.select("portfolio_id", inline(final_state["ends"]))


def _rebalance_month(state: Column, month: Column, sell_fraction: float) -> Column:
    """Apply one month's growth, sell a fraction of each loser and reinvest in the gainers."""
    moves = month["moves"]
    n_gainers = month["n_gainers"]

    def compute_proceeds(amount: Column, move: Column) -> Column:
        return when(move["gains"], 0.0).otherwise(
            amount * move["growth"] * sell_fraction
        )

    def reinvest(available_cash: Column) -> Column:
        def rebalance_position(amount: Column, move: Column) -> Column:
            pre_trade_amount = amount * move["growth"]
            post_buy_amount = pre_trade_amount + available_cash / n_gainers
            return when(move["gains"], post_buy_amount).otherwise(
                pre_trade_amount * (1 - sell_fraction)
            )

        amounts = zip_with(state["amounts"], moves, rebalance_position)
        untraded = zip_with(
            state["untraded"], moves, lambda amount, move: amount * move["growth"]
        )
        cash = when(n_gainers > 0, 0.0).otherwise(available_cash)
        month_end = named_struct(
            month_start=month["start"],
            n_losers=col("n_symbols") - n_gainers,
            cash=cash,
            total_value=cash + array_sum(amounts),
            hold_value=array_sum(untraded),
        )
        month_ends = array_append(state["ends"], month_end)
        return named_struct(
            amounts=amounts, untraded=untraded, cash=cash, ends=month_ends
        )

    return evaluate_once(
        state["cash"] + array_sum(zip_with(state["amounts"], moves, compute_proceeds)),
        reinvest,
    )


def _compound_wide_portfolios(book: Book, sell_fraction: float) -> DataFrame:
    """Rebalance portfolios of any width without collecting all their symbols in one task.

    Money is invested in tranches of an equal amount per symbol, indexed by ``stake``: all symbols
    receive the first, and each month's gainers receive another. A tranche's per-dollar value and
    sale proceeds in each later month are additive across symbols. Only the tranche sizes depend on
    each other, and they are derived from those sums.
    """

    def compute_chunk_flows(batch: pa.RecordBatch, chunks: list[slice]) -> dict:
        growths, gains = (
            to_padded_matrix(batch[name])[0] for name in ("growths", "gains")
        )
        month_indices, tranche_indices = np.tril_indices(
            growths.shape[1], 1, growths.shape[1] + 1
        )
        flows = np.hstack(
            [
                _compute_flows(growths[rows], gains[rows], sell_fraction)
                for rows in chunks
            ]
        )
        chunk_starts = np.repeat([rows.start for rows in chunks], len(month_indices))
        return {
            **{
                name: batch[name].take(chunk_starts)
                for name in ("portfolio_id", "n_symbols", "amount")
            },
            "month_start": batch["months"][0].values.take(
                np.tile(month_indices, len(chunks))
            ),
            "stake": np.tile(tranche_indices, len(chunks)),
            **dict(zip(_FLOW_NAMES, flows, strict=True)),
        }

    def compute_month_ends(flow_totals: pa.Table) -> pa.Table:
        pdf = flow_totals.sort_by("stake").to_pandas()
        tranche_sizes = [pdf.amount[0]]
        cash = 0.0
        month_ends = []
        for start, month in pdf.groupby("month_start"):
            n_gainers = round(month.held.iloc[-1])
            cash += month.sold.iloc[:-1] @ tranche_sizes
            tranche_sizes.append(cash / n_gainers if n_gainers else 0.0)
            cash = 0.0 if n_gainers else cash
            values = (
                cash,
                cash + month.held @ tranche_sizes,
                month.untraded @ tranche_sizes,
            )
            month_ends.append(
                (pdf.portfolio_id[0], start, pdf.n_symbols[0] - n_gainers, *values)
            )
        return pa.table(
            list(map(list, zip(*month_ends, strict=True))), names=output_schema.names
        )

    output_schema = StructType.fromDDL(f"portfolio_id long, {_MONTH_END_SCHEMA}")
    keys_ddl = (
        "portfolio_id long, n_symbols long, amount double, month_start date, stake long"
    )
    chunk_id = pmod(xxhash64("symbol"), ceil(col("n_symbols") / _SYMBOLS_PER_CHUNK))
    chunk_keys = ["portfolio_id", "part"]
    moves = book.history.select("months", "growths", col("gains").cast("array<byte>"))
    series = moves.gather(
        book.positions.withColumn("part", chunk_id), book.n_positions, chunk_keys
    )
    return (
        map_groups(
            series,
            chunk_keys,
            compute_chunk_flows,
            ", ".join([keys_ddl, *(f"{name} double" for name in _FLOW_NAMES)]),
        )
        .groupBy(*StructType.fromDDL(keys_ddl).names)
        .agg(*(F.sum(name).alias(name) for name in _FLOW_NAMES))
        .where("n_quoted = n_symbols")
        .groupBy("portfolio_id")
        .applyInArrow(compute_month_ends, output_schema)
    )


def _compute_flows(
    growths: np.ndarray, gains: np.ndarray, sell_fraction: float
) -> np.ndarray:
    """Sum flows over symbols: a row per ``_FLOW_NAMES`` entry, a column per month and open tranche."""
    held = np.ones((len(growths), 1))
    monthly_flows = []
    for growth, is_gainer, untraded in zip(
        growths.T, gains.T, growths.cumprod(axis=1).sum(axis=0)
    ):
        pre_sale = np.column_stack([held * growth[:, None], is_gainer])
        sold = pre_sale * sell_fraction * (1 - is_gainer[:, None])
        held = pre_sale - sold
        is_first_tranche = np.arange(pre_sale.shape[1]) == 0
        n_quoted = np.full(len(is_first_tranche), len(growths))
        monthly_flows.append(
            [sold.sum(axis=0), held.sum(axis=0), untraded * is_first_tranche, n_quoted]
        )
    return np.hstack(monthly_flows)


def _build_monthly_series(returns: DataFrame) -> SeriesTable:
    """Build each symbol's growth factor and gain flag for every month in the market calendar.

    In a month without returns, a symbol has a growth factor of 1 and counts as a loser.
    """
    monthly_returns = checkpoint(aggregate_monthly_returns(returns))
    calendar = monthly_returns.agg(sort_array(collect_set("month_start"))).scalar()
    move = named_struct(
        growth=col("growth"), gains=has_majority_up_days(col("n_up"), col("n_dates"))
    )

    def build_monthly_array(field: str, default: float | bool) -> Column:
        return transform(
            "months",
            lambda start: coalesce(col("by_month")[start][field], lit(default)),
        )

    return SeriesTable.store(
        monthly_returns.groupBy("symbol")
        .agg(
            map_from_entries(collect_list(struct("month_start", move))).alias(
                "by_month"
            )
        )
        .withColumn("months", calendar)
        .withColumns(
            {
                "growths": build_monthly_array("growth", 1.0),
                "gains": build_monthly_array("gains", False),
            }
        )
        .drop("by_month")
    )
