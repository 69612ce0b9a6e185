"""Build positions, one row per portfolio and symbol, from portfolio definitions and lots.

Positions exploded from a ticker list come from a single input row, so a window or array over one
portfolio's positions is bounded by that row's size. Positions derived from lots have no such bound
and are only ever aggregated.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, size, when

from riskloom.functions.numeric import is_finite
from riskloom.functions.text import ticker_symbols
from riskloom.operators.series import SeriesTable
from riskloom.operators.skew import join_lookup


def filter_funded(portfolios: DataFrame) -> DataFrame:
    """Keep portfolios with a positive ``total_amount``."""
    return portfolios.filter(col("total_amount") > 0)


def portfolio_symbols(portfolios: DataFrame) -> DataFrame:
    """Explode ticker lists into one row per portfolio and symbol, adding ``n_symbols``."""
    with_symbols = portfolios.withColumn("symbols", ticker_symbols(col("ticker_list")))
    return with_symbols.select(
        "portfolio_id",
        "total_amount",
        "symbols",
        size("symbols").cast("long").alias("n_symbols"),
    ).select(
        "portfolio_id", "total_amount", explode("symbols").alias("symbol"), "n_symbols"
    )


def count_portfolios_per_symbol(portfolios: DataFrame) -> DataFrame:
    """Count the portfolios that list each symbol."""
    return (
        portfolio_symbols(portfolios)
        .groupBy("symbol")
        .agg(count("*").alias("n_portfolios"))
    )


def equal_allocation(portfolios: DataFrame) -> DataFrame:
    """Give each symbol of a funded portfolio the same ``amount`` and ``weight``."""
    return portfolio_symbols(filter_funded(portfolios)).withColumns(
        {
            "amount": col("total_amount") / col("n_symbols"),
            "weight": 1 / col("n_symbols"),
        }
    )


def net_positions(holdings: DataFrame) -> DataFrame:
    """Sum finite lot amounts by portfolio and symbol, keeping zero and short positions."""
    return (
        holdings.filter(is_finite(col("amount")))
        .groupBy("portfolio_id", "symbol")
        .agg(count("*").alias("n_lots"), F.sum("amount").alias("amount"))
    )


def position_weights(positions: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Compute weights relative to the portfolio's ``total_amount``; they need not sum to 1."""
    totals = filter_funded(portfolios).drop("number_of_stocks", "ticker_list")
    return join_lookup(positions, totals, ["portfolio_id"]).withColumn(
        "weight", col("amount") / col("total_amount")
    )


def compute_held_weights(
    portfolios: DataFrame, holdings: DataFrame, history: SeriesTable | None = None
) -> DataFrame:
    """Compute each funded portfolio's weights and ``n_symbols`` from its actual holdings.

    If ``history`` is given, exclude portfolios that hold a symbol missing from it.
    """
    positions = net_positions(holdings).drop("n_lots")
    quoted_flag = lit(True).alias("quoted")
    flagged_positions = (
        history.select(quoted_flag).lookup(positions, "left")
        if history
        else positions.select("*", quoted_flag)
    )
    # Counting amounts rather than rows lets Spark reuse the shuffle that nets the lots.
    symbol_counts = (
        flagged_positions.groupBy("portfolio_id")
        .agg(count("amount").alias("n_symbols"), count("quoted").alias("n_quoted"))
        .filter("n_quoted = n_symbols")
        .drop("n_quoted")
    )
    return position_weights(
        positions, portfolios.join(symbol_counts, "portfolio_id")
    ).drop("amount")


def allocation_drift(portfolios: DataFrame, holdings: DataFrame) -> DataFrame:
    """Compute the trades that rebalance each funded portfolio's holdings to equal weights."""
    join_keys = ["portfolio_id", "symbol"]
    target = col("target_amount")
    held = col("held_amount")
    targets = equal_allocation(portfolios).select(
        *join_keys, col("amount").alias("target_amount")
    )
    positions = position_weights(net_positions(holdings), portfolios)
    status = (
        when(held.isNull(), "not_held")
        .when(target.isNull(), "not_listed")
        .otherwise("held")
    )
    return (
        targets.join(
            positions.select(*join_keys, col("amount").alias("held_amount")),
            join_keys,
            "full",
        )
        .select(*join_keys, status.alias("status"), target, held)
        .fillna(0.0, ["target_amount", "held_amount"])
        .withColumn("trade_amount", target - held)
    )


def with_scenario_counts(positions: DataFrame, history: SeriesTable) -> DataFrame:
    """Add each symbol's date count as ``n_scenarios``, dropping positions without history."""
    return history.select(size("dates").cast("long").alias("n_scenarios")).lookup(
        positions
    )


def filter_complete_portfolios(positions: DataFrame, *partition_cols: str) -> DataFrame:
    """Keep ticker-list portfolios that still have a row for each of their ``n_symbols`` symbols."""
    n_remaining = count("*").over(Window.partitionBy("portfolio_id", *partition_cols))
    return (
        positions.withColumn("n_left", n_remaining)
        .filter("n_left = n_symbols")
        .drop("n_left")
    )
