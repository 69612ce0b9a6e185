"""The rebalancing rule: sell part of each loser and split the proceeds among the gainers.

If every symbol is a loser, nothing is bought and the proceeds stay in cash, so the weights sum to
less than 1. They are never renormalised.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_if, greatest, lit, when

from riskloom.functions.numeric import is_losing
from riskloom.operators.allocation import filter_complete_portfolios

SELL_FRACTION = 0.5


def losing_symbols(risk: DataFrame) -> DataFrame:
    """Return the positions whose median daily change is zero or negative."""
    return risk.filter(is_losing(col("p50_bp")))


def gaining_symbols(risk: DataFrame) -> DataFrame:
    """Return the positions whose median daily change is positive."""
    return risk.filter(~is_losing(col("p50_bp")))


def loser_count(positions: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add ``n_losers``, keeping only portfolios with every symbol classified as loser or gainer."""
    portfolio_window = Window.partitionBy("portfolio_id", *scope)
    with_counts = positions.withColumn(
        "n_losers", count_if("is_loser").over(portfolio_window)
    )
    return filter_complete_portfolios(with_counts, *scope)


def loser_weight(sell_fraction: float) -> Column:
    return (1 - sell_fraction) / col("n_symbols")


def gainer_weight(sell_fraction: float) -> Column:
    n_gainers = greatest(col("n_symbols") - col("n_losers"), lit(1))
    return (1 + sell_fraction * col("n_losers") / n_gainers) / col("n_symbols")


def rebalance(
    positions: DataFrame,
    sell_fraction: float = SELL_FRACTION,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Compute the new ``weight`` of equally weighted positions from their ``is_loser`` flag.

    ``scope`` lists extra grouping columns, such as a month. Each group is rebalanced independently.
    """
    if not 0 <= sell_fraction <= 1:
        raise ValueError(f"sell_fraction must be between 0 and 1, not {sell_fraction}")
    weight = when(col("is_loser"), loser_weight(sell_fraction)).otherwise(
        gainer_weight(sell_fraction)
    )
    return loser_count(positions, scope).withColumn("weight", weight)


def rebalance_trades(
    positions: DataFrame, sell_fraction: float = SELL_FRACTION
) -> DataFrame:
    """Compute each position's old, traded and new dollar amounts."""
    total_amount = col("total_amount")
    return (
        rebalance(positions, sell_fraction)
        .withColumn("old_amount", total_amount / col("n_symbols"))
        .withColumn(
            "trade_amount", total_amount * (col("weight") - 1 / col("n_symbols"))
        )
        .withColumn("new_amount", col("old_amount") + col("trade_amount"))
        .withColumnRenamed("weight", "new_weight")
    )


def combine_holdings(losers: DataFrame, gainers: DataFrame) -> DataFrame:
    """Union losers and gainers into one holdings table, labelling each row with its ``side``."""
    return losers.withColumn("side", lit("loser")).unionByName(
        gainers.withColumn("side", lit("gainer"))
    )
