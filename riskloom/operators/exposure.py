"""Portfolio exposure, valuation and liquidity metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    last,
    least,
    lit,
    nullif,
    row_number,
    struct,
    try_divide,
    unix_date,
    when,
)

from riskloom.functions.arrays import named_struct
from riskloom.functions.numeric import finite_or_null, is_finite, is_positive
from riskloom.functions.quantiles import WORST, quantile_rank
from riskloom.operators.allocation import net_positions
from riskloom.operators.returns import deduplicate_prices
from riskloom.operators.skew import join_lookup


def book_daily_pnl(holdings: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute daily profit and loss across all lots, ranked from worst to best."""
    exposures = (
        holdings.filter(is_finite(col("amount")))
        .groupBy("symbol")
        .agg(F.sum("amount").alias("exposure"))
    )
    daily_pnl = (
        returns.join(exposures, "symbol")
        .groupBy("trade_date")
        .agg(
            count("*").alias("n_symbols"),
            F.sum("exposure").alias("exposure"),
            F.sum(col("exposure") * col("return_pct") / 100).alias("pnl"),
        )
    )
    # The unpartitioned window has only one row per date. Round so that floating-point error from
    # summation order does not break ties.
    rank_window = Window.orderBy(F.round("pnl", 6), "trade_date")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return daily_pnl.withColumn("place", row_number().over(rank_window)).withColumn(
        "in_tail", col("place") <= quantile_rank(WORST, count("*").over(full_window))
    )


def symbol_exposure(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each symbol's long and short exposure, largest holder and days to trade."""
    position = col("position")
    largest_position = F.min(struct(-F.abs(position), "portfolio_id"))
    exposures = (
        net_positions(holdings)
        .withColumn("position", F.round("amount", 2))
        .groupBy("symbol")
        .agg(
            count("*").alias("n_portfolios"),
            F.sum(greatest(position, lit(0.0))).alias("long_amount"),
            F.sum(least(position, lit(0.0))).alias("short_amount"),
            largest_position["portfolio_id"].alias("top_portfolio_id"),
        )
    )
    gross_exposure = col("long_amount") - col("short_amount")
    return exposures.join(daily_turnover(prices), "symbol", "left").withColumn(
        "days_to_trade", try_divide(gross_exposure, "daily_turnover")
    )


def daily_turnover(prices: DataFrame) -> DataFrame:
    """Compute each symbol's average daily dollar volume."""
    return (
        deduplicate_prices(prices, ["close_price", "volume"])
        .filter(is_positive(col("close_price")) & (col("volume") >= 0))
        .groupBy("symbol")
        .agg(avg(col("close_price") * col("volume")).alias("daily_turnover"))
    )


def liquidation_days(
    positions: DataFrame, prices: DataFrame, participation_rate: float = 0.1
) -> DataFrame:
    """Estimate the days to liquidate each portfolio at ``participation_rate`` of daily turnover.

    A one-day value at risk assumes liquidation within one day. ``n_untraded`` counts positions
    with no turnover, which are excluded from the other metrics.
    """
    abs_amount, days = F.abs("amount"), col("days")
    daily_capacity = nullif(col("daily_turnover") * participation_rate, lit(0.0))
    slowest_position = F.min(when(days.isNotNull(), struct(-days, "symbol")))
    return (
        join_lookup(positions, daily_turnover(prices), ["symbol"], "left")
        .withColumn("days", abs_amount / daily_capacity)
        .groupBy("portfolio_id")
        .agg(
            count_if(days.isNull()).alias("n_untraded"),
            F.max(days).alias("days_to_close"),
            slowest_position["symbol"].alias("slowest_symbol"),
            F.sum(when(days > 1, abs_amount - daily_capacity).otherwise(0.0)).alias(
                "left_after_one_day"
            ),
        )
    )


def portfolio_concentration(weights: DataFrame) -> DataFrame:
    """Compute each portfolio's net weight, gross weight and concentration metrics.

    ``effective_positions`` is the inverse Herfindahl index: the number of equally weighted
    positions that would have the same concentration.
    """
    abs_weight = F.abs("weight")
    return weights.groupBy("portfolio_id").agg(
        count("*").alias("n_positions"),
        F.sum("weight").alias("net_weight"),
        F.sum(abs_weight).alias("gross_weight"),
        F.min(struct(-abs_weight, "symbol"))["symbol"].alias("largest_symbol"),
        try_divide(F.max(abs_weight), F.sum(abs_weight)).alias("largest_share"),
        try_divide(F.pow(F.sum(abs_weight), 2), F.sum(abs_weight * abs_weight)).alias(
            "effective_positions"
        ),
    )


def mark_to_market(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Value each lot at the latest close, using the close as of its purchase date as cost basis.

    The as-of join deduplicates lots by symbol and date and unions them with the prices. Each
    symbol's window partition is then bounded by the calendar length, however many lots it has.
    """
    closes = (
        deduplicate_prices(prices, ["close_price"])
        .filter(is_positive(col("close_price")))
        .select(
            "symbol",
            unix_date("trade_date").alias("day"),
            named_struct(date=col("trade_date"), close=col("close_price")).alias(
                "price"
            ),
        )
    )
    # A lot without a date sorts before every price, so it gets a latest close but no cost basis.
    lots = holdings.withColumn("day", coalesce(unix_date("bought_on"), lit(-(2**31))))
    symbol_window = Window.partitionBy("symbol").orderBy("day", col("price").isNull())
    as_of_window = symbol_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = symbol_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    latest_price = last("price", ignorenulls=True)
    as_of_prices = (
        closes.unionByName(
            lots.select("symbol", "day").distinct(), allowMissingColumns=True
        )
        .withColumns(
            {
                "cost": latest_price.over(as_of_window),
                "last": latest_price.over(full_window),
            }
        )
        .filter(col("price").isNull())
    )
    market_value = finite_or_null(col("amount")) * col("last.close") / col("cost.close")
    return join_lookup(lots, as_of_prices, ["symbol", "day"]).select(
        "lot_id",
        "portfolio_id",
        "symbol",
        col("cost.date").alias("cost_date"),
        col("cost.close").alias("cost_close"),
        col("last.date").alias("last_date"),
        col("last.close").alias("last_close"),
        market_value.alias("market_value"),
    )
