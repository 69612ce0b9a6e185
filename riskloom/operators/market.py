"""Market-wide return statistics and factor models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    covar_pop,
    date_format,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sqrt,
    trunc,
    try_divide,
    var_pop,
    var_samp,
)

from riskloom.functions.numeric import is_losing, to_basis_points
from riskloom.operators.allocation import portfolio_symbols
from riskloom.operators.measures import Z_SCORE_95
from riskloom.operators.returns import filter_valid_quotes
from riskloom.operators.skew import join_lookup
from riskloom.operators.trials import trial_percentiles
from riskloom.workspace import checkpoint

_PERCENTILE_LEVELS = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def symbol_percentiles(returns: DataFrame) -> DataFrame:
    """Compute each symbol's worst, most likely and best-case daily return, and flag losers."""
    single_draws = returns.select(
        "symbol",
        to_basis_points(col("return_pct")).alias("change_bp"),
        lit(1).alias("n_draws"),
    )
    return (
        trial_percentiles(single_draws, ["symbol"])
        .withColumnRenamed("n_trials", "n_dates")
        .withColumn("is_loser", is_losing(col("p50_bp")))
    )


def approx_return_percentiles(quotes: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Approximate the return percentiles of all valid quotes by month, by year and overall.

    Group sizes grow with the market, so this uses mergeable quantile sketches with a relative rank
    error of at most ``1 / accuracy``.
    """
    period_stats = (
        filter_valid_quotes(quotes)
        .select(
            trunc("trade_date", "year").alias("year"),
            trunc("trade_date", "month").alias("month"),
            "pct_change",
        )
        .rollup("year", "month")
        .agg(
            count("*").alias("n_quotes"),
            percentile_approx(
                "pct_change", list(_PERCENTILE_LEVELS.values()), accuracy
            ).alias("spread"),
        )
    )
    period_label = coalesce(
        date_format("month", "yyyy-MM"), date_format("year", "yyyy"), lit("all")
    )
    return period_stats.select(
        period_label.alias("span_name"),
        "n_quotes",
        *(col("spread")[i].alias(label) for i, label in enumerate(_PERCENTILE_LEVELS)),
    )


def approx_portfolios_hit(
    portfolios: DataFrame,
    returns: DataFrame,
    min_drop_pct: float = 5.0,
    precision: int = 15,
) -> DataFrame:
    """Estimate, per day, how many portfolios list a symbol that fell by at least ``min_drop_pct``.

    Each symbol's portfolio IDs are aggregated into a HyperLogLog sketch with ``2 ** precision``
    registers. Merging these sketches per day avoids a fan-out join of portfolios and dates.
    """
    holder_sketches = (
        portfolio_symbols(portfolios)
        .groupBy("symbol")
        .agg(hll_sketch_agg("portfolio_id", precision).alias("holders"))
    )
    approx_count = hll_sketch_estimate(
        hll_union_agg("holders", allowDifferentLgConfigK=True)
    )
    return (
        returns.filter(col("return_pct") <= -min_drop_pct)
        .join(holder_sketches, "symbol", "left")
        .groupBy("trade_date")
        .agg(count("*").alias("n_symbols"), approx_count.alias("n_portfolios"))
    )


def market_returns(returns: DataFrame) -> DataFrame:
    """Compute ``market_pct``, the equal-weighted return of all quoted symbols, for each date."""
    return returns.groupBy("trade_date").agg(avg("return_pct").alias("market_pct"))


def market_beta(
    returns: DataFrame, index_returns: DataFrame, min_dates: int = 20
) -> DataFrame:
    """Regress each symbol's returns on ``market_pct`` for OLS alpha, beta and residual stddev.

    The index has only one row per date, so it is broadcast.
    """
    symbol_return = col("return_pct")
    market_return = col("market_pct")
    beta = try_divide(covar_pop(symbol_return, market_return), var_pop(market_return))
    residual_variance = greatest(
        var_pop(symbol_return) - beta * covar_pop(symbol_return, market_return),
        lit(0.0),
    )
    n_dates = count("*")
    return (
        returns.join(broadcast(index_returns), "trade_date")
        .groupBy("symbol")
        .agg(
            n_dates.alias("n_dates"),
            (avg(symbol_return) - beta * avg(market_return)).alias("alpha"),
            beta.alias("beta"),
            sqrt(try_divide(residual_variance * n_dates, n_dates - 2)).alias(
                "residual_stddev"
            ),
            (F.min(market_return) < F.max(market_return)).alias("market_varies"),
        )
        .filter((col("n_dates") >= min_dates) & col("market_varies"))
        .drop("market_varies")
    )


def factor_model_var(weights: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute normal value at risk with a single-factor model; symbols need not share any dates."""
    index_returns = checkpoint(market_returns(returns))
    market_variance = index_returns.agg(var_samp("market_pct")).scalar()
    weight = col("weight")
    variance = F.pow("portfolio_beta", 2) * market_variance + col("specific_variance")
    return (
        join_lookup(weights, market_beta(returns, index_returns), ["symbol"], "left")
        .groupBy("portfolio_id")
        .agg(
            F.sum(weight * col("beta")).alias("portfolio_beta"),
            F.sum(F.pow(weight * col("residual_stddev"), 2)).alias("specific_variance"),
            bool_and(col("beta").isNotNull()).alias("all_fitted"),
        )
        .filter("all_fitted")
        .withColumn("var_bp", 100 * Z_SCORE_95 * sqrt(variance))
        .drop("all_fitted")
    )
