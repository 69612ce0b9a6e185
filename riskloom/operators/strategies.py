"""Rebalancing rule evaluation: parameter sweep, walk-forward backtest and class transitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count,
    explode,
    lead,
    lit,
    map_from_entries,
    sequence,
    struct,
    trunc,
    when,
)

from riskloom.functions.numeric import has_majority_up_days, to_basis_points
from riskloom.functions.quantiles import SCENARIO_BP_QUANTILES
from riskloom.operators.allocation import equal_allocation
from riskloom.operators.book import Book
from riskloom.operators.rebalancing import (
    SELL_FRACTION,
    gainer_weight,
    loser_count,
    loser_weight,
    rebalance,
)
from riskloom.operators.resampling import symbol_risk
from riskloom.operators.returns import build_market_history, aggregate_monthly_returns
from riskloom.operators.scenarios import filter_complete_dates
from riskloom.operators.series import SeriesTable, pack, unpack
from riskloom.operators.weightings import ALL_DAYS, cases_by_weighting
from riskloom.workspace import checkpoint


def sell_fraction_sweep(
    portfolios: DataFrame,
    history: SeriesTable,
    sell_percents: Sequence[int] = (0, 25, 50, 75, 100),
) -> DataFrame:
    """Compute each portfolio's worst, most likely and best case per percentage of losers sold.

    The percentages only affect the weights, so one pass over the history covers all of them.
    """
    classified = loser_count(
        symbol_risk(equal_allocation(portfolios), history, trials=None)
    )
    book = Book.of(
        classified.select(
            "portfolio_id", "symbol", "n_symbols", "n_losers", "is_loser"
        ),
        history,
    )
    weights = {
        f"weight_{k}": when(col("is_loser"), loser_weight(percent / 100)).otherwise(
            gainer_weight(percent / 100)
        )
        for k, percent in enumerate(sell_percents)
    }
    weighted_book = book.with_positions(book.positions.withColumns(weights))
    sell_percent = lit(list(sell_percents))[col("weighting")]
    return cases_by_weighting(weighted_book, [ALL_DAYS] * len(weights)).select(
        "portfolio_id", sell_percent.alias("sell_percent"), *SCENARIO_BP_QUANTILES
    )


def walk_forward_rebalance(
    portfolios: DataFrame,
    returns: DataFrame,
    look_back_months: int = 3,
    sell_fraction: float = SELL_FRACTION,
) -> DataFrame:
    """Backtest monthly rebalancing against equal weights, using only prior months for weights."""
    history = build_market_history(returns)
    monthly_classes = (
        aggregate_monthly_returns(unpack(history.rows, return_pct="returns"))
        .withColumn("ahead", explode(sequence(lit(1), lit(look_back_months))))
        .groupBy("symbol", add_months("month_start", col("ahead")).alias("trade_date"))
        .agg((~has_majority_up_days(F.sum("n_up"), F.sum("n_dates"))).alias("is_loser"))
    )
    book = Book.of(
        _monthly_weights(portfolios, monthly_classes, sell_fraction), history
    )
    month_start = trunc("trade_date", "month")
    daily_returns = book.sum_by_date(
        rebalanced_pct=col("weight")[month_start] * col("return_pct"),
        summed_pct=col("return_pct"),
    )
    monthly_returns = (
        filter_complete_dates(daily_returns)
        .groupBy("portfolio_id", month_start.alias("month_start"))
        .agg(
            count("*").alias("n_dates"),
            F.sum(to_basis_points(col("rebalanced_pct"))).alias("rebalanced_bp"),
            F.sum(to_basis_points(col("summed_pct") / col("n_symbols"))).alias(
                "equal_bp"
            ),
        )
    )
    loser_counts = book.positions.dropDuplicates(["portfolio_id"]).select(
        "portfolio_id", explode("n_losers").alias("month_start", "n_losers")
    )
    return loser_counts.join(
        monthly_returns.hint("merge"), ["portfolio_id", "month_start"]
    )


def _monthly_weights(
    portfolios: DataFrame, monthly_classes: DataFrame, sell_fraction: float
) -> DataFrame:
    """Return positions with ``weight`` and ``n_losers`` map columns keyed by month start date."""
    class_series = SeriesTable.store(
        pack(monthly_classes, ["symbol"], losing="is_loser")
    )
    positions = equal_allocation(portfolios).select(
        "portfolio_id", "symbol", "n_symbols"
    )
    monthly = unpack(
        Book.of(positions, class_series).series_by_portfolio(), is_loser="losing"
    )
    map_cols = (
        map_from_entries(collect_list(struct("trade_date", name))).alias(name)
        for name in ("weight", "n_losers")
    )
    return (
        rebalance(monthly, sell_fraction, ["trade_date"])
        .groupBy(*positions.columns)
        .agg(*map_cols)
    )


def class_transitions(returns: DataFrame) -> DataFrame:
    """Count each month's gainers and losers by next-month class: gainer, loser or absent."""
    monthly_returns = checkpoint(aggregate_monthly_returns(returns).drop("growth"))
    last_month = monthly_returns.agg(F.max("month_start")).scalar()
    symbol_window = Window.partitionBy("symbol").orderBy("month_start")
    from_class = when(
        has_majority_up_days(col("n_up"), col("n_dates")), "gainer"
    ).otherwise("loser")
    has_next_month = lead("month_start").over(symbol_window) == add_months(
        "month_start", 1
    )
    to_class = when(has_next_month, lead(from_class).over(symbol_window)).otherwise(
        "absent"
    )
    class_window = Window.partitionBy("month_start", "from_class")
    return (
        monthly_returns.select(
            "month_start",
            from_class.alias("from_class"),
            to_class.alias("to_class"),
        )
        .groupBy("month_start", "from_class", "to_class")
        .agg(count("*").alias("n_symbols"))
        .filter(col("month_start") < last_month)
        .withColumn("share", col("n_symbols") / F.sum("n_symbols").over(class_window))
    )
