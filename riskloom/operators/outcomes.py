"""Compute one-day worst, most likely and best-case values from portfolio definitions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    format_string,
    inline,
    lit,
    size,
    when,
)

from riskloom.functions.arrays import named_struct
from riskloom.functions.numeric import holding_value
from riskloom.functions.quantiles import (
    SCENARIO_VALUE_QUANTILES,
    SCENARIO_BP_QUANTILES,
    collect_sorted,
)
from riskloom.functions.text import ticker_symbols
from riskloom.operators.allocation import equal_allocation
from riskloom.operators.book import Book
from riskloom.operators.rebalancing import SELL_FRACTION, rebalance
from riskloom.operators.resampling import SEED, TRIALS, portfolio_risk, symbol_risk
from riskloom.operators.scenarios import portfolio_daily_returns
from riskloom.operators.series import SeriesTable

OUTCOMES = ("worst", "most_likely", "best")

# One (outcome, dollar amount column, message template) entry per line of a portfolio's report.
_REPORT_TEMPLATES = (
    ("investment", "total_amount", "Portfolio %s has $%s invested."),
    (
        "worst",
        "worst_value",
        "In the worst case, portfolio %s is worth $%s a day later.",
    ),
    (
        "most_likely",
        "likely_value",
        "Most likely, portfolio %s is worth $%s a day later.",
    ),
    ("best", "best_value", "In the best case, portfolio %s is worth $%s a day later."),
)


def build_rebalanced_book(
    portfolios: DataFrame,
    history: SeriesTable,
    trials: int | None = TRIALS,
    seed: int = SEED,
    sell_fraction: float = SELL_FRACTION,
) -> Book:
    """Allocate equally, classify losers and gainers by their percentiles, and set ``weight``.

    A funded portfolio is excluded if any of its symbols has no history or was never sampled.
    """
    position_risk = symbol_risk(equal_allocation(portfolios), history, trials, seed)
    return Book.of(
        rebalance(position_risk, sell_fraction).drop("amount", "n_losers"), history
    )


def assess_portfolios(
    portfolios: DataFrame,
    history: SeriesTable,
    trials: int | None = TRIALS,
    seed: int = SEED,
    sell_fraction: float = SELL_FRACTION,
) -> DataFrame:
    """Rebalance the portfolios, then resample the resulting book with :func:`assess_book`."""
    book = build_rebalanced_book(portfolios, history, trials, seed, sell_fraction)
    return assess_book(book, trials, seed)


def assess_book(book: Book, trials: int | None = TRIALS, seed: int = SEED) -> DataFrame:
    """Return ``losers``, ``n_losers``, ``n_dates`` and three percentiles per rebalanced portfolio.

    ``n_dates`` and the percentiles are null if the portfolio has no complete date.
    """
    loser_summary = book.positions.groupBy("portfolio_id", "total_amount").agg(
        collect_sorted(when(col("is_loser"), col("symbol"))).alias("losers"),
        count_if("is_loser").alias("n_losers"),
    )
    risk = portfolio_risk(portfolio_daily_returns(book), trials, seed)
    return loser_summary.join(risk, "portfolio_id", "left")


def filter_with_outcomes(assessments: DataFrame) -> DataFrame:
    """Keep the portfolios that have outcomes, i.e. those with at least one complete date."""
    return assessments.filter(col("n_dates").isNotNull())


def label_outcomes(risk: DataFrame) -> DataFrame:
    """Unpivot the three percentile columns into rows of ``outcome`` and ``change_bp``."""
    id_cols = [name for name in risk.columns if name not in SCENARIO_BP_QUANTILES]
    renamed = risk.withColumnsRenamed(
        dict(zip(SCENARIO_BP_QUANTILES, OUTCOMES, strict=True))
    )
    return renamed.unpivot(id_cols, list(OUTCOMES), "outcome", "change_bp")


def holding_values(outcomes: DataFrame) -> DataFrame:
    """Add ``holding_value``, the result of applying ``change_bp`` to ``total_amount``."""
    value = holding_value(col("total_amount"), col("change_bp"))
    return outcomes.withColumn("holding_value", value)


def with_outcome_values(risk: DataFrame) -> DataFrame:
    """Add ``worst_value``, ``likely_value`` and ``best_value`` from the three percentiles."""
    return risk.withColumns(
        {
            value_col: holding_value(col("total_amount"), col(bp_col))
            for value_col, bp_col in zip(
                SCENARIO_VALUE_QUANTILES, SCENARIO_BP_QUANTILES, strict=True
            )
        }
    )


def rebalanced_outcomes(
    portfolios: DataFrame,
    history: SeriesTable,
    trials: int | None = TRIALS,
    seed: int = SEED,
    sell_fraction: float = SELL_FRACTION,
) -> DataFrame:
    """Return each rebalanced portfolio's worst, most likely and best value, one row per outcome."""
    assessments = assess_portfolios(portfolios, history, trials, seed, sell_fraction)
    return holding_values(label_outcomes(filter_with_outcomes(assessments)))


def portfolio_status(portfolios: DataFrame, assessments: DataFrame) -> DataFrame:
    """Return every portfolio with its outcomes and ``status``: ``ok`` or the first failed check."""
    status = (
        when(coalesce("total_amount", lit(0)) <= 0, "bad_amount")
        .when(size(ticker_symbols(col("ticker_list"))) == 0, "no_symbols")
        .when(col("n_losers").isNull(), "missing_history")
        .when(col("n_dates").isNull(), "no_complete_date")
        .otherwise("ok")
    )
    joined = portfolios.join(assessments.drop("total_amount"), "portfolio_id", "left")
    return with_outcome_values(joined).select(
        "portfolio_id",
        "total_amount",
        status.alias("status"),
        when(col("n_dates").isNotNull(), col("losers")).alias("losers"),
        *SCENARIO_VALUE_QUANTILES,
    )


def build_ticker_report(book: Book, assessments: DataFrame) -> DataFrame:
    """Join each ticker's percentiles and new weight to its rebalanced portfolio's outcomes."""
    outcomes = with_outcome_values(filter_with_outcomes(assessments)).select(
        "portfolio_id", "n_dates", *SCENARIO_VALUE_QUANTILES
    )
    tickers = book.positions.select(
        "portfolio_id",
        "symbol",
        "n_scenarios",
        *(col(bp_col).cast("double") for bp_col in SCENARIO_BP_QUANTILES),
        "is_loser",
        col("weight").alias("new_weight"),
        (col("weight") * col("total_amount")).alias("new_amount"),
    )
    return tickers.join(outcomes, "portfolio_id")


def report_lines(statuses: DataFrame) -> DataFrame:
    """Build four numbered report lines per ``ok`` portfolio: its investment and three outcomes."""
    lines = [
        named_struct(
            line_no=lit(line_no),
            outcome=lit(outcome),
            dollars=col(amount_col),
            line_text=format_string(template, "portfolio_id", amount_col),
        )
        for line_no, (outcome, amount_col, template) in enumerate(
            _REPORT_TEMPLATES, start=1
        )
    ]
    return (
        statuses.filter("status = 'ok'")
        .select("portfolio_id", "losers", inline(array(*lines)))
        .select("portfolio_id", "line_no", "outcome", "dollars", "losers", "line_text")
    )
