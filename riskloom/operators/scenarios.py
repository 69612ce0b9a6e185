"""Historical scenarios: the effect of each past day's returns on a position or portfolio."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    try_divide,
)

from riskloom.functions.numeric import to_basis_points
from riskloom.functions.quantiles import collect_sorted
from riskloom.functions.text import scenario_key
from riskloom.operators.allocation import count_portfolios_per_symbol, portfolio_symbols
from riskloom.operators.book import Book
from riskloom.operators.series import SeriesTable
from riskloom.workspace import checkpoint


def attach_weights(book: Book) -> DataFrame:
    """Join each position's weight to every daily return of its symbol."""
    return book.position_days().select(
        "portfolio_id", "symbol", "trade_date", "n_rows", "weight", "return_pct"
    )


def symbol_contributions(book: Book) -> DataFrame:
    """Compute each position's contribution to its portfolio's return on each quoted date."""
    return attach_weights(book).select(
        "portfolio_id",
        "symbol",
        "trade_date",
        scenario_key(col("trade_date"), col("symbol")).alias("scenario_key"),
        "n_rows",
        to_basis_points(col("weight") * col("return_pct")).alias("change_bp"),
    )


def rows_per_date(book: Book) -> DataFrame:
    """Count the quotes for each portfolio's symbols on each date, including duplicates."""
    return book.sum_by_date()


def filter_complete_dates(daily_totals: DataFrame) -> DataFrame:
    """Keep the dates with at least as many quotes as the portfolio has symbols.

    This counts rows, not distinct symbols, so a duplicate quote can mask a missing one.
    :func:`scenario_counts` reports how often that happens.
    """
    return daily_totals.filter("n_rows >= n_symbols")


def portfolio_daily_returns(book: Book) -> DataFrame:
    """Compute each portfolio's ``change_pct`` and ``change_bp`` on its complete dates."""
    daily_totals = book.sum_by_date(
        ["total_amount"], change_pct=col("weight") * col("return_pct")
    )
    return filter_complete_dates(daily_totals).withColumn(
        "change_bp", to_basis_points(col("change_pct"))
    )


def scenario_count(scenarios: DataFrame, trials: int) -> DataFrame:
    """Compute each portfolio's scenario count and the expected number of draws per scenario."""
    return scenarios.groupBy("portfolio_id").agg(
        count("*").alias("n_scenarios"), (trials / count("*")).alias("sampling_rate")
    )


def scenario_counts(book: Book, trials: int) -> DataFrame:
    """Summarise each portfolio's history coverage and the resulting sampling rates."""
    is_complete = col("n_rows") >= col("n_symbols")
    aggregations = {
        "n_pairs": F.sum("n_quoted"),
        "n_dates": count("*"),
        "n_complete": count_if(is_complete),
        "n_masked": count_if(is_complete & (col("n_quoted") < col("n_symbols"))),
    }
    coverage = (
        book.sum_by_date(n_quoted=lit(1))
        .groupBy("portfolio_id")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    return (
        book.positions.select("portfolio_id", "n_symbols")
        .distinct()
        .join(coverage, "portfolio_id", "left")
        .fillna(0, list(aggregations))
        .withColumn("pair_rate", try_divide(lit(trials), "n_pairs"))
        .withColumn("date_rate", try_divide(lit(trials), "n_complete"))
    )


def most_held_symbol(portfolios: DataFrame, quotes: DataFrame) -> str | None:
    """Return the quoted symbol listed by the most portfolios, breaking ties alphabetically."""
    portfolio_counts = count_portfolios_per_symbol(portfolios).join(
        quotes.select("symbol").distinct(), "symbol"
    )
    top_row = portfolio_counts.orderBy(desc("n_portfolios"), "symbol").first()
    return top_row["symbol"] if top_row else None


def filter_symbol(
    portfolios: DataFrame, returns: DataFrame, ticker: str | None
) -> DataFrame:
    """Compute a ticker's equal-weight scenario distribution in every portfolio that lists it.

    The distribution depends only on a portfolio's symbol count, so it is computed once per size.
    """
    is_ticker = col("symbol") == lit(ticker)
    positions = checkpoint(
        portfolio_symbols(portfolios).filter(is_ticker).drop("total_amount")
    )
    portfolio_sizes = positions.select("symbol", "n_symbols").distinct()
    change_bp = to_basis_points(col("return_pct") / col("n_symbols"))
    size_window = Window.partitionBy("n_symbols")
    cumulative_count = F.sum("count").over(size_window.orderBy("change_bp"))
    distributions = SeriesTable.store(
        # Safe to broadcast: a single ticker has at most one return per date.
        portfolio_sizes.join(broadcast(returns.filter(is_ticker)), "symbol")
        .groupBy("n_symbols", change_bp.alias("change_bp"))
        .count()
        .withColumn("share", cumulative_count / F.sum("count").over(size_window))
        .groupBy("n_symbols")
        .agg(collect_sorted(struct("change_bp", "count", "share")).alias("steps"))
        .select("n_symbols", "steps.change_bp", "steps.count", "steps.share"),
        "n_symbols",
    )
    cdf_points = inline(arrays_zip("change_bp", "count", "share"))
    return distributions.scatter(positions, positions.count(), ["portfolio_id"]).select(
        "portfolio_id",
        "symbol",
        cdf_points.alias("change_bp", "n_scenarios", "cumulative_share"),
    )
