"""Data quality checks for price, quote and portfolio issues that would distort risk metrics."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lag,
    last,
    lead,
    lit,
    median,
    row_number,
    size,
    sort_array,
    try_divide,
    when,
)

from riskloom.functions.arrays import named_struct
from riskloom.functions.numeric import finite_or_null, is_positive, percent_change
from riskloom.functions.quantiles import collect_sorted
from riskloom.functions.text import split_ticker_list
from riskloom.operators.allocation import count_portfolios_per_symbol, portfolio_symbols
from riskloom.operators.book import Book
from riskloom.operators.measures import value_at_risk
from riskloom.operators.returns import (
    SYMBOL_DATE_KEYS,
    build_market_history,
    deduplicate_prices,
    filter_valid_quotes,
)
from riskloom.operators.scenarios import (
    filter_complete_dates,
    portfolio_daily_returns,
    rows_per_date,
)
from riskloom.operators.series import SeriesTable
from riskloom.sources.schemas import BAR_COLUMNS

# Scales a median absolute deviation (MAD) to the standard deviation of a normal distribution.
_MAD_TO_STDDEV = 1.4826
_MIN_DATES_TO_SCORE = 20

_STATUS_COUNT_COLUMNS = {
    "n_headers": "header",
    "n_empty": "empty",
    "n_short": "short",
    "n_bad_date": "bad_date",
    "n_no_symbol": "no_symbol",
    "n_bad_return": "bad_return",
    "n_accepted": "accepted",
}


def quote_file_audit(parsed_lines: DataFrame) -> DataFrame:
    """Count the accepted lines in each quote file, and the rejected lines by reason."""
    is_accepted = col("status") == "accepted"
    trade_date = when(is_accepted, col("trade_date"))
    partial_counts = parsed_lines.groupBy(
        "file_name", "status", when(is_accepted, col("symbol")).alias("symbol")
    ).agg(
        count("*").alias("n_lines"),
        F.min(trade_date).alias("first_date"),
        F.max(trade_date).alias("last_date"),
    )
    return partial_counts.groupBy("file_name").agg(
        F.sum("n_lines").alias("n_lines"),
        *(
            F.sum(when(col("status") == status, col("n_lines")).otherwise(0)).alias(
                name
            )
            for name, status in _STATUS_COUNT_COLUMNS.items()
        ),
        count("symbol").alias("n_symbols"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def duplicate_quotes(quotes: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Find duplicate quotes per symbol and date, which the risk jobs would sum."""
    duplicates = (
        filter_valid_quotes(quotes)
        .groupBy(*SYMBOL_DATE_KEYS)
        .agg(
            count("*").alias("n_rows"),
            F.min("pct_change").alias("min_pct"),
            F.max("pct_change").alias("max_pct"),
            (F.min("pct_change") != F.max("pct_change")).alias("conflicting"),
            F.sum("pct_change").alias("summed_pct"),
        )
        .filter("n_rows > 1")
    )
    return duplicates.join(
        count_portfolios_per_symbol(portfolios), "symbol", "left"
    ).fillna(0, "n_portfolios")


def unmatched_symbols(
    portfolios: DataFrame, holdings: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Find listed or held symbols with no history, and quoted symbols that are unused."""
    sources = {
        "n_portfolios": portfolio_symbols(portfolios),
        "n_lots": holdings,
        "n_quotes": filter_valid_quotes(quotes),
    }
    listed, held, quoted = (
        df.select("symbol", lit(name).alias("source")) for name, df in sources.items()
    )
    status = when(col("n_quotes") == 0, "no_history").when(
        col("n_portfolios") + col("n_lots") == 0, "unused"
    )
    return (
        listed.union(held)
        .union(quoted)
        .groupBy("symbol")
        .agg(*(count_if(col("source") == name).alias(name) for name in sources))
        .select("symbol", status.alias("status"), *sources)
        .filter(col("status").isNotNull())
    )


def quote_value_audit(
    quotes: DataFrame, trading_days: DataFrame, tolerance_pct: float = 0.001
) -> DataFrame:
    """Count each symbol's quotes with missing, invalid or inconsistent values."""
    numeric_columns = [*BAR_COLUMNS, "pct_change"]
    sanitised = quotes.withColumns(
        {name: finite_or_null(col(name)) for name in numeric_columns}
    )
    low = col("low_price")
    high = col("high_price")
    close = col("close_price")
    preceding_window = _symbol_date_window().rowsBetween(Window.unboundedPreceding, -1)
    daily_closes = (
        sanitised.groupBy(*SYMBOL_DATE_KEYS)
        .agg(F.max(when(close > 0, close)).alias("best_close"))
        .withColumn(
            "previous_close",
            last("best_close", ignorenulls=True).over(preceding_window),
        )
        .join(_index_trading_days(trading_days), "trade_date", "left")
    )
    implied_pct = percent_change(close, col("previous_close"))
    violations = {
        "n_missing": sum(col(name).isNull().cast("int") for name in numeric_columns)
        > 0,
        "n_bad_range": (high < low)
        | ~col("open_price").between(low, high)
        | ~close.between(low, high),
        "n_bad_sign": (close <= 0) | (col("volume") < 0),
        "n_off_calendar": col("day_no").isNull(),
        "n_return_mismatch": F.abs(col("pct_change") - implied_pct) > tolerance_pct,
    }
    return (
        sanitised.join(daily_closes, list(SYMBOL_DATE_KEYS))
        .groupBy("symbol")
        .agg(
            count("*").alias("n_rows"),
            *(
                count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
        )
    )


def quote_gaps(returns: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Find ranges of missing trading days between each symbol's consecutive observations."""
    return (
        returns.join(_index_trading_days(trading_days), "trade_date")
        .select(
            "symbol",
            lag("day_after").over(_symbol_date_window()).alias("gap_start"),
            col("day_before").alias("gap_end"),
            (col("day_no") - lag("day_no").over(_symbol_date_window()) - 1)
            .cast("long")
            .alias("n_days"),
        )
        .filter("n_days > 0")
    )


def stale_price_runs(returns: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of exactly zero returns, which understate risk and classify a symbol as a loser."""
    running_nonzero_count = count_if(col("return_pct") != 0).over(_symbol_date_window())
    is_last = lead("trade_date").over(_symbol_date_window()).isNull()
    return (
        returns.withColumns({"run_no": running_nonzero_count, "is_last": is_last})
        .filter("return_pct = 0")
        .groupBy("symbol", "run_no")
        .agg(
            F.min("trade_date").alias("run_start"),
            F.max("trade_date").alias("run_end"),
            count("*").alias("n_days"),
            bool_or("is_last").alias("ongoing"),
        )
        .filter(col("n_days") >= min_days)
        .drop("run_no")
    )


def return_outliers(returns: DataFrame, z_threshold: float = 6.0) -> DataFrame:
    """Find returns more than ``z_threshold`` robust standard deviations from the symbol median."""
    scored = _with_robust_z_scores(returns.select(*SYMBOL_DATE_KEYS, "return_pct"))
    return scored.filter(F.abs("score") > z_threshold)


def clean_returns(returns: DataFrame, z_threshold: float = 6.0) -> DataFrame:
    """Average duplicate quotes instead of summing them, then remove outliers."""
    averaged_columns = {
        "return_pct": col("return_pct") / col("n_rows"),
        "n_rows": lit(1),
    }
    scored = _with_robust_z_scores(returns.withColumns(averaged_columns))
    return scored.filter(col("score").isNull() | (F.abs("score") <= z_threshold)).drop(
        "score"
    )


def dirty_quote_impact(
    portfolios: DataFrame, holdings: DataFrame, returns: DataFrame
) -> DataFrame:
    """Compare each portfolio's 95 percent risk metrics before and after :func:`clean_returns`.

    An outlier can be a real crash, so this flags portfolios to review, not which value is correct.
    """
    metrics = ["n_dates", "var_bp", "shortfall_bp"]

    def compute_risk(history: DataFrame, prefix: str) -> DataFrame:
        portfolio_returns = portfolio_daily_returns(
            Book.held(portfolios, holdings, build_market_history(history))
        )
        prefixed_columns = (col(metric).alias(prefix + metric) for metric in metrics)
        return value_at_risk(portfolio_returns, [95]).select(
            "portfolio_id", *prefixed_columns
        )

    return compute_risk(returns, "").join(
        compute_risk(clean_returns(returns), "clean_"), "portfolio_id", "left"
    )


def adjustment_events(prices: DataFrame, tolerance_pct: float = 0.1) -> DataFrame:
    """Detect splits and dividends as days when the close and adjusted close returns diverge."""
    close_pct = col("close_pct")
    adjusted_pct = col("adjusted_pct")

    def daily_change_pct(name: str) -> Column:
        return percent_change(col(name), lag(name).over(_symbol_date_window()))

    return (
        deduplicate_prices(prices, ["close_price", "adj_close"])
        .filter(is_positive(col("close_price")) & is_positive(col("adj_close")))
        .select(
            *SYMBOL_DATE_KEYS,
            daily_change_pct("close_price").alias("close_pct"),
            daily_change_pct("adj_close").alias("adjusted_pct"),
        )
        .filter(F.abs(close_pct - adjusted_pct) > tolerance_pct)
        .withColumn("ratio", try_divide(100 + adjusted_pct, 100 + close_pct))
    )


def validate_portfolios(portfolios: DataFrame, history: SeriesTable) -> DataFrame:
    """Return one row per portfolio and issue that would cause missing or unreliable results.

    ``symbols`` lists the affected symbols, if the issue has any.
    """
    book = Book.listed(portfolios, history)
    max_rows_per_date = col("most_rows")
    symbol = col("symbol")
    history_issues = (
        history.select(array_max("counts").alias("most_rows"))
        .lookup(book.positions, "left")
        .groupBy("portfolio_id")
        .agg(
            collect_sorted(when(max_rows_per_date.isNull(), symbol)).alias("unquoted"),
            collect_sorted(when(max_rows_per_date > 1, symbol)).alias("duplicated"),
        )
    )
    complete_date_counts = (
        filter_complete_dates(rows_per_date(book)).groupBy("portfolio_id").count()
    )

    tickers = col("entries")
    n_symbols = size(array_distinct(tickers))
    duplicate_tickers = array_distinct(
        F.filter(tickers, lambda ticker, i: ticker == get(tickers, i - 1))
    )
    issues = [
        _validation_issue("bad_amount", coalesce("total_amount", lit(0)) <= 0),
        _validation_issue("no_symbols", n_symbols == 0),
        _validation_issue(
            "count_mismatch", ~col("number_of_stocks").eqNullSafe(n_symbols)
        ),
        _validation_issue(
            "repeated_symbol", size(duplicate_tickers) > 0, duplicate_tickers
        ),
        _validation_issue("missing_history", size("unquoted") > 0, col("unquoted")),
        _validation_issue(
            "duplicate_quotes", size("duplicated") > 0, col("duplicated")
        ),
        _validation_issue("no_complete_date", (n_symbols > 0) & col("count").isNull()),
    ]
    return (
        portfolios.withColumn(
            "entries", sort_array(split_ticker_list(col("ticker_list")))
        )
        .join(history_issues, "portfolio_id", "left")
        .join(complete_date_counts, "portfolio_id", "left")
        .select("portfolio_id", inline(array_compact(array(*issues))))
    )


def _with_robust_z_scores(returns: DataFrame) -> DataFrame:
    """Add a robust z-score as ``score``; null if the symbol has too few returns or a zero MAD."""
    symbol_window = Window.partitionBy("symbol")
    deviation = col("distance")
    centred_return = col("return_pct") - median("return_pct").over(symbol_window)
    has_enough_dates = count("*").over(symbol_window) >= _MIN_DATES_TO_SCORE
    score = try_divide(
        deviation, _MAD_TO_STDDEV * median(F.abs(deviation)).over(symbol_window)
    )
    with_deviation = returns.withColumn(
        "distance", when(has_enough_dates, centred_return)
    )
    return with_deviation.withColumn("score", score).drop("distance")


def _validation_issue(
    problem: str, condition: Column, symbols: Column | None = None
) -> Column:
    affected_symbols = array().cast("array<string>") if symbols is None else symbols
    return when(condition, named_struct(problem=lit(problem), symbols=affected_symbols))


def _symbol_date_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("trade_date")


def _index_trading_days(trading_days: DataFrame) -> DataFrame:
    """Number the trading days and add the previous and next day. Broadcast: one row per date."""
    date_window = Window.orderBy("trade_date")
    return broadcast(
        trading_days.select(
            "trade_date",
            row_number().over(date_window).alias("day_no"),
            lag("trade_date").over(date_window).alias("day_before"),
            lead("trade_date").over(date_window).alias("day_after"),
        )
    )
