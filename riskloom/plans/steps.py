"""Query plans that expose intermediate pipeline stages, for tracing a result back to its source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.functions import numeric, text
from riskloom.operators import (
    allocation,
    outcomes,
    rebalancing,
    resampling,
    returns,
    scenarios,
)
from riskloom.operators.book import Book
from riskloom.operators.resampling import SEED, TRIALS
from riskloom.operators.trials import resample_dates, trial_percentiles
from riskloom.plans import inputs
from riskloom.sources import lines, price_files, quote_files
from riskloom.sources.tables import read_table, read_tables


def drop_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote file lines with headers removed."""
    return lines.drop_headers(read_table(spark, data_dir, "quote_lines"))


def project_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the date, symbol and return from each valid quote line."""
    parsed_df = quote_files.parse_quote_lines(
        read_table(spark, data_dir, "quote_lines")
    )
    return quote_files.project_returns(parsed_df)


def tag_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each price file line with the symbol derived from its file name."""
    return price_files.tag_symbol(read_table(spark, data_dir, "price_lines"))


def drop_first_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored closes that have a previous close."""
    closes = returns.get_stored_closes(read_table(spark, data_dir, "daily_prices"))
    return returns.drop_first_observation(returns.with_returns(closes)).drop(
        "pct_change"
    )


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily percent change from the stored prices."""
    return returns.daily_returns(
        returns.get_stored_closes(read_table(spark, data_dir, "daily_prices"))
    )


def adjusted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns from adjusted closes, so splits and dividends do not count as losses."""
    closes = returns.get_stored_closes(
        read_table(spark, data_dir, "daily_prices"), "adj_close"
    )
    return returns.daily_returns(closes).select("symbol", "trade_date", "pct_change")


def preview_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten valid quotes."""
    return returns.preview(read_table(spark, data_dir, "daily_quotes"))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five valid records from the quote files."""
    return returns.preview(project_returns(spark, data_dir), n_rows=5)


def to_basis_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each symbol's daily return to integer basis points."""
    change_bp = numeric.to_basis_points(col("return_pct")).alias("change_bp")
    return inputs.returns(spark, data_dir).select("symbol", "trade_date", change_bp)


def scenario_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each composite scenario key with the date and symbol parsed back from it."""
    key = text.scenario_key(col("trade_date"), col("symbol"))
    keyed_df = inputs.returns(spark, data_dir).select(
        key.alias("scenario_key"), text.split_scenario_key(key).alias("parts")
    )
    return keyed_df.select("scenario_key", "parts.*")


def portfolio_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each portfolio's ticker list into rows."""
    return allocation.portfolio_symbols(inputs.portfolios(spark, data_dir)).drop(
        "total_amount"
    )


def equal_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each portfolio's total amount equally across its listed symbols."""
    return allocation.equal_allocation(inputs.portfolios(spark, data_dir)).drop(
        "total_amount"
    )


def position_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net each portfolio's lots by symbol and compute weights relative to its stated total."""
    portfolios, holdings = read_tables(spark, data_dir, "portfolios", "holdings")
    weights = allocation.position_weights(
        allocation.net_positions(holdings), portfolios
    )
    return weights.select("portfolio_id", "symbol", "n_lots", "amount", "weight")


def attach_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each held position's weight to its symbol's daily returns."""
    return scenarios.attach_weights(_load_unfiltered_book(spark, data_dir))


def symbol_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each position's contribution to its portfolio's daily return."""
    return scenarios.symbol_contributions(_load_unfiltered_book(spark, data_dir))


def rows_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the quotes for listed symbols per portfolio and date."""
    return scenarios.rows_per_date(
        Book.listed(*inputs.load_portfolios_and_history(spark, data_dir))
    )


def complete_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which a portfolio has at least as many quotes as listed symbols."""
    complete_df = scenarios.filter_complete_dates(rows_per_date(spark, data_dir))
    return complete_df.select("portfolio_id", "trade_date")


def portfolio_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each held portfolio's daily returns on its complete dates."""
    daily_returns_df = inputs.load_held_daily_returns(spark, data_dir)
    return daily_returns_df.select("portfolio_id", "trade_date", "n_rows", "change_bp")


def scenario_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held portfolio's number of complete dates and their sampling rate."""
    return scenarios.scenario_count(
        inputs.load_held_daily_returns(spark, data_dir), TRIALS
    )


def scenario_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each ticker list's history coverage and the sampling rate at each stage."""
    book = Book.listed(*inputs.load_portfolios_and_history(spark, data_dir))
    return scenarios.scenario_counts(book, TRIALS)


def filter_symbol(
    spark: SparkSession, data_dir: str, ticker: str | None = None
) -> DataFrame:
    """Return weighted scenarios per portfolio listing ``ticker`` (default: the most held symbol)."""
    portfolios, quotes = read_tables(spark, data_dir, "portfolios", "daily_quotes")
    if ticker is None:
        ticker = scenarios.most_held_symbol(
            portfolios, returns.filter_valid_quotes(quotes)
        )
    return scenarios.filter_symbol(portfolios, returns.symbol_returns(quotes), ticker)


def trial_count(
    spark: SparkSession, data_dir: str, trials: int = TRIALS, seed: int = SEED
) -> DataFrame:
    """Return the number of trials allocated to each of a portfolio's listed symbols."""
    portfolios, history = inputs.load_portfolios_and_history(spark, data_dir)
    trial_counts = resampling.trial_count(
        allocation.portfolio_symbols(portfolios), history, trials, seed
    )
    return trial_counts.select("portfolio_id", "symbol", "n_trials")


def portfolio_percentiles(
    spark: SparkSession, data_dir: str, trials: int = TRIALS, seed: int = SEED
) -> DataFrame:
    """Compute the 5th, 50th and 95th percentiles of each held portfolio's resampled returns."""
    samples_df = resample_dates(
        inputs.load_held_daily_returns(spark, data_dir), trials, seed
    )
    return trial_percentiles(samples_df, ["portfolio_id"])


def losing_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed symbols whose median contribution is zero or negative."""
    losers = rebalancing.losing_symbols(_load_symbol_risk(spark, data_dir))
    return losers.select("portfolio_id", "symbol", "p50_bp")


def gaining_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed symbols whose median contribution is positive."""
    gainers = rebalancing.gaining_symbols(_load_symbol_risk(spark, data_dir))
    return gainers.select("portfolio_id", "symbol", "p50_bp")


def loser_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the losing symbols in each portfolio."""
    counts_df = rebalancing.loser_count(_load_symbol_risk(spark, data_dir))
    return counts_df.select("portfolio_id", "n_symbols", "n_losers").distinct()


def rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listed symbol's weight after rebalancing."""
    weights = rebalancing.rebalance(_load_symbol_risk(spark, data_dir))
    return weights.select("portfolio_id", "symbol", "is_loser", "weight")


def combine_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the rebalanced dollar amounts of losers and gainers."""
    trades = rebalancing.rebalance_trades(_load_symbol_risk(spark, data_dir))
    losers_and_gainers = rebalancing.losing_symbols(
        trades
    ), rebalancing.gaining_symbols(trades)
    combined_df = rebalancing.combine_holdings(*losers_and_gainers)
    return combined_df.select("portfolio_id", "symbol", "side", "new_amount")


def label_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per held portfolio and historical outcome (worst, most likely, best)."""
    return _load_held_outcomes(spark, data_dir).select(
        "portfolio_id",
        "outcome",
        "change_bp",
        (col("change_bp") / 100).alias("change_pct"),
    )


def holding_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each held portfolio under its worst, most likely and best historical daily return."""
    values_df = outcomes.holding_values(_load_held_outcomes(spark, data_dir))
    return values_df.select("portfolio_id", "outcome", "total_amount", "holding_value")


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four report lines for each rebalanced portfolio, without sampling noise."""
    portfolios, history = inputs.load_portfolios_and_history(spark, data_dir)
    assessed_df = outcomes.assess_portfolios(portfolios, history, trials=None)
    return outcomes.report_lines(
        outcomes.portfolio_status(portfolios, assessed_df)
    ).drop("losers")


def _load_unfiltered_book(spark: SparkSession, data_dir: str) -> Book:
    portfolios, holdings = read_tables(spark, data_dir, "portfolios", "holdings")
    history = inputs.history(spark, data_dir, holdings)
    return Book.of(allocation.compute_held_weights(portfolios, holdings), history)


def _load_symbol_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    portfolios, history = inputs.load_portfolios_and_history(spark, data_dir)
    return resampling.symbol_risk(
        allocation.equal_allocation(portfolios), history, trials=None
    )


def _load_held_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    daily_returns_df = inputs.load_held_daily_returns(spark, data_dir)
    keys = ["portfolio_id", "total_amount"]
    return outcomes.label_outcomes(
        resampling.portfolio_risk(daily_returns_df, trials=None, keys=keys)
    )
