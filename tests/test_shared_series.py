"""Test shuffle replication of series that exceed the broadcast limit, using synthetic data."""

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from riskloom.models import correlation, weights
from riskloom.operators.book import Book
from riskloom.operators.series import (
    BLOCK_BYTES_SETTING,
    BROADCAST_BYTES_SETTING,
    SeriesTable,
)
from riskloom.plans import inputs
from tests.market import TRADING_DAYS, quotes_from_returns, write_tables
from tests.test_moved_data import (
    assert_same_rows,
    count_shuffled_series,
    sum_shuffle_metric,
)

SYMBOLS = [f"S{i:03}" for i in range(12)]


@pytest.fixture(autouse=True)
def only_measured_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="module")
def market_dir(tmp_path_factory):
    rng = np.random.default_rng(3)
    returns = rng.normal(size=(len(SYMBOLS), len(TRADING_DAYS)))
    ticker_lists = [",".join(rng.choice(SYMBOLS, 4, replace=False)) for _ in range(40)]
    return write_tables(
        tmp_path_factory.mktemp("market"),
        daily_quotes=quotes_from_returns(dict(zip(SYMBOLS, returns, strict=True))),
        portfolios=[
            (portfolio_id, 400, 4, tickers)
            for portfolio_id, tickers in enumerate(ticker_lists)
        ],
    )


def make_series_table(spark, dates_by_symbol: dict[str, list]) -> SeriesTable:
    rows = [
        (symbol, dates, (np.arange(len(dates)) / 7).tolist())
        for symbol, dates in dates_by_symbol.items()
    ]
    schema = "symbol string, dates array<date>, returns array<double>"
    return SeriesTable.store(spark.createDataFrame(rows, schema))


def join_and_verify_series(
    table: SeriesTable, ticker_lists: list[list[str]]
) -> DataFrame:
    """Join ticker lists to ``table`` and return the result.

    Assert that each portfolio's rows are complete, contiguous and sorted by symbol.
    """
    pairs = [
        (portfolio_id, symbol)
        for portfolio_id, symbols in enumerate(ticker_lists)
        for symbol in symbols
    ]
    positions_df = table.rows.sparkSession.createDataFrame(
        pairs, "portfolio_id long, symbol string"
    )
    joined_df = table.gather(positions_df, len(pairs), ["portfolio_id"])
    assert sorted(joined_df.columns) == ["dates", "portfolio_id", "returns", "symbol"]
    series = {row.symbol: tuple(row) for row in table.rows.collect()}
    rows = [
        (row.portfolio_id, row.symbol, row.dates, row.returns)
        for row in joined_df.collect()
    ]
    portfolio_ids = list(dict.fromkeys(row[0] for row in rows))
    assert sorted(portfolio_ids) == list(range(len(ticker_lists)))
    assert rows == [
        (pid, *series[symbol])
        for pid in portfolio_ids
        for symbol in sorted(ticker_lists[pid])
    ]
    return joined_df


def test_shared_dates_do_not_count_against_correlation_broadcast_limit(
    spark, market_dir, configure
):
    portfolios, history = inputs.load_portfolios_and_history(spark, market_dir)
    expected = correlation.held_pair_correlations(
        portfolios, history, 60, min_correlation=0.0
    )
    configure(
        {
            BROADCAST_BYTES_SETTING: str(
                history.select("dates", "returns").n_bytes * 72 // 100
            )
        }
    )
    actual = correlation.held_pair_correlations(
        portfolios, history, 60, min_correlation=0.0
    )
    assert count_shuffled_series(actual) == 0
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("percent", [1, 40])
def test_compressed_dates_round_trip(spark, configure, percent):
    common_dates = TRADING_DAYS[:200:2]
    dates_by_symbol = {
        **dict.fromkeys(SYMBOLS[:5], common_dates),
        "GAPS": common_dates[:30] + common_dates[33:70] + common_dates[71:],
        "LATE": common_dates[20:],
        "BRIEF": common_dates[50:53],
        "EXTRA": TRADING_DAYS[:3] + common_dates[2:],
        "OTHER": TRADING_DAYS[1:200:2],
        "TWICE": common_dates[:1] + common_dates,
        "UNDATED": [None, *common_dates],
        "EMPTY": [],
    }
    table = make_series_table(spark, dates_by_symbol)
    configure({BROADCAST_BYTES_SETTING: str(table.n_bytes * percent // 100)})
    assert (
        count_shuffled_series(
            join_and_verify_series(
                table, [list(dates_by_symbol)] * 3 + [["GAPS", "BRIEF"]]
            )
        )
        > 0
    )


def test_long_series_does_not_prevent_broadcasting_short_series(spark, configure):
    short_series = {
        symbol: [day] for symbol, day in zip(SYMBOLS, TRADING_DAYS, strict=False)
    }
    table = make_series_table(spark, {**short_series, "LONG": TRADING_DAYS})
    configure({BROADCAST_BYTES_SETTING: str(table.n_bytes // 2)})
    held_once = [*SYMBOLS[4:], "LONG"]
    assert count_shuffled_series(
        join_and_verify_series(table, [SYMBOLS[:4]] * 8 + [held_once])
    ) == 2 * len(held_once)


def test_history_within_broadcast_limit_is_not_shuffled(spark, market_dir, configure):
    portfolios, history = inputs.load_portfolios_and_history(spark, market_dir)
    returns_bytes = sum_shuffle_metric(history.select("returns").rows.repartition(2))
    configure({BROADCAST_BYTES_SETTING: str(returns_bytes)})
    assert count_shuffled_series(weights.min_variance_weights(portfolios, history)) > 0
    configure({BROADCAST_BYTES_SETTING: str(returns_bytes * 105 // 100)})
    assert count_shuffled_series(weights.min_variance_weights(portfolios, history)) == 0


def test_block_sizing_excludes_broadcast_series(spark, market_dir, configure):
    portfolios, history = inputs.load_portfolios_and_history(spark, market_dir)
    expected = weights.risk_parity_weights(portfolios, history)
    n_bytes = history.select("dates", "returns").n_bytes
    configure(
        {
            BROADCAST_BYTES_SETTING: str(n_bytes * 9 // 10),
            BLOCK_BYTES_SETTING: str(n_bytes // 3),
        }
    )
    actual = weights.risk_parity_weights(portfolios, history)
    assert actual.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert_same_rows(actual, expected)


def test_unused_position_columns_are_pruned_before_optimisation(
    spark, market_dir, monkeypatch
):
    captured_positions, original_of = [], Book.of

    def capture_positions(positions_df: DataFrame, history: SeriesTable) -> Book:
        captured_positions.append(positions_df)
        return original_of(positions_df, history)

    monkeypatch.setattr(Book, "of", capture_positions)
    weights_df = weights.min_shortfall_weights(
        *inputs.load_portfolios_and_history(spark, market_dir)
    )
    assert weights_df.count() == 40 * 4
    (positions_df,) = captured_positions
    assert sum_shuffle_metric(positions_df, ["portfolio_id"]) > 0
    assert (
        sum_shuffle_metric(positions_df, ["total_amount"])
        == sum_shuffle_metric(positions_df, ["n_scenarios"])
        == 0
    )


def test_portfolios_sharing_a_rare_symbol_are_colocated(spark, configure):
    common, rare = ([f"{prefix}{i:03}" for i in range(100)] for prefix in "CR")
    table = make_series_table(
        spark, dict.fromkeys(common + rare[:10], TRADING_DAYS[:40])
    )
    configure({BROADCAST_BYTES_SETTING: str(table.n_bytes * 100 // 110)})
    ticker_lists = [common] * 9 + [[common[i], rare[i % 10]] for i in range(80)]
    # Each series is shuffled once to find the blocks that need it, then once per such block.
    assert count_shuffled_series(join_and_verify_series(table, ticker_lists)) == 2 * 10


def test_widely_held_symbol_without_quotes_does_not_skew_partitions(spark, configure):
    symbols = [f"S{i:03}" for i in range(110)]
    table = make_series_table(spark, dict.fromkeys(symbols, TRADING_DAYS[:40]))
    configure({BROADCAST_BYTES_SETTING: str(table.n_bytes * 100 // 110)})
    pairs = [(i, symbol) for i in range(90) for symbol in (symbols[i], "UNQUOTED")]
    positions_df = spark.createDataFrame(pairs, "portfolio_id long, symbol string")
    joined_df = table.gather(positions_df, len(pairs), ["portfolio_id"])
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 90 and max(partition_sizes) < 45
