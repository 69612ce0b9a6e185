"""Test shuffle volume on synthetic market data with broadcasting disabled or limited."""

from collections.abc import Iterator
from datetime import date
from itertools import combinations, islice

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from riskloom.models import correlation
from riskloom.operators import ledger
from riskloom.operators.book import WIDE_PORTFOLIO_SETTING
from riskloom.operators.periods import Period, outcomes_by_period
from riskloom.operators.series import BLOCK_BYTES_SETTING, BROADCAST_BYTES_SETTING
from riskloom.plans import inputs, load_sql
from riskloom.plans.catalog import get_named_queries
from riskloom.sources.tables import read_tables
from tests.compare import assert_matches_sql
from tests.market import TRADING_DAYS, quotes_from_returns, write_tables

SYMBOLS = [f"S{i:02}" for i in range(12)]
SYMBOL_LISTS = list(islice(combinations(SYMBOLS, 8), 0, None, 4))
POSITIONS = [
    (portfolio_id, symbol)
    for portfolio_id, symbols in enumerate(SYMBOL_LISTS)
    for symbol in symbols
]
SERIES_BYTES = 8 * len(TRADING_DAYS)


@pytest.fixture(autouse=True)
def no_broadcasts(configure):
    configure(
        {BROADCAST_BYTES_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


@pytest.fixture
def nearly_enough(spark, crowded_dir):
    """Return a config with the broadcast limit at 90% of the size of the dates and returns."""
    returns = inputs.history(spark, crowded_dir).select("dates", "returns")
    return {BROADCAST_BYTES_SETTING: str(returns.n_bytes * 9 // 10)}


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a dataset of many overlapping portfolios, each holding 8 of the same 12 symbols."""
    returns = np.random.default_rng(1).normal(size=(len(SYMBOLS), len(TRADING_DAYS)))
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        daily_quotes=quotes_from_returns(dict(zip(SYMBOLS, returns, strict=True))),
        portfolios=[
            (portfolio_id, 800, 8, ",".join(symbols))
            for portfolio_id, symbols in enumerate(SYMBOL_LISTS)
        ],
        holdings=[
            (lot_id, *position, 100.0, TRADING_DAYS[-60])
            for lot_id, position in enumerate(POSITIONS)
        ],
        trading_days=[(day,) for day in TRADING_DAYS],
    )


def sum_shuffle_metric(df, required_columns=(), metric="dataSize") -> int:
    """Execute ``df`` and sum ``metric`` over the shuffles that include all ``required_columns``."""

    def iter_metric_values(node) -> Iterator[int]:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            yield from iter_metric_values(node.executedPlan())
        elif name.endswith("QueryStage"):
            yield from iter_metric_values(node.plan())
        elif name == "Exchange" and set(required_columns) <= set(
            node.schema().fieldNames()
        ):
            yield node.metrics().apply(metric).value()
        for i in range(children.size()):
            yield from iter_metric_values(children.apply(i))

    assert df.collect()
    return sum(iter_metric_values(df._jdf.queryExecution().executedPlan()))


def count_shuffled_series(df) -> int:
    return sum_shuffle_metric(df, ["dates", "returns"], "shuffleRecordsWritten")


def assert_same_rows(actual_df, expected_df):
    for actual_row, expected_row in zip(
        sorted(actual_df.collect()), sorted(expected_df.collect()), strict=True
    ):
        assert list(actual_row) == [
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        ]


def test_month_end_runs_share_one_series_per_symbol(spark, crowded_dir):
    holdings_df, trading_days_df = read_tables(
        spark, crowded_dir, "holdings", "trading_days"
    )
    closes = inputs.load_consolidated_closes(spark, crowded_dir)
    changes_df = ledger.month_end_risk_changes(
        holdings_df, closes, trading_days_df, ledger.month_end_runs(trading_days_df)
    )
    assert 0 < sum_shuffle_metric(changes_df) < len(POSITIONS) * SERIES_BYTES / 2


def test_lower_block_size_limit_adds_partitions_and_preserves_rows(
    spark, crowded_dir, configure
):
    book = inputs.load_held_book(spark, crowded_dir)
    n_default_partitions = book.series_by_portfolio().rdd.getNumPartitions()
    configure({BLOCK_BYTES_SETTING: str(book.history.n_bytes - 1)})
    partitions = (
        book.series_by_portfolio().select("portfolio_id", "symbol").rdd.glom().collect()
    )
    assert len(partitions) > n_default_partitions
    assert all(partition == sorted(partition) for partition in partitions)
    assert sum(
        len({portfolio_id for portfolio_id, _ in partition}) for partition in partitions
    ) == len(SYMBOL_LISTS)
    assert (
        sorted(tuple(row) for partition in partitions for row in partition) == POSITIONS
    )


def test_simulated_days_are_never_shuffled(spark, crowded_dir):
    risk_df = get_named_queries()["copula_portfolio_risk"](spark, crowded_dir)
    assert 0 < sum_shuffle_metric(risk_df) < len(POSITIONS) * SERIES_BYTES


def test_hedge_search_shuffles_each_portfolio_once(spark, tmp_path):
    returns = np.random.default_rng(2).integers(-9, 10, size=(2100, 60))
    symbols = [f"S{i:04}" for i in range(len(returns))]
    held_indices = range(0, len(returns), 70)
    data_dir = write_tables(
        tmp_path,
        daily_quotes=quotes_from_returns(dict(zip(symbols, returns, strict=True))),
        portfolios=[(i, 1, 1, None) for i in held_indices],
        holdings=[(i, i, symbols[i], 1.0, None) for i in held_indices],
    )
    hedges_df = get_named_queries()["best_hedges"](spark, data_dir)
    assert sum_shuffle_metric(
        hedges_df, ["returns", "held"], "shuffleRecordsWritten"
    ) == len(held_indices)
    best_indices = np.abs(np.corrcoef(returns) - np.eye(len(returns))).argmax(axis=1)
    actual = {row.portfolio_id: row.symbol for row in hedges_df.collect()}
    assert actual == {i: symbols[best_indices[i]] for i in held_indices}


@pytest.mark.parametrize(
    "query",
    [
        "incremental_var",
        "volatility_contributions",
        "diversification_benefit",
        "rebalance_to_limit",
        "min_variance_weights",
        "risk_parity_weights",
        "min_shortfall_weights",
        "held_pair_correlations",
    ],
)
def test_series_are_not_shuffled_per_position(spark, crowded_dir, query):
    df = get_named_queries()[query](spark, crowded_dir)
    assert 0 < sum_shuffle_metric(df) < len(POSITIONS) * SERIES_BYTES / 2


def test_cluster_edges_do_not_shuffle_series_per_position(spark, crowded_dir):
    portfolios_df, history = inputs.load_portfolios_and_history(spark, crowded_dir)
    edges_df = correlation.held_pair_correlations(
        portfolios_df, history, 60, min_correlation=0.0
    )
    assert 0 < sum_shuffle_metric(edges_df) < len(POSITIONS) * SERIES_BYTES / 2


@pytest.mark.parametrize(
    "query, n_replays",
    [
        ("dirty_quote_impact", 2),
        ("sell_fraction_sweep", 1),
        ("var_backtest", 1),
        ("age_weighted_var", 1),
    ],
)
def test_replay_limits_history_replication(
    spark, crowded_dir, configure, query, n_replays
):
    configure({"spark.sql.shuffle.partitions": "48"})
    df = get_named_queries()[query](spark, crowded_dir)
    history = inputs.history(spark, crowded_dir)
    assert (
        0
        < sum_shuffle_metric(df, ["dates", "returns"])
        < 3 * n_replays * history.n_bytes
    )


def test_outcomes_by_period_limits_history_replication(spark, crowded_dir, configure):
    configure({"spark.sql.shuffle.partitions": "48"})
    portfolios_df, history = inputs.load_portfolios_and_history(spark, crowded_dir)
    df = outcomes_by_period(
        portfolios_df, inputs.returns(spark, crowded_dir), [Period(1, 0, 30_000)]
    )
    assert 0 < sum_shuffle_metric(df, ["dates", "returns"]) < 3 * history.n_bytes


@pytest.mark.parametrize(
    "query",
    [
        "volatility_contributions",
        "diversification_benefit",
        "rebalance_to_limit",
        "min_variance_weights",
        "risk_parity_weights",
        "min_shortfall_weights",
        "held_pair_correlations",
        "sell_fraction_sweep",
    ],
)
def test_only_series_over_broadcast_limit_are_shuffled(
    spark, crowded_dir, configure, nearly_enough, query
):
    configure(nearly_enough)
    df = get_named_queries()[query](spark, crowded_dir)
    assert 0 < count_shuffled_series(df) < 3 * len(SYMBOLS)
    configure({BROADCAST_BYTES_SETTING: str(2**30)})
    assert_same_rows(df, get_named_queries()[query](spark, crowded_dir))


@pytest.mark.parametrize("held", [["S00"], ["S00", "UNQUOTED"], [*SYMBOLS, "UNQUOTED"]])
def test_partial_broadcast_join_is_complete_and_sorted_within_partitions(
    spark, crowded_dir, configure, nearly_enough, held
):
    configure(nearly_enough)
    history = inputs.history(spark, crowded_dir)
    returns_by_symbol = {row.symbol: row.returns for row in history.rows.collect()}
    positions = [
        (portfolio_id, symbol) for symbol in held[::-1] for portfolio_id in range(9)
    ]
    positions_df = spark.createDataFrame(positions, "portfolio_id long, symbol string")
    joined_df = history.gather(positions_df, len(positions), ["portfolio_id"])
    rows = joined_df.select(
        spark_partition_id(), "portfolio_id", "symbol", "returns"
    ).collect()
    assert rows == sorted(rows) and len({row[:2] for row in rows}) == 9
    expected = [
        (portfolio_id, symbol, returns_by_symbol[symbol])
        for portfolio_id, symbol in positions
        if symbol in returns_by_symbol
    ]
    assert sorted(row[1:] for row in rows) == sorted(expected)


@pytest.mark.parametrize("query", ["diversification_benefit", "rebalance_to_limit"])
def test_quote_counts_add_little_broadcast_overhead(
    spark, crowded_dir, configure, query
):
    returns = inputs.history(spark, crowded_dir).select("dates", "returns")
    configure({BROADCAST_BYTES_SETTING: str(returns.n_bytes * 6 // 5)})
    assert count_shuffled_series(get_named_queries()[query](spark, crowded_dir)) == 0


@pytest.mark.parametrize("n_repeats", [2**7, 2**15])
def test_downcast_quote_counts_do_not_overflow(spark, tmp_path, n_repeats):
    data_dir = write_tables(
        tmp_path, daily_quotes=quotes_from_returns({"A": [1]}) * n_repeats
    )
    book = inputs.load_held_book(spark, data_dir, whole_market=True).with_small_counts()
    assert book.history.rows.first().counts == [n_repeats]


def test_cluster_edges_shuffle_only_series_over_broadcast_limit(
    spark, crowded_dir, configure, nearly_enough
):
    portfolios_df, history = inputs.load_portfolios_and_history(spark, crowded_dir)
    expected_df = correlation.correlation_clusters(portfolios_df, history, 0.08)
    configure(nearly_enough)
    edges_df = correlation.held_pair_correlations(
        portfolios_df, history, 60, min_correlation=0.08
    )
    assert 0 < count_shuffled_series(edges_df) < 2 * len(SYMBOLS)
    assert_same_rows(
        correlation.correlation_clusters(portfolios_df, history, 0.08), expected_df
    )


def test_sell_fraction_sweep_does_not_shuffle_daily_portfolio_returns(
    spark, crowded_dir
):
    df = get_named_queries()["sell_fraction_sweep"](spark, crowded_dir)
    assert (
        0
        < sum_shuffle_metric(df, ["portfolio_id"])
        < len(SYMBOL_LISTS) * SERIES_BYTES / 2
    )


def test_outcomes_by_period_does_not_shuffle_daily_portfolio_returns(
    spark, crowded_dir, configure
):
    portfolios_df = inputs.portfolios(spark, crowded_dir)
    returns_df = inputs.returns(spark, crowded_dir)
    epoch_day = (TRADING_DAYS[20] - date(1970, 1, 1)).days
    periods = [
        Period(7, 0, 30_000),
        Period(5, epoch_day, epoch_day),
        Period(3, 0, epoch_day),
        Period(1, epoch_day, 0),
    ]
    df = outcomes_by_period(portfolios_df, returns_df, periods)
    assert (
        0
        < sum_shuffle_metric(df, ["portfolio_id"])
        < len(SYMBOL_LISTS) * SERIES_BYTES / 2
    )
    period_lengths = {(row.period_id, row.n_dates) for row in df.collect()}
    assert period_lengths == {(7, len(TRADING_DAYS)), (5, 1), (3, 21)}
    configure({WIDE_PORTFOLIO_SETTING: "2"})
    assert_same_rows(df, outcomes_by_period(portfolios_df, returns_df, periods))


def test_var_backtest_limits_shuffled_series_and_daily_return_bytes(
    spark, crowded_dir, configure, nearly_enough
):
    no_broadcast_df = get_named_queries()["var_backtest"](spark, crowded_dir)
    configure(nearly_enough)
    df = get_named_queries()["var_backtest"](spark, crowded_dir)
    assert 0 < count_shuffled_series(df) < 0.7 * count_shuffled_series(no_broadcast_df)
    daily_return_bytes = sum_shuffle_metric(df, ["portfolio_id"]) - sum_shuffle_metric(
        df, ["portfolio_id", "symbol"]
    )
    bytes_per_pair = 32
    assert (
        0
        < daily_return_bytes
        < 0.75 * bytes_per_pair * len(SYMBOL_LISTS) * len(TRADING_DAYS)
    )
    assert_same_rows(df, no_broadcast_df)


def test_age_weighted_var_does_not_shuffle_one_row_per_day(spark, crowded_dir):
    df = get_named_queries()["age_weighted_var"](spark, crowded_dir)
    n_shuffled = sum_shuffle_metric(df, ["portfolio_id"], "shuffleRecordsWritten")
    assert 0 < n_shuffled < len(SYMBOL_LISTS) * len(TRADING_DAYS) / 2
    assert_matches_sql(df.toArrow(), crowded_dir, load_sql("age_weighted_var"))
