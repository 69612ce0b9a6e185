"""Test upsert, refresh and backfill jobs, including idempotency and failure recovery."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, raise_error, when

from riskloom.jobs import backfill, month_end, prices
from riskloom.operators.periods import PERIODS_PER_PASS
from riskloom.operators.returns import daily_returns
from riskloom.plans import risk, load_sql, storage
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.tables import read_tables
from riskloom.sources.versions import Versions
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    to_sorted_rows,
    run_sql,
    select,
)
from tests.failures import Interrupted, fail_after_calls
from tests.market import TRADING_DAYS, frame, edge_case_tables, write_tables

SCHEMA = "key long, value string"


def test_upserts_keep_latest_value_and_compact_versions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], fold_every=2)
    expected = {}
    assert table.read().isEmpty()
    for step in range(8):
        changes = {step: f"new {step}", 0: None if step % 2 == 0 else f"set {step}"}
        table.upsert(frame(spark, SCHEMA, list(changes.items())))
        expected |= changes
        assert to_sorted_rows(table.read()) == to_sorted_rows(expected.items())
    version_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert version_dirs == {
        "v00000000",
        "v00000004-since-1",
        "v00000006-since-5",
        "v00000007",
    }


def test_upsert_is_atomic_and_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    initial_df = spark.range(4).select(
        col("id").alias("key"), lit("old").alias("value")
    )
    table.upsert(initial_df)
    failing_expr = when(col("key") == 3, raise_error(lit("lost"))).otherwise("new")
    with pytest.raises(PySparkException, match="lost"):
        table.upsert(initial_df.withColumn("value", failing_expr))
    assert to_sorted_rows(table.read()) == to_sorted_rows(initial_df)

    for _ in range(2):
        table.upsert(initial_df.withColumn("value", lit("new")))
    assert to_sorted_rows(table.read()) == [(key, "new") for key in range(4)]


def test_merge_handles_out_of_order_duplicate_and_interrupted_batches(
    spark, odd_dir, tmp_path
):
    prices_df, updates_df = read_tables(spark, odd_dir, "daily_prices", "price_updates")
    store = prices.PriceStore(spark, str(tmp_path))
    store.start_from(prices_df)
    is_newer = expr("quoted_at > TIMESTAMP '2022-09-20 14:30:00Z'")

    store.merge(updates_df.filter(is_newer))
    rows_before_failure = to_sorted_rows(store.prices())
    with fail_after_calls(KeyedTable, "upsert", after=1), pytest.raises(Interrupted):
        store.merge(updates_df)
    assert_same_rows(store.prices(), rows_before_failure)

    store.start_from(prices_df)
    store.merge(updates_df)
    store.merge(updates_df.filter(~is_newer))
    assert_matches_sql(store.prices(), odd_dir, load_sql("upsert_prices"))
    invalid_predicate = "(isfinite(close_price) AND close_price > 0) IS NOT TRUE"
    quarantined = select(
        odd_dir, f"SELECT DISTINCT * FROM price_updates WHERE {invalid_predicate}"
    )
    assert_same_rows(store.invalid_updates(), quarantined)


def test_incremental_returns_refresh_matches_full_recompute_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    prices_df, updates_df = read_tables(spark, odd_dir, "daily_prices", "price_updates")
    table = prices.get_returns_table(spark, str(tmp_path))
    prices.refresh_returns(
        prices_df, updates_df.filter("update_id < 60"), str(tmp_path)
    )
    changes_df = prices.refresh_returns(prices_df, updates_df, str(tmp_path))

    merged_df = spark.createDataFrame(run_sql(odd_dir, load_sql("upsert_prices")))
    recomputed_df = daily_returns(merged_df.filter("abs(close_price) < double('inf')"))
    assert_same_rows(table.read(), recomputed_df.select(*table.schema.names))
    latest_version = table.versions.latest()
    assert (
        0
        < spark.read.parquet(latest_version.path).count()
        == changes_df.count()
        < table.read().count()
    )
    assert prices.refresh_returns(prices_df, updates_df, str(tmp_path)).isEmpty()
    assert table.versions.latest() == latest_version


def test_period_queries_match_sql_across_multiple_passes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("riskloom.operators.periods._REPLAYS_PER_PASS", 7)
    periods = [
        (day, "week", TRADING_DAYS[day], TRADING_DAYS[day + 4])
        for day in range(PERIODS_PER_PASS + 1)
    ]
    data_dir = write_tables(
        tmp_path, **edge_case_tables() | {"history_periods": periods}
    )
    for query in (storage.outcomes_by_period, risk.stress_replay):
        assert_matches_sql(query(spark, data_dir), data_dir, load_sql(query.__name__))


def test_backfill_resumes_after_failure_and_reprocesses_selected_periods(
    spark, odd_dir, tmp_path
):
    table_names = "portfolios", "daily_quotes", "history_periods"
    all_portfolios_df, *other_dfs = read_tables(spark, odd_dir, *table_names)

    def run_backfill(portfolios_df=all_portfolios_df, **options):
        return backfill.backfill_outcomes(
            portfolios_df, *other_dfs, str(tmp_path), periods_per_pass=3, **options
        )

    with fail_after_calls(KeyedTable, "upsert", after=1), pytest.raises(Interrupted):
        run_backfill()
    with fail_after_calls(backfill, "outcomes_by_period", after=1):
        all_rows = to_sorted_rows(run_backfill())
        assert_matches_sql(run_backfill(), odd_dir, load_sql("outcomes_by_period"))

    reprocessed_df = run_backfill(
        all_portfolios_df.filter("portfolio_id = 1"), redo=[2]
    )
    assert to_sorted_rows(reprocessed_df) == [
        row for row in all_rows if row[0] != 2 or row[1] == 1
    ]


def test_backfill_reprocesses_period_when_its_dates_change(spark, odd_dir, tmp_path):
    tables = read_tables(spark, odd_dir, "portfolios", "daily_quotes")

    def get_max_date_count(end_date):
        periods_df = frame(
            spark, "history_periods", [(1, "open start", None, end_date)]
        )
        outcomes_df = backfill.backfill_outcomes(*tables, periods_df, str(tmp_path))
        return outcomes_df.agg(F.max("n_dates")).first()[0]

    assert [
        get_max_date_count(TRADING_DAYS[4]),
        get_max_date_count(TRADING_DAYS[9]),
    ] == [5, 10]


def test_consolidated_history_replaces_previous_version(spark, odd_dir, tmp_path):
    first_df, second_df = (
        storage.consolidate_history(spark, odd_dir, str(tmp_path)) for _ in range(2)
    )
    assert first_df.count() == second_df.count() > 0
    assert [
        version.number for version in Versions(spark, str(tmp_path)).in_force()
    ] == [1]


def test_month_end_close_attributes_risk_change_and_reruns_single_month(
    spark, tmp_path
):
    """Ten shares have one-day losses of 20% and then 50%. Ten more are bought at the last close."""
    month_ends = [date(2024, month, 28) for month in (1, 2, 3)]
    history = zip(
        "AAA", month_ends, [100.0, 80.0, 40.0], [None, -20.0, -50.0], strict=True
    )
    schema = "symbol string, trade_date date, close_price double, pct_change double"
    tables = frame(spark, schema, list(history)), frame(
        spark, "trading_days", list(zip(month_ends))
    )
    holdings_df = frame(
        spark,
        "holdings",
        [(1, 7, "A", 1000.0, month_ends[0]), (2, 7, "A", 400.0, month_ends[2])],
    )
    february = (7, month_ends[1], 1, 0.0, 200.0, 160.0, 160.0)
    march = (7, month_ends[2], 2, 160.0, 400.0, 200.0, 400.0)
    assert_same_rows(
        month_end.run_month_end_close(holdings_df, *tables, str(tmp_path)),
        [february, march],
    )
    rerun_df = month_end.run_month_end_close(
        holdings_df.limit(0), *tables, str(tmp_path), months=[month_ends[1]]
    )
    assert_same_rows(rerun_df, [march])
