"""Test scalability on a large cluster: skew handling, query plan efficiency and shared storage."""

import re
import subprocess
import sys
from itertools import groupby
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, lit, spark_partition_id, when

from riskloom import workspace
from riskloom.models import solvers
from riskloom.operators.periods import Period, filter_to_period_bounds
from riskloom.operators.series import BROADCAST_BYTES_SETTING
from riskloom.operators.skew import join_lookup, salted_join
from riskloom.plans import inputs, outcomes, risk
from riskloom.sources.quote_files import read_written_quotes, write_quotes
from riskloom.sources.schemas import QUOTE_FILE_SCHEMA
from tests.market import TRADING_DAYS, make_quote, quotes_from_returns, write_tables

N_ROWS = 60_000


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a third of its rows on one hot key, and a lookup of counts per key."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 2000)
    df = spark.range(N_ROWS, numPartitions=8).withColumn("key", key)
    return df, df.groupBy("key").count()


def test_salted_join_distributes_hot_key_evenly(skewed):
    joined_df = salted_join(*skewed, ["key"], spread_by=["id"], n_rows=N_ROWS, tasks=20)
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == N_ROWS
    assert max(partition_sizes) < 2 * N_ROWS / 20


def test_aqe_splits_skewed_lookup_join(skewed, configure, capsys):
    configure(
        {
            "spark.sql.shuffle.partitions": "20",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    joined_df = join_lookup(*skewed, ["key"])
    assert len(joined_df.collect()) == N_ROWS
    assert "skew=true" in get_query_plan(joined_df, capsys)


def test_skewed_ticker_is_written_by_multiple_tasks(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k"})
    literals = (lit(value) for value in make_quote("HOT", TRADING_DAYS[0], 1.0))
    quotes_df = (
        spark.range(N_ROWS, numPartitions=8)
        .select(*literals)
        .toDF(*QUOTE_FILE_SCHEMA.names)
    )
    write_quotes(workspace.checkpoint(quotes_df), str(tmp_path / "quotes"))
    assert len(list(tmp_path.glob("quotes/ticker=HOT/part-*"))) > 1
    assert read_written_quotes(spark, str(tmp_path / "quotes")).count() == N_ROWS


def test_history_is_broadcast_only_within_size_limit(spark, odd_dir, configure, capsys):
    book = inputs.load_held_book(spark, odd_dir)
    configure({BROADCAST_BYTES_SETTING: str(book.history.n_bytes)})
    assert "SortMergeJoin" not in get_query_plan(book.series(), capsys)
    configure({BROADCAST_BYTES_SETTING: str(book.history.n_bytes - 1)})
    assert "SortMergeJoin" in get_query_plan(book.series(), capsys)


@pytest.mark.parametrize("limit", ["0", "100000000"])
def test_portfolio_series_are_contiguous_and_sorted_by_symbol(
    spark, odd_dir, configure, limit
):
    configure({BROADCAST_BYTES_SETTING: limit})
    book = inputs.load_held_book(spark, odd_dir)
    repartitioned_df = workspace.checkpoint(book.positions.repartition(5, "symbol"))
    rows = book.with_positions(repartitioned_df).series_by_portfolio().collect()
    symbol_groups = [
        [row.symbol for row in group]
        for _, group in groupby(rows, lambda row: row.portfolio_id)
    ]
    assert len(symbol_groups) == len({row.portfolio_id for row in rows})
    assert all(symbols == sorted(symbols) for symbols in symbol_groups)


def test_quote_scan_prunes_columns_and_pushes_down_filters(spark, odd_dir, capsys):
    plan = get_query_plan(inputs.returns(spark, odd_dir), capsys)
    assert "ReadSchema: struct<trade_date:date,symbol:string,pct_change:double>" in plan
    assert "LessThan(pct_change,Infinity)" in plan


def test_broadcast_history_is_not_shuffled_after_explode(spark, odd_dir, capsys):
    plan_tree = get_query_plan(risk.value_at_risk(spark, odd_dir), capsys).split(
        "\n\n"
    )[0]
    assert "Exchange" not in plan_tree[: plan_tree.rindex("Generate")]


def test_series_are_joined_after_last_shuffle_without_broadcast(
    spark, odd_dir, configure, capsys
):
    configure(
        {BROADCAST_BYTES_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    plan_tree = get_query_plan(
        inputs.load_held_daily_returns(spark, odd_dir), capsys
    ).split("\n\n")[0]
    assert (
        "Broadcast" not in plan_tree
        and "Exchange" not in plan_tree[: plan_tree.index("SortMergeJoin")]
    )
    assert plan_tree.count("Exchange") == 4


def test_history_stores_only_referenced_symbols(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        daily_quotes=quotes_from_returns({f"S{i}": [1, -1] for i in range(2000)}),
        portfolios=[(1, 1000, 4, "S1,S20,S300,S1999")],
        holdings=[(1, 1, "S7", 10.0, None)],
    )
    assert inputs.load_portfolios_and_history(spark, data_dir)[1].n_series == 4
    assert inputs.load_held_book(spark, data_dir).history.n_series == 1


def test_period_bounds_are_pushed_down_to_scan(spark, odd_dir, capsys):
    returns_df = filter_to_period_bounds(
        inputs.returns(spark, odd_dir), [Period(1, 19_358, 19_359)]
    )
    pushed_filters = re.search("PushedFilters: .*", get_query_plan(returns_df, capsys))[
        0
    ]
    assert "GreaterThanOrEqual(trade_date,2023-01-01)" in pushed_filters
    assert "LessThanOrEqual(trade_date,2023-01-02)" in pushed_filters


def test_stress_replay_plan_size_is_independent_of_period_count(
    spark, tmp_path_factory, capsys
):
    def count_plan_lines(n_periods):
        data_dir = write_tables(
            tmp_path_factory.mktemp("periods"),
            holdings=[(1, 1, "A", 10.0, None)],
            history_periods=[
                (i, "day", TRADING_DAYS[i], TRADING_DAYS[i]) for i in range(n_periods)
            ],
        )
        return get_query_plan(risk.stress_replay(spark, data_dir), capsys).count("\n")

    assert count_plan_lines(1) == count_plan_lines(200)


def test_rebalanced_outcomes_avoids_python_udfs_single_partitions_and_cross_joins(
    spark, odd_dir, capsys
):
    plan = get_query_plan(outcomes.rebalanced_outcomes(spark, odd_dir), capsys)
    for operator in ("Python", "Arrow", "SinglePartition", "Cartesian", "NestedLoop"):
        assert operator not in plan


def test_pickled_numpy_helpers_run_without_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps(lambda: solvers.least_variance(np.eye(3)))
    command = [
        sys.executable,
        "-c",
        "import pickle, sys; pickle.load(sys.stdin.buffer)()",
    ]
    subprocess.run(command, input=pickled_task, cwd=tmp_path, check=True, timeout=60)


def test_checkpoints_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_DIR_SETTING)
    assert workspace.new_run_dir(spark, "run").startswith(f"{checkpoint_dir}/run-")
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_scratch_directory_is_removed_on_exit(spark):
    shared_dir = Path(workspace.get_shared_dir(spark))
    with workspace.ScratchDir(spark, "brief") as scratch:
        assert scratch.store(spark.range(3)).count() == 3
        assert len(list(shared_dir.glob("brief-*"))) == 1
    assert shared_dir.exists() and not list(shared_dir.glob("brief-*"))


def test_cluster_without_shared_directory_raises_error():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_SETTING):
        workspace.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_cluster_accepts_local_path_only_if_shared(spark, monkeypatch):
    shared_dir = workspace.get_shared_dir(spark)
    original_store = workspace.store
    monkeypatch.setattr(workspace, "is_local", lambda _: False)
    with monkeypatch.context() as patch:
        # Simulate unshared storage by dropping the first task's row, as if written on another node.
        patch.setattr(
            workspace,
            "store",
            lambda df, path: original_store(df.filter("id > 0"), path),
        )
        with pytest.raises(RuntimeError, match="do not share"):
            workspace.get_shared_dir(spark)
    assert workspace.get_shared_dir(spark) == shared_dir
    assert not list(Path(shared_dir).glob("trial-*"))
