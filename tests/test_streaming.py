"""Test that streams match batch results regardless of batching, arrival order and restarts."""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskloom.jobs import quotes as quote_jobs
from riskloom.plans import load_sql, streams
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.schemas import TABLE_SCHEMAS
from riskloom.sources.tables import stream_table
from riskloom.streaming.quotes import (
    PortfolioRiskJob,
    QuoteIngestJob,
    SymbolClassificationJob,
    ingest_quote_files,
)
from tests.compare import assert_matches_sql, assert_same_rows, to_sorted_rows, run_sql
from tests.failures import Interrupted, fail_after_calls
from tests.market import (
    TRADING_DAYS,
    QUOTE_FILES,
    make_arrow_table,
    frame,
    edge_case_tables,
    make_quote,
    quotes_from_returns,
    write_files,
)

SOURCE_TABLE_BY_QUERY = {
    "stream_symbol_classes": "daily_quotes",
    "stream_portfolio_risk": "daily_quotes",
    "stream_daily_returns": "price_updates",
    "stream_portfolio_pnl": "price_updates",
    "stream_loss_alerts": "price_updates",
    "stream_feed_health": "price_updates",
}
N_BATCHES = 3


def write_input_batch(
    data_dir: Path, table_name: str, batch_id: int, rows: list[tuple]
) -> None:
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(TABLE_SCHEMAS[table_name], rows),
        table_dir / f"{batch_id}.parquet",
    )


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    last_commit = max(
        (output_dir / "checkpoint" / "commits").glob("[0-9]*"),
        key=lambda file: int(file.name),
    )
    for file in last_commit.parent.glob(f"*{last_commit.name}*"):
        file.unlink()


@pytest.fixture(scope="module")
def replays(spark, tmp_path_factory):
    """Map each query to a future of its (stream output, SQL result) pairs, one per input batch.

    The stream is restarted for every batch.
    """
    root = tmp_path_factory.mktemp("streams")
    tables = edge_case_tables()

    def replay_batches(query):
        data_dir = root / query / "data"
        output_dir = root / query / "output"
        snapshots = []
        source_table = SOURCE_TABLE_BY_QUERY[query]
        for table_name in tables.keys() - {source_table}:
            write_input_batch(data_dir, table_name, 0, tables[table_name])
        for batch_id in range(N_BATCHES):
            write_input_batch(
                data_dir,
                source_table,
                batch_id,
                tables[source_table][batch_id::N_BATCHES],
            )
            if batch_id == 2:
                delete_last_commit(output_dir)
            result = getattr(streams, query)(
                spark, str(data_dir), str(output_dir)
            ).toArrow()
            snapshots.append((result, run_sql(str(data_dir), load_sql(query))))
        return snapshots

    with ThreadPoolExecutor() as pool:
        return {
            query: pool.submit(replay_batches, query) for query in SOURCE_TABLE_BY_QUERY
        }


@pytest.mark.parametrize("query", SOURCE_TABLE_BY_QUERY)
def test_output_matches_sql_after_every_batch(replays, query):
    for actual, expected in replays[query].result():
        assert_same_rows(actual, expected)


def test_publishes_only_changed_symbols_and_retries_partial_batch(spark, tmp_path):
    job = SymbolClassificationJob(spark, str(tmp_path / "output"))

    def catch_up():
        return job.catch_up(stream_table(spark, str(tmp_path), "daily_quotes"))

    write_input_batch(
        tmp_path,
        "daily_quotes",
        0,
        [make_quote("A", TRADING_DAYS[0], 1.0), make_quote("B", TRADING_DAYS[0], 1.0)],
    )
    catch_up()
    write_input_batch(
        tmp_path, "daily_quotes", 1, [make_quote("A", TRADING_DAYS[0], -3.0)]
    )
    with fail_after_calls(KeyedTable, "upsert", after=1), pytest.raises(
        StreamingQueryException
    ):
        catch_up()
    assert to_sorted_rows(catch_up()) == [
        ("A", 1, TRADING_DAYS[0], -200, True),
        ("B", 1, TRADING_DAYS[0], 100, False),
    ]
    published_df = spark.read.parquet(job.table.versions.latest().path)
    assert to_sorted_rows(published_df.select("symbol")) == [("A",)]


def test_single_quote_reads_one_partition_per_table_and_recomputes_only_its_date(
    spark, tmp_path, monkeypatch
):
    portfolios_df = frame(
        spark,
        "portfolios",
        [(portfolio_id, 100, 1, None) for portfolio_id in range(12)],
    )
    holdings_df = frame(
        spark, "holdings", [(n, n, f"S{n}", 100.0, None) for n in range(12)]
    )
    job = PortfolioRiskJob(portfolios_df, holdings_df, str(tmp_path))
    original_read_near = KeyedTable.read_near
    partition_counts = []

    def record_partitions_read(table, keys_df):
        pruned_df = original_read_near(table, keys_df)
        partition_counts.append(
            len({Path(file).parent.name for file in pruned_df.inputFiles()})
        )
        return pruned_df

    monkeypatch.setattr(KeyedTable, "read_near", record_partitions_read)
    write_input_batch(
        tmp_path,
        "daily_quotes",
        0,
        quotes_from_returns({f"S{n}": [1.0] * 80 for n in range(12)}),
    )
    job.catch_up(stream_table(spark, str(tmp_path), "daily_quotes"))
    write_input_batch(
        tmp_path, "daily_quotes", 1, [make_quote("S3", TRADING_DAYS[40], -6.0)]
    )
    job.catch_up(stream_table(spark, str(tmp_path), "daily_quotes"))

    assert min(partition_counts[:2]) > 3 and partition_counts[2:] == [1, 1]
    recomputed_df = spark.read.parquet(job.days.versions.latest().path).drop("part")
    assert to_sorted_rows(recomputed_df) == [(3, TRADING_DAYS[40], 100, -500)]


def test_processes_multiple_batches_in_one_run(spark, odd_dir, tmp_path):
    for batch_id in range(5):
        write_input_batch(
            tmp_path,
            "daily_quotes",
            batch_id,
            edge_case_tables()["daily_quotes"][batch_id::5],
        )
    job = SymbolClassificationJob(spark, str(tmp_path / "output"))
    job.table.fold_every = job.returns.fold_every = 3
    result = job.catch_up(
        stream_table(spark, str(tmp_path), "daily_quotes", max_files_per_batch=1)
    )
    assert_matches_sql(result, odd_dir, load_sql("stream_symbol_classes"))
    assert [version.number for version in job.table.versions.in_force()] == [0, 3, 4]


def test_deduplicates_redelivered_quotes(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "output"
    ingest_quote_files(spark, write_files(input_dir, QUOTE_FILES), str(output_dir))
    delete_last_commit(output_dir)
    # Synthetic input: a duplicate quote, a new quote and a truncated line.
    lines = ["2024-01-02,,,,,,,AAA,15e-1", "2024-01-02,,,,,,,AAA,7", "cut"]
    write_files(input_dir, {"again.csv": lines})
    os.utime(input_dir / "again.csv", (1e9, 1e9))

    assert to_sorted_rows(
        ingest_quote_files(spark, str(input_dir), str(output_dir))
    ) == [
        (date(2024, 1, 2), "AAA", 1.5),
        (date(2024, 1, 2), "AAA", 7.0),
        (date(2024, 1, 2), "aaa", 0.0),
        (date(2024, 1, 3), '"B', 0.5),
        (date(2024, 1, 3), "AAA", -2.0),
    ]
    rejected_df = QuoteIngestJob(spark, str(output_dir)).rejected.read()
    assert to_sorted_rows(rejected_df.groupBy("file_name").count()) == [
        ("again.csv", 1),
        ("joined.csv", 10),
    ]


def test_ingests_hidden_files_that_spark_skips(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {".DJI.csv": ["2024-01-02,,,,,,,.DJI,1"]})
    ingested_df = ingest_quote_files(spark, input_dir, str(tmp_path / "output"))
    assert to_sorted_rows(ingested_df) == [(date(2024, 1, 2), ".DJI", 1.0)]


def test_superseded_and_uncommitted_versions_are_not_ingested(spark, tmp_path):
    prepared_dir = str(tmp_path / "prepared")
    job = QuoteIngestJob(spark, str(tmp_path / "output"))

    def prepare_version(close_price):
        lines = [f"{TRADING_DAYS[0]},,,,100,,", f"{TRADING_DAYS[1]},,,,{close_price},,"]
        quote_jobs.prepare_quotes(
            spark, write_files(tmp_path / "in", {"A.csv": lines}), prepared_dir
        )

    prepare_version(110)
    prepare_version(150)
    with fail_after_calls(quote_jobs, "write_quotes"), pytest.raises(Interrupted):
        prepare_version(200)
    job.follow(prepared_dir)
    assert (
        to_sorted_rows(job.table.read()) == [(TRADING_DAYS[1], "A", 50.0)]
        and job.rejected.read().isEmpty()
    )
    with pytest.raises(ValueError, match="output folder"):
        job.follow(prepared_dir, "1 minute")
