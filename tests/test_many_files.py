"""Tests for jobs that process many small files. All lines and symbols are synthetic."""

import pyarrow as pa

from riskloom.jobs import quotes, reporting
from riskloom.sources import mounted, quote_files
from riskloom.streaming.quotes import QuoteIngestJob, ingest_quote_files
from tests.market import TRADING_DAYS, frame, make_quote, write_files

N_FILES = 240


def count_partitions(df):
    return df.select("*").rdd.getNumPartitions()


def report_on_many_tickers(spark, base_dir, **date_range):
    lines = [f"{day},2,1,1,{100 + i},10,1" for i, day in enumerate(TRADING_DAYS[:4])]
    price_dir = write_files(
        base_dir / "in", {f"S{i}.csv": lines for i in range(N_FILES)}
    )
    portfolios_df = frame(spark, "portfolios", [(1, 1000, 2, "S1,S2")])
    return reporting.prices_to_report(
        price_dir, portfolios_df, str(base_dir / "out"), **date_range
    )


def record_partition_counts(monkeypatch, target, attr_name, argument=0):
    """Patch a function and return a list that records its input's partition count on each call."""
    partition_counts = []
    original_fn = getattr(target, attr_name)

    def spy(*args):
        partition_counts.append(count_partitions(args[argument]))
        return original_fn(*args)

    monkeypatch.setattr(target, attr_name, spy)
    return partition_counts


def test_small_price_files_are_parsed_in_few_tasks(spark, tmp_path, monkeypatch):
    partition_counts = record_partition_counts(monkeypatch, quotes, "checkpoint")
    assert report_on_many_tickers(spark, tmp_path).first().status == "ok"
    assert max(partition_counts) <= spark.sparkContext.defaultParallelism + 1


def test_statements_read_small_quote_files_in_few_tasks(spark, tmp_path, monkeypatch):
    partition_counts = record_partition_counts(monkeypatch, reporting, "symbol_returns")
    report_on_many_tickers(spark, tmp_path, start=TRADING_DAYS[1])
    version_dir = reporting.get_latest_report_version(spark, str(tmp_path / "out"))
    statements = reporting.read_statements(spark, version_dir).collect()
    assert [row.n_scenarios for row in statements] == [2, 2]
    assert max(partition_counts) <= spark.sparkContext.defaultParallelism + 1


def test_stream_lists_and_reads_small_files_in_few_tasks(spark, tmp_path, monkeypatch):
    files = {
        f"S{i}.csv": [f"{TRADING_DAYS[0]},2,1,1,1,10,1,S{i},0.5"]
        for i in range(N_FILES)
    }
    input_dir = write_files(tmp_path / "in", files)
    tracker = spark.sparkContext.statusTracker()
    partition_counts = record_partition_counts(
        monkeypatch, QuoteIngestJob, "publish", argument=1
    )
    original_start, queries = QuoteIngestJob.start, []

    def start_and_record(*args):
        queries.append(original_start(*args))
        return queries[-1]

    monkeypatch.setattr(QuoteIngestJob, "start", start_and_record)
    assert (
        ingest_quote_files(spark, input_dir, str(tmp_path / "out")).count() == N_FILES
    )
    assert max(partition_counts) <= spark.sparkContext.defaultParallelism + 1
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(queries[0].runId))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) < N_FILES / 10


def test_mounted_path_writer_matches_spark_writer_without_extra_files(
    spark, tmp_path, monkeypatch
):
    symbols = ["A", "a", "^DJI", ".X", "../B", 'Q"\\ =%41', "{[*?]}:#'\t"]
    rows = [
        make_quote(symbol, day, 1e-7, None)
        for symbol in symbols
        for day in TRADING_DAYS[2::-1]
    ]
    quotes_df = frame(spark, "daily_quotes", rows)

    def write_and_read_back(dir_name, pattern):
        quote_files.write_quotes(quotes_df, str(tmp_path / dir_name))
        assert (tmp_path / dir_name / "_SUCCESS").exists()
        files = (tmp_path / dir_name).glob(pattern)
        return sorted((file.parent.name, file.read_bytes()) for file in files)

    direct_files = write_and_read_back("direct", "*/*")
    monkeypatch.setattr(quote_files, "new_mounted_path", lambda *_: None, raising=False)
    assert direct_files == write_and_read_back("hadoop", "*/part-*.csv")
    assert len(direct_files) == len(symbols)


def test_export_writes_one_file_per_ticker_and_replaces_only_exported_tickers(
    spark, tmp_path
):
    initial_df = frame(
        spark,
        "daily_quotes",
        [make_quote(symbol, TRADING_DAYS[0], 1.0) for symbol in ("A", "ÄÖ", "ÖÄ")],
    )
    update_df = frame(spark, "daily_quotes", [make_quote("ÄÖ", TRADING_DAYS[0], 2.0)])
    quotes.export_quote_files(initial_df, str(tmp_path))
    summary = quotes.export_quote_files(update_df, str(tmp_path)).collect()
    assert {row.symbol: row.min_pct for row in summary} == {"A": 1, "ÄÖ": 2, "ÖÄ": 1}
    assert len(list(tmp_path.glob("*/quotes/*/*"))) == 4


def test_lines_are_written_in_one_chunk_per_ticker_and_batch(
    spark, tmp_path, configure
):
    chunks = mounted._iter_chunks_by_key(
        pa.array([b"A", b"A", b"B"]), pa.array([b"1", b"2", b"3"])
    )
    assert list(chunks) == [(b"A", b"1\n2"), (b"B", b"3")]
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    rows = [make_quote(symbol, day, 1.0) for symbol in "AB" for day in TRADING_DAYS[:5]]
    quote_files.write_quotes(
        frame(spark, "daily_quotes", rows), str(tmp_path / "quotes")
    )
    for symbol in "AB":
        (file,) = tmp_path.glob(f"quotes/ticker={symbol}/*")
        first_fields = [line.split(",")[0] for line in file.read_text().splitlines()]
        assert first_fields == ["Date", *map(str, TRADING_DAYS[:5])]


def test_export_reads_back_small_files_in_few_tasks(spark, tmp_path, monkeypatch):
    sc = spark.sparkContext
    original_read = quotes.read_written_quotes

    def read_and_set_job_group(*args):
        written_df = original_read(*args)
        sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
        return written_df

    monkeypatch.setattr(quotes, "read_written_quotes", read_and_set_job_group)
    rows = [make_quote(f"S{i}", TRADING_DAYS[0], 1.0) for i in range(N_FILES)]
    try:
        summary_df = quotes.export_quote_files(
            frame(spark, "daily_quotes", rows), str(tmp_path)
        )
        assert len(summary_df.collect()) == N_FILES
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(tmp_path.name))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) <= sc.defaultParallelism + 1
