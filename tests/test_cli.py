"""Tests for the CLI. All input files, including their malformed lines, are synthetic."""

from unittest import mock

import pytest

from riskloom import cli
from riskloom.jobs.quotes import QuoteStore
from riskloom.sources.quote_files import read_written_quotes
from riskloom.streaming.quotes import QuoteIngestJob
from tests.market import TRADING_DAYS, PRICE_FILES, write_files


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        with mock.patch.object(cli, "build_session", return_value=spark):
            cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_reports_single_portfolio_from_quote_file_glob(run, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"A.csv": ["2024-01-02,,,,,,,A,2"], "skip.txt": ["x"]}
    )
    options = "--tickers", "A", "--amount", 100
    stdout = run("risk-report", f"{input_dir}/*.csv", tmp_path / "out", *options)
    assert stdout.splitlines()[-3:] == [
        "In the best case, portfolio 1 is worth $102 a day later.",
        "Portfolios: 1 ok",
        f"Report: {tmp_path}/out/v00000000/report",
    ]


def test_reads_portfolios_from_csv_file(run, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"A.csv": ["2024-01-02,,,,50,,", "2024-01-03,,,,51,,"]}
    )
    header = "portfolio_id,total_amount,number_of_stocks,ticker_list"
    write_files(tmp_path, {"portfolios.csv": [header, "7,100,1,A", '8,100,2,"A,B"']})
    options = "--portfolios", tmp_path / "portfolios.csv", "--exact"
    stdout = run("prices-to-report", input_dir, tmp_path / "out", *options)
    assert "portfolio 7 is worth $102" in stdout
    assert "Portfolios: 1 missing_history, 1 ok" in stdout


def test_report_respects_date_range_and_matches_saved_weights(run, spark, tmp_path):
    returns = {"A": [-30, 10, 20], "B": [40, -2, 20]}
    lines = [
        f"{TRADING_DAYS[day]},,,,,,,{symbol},{returns[symbol][day]}"
        for symbol in "AB"
        for day in range(3)
    ]
    input_dir = write_files(tmp_path / "in", {"all.csv": lines})
    options = "--tickers", "A,B", "--amount", 1000
    assert "worth $1200" in run("risk-report", input_dir, tmp_path / "all", *options)

    date_options = "--start", TRADING_DAYS[1], "--end", TRADING_DAYS[1]
    stdout = run("risk-report", input_dir, tmp_path / "day", *options, *date_options)
    statements = sorted(
        spark.read.parquet(f"{tmp_path}/day/v00000000/statements").collect()
    )
    assert statements == [
        (1, "A", 1, 500, 500, 500, False, 0.75, 750, 1, 1070, 1070, 1070),
        (1, "B", 1, -100, -100, -100, True, 0.25, 250, 1, 1070, 1070, 1070),
    ]
    portfolio_value = sum(
        row.new_amount * (1 + returns[row.symbol][1] / 100) for row in statements
    )
    assert stdout.count(f"worth ${portfolio_value:.0f} ") == 3


def test_prepare_quotes_filters_prices_by_date_range(run, spark, tmp_path):
    lines = [f"{TRADING_DAYS[day]},,,,{2**day},," for day in range(5)]
    input_dir = write_files(tmp_path / "in", {"A.csv": lines})
    output_dir = str(tmp_path / "out")
    run(
        "prepare-quotes",
        input_dir,
        output_dir,
        "--start",
        TRADING_DAYS[1],
        "--end",
        TRADING_DAYS[3],
    )
    quotes = read_written_quotes(spark, output_dir).collect()
    assert sorted(row.trade_date for row in quotes) == TRADING_DAYS[2:4]


def test_prepare_quotes_reports_rejected_lines(run, tmp_path):
    stdout = run(
        "prepare-quotes", write_files(tmp_path / "in", PRICE_FILES), tmp_path / "out"
    )
    assert "Rejected lines: 1 bad_close, 2 bad_date, 1 empty, 1 short" in stdout


def test_strict_load_exits_with_message_on_rejected_lines(run, tmp_path):
    input_dir = write_files(tmp_path / "in", {"A.csv": ["cut"]})
    with pytest.raises(SystemExit, match="lines were rejected"):
        run("load-quotes", input_dir, tmp_path / "out", "--strict")


def test_exported_quotes_can_be_loaded_and_ingested(run, spark, odd_dir, tmp_path):
    export_dir, load_dir, ingest_dir = (
        str(tmp_path / name) for name in ("files", "table", "stream")
    )
    run("export-quotes", odd_dir, export_dir, "--ticker", "ONCE")
    run("load-quotes", export_dir, load_dir, "--strict")
    run("ingest-quotes", export_dir, ingest_dir)
    assert QuoteStore(spark, load_dir).quotes().count() == 2
    assert QuoteIngestJob(spark, ingest_dir).table.read().count() == 2


def test_queries_are_listed_shown_and_saved(run, spark, odd_dir, tmp_path):
    assert "value_at_risk " in run("list")
    assert "ONCE" in run("query", "filter_symbol", odd_dir, "--ticker", "ONCE")
    run("query", "preview_quotes", odd_dir, "--save", tmp_path / "saved")
    assert spark.read.parquet(str(tmp_path / "saved")).count() == 10


def test_rejects_unsupported_query_option(run, odd_dir):
    with pytest.raises(SystemExit, match="takes no --seed"):
        run("query", "preview_quotes", odd_dir, "--seed", 1)
