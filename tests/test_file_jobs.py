"""End-to-end tests for file-based jobs: outputs, quarantine, reruns and failure recovery.

All file contents, including the malformed lines, are synthetic.
"""

from datetime import date
from itertools import pairwise
from pathlib import Path

import pytest

from riskloom.jobs import quotes, reporting
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.lines import filter_accepted
from riskloom.sources.price_files import scan_prices
from riskloom.sources.quote_files import (
    select_accepted_quotes,
    read_written_quotes,
    scan_quotes,
)
from riskloom.sources.schemas import QUOTE_HEADER
from tests.compare import assert_same_rows, to_sorted_rows
from tests.failures import Interrupted, fail_after_calls
from tests.market import (
    TRADING_DAYS,
    NAN,
    PRICE_FILES,
    PRICE_HEADER,
    QUOTE_FILES,
    frame,
    make_quote,
    write_files,
)

FIRST_VERSION = "v00000000"
CLOSES = {"UP": [100, 110, 99, 108.9], "DOWN": [100, 80, 72, 90]}
RETURNS = {"UP": [10, -10, 10], "DOWN": [-20, -10, 25]}
EXPECTED_STATUSES = [
    (1, "ok", ["DOWN"], 9_000, 10_250, 11_375),
    (2, "missing_history", None, None, None, None),
    (3, "ok", [], 180, 220, 220),
]
EXPECTED_REPORT = [
    "Portfolio 1 has $10000 invested.",
    "In the worst case, portfolio 1 is worth $9000 a day later.",
    "Most likely, portfolio 1 is worth $10250 a day later.",
    "In the best case, portfolio 1 is worth $11375 a day later.",
]


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def portfolios(spark):
    rows = [(1, 10_000, 2, "UP,DOWN"), (2, 10_000, 2, "UP,down"), (3, 200, 1, "UP")]
    return frame(spark, "portfolios", rows)


@pytest.fixture
def price_folder(tmp_path):
    def build_lines(closes):
        return [
            PRICE_HEADER,
            *(f"{TRADING_DAYS[day]},,,,{close},," for day, close in enumerate(closes)),
        ]

    return write_files(
        tmp_path / "prices",
        {f"{symbol}.csv": build_lines(CLOSES[symbol]) for symbol in CLOSES},
    )


@pytest.fixture
def quote_folder(tmp_path):
    lines = [
        f"{TRADING_DAYS[day]},,,,,,,{symbol},{value}"
        for symbol, values in RETURNS.items()
        for day, value in enumerate(values)
    ]
    return write_files(
        tmp_path / "in", {"all.csv": [*lines[:3], QUOTE_HEADER, "cut", *lines[3:]]}
    )


def read_output_lines(directory):
    part_files = sorted(Path(directory).rglob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def test_prepare_quotes_orders_by_date_then_position_and_quarantines_invalid_lines(
    spark, tmp_path, output
):
    prepared_df = quotes.prepare_quotes(
        spark, write_files(tmp_path / "in", PRICE_FILES), output
    )
    assert_same_rows(
        prepared_df,
        [
            (date(2024, 1, 4), 9.0, 1.0, 5.0, 110.0, 700, 110.0, "AAA", 10.0),
            (date(2024, 1, 4), 9.0, 1.0, None, 55.0, None, None, "AAA", -50.0),
            (date(2024, 1, 5), 9.0, 1.0, 5.0, 121.0, 700, 121.0, "AAA", 120.0),
            (date(2024, 1, 3), None, None, None, 0.0, None, None, "^b +c%20.X", -100.0),
        ],
    )
    rejected_df = spark.read.parquet(f"{output}/{FIRST_VERSION}/rejected_prices")
    assert to_sorted_rows(rejected_df.select("file_name", "reason")) == [
        *(
            ("AAA.csv", reason)
            for reason in ("bad_close", "bad_date", "empty", "short")
        ),
        ("DOWN.csv", "bad_date"),
    ]
    assert (
        read_output_lines(f"{output}/{FIRST_VERSION}/quotes/ticker=AAA")[0]
        == QUOTE_HEADER
    )


def test_tickers_may_start_with_a_dot_or_an_underscore(spark, tmp_path, output):
    lines = [f"{TRADING_DAYS[0]},,,,100,,", f"{TRADING_DAYS[1]},,,,150,,", "cut"]
    file_names = ["UP.csv", ".DJI.csv", "_X +.csv", "_SUCCESS", ".upload.csv.part"]
    input_dir = write_files(tmp_path / "in", dict.fromkeys(file_names, lines))
    write_files(tmp_path / "in" / "more", {".SPX.csv": lines})
    write_files(tmp_path / "in" / "_temporary", {".HALF.csv": lines})
    symbols = [".DJI", ".SPX", "UP", "_X +"]

    prepared_df = quotes.prepare_quotes(spark, input_dir, output)
    assert to_sorted_rows(prepared_df.select("symbol", "pct_change")) == [
        (symbol, 50.0) for symbol in symbols
    ]
    rejected_df = spark.read.parquet(f"{output}/{FIRST_VERSION}/rejected_prices")
    assert to_sorted_rows(rejected_df.select("file_name")) == [
        (f"{symbol}.csv",) for symbol in symbols
    ]
    for pattern, n_files in (("*.csv", 3), (".DJI.csv", 1)):
        assert (
            filter_accepted(scan_prices(spark, f"{input_dir}/{pattern}")).count()
            == 2 * n_files
        )


def test_line_order_is_preserved_across_input_splits(
    spark, tmp_path, output, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    prices = [
        (TRADING_DAYS[3 - line_no % 4], 100.0 + line_no) for line_no in range(1500)
    ]
    lines = [f"{day},,,,{close},," for day, close in prices]
    input_dir = write_files(tmp_path / "in", {"A.csv": lines})
    closes = [close for _, close in sorted(prices)]
    expected = [
        (close, (close / prev_close - 1) * 100)
        for prev_close, close in pairwise(closes)
    ]
    prepared_df = quotes.prepare_quotes(spark, input_dir, output)
    assert_same_rows(prepared_df.select("close_price", "pct_change"), expected)


def test_prepare_quotes_rerun_replaces_quotes_without_deleting_files(
    spark, price_folder, output
):
    assert quotes.prepare_quotes(spark, price_folder, output).count() == 6
    paths_before = set(Path(output).rglob("*"))
    assert quotes.prepare_quotes(spark, f"{price_folder}/U*.csv", output).count() == 3
    assert select_accepted_quotes(scan_quotes(spark, output)).count() == 3
    assert paths_before < set(Path(output).rglob("*"))


def test_every_quote_line_is_skipped_loaded_or_quarantined(spark, tmp_path, output):
    loaded_df = quotes.load_quote_files(
        spark, write_files(tmp_path / "in", QUOTE_FILES), output
    )
    assert_same_rows(
        loaded_df.select("trade_date", "high_price", "volume", "symbol", "pct_change"),
        [
            *[(date(2024, 1, 2), 9.0, 700, "AAA", 1.5)] * 2,
            (date(2024, 1, 3), None, -1, "AAA", -2.0),
            *[(date(2024, 1, 2), None, None, "aaa", 0.0)] * 2,
            (date(2024, 1, 3), None, None, '"B', 0.5),
        ],
    )
    rejected_df = quotes.QuoteStore(spark, output).rejected_lines()
    reason_counts_df = rejected_df.groupBy("file_name", "reason").count()
    expected_counts = {"bad_date": 2, "bad_return": 5, "no_symbol": 1, "short": 2}
    assert to_sorted_rows(reason_counts_df) == [
        ("joined.csv", *pair) for pair in expected_counts.items()
    ]


def test_reload_upserts_new_and_changed_files(spark, tmp_path, output):
    def load(**returns):
        files = {
            f"{symbol}.csv": [f"2024-01-02,,,,,,,{symbol},{returns[symbol]}"]
            for symbol in returns
        }
        loaded_df = quotes.load_quote_files(
            spark, write_files(tmp_path / "in", files), output
        )
        return to_sorted_rows(loaded_df.select("symbol", "pct_change"))

    assert load(A=1, B=2) == load() == [("A", 1), ("B", 2)]
    assert load(B=20, C=3) == [("A", 1), ("B", 20), ("C", 3)]


@pytest.mark.parametrize("file_name", ["Ä b%#?+.csv", ".A.csv"])
def test_corrected_or_emptied_file_replaces_all_its_previous_rows(
    spark, tmp_path, output, file_name
):
    store = quotes.QuoteStore(spark, output)

    def load(*returns):
        lines = [f"2024-01-02,,,,,,,A,{value}" for value in returns]
        store.load(write_files(tmp_path / "in", {file_name: lines}))
        return store.quotes().count(), store.rejected_lines().count()

    assert [load(1, "wrong"), load(1, 2), load()] == [(1, 1), (2, 0), (0, 0)]


def test_ticker_part_files_accumulate_until_superseded_by_a_newer_version(
    spark, tmp_path, output
):
    def load(version, part_name, value):
        partition_dir = tmp_path / "files" / f"v{version:08}" / "quotes" / "ticker=A"
        partition_dir.mkdir(parents=True, exist_ok=True)
        write_files(partition_dir, {part_name: [f"2024-01-02,,,,,,,A,{value}"]})
        loaded_df = quotes.load_quote_files(
            spark, str(partition_dir / part_name), output
        )
        return sorted(row.pct_change for row in loaded_df.collect())

    load(0, "part-0.csv", 1)
    assert load(0, "part-1.csv", 2) == [1, 2]
    assert load(1, "part-0.csv", 3) == load(0, "part-2.csv", 4) == [3]


def test_prepare_and_load_rerun_does_not_duplicate_quotes(spark, price_folder, output):
    for _ in range(2):
        quotes.prepare_quotes(spark, price_folder, f"{output}/files")
        assert (
            quotes.load_quote_files(spark, f"{output}/files", f"{output}/table").count()
            == 6
        )


def test_scan_quotes_does_not_read_uncommitted_output(spark, price_folder, output):
    with fail_after_calls(quotes, "write_quotes"), pytest.raises(Interrupted):
        quotes.prepare_quotes(spark, price_folder, output)
    with pytest.raises(FileNotFoundError, match="no finished quotes"):
        scan_quotes(spark, output)


def test_strict_load_stores_no_quotes_if_a_line_is_rejected(
    spark, quote_folder, output
):
    with pytest.raises(quotes.RejectedLinesError, match="1 lines"):
        quotes.load_quote_files(spark, quote_folder, output, strict=True)
    store = quotes.QuoteStore(spark, output)
    assert store.quotes().isEmpty()
    assert to_sorted_rows(store.rejected_lines().drop("file_path")) == [
        ("all.csv", "short", "cut")
    ]


@pytest.mark.parametrize(("writes_done", "n_visible"), [(1, 0), (2, 6)])
def test_interrupted_load_can_be_retried(
    spark, quote_folder, output, writes_done, n_visible
):
    with fail_after_calls(KeyedTable, "upsert", after=writes_done), pytest.raises(
        Interrupted
    ):
        quotes.load_quote_files(spark, quote_folder, output)
    assert quotes.QuoteStore(spark, output).quotes().count() == n_visible
    assert quotes.load_quote_files(spark, quote_folder, output).count() == 6


def test_exported_files_round_trip_and_are_sorted_by_date(spark, output):
    rows = [
        (
            TRADING_DAYS[day],
            1e-300,
            0.1 + 0.2,
            None,
            1e22,
            volume,
            -0.5,
            symbol,
            day / 3,
        )
        for symbol, volume in (
            ("A", 2**60),
            ("a", None),
            ("B/C=D", 0),
            ('"B', 1),
            ('q\\" #', 2),
        )
        for day in (5, 1, 3)
    ]
    invalid_quote = make_quote("A", TRADING_DAYS[0], NAN)
    quotes.export_quote_files(
        frame(spark, "daily_quotes", [*rows, invalid_quote]), output
    )
    assert to_sorted_rows(read_written_quotes(spark, output)) == to_sorted_rows(rows)
    assert to_sorted_rows(
        select_accepted_quotes(scan_quotes(spark, output))
    ) == to_sorted_rows(rows)
    for part_file in Path(output).rglob("part-*"):
        header, *lines = part_file.read_text().splitlines()
        assert header == QUOTE_HEADER and lines == sorted(lines)
        assert len({line.split(",")[7] for line in lines}) == 1


def test_export_quarantines_unwritable_symbols(spark, output):
    rows = [
        make_quote(symbol, TRADING_DAYS[0], 1.0)
        for symbol in ("A", "C,D", "E\nF", " G", "")
    ]
    quotes.export_quote_files(frame(spark, "daily_quotes", rows), output)
    assert to_sorted_rows(scan_quotes(spark, output).select("status")) == [
        ("accepted",),
        ("header",),
    ]
    assert to_sorted_rows(
        spark.read.parquet(f"{output}/{FIRST_VERSION}/unwritable_quotes")
    ) == to_sorted_rows(rows[1:])


def test_prepare_quotes_rejects_prices_with_unwritable_symbols(spark, tmp_path, output):
    input_dir = write_files(
        tmp_path / "in", {"C,D.csv": [f"{day},,,,1,," for day in TRADING_DAYS[:2]]}
    )
    assert quotes.prepare_quotes(spark, input_dir, output).isEmpty()
    rejected_df = spark.read.parquet(f"{output}/{FIRST_VERSION}/rejected_prices")
    assert to_sorted_rows(rejected_df.select("reason")) == [("bad_symbol",)] * 2


def test_reexporting_a_ticker_replaces_only_its_partition(spark, output):
    def export(*rows):
        summary_df = quotes.export_quote_files(
            frame(spark, "daily_quotes", rows), output
        )
        return to_sorted_rows(summary_df.select("symbol", "n_rows", "max_pct"))

    export(
        make_quote("A", TRADING_DAYS[0], 1.0),
        make_quote("A", TRADING_DAYS[1], 2.0),
        make_quote("B", TRADING_DAYS[0], 3.0),
    )
    assert export(make_quote("A", TRADING_DAYS[0], 9.0)) == [
        ("A", 1, 9.0),
        ("B", 1, 3.0),
    ]
    assert select_accepted_quotes(scan_quotes(spark, output)).count() == 2
    assert [
        partition_dir.parents[1].name
        for partition_dir in Path(output).rglob("ticker=B")
    ] == [FIRST_VERSION]


def test_risk_report_writes_text_statuses_and_rejects(
    spark, quote_folder, portfolios, output
):
    report_df = reporting.risk_report(quote_folder, portfolios, output)
    version_dir = reporting.get_latest_report_version(spark, output)
    written_lines = read_output_lines(f"{version_dir}/report")
    start = written_lines.index(EXPECTED_REPORT[0])
    assert written_lines[start : start + 4] == EXPECTED_REPORT
    assert sorted(written_lines) == sorted(
        row["line_text"] for row in report_df.collect()
    )
    assert (
        to_sorted_rows(reporting.read_status(spark, version_dir).drop("total_amount"))
        == EXPECTED_STATUSES
    )
    rejected_df = spark.read.parquet(f"{version_dir}/rejected_quotes").drop("file_path")
    assert to_sorted_rows(rejected_df) == [("all.csv", "short", "cut")]

    with pytest.raises(FileExistsError):
        reporting.risk_report(quote_folder, portfolios, output)
    assert reporting.get_latest_report_version(spark, output) == version_dir


def test_failed_run_does_not_commit_a_report(spark, quote_folder, portfolios, output):
    def run(**options):
        return reporting.risk_report(
            quote_folder, portfolios, output, trials=None, **options
        )

    with fail_after_calls(reporting, "write_report"), pytest.raises(Interrupted):
        run()
    with pytest.raises(FileNotFoundError):
        reporting.get_latest_report_version(spark, output)
    assert run().count() == 8

    committed_version = reporting.get_latest_report_version(spark, output)
    with fail_after_calls(reporting, "write_report"), pytest.raises(Interrupted):
        run(overwrite=True)
    assert reporting.get_latest_report_version(spark, output) == committed_version
    assert run(overwrite=True).count() == 8
    assert reporting.get_latest_report_version(spark, output) > committed_version


def test_prices_to_report_resumes_after_last_completed_stage(
    price_folder, portfolios, output
):
    with fail_after_calls(reporting, "write_report"), pytest.raises(Interrupted):
        reporting.prices_to_report(price_folder, portfolios, output)
    with fail_after_calls(reporting, "prepare_quotes"):
        assert (
            to_sorted_rows(reporting.prices_to_report(price_folder, portfolios, output))
            == EXPECTED_STATUSES
        )
        with fail_after_calls(reporting, "assess_book"):
            assert (
                to_sorted_rows(
                    reporting.prices_to_report(price_folder, portfolios, output)
                )
                == EXPECTED_STATUSES
            )
    version_dir = reporting.get_latest_report_version(portfolios.sparkSession, output)
    assert set(EXPECTED_REPORT) < set(read_output_lines(f"{version_dir}/report"))


def test_prices_to_report_reruns_stages_whose_inputs_changed(
    price_folder, portfolios, output
):
    def get_best_values(portfolios_df, **options):
        status_df = reporting.prices_to_report(
            price_folder, portfolios_df, output, trials=None, **options
        )
        return to_sorted_rows(status_df.select("portfolio_id", "best_value"))

    first_df, third_df = (
        portfolios.filter(f"portfolio_id = {portfolio_id}") for portfolio_id in (1, 3)
    )
    assert get_best_values(first_df) == [(1, 11_375)]
    with fail_after_calls(reporting, "prepare_quotes"):
        assert get_best_values(third_df) == [(3, 220)]
        with fail_after_calls(reporting, "assess_book"), pytest.raises(Interrupted):
            get_best_values(third_df, seed=1)
    write_files(
        Path(price_folder),
        {"UP.csv": [f"{TRADING_DAYS[0]},,,,1,,", f"{TRADING_DAYS[1]},,,,2,,"]},
    )
    assert get_best_values(third_df) == [(3, 400)]


def test_failed_overwrite_does_not_resume_from_stale_quotes(
    price_folder, portfolios, output
):
    reporting.prices_to_report(
        f"{price_folder}/UP.csv", portfolios, output, trials=None
    )
    with fail_after_calls(quotes, "write_quotes"), pytest.raises(Interrupted):
        reporting.prices_to_report(price_folder, portfolios, output, overwrite=True)
    assert (
        to_sorted_rows(reporting.prices_to_report(price_folder, portfolios, output))
        == EXPECTED_STATUSES
    )


def test_empty_price_directory_marks_every_portfolio_as_missing_history(
    tmp_path, portfolios, output
):
    status_df = reporting.prices_to_report(
        write_files(tmp_path / "none", {}), portfolios, output
    )
    assert to_sorted_rows(status_df.select("status")) == [("missing_history",)] * 3
