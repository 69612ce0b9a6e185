"""Main job: generate a text risk report for every portfolio from quote or price files.

Each run writes a new version of its output directory. ``statements`` holds each ticker's three
scenarios and rebalanced weight, ``status`` holds one row per portfolio with its outcomes or the
reason it has none, and ``report`` holds the text. The report is written last, so an interrupted
run never leaves a report that appears complete.
"""

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json, xxhash64

from riskloom.jobs.quotes import prepare_quotes
from riskloom.operators.allocation import equal_allocation
from riskloom.operators.outcomes import (
    assess_book,
    portfolio_status,
    build_rebalanced_book,
    report_lines,
    build_ticker_report,
)
from riskloom.operators.resampling import SEED, TRIALS
from riskloom.operators.returns import (
    build_market_history,
    symbol_returns,
    filter_date_range,
)
from riskloom.sources.lines import clear_accepted_text
from riskloom.sources.quote_files import (
    project_returns,
    read_written_quotes,
    select_rejected_quote_lines,
    scan_quotes,
)
from riskloom.sources.reports import write_report
from riskloom.sources.text_files import TextFiles, coalesce_small_files
from riskloom.sources.versions import Versions, writer_with_success_marker
from riskloom.workspace import checkpoint

_STATUS_SCHEMA = (
    "portfolio_id long, total_amount long, status string, losers array<string>,"
    " worst_value long, likely_value long, best_value long"
)


def risk_report(
    quote_path: str,
    portfolios: DataFrame,
    output: str,
    *,
    trials: int | None = TRIALS,
    seed: int = SEED,
    start: date | None = None,
    end: date | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Report on ``portfolios`` from a quote file, directory or glob, and return the report lines.

    Only quotes from ``start`` to ``end`` are used. Invalid lines are written to
    ``rejected_quotes``. A completed report is replaced only if ``overwrite`` is set.
    """
    spark = portfolios.sparkSession
    versions = Versions(spark, output)
    if versions.latest("report") and not overwrite:
        raise FileExistsError(
            f"{output} holds a finished report; set overwrite to replace it."
        )
    parsed_df = checkpoint(
        clear_accepted_text(scan_quotes(spark, quote_path)).select(
            "file_path",
            "file_name",
            "line_text",
            "status",
            "trade_date",
            "symbol",
            "pct_change",
        )
    )
    version = versions.new()
    writer_with_success_marker(select_rejected_quote_lines(parsed_df)).parquet(
        f"{version}/rejected_quotes"
    )
    quotes = filter_date_range(project_returns(parsed_df), start, end)
    _assess_and_report(quotes, portfolios, version, trials, seed)
    return report_lines(read_status(spark, version))


def prices_to_report(
    price_folder: str,
    portfolios: DataFrame,
    output: str,
    *,
    trials: int | None = TRIALS,
    seed: int = SEED,
    start: date | None = None,
    end: date | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Prepare quote files from raw prices, write the report and return each portfolio's status.

    A rerun with the same ``output`` skips a completed stage only if its inputs are unchanged. The
    quote stage depends on the price files' names, sizes and modification times and on the date
    range. The report stage also depends on the portfolios, trials and seed. ``overwrite`` forces
    both stages to rerun.
    """
    spark = portfolios.sparkSession
    versions = Versions(spark, output)

    def is_up_to_date(dataset: str, fingerprint: str, upstream: str) -> bool:
        dataset_version = versions.latest(dataset)
        upstream_version = versions.latest(upstream)
        is_current = (
            bool(dataset_version and upstream_version)
            and dataset_version.number >= upstream_version.number
        )
        return is_current and versions.is_marked(dataset_version.path, fingerprint)

    with coalesce_small_files(spark):
        fingerprint = _compute_fingerprint(
            TextFiles(spark, [price_folder]).stamps(), start, end
        )
    if (
        is_up_to_date("quotes", fingerprint, upstream="rejected_prices")
        and not overwrite
    ):
        quotes = read_written_quotes(spark, output)
    else:
        quotes = prepare_quotes(spark, price_folder, output, start, end)
        versions.mark(versions.latest("quotes").path, fingerprint)

    fingerprint = _compute_fingerprint(
        portfolios.select("portfolio_id", "total_amount", "ticker_list"), trials, seed
    )
    if not is_up_to_date("report", fingerprint, upstream="quotes"):
        version = versions.new()
        versions.mark(version, fingerprint)
        _assess_and_report(quotes, portfolios, version, trials, seed)
    return read_status(spark, get_latest_report_version(spark, output)).drop(
        "total_amount"
    )


def get_latest_report_version(spark: SparkSession, output: str) -> str:
    """Return the latest version path in ``output`` with a completed ``report`` and ``status``."""
    version = Versions(spark, output).latest("report")
    if version is None:
        raise FileNotFoundError(f"{output} holds no finished report.")
    return version.path


def read_status(spark: SparkSession, version: str) -> DataFrame:
    return spark.read.schema(_STATUS_SCHEMA).parquet(f"{version}/status")


def read_statements(spark: SparkSession, version: str) -> DataFrame:
    return spark.read.parquet(f"{version}/statements")


def _assess_and_report(
    quotes: DataFrame,
    portfolios: DataFrame,
    version: str,
    trials: int | None,
    seed: int,
) -> None:
    with coalesce_small_files(quotes.sparkSession):
        history = build_market_history(
            symbol_returns(quotes), equal_allocation(portfolios)
        )
    book = build_rebalanced_book(portfolios, history, trials, seed)
    assessed_df = checkpoint(assess_book(book, trials, seed))
    writer_with_success_marker(build_ticker_report(book, assessed_df)).parquet(
        f"{version}/statements"
    )
    writer_with_success_marker(portfolio_status(portfolios, assessed_df)).parquet(
        f"{version}/status"
    )
    write_report(
        report_lines(read_status(quotes.sparkSession, version)), f"{version}/report"
    )


def _compute_fingerprint(rows: DataFrame, *parameters: object) -> str:
    """Hash the rows and parameters into a fingerprint that is independent of row order."""
    row_hash = xxhash64(to_json(struct("*"), {"timeZone": "UTC"})).cast("decimal(38)")
    summary = (*rows.agg(count("*"), F.sum(row_hash)).first(), *parameters)
    return f"inputs-{hashlib.sha256(repr(summary).encode()).hexdigest()[:32]}"
