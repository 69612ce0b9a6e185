"""Portfolio risk jobs and queries on Spark."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.jobs import backfill, quotes, reporting
from riskloom.operators.outcomes import report_lines
from riskloom.operators.resampling import SEED, TRIALS
from riskloom.plans.catalog import get_named_queries
from riskloom.session import build_session
from riskloom.sources.tables import (
    read_portfolios,
    read_table,
    read_tables,
    create_single_portfolio,
)
from riskloom.sources.versions import Versions
from riskloom.streaming.quotes import QuoteIngestJob

_QUERY_OPTIONS = ("output", "trials", "seed", "ticker", "n_scenarios", "months")
_REPORT_PREVIEW_LINES = 20


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    try:
        options.run(options)
    except (FileExistsError, quotes.RejectedLinesError) as exc:
        raise SystemExit(str(exc)) from None


def list_queries(options: Namespace) -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def run_query(options: Namespace) -> None:
    """Run a named query on a directory of tables."""
    query = get_named_queries()[options.name]
    values = vars(options)
    query_kwargs = {
        name: values[name] for name in _QUERY_OPTIONS if values[name] is not None
    }
    if unsupported := sorted(
        query_kwargs.keys() - inspect.signature(query).parameters.keys()
    ):
        raise SystemExit(
            f"{options.name} takes no --{unsupported[0].replace('_', '-')}"
        )
    result = query(_create_session(options), options.data_dir, **query_kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=False)


def prepare_quotes(options: Namespace) -> None:
    """Convert raw price files into quote files with daily returns."""
    spark = _create_session(options)
    quotes.prepare_quotes(
        spark, options.input, options.output, options.start, options.end
    )
    version = Versions(spark, options.output).latest("quotes").path
    print(f"Quotes: {version}/quotes")
    _print_rejected_summary(spark.read.parquet(f"{version}/rejected_prices"))


def load_quotes(options: Namespace) -> None:
    """Load quote files into a quote table."""
    store = quotes.QuoteStore(_create_session(options), options.output)
    store.load(options.input, options.strict)
    _print_rejected_summary(store.rejected_lines())


def export_quotes(options: Namespace) -> None:
    """Write the quote history as per-ticker files."""
    history = read_table(_create_session(options), options.data_dir, "daily_quotes")
    if options.ticker:
        history = history.filter(col("symbol").isin(options.ticker))
    quotes.export_quote_files(history, options.output)
    versions = Versions(history.sparkSession, options.output)
    if (version := versions.latest("quotes")) == versions.latest("unwritable_quotes"):
        print(
            f"Quotes whose symbol a quote file cannot hold: {version.path}/unwritable_quotes"
        )


def ingest_quotes(options: Namespace) -> None:
    """Ingest quote files as they arrive in a directory."""
    QuoteIngestJob(_create_session(options), options.output).follow(
        options.input, options.every
    )


def backfill_periods(options: Namespace) -> None:
    """Backfill outcomes for the historical periods missing from a results table."""
    table_names = "portfolios", "daily_quotes", "history_periods"
    tables = read_tables(_create_session(options), options.data_dir, *table_names)
    backfill.backfill_outcomes(*tables, options.output, redo=options.redo)


def risk_report(options: Namespace) -> None:
    """Report each portfolio's worst, most likely and best value from quote files."""
    _run_report(reporting.risk_report, options)


def prices_to_report(options: Namespace) -> None:
    """Prepare quotes and a report from raw price files, skipping completed stages on rerun."""
    _run_report(reporting.prices_to_report, options)


def _run_report(job: Callable[..., DataFrame], options: Namespace) -> None:
    if options.tickers and options.amount is None:
        raise SystemExit("--tickers needs --amount")
    spark = _create_session(options)
    portfolios = (
        read_portfolios(spark, options.portfolios)
        if options.portfolios
        else create_single_portfolio(spark, options.amount, options.tickers)
    )
    trials = None if options.exact else options.trials
    job_kwargs = {
        name: getattr(options, name) for name in ("seed", "start", "end", "overwrite")
    }
    job(options.input, portfolios, options.output, trials=trials, **job_kwargs)

    version = reporting.get_latest_report_version(spark, options.output)
    status_df = reporting.read_status(spark, version)
    for line in (
        report_lines(status_df)
        .orderBy("portfolio_id", "line_no")
        .take(_REPORT_PREVIEW_LINES)
    ):
        print(line["line_text"])
    print("Portfolios:", _format_value_counts(status_df, "status"))
    print(f"Report: {version}/report")


def _print_rejected_summary(lines: DataFrame) -> None:
    print("Rejected lines:", _format_value_counts(lines, "reason"))


def _format_value_counts(rows: DataFrame, column: str) -> str:
    counts = sorted(rows.groupBy(column).count().collect())
    return ", ".join(f"{count} {value}" for value, count in counts) or "none"


def _create_session(options: Namespace) -> SparkSession:
    return build_session(
        options.master, dict(pair.split("=", 1) for pair in options.conf)
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="riskloom", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *positional: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    def add_date_options(subparser: ArgumentParser) -> ArgumentParser:
        subparser.add_argument(
            "--start", type=date.fromisoformat, help="the first date to use"
        )
        subparser.add_argument(
            "--end", type=date.fromisoformat, help="the last date to use"
        )
        return subparser

    for name, handler in (
        ("risk-report", risk_report),
        ("prices-to-report", prices_to_report),
    ):
        report_parser = add_date_options(add_command(name, handler, "input", "output"))
        source_group = report_parser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--portfolios", help="a Parquet table or .csv file of portfolios"
        )
        source_group.add_argument(
            "--tickers", help="one portfolio's symbols, separated by commas"
        )
        report_parser.add_argument(
            "--amount", type=int, help="the dollars invested in --tickers"
        )
        report_parser.add_argument("--trials", type=int, default=TRIALS)
        report_parser.add_argument(
            "--exact", action="store_true", help="the limit of endless trials"
        )
        report_parser.add_argument("--seed", type=int, default=SEED)
        report_parser.add_argument(
            "--overwrite", action="store_true", help="redo finished work"
        )

    add_date_options(add_command("prepare-quotes", prepare_quotes, "input", "output"))
    load_parser = add_command("load-quotes", load_quotes, "input", "output")
    load_parser.add_argument(
        "--strict", action="store_true", help="fail on any rejected line"
    )
    export_parser = add_command("export-quotes", export_quotes, "data_dir", "output")
    export_parser.add_argument(
        "--ticker", action="append", help="export only this ticker"
    )
    ingest_parser = add_command("ingest-quotes", ingest_quotes, "input", "output")
    ingest_parser.add_argument(
        "--every", help="keep running, with a batch every e.g. '1 minute'"
    )
    backfill_parser = add_command("backfill", backfill_periods, "data_dir", "output")
    backfill_parser.add_argument(
        "--redo", action="append", type=int, default=[], metavar="PERIOD_ID"
    )

    add_command("list", list_queries)
    query_parser = add_command("query", run_query)
    query_parser.add_argument("name", choices=get_named_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--save", help="write the result to this new Parquet folder"
    )
    query_parser.add_argument(
        "--output", help="where a query that keeps tables or state puts them"
    )
    query_parser.add_argument("--trials", type=int)
    query_parser.add_argument("--seed", type=int)
    query_parser.add_argument("--ticker")
    query_parser.add_argument("--n-scenarios", type=int)
    query_parser.add_argument(
        "--months", nargs="+", type=date.fromisoformat, help="a date in each"
    )
    return parser
