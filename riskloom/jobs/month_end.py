"""Month-end close: publish the consolidated price history and compute risk metrics from it."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trunc

from riskloom.operators.ledger import month_end_risk_changes, month_end_runs
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.versions import Versions, writer_with_success_marker

_CHANGES_SCHEMA = (
    "portfolio_id long, run_date date, n_lots long,"
    " old_var double, after_history double, after_prices double, new_var double"
)


def publish_history(closes: DataFrame, output: str) -> DataFrame:
    """Write the consolidated history as a new version of ``output``, superseding earlier ones."""
    spark = closes.sparkSession
    path = Versions(spark, output).new(since=0)
    writer_with_success_marker(closes).parquet(path)
    return spark.read.schema(closes.schema).parquet(path)


def run_month_end_close(
    holdings: DataFrame,
    closes: DataFrame,
    trading_days: DataFrame,
    output: str,
    months: Collection[date] = (),
) -> DataFrame:
    """Run the close and return all stored results.

    Processes every month by default, or only those containing a date in ``months``. Each run
    overwrites only the rows for its ``run_date``. A placeholder row with a null ``portfolio_id``
    ensures that stale rows are replaced even if the run now produces no results.
    """
    table = KeyedTable(
        holdings.sparkSession, f"{output}/risk_changes", _CHANGES_SCHEMA, ["run_date"]
    )
    runs = month_end_runs(trading_days)
    if months:
        runs = runs.filter(
            trunc("run_date", "month").isin([day.replace(day=1) for day in months])
        )
    changes = month_end_risk_changes(holdings, closes, trading_days, runs)
    table.upsert(changes.unionByName(runs, allowMissingColumns=True))
    return table.read().filter(col("portfolio_id").isNotNull())
