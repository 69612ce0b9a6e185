"""Parse lines of vendor CSV files into typed columns.

Vendor files contain repeated headers, truncated lines and entire error pages, which Spark's CSV
reader would fail on or silently turn into nulls. They are read as text and parsed against a schema
here, so that every line is either accepted or can be reported with a rejection reason.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    lit,
    nullif,
    size,
    split,
    trim,
    when,
)
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructType

from riskloom.functions.text import parse_date, parse_decimal, parse_whole

_HEADER_PREFIX = "Date"
_PARSERS = {
    DateType(): parse_date,
    DoubleType(): parse_decimal,
    LongType(): parse_whole,
    StringType(): lambda field: nullif(field, lit("")),
}


def is_header() -> Column:
    return col("line_text").startswith(_HEADER_PREFIX)


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop all header lines, including those in the middle of concatenated files."""
    return lines.filter(~is_header())


def parse_lines(
    lines: DataFrame, schema: StructType, **required_fields: str
) -> DataFrame:
    """Add a typed column for each field of ``schema`` (null if malformed) and a ``status``.

    The status is the first match among: header, empty, short, the reason given by each
    ``field="reason"`` argument whose field is null, and accepted.
    """
    fields = col("fields")
    status = (
        when(is_header(), "header")
        .when(col("line_text") == "", "empty")
        .when(size(fields) < len(schema), "short")
    )
    for name, reason in required_fields.items():
        status = status.when(col(name).isNull(), reason)
    typed_columns = {
        field.name: _PARSERS[field.dataType](trim(get(fields, index)))
        for index, field in enumerate(schema)
    }
    # Use a generator so the split runs once; a pushed-down filter would repeat it for every field.
    split_fields = explode(array(split("line_text", ",", len(schema) + 1)))
    return (
        lines.withColumn("fields", split_fields)
        .withColumns(typed_columns)
        .withColumn("status", status.otherwise("accepted"))
        .drop("fields")
    )


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("status = 'accepted'")


def rejected(parsed_df: DataFrame, *ignored_statuses: str) -> DataFrame:
    """Return rejected lines with file name and reason, except headers and ``ignored_statuses``."""
    rejected_df = parsed_df.filter(
        ~col("status").isin("accepted", "header", *ignored_statuses)
    )
    return rejected_df.select(
        "file_path", "file_name", col("status").alias("reason"), "line_text"
    )


def clear_accepted_text(parsed_df: DataFrame) -> DataFrame:
    """Null out accepted lines' ``line_text`` before persisting; only rejection reports need it."""
    return parsed_df.withColumn(
        "line_text", when(col("status") != "accepted", col("line_text"))
    )
