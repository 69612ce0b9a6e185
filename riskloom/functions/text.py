"""Strict field parsers for price and quote files, and string encodings of keys.

Spark's casts are too lenient for vendor files: they accept ``NaN``, ``1d``, ``2024-1-5`` or a bare
year. Each parser here returns null unless the entire field matches the expected format.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    concat,
    lit,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from riskloom.functions.numeric import finite_or_null

_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_INTEGER_PATTERN = r"^[+-]?[0-9]++(?:\.0*+)?\z"


def parse_date(field: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return when(field.rlike(_DATE_PATTERN), field.try_cast("date"))


def parse_decimal(field: Column) -> Column:
    """Parse a finite decimal number with an optional exponent."""
    return finite_or_null(when(field.rlike(_DECIMAL_PATTERN), field.try_cast("double")))


def parse_whole(field: Column) -> Column:
    """Parse an integer-valued number, such as ``700``, ``700.0`` or ``7e2``."""
    integer_part = substring_index(field, ".", 1).try_cast("long")
    number = parse_decimal(field)
    return when(field.rlike(_INTEGER_PATTERN), integer_part).when(
        number % 1 == 0, number.try_cast("long")
    )


def split_ticker_list(ticker_list: Column) -> Column:
    """Split a comma-separated list into trimmed, non-empty entries, keeping duplicates."""
    entries = split(coalesce(ticker_list, lit("")), ",")
    return array_remove(transform(entries, lambda entry: trim(entry)), "")


def ticker_symbols(ticker_list: Column) -> Column:
    """Return the distinct symbols in a comma-separated list (case-sensitive)."""
    return array_distinct(split_ticker_list(ticker_list))


def scenario_key(trade_date: Column, symbol: Column) -> Column:
    """Build a composite string key in the format ``yyyy-MM-dd,SYMBOL``."""
    return concat(trade_date.cast("string"), lit(","), symbol)


def split_scenario_key(key: Column) -> Column:
    """Parse a scenario key into a struct of ``trade_date`` and ``symbol``."""
    parts = split(key, ",", 2)
    return struct(parts[0].cast("date").alias("trade_date"), parts[1].alias("symbol"))
