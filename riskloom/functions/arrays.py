"""Helpers for array column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, lit, size, struct, transform


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column) -> Column:
    return array_sum(values) / size(values)


def named_struct(**fields: Column) -> Column:
    """Build a struct column with the given field names."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced.

    Spark's subexpression elimination does not apply inside the lambdas of higher-order functions.
    """
    return transform(array(value), func)[0]
