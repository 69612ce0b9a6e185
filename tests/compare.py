"""Helpers for comparing Spark results against DuckDB results and expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.plans import with_shared_definitions
from riskloom.sources.schemas import TABLE_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')"
            )
        return connection.sql(sql).to_arrow_table()


def select(data_dir: str, query: str) -> pa.Table:
    """Run a query that may reference the shared SQL definitions."""
    return run_sql(data_dir, with_shared_definitions(query))


def load_returns_by_symbol(data_dir: str) -> pd.DataFrame:
    """Load returns pivoted to one row per date and one column per symbol, with NaN where missing."""
    returns = select(data_dir, "SELECT * FROM returns").to_pandas()
    return returns.pivot(
        index="trade_date", columns="symbol", values="return_pct"
    ).sort_index()


def load_held_changes(data_dir: str) -> dict[int, np.ndarray]:
    """Load each held portfolio's daily changes on dates with complete data, sorted ascending."""
    query = "SELECT portfolio_id, list(change_bp ORDER BY change_bp) FROM held_days GROUP BY ALL"
    return {
        portfolio: np.array(changes)
        for portfolio, changes in to_sorted_rows(select(data_dir, query))
    }


def load_ticker_lists(data_dir: str) -> dict[int, list[str]]:
    query = "SELECT portfolio_id, list(symbol ORDER BY symbol) FROM listed GROUP BY ALL"
    return dict(to_sorted_rows(select(data_dir, query)))


def nearest_rank(values: np.ndarray, p: float) -> float:
    rank = math.ceil(p * len(values) - 1e-9)
    return np.sort(values)[min(max(rank, 1), len(values)) - 1]


def is_near_percentile(
    estimate: float, values: np.ndarray, p: float, margin: float
) -> bool:
    return (
        nearest_rank(values, p - margin) <= estimate <= nearest_rank(values, p + margin)
    )


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Convert a result to plain tuples, sorted by non-float values first and then by floats."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*result.to_pydict().values(), strict=True)
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, comparing floats with a relative ``tolerance``."""
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        if _columns_match(actual, expected, tolerance):
            return
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        matches = (
            _values_match(left, right, tolerance)
            for left, right in zip(actual_row, expected_row, strict=True)
        )
        assert all(
            matches
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    """Assert that the result has the same column names, types and rows as the SQL query."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, sql)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(actual, expected)


def _column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _columns_match(actual: pa.Table, expected: pa.Table, tolerance: float) -> bool:
    """Fast equality check for large, flat tables. On False, the caller compares row by row."""
    if actual.shape != expected.shape or any(
        map(pa.types.is_nested, actual.schema.types)
    ):
        return False
    names = [str(index) for index in range(actual.num_columns)]
    sort_keys = [(name, "ascending") for name in names]
    sorted_columns = (
        table.rename_columns(names).sort_by(sort_keys).columns
        for table in (actual, expected)
    )
    return all(
        (
            np.allclose(left, right, rtol=tolerance, atol=0)
            if pa.types.is_floating(left.type)
            else left.equals(right)
        )
        for left, right in zip(*sorted_columns, strict=True)
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        math.inf if value != value else value
        for value in row
        if isinstance(value, float)
    ]
    return non_floats, [value is None for value in row], floats


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=100 * tolerance
        )
    return left == right
