"""Tests that every query with a SQL equivalent returns the same columns and rows as DuckDB."""

import pytest

from riskloom.plans import has_sql, load_sql
from riskloom.plans.catalog import get_named_queries
from tests.compare import assert_matches_sql


@pytest.mark.parametrize(
    "name", [name for name in get_named_queries() if has_sql(name)]
)
def test_query_matches_reference_sql(name, result, data_dir):
    assert_matches_sql(result, data_dir, load_sql(name))
    assert result.num_rows > 0
