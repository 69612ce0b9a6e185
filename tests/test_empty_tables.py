"""Tests that every query returns no rows and its documented schema for empty input tables."""

from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.plans.catalog import get_named_queries

CATALOGUE = (
    (Path(__file__).parents[1] / "docs" / "queries.md").read_text().replace("`", "")
)


@pytest.fixture
def data_dir(empty_dir):
    return empty_dir


@pytest.mark.parametrize("name", get_named_queries())
def test_empty_input_returns_no_rows_and_documented_schema(name, result):
    schema = from_arrow_schema(result.schema)
    columns = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )
    (entry,) = (
        line for line in CATALOGUE.splitlines() if line.startswith(f"| {name} |")
    )
    assert entry.endswith(f"| {columns} |")
    assert result.num_rows == 0
