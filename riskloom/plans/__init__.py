"""Named queries: functions of ``(spark, data_dir)`` that run operators on a directory of tables.

Queries expressible in SQL have a DuckDB equivalent in ``sql/NAME.sql``; tests compare the two.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable


def has_sql(name: str) -> bool:
    return _sql_path(name).is_file()


def load_sql(name: str) -> str:
    """Load a query's SQL, which expects views with the same names as the input tables."""
    return with_shared_definitions(_sql_path(name).read_text())


def with_shared_definitions(query: str) -> str:
    """Prepend ``sql/shared_definitions.sql`` to make ``query`` self-contained."""
    shared_sql = _sql_path("shared_definitions").read_text()
    return f"{shared_sql}\nSELECT * FROM (\n{query})"


def _sql_path(name: str) -> Traversable:
    return files(__name__) / "sql" / f"{name}.sql"
