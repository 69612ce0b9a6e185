"""Column expressions and small transformations shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

# Ids are not unique, so the join key for a document is its id plus a hash of its text.
TEXT_KEYS = ["doc_id", "text_key"]
_MAX_BROADCAST_KEYS = 1_000_000


def select_keyed_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text_key`` and ``text``, plus any extra columns."""
    text = col("text").cast("string")
    doc_id = col("doc_id").cast("long")
    return docs.select(doc_id, xxhash64(text).alias("text_key"), text, *extra_cols)


def join_texts(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` onto ``df`` by document key, deduplicating ``docs`` to avoid fan-out.

    If ``df`` is small, its keys are broadcast so that only the matching texts are shuffled. ``df``
    is evaluated more than once, so it should be materialized or cheap to recompute.
    """
    texts = select_keyed_texts(docs)
    keys = df.select(*TEXT_KEYS)
    if keys.count() <= _MAX_BROADCAST_KEYS:
        texts = texts.join(broadcast(keys), TEXT_KEYS, "left_semi")
    return texts.dropDuplicates(TEXT_KEYS).join(df, TEXT_KEYS)


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid column name collisions in joins."""
    return F.struct("*").alias("row")


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column with the same name."""
    return flatten_row(df.select(row_struct(), fields.alias("fields")))


def flatten_row(df: DataFrame) -> DataFrame:
    """Flatten the ``row`` and ``fields`` structs. ``fields`` takes precedence on name collisions."""
    columns = {
        name.lower(): col(struct)[name].alias(name)
        for struct in ("row", "fields")
        for name in df.schema[struct].dataType.names
    }
    return df.select(*columns.values())


def assign_fold(doc_id: Column, n_folds: int) -> Column:
    """Assign a deterministic holdout fold from the CRC-32 of the id cast to a string."""
    return crc32(doc_id.cast("string").cast("binary")) % n_folds
