"""Tests that the global sort preserves all rows and balances partitions, even with skewed keys."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from riskloom.llm.documents import select_keyed_texts
from riskloom.llm.key_ranges import RangePartitioner, sort_globally


@pytest.mark.parametrize(
    ("doc_id", "text"),
    [
        ("4000 - id", "id"),
        ("if(id % 4 = 0, id, 7)", "id"),
        ("if(id % 4 = 0, id, 7)", "'same'"),
        ("if(id % 4 = 0, id, NULL)", "NULL"),
    ],
    ids=["distinct ids", "one id", "one row", "null rows"],
)
def test_rows_are_sorted_and_balanced_across_partitions(spark, doc_id, text):
    docs_df = spark.range(0, 8000, 1, 32).selectExpr(
        f"{doc_id} AS doc_id", f"{text} AS text"
    )
    rows = sort_globally(select_keyed_texts(docs_df), "doc_id").collect()
    sort_keys = [
        (row.doc_id is None, row.doc_id, row.text_key, row.part) for row in rows
    ]
    assert sort_keys == sorted(sort_keys)
    assert Counter(row[:3] for row in rows) == Counter(
        select_keyed_texts(docs_df).collect()
    )
    assert max(Counter(row.part for row in rows).values()) < 0.4 * len(rows)


def test_range_count_scales_with_row_count(spark):
    position = col("id").cast("string").cast("binary").alias("position")
    small_partitioner, large_partitioner = (
        RangePartitioner(spark.range(n).select(position)) for n in (10_000, 20_000_000)
    )
    assert len(large_partitioner) > 8 * len(small_partitioner)
