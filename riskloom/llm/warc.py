"""Read and write web archives as seekable Zstandard bundles, indexed by record id.

An archive is a directory. ``bundles/`` holds the ``.warc.zst`` files, and ``index/`` is a Parquet
table with each record's bundle, frame, and offset and length within that frame. Reading a record
decompresses a single frame, regardless of bundle size.
"""

import hashlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    isnull,
    least,
    length,
    lit,
    make_valid_utf8,
    md5,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from riskloom.llm.batches import Columns, chunk_batches, map_arrow_partitions
from riskloom.llm.files import SharedDirectory
from riskloom.llm.seekable_zstd import SeekableReader, SeekableWriter
from riskloom.llm.warc_records import (
    RECORD_SCHEMA,
    Capture,
    format_record,
    parse_record,
)
from riskloom.operators.skew import join_lookup, semi_join, estimate_task_count
from riskloom.workspace import checkpoint, store

_INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset long, length long"
)
_FRAMES_PER_READ = 16
_INDEX_BATCH_SIZE = 4096
_COPIES_WRITTEN_TOGETHER = 1024


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 1 << 30,
    level: int = 3,
) -> DataFrame:
    """Write rows of ``page_id``, ``url`` and ``html`` to a new archive and return its index.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the row with the lowest ``page_id`` is written as
    a response record and the others as revisit records that refer to it. Null ids sort last, and
    ties are broken by a hash of the URL. Each duplicate row gets its own record and record id. A
    null or empty URL is written as ``about:invalid``. Invalid UTF-8 is preserved in payloads and
    replaced with U+FFFD in URLs. Extra columns are ignored, and empty input gives an empty archive.

    ``captured_at`` is the timestamp of all records and defaults to now. ``frame_bytes`` is the
    uncompressed frame size, and ``bundle_bytes`` is the size at which a task rolls over to a new
    file.
    """
    bundle_dir = SharedDirectory(pages.sparkSession, f"{folder}/bundles")
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_bundles(records: Iterator[tuple[Capture, bytes]]) -> Iterator[dict]:
        for first_record in records:
            file_name, stream = bundle_dir.create(".warc.zst")
            with stream:
                writer = SeekableWriter(stream, frame_bytes, level)
                for capture, record in chain([first_record], records):
                    frame, offset = writer.append(record)
                    yield {
                        "record_id": capture.record_id,
                        "page_id": capture.page_id,
                        "bundle": file_name,
                        "frame": frame,
                        "offset": offset,
                        "length": len(record),
                    }
                    if stream.tell() >= bundle_bytes:
                        break
                writer.finish()

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        rows = _iter_rows(chunk_batches(batches, "payload"))
        index_entries = write_bundles(_format_records(rows, date, min_revisit_bytes))
        while index_batch := list(islice(index_entries, _INDEX_BATCH_SIZE)):
            yield _rows_to_columns(index_batch)

    captures = _build_captures(pages)
    rows = _number_duplicates(
        captures.drop("digest"), _find_duplicate_captures(captures, min_revisit_bytes)
    )
    return store(
        map_arrow_partitions(rows, write_partition, _INDEX_SCHEMA), f"{folder}/index"
    )


def read_archive(
    spark: SparkSession, folder: str, wanted: DataFrame | None = None
) -> DataFrame:
    """Read an archive's records from its bundles and verify their payload digests.

    If ``wanted``, a DataFrame of ``record_id`` or ``page_id``, is given, only the frames containing
    those records are read. A revisit record has a null ``payload`` but carries the size and digest
    of the payload it refers to.
    """
    bundle_dir = SharedDirectory(spark, f"{folder}/bundles")

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for bundle, bundle_entries in groupby(
            _iter_rows(batches), itemgetter("bundle")
        ):
            with bundle_dir.open(bundle) as stream:
                reader = SeekableReader(stream)
                for frame, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    content = reader.frame(frame)
                    byte_ranges = map(itemgetter("offset", "length"), frame_entries)
                    yield _rows_to_columns(
                        [
                            parse_record(content[offset : offset + size])
                            for offset, size in byte_ranges
                        ]
                    )

    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    if wanted is not None:
        index = semi_join(index, wanted, *wanted.columns)
    frame_group = floor(col("frame") / _FRAMES_PER_READ)
    locations = index.select("bundle", "frame", "offset", "length")
    locations = locations.repartition(estimate_task_count(spark), "bundle", frame_group)
    return map_arrow_partitions(
        locations.sortWithinPartitions("bundle", "frame"), read_partition, RECORD_SCHEMA
    )


def _build_captures(pages: DataFrame) -> DataFrame:
    """Derive each page's ``payload``, ``digest`` and row ``key``.

    Payloads are compared by SHA-256 because SHA-1 collisions can be crafted.
    """
    payload = (
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("payload")
    )
    url = make_valid_utf8(col("url").cast("string")).alias("url")
    captures = pages.select(col("page_id").cast("long"), url, payload)
    captures = captures.withColumn("digest", unhex(sha2("payload", 256)))
    key_json = to_json(struct("page_id", "url", "digest"))
    return captures.withColumn("key", unhex(md5(key_json)))


def _find_duplicate_captures(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the ``key`` of each capture that revisits an ``original`` or has ``n_copies`` > 1."""
    size = length("payload").alias("size")
    by_row = captures.groupBy("key", "page_id", "url", "digest", size)
    distinct_captures = checkpoint(by_row.agg(count("*").alias("n_copies")))
    first_capture = F.min(struct(isnull("page_id"), "page_id", "key", "url")).alias(
        "first"
    )
    by_payload = distinct_captures.filter(col("size") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = by_payload.agg(first_capture, count("*").alias("n")).filter("n > 1")
    is_revisit = col("key") != col("first.key")
    original = when(is_revisit, struct("first.key", "first.page_id", "first.url"))
    return checkpoint(
        join_lookup(distinct_captures, originals, ["digest"], "left")
        .filter(is_revisit | (col("n_copies") > 1))
        .select("key", "n_copies", original.alias("original"))
    )


def _number_duplicates(captures: DataFrame, repeats: DataFrame) -> DataFrame:
    """Add each capture's ``original``, if any, and its ``number`` among identical rows.

    The join key is the capture's own key, so a payload shared by many pages causes no skew.
    Identical rows are deduplicated, then regenerated in blocks that are spread across tasks.
    """
    rows = join_lookup(captures, repeats, ["key"], "left")
    unique_rows = rows.filter("n_copies IS NULL OR n_copies = 1").withColumn(
        "number", lit(0)
    )
    duplicate_keys = repeats.filter("n_copies > 1")
    if duplicate_keys.isEmpty():
        return unique_rows
    block_start = col("number")
    max_number = col("n_copies") - 1
    block_starts = sequence(lit(0), max_number, lit(_COPIES_WRITTEN_TOGETHER))
    copy_numbers = sequence(
        block_start, least(block_start + _COPIES_WRITTEN_TOGETHER - 1, max_number)
    )
    duplicate_rows = (
        join_lookup(captures, duplicate_keys, ["key"])
        .dropDuplicates(["key"])
        .withColumn("number", explode(block_starts))
        .repartition(estimate_task_count(captures.sparkSession), "key", "number")
        .withColumn("number", explode(copy_numbers))
    )
    return unique_rows.unionByName(duplicate_rows)


def _format_records(
    rows: Iterable[dict], date: str, min_revisit_bytes: int
) -> Iterator[tuple[Capture, bytes]]:
    for row in rows:
        key, copy_number = row["key"], row["number"]
        capture = Capture(key, row["page_id"], row["url"])
        original = row["original"] and Capture(**row["original"])
        if copy_number:
            if len(row["payload"]) >= min_revisit_bytes:
                original = original or capture
            copy_key = hashlib.md5(
                b"%b %d" % (key, copy_number), usedforsecurity=False
            ).digest()
            capture = capture._replace(key=copy_key)
        yield capture, format_record(capture, date, row["payload"], original)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _rows_to_columns(rows: list[dict]) -> Columns:
    return {name: [row[name] for row in rows] for name in rows[0]}
