"""Round-trip tests for WARC archives. All pages and URLs are synthetic."""

import base64
import hashlib
import re
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard

from riskloom.llm import warc
from riskloom.llm.seekable_zstd import SeekableReader, SeekableWriter
from riskloom.llm.warc import read_archive, write_archive
from riskloom.llm.warc_records import Capture, format_record, parse_record
from tests.compare import to_sorted_rows
from tests.llm.corpus import make_dataframe, generate_text, with_conflicting_columns
from tests.market import frame

RECORD_HEADER_PATTERN = re.compile(
    rb"WARC/1\.1\r\n(?:[\w-]+: .*\r\n)*?Content-Length: (\d+)\r\n\r\n"
)
PAGES = [
    *(
        (n, f"https://site.test/{n}", generate_text(n % 70, 60, "de"))
        for n in range(90)
    ),
    (100, "https://site.test/a b\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (101, None, None),
    (102, "https://site.test/é", ""),
    (103, "https://site.test/long", generate_text("long", 30_000)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("archive") / "new")
    pages_df = make_dataframe(spark, "pages", PAGES)
    captured_at = datetime(2024, 5, 6, 12, tzinfo=UTC)
    write_archive(
        with_conflicting_columns(pages_df),
        archive_dir,
        captured_at,
        frame_bytes=4000,
        bundle_bytes=8000,
    )
    return archive_dir


def test_payloads_round_trip_and_are_deduplicated(spark, archive):
    records = {row.page_id: row for row in read_archive(spark, archive).collect()}
    assert len(records) == len(PAGES)
    for page_id, _, html in PAGES:
        record = records[page_id]
        payload = (html or "").encode()
        original_id = min(
            other_id
            for other_id, _, other_html in PAGES
            if (other_html or "") == (html or "")
        )
        assert (
            record.payload_digest
            == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        assert (record.payload_bytes, record.captured_at) == (
            len(payload),
            "2024-05-06T12:00:00Z",
        )
        actual = (
            record.record_type,
            record.payload,
            record.refers_to,
            record.refers_to_record,
        )
        if original_id == page_id:
            assert actual == ("response", payload, None, None)
        else:
            assert actual == (
                "revisit",
                None,
                original_id,
                records[original_id].record_id,
            )
    assert records[100].url == "https://site.test/a%20b%0D%0AWARC-Type:%20forged"
    assert (records[101].url, records[102].url) == (
        "about:invalid",
        "https://site.test/é",
    )


def test_bundles_are_standard_compressed_warc_files(archive):
    bundles = list(Path(archive, "bundles").glob("*.warc.zst"))
    n_records = 0
    for bundle in bundles:
        with bundle.open("rb") as file:
            remaining = (
                zstandard.ZstdDecompressor()
                .stream_reader(file, read_across_frames=True)
                .read()
            )
        while remaining:
            header = RECORD_HEADER_PATTERN.match(remaining)
            end = header.end() + int(header[1])
            assert remaining[end : end + 4] == b"\r\n\r\n"
            remaining = remaining[end + 4 :]
            n_records = n_records + 1
    assert len(bundles) > 1 and n_records == len(PAGES)


def test_looks_up_records_by_page_id_or_record_id(spark, archive):
    keys_df = frame(spark, "page_id long", [(42,), (42,)])
    (record,) = read_archive(spark, archive, keys_df).collect()
    keys_df = frame(spark, "record_id string", [(record.record_id,), ("unknown",)])
    assert read_archive(spark, archive, keys_df).collect() == [record]
    assert record.payload.decode() == PAGES[42][2]


def test_duplicate_rows_null_ids_and_small_payloads(spark, tmp_path):
    pages = [(page_id, "u", "large") for page_id in (None, 7, 7)]
    pages += [(page_id, "u", "tiny") for page_id in (8, 8, 9)]
    write_archive(
        make_dataframe(spark, "pages", pages), str(tmp_path), min_revisit_bytes=5
    )
    records = read_archive(spark, str(tmp_path)).collect()
    assert len({record.record_id for record in records}) == len(pages)
    assert to_sorted_rows(
        (row.page_id, row.record_type, row.refers_to) for row in records
    ) == [
        (7, "response", None),
        (7, "revisit", 7),
        *[(8, "response", None)] * 2,
        (9, "response", None),
        (None, "revisit", 7),
    ]


def test_skewed_duplicates_are_distributed_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "_COPIES_WRITTEN_TOGETHER", 8)
    pages = [(2, "u", "same")] * 801 + [(3, "u", "same")] * 16 + [(4, "u", "other")]
    index_df = write_archive(make_dataframe(spark, "pages", pages), str(tmp_path))
    assert (
        max(Counter(entry.bundle for entry in index_df.collect()).values())
        < len(pages) / 2
    )
    records = read_archive(spark, str(tmp_path)).collect()
    assert len({record.record_id for record in records}) == len(pages)
    assert Counter(
        (row.page_id, row.record_type, row.refers_to) for row in records
    ) == {
        (2, "response", None): 1,
        (2, "revisit", 2): 800,
        (3, "revisit", 2): 16,
        (4, "response", None): 1,
    }


def test_zstd_frames_are_read_independently():
    stream = pa.BufferOutputStream()
    writer = SeekableWriter(stream, frame_bytes=5, level=1)
    assert [writer.append(chunk) for chunk in (b"abc", b"def", b"g")] == [
        (0, 0),
        (0, 3),
        (1, 0),
    ]
    writer.finish()
    # Deliberately corrupt the first frame by overwriting its magic number.
    content = b"????" + stream.getvalue().to_pybytes()[4:]
    reader = SeekableReader(pa.BufferReader(content))
    assert (len(reader), reader.frame(1)) == (2, b"g")
    with pytest.raises(zstandard.ZstdError):
        reader.frame(0)
    with pytest.raises(ValueError, match="no seek table"):
        SeekableReader(pa.BufferReader(content[:-1]))


def test_rejects_corrupt_record():
    record = format_record(
        Capture(bytes(16), 1, "u"), "2024-05-06T12:00:00Z", b"right", None
    )
    # Deliberately corrupt the record: first alter its payload, then truncate it.
    with pytest.raises(ValueError, match="does not match its digest"):
        parse_record(record.replace(b"right", b"wrong"))
    with pytest.raises(ValueError, match="Not a whole"):
        parse_record(record[:-5])
