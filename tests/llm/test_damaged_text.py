"""Bytes that are not UTF-8, which Spark and Parquet let through, stop no operator."""

import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.llm.__main__ import QUERIES
from riskloom.llm.repeated_passages import remove_repeated_passages
from riskloom.llm.tables import BYTE_TOKENIZER, WORD_TOKENIZER
from riskloom.llm.warc_records import payload_digest
from tests.llm.corpus import reference_token_ids, generate_text, write_corpus

# Deliberately corrupted for the test: Latin-1, a character cut short, a surrogate, a stray byte.
INVALID_UTF8_SAMPLES = [
    b"caf\xe9 au lait",
    b"cut \xe6\xbc",
    b"\xed\xa0\x80 alone.",
    b"\xff",
]
PASSAGE = generate_text("shared", 60)
TEXTS = [b"%b %b" % (damage, PASSAGE.encode()) for damage in INVALID_UTF8_SAMPLES]


@pytest.fixture(scope="module")
def column_of(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("damaged")
    data_dir = write_corpus(folder, benchmark=[(1, PASSAGE)], labels=[(0, 1), (1, 0)])
    ids = pa.array(range(len(TEXTS)))
    texts = pa.array(TEXTS).view(pa.string())
    docs = {
        "doc_id": ids,
        "text": texts,
        "lang": ["en", "fr"] * 2,
        "source": ["web"] * 4,
    }
    pages = {"page_id": ids, "url": texts, "html": texts}
    pq.write_table(pa.table(docs), folder / "documents.parquet")
    pq.write_table(pa.table(pages), folder / "pages.parquet")

    def run(query):
        return sorted(query(spark, data_dir).collect())

    with ThreadPoolExecutor(4) as pool:
        started = {query.__name__: pool.submit(run, query) for query in QUERIES}
    return lambda query, column: [row[column] for row in started[query].result()]


@pytest.mark.parametrize("query", [query.__name__ for query in QUERIES])
def test_every_row_gets_a_result(column_of, query):
    assert column_of(query, 0) == list(range(len(TEXTS)))


@pytest.mark.parametrize(
    ("query", "file_name"),
    [("token_files", BYTE_TOKENIZER), ("packed_pieces", WORD_TOKENIZER)],
)
def test_tokenizers_see_replacement_characters(column_of, query, file_name):
    ids = (
        reference_token_ids(file_name, text.decode(errors="replace")) for text in TEXTS
    )
    assert column_of(query, "ids_crc32") == [
        zlib.crc32(np.array(each, "<u4")) for each in ids
    ]


def test_payloads_keep_their_bytes(column_of):
    assert column_of("archived_pages", "payload_digest") == list(
        map(payload_digest, TEXTS)
    )


def test_cut_texts_keep_their_bytes(spark):
    docs = spark.createDataFrame(pa.table({"doc_id": range(len(TEXTS)), "text": TEXTS}))
    cut = remove_repeated_passages(docs).selectExpr("doc_id", "CAST(text AS binary)")
    assert [text for _, text in sorted(cut.collect())] == [
        TEXTS[0],
        *INVALID_UTF8_SAMPLES[1:],
    ]
