"""Round-trip tests for Simple-8b encoding and token files."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import simple8b
from riskloom.llm.tables import BYTE_TOKENIZER, load_encoder
from riskloom.llm.token_files import (
    TokenFileReader,
    TokenFileWriter,
    read_token_files,
    write_token_files,
)
from tests.compare import to_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    reference_token_ids,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)

EDGE_VALUES = sorted(
    {(2**bits - delta) % 2**32 for bits in range(33) for delta in range(3)}
)
VALUE_RUNS = st.lists(
    st.tuples(st.sampled_from(EDGE_VALUES), st.sampled_from([1, 1, 2, 7, 61, 300]))
)


@settings(deadline=None, database=None, derandomize=True)
@given(VALUE_RUNS, st.sampled_from([1, 7, 256, 1024]), st.sampled_from(["<u2", "<u4"]))
def test_simple8b_round_trip(runs, block_size, dtype):
    ids = np.array(
        [value for value, length in runs for _ in range(length)], "<u4"
    ).astype(dtype)
    assert simple8b.decode(simple8b.encode(ids, block_size)).tolist() == ids.tolist()


@pytest.mark.parametrize(
    ("ids", "words", "escapes"),
    [
        ([0] * 240, [0x0000000000000000], []),
        ([0x123, 0x456, 0x789, 0xABC, 0xDEF], [0xBDEFABC789456123], []),
        ([*range(14), 50_000], [0x5FDCBA9876543210], [50_000]),
    ],
)
def test_simple8b_packs_words_fully_and_escapes_outliers(ids, words, escapes):
    blocks = simple8b.encode(np.array(ids, "<u2"))
    assert (blocks.words.tolist(), blocks.escapes.tolist()) == (words, escapes)


def test_reader_supports_range_reads_and_rejects_truncated_file():
    rng = np.random.default_rng(6)
    stream = pa.BufferOutputStream()
    ids = (rng.zipf(1.2, 9000) % 2**32).astype("<u4")
    writer = TokenFileWriter(stream)
    writer.append(pa.array([7, None]), ids[:2500], np.array([0, 1, 2500]))
    writer.append(pa.array([9]), ids[2500:], np.array([0, 6500]))
    writer.finish()
    content = stream.getvalue()
    reader = TokenFileReader(pa.BufferReader(content))
    assert (reader.doc_ids.to_pylist(), reader.offsets.tolist()) == (
        [7, None, 9],
        [0, 1, 2500, 9000],
    )
    for start, end in [
        (0, 9000),
        (0, 1),
        (1023, 1025),
        (1024, 2048),
        (2499, 2501),
        (8999, 9000),
    ]:
        assert reader.ids(start, end).tolist() == ids[start:end].tolist()
    assert content.size < ids.nbytes * 0.7
    with pytest.raises(ValueError, match="cut short"):
        TokenFileReader(pa.BufferReader(content[:-1]))


def test_documents_round_trip_in_order_across_multiple_files(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
        }
    )
    output_dir = str(tmp_path / "token files")
    texts = [
        *edge_case_texts(),
        *((1000 - 7 * i, generate_text(i, i)) for i in range(60)),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    manifest_df = write_token_files(
        docs_df, load_encoder(BYTE_TOKENIZER), output_dir, file_tokens=500
    )
    assert manifest_df.count() > manifest_df.select("part").distinct().count() > 1
    # Simulate a partial file left behind by a task that failed mid-write.
    Path(output_dir, "ids", "lost.s8b").write_bytes(b"half a file")

    rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert to_sorted_rows(actual) == to_sorted_rows(
        (doc_id, reference_token_ids(BYTE_TOKENIZER, text)) for doc_id, text in texts
    )
    sorted_doc_ids = sorted(doc_id for doc_id, _ in texts if doc_id is not None)
    assert [row.doc_id for row in rows] == [*sorted_doc_ids, None, None]
    assert [row.n_tokens for row in rows] == [len(ids) for _, ids in actual]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows[:-1]]),
    ]
