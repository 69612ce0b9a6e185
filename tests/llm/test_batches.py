"""Tests for size-bounded batch chunking and for broadcasting objects pickled by value."""

import subprocess
import sys

import pyarrow as pa

from riskloom.llm.batches import chunk_batches, broadcast_by_value
from riskloom.llm.tables import BYTE_TOKENIZER, load_encoder


def test_chunks_are_bounded_and_preserve_all_rows():
    batch = pa.record_batch({"text": ["x" * 30_000, *[None] * 50, *["y" * 3000] * 10]})
    chunks = list(chunk_batches([batch.slice(0, 0), batch], chunk_bytes=8192))
    assert pa.concat_batches(chunks) == batch
    assert len(chunks[0]) == 1 and max(map(len, chunks)) <= 8


def test_broadcast_object_works_without_package_installed(spark, tmp_path):
    broadcast = broadcast_by_value(spark, load_encoder(BYTE_TOKENIZER))
    script = "import pickle, sys, pyarrow; pickle.load(sys.stdin.buffer).encode(pyarrow.array(['a']))"
    with open(broadcast._path, "rb") as pickle_file:
        subprocess.run(
            [sys.executable, "-Ic", script], stdin=pickle_file, cwd=tmp_path, check=True
        )
