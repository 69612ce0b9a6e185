"""On-disk format for a tokenized corpus: Simple-8b files sorted by ``doc_id``, plus a manifest.

Each file consists of these sections, all little-endian:

====================  =====================================================================
words                 unsigned 64-bit Simple-8b words
escapes               unsigned 16- or 32-bit token ids that overflowed their slot
block table           token, word and escape offsets of each block and of the end
document table        per document: its id, its end token offset, and a null flag for the id
trailer               entry count of each section, escape size in bytes, and ``S8BIDS01``
====================  =====================================================================
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from riskloom.llm import simple8b
from riskloom.llm.arrays import find_run_offsets, to_binary_array
from riskloom.llm.batches import (
    Columns,
    chunk_batches,
    map_arrow_partitions,
    broadcast_by_value,
)
from riskloom.llm.documents import select_keyed_texts
from riskloom.llm.files import SharedDirectory
from riskloom.llm.key_ranges import sort_globally
from riskloom.llm.tokenizer import ENCODING_CHUNK_BYTES, TextEncoder
from riskloom.operators.skew import estimate_task_count
from riskloom.workspace import store

_MAGIC = b"S8BIDS01"
_TRAILER_FORMAT = "<5Q8s"
_BLOCK_DTYPE = np.dtype(("<i8", 3))
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("end", "<i8"), ("id_is_null", "?")])
_MANIFEST_SCHEMA = (
    "part int, number int, file string, n_docs long, n_tokens long, n_bytes long"
)
# Sized so that the working arrays for encoding and decoding fit in the CPU cache.
_ID_BATCH_SIZE = 1 << 18


def write_token_files(
    docs_df: DataFrame,
    encoder: TextEncoder,
    output_dir: str,
    file_tokens: int = 1 << 26,
) -> DataFrame:
    """Tokenize all texts, write them to a new directory, and return the manifest (one row per file).

    Documents are sorted by ascending ``doc_id`` with nulls last, and ties are broken by a hash of
    the text. Duplicate rows are all written, and a null text is treated as empty. Other columns are
    ignored. Empty input produces no files. A file rolls over after the chunk of documents that
    brings it to ``file_tokens`` or more, so documents never span files.
    """
    token_dir = SharedDirectory(docs_df.sparkSession, f"{output_dir}/ids")
    broadcast_encoder = broadcast_by_value(docs_df.sparkSession, encoder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = chunk_batches(batches, chunk_bytes=ENCODING_CHUNK_BYTES)
        for file_index, first_chunk in enumerate(chunks):
            file_name, stream = token_dir.create(".s8b")
            with stream:
                writer = TokenFileWriter(stream)
                for chunk in chain([first_chunk], chunks):
                    writer.append(
                        chunk["doc_id"], *broadcast_encoder.value.encode(chunk["text"])
                    )
                    if writer.n_tokens >= file_tokens:
                        break
                n_docs = writer.finish()
                entry = {
                    "n_docs": n_docs,
                    "n_tokens": writer.n_tokens,
                    "n_bytes": stream.tell(),
                }
            entry |= {
                "part": first_chunk["part"][0].as_py(),
                "number": file_index,
                "file": file_name,
            }
            yield {column: [value] for column, value in entry.items()}

    sorted_df = sort_globally(select_keyed_texts(docs_df), "doc_id")
    return store(
        map_arrow_partitions(sorted_df, write_partition, _MANIFEST_SCHEMA),
        f"{output_dir}/manifest",
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read token files as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds its token ids
    serialized as little-endian unsigned 32-bit integers.
    """
    token_dir = SharedDirectory(spark, f"{input_dir}/ids")

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with token_dir.open(entry["file"]) as stream:
                reader = TokenFileReader(stream)
                for start_doc, end_doc in pairwise(
                    find_run_offsets(reader.offsets[:-1] // _ID_BATCH_SIZE)
                ):
                    offsets = reader.offsets[start_doc : end_doc + 1]
                    yield {
                        "doc_id": reader.doc_ids[start_doc:end_doc],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(
                            reader.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                        ),
                    }

    preceding_files = Window.orderBy("part", "number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start_col = coalesce(F.sum("n_tokens").over(preceding_files), lit(0)).alias("start")
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{input_dir}/manifest")
    entries_df = manifest_df.select("file", start_col).repartition(
        estimate_task_count(spark)
    )
    return map_arrow_partitions(
        entries_df, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFileWriter:
    """Streams Simple-8b words to a file and buffers the smaller sections until ``finish``."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self._escapes = []
        self._documents = []
        self._blocks = [np.zeros(1, _BLOCK_DTYPE)]

    @property
    def n_tokens(self) -> int:
        return int(self._blocks[-1][-1, 0])

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append one or more documents, each with at least one token."""
        documents = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
        documents["doc_id"], documents["id_is_null"] = (
            doc_ids.fill_null(0),
            doc_ids.is_null(),
        )
        documents["end"] = self.n_tokens + offsets[1:]
        self._documents.append(documents)
        for start in range(0, len(token_ids), _ID_BATCH_SIZE):
            blocks = simple8b.encode(token_ids[start : start + _ID_BATCH_SIZE])
            self._stream.write(blocks.words.astype("<u8", copy=False))
            self._escapes.append(blocks.escapes)
            self._blocks.append(self._blocks[-1][-1] + blocks.offsets[1:])

    def finish(self) -> int:
        """Write the buffered sections and the trailer, and return the number of documents."""
        sections = [
            np.concatenate(arrays)
            for arrays in (self._escapes, self._blocks, self._documents)
        ]
        for section in sections:
            self._stream.write(section.tobytes())
        escapes, blocks, documents = sections
        sizes = (blocks[-1, 1], *map(len, sections), escapes.itemsize)
        self._stream.write(struct.pack(_TRAILER_FORMAT, *sizes, _MAGIC))
        return len(documents)


class TokenFileReader:
    """Random-access reader for a token file. Tokens of ``doc_ids[i]`` start at ``offsets[i]``."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        trailer_bytes = struct.calcsize(_TRAILER_FORMAT)
        trailer = stream.read_at(trailer_bytes, max(stream.size() - trailer_bytes, 0))
        if not trailer.endswith(_MAGIC):
            raise ValueError("Not a token file, or one that was cut short.")
        n_words, n_escapes, n_blocks, n_docs, escape_bytes, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        self._escape_type = np.dtype(f"<u{escape_bytes}")
        self._escapes_at = 8 * n_words
        block_table_offset = self._escapes_at + escape_bytes * n_escapes
        self._blocks = self._read(block_table_offset, _BLOCK_DTYPE, 0, n_blocks)
        documents = self._read(
            block_table_offset + self._blocks.nbytes, _DOCUMENT_DTYPE, 0, n_docs
        )
        self.doc_ids = pa.array(
            documents["doc_id"].copy(), mask=documents["id_is_null"].copy()
        )
        self.offsets = np.append(0, documents["end"])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the blocks that contain them."""
        first, last = np.searchsorted(self._blocks[:, 0], [start + 1, end])
        offsets = self._blocks[first - 1 : last + 1]
        (base_offset, _), word_range, escape_range = offsets[[0, -1]].T
        blocks = simple8b.EncodedBlocks(
            self._read(0, np.dtype("<u8"), *word_range),
            self._read(self._escapes_at, self._escape_type, *escape_range),
            offsets,
        )
        return simple8b.decode(blocks)[start - base_offset : end - base_offset]

    def _read(
        self, section_offset: int, dtype: np.dtype, start: int, end: int
    ) -> np.ndarray:
        item_size = dtype.itemsize
        data = self._stream.read_at(
            (end - start) * item_size, section_offset + start * item_size
        )
        return np.frombuffer(data, dtype)
