"""Sequence packing: pack documents into training sequences with a target mixture of sources."""

from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_sort,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    rpad,
    struct,
    when,
)

from riskloom.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    find_run_offsets,
    to_binary_array,
)
from riskloom.llm.batches import (
    Columns,
    chunk_batches,
    map_arrow_partitions,
    broadcast_by_value,
)
from riskloom.llm.documents import select_keyed_texts
from riskloom.llm.key_ranges import sort_globally
from riskloom.llm.round_robin import RoundRobinScheduler
from riskloom.llm.tokenizer import ENCODING_CHUNK_BYTES, TextEncoder
from riskloom.workspace import new_run_dir, store

_PIECES_SCHEMA = (
    "doc_id long, source string, doc_tokens long, start long, length long, "
    "sequence_id long, offset long, ids binary"
)


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    window: int = 4096,
    weights: Mapping[str | None, float] | None = None,
    max_queues: int = 64,
) -> DataFrame:
    """Split documents into pieces and pack them into sequences of ``window`` tokens.

    Only the last sequence may be shorter. Each ``source`` is a queue of documents in ``doc_id``
    order, and deficit round-robin allocates its share of every sequence. By default, shares are
    proportional to token counts so that all queues drain together; the ``max_queues`` sources with
    the most documents get dedicated queues and the rest use a shared queue. With ``weights``, each
    named source gets a dedicated queue, and the shared queue's weight is read from the ``None``
    key. A drained queue's share is redistributed among the others, and zero-weight queues are
    scheduled last. No token is dropped or duplicated.

    Returns one row per piece: ``doc_id``, ``source``, ``doc_tokens``, ``start`` (within the
    document), ``length``, ``sequence_id``, ``offset`` (within the sequence) and ``ids`` (token ids
    as little-endian uint32 bytes). The result is independent of input order and partitioning.

    Null text is treated as empty and encodes to just the end token. Rows with a null source go to
    the shared queue. Null ids sort last in their queue, ties on id are broken by text hash, and
    duplicate rows are all packed. Other columns are ignored. Empty input produces empty output.
    """
    if weights is None:
        sources = _get_largest_sources(docs, max_queues)
    elif min(weights.values(), default=0) < 0:
        raise ValueError("Weights must not be negative.")
    else:
        sources = sorted(weights.keys() - {None})
    tokens = store(
        _tokenize_documents(docs, sources, encoder),
        new_run_dir(docs.sparkSession, "tokens"),
    )

    # Safe to collect: documents are sorted by queue, so there are fewer rows than partitions + queues.
    counts = tokens.groupBy("part", "queue").agg(F.sum("doc_tokens")).collect()
    partition_totals = np.zeros(
        max((row.part for row in counts), default=0) + 1, np.int64
    )
    queue_totals = [0] * (len(sources) + 1)
    for partition, queue, n_tokens in counts:
        partition_totals[partition] += n_tokens
        queue_totals[queue] += n_tokens
    queue_weights = (
        queue_totals
        if weights is None
        else [weights.get(name, 0) for name in [None, *sources]]
    )
    scheduler = RoundRobinScheduler(queue_totals, queue_weights, window)
    partition_starts = lengths_to_offsets(partition_totals)
    queue_starts = lengths_to_offsets(np.array(queue_totals))

    def split_into_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunk_batches(batches, "ids"):
            partitions = chunk["part"].to_numpy()
            queues = chunk["queue"].to_numpy()
            starts = (
                partition_starts[partitions]
                + chunk["start"].to_numpy()
                - queue_starts[queues]
            )
            gaps = starts - lengths_to_offsets(chunk["doc_tokens"].to_numpy())[:-1]
            for begin, end in pairwise(find_run_offsets(queues, gaps)):
                run_docs = chunk.slice(begin, end - begin)
                ids, offsets = from_binary_array(run_docs["ids"], dtype)
                piece_starts, positions = scheduler.place(
                    queues[begin], starts[begin] + offsets
                )
                yield _build_piece_columns(
                    run_docs,
                    ids,
                    offsets,
                    piece_starts - starts[begin],
                    positions,
                    window,
                )

    dtype = encoder.dtype
    return map_arrow_partitions(tokens, split_into_pieces, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence.

    The columns are ``sequence_id``, ``n_tokens``, ``piece_offsets`` and ``ids``. Token ids are
    padded to ``window`` unless the token count is a power of two. The offsets mark the attention
    boundaries for training.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    n_tokens = col("n_tokens")
    padded_length = when(bit_count(n_tokens) == 1, n_tokens).otherwise(window)
    ids = aggregate(
        col("pieces.ids"), lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_ids = rpad(
        ids, (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    piece_offsets = col("pieces.offset").alias("piece_offsets")
    return sequences.select(
        "sequence_id", "n_tokens", piece_offsets, padded_ids.alias("ids")
    )


def _get_largest_sources(docs: DataFrame, limit: int) -> list[str]:
    counts = (
        docs.select(col("source").cast("string")).dropna().groupBy("source").count()
    )
    return [row.source for row in counts.orderBy(desc("count"), "source").take(limit)]


def _tokenize_documents(
    docs: DataFrame, sources: list[str], encoder: TextEncoder
) -> DataFrame:
    """Sort documents by queue and tokenize them.

    ``start`` is a document's token offset within its partition (``part``). Queue 0 is the shared queue.
    """
    broadcast_encoder = broadcast_by_value(docs.sparkSession, encoder)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        token_offset = 0
        for chunk in chunk_batches(batches, chunk_bytes=ENCODING_CHUNK_BYTES):
            ids, offsets = broadcast_encoder.value.encode(chunk["text"])
            yield {
                **{name: chunk[name] for name in ("part", "queue", "doc_id", "source")},
                "start": token_offset + offsets[:-1],
                "doc_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets),
            }
            token_offset += len(ids)

    source = col("source").cast("string")
    queue = coalesce(array_position(lit(sources).cast("array<string>"), source), lit(0))
    queued_docs = select_keyed_texts(docs, source, queue.alias("queue"))
    schema = (
        "part int, queue int, doc_id long, source string, start long, doc_tokens long"
    )
    sorted_docs = sort_globally(queued_docs, "queue", "doc_id")
    return map_arrow_partitions(sorted_docs, tokenize_batches, f"{schema}, ids binary")


def _build_piece_columns(
    docs: pa.RecordBatch,
    ids: np.ndarray,
    offsets: np.ndarray,
    piece_starts: np.ndarray,
    positions: np.ndarray,
    window: int,
) -> Columns:
    """Build the output columns for the pieces of ``docs``.

    ``piece_starts`` are offsets into ``ids``; ``positions`` are global offsets in the packed output.
    """
    doc_indices = np.searchsorted(offsets, piece_starts, "right") - 1
    bounds = np.append(piece_starts, len(ids))
    return {
        **{
            name: docs[name].take(doc_indices)
            for name in ("doc_id", "source", "doc_tokens")
        },
        "start": piece_starts - offsets[doc_indices],
        "length": np.diff(bounds),
        "sequence_id": positions // window,
        "offset": positions % window,
        "ids": to_binary_array(ids.astype("<u4"), bounds),
    }
