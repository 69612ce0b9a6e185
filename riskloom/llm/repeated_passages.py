"""Passage-level deduplication against earlier documents, using one FM-index per shard.

Searching every document against every shard would be quadratic, so shards are keyed by content.
Each word window has an *anchor* (its minimizer: the minimum hash of the shorter n-grams inside it),
and consecutive windows with the same anchor form a *passage*. Identical windows have identical
anchors, so a passage is only searched in its anchor's shard, and only if another document shares
that anchor.

Two steps bound the shard size regardless of skew. Among passages with the same anchor and 64-bit
digest, the first is indexed and the last is queried on behalf of all later duplicates. When too
many distinct passages share an anchor, they are split into single-window passages, each anchored by
the hash of its full content.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, count_distinct, struct

from riskloom.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)
from riskloom.llm.batches import (
    Columns,
    chunk_batches,
    map_arrow_partitions,
    apply_struct_udf,
)
from riskloom.llm.documents import (
    TEXT_KEYS,
    select_keyed_texts,
    flatten_row,
    row_struct,
    join_texts,
)
from riskloom.llm.fm_index import FMIndex
from riskloom.llm.words import SPANS_TYPE, TokenizedTexts
from riskloom.workspace import ScratchDir, checkpoint

_PASSAGES_SCHEMA = (
    "doc_id long, text_key long, start long, length long, anchor long, digest long"
)
_CONTENT_KEYS = ["anchor", "digest"]


def remove_repeated_passages(
    docs_df: DataFrame,
    window: int = 50,
    shard_bytes: int = 6 << 20,
    max_variants: int = 1024,
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization, always against the
    original input. Every row is returned with its deduplicated ``text`` plus ``n_words`` (before
    removal), ``n_removed`` and ``removed_spans`` (half-open word ranges), which overwrite existing
    columns of the same names. The remaining text keeps its whitespace and any invalid UTF-8 bytes.
    A text whose words are all removed becomes empty, and a null text stays null.

    Rows with the same id, such as duplicate rows, are not deduplicated against each other. Rows
    with a null id are left unchanged and never cause removals. Empty input gives empty output.

    ``shard_bytes`` is the target text size per shard, and ``max_variants`` is the number of distinct
    passages above which an anchor is split. Both bound task memory and do not affect the result.
    """
    with ScratchDir(docs_df.sparkSession, "repeated-passages") as scratch:
        passages_df = _filter_shared_anchors(
            _extract_passages(docs_df, window), scratch
        )
        variant_counts_df = passages_df.groupBy("anchor").agg(
            count_distinct("digest").alias("n_variants")
        )
        skewed_anchors_df = scratch.store(
            variant_counts_df.filter(col("n_variants") > max_variants)
        )
        if not skewed_anchors_df.isEmpty():
            windows_df = _split_into_windows(
                passages_df.join(skewed_anchors_df, "anchor", "left_semi"),
                docs_df,
                window,
            )
            passages_df = passages_df.join(
                skewed_anchors_df, "anchor", "left_anti"
            ).unionByName(_filter_shared_anchors(windows_df, scratch))
        passage_texts_df = _with_passage_text(
            scratch.store(_select_representatives(passages_df)), docs_df
        )
        matches_df = scratch.store(_search(passage_texts_df, window, shard_bytes))
        repeats_df = checkpoint(_collect_repeats_by_document(passages_df, matches_df))

    joined_df = (
        select_keyed_texts(docs_df, row_struct())
        .drop("text")
        .join(repeats_df, TEXT_KEYS, "left")
    )
    schema = f"text string, n_words long, n_removed long, removed_spans {SPANS_TYPE}"
    text = col("row.text").cast("string")
    result_col = apply_struct_udf(
        joined_df, _cut, schema, text=text, repeats=col("passages")
    )
    return flatten_row(joined_df.select("row", result_col.alias("fields")))


def _extract_passages(docs_df: DataFrame, window: int) -> DataFrame:
    """Group each document's windows into passages of at most ``window`` windows each."""
    ngram_size = max(window // 3, 1)
    ngrams_per_window = window - ngram_size + 1

    def extract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunk_batches(batches):
            words = TokenizedTexts(chunk["text"])
            window_starts, offsets = words.windows(window)
            ngram_hashes = words.hash_runs(
                np.arange(len(words.starts) - ngram_size + 1), ngram_size
            )
            anchors = _sliding_minimum(ngram_hashes, ngrams_per_window)[window_starts]
            rows = offsets_to_parent_indices(offsets)
            bounds = _split_long_runs(
                find_run_offsets(anchors, rows), ngrams_per_window
            )
            first_windows = bounds[:-1]
            lengths = np.diff(bounds) + window - 1
            rows = rows[first_windows]
            starts = window_starts[first_windows]
            anchors = anchors[first_windows]
            yield _build_passage_columns(chunk, words, rows, starts, lengths, anchors)

    return map_arrow_partitions(
        select_keyed_texts(docs_df).filter("doc_id IS NOT NULL"),
        extract_partition,
        _PASSAGES_SCHEMA,
    )


def _split_into_windows(
    passages_df: DataFrame, docs_df: DataFrame, window: int
) -> DataFrame:
    def split_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunk_batches(batches):
            words = TokenizedTexts(chunk["text"])
            _, rows, starts, lengths = _locate_passages(words, chunk["passages"])
            n_windows = lengths - window + 1
            rows = np.repeat(rows, n_windows)
            starts = concat_ranges(starts, n_windows)
            lengths = np.full_like(starts, window)
            anchors = words.hash_runs(starts, lengths)
            yield _build_passage_columns(chunk, words, rows, starts, lengths, anchors)

    doc_passages_df = _group_by_document(
        passages_df.select(*TEXT_KEYS, "start", "length").distinct()
    )
    return map_arrow_partitions(
        join_texts(doc_passages_df, docs_df), split_partition, _PASSAGES_SCHEMA
    )


def _build_passage_columns(
    chunk: pa.RecordBatch,
    words: TokenizedTexts,
    rows: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    anchors: np.ndarray,
) -> Columns:
    return {
        **{key: chunk[key].take(rows) for key in TEXT_KEYS},
        "start": starts - words.offsets[rows],
        "length": lengths,
        "anchor": anchors.view(np.int64),
        "digest": words.hash_runs(starts, lengths, kind=1).view(np.int64),
    }


def _filter_shared_anchors(passages_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Keep passages whose anchor occurs in another document, flagging if it is earlier or later."""
    passages_df = scratch.store(passages_df)
    id_ranges_df = passages_df.groupBy("anchor").agg(
        F.min("doc_id").alias("least_id"), F.max("doc_id").alias("greatest_id")
    )
    shared_df = passages_df.join(
        scratch.store(id_ranges_df.filter("least_id < greatest_id")), "anchor"
    )
    flag_exprs = [
        "least_id < doc_id AS has_earlier",
        "doc_id < greatest_id AS has_later",
    ]
    return scratch.store(shared_df.selectExpr(*passages_df.columns, *flag_exprs))


def _select_representatives(passages_df: DataFrame) -> DataFrame:
    """Keep each passage's first occurrence, and its last (``is_copy``) if in a later document."""
    occurrence = struct(*TEXT_KEYS, "start", "length", "has_earlier", "has_later")
    first_last_df = passages_df.groupBy(*_CONTENT_KEYS).agg(
        array(F.min(occurrence), F.max(occurrence)).alias("ends")
    )
    return (
        first_last_df.selectExpr(
            *_CONTENT_KEYS,
            "ends[0].doc_id AS first_id",
            "posexplode(ends) AS (pos, place)",
        )
        .filter("pos = 0 OR place.doc_id > first_id")
        .selectExpr(*_CONTENT_KEYS, "first_id", "pos = 1 AS is_copy", "place.*")
    )


def _with_passage_text(passages_df: DataFrame, docs_df: DataFrame) -> DataFrame:
    """Add each passage's ``text``, extracted from its source document."""
    passthrough_schema = passages_df.drop(*TEXT_KEYS, "start", "length").schema
    passthrough_cols = passthrough_schema.names

    def extract_text(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunk_batches(batches):
            words = TokenizedTexts(chunk["text"])
            passages, rows, starts, lengths = _locate_passages(words, chunk["passages"])
            yield {
                **{name: passages.field(name) for name in passthrough_cols},
                "doc_id": chunk["doc_id"].take(rows),
                "text": words.passages(starts, lengths),
            }

    schema = f"{passthrough_schema.toDDL()}, doc_id long, text binary"
    return map_arrow_partitions(
        join_texts(_group_by_document(passages_df), docs_df), extract_text, schema
    )


def _search(passages_df: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Find the repeated span of each passage, as a word offset (``skip``) and a ``length``."""

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in _shard_by_anchor(batches, shard_bytes):
            yield _search_shard(shard, window)

    schema = "anchor long, digest long, first_id long, is_copy boolean, skip long, length long"
    return map_arrow_partitions(
        passages_df.repartition("anchor").sortWithinPartitions("anchor"),
        search_partition,
        schema,
    )


def _shard_by_anchor(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch anchor-sorted passages into shards, never splitting an anchor across shards."""
    buffer: list[pa.RecordBatch] = []
    for chunk in chunk_batches(batches, chunk_bytes=shard_bytes // 4):
        buffer.append(chunk)
        if sum(batch["text"].nbytes for batch in buffer) >= shard_bytes:
            passages = pa.concat_batches(buffer)
            last_anchor_start = find_run_offsets(passages["anchor"].to_numpy())[-2]
            buffer = [passages.slice(last_anchor_start)]
            if last_anchor_start:
                yield passages.slice(0, last_anchor_start)
    if buffer:
        yield pa.concat_batches(buffer)


def _search_shard(shard: pa.RecordBatch, window: int) -> Columns:
    """Index the candidate source passages, then query the index with the candidate duplicates."""
    words = TokenizedTexts(shard["text"])
    vocabulary = words.to_arrow().dictionary_encode()
    word_ids = vocabulary.indices.to_numpy()
    doc_ranks = np.unique_inverse(shard["doc_id"].to_numpy()).inverse_indices.astype(
        np.int32
    )
    has_earlier, has_later, is_copy = (
        np.asarray(shard[flag]) for flag in ("has_earlier", "has_later", "is_copy")
    )
    indexed_rows = np.flatnonzero(has_later & ~is_copy)
    query_rows = np.flatnonzero(has_earlier)
    indexed_ids, query_ids = (
        word_ids[concat_ranges(words.offsets[rows], words.counts[rows])]
        for rows in (indexed_rows, query_rows)
    )
    is_indexed = np.bincount(indexed_ids, minlength=len(vocabulary.dictionary)) > 0
    symbols = np.cumsum(is_indexed, dtype=np.int32) * is_indexed

    index = FMIndex(
        symbols[indexed_ids],
        lengths_to_offsets(words.counts[indexed_rows]),
        doc_ranks[indexed_rows],
    )
    offsets = lengths_to_offsets(words.counts[query_rows])
    match_lengths = index.matching_statistics(
        symbols[query_ids], offsets, doc_ranks[query_rows]
    )

    # All windows of a passage overlap, so its full-window matches merge into a single interval.
    hits = np.flatnonzero(match_lengths >= window)
    bounds = np.searchsorted(hits, offsets)
    matched = np.flatnonzero(np.diff(bounds))
    first_hits = hits[bounds[matched]]
    last_hits = hits[bounds[matched + 1] - 1]
    matches = shard.select([*_CONTENT_KEYS, "first_id", "is_copy"]).take(
        query_rows[matched]
    )
    return {
        **dict(zip(matches.schema.names, matches.columns)),
        "skip": first_hits - offsets[matched],
        "length": last_hits + match_lengths[last_hits] - first_hits,
    }


def _collect_repeats_by_document(
    passages_df: DataFrame, matches_df: DataFrame
) -> DataFrame:
    """Join each representative's match back to the passages it represents, and group by document."""
    repeats_df = (
        passages_df.drop("length")
        .join(matches_df, _CONTENT_KEYS)
        .filter("is_copy = (doc_id > first_id)")
        .selectExpr(*TEXT_KEYS, "start + skip AS start", "length")
    )
    return _group_by_document(repeats_df.distinct())


def _cut(text: pa.Array, repeats: pa.Array) -> Columns:
    words = TokenizedTexts(text)
    _, _, starts, lengths = _locate_passages(words, repeats)
    spans, n_removed = words.cover(starts, lengths)
    changed_rows = np.flatnonzero(n_removed)
    cleaned_texts = pa.array(
        [_remove_spans(words, row, spans[row].as_py()) for row in changed_rows],
        pa.binary(),
    )
    take_indices = np.arange(len(text))
    take_indices[changed_rows] = len(text) + np.arange(len(changed_rows))
    return {
        "text": pa.concat_arrays(
            [text, cleaned_texts.cast(text.type, safe=False)]
        ).take(take_indices),
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed_spans": spans,
    }


def _remove_spans(words: TokenizedTexts, row: int, spans: list[dict]) -> bytes:
    """Remove each span and the whitespace after it, and also before it if it ends the text."""
    word_starts = np.append(
        words.starts[slice(*words.offsets[row : row + 2])], words.text_ends[row]
    )
    cut_points = word_starts[
        [bound for span in spans for bound in (span["start"], span["end"])]
    ]
    retained_ranges = list(
        pairwise([words.text_starts[row], *cut_points, words.text_ends[row]])
    )[::2]
    cleaned_text = b"".join(words.data[start:end] for start, end in retained_ranges)
    return (
        cleaned_text.rstrip() if spans[-1]["end"] == words.counts[row] else cleaned_text
    )


def _group_by_document(passages_df: DataFrame) -> DataFrame:
    """Collect distinct passages into one list per document, bounded in size by its word count."""
    passage_struct = struct(*passages_df.drop(*TEXT_KEYS).columns)
    return passages_df.groupBy(*TEXT_KEYS).agg(
        collect_list(passage_struct).alias("passages")
    )


def _locate_passages(
    words: TokenizedTexts, passage_lists: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Flatten per-text passage lists into passages, row indices, start word indices and lengths."""
    passages, offsets = from_list_array(passage_lists)
    rows = offsets_to_parent_indices(offsets)
    starts = words.offsets[rows] + passages.field("start").to_numpy()
    return passages, rows, starts, passages.field("length").to_numpy()


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _split_long_runs(offsets: np.ndarray, max_length: int) -> np.ndarray:
    """Split anchor runs longer than ``max_length`` windows, which only occur in repetitive text."""
    n_parts = -(-np.diff(offsets) // max_length)
    starts = np.repeat(offsets[:-1], n_parts) + max_length * concat_ranges(
        np.zeros_like(n_parts), n_parts
    )
    return np.append(starts, offsets[-1])
