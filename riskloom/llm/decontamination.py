"""Benchmark decontamination: detect n-gram overlap in documents using Wu-Manber search."""

from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    unhex,
    xxhash64,
)

from riskloom.functions.arrays import named_struct
from riskloom.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from riskloom.llm.batches import Columns, broadcast_by_value, apply_struct_udf
from riskloom.llm.documents import flatten_row, row_struct
from riskloom.llm.words import ASCII_NON_ALPHANUMERIC, SPANS_TYPE, TokenizedTexts
from riskloom.llm.wu_manber import WuManberMatcher
from riskloom.operators.skew import join_lookup
from riskloom.workspace import ScratchDir, checkpoint

_OVERLAP_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>"
)


def find_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, pass_bytes: int = 8 << 20
) -> DataFrame:
    """Mark the words in each document covered by a ``window``-word n-gram from a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Items
    shorter than ``window`` are matched in full, and items with no words are ignored. Every row is
    returned with ``n_words``, ``n_hit``, ``hit_spans`` (half-open word offsets) and ``item_ids``
    (sorted strings), replacing any existing columns with those names.

    A null text has no words, and rows are evaluated independently regardless of their ids. Items
    that share an id are listed once; items with a null id are matched but not listed. Either input
    may be empty.

    The benchmark's size is computed up front, and at most roughly ``pass_bytes`` of it is broadcast
    at a time. A larger benchmark takes multiple passes over the documents and gives the same
    result. Only the matches are materialized between passes, never the texts.
    """
    return flatten_row(_search(docs, benchmark, window, pass_bytes))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, pass_bytes: int = 8 << 20
) -> DataFrame:
    """Return the rows, unchanged, for which :func:`find_benchmark_overlap` finds no match."""
    return (
        _search(docs, benchmark, window, pass_bytes)
        .filter("fields.n_hit = 0")
        .select("row.*")
    )


class BenchmarkIndex:
    """Index of the distinct n-grams in a set of benchmark items, with one matcher per length.

    With a single shared matcher, one short item would cap every Wu-Manber shift at its length.
    """

    def __init__(self, item_ids: list[str | None], texts: pa.Array, window: int):
        words = _words(texts)
        encoded = words.to_arrow().dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._item_ids = item_ids
        token_ids = encoded.indices.to_numpy().astype(np.uint32)
        lengths = words.counts.clip(max=window)
        self._matchers = []
        for length in np.unique(lengths[lengths > 0]):
            counts = np.where(lengths == length, words.counts - length + 1, 0)
            ngrams = sliding_window_view(token_ids, length)[
                concat_ranges(words.offsets[:-1], counts)
            ]
            patterns, pattern_ids = np.unique(ngrams, axis=0, return_inverse=True)
            items = offsets_to_parent_indices(lengths_to_offsets(counts))[
                np.argsort(pattern_ids)
            ].astype(np.int32)
            self._matchers.append(
                (
                    WuManberMatcher(patterns),
                    items,
                    lengths_to_offsets(np.bincount(pattern_ids)),
                )
            )

    def search(
        self, texts: pa.Array, hit_spans: pa.Array, item_ids: pa.Array
    ) -> Columns:
        """Merge this index's matches with previously found spans and item ids, which may be null."""
        words = _words(texts)
        token_ids = pc.index_in(words.to_arrow(), self._vocabulary).fill_null(
            len(self._vocabulary)
        )
        token_ids = token_ids.to_numpy().astype(np.uint32)
        previous_spans, offsets = from_list_array(hit_spans)
        starts, ends = (
            previous_spans.field(name).to_numpy() for name in ("start", "end")
        )
        all_starts = [words.offsets[offsets_to_parent_indices(offsets)] + starts]
        all_lengths = [ends - starts]
        items_by_row = defaultdict(set)
        for matcher, items, item_offsets in self._matchers:
            match_starts, pattern_ids = matcher.find(token_ids)
            rows = np.searchsorted(words.offsets, match_starts, "right") - 1
            is_within_text = match_starts + matcher.length <= words.offsets[rows + 1]
            all_starts.append(match_starts[is_within_text])
            all_lengths.append(np.full(is_within_text.sum(), matcher.length))
            hits = zip(
                rows[is_within_text].tolist(), pattern_ids[is_within_text].tolist()
            )
            for row, pattern_id in set(hits):
                items_by_row[row].update(
                    items[
                        item_offsets[pattern_id] : item_offsets[pattern_id + 1]
                    ].tolist()
                )
        spans, n_hit = words.cover(
            np.concatenate(all_starts), np.concatenate(all_lengths)
        )
        merged_ids = [ids or [] for ids in item_ids.to_pylist()]
        for row, items in items_by_row.items():
            merged_ids[row] = sorted(
                {*merged_ids[row], *(self._item_ids[item] for item in items)} - {None}
            )
        return {
            "n_words": words.counts,
            "n_hit": n_hit,
            "hit_spans": spans,
            "item_ids": merged_ids,
        }


def _search(
    docs: DataFrame, benchmark: DataFrame, window: int, pass_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with its overlap in a ``fields`` struct."""
    *earlier_parts, last_part = _split_benchmark(benchmark, pass_bytes)
    rows = docs.select(
        row_struct(), lit(None).cast(f"struct<{_OVERLAP_SCHEMA}>").alias("fields")
    )
    if earlier_parts:
        hits = _find_matches(rows, earlier_parts, window)
        rows = join_lookup(rows.select("row", _text_digest()), hits, ["digest"], "left")
    return _match_benchmark_part(rows, last_part, window)


def _split_benchmark(benchmark: DataFrame, pass_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them into parts of roughly ``pass_bytes``."""
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    items = items.filter("text IS NOT NULL").distinct()
    n_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    n_parts = n_bytes // pass_bytes + 1
    part_id = pmod(xxhash64("item_id", "text"), n_parts)
    return [items.filter(part_id == i) for i in range(n_parts)]


def _find_matches(rows: DataFrame, parts: list[DataFrame], window: int) -> DataFrame:
    """Return the ``digest`` of each text that matches any part, with its matches in ``fields``."""
    with ScratchDir(rows.sparkSession, "benchmark-hits") as scratch:
        hit_dfs = []
        for part in parts:
            matched_df = _match_benchmark_part(rows, part, window).filter(
                "fields.n_hit > 0"
            )
            hit_dfs.append(
                scratch.store(matched_df.select(_text_digest(), "fields.*").distinct())
            )
        # Each text has at most one row per part, no matter how often it is duplicated.
        spans, ids = (flatten(collect_list(name)) for name in ("hit_spans", "item_ids"))
        fields = named_struct(hit_spans=spans, item_ids=sort_array(array_distinct(ids)))
        by_digest = reduce(DataFrame.union, hit_dfs).groupBy("digest")
        return checkpoint(by_digest.agg(fields.alias("fields")))


def _match_benchmark_part(rows: DataFrame, part: DataFrame, window: int) -> DataFrame:
    """Merge the matches from one benchmark part into the ``fields`` of each ``row``."""
    items = part.toArrow()
    index = BenchmarkIndex(
        items["item_id"].to_pylist(), items["text"].combine_chunks(), window
    )
    broadcast_index = broadcast_by_value(rows.sparkSession, index)

    def search(text: pa.Array, hit_spans: pa.Array, item_ids: pa.Array) -> Columns:
        return broadcast_index.value.search(text, hit_spans, item_ids)

    overlap = apply_struct_udf(
        rows,
        search,
        _OVERLAP_SCHEMA,
        text=col("row.text").cast("string"),
        hit_spans=col("fields.hit_spans"),
        item_ids=col("fields.item_ids"),
    )
    return rows.select("row", overlap.alias("fields"))


def _text_digest() -> Column:
    return unhex(sha2(col("row.text").cast("string"), 256)).alias("digest")


def _words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(texts, ASCII_NON_ALPHANUMERIC, lower=True)
