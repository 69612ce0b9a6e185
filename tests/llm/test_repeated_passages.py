"""Tests for the FM-index and repeated passage removal against brute-force search."""

import random

import numpy as np
import pytest

from riskloom.llm.arrays import lengths_to_offsets
from riskloom.llm.fm_index import FMIndex, build_suffix_array
from riskloom.llm.repeated_passages import remove_repeated_passages
from riskloom.llm.wavelet_tree import WaveletTree
from tests.compare import to_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    edge_case_texts,
    generate_text,
    split_words,
    with_conflicting_columns,
)


def reference_passage_removal(texts, window):
    def get_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_ids = {}
    texts_with_id = [
        (doc_id, text or "") for doc_id, text in texts if doc_id is not None
    ]
    for doc_id, text in sorted(texts_with_id, reverse=True):
        min_doc_ids |= dict.fromkeys(get_ngrams(text), doc_id)
    for doc_id, text in texts:
        removed_positions = {
            position
            for start, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
            for position in range(start, start + window)
        }
        words = split_words(text)
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), remaining_words


def collect_results(df):
    rows = df.select("doc_id", "n_words", "n_removed", "text").collect()
    return to_sorted_rows((*row[:3], split_words(row.text)) for row in rows)


def flatten_passages(passages):
    return np.concatenate(passages), lengths_to_offsets(
        np.array([len(passage) for passage in passages])
    )


def test_wavelet_tree_has_correct_ranks_and_near_entropy_size():
    rng = np.random.default_rng(1)
    sequence = np.unique_inverse(rng.zipf(1.6, 20_000)).inverse_indices
    tree = WaveletTree(sequence)
    symbols = rng.choice(sequence, 300)
    positions = rng.integers(0, 20_001, (2, 300))
    positions[:, 0] = 0, len(sequence)
    for ranks, ends in zip(tree.rank(symbols, positions).tolist(), positions):
        assert ranks == [
            (sequence[:end] == symbol).sum() for symbol, end in zip(symbols, ends)
        ]

    probs = np.bincount(sequence) / len(sequence)
    assert (
        tree.n_bits / len(sequence) < 2 - probs @ np.log2(probs) < np.log2(len(probs))
    )


def test_suffixes_are_sorted_up_to_separator():
    text = np.append(np.random.default_rng(2).choice(3, 500, p=[0.03, 0.9, 0.07]), 0)
    sort_keys = [
        symbol or position - len(text) for position, symbol in enumerate(text.tolist())
    ]
    assert build_suffix_array(text).tolist() == sorted(
        range(len(text)), key=lambda start: sort_keys[start:]
    )


@pytest.mark.parametrize("n_symbols", [1, 2, 9])
def test_matching_statistics_return_longest_match_in_lower_id_documents(n_symbols):
    rng = np.random.default_rng(n_symbols)
    indexed = [rng.integers(1, n_symbols + 1, size) for size in rng.integers(1, 40, 25)]
    queries = [*indexed, *(rng.integers(0, n_symbols + 1, 30) for _ in range(10))]
    doc_ids = rng.integers(0, 10, len(indexed))
    query_ids = rng.integers(0, 11, 35)

    expected = []
    for query, query_id in zip(queries, query_ids):
        earlier_text = b"|".join(
            bytes(list(passage))
            for passage, doc_id in zip(indexed, doc_ids)
            if doc_id < query_id
        )
        for start in range(len(query)):
            substrings = (
                bytes(list(query[start:end])) for end in range(start, len(query) + 1)
            )
            expected.append(
                max(
                    len(substring)
                    for substring in substrings
                    if substring in earlier_text
                )
            )
    index = FMIndex(*flatten_passages(indexed), doc_ids)
    assert (
        index.matching_statistics(*flatten_passages(queries), query_ids).tolist()
        == expected
    )


def test_edge_case_rows_and_passages_at_length_threshold(spark):
    words = generate_text("threshold", 200).split()
    spans = [(0, 200), (10, 59), (100, 150), (20, 71)]
    texts = [
        *edge_case_texts(),
        *(
            (100 + n, " ".join(words[start:end]))
            for n, (start, end) in enumerate(spans)
        ),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    deduped_df = remove_repeated_passages(docs_df)
    assert collect_results(deduped_df) == to_sorted_rows(
        reference_passage_removal(texts, 50)
    )
    assert deduped_df.columns == [*docs_df.columns, "n_removed", "removed_spans"]
    assert to_sorted_rows(deduped_df.select("row", "passages", "`a.b`").distinct()) == [
        ("extra",) * 3
    ]


@pytest.mark.parametrize(
    ("window", "limits"),
    [(6, {}), (6, {"shard_bytes": 4096, "max_variants": 2}), (1, {})],
)
def test_shard_limits_do_not_change_result(spark, window, limits):
    rng = random.Random(window)
    texts = [
        (rng.randrange(120), " ".join(rng.choices("abcd", [8, 4, 1, 1], k=n_words)))
        for n_words in rng.choices(range(60), k=150)
    ]
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, texts), window, **limits
    )
    assert collect_results(deduped_df) == to_sorted_rows(
        reference_passage_removal(texts, window)
    )


def test_remaining_text_preserves_whitespace(spark):
    texts = [
        "a b c\n",
        " x\ta b\nc  y\n\nz ",
        "x y\na b c\n",
        " a b c ",
        "a  b d\n",
        None,
    ]
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, list(enumerate(texts))), window=3
    )
    rows = sorted(deduped_df.select("doc_id", "text", "removed_spans").collect())
    assert [row.text for row in rows] == [
        "a b c\n",
        " x\ty\n\nz ",
        "x y",
        "",
        "a  b d\n",
        None,
    ]
    assert [row.removed_spans for row in rows] == [
        [],
        [(1, 4)],
        [(2, 5)],
        [(0, 3)],
        [],
        [],
    ]
