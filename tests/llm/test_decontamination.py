"""Tests that Wu-Manber search matches a brute-force search while skipping most positions."""

import random
import re

import numpy as np
import pytest

from riskloom.llm import decontamination
from riskloom.llm.decontamination import drop_contaminated, find_benchmark_overlap
from riskloom.llm.wu_manber import WuManberMatcher
from riskloom.workspace import checkpoint
from tests.compare import to_sorted_rows
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    make_dataframe,
    generate_text,
    with_conflicting_columns,
)


def reference_overlap(texts, items, window):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    for doc_id, text in texts:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for item_id, item_words in (
            (item_id, tokenize(item_text)) for item_id, item_text in items
        ):
            size = min(len(item_words), window)
            ngrams = [
                item_words[start : start + size]
                for start in range(len(item_words) - size + 1)
            ]
            for start in range(len(words)):
                if size and words[start : start + size] in ngrams:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


@pytest.mark.parametrize("length", [1, 2, 3, 4, 10])
def test_matcher_finds_all_occurrences(length):
    rng = np.random.default_rng(length)
    text = rng.choice(3, 3000, p=[0.7, 0.2, 0.1]).astype(np.uint32)
    starts = [0, len(text) - length, *rng.integers(0, 2900, 20)]
    patterns = np.unique([text[start : start + length] for start in starts], axis=0)
    pattern_ids = {tuple(pattern): index for index, pattern in enumerate(patterns)}
    ngrams = (tuple(text[start : start + length]) for start in range(len(text)))
    expected = [
        (start, pattern_ids[ngram])
        for start, ngram in enumerate(ngrams)
        if ngram in pattern_ids
    ]
    assert sorted(zip(*WuManberMatcher(patterns).find(text))) == expected


def test_matcher_skips_unrelated_text():
    rng = np.random.default_rng(0)
    matcher = WuManberMatcher(rng.integers(0, 5000, (2000, 10), np.uint32))
    assert len(matcher.stops(rng.integers(0, 5000, 100_000, np.uint32))) < 300


@pytest.mark.parametrize("pass_bytes", [1 << 20, 100])
def test_overlap_matches_reference_in_single_and_multiple_passes(spark, pass_bytes):
    rng = random.Random(4)

    def random_text(n_words):
        words = rng.choices(["a", "A", "b", "é", "É", "7"], k=n_words)
        return "".join(word + rng.choice([" ", "-", "_\n"]) for word in words)

    texts = [
        *((n // 2, random_text(n % 25)) for n in range(80)),
        (None, random_text(30)),
        (99, None),
    ]
    items = [
        *((n % 12, random_text(2 + n % 6)) for n in range(16)),
        (None, "7 7"),
        (20, "?!"),
        (21, None),
    ]
    overlap_df = find_benchmark_overlap(
        with_conflicting_columns(make_documents_df(spark, texts)),
        with_conflicting_columns(make_dataframe(spark, "benchmark", items)),
        window=4,
        pass_bytes=pass_bytes,
    )
    actual_df = overlap_df.select("doc_id", "n_words", "n_hit", "item_ids")
    assert to_sorted_rows(actual_df) == to_sorted_rows(
        reference_overlap(texts, items, 4)
    )


def test_earlier_passes_checkpoint_one_row_per_distinct_matched_text(
    spark, monkeypatch
):
    items = [(item_id, generate_text(("item", item_id), 12)) for item_id in range(8)]
    contaminated_text = " ".join(text for _, text in items)
    docs_df = make_documents_df(
        spark,
        [(n, contaminated_text if n % 2 else generate_text(n, 50)) for n in range(100)],
    )
    checkpointed_dfs = []

    def checkpoint_spy(df):
        checkpointed_dfs.append(checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(decontamination, "checkpoint", checkpoint_spy)
    clean_df = drop_contaminated(
        docs_df, make_dataframe(spark, "benchmark", items), pass_bytes=250
    )
    assert to_sorted_rows(clean_df) == to_sorted_rows(docs_df.filter("doc_id % 2 = 0"))
    assert [df.count() for df in checkpointed_dfs] == [1]


def test_contamination_requires_ten_word_match_within_one_document(spark):
    words = generate_text("item", 30).split()
    spans = [(3, 13), (3, 12), (12, 20)]
    texts = [
        (doc_id, " ".join(words[start:end]))
        for doc_id, (start, end) in enumerate(spans)
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts)).coalesce(1)
    clean_df = drop_contaminated(
        docs_df, make_dataframe(spark, "benchmark", [(1, " ".join(words).upper())])
    )
    assert to_sorted_rows(clean_df) == to_sorted_rows(docs_df.filter("doc_id > 0"))
