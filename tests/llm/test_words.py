"""Tests that byte-level word splitting matches a regex and that equal hashes imply equal words."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.words import TokenizedTexts
from tests.llm.corpus import ascii_lower, split_words

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "B", "é", "É", "😀", "\x00", "\xa0", "abcdefgh" * 2, " ", "\n", "\v"]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=30).map("".join),
    min_size=1,
    max_size=6,
)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(TEXTS)
def test_word_splitting_matches_regex(texts):
    tokenized = TokenizedTexts(
        pa.array(["sliced off", *texts], pa.string())[1:], lower=True
    )
    expected = [split_words(ascii_lower(text)) for text in texts]
    assert tokenized.counts.tolist() == [len(words) for words in expected]
    assert tokenized.to_arrow().to_pylist() == [
        word.encode() for words in expected for word in words
    ]


@hypothesis_settings
@given(TEXTS, st.integers(1, 3))
def test_ngram_hashes_are_collision_free_and_stable_across_batches(texts, ngram_size):
    pairs = set()
    for batch in (texts, texts[::-1], texts[:1]):
        tokenized = TokenizedTexts(pa.array(batch, pa.string()))
        words, (starts, _) = tokenized.to_arrow().to_pylist(), tokenized.windows(
            ngram_size
        )
        ngrams = [tuple(words[start : start + ngram_size]) for start in starts]
        pairs |= set(zip(ngrams, tokenized.hash_runs(starts, ngram_size)))
    assert (
        len(pairs) == len(dict(pairs)) == len({ngram_hash for _, ngram_hash in pairs})
    )


def test_spans_merge_within_a_text_but_not_across_texts():
    tokenized = TokenizedTexts(pa.array(["a b c d e", None, "f g"]))
    spans, n_covered = tokenized.cover(np.array([3, 0, 4, 5]), np.array([1, 2, 1, 2]))
    assert [
        [tuple(span.values()) for span in text_spans]
        for text_spans in spans.to_pylist()
    ] == [
        [(0, 2), (3, 5)],
        [],
        [(0, 2)],
    ]
    assert n_covered.tolist() == [4, 0, 2]
