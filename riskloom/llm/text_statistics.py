"""Document-level statistics for text quality filtering in any space-delimited language."""

import string

import numpy as np
import pyarrow as pa

from riskloom.llm.arrays import (
    from_binary_array,
    offsets_to_parent_indices,
    find_run_offsets,
)
from riskloom.llm.batches import CHUNK_BYTES
from riskloom.llm.words import WHITE_SPACE, TokenizedTexts

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "white_space": WHITE_SPACE,
    "pause": b".,;:",
    "exclamation": b"!?",
    "symbol": b"#$%&*+/<=>@\\^_`|~{}[]",
    "non_ascii": bytes(range(128, 256)),
}
_SENTENCE_END_BYTES = np.frombuffer(b".!?\"'", np.uint8)
_NGRAM_SIZES = (1, 2, 5)
# An n-gram's sort key packs its row index in the high bits and this many hash bits in the low bits.
_HASH_BITS = 44

STATISTIC_NAMES = (
    "n_bytes",
    *(f"{name}_share" for name in _BYTE_CLASSES),
    "n_words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    *(
        f"{kind}_{n}_word_run_share"
        for n in _NGRAM_SIZES
        for kind in ("repeated", "commonest")
    ),
    "n_lines",
    "mean_line_bytes",
    "finished_line_share",
    "repeated_line_share",
    "commonest_line_share",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text in ``STATISTIC_NAMES`` order. Null or empty texts give all zeros."""
    words = TokenizedTexts(texts, lower=True)
    lines = TokenizedTexts(texts, b"\n\r")
    word_lengths = words.ends - words.starts
    line_end_bytes = np.frombuffer(lines.data, np.uint8)[lines.ends - 1]
    columns = [
        *_compute_byte_statistics(texts),
        words.counts,
        *(
            _mean_per_text(values, words)
            for values in (word_lengths, word_lengths <= 3, word_lengths >= 20)
        ),
        *(
            ratio
            for ngram_size in _NGRAM_SIZES
            for ratio in _ngram_repetition_ratios(words, ngram_size)
        ),
        lines.counts,
        _mean_per_text(lines.ends - lines.starts, lines),
        _mean_per_text(np.isin(line_end_bytes, _SENTENCE_END_BYTES), lines),
        *_ngram_repetition_ratios(lines, 1),
    ]
    return np.column_stack(columns).astype(np.float32)


def _compute_byte_statistics(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = from_binary_array(texts)
    counts = np.zeros(256 * len(texts), np.int64)
    for start in range(0, len(data), CHUNK_BYTES):
        chunk = data[start : start + CHUNK_BYTES]
        rows = offsets_to_parent_indices(offsets.clip(start, start + len(chunk)))
        counts += np.bincount(rows << 8 | chunk, minlength=len(counts))
    counts, sizes = counts.reshape(-1, 256), np.diff(offsets)
    class_counts = (
        counts[:, list(class_bytes)].sum(axis=1)
        for class_bytes in _BYTE_CLASSES.values()
    )
    return [sizes, *(count / sizes.clip(min=1) for count in class_counts)]


def _mean_per_text(values: np.ndarray, tokens: TokenizedTexts) -> np.ndarray:
    totals = np.diff(np.append(0, np.cumsum(values))[tokens.offsets])
    return totals / tokens.counts.clip(min=1)


def _ngram_repetition_ratios(
    tokens: TokenizedTexts, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fractions of each text's n-grams that repeat any n-gram, and its most frequent one."""
    starts, offsets = tokens.windows(ngram_size)
    rows = offsets_to_parent_indices(offsets)
    hashes = (tokens.hash_runs(starts, ngram_size) >> 64 - _HASH_BITS).view(np.int64)
    group_offsets = find_run_offsets(np.sort(rows << _HASH_BITS | hashes))
    rows = rows[group_offsets[:-1]]
    n_repeats = np.diff(group_offsets) - 1
    max_repeats = np.zeros(len(tokens.counts), np.int64)
    np.maximum.at(max_repeats, rows, n_repeats)
    n_ngrams = np.diff(offsets).clip(min=1)
    return (
        np.bincount(rows, n_repeats, len(max_repeats)) / n_ngrams,
        max_repeats / n_ngrams,
    )
