"""Vectorized word tokenization and hashing over the UTF-8 bytes of a batch of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from riskloom.llm.arrays import (
    from_binary_array,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
    to_list_array,
)

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
SPANS_TYPE = "array<struct<start: long, end: long>>"

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 32
# Odd multipliers for two independent polynomial hashes of word sequences.
_HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


class TokenizedTexts:
    """A batch of texts split into words on ``separators``, which must be ASCII.

    A word is a maximal run of non-separator bytes, and a null text has no words. Words are indexed
    across the whole batch: text ``i`` has words ``offsets[i]:offsets[i + 1]``, and word ``w`` is
    ``data[starts[w]:ends[w]]``. If ``lower`` is set, ASCII letters are lowercased.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ):
        values, byte_offsets = from_binary_array(texts)
        separator = separators[:1]
        data = separator.join(
            [b"", *np.split(values, byte_offsets[1:-1]), separator * 8]
        )
        self.data = data.lower() if lower else data
        self.text_starts = byte_offsets[:-1] + np.arange(1, len(byte_offsets))
        self.text_ends = self.text_starts + np.diff(byte_offsets)
        word_byte_table = bytes(code not in separators for code in range(256))
        self._in_word = np.frombuffer(self.data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(self._in_word[1:] != self._in_word[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.offsets = np.append(
            np.searchsorted(self.starts, self.text_starts), len(self.starts)
        )
        self.counts = np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        word_bytes = np.frombuffer(self.data, np.uint8)[self._in_word]
        return to_binary_array(word_bytes, lengths_to_offsets(self.ends - self.starts))

    def passages(self, start_indices: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Return the text of each span of ``lengths[i]`` words from word ``start_indices[i]``."""
        byte_ranges = zip(
            self.starts[start_indices].tolist(),
            self.ends[start_indices + lengths - 1].tolist(),
        )
        return [self.data[start:end] for start, end in byte_ranges]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices of each text's ``length``-word n-grams, and per-text offsets."""
        n_windows = (self.counts - length + 1).clip(min=0)
        return concat_ranges(self.offsets[:-1], n_windows), lengths_to_offsets(
            n_windows
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in 8-byte blocks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        sizes = self.ends - self.starts
        hashes = sizes.astype(np.uint64) * np.uint64(_HASH_MULTIPLIERS[0])
        hashes = mix64(
            hashes ^ uint64_view[self.starts] & _LOW_BYTE_MASKS[sizes.clip(max=8)]
        )
        pending = np.flatnonzero(sizes > 8)
        for byte_offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = sizes[pending] - byte_offset
            block = (
                uint64_view[self.starts[pending] + byte_offset]
                & _LOW_BYTE_MASKS[remaining_bytes.clip(max=8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining_bytes > 8]
        long_words = self.passages(pending, np.ones_like(pending))
        hashes[pending] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, long_words), np.uint64
        )
        return hashes

    def hash_runs(
        self, start_indices: np.ndarray, lengths: np.ndarray | int, kind: int = 0
    ) -> np.ndarray:
        """Hash each word span to 64 bits. ``kind`` selects one of two independent functions."""
        multiplier = _HASH_MULTIPLIERS[kind]
        n_words = len(self.starts)
        powers = np.cumprod(np.full(n_words + 1, multiplier, np.uint64))
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(self.hashes * powers[:-1], out=prefix_sums[1:])
        # A span's sum is scaled by a position-dependent power; these factors cancel it out.
        shifted = (
            prefix_sums[start_indices + lengths] - prefix_sums[start_indices]
        ) * powers[n_words - start_indices]
        return mix64(shifted * np.uint64(pow(multiplier, -n_words, 1 << 64)))

    def cover(
        self, start_indices: np.ndarray, lengths: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Merge the given word spans and return each text's merged spans and covered word count."""
        # Leave one unused index after each text so that spans of adjacent texts are not merged.
        padded_offsets = self.offsets + np.arange(len(self.offsets))
        start_indices = (
            start_indices + np.searchsorted(self.offsets, start_indices, "right") - 1
        )
        starts, ends = merge_spans(start_indices, start_indices + lengths)
        span_offsets = np.searchsorted(starts, padded_offsets)
        base = np.repeat(padded_offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - base, ends - base], ["start", "end"]
        )
        return to_list_array(spans, span_offsets), np.diff(
            lengths_to_offsets(ends - starts)[span_offsets]
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
