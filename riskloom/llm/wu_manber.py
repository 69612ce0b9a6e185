"""Multi-pattern matching (Wu and Manber, 1994), with words as the alphabet."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from riskloom.llm.arrays import concat_ranges

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_BLOCK_WORDS = 3
_PREFIX_BITS = 32
# The text is split into lanes of this many words, whose cursors all advance in one vectorized step.
_LANE_WORDS = 128


class WuManberMatcher:
    """A matcher for equal-length patterns of word ids, given as the rows of a matrix.

    The last few words of the window at a cursor are its *block*. The shift table gives how far the
    cursor can advance before that block could be part of a match. When the shift is zero, the
    block's hash selects the bucket of patterns with that suffix, a prefix hash filters the bucket,
    and the remaining candidates are verified word by word.
    """

    def __init__(self, patterns: np.ndarray):
        self._patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(_MAX_BLOCK_WORDS, (self.length + 1) // 2)
        n_blocks = self.length - self._block + 1
        # With 16 slots per block, most blocks of non-matching text get the maximum shift.
        self._table_bits = min(
            max((16 * n_blocks * len(patterns)).bit_length(), 12), 24
        )
        self._shifts = np.full(
            1 << self._table_bits, n_blocks, np.min_scalar_type(n_blocks)
        )
        for offset in range(n_blocks):
            blocks = patterns[:, offset : offset + self._block]
            self._shifts[_hash_blocks(blocks, self._table_bits)] = n_blocks - 1 - offset
        keys = self._bucket_keys(patterns)
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlaps."""
        if len(text) < self.length:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        starts = self.stops(text)
        windows = sliding_window_view(text, self.length)[starts]
        keys = self._bucket_keys(windows)
        bucket_starts = np.searchsorted(self._keys, keys)
        bucket_sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        window_indices = np.repeat(np.arange(len(keys)), bucket_sizes)
        pattern_indices = self._by_key[concat_ranges(bucket_starts, bucket_sizes)]
        is_match = (windows[window_indices] == self._patterns[pattern_indices]).all(
            axis=1
        )
        return starts[window_indices[is_match]], pattern_indices[is_match]

    def stops(self, text: np.ndarray) -> np.ndarray:
        """Return the start positions of the candidate windows that the shift table cannot skip."""
        suffix_blocks = sliding_window_view(text, self.length)[:, -self._block :]
        cursors = np.arange(0, len(suffix_blocks), _LANE_WORDS)
        lane_ends = (cursors + _LANE_WORDS).clip(max=len(suffix_blocks))
        candidates = []
        while len(cursors):
            shifts = self._shifts[
                _hash_blocks(suffix_blocks[cursors], self._table_bits)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def _bucket_keys(self, windows: np.ndarray) -> np.ndarray:
        suffix_hashes = _hash_blocks(windows[:, -self._block :], self._table_bits)
        return suffix_hashes << _PREFIX_BITS | _hash_blocks(
            windows[:, : -self._block], _PREFIX_BITS
        )


def _hash_blocks(blocks: np.ndarray, n_bits: int) -> np.ndarray:
    hashes = np.zeros(len(blocks), np.uint64)
    for words in blocks.T:
        hashes = (hashes + words) * _HASH_MULTIPLIER
    return (hashes >> 64 - n_bits).view(np.int64)
