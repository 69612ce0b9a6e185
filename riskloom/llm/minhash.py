"""Word shingles and their circulant MinHash signatures (Li and Li, "C-MinHash", ICML 2022)."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from riskloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)
from riskloom.llm.words import TokenizedTexts, mix64

# Sized so that a batch's shifted values fit in the CPU cache while their minimum is computed.
_SHINGLE_BATCH_SIZE = 256


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, plus per-text offsets.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words``
    produces a single shingle, and a text with no words produces none.
    """
    words = TokenizedTexts(texts, lower=True)
    widths = words.counts.clip(max=shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    hashes = words.hash_runs(
        concat_ranges(words.offsets[:-1], counts), np.repeat(widths, counts)
    )
    offsets = lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    unique_indices = find_run_offsets(hashes, offsets_to_parent_indices(offsets))[:-1]
    return hashes[unique_indices], np.searchsorted(unique_indices, offsets)


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes MinHash signatures of length ``bands * rows_per_band`` from only two permutations.

    Shingle hashes are truncated to ``2 ** universe_bits`` positions, which the first permutation
    shuffles. Signature element ``k`` is the minimum, over those positions, of the second
    permutation circularly shifted by ``k``.
    """

    bands: int = 56
    rows_per_band: int = 5
    universe_bits: int = 22
    seed: int = 42

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no LSH bucket."""
        return (1 - similarity**self.rows_per_band) ** self.bands

    def permutations(self) -> np.ndarray:
        universe = np.arange(1 << self.universe_bits, dtype=np.uint32)
        return np.random.default_rng(self.seed).permuted([universe, universe], axis=1)

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature row per set. An empty set's row is filled with the uint32 maximum."""
        first_perm, shifts = self._tables
        positions = first_perm[
            (shingles >> 64 - self.universe_bits).astype(np.intp)
        ].astype(np.intp)
        signatures = np.full((len(offsets) - 1, shifts.shape[1]), 2**32 - 1, np.uint32)
        for signature, set_positions in zip(
            signatures, np.split(positions, offsets[1:-1])
        ):
            for start in range(0, len(set_positions), _SHINGLE_BATCH_SIZE):
                values = shifts[set_positions[start : start + _SHINGLE_BATCH_SIZE]]
                np.minimum(signature, values.min(axis=0), out=signature)
        return signatures[:, ::-1]

    def buckets(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return an LSH bucket per set and band, hashed from the band's index and values."""
        bands = self.signatures(shingles, offsets).reshape(
            -1, self.bands, self.rows_per_band
        )
        buckets = np.arange(1, self.bands + 1, dtype=np.uint64) << 32
        for row in range(self.rows_per_band):
            buckets = mix64(buckets + bands[:, :, row])
        return buckets.view(np.int64)

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray]:
        """The first permutation, and each position's values under every shift of the second.

        Those values are contiguous in the second permutation, so the table is a sliding window view.
        """
        first_perm, second_perm = self.permutations()
        signature_length = self.bands * self.rows_per_band
        wrapped = np.concatenate([second_perm[-signature_length:], second_perm])
        return first_perm.copy(), sliding_window_view(wrapped, signature_length)
