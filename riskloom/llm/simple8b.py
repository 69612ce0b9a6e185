"""Simple-8b encoding of unsigned ids (Anh and Moffat, 2010), with escapes and independent blocks.

The top four bits of each 64-bit word are a selector that sets how many ids are packed into the
other 60. One id per word may overflow its slot: the slot is then set to all ones and the id is
stored in the *escapes* array. This prevents a rare large id from widening the neighbouring slots.

Words never span blocks, and an offset table records each block's first id, word and escape. Any
contiguous range of blocks can therefore be decoded independently, using only vectorized operations.
"""

from typing import NamedTuple

import numpy as np

from riskloom.llm.arrays import lengths_to_offsets

IDS_PER_BLOCK = 1024
# Ids per word and bits per id for each selector. The first two selectors encode runs of zeros.
_SELECTOR_COUNTS = np.array(
    [240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], np.uint8
)
_SELECTOR_BIT_WIDTHS = np.array(
    [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint8
)
_SELECTOR_SHIFT = 60


class EncodedBlocks(NamedTuple):
    """Packed blocks. ``offsets`` has the id, word and escape offsets of each block and of the end."""

    words: np.ndarray
    escapes: np.ndarray
    offsets: np.ndarray


def encode(ids: np.ndarray, ids_per_block: int = IDS_PER_BLOCK) -> EncodedBlocks:
    """Bit-pack unsigned ids of up to 32 bits. Escapes keep the input dtype."""
    best_selectors = _choose_selectors(ids)
    block_bounds = np.append(np.arange(0, len(ids), ids_per_block), len(ids))
    word_starts = _find_word_starts(best_selectors, block_bounds)
    selectors = best_selectors[word_starts]
    masks, shifts = _slot_masks_and_shifts(
        selectors, np.diff(word_starts, append=len(ids))
    )
    escape_indices = np.flatnonzero((ids >= masks) & (ids > 0))
    slots = np.minimum(ids, masks, out=masks)
    slots <<= shifts
    # Slots do not overlap, so differencing the prefix sums is a bitwise OR of each word's slots.
    last_indices = np.append(word_starts, len(ids))[1:] - 1
    words = np.diff(np.cumsum(slots, out=slots)[last_indices], prepend=np.uint64(0))
    words |= selectors.astype(np.uint64) << _SELECTOR_SHIFT
    block_offsets = [
        np.searchsorted(positions, block_bounds)
        for positions in (word_starts, escape_indices)
    ]
    return EncodedBlocks(
        words, ids[escape_indices], np.column_stack([block_bounds, *block_offsets])
    )


def decode(blocks: EncodedBlocks) -> np.ndarray:
    """Decode contiguous blocks into unsigned 32-bit ids. Offsets need not start at zero."""
    id_offsets, word_offsets, _ = (blocks.offsets - blocks.offsets[0]).T
    selectors = (blocks.words >> _SELECTOR_SHIFT).astype(np.intp)
    counts = _SELECTOR_COUNTS[selectors].astype(np.int64)
    # The last word of a block may have unused slots.
    counts[word_offsets[1:] - 1] -= np.diff(
        lengths_to_offsets(counts)[word_offsets]
    ) - np.diff(id_offsets)
    masks, shifts = _slot_masks_and_shifts(selectors, counts)
    slots = np.repeat(blocks.words, counts)
    slots >>= shifts
    slots &= masks
    ids = slots.astype("<u4")
    ids[np.flatnonzero((slots == masks) & (ids > 0))] = blocks.escapes
    return ids


def _slot_masks_and_shifts(
    selectors: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit mask and shift of each id's slot, given ``counts`` ids in each word."""
    bit_widths = np.repeat(_SELECTOR_BIT_WIDTHS[selectors], counts)
    # Shifts are below 64, so the differences stay correct when the uint8 sums wrap around at 256.
    shifts = np.cumsum(bit_widths, dtype=np.uint8) - bit_widths
    shifts -= np.repeat(shifts[lengths_to_offsets(counts)[:-1]], counts)
    masks = np.uint64(1) << bit_widths
    masks -= np.uint64(1)
    return masks, shifts


def _choose_selectors(ids: np.ndarray) -> np.ndarray:
    """Return the selector with the fewest bits per id for a word starting at each position."""
    candidates = [(selector, 0) for selector in range(len(_SELECTOR_BIT_WIDTHS))]
    candidates += [(selector, 1) for selector in np.flatnonzero(_SELECTOR_BIT_WIDTHS)]
    candidates.sort(
        key=lambda candidate: -(64 + 8 * ids.itemsize * candidate[1])
        / int(_SELECTOR_COUNTS[candidate[0]])
    )
    padded_ids = np.append(ids, np.zeros(_SELECTOR_COUNTS[0], ids.dtype))
    best_ranks = np.zeros(len(ids), np.uint8)
    for selector, (count, bit_width) in enumerate(
        zip(_SELECTOR_COUNTS.tolist(), _SELECTOR_BIT_WIDTHS.tolist())
    ):
        is_overflow = padded_ids >= max((1 << bit_width) - 1, 1)
        n_overflows = _sliding_sums(is_overflow.view(np.uint8), count)[: len(ids)]
        for n_escapes in range(2 if bit_width else 1):
            rank = np.uint8(candidates.index((selector, n_escapes)))
            np.maximum(
                best_ranks,
                (n_overflows == n_escapes).view(np.uint8) * rank,
                out=best_ranks,
            )
    return np.array([selector for selector, _ in candidates], np.uint8).take(best_ranks)


def _sliding_sums(values: np.ndarray, width: int) -> np.ndarray:
    if width == 1:
        return values
    half_width = width // 2
    half_sums = _sliding_sums(values, half_width)
    sums = half_sums[:-half_width] + half_sums[half_width:]
    return sums[:-1] + values[width - 1 :] if width % 2 else sums


def _find_word_starts(selectors: np.ndarray, block_bounds: np.ndarray) -> np.ndarray:
    """Return the index of each word's first id, scanning all blocks in lockstep."""
    is_start = np.zeros(len(selectors), bool)
    positions = block_bounds[:-1]
    block_ends = block_bounds[1:]
    while len(positions):
        is_start[positions] = True
        positions = positions + _SELECTOR_COUNTS.take(selectors[positions])
        if not (in_bounds := positions < block_ends).all():
            positions = positions[in_bounds]
            block_ends = block_ends[in_bounds]
    return np.flatnonzero(is_start)
