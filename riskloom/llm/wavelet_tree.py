"""A wavelet tree for vectorized rank queries: counting a symbol's occurrences before a position."""

import numpy as np

from riskloom.llm.arrays import lengths_to_offsets

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """A weight-balanced wavelet tree that stores a sequence in space close to its entropy.

    Every symbol ``0, 1, ...`` up to the largest must occur in the sequence. Each node splits its
    symbol range at the weighted median, so frequent symbols have short paths and the tree uses at
    most ``H0 + 2`` bits per position. A node's id is the first symbol of its right half, and all
    nodes share one bit vector.
    """

    def __init__(self, sequence: np.ndarray):
        #: For each symbol, the number of positions that hold a smaller symbol.
        self.n_smaller = lengths_to_offsets(np.bincount(sequence))
        n_symbols = len(self.n_smaller) - 1
        self._depths = np.zeros(n_symbols, np.int8)
        self._starts = np.zeros(n_symbols, np.int64)
        # The children of node ``n`` are at ``2n`` and ``2n + 1``, and the root is at 0.
        self._children = np.zeros(2 * n_symbols, np.int64)
        bits = self._grow(sequence)
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before_word = lengths_to_offsets(np.bitwise_count(self._words))
        self._ones_before_node = self._ones_before(self._starts)

    @property
    def n_bits(self) -> int:
        return 64 * len(self._words)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[i]`` before each of ``positions[:, i]``."""
        depths = self._depths[symbols]
        # Sort by descending depth so that the active queries are always a prefix of the array.
        order = np.argsort(-depths, kind="stable")
        symbols = symbols[order]
        positions = positions.take(order, axis=1)
        nodes = np.full(len(symbols), self._children[0])
        for n_active in len(symbols) - np.cumsum(np.bincount(depths))[:-1]:
            nodes = nodes[:n_active]
            active_positions = positions[:, :n_active]
            n_ones = (
                self._ones_before(self._starts[nodes] + active_positions)
                - self._ones_before_node[nodes]
            )
            goes_right = symbols[:n_active] >= nodes
            active_positions -= n_ones
            active_positions += (n_ones - active_positions) * goes_right
            nodes = self._children[2 * nodes + goes_right]
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return positions.take(inverse_order, axis=1)

    def _ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        ones_in_word = np.bitwise_count(
            self._words[word_indices] & _LOW_BIT_MASKS[positions & 63]
        )
        return self._ones_before_word[word_indices] + ones_in_word

    def _grow(self, sequence: np.ndarray) -> np.ndarray:
        """Build the tree level by level and return the concatenated bits of all nodes."""
        cum_counts = self.n_smaller
        doubled_midpoints = cum_counts[:-1] + cum_counts[1:]
        lows = np.array([0])
        highs = np.array([len(cum_counts) - 1])
        child_slots = np.array([0])
        levels, n_bits = [], 0
        while len(lows):
            is_internal = highs - lows > 1
            self._depths[lows[~is_internal]] = len(levels)
            sequence = sequence[
                np.repeat(is_internal, cum_counts[highs] - cum_counts[lows])
            ]
            lows = lows[is_internal]
            highs = highs[is_internal]
            child_slots = child_slots[is_internal]
            sizes = cum_counts[highs] - cum_counts[lows]
            nodes = np.searchsorted(
                doubled_midpoints, cum_counts[lows] + cum_counts[highs]
            )
            nodes = nodes.clip(lows + 1, highs - 1)
            self._children[child_slots] = nodes
            self._starts[nodes] = n_bits + lengths_to_offsets(sizes)[:-1]
            bits = sequence >= np.repeat(nodes.astype(sequence.dtype), sizes)
            levels.append(bits)
            n_bits += len(bits)
            sequence = np.concatenate(
                [sequence.compress(~bits), sequence.compress(bits)]
            )
            lows = np.concatenate([lows, nodes])
            highs = np.concatenate([nodes, highs])
            child_slots = np.concatenate([2 * nodes, 2 * nodes + 1])
        return np.concatenate(levels)
