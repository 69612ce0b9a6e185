"""FM-index over one shard of passages, with matching statistics computed by backward search.

The search follows Ohlebusch, Gog and Kügel (SPIRE 2010), restricted to earlier documents.
"""

import numpy as np

from riskloom.llm.arrays import find_run_offsets
from riskloom.llm.wavelet_tree import WaveletTree

# Terminates each indexed passage, and represents out-of-vocabulary words in a query.
SENTINEL = 0


class FMIndex:
    """Index of passages over a dense alphabet ``1, 2, ...``, each tagged with a document id.

    Neither the text nor its suffix array is stored. The index keeps only the Burrows-Wheeler
    transform in a wavelet tree and, for each sorted suffix, its document id and the length of its
    longest common prefix (LCP) with the previous suffix.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray):
        text = np.insert(symbols, offsets[1:], SENTINEL)
        suffixes = build_suffix_array(text)
        self._transform = WaveletTree(text[suffixes - 1])
        suffix_doc_ids = np.repeat(doc_ids, np.diff(offsets) + 1)[suffixes]
        self._owners = _RangeMinimumTree(suffix_doc_ids)
        self._first_owners = np.minimum.reduceat(
            suffix_doc_ids, self._transform.n_smaller[:-1]
        )
        self._shared = _build_lcp_array(text, suffixes)
        self._enclosing = np.stack(
            [
                _previous_smaller_indexes(self._shared),
                len(text) - _previous_smaller_indexes(self._shared[::-1])[::-1],
            ]
        ).astype(np.int32)

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the longest match length from each position, among documents with a smaller id.

        All passages are scanned together, right to left. Each backward search step extends a match
        by one symbol; if that fails, the match is shortened to the enclosing LCP interval.
        """
        statistics = np.zeros(len(symbols), np.int64)
        positions, starts = offsets[1:] - 1, offsets[:-1]
        lengths = np.zeros(len(positions), np.int64)
        intervals = self._enclosing[:, lengths].astype(np.int64)
        while len(active := np.flatnonzero(positions >= starts)):
            positions = positions[active]
            starts = starts[active]
            doc_ids = doc_ids[active]
            lengths = lengths[active]
            intervals = intervals.take(active, axis=1)
            symbol = symbols[positions]
            is_known = (symbol != SENTINEL) & (self._first_owners[symbol] < doc_ids)
            narrowed = self._transform.n_smaller[symbol] + self._transform.rank(
                symbol, intervals
            )
            can_extend = is_known & (narrowed[0] < narrowed[1])
            can_extend[can_extend] = (
                self._owners.minimum(*narrowed[:, can_extend]) < doc_ids[can_extend]
            )

            lcp = self._shared[intervals]
            boundaries = (
                np.where(lcp[0] >= lcp[1], intervals[0], intervals[1]) * is_known
            )
            intervals = np.where(
                can_extend, narrowed, self._enclosing.take(boundaries, axis=1)
            )
            lengths = np.where(can_extend, lengths + 1, self._shared[boundaries])
            statistics[positions] = lengths
            positions = positions - (can_extend | ~is_known)
        return statistics


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sentinel-terminated text by prefix doubling on tied suffixes.

    Each sentinel sorts before later ones, so comparisons never run past the end of a passage.
    """
    size = len(text)
    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    keys = np.where(text == SENTINEL, suffixes - size, text)
    prefix_length = 1
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = reordered = suffixes[tied[order]]
        group_offsets = find_run_offsets(keys[order])
        group_sizes = np.diff(group_offsets)
        ranks[reordered] = np.repeat(tied[group_offsets[:-1]], group_sizes)
        tied = tied.compress(np.repeat(group_sizes > 1, group_sizes))
        starts = suffixes[tied]
        keys = ranks[starts] * size + ranks[starts + prefix_length]
        prefix_length *= 2
    return suffixes


def _build_lcp_array(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, with 0 at both ends."""
    lengths = np.zeros(len(text) + 1, np.int32)
    rows = np.arange(1, len(text))
    current = suffixes[1:]
    previous = suffixes[:-1]
    while len(rows):
        symbols = text[current]
        matching = np.flatnonzero((symbols == text[previous]) & (symbols != SENTINEL))
        rows = rows[matching]
        current = current[matching] + 1
        previous = previous[matching] + 1
        lengths[rows] += 1
    return lengths.astype(np.min_scalar_type(lengths.max()))


def _previous_smaller_indexes(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest smaller value to the left, or 0 where the value is 0."""
    pending = np.flatnonzero(values)
    previous = np.zeros(len(values), np.int64)
    previous[pending] = pending - 1
    while len(
        pending := pending.compress(values[previous[pending]] >= values[pending])
    ):
        previous[pending] = previous[previous[pending]]
    return previous


class _RangeMinimumTree:
    """Bottom-up segment tree that answers range minimum queries in logarithmic time."""

    def __init__(self, values: np.ndarray):
        self._levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self._levels.append(values)

    def minimum(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        minima = self._levels[0][starts]
        pending = np.arange(len(starts))
        for level in self._levels:
            minima[pending] = np.minimum(
                minima[pending], np.minimum(level[starts], level[ends - 1])
            )
            starts, ends = (starts + 1) >> 1, ends >> 1
            if not len(active := np.flatnonzero(starts < ends)):
                break
            pending = pending[active]
            starts = starts[active]
            ends = ends[active]
        return minima
