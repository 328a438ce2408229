"""An FM-index over one shard of symbols, with search vectorized over arrays of patterns.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000).
"""

import numpy as np

from picmill.llm.texts import sizes_to_offsets, concat_ranges, run_starts

# Left-pads patterns so that patterns of different lengths fit in one matrix.
PADDING = -1


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._before[-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) % 2 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )

    def descend(self, positions: np.ndarray, is_set: np.ndarray) -> np.ndarray:
        """Map positions into the zeros or the ones, per ``is_set``, of a stable partition with zeros first."""
        rank = self.rank(positions)
        return np.where(is_set, self.zeros + rank, positions - rank)


class WaveletTree:
    """A wavelet tree in its pointerless matrix layout, with one bit vector per level.

    Levels split on the least significant bit first, which leaves the symbols sorted after the last
    level. A traversal therefore ends at a symbol's rank plus the number of smaller symbols.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_set = (symbols & (1 << level)) != 0
            self._levels.append(RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each (symbol, position) pair, count all smaller symbols plus equal ones before the position."""
        for level, bits in enumerate(self._levels):
            positions = bits.descend(positions, (symbols >> level) & 1)
        return positions

    def own_sorted_rank(self, positions: np.ndarray) -> np.ndarray:
        """Return ``sorted_rank`` for the symbol stored at each position."""
        for bits in self._levels:
            positions = bits.descend(positions, bits[positions])
        return positions


class FMIndex:
    """Finds patterns in a text of positive symbols, storing every ``sample_rate``-th position."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 8):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = _sort_suffixes(text)
        self._length = len(text)
        self._largest = int(text.max())
        self._preceding = WaveletTree(text[suffix_array - 1])
        is_sampled = suffix_array % sample_rate == 0
        self._is_sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index in ``patterns`` and the start position of every match."""
        pattern_ids, low, high = self._search_backward(patterns)
        return np.repeat(pattern_ids, high - low), self._locate(
            concat_ranges(low, high - low)
        )

    def _search_backward(
        self, patterns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the matching patterns and the suffix array range of each."""
        candidates = np.flatnonzero((patterns <= self._largest).all(axis=1))
        bounds = np.tile([[0], [self._length]], len(candidates))
        for column in patterns.T[::-1]:
            symbols = column[candidates]
            bounds = np.where(
                symbols == PADDING, bounds, self._preceding.sorted_rank(symbols, bounds)
            )
            has_match = bounds[0] < bounds[1]
            candidates = candidates[has_match]
            bounds = bounds[:, has_match]
        return candidates, bounds[0], bounds[1]

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by following the LF mapping to a sampled row."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        while len(pending):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] += self._samples[
                self._is_sampled.rank(rows[is_sampled])
            ]
            pending = pending[~is_sampled]
            rows = self._preceding.own_sorted_rank(rows[~is_sampled])
            positions[pending] += 1
        return positions


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only ties. ``text`` must end in its only zero."""
    suffix_array = np.arange(len(text), dtype=np.int32)
    rank = text.copy()
    tied, prefix_length = suffix_array.copy(), 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = (rank[suffixes].astype(np.int64) << 32) | rank.take(
            suffixes + prefix_length, mode="clip"
        )
        order = keys.argsort()
        suffix_array[tied] = suffixes = suffixes[order]
        is_run_start = run_starts(keys[order])
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        prefix_length *= 2
    return suffix_array
