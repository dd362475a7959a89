"""An FM-index over one shard's sequence of word codes (Ferragina and Manzini, 2000)."""

import numpy as np

from parapet.llm.words import run_start_mask, spread

SUFFIX_SAMPLE_INTERVAL = 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be the only 0."""
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_len = 63 // symbol_bits
    key = np.zeros(size, np.int64)
    for step in range(prefix_len):
        key <<= symbol_bits
        key[: max(size - step, 0)] |= symbols[step:]
    order = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        by_key = np.argsort(key)
        order[tied] = suffixes = order[tied][by_key]
        is_run_start = run_start_mask(key[by_key])
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        tied, suffixes = tied[is_tied], suffixes[is_tied]
        key = rank[suffixes] * size + rank[suffixes + prefix_len]
        prefix_len = prefix_len * 2
    return order


class _RankBitVector:
    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.pad(packed, (0, 8 - len(packed) % 8 + 8)).view("<u8")
        self._ones_before = np.append(
            0, np.cumsum(np.bitwise_count(self._blocks), dtype=np.int64)
        )
        self.zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self._blocks[positions >> 6] >> (positions & 63).view(np.uint64) & 1 == 1

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        block = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._ones_before[block] + np.bitwise_count(
            self._blocks[block] & low_mask
        )

    def descend(self, positions: np.ndarray, is_right: np.ndarray) -> np.ndarray:
        ones = self.ones_before(positions)
        return np.where(is_right, self.zeros + ones, positions - ones)


class WaveletTree:
    """A wavelet tree with one bit vector per level (Claude and Navarro's matrix layout), least significant bit first.

    Leaves are sorted by symbol, so a traversal ends at (number of smaller symbols) + (rank of the symbol), the value
    needed by both backward search and the LF mapping.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_right = symbols & (1 << level) > 0
            self._levels.append(_RankBitVector(is_right))
            symbols = np.concatenate(
                (symbols.compress(~is_right), symbols.compress(is_right))
            )

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for level, bits in enumerate(self._levels):
            positions = bits.descend(positions, symbols >> level & 1)
        return positions

    def sorted_place(self, positions: np.ndarray) -> np.ndarray:
        """Return the ``sorted_rank`` of the symbol stored at each position."""
        for bits in self._levels:
            positions = bits.descend(positions, bits.at(positions))
        return positions


class FmIndex:
    """Stores the Burrows-Wheeler transform in a wavelet tree and samples the suffix array every ``sample_every`` words."""

    def __init__(self, codes: np.ndarray, sample_every: int = SUFFIX_SAMPLE_INTERVAL):
        symbols = np.append(codes + 1, 0)
        symbols = symbols.astype(np.min_scalar_type(symbols.max()))
        suffixes = build_suffix_array(symbols)
        is_sampled = suffixes % sample_every == 0
        self._size = len(symbols)
        self._transform = WaveletTree(symbols[suffixes - 1])
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the suffix array range matching each phrase ``codes[start:end]``, using backward search.

        The code -1 marks a word that is not in the shard's vocabulary.
        """
        ranges = np.array([[0], [self._size]]).repeat(len(starts), axis=1)
        active, suffix_len = np.arange(len(starts)), 1
        while len(active):
            code = codes[ends[active] - suffix_len]
            narrowed = self._transform.sorted_rank(code + 1, ranges[:, active]) * (
                code >= 0
            )
            ranges[:, active] = narrowed
            active = active[
                (narrowed[0] < narrowed[1])
                & (ends[active] - suffix_len > starts[active])
            ]
            suffix_len = suffix_len + 1
        return ranges

    def locate(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range index and text position of every suffix in the ranges, by LF-mapping to a sampled suffix."""
        range_ids, rows = spread(low, high)
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.ones_before(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_place(rows[~is_sampled])
            steps = steps + 1
        return range_ids, positions
