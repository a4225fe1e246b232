"""An FM-index over one shard of words. All query methods are vectorized."""

import numpy as np

from payoutlake.llm.arrays import lengths_to_offsets
from payoutlake.llm.suffixes import build_suffix_array


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class WaveletTree:
    """A wavelet tree stored as one bit vector per level, with each level's nodes concatenated.

    Levels partition on the least significant bit first, so the leaves are sorted by symbol. Traversing from a position
    to its leaf gives the number of smaller symbols plus its rank among equal symbols.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus equal ones before each position. `symbols` defaults to those stored there."""
        for level, bits in enumerate(self._levels):
            goes_right = (
                bits[positions] if symbols is None else symbols & (1 << level) != 0
            )
            ones = bits.rank(positions)
            positions = np.where(goes_right, bits.zeros + ones, positions - ones)
        return positions


class FMIndex:
    """The Burrows-Wheeler transform of positive `symbols`, plus a suffix array sampled every `sample_rate` symbols."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 8):
        text = np.pad(symbols, (0, 1))
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % sample_rate == 0
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first suffix array row and the match count for each pattern, given as a slice of `symbols`.

        Negative values represent symbols that don't occur in the text.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        for num_matched in range(lengths.max(initial=0)):
            active = np.flatnonzero((lengths > num_matched) & (low < high))
            prev_symbols = symbols[starts[active] + lengths[active] - 1 - num_matched]
            low[active] = self._transform.rank(low[active], prev_symbols)
            high[active] = np.where(
                prev_symbols < 0,
                low[active],
                self._transform.rank(high[active], prev_symbols),
            )
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix in `rows` by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.rank(rows[~is_sampled])
            steps = steps + 1
        return positions
