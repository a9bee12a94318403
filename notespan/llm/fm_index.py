"""An FM-index over the word ids of one shard. All query methods are vectorized."""

from __future__ import annotations

import numpy as np

from notespan.llm import arrays


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The text must end in a unique smallest symbol.

    Suffixes are first sorted by as many symbols as fit in a key. Each further pass doubles the
    compared length, and touches only the suffixes that are still tied.
    """
    size = len(text)
    bits = max(1, int(text.max()).bit_length())
    prefix_len = min(62 // bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys <<= bits
        keys[: size - offset] |= text[offset:]

    suffixes = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    tied = rows = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        suffixes[rows] = tied = tied.take(order)
        is_new_key = arrays.is_run_start(keys.take(order))
        ranks[tied] = group_ranks = np.maximum.accumulate(rows * is_new_key)
        still_tied = np.flatnonzero(~(is_new_key & np.append(is_new_key[1:], True)))
        tied = tied.take(still_tied)
        rows = rows.take(still_tied)
        keys = group_ranks.take(still_tied) * size + ranks.take(tied + prefix_len)
        prefix_len *= 2
    return suffixes


class BitVector:
    """A bit vector with a cumulative popcount per 64-bit word for constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._before = arrays.sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._before[-1])

    def get(self, pos: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (self._words[pos >> 6] >> (pos & 63).astype(np.uint64) & 1).astype(
            np.int64
        )

    def rank(self, pos: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_mask = (np.uint64(1) << (pos & 63).astype(np.uint64)) - 1
        return self._before[pos >> 6] + np.bitwise_count(
            self._words[pos >> 6] & low_mask
        )


class WaveletTree:
    """Supports symbol rank queries on a sequence, using one bit vector per bit of the alphabet.

    The nodes of a level are stored contiguously, all left children before all right ones (wavelet
    matrix layout), so a rank query is enough to find a child and the tree needs no pointers.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_right = symbols & (1 << level) != 0
            self._levels.append(BitVector(is_right))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )
        # Partitioning on the least significant bit first keeps the leaves sorted by symbol.
        self.smaller = arrays.sizes_to_offsets(np.bincount(symbols))

    def rank(self, symbols: np.ndarray, pos: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        for level, bits in enumerate(self._levels):
            pos = self._child(bits, pos, symbols >> level & 1)
        return pos - self.smaller[symbols]

    def symbol_and_rank(self, pos: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros_like(pos)
        for level, bits in enumerate(self._levels):
            is_right = bits.get(pos)
            symbols |= is_right << level
            pos = self._child(bits, pos, is_right)
        return symbols, pos - self.smaller[symbols]

    @staticmethod
    def _child(bits: BitVector, pos: np.ndarray, is_right: np.ndarray) -> np.ndarray:
        ones = bits.rank(pos)
        return np.where(is_right, bits.zeros + ones, pos - ones)


class FMIndex:
    """Finds phrases in a text of positive integers without storing it or its full suffix array.

    Args:
        sample_rate: The interval between sampled text positions. Locating a match takes fewer
            than this many steps.
    """

    def __init__(self, text: np.ndarray, sample_rate: int = 8) -> None:
        text = np.append(text.astype(np.int32), np.int32(0))
        suffixes = build_suffix_array(text).astype(np.int32)
        self._size = len(text)
        self._preceding = WaveletTree(np.roll(text, 1).take(suffixes))
        is_sampled = suffixes // sample_rate * sample_rate == suffixes
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each phrase, given as a range of ``symbols``.

        All symbols must be in the text's alphabet.

        Returns:
            For each phrase, the first matching suffix array row and the number of matches.
        """
        rows = np.tile(np.array([[0], [self._size]], np.int64), len(starts))
        remaining = lengths.copy()
        active = np.flatnonzero(lengths)
        while len(active):
            remaining[active] -= 1
            symbol = symbols[starts[active] + remaining[active]]
            ranks = self._preceding.rank(symbol, rows[:, active])
            rows[:, active] = self._preceding.smaller[symbol] + ranks
            active = active[(ranks[0] < ranks[1]) & (remaining[active] > 0)]
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by LF-mapping back to the nearest sampled position."""
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        steps = 0
        while len(active):
            is_sampled = self._is_sampled.get(rows) == 1
            samples = self._samples[self._is_sampled.rank(rows[is_sampled])]
            positions[active[is_sampled]] = samples + steps
            symbols, ranks = self._preceding.symbol_and_rank(rows[~is_sampled])
            rows = self._preceding.smaller[symbols] + ranks
            active = active[~is_sampled]
            steps += 1
        return positions
