"""An FM-index (Ferragina and Manzini, 2000) with vectorised multi-pattern search."""

import numpy as np

from airlens.llm.suffix_sort import sort_suffixes
from airlens.llm.texts import sizes_to_offsets


class RankedBits:
    """A packed bit vector with cumulative popcounts per word, so a rank query takes two lookups."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros(8 * (len(bits) // 64 + 1), np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self._words = packed.view("<i8")
        popcounts = np.bitwise_count(self._words.view(np.uint64))
        self._before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bit at each position is set."""
        return (self._words[positions >> 6] >> (positions & 63)) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        return self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] & ~(-1 << (positions & 63))
        )


class WaveletTree:
    """A wavelet tree with each level's nodes concatenated (Claude and Navarro's wavelet matrix).

    Levels run from the least to the most significant bit, so the leaves are sorted by symbol.
    Descending from a position therefore gives the number of smaller symbols plus its symbol's rank.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(RankedBits(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map positions to leaf positions for ``symbols``, which default to the stored symbols."""
        for bit, level in enumerate(self._levels):
            is_set = (
                level.at(positions) if symbols is None else symbols & (1 << bit) != 0
            )
            ranks = level.rank(positions)
            positions = np.where(is_set, level.zeros + ranks, positions - ranks)
        return positions


class FMIndex:
    """An index over positive integer symbols. Stores neither the text nor the full suffix array."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 16):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array, _ = sort_suffixes(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        is_sampled = suffix_array % sample_every == 0
        self._is_sampled = RankedBits(is_sampled)
        self._samples = suffix_array[is_sampled]
        self._size = len(text)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pattern's first suffix array row and match count, using backward search.

        Patterns are slices of ``symbols`` given by ``starts`` and ``lengths``. Symbols missing from
        the indexed text must be encoded as 0, and patterns that contain one are skipped.
        """
        missing_cumsum = sizes_to_offsets(symbols == 0)
        active = np.flatnonzero(
            missing_cumsum[starts] == missing_cumsum[starts + lengths]
        )
        bounds = np.zeros((2, len(starts)), np.int64)
        bounds[1, active] = self._size
        for step in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > step) & (bounds[0, active] < bounds[1, active])
            ]
            query_symbols = symbols[starts[active] + lengths[active] - 1 - step]
            bounds[:, active] = self._preceding.descend(
                bounds[:, active], query_symbols
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by LF-mapping back to the nearest sampled suffix."""
        positions = np.zeros(len(rows), np.int64)
        active = np.arange(len(rows))
        while len(active):
            is_sampled = self._is_sampled.at(rows)
            positions[active[is_sampled]] += self._samples[
                self._is_sampled.rank(rows[is_sampled])
            ]
            active = active[~is_sampled]
            rows = self._preceding.descend(rows[~is_sampled])
            positions[active] += 1
        return positions
