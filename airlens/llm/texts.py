"""Pack texts into contiguous UTF-8 blocks for vectorised splitting and hashing."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"
BLOCK_BYTES = 1 << 20

# Byte classes for ``Texts.words`` that split on whitespace only.
NON_WHITESPACE_TABLE = bytes(byte not in WHITESPACE for byte in range(256))

# The 64-bit golden ratio constant and the SplitMix64 finaliser multipliers.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def binary_array(data, offsets: np.ndarray) -> pa.Array:
    """Wrap a buffer and its offsets in a zero-copy Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix uint64 values so that each input bit affects all output bits."""
    for multiplier in _MIX_MULTIPLIERS:
        values = (values ^ (values >> np.uint64(29))) * np.uint64(multiplier)
    return values ^ (values >> np.uint64(32))


def span_hashes(symbols: np.ndarray, starts, ends) -> np.ndarray:
    """Compute the Karp-Rabin hash of each span. The bounds are index arrays or slices."""
    powers = np.cumprod(np.full(len(symbols), _HASH_BASE, np.uint64))
    inverses = np.cumprod(np.full(len(symbols), pow(_HASH_BASE, -1, 2**64), np.uint64))
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum((symbols + np.uint64(1)) * powers, out=prefix_sums[1:])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])


class Words(NamedTuple):
    """The words in a block. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray
    joined: np.ndarray

    def values(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return binary_array(self.joined, sizes_to_offsets(self.sizes))

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the block's vocabulary."""
        encoded = self.values().dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that is stable across blocks."""
        offsets = sizes_to_offsets(self.sizes)
        return span_hashes(self.joined, offsets[:-1], offsets[1:])


class Texts(NamedTuple):
    """A block of concatenated texts. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    def size(self) -> int:
        """Return the number of texts."""
        return len(self.offsets) - 1

    def text(self, index: int) -> bytes:
        """Return the text at ``index``."""
        return self.data[self.offsets[index] : self.offsets[index + 1]]

    def codes(self, table: bytes | None = None) -> np.ndarray:
        """Return the bytes as a uint8 array, optionally mapped through a 256-entry lookup table."""
        return np.frombuffer(
            self.data.translate(table) if table else self.data, np.uint8
        )

    def words(self, class_table: bytes = NON_WHITESPACE_TABLE) -> Words:
        """Split each text into maximal runs of same-class bytes. Class 0 marks delimiters."""
        byte_classes = self.codes(class_table)
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
        is_boundary[self.offsets] = True
        in_word = byte_classes != 0
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        bounds = np.searchsorted(starts, self.offsets)
        return Words(starts, ends - starts, bounds, self.codes()[in_word])


def as_texts(column: pa.Array) -> Texts:
    """Convert a string or binary column to a single block, treating nulls as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return Texts(
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]), offsets - offsets[0]
    )


def blocks(
    column: pa.Array, max_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Yield each block's row slice and texts. Only single-text blocks can exceed ``max_bytes``."""
    offsets = sizes_to_offsets(pc.fill_null(pc.binary_length(column), 0).to_numpy())
    start = 0
    while start < len(column):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield slice(start, stop), as_texts(column[start:stop])
        start = stop
