"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np


def _q_gram_buckets(
    symbols: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return suffixes sorted by leading q-gram, those q-grams, and q (capped to fit an int64)."""
    size = len(symbols)
    symbol_bits = (int(symbols.max()) + 1).bit_length()
    position_bits = size.bit_length()
    q = min(depth, (63 - position_bits) // symbol_bits)
    padded = np.concatenate([symbols.astype(np.int64) + 1, np.zeros(q, np.int64)])
    packed = np.arange(size)
    for offset in range(q):
        packed |= padded[offset : offset + size] << (
            position_bits + (q - 1 - offset) * symbol_bits
        )
    packed.sort()
    return packed & ((1 << position_bits) - 1), packed >> position_bits, q


def sort_suffixes(
    symbols: np.ndarray, depth: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of non-negative ``symbols`` and each suffix's bucket pointer.

    A bucket is a range of the array whose suffixes share the prefix compared so far, and a pointer
    is the start index of a suffix's bucket. Suffixes are first bucketed by q-gram. Each bucket with
    multiple suffixes is then sorted by the pointers at a later offset and split where they differ.
    The updated pointers are the sort keys for the next pass, so the offset doubles. If ``depth`` is
    set, refinement stops there, and two pointers are equal if and only if the suffixes share their
    first ``depth`` symbols.
    """
    size = len(symbols)
    if size == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    depth = depth or size
    suffixes, keys, sorted_depth = _q_gram_buckets(symbols, depth)
    suffix_array = suffixes
    positions = np.arange(size)
    pointers = np.full(size + 1, -1)
    while True:
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        pointers[suffixes] = np.maximum.accumulate(positions * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        if len(tied) == 0 or sorted_depth >= depth:
            return suffix_array, pointers[:size]
        positions = positions[tied]
        suffixes = suffixes[tied]
        offset = min(sorted_depth, depth - sorted_depth)
        keys = pointers[suffixes] * (size + 1) + pointers[suffixes + offset]
        sort_order = np.argsort(keys, kind="stable")
        suffixes = suffixes[sort_order]
        keys = keys[sort_order]
        suffix_array[positions] = suffixes
        sorted_depth += offset
