"""A Gray-order hierarchical index for Hamming search (Tang et al., EDBT 2015).

In Gray order, adjacent fingerprints share many bits. Each node covers a contiguous range of them
and stores, as a mask and a pattern, their common bits not already stored by an ancestor. A search
accumulates Hamming distance as it descends and prunes a subtree once that exceeds the threshold.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from airlens.llm.texts import concat_ranges

_BITS_PER_LEVEL = 4
_QUERY_BATCH_SIZE = 512


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class _Level(NamedTuple):
    """The nodes at one tree depth. The children of parent ``i`` are ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    first_leaves: np.ndarray
    masks: np.ndarray
    patterns: np.ndarray


class GrayIndex:
    """A Hamming search index with one tree per group of unsigned 64-bit fingerprints."""

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray):
        ranks = gray_rank(fingerprints)
        self._order = np.lexsort([ranks, groups])
        self._leaves, ranks, groups = (
            a[self._order] for a in (fingerprints, ranks, groups)
        )
        is_node_start = np.append(True, groups[1:] != groups[:-1])
        self._roots = np.cumsum(is_node_start) - 1
        self._levels = []
        parent_starts = np.flatnonzero(is_node_start)
        ancestor_masks = np.zeros(len(parent_starts), np.uint64)
        for shift in range(64 - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
            is_node_start[1:] |= (ranks[1:] ^ ranks[:-1]) >> np.uint64(shift) != 0
            node_starts = np.flatnonzero(is_node_start)
            bounds = np.append(
                np.searchsorted(node_starts, parent_starts), len(node_starts)
            )
            shared_ones = np.bitwise_and.reduceat(self._leaves, node_starts)
            shared_masks = shared_ones | ~np.bitwise_or.reduceat(
                self._leaves, node_starts
            )
            masks = shared_masks & ~np.repeat(ancestor_masks, np.diff(bounds))
            self._levels.append(_Level(bounds, node_starts, masks, shared_ones & masks))
            parent_starts = node_starts
            ancestor_masks = shared_masks
            if len(node_starts) == len(ranks):
                break

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of unique same-group pairs within Hamming distance ``max_distance``."""
        for batch_start in range(0, len(self._leaves), _QUERY_BATCH_SIZE):
            queries = np.arange(
                batch_start, min(batch_start + _QUERY_BATCH_SIZE, len(self._leaves))
            )
            nodes = self._roots[queries]
            distances = np.zeros(len(queries), np.uint8)
            for level in self._levels:
                n_children = level.bounds[nodes + 1] - level.bounds[nodes]
                nodes = concat_ranges(level.bounds[nodes], n_children)
                queries = np.repeat(queries, n_children)
                diff_bits = (
                    self._leaves[queries] & level.masks[nodes]
                ) ^ level.patterns[nodes]
                distances = np.repeat(distances, n_children) + np.bitwise_count(
                    diff_bits
                )
                is_candidate = (distances <= max_distance) & (
                    level.first_leaves[nodes] < queries
                )
                queries = queries[is_candidate]
                nodes = nodes[is_candidate]
                distances = distances[is_candidate]
            yield self._order[queries], self._order[
                self._levels[-1].first_leaves[nodes]
            ]
