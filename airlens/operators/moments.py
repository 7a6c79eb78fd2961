"""Pearson correlation moments for series with missing values, computed with NumPy in Spark tasks.

Each function processes one bounded block. Spark partitions the data and merges the results.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Count, means, and centred sums of squares and cross products over the points present in both
# series a and b. For a constant series, the mean is exact and the sum of squares is exactly 0.
MOMENTS = ("n", "mean_a", "mean_b", "squares_a", "squares_b", "products")


def _centre_values(
    values: np.ndarray, overlap: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    values = np.broadcast_to(values, overlap.shape)
    reference = np.take_along_axis(
        values, overlap.argmax(axis=1, keepdims=True), axis=1
    )
    offsets = np.where(overlap, values - reference, 0.0)
    mean_offset = offsets.sum(axis=1, keepdims=True) / overlap.sum(
        axis=1, keepdims=True
    ).clip(1)
    return (reference + mean_offset)[:, 0], (offsets - mean_offset) * overlap


def compute_moments(series: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute ``MOMENTS`` for ``series`` against each row of ``others``. NaN means missing."""
    overlap = ~np.isnan(series) & ~np.isnan(others)
    (mean_a, a), (mean_b, b) = _centre_values(series, overlap), _centre_values(
        others, overlap
    )
    sums = (np.einsum("ij,ij->i", x, y) for x, y in ((a, a), (b, b), (a, b)))
    return np.array([overlap.sum(axis=1), mean_a, mean_b, *sums])


def _compute_pairwise_moments(
    series: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Compute ``MOMENTS`` for row pairs indexed by ``a`` and ``b``, using four matrix products."""
    missing = np.isnan(series)
    references = np.take_along_axis(
        series, missing.argmin(axis=1, keepdims=True), axis=1
    )
    offsets = np.where(missing, 0.0, series - references)
    present = 1.0 - missing
    n, sums, raw_squares = (
        x @ present.T for x in (present, offsets, offsets * offsets)
    )
    mean_offsets = sums / n.clip(1)
    means = references + mean_offsets
    squares = raw_squares - sums * mean_offsets
    products = offsets @ offsets.T - sums * mean_offsets.T
    moments = np.array(
        [
            n[a, b],
            means[a, b],
            means[b, a],
            squares[a, b],
            squares[b, a],
            products[a, b],
        ]
    )
    # Recompute a pair individually if the matrix method suffered catastrophic cancellation, or
    # overflowed on points outside the pair's overlap.
    unstable = ~(squares >= 1e-5 * raw_squares)
    for pair in np.flatnonzero(unstable[a, b] | unstable[b, a]):
        moments[:, [pair]] = compute_moments(series[a[pair]], series[[b[pair]]])
    return moments


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the ``MOMENTS`` of two sets of points (Chan, Golub and LeVeque, 1979)."""
    n = left[0] + right[0]
    weight = right[0] / n.clip(1)
    a, b = deltas = right[1:3] - left[1:3]
    correction = np.array([a * a, b * b, a * b]) * left[0] * weight
    pooled = np.vstack(
        [n, left[1:3] + deltas * weight, left[3:] + right[3:] + correction]
    )
    return np.select([left[0] == 0, right[0] == 0], [right, left], pooled)


def column_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate ``MOMENTS`` over a task's batches, with one row per pair of column indices."""
    total = None
    for batch in batches:
        series = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        a, b = np.triu_indices(len(series), k=1)
        moments = _compute_pairwise_moments(series, a, b)
        total = moments if total is None else _merge_moments(total, moments)
    if total is not None:
        yield pa.record_batch({"a": a, "b": b, **dict(zip(MOMENTS, total))}).filter(
            total[0] > 0
        )


def _iter_block_pairs(
    block: pa.Table,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each station's id and series, with the ids and series of its higher-id peers.

    A two-tile block yields only cross-tile pairs, since each tile also has its own block.
    """
    ids, first_idx, rows = np.unique(
        block["station_id"], return_index=True, return_inverse=True
    )
    steps, columns = np.unique(block["step"], return_inverse=True)
    series = np.full((len(ids), len(steps)), np.nan)
    series[rows, columns] = block["value"].to_numpy()
    tiles = block["tile"].to_numpy()[first_idx]
    is_single_tile = block["low_tile"][0] == block["high_tile"][0]
    for row, station_id in enumerate(ids):
        is_peer = (ids > station_id) & (is_single_tile | (tiles != tiles[row]))
        present = ~np.isnan(series[row])
        yield station_id, series[row, present], ids[is_peer], series[
            np.ix_(is_peer, present)
        ]


def station_moments(block: pa.Table) -> pa.Table:
    """Compute ``MOMENTS`` and L1 ``distance`` for the block's station pairs that share a step."""
    tables = []
    for station_id, series, peer_ids, peer_series in _iter_block_pairs(block):
        moments = dict(zip(MOMENTS, compute_moments(series, peer_series)))
        distance = np.nansum(np.abs(series - peer_series), axis=1)
        pair = {"a": np.full_like(peer_ids, station_id), "b": peer_ids}
        tables.append(
            pa.table({**pair, **moments, "distance": distance}).filter(moments["n"] > 0)
        )
    return pa.concat_tables(tables).combine_chunks()


def count_station_links(
    block: pa.Table, min_overlap: int, min_correlation: float
) -> pa.Table:
    """Return each station's degree (``links``) and ``root`` in the block's correlation graph.

    The root is the lowest id in the connected component. There can be an edge for every pair, so
    the edges themselves are never emitted from the task.
    """
    ids = np.unique(block["station_id"])
    roots, degrees = ids.copy(), np.zeros_like(ids)
    for row, (_, series, peer_ids, peer_series) in enumerate(_iter_block_pairs(block)):
        n, _, _, squares_a, squares_b, products = compute_moments(series, peer_series)
        denom = np.sqrt(squares_a * squares_b)
        is_linked = (
            (n >= min_overlap) & (denom > 0) & (products >= min_correlation * denom)
        )
        neighbours = np.searchsorted(ids, peer_ids[is_linked])
        degrees[neighbours] += 1
        degrees[row] += len(neighbours)
        roots_to_merge = roots[np.append(neighbours, row)]
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"station_id": ids, "root": roots, "links": degrees})
