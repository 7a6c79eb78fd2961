"""Pack tokenized documents into training sequences.

Uses the sum-of-squares bin packing algorithm (Csirik et al., 2006).
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from airlens.cluster.scratch import materialize
from airlens.llm.frames import (
    Columns,
    flat_map,
    map_buckets,
    sanitise_utf8,
    unnest_columns,
    nest_columns,
)
from airlens.llm.texts import binary_array, concat_ranges
from airlens.llm.tokenization import Encoder

_LAST_RESORT, _NO_SUCH_BIN = 1 << 40, 1 << 50


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, eos_token_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split into pieces of up to ``capacity``.

    Only documents over ``capacity`` tokens are split, and the first piece holds the remainder.
    Returns only ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and
    ``token_ids`` (little-endian uint32). Null or empty text yields just ``eos_token_id``. Every
    row is tokenized, including those with a null or duplicate id.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token.")
    encoder = Encoder(tokenizer_path)

    def split_batch(doc_ids: pa.Array, text_column: pa.Array) -> Iterator[Columns]:
        for rows, token_ids, offsets in encoder.ids(text_column):
            token_ids = np.insert(token_ids, offsets[1:], eos_token_id).astype("<u4")
            lengths = np.diff(offsets) + 1
            n_pieces = -(-lengths // capacity)
            doc_idx = np.repeat(np.arange(len(lengths)), n_pieces)
            piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            starts = np.maximum(
                lengths[doc_idx] - (n_pieces[doc_idx] - piece_idx) * capacity, 0
            )
            bounds = np.append(offsets[doc_idx] + doc_idx + starts, len(token_ids))
            yield {
                "doc_id": doc_ids[rows].take(doc_idx),
                "piece": piece_idx,
                "start": starts,
                "length": np.diff(bounds),
                "token_ids": binary_array(token_ids, bounds * token_ids.itemsize),
            }

    return flat_map(
        documents.select(col("doc_id").cast("long"), sanitise_utf8("text")),
        split_batch,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def pack_by_sum_of_squares(
    lengths: np.ndarray, capacity: int, prefer_open_bins: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in input order and return each item's bin and its offset within that bin.

    Each placement minimises the sum of N(g) squared, where N(g) is the number of open bins with a
    gap of g, which keeps gaps of every size available. Ties go to the tightest fit. Opening a new
    bin is always an option, but with ``prefer_open_bins`` it happens only if no open bin has room.
    """
    bins_by_gap = [[] for _ in range(capacity + 1)]
    # Change in the objective when N(g) falls or rises by one. Full and new bins are excluded.
    remove_cost = np.full(capacity + 1, _NO_SUCH_BIN)
    add_cost = np.ones(capacity + 1, np.int64)
    remove_cost[capacity], add_cost[0] = _LAST_RESORT if prefer_open_bins else 0, 0
    bins, offsets, n_bins = [], [], 0
    for length in lengths.tolist():
        new_gap = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        gap = new_gap + length
        if gap == capacity:
            bins_by_gap[gap].append(n_bins)
            n_bins += 1
        bins.append(bins_by_gap[gap].pop())
        offsets.append(capacity - gap)
        bins_by_gap[new_gap].append(bins[-1])
        for changed_gap in (gap, new_gap):
            if 0 < changed_gap < capacity:
                count = len(bins_by_gap[changed_gap])
                remove_cost[changed_gap] = 1 - 2 * count if count else _NO_SUCH_BIN
                add_cost[changed_gap] = 1 + 2 * count
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def pack(
    pieces: DataFrame, capacity: int = 1024, pieces_per_shard: int = 50_000
) -> DataFrame:
    """Pack pieces contiguously into sequences by ``length``, adding ``sequence_id`` and ``offset``.

    A full-length piece gets its own sequence. The rest are hash-partitioned into shards of about
    ``pieces_per_shard``, each packed independently using only the lengths. Duplicate rows are
    separate pieces. Rows whose length is null or outside 1 to ``capacity`` get nulls in both
    columns. Empty input returns an empty DataFrame.
    """
    indexed = materialize(
        nest_columns(pieces).withColumn("number", monotonically_increasing_id())
    )
    length = col("row.length").cast("long")
    is_short = coalesce(length.between(1, capacity - 1), lit(False))
    short_pieces = indexed.filter(is_short)
    n_shards = max(1, math.ceil(short_pieces.count() / pieces_per_shard))
    shard_id = pmod(xxhash64("number"), lit(n_shards))
    assignments = map_buckets(
        short_pieces.select(shard_id.alias("bucket"), "number", length.alias("length")),
        partial(_pack_shard, capacity),
        "number long, sequence_id long, offset long",
        rows_per_call=1,
    )
    is_full = length == capacity
    full_or_invalid = indexed.filter(~is_short).withColumns(
        {
            "sequence_id": when(is_full, col("number")),
            "offset": when(is_full, 0).cast("long"),
        }
    )
    return unnest_columns(
        short_pieces.join(assignments, "number").unionByName(full_or_invalid),
        "sequence_id",
        "offset",
    )


def _pack_shard(capacity: int, shard: pa.RecordBatch) -> Columns:
    """Pack a shard with two strategies and return the result with fewer sequences.

    Standard sum of squares works best for large numbers of medium-length pieces. On other inputs
    it leaves bins half empty, which packing longest first and preferring open bins avoids.
    Each sequence's id is the ``number`` of its first piece.
    """
    ordered = shard.sort_by("number")
    candidates = []
    for pieces, prefer_open_bins in (ordered, False), (
        ordered.sort_by([("length", "descending")]),
        True,
    ):
        piece_ids = pieces["number"].to_numpy()
        bins, offsets = pack_by_sum_of_squares(
            pieces["length"].to_numpy(), capacity, prefer_open_bins
        )
        sequence_ids = piece_ids[offsets == 0]
        candidates.append(
            {"number": piece_ids, "sequence_id": sequence_ids[bins], "offset": offsets}
        )
    return min(
        candidates, key=lambda candidate: np.count_nonzero(candidate["offset"] == 0)
    )


def sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per training sequence.

    Returns ``sequence_id``, ``token_ids``, and the pieces' ``doc_ids`` and ``offsets``, from which
    attention masks and position ids can be derived.
    """
    parts = array_sort(collect_list(struct("offset", "doc_id", "token_ids"))).alias(
        "parts"
    )
    return (
        packed_pieces.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
