"""Near-duplicate detection with SimHash (Charikar, 2002) and a Gray-order index.

Fingerprints are deduplicated first. Any two within Hamming distance d match on one of d + 1 bit
blocks, so each is assigned to one bucket per block. Oversized buckets are split the same way on the
remaining bits. Tasks index whole buckets and return a spanning forest instead of all pairs, which
preserves the connected components exactly.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif, struct
from xxhash import xxh64_intdigest

from airlens.cluster.scratch import materialize
from airlens.llm.frames import (
    DOCUMENT_KEY,
    LAST_RANK,
    Columns,
    flat_map,
    with_document_key,
    map_buckets,
    split_oversized_buckets,
    workspace,
)
from airlens.llm.gray_index import GrayIndex
from airlens.llm.texts import blocks
from airlens.operators.components import component_roots

_HASH_SEED = 42
_NODE_SCHEMA = "struct<doc_rank: long, doc_hash: long, fingerprint: long>"
_FINGERPRINTS_PER_INDEX = 8192


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's signed 64-bit SimHash: the bitwise majority of its XXH64 shingle hashes."""
    words = text.lower().split()
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = 4096,
) -> DataFrame:
    """Group near-duplicates, returning only ``doc_id``, ``fingerprint`` and ``component_id``.

    Text is ASCII-lowercased and split on ASCII whitespace. Text shorter than a shingle forms a
    single shingle. Documents are connected if their fingerprints are within Hamming distance
    ``max_distance``, and ``component_id`` is the smallest id in the connected component.
    ``max_bucket`` limits the fingerprints per index tree and affects only performance.

    Text that is null or has no words gets fingerprint 0 and is matched normally. Every row is
    returned, including duplicates. Rows with a null id still connect other rows, and a group with
    only null ids has a null ``component_id``. Empty input returns an empty DataFrame.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    groups = _cluster_fingerprints(fingerprints, max_distance, max_bucket)
    return fingerprints.join(groups, "fingerprint").select(
        nullif("doc_rank", lit(LAST_RANK)).alias("doc_id"),
        "fingerprint",
        nullif("root.doc_rank", lit(LAST_RANK)).alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = 4096,
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept, with nulls last and ties broken by a hash of the text.
    Among rows with the same id and text, the choice is arbitrary.
    """
    groups = _cluster_fingerprints(
        _compute_fingerprints(documents, shingle_words), max_distance, max_bucket
    )
    roots = groups.filter("fingerprint = root.fingerprint").select("root.*")
    deduplicated = with_document_key(documents).dropDuplicates(DOCUMENT_KEY)
    return deduplicated.join(roots, DOCUMENT_KEY, "left_semi").select("row.*")


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")

    def hash_batch(
        ranks: pa.Array, doc_hashes: pa.Array, text_column: pa.Array
    ) -> Iterator[Columns]:
        texts = (
            block.text(i)
            for _, block in blocks(text_column)
            for i in range(block.size())
        )
        fingerprints = [fingerprint(text, shingle_words) for text in texts]
        yield {"doc_rank": ranks, "doc_hash": doc_hashes, "fingerprint": fingerprints}

    return materialize(
        flat_map(
            with_document_key(documents).select(*DOCUMENT_KEY, "row.text"),
            hash_batch,
            _NODE_SCHEMA,
        )
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``root``, the first document in its component."""
    if not 0 <= max_distance < max_bucket.bit_length():
        raise ValueError(
            "max_distance must be at least 0, and max_bucket at least 2 to its power."
        )
    with workspace(fingerprints.sparkSession) as scratch:
        first_document = F.min(struct(*DOCUMENT_KEY, "fingerprint")).alias("node")
        nodes = scratch.materialize(
            fingerprints.groupBy("fingerprint").agg(first_document)
        )
        assign_buckets = partial(_bucket_by_bit_blocks, max_distance + 1)
        initial_bucket = nodes.selectExpr("node", "0L AS bucket", "-1L AS free_bits")
        edges = map_buckets(
            split_oversized_buckets(
                assign_buckets(initial_bucket), assign_buckets, max_bucket, scratch
            ),
            partial(_spanning_edges, max_distance),
            f"member {_NODE_SCHEMA}, leader {_NODE_SCHEMA}",
            _FINGERPRINTS_PER_INDEX,
        )
        components = nodes.join(
            component_roots(edges, "member", "leader"), "node", "left"
        )
        return materialize(
            components.select("fingerprint", coalesce("root", "node").alias("root"))
        )


def _bucket_by_bit_blocks(n_blocks: int, nodes: DataFrame) -> DataFrame:
    """Split each bucket's ``free_bits`` into blocks and create a sub-bucket per block and value."""
    bits_sql = "filter(transform(sequence(0, 63), i -> shiftleft(1L, i)), b -> b & free_bits != 0)"
    mask_sql = f"aggregate(filter(bits, (b, i) -> i % {n_blocks} = n), 0L, (mask, b) -> mask | b)"
    return (
        nodes.selectExpr("*", f"{bits_sql} AS bits")
        .selectExpr(
            "*",
            f"explode(transform(sequence(0, {n_blocks - 1}), n -> {mask_sql})) AS block",
        )
        .selectExpr(
            "node",
            "xxhash64(bucket, block, node.fingerprint & block) AS bucket",
            "free_bits ^ block AS free_bits",
        )
    )


def _spanning_edges(max_distance: int, rows: pa.RecordBatch) -> Columns:
    """Return an edge from each non-root fingerprint to its component's root within the bucket."""
    nodes = rows["node"]
    fingerprints = nodes.field("fingerprint").to_numpy().view(np.uint64)
    index = GrayIndex(fingerprints, rows["bucket"].to_numpy())
    parents = np.arange(len(rows))
    for left, right in index.close_pairs(max_distance):
        while (parents[left] != parents[right]).any():
            roots = parents[left], parents[right]
            np.minimum.at(parents, np.maximum(*roots), np.minimum(*roots))
            while (parents[parents] != parents).any():
                parents = parents[parents]
    members = np.flatnonzero(parents != np.arange(len(rows)))
    return {"member": nodes.take(members), "leader": nodes.take(parents[members])}
