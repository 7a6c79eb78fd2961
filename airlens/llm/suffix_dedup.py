"""Byte-level substring deduplication using suffix arrays built by bucket-pointer refinement.

A single suffix array would be eight times the size of the corpus. Suffixes are instead bucketed by
their winnowed q-gram, which co-locates all suffixes sharing a ``min_bytes`` prefix. Anchors that
occur only once skip sorting. Spark splits oversized buckets on longer q-grams, and tasks then sort
the suffixes of whole buckets to a depth of ``min_bytes``.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, length, lit, size, when

from airlens.cluster.scratch import materialize
from airlens.llm.anchors import Winnowing, marked_spans, with_marks
from airlens.llm.frames import (
    DOCUMENT_KEY,
    Columns,
    add_columns,
    with_document_key,
    map_buckets,
    split_oversized_buckets,
    unnest_columns,
    workspace,
)
from airlens.llm.spans import SPANS_TYPE, total_span_length, remove_byte_spans
from airlens.llm.suffix_sort import sort_suffixes
from airlens.llm.texts import as_texts, blocks, concat_ranges

_FAN_OUT = 8
_PASSAGES_PER_SORT = 256


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = 400, max_bucket: int = 2048
) -> DataFrame:
    """Remove all occurrences of any substring of ``min_bytes`` bytes that appears more than once.

    Texts are UTF-8. Matches may overlap or fall within one document, but never cross document
    boundaries. ``max_bucket`` (maximum passages per bucket) affects performance but not the result.

    Adds ``n_bytes``, ``n_removed``, ``repeats`` (maximal spans of removed bytes) and
    ``kept_bytes``, which is binary because a span may end mid-character. Null text is treated as
    empty. Each row is a separate document regardless of its ``doc_id`` (including null), so
    duplicate rows match each other and no copy is kept. Empty input returns an empty result.
    """
    winnowing = Winnowing(min_bytes, max(1, min_bytes // 4), by_words=False)
    documents = with_document_key(documents)
    with workspace(documents.sparkSession) as scratch:
        passages = scratch.materialize(winnowing.shared_passages(documents))
        buckets = split_oversized_buckets(
            _initial_buckets(passages, winnowing),
            partial(_refine_buckets, min_bytes),
            max_bucket,
            scratch,
        )
        unique_marks = map_buckets(
            buckets,
            partial(_unique_suffixes, min_bytes),
            "doc_rank long, doc_hash long, starts array<int>, n_windows int, repeated boolean",
            _PASSAGES_PER_SORT,
        )
        marks = materialize(_candidate_duplicates(passages).unionByName(unique_marks))
    deduplicated = add_columns(
        with_marks(documents, marks),
        partial(_remove_duplicate_spans, min_bytes),
        f"n_removed long, repeats {SPANS_TYPE}, rest binary",
        when(col("marks").isNotNull(), col("row.text")),
        "marks",
    )
    text_bytes = coalesce("row.text", lit("")).cast("binary")
    deduplicated = deduplicated.withColumns(
        {
            "n_bytes": length(text_bytes).cast("long"),
            "kept_bytes": coalesce("rest", text_bytes),
        }
    )
    return unnest_columns(deduplicated, "n_bytes", "n_removed", "repeats", "kept_bytes")


def _candidate_duplicates(passages: DataFrame) -> DataFrame:
    """Mark suffixes with a shared anchor as duplicates. Sorting later clears the unique ones."""
    return passages.selectExpr(*DOCUMENT_KEY, "starts", "n_windows", "true AS repeated")


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Return one row per distinct passage. Its position is only used when ``copies`` is 1."""
    position_aggs = (F.max(column).alias(column) for column in (*DOCUMENT_KEY, "start"))
    grouped = passages.groupBy("bucket", "slack", "lead", "passage")
    return grouped.agg(F.sum("copies").alias("copies"), *position_aggs)


def _initial_buckets(passages: DataFrame, winnowing: Winnowing) -> DataFrame:
    """Bucket passages by anchor. ``slack`` is the number of possible anchor offsets in a suffix."""
    return _deduplicate_passages(
        passages.withColumns(
            {
                "bucket": col("anchor"),
                "slack": lit(winnowing.window - winnowing.seed + 1),
                "copies": size("starts"),
                "start": col("starts")[0],
            }
        )
    )


def _refine_buckets(min_bytes: int, passages: DataFrame) -> DataFrame:
    """Split buckets by narrower bands of anchor offsets and by a longer q-gram.

    Suffixes with similar anchor offsets overlap in most of their first ``min_bytes``, and that
    overlap becomes the new q-gram. At a slack of 1 the q-gram is the entire substring, so every
    bucket is eventually split.
    """
    banded = (
        passages.withColumn("slack", expr(f"int(ceil(slack / {_FAN_OUT}))"))
        .withColumn("last_suffix", length("passage") - min_bytes)
        .selectExpr(
            "*",
            "explode(sequence((lead - last_suffix) DIV slack, lead DIV slack)) band",
        )
        .withColumn("band_start", expr("int(lead - band * slack)"))
        .selectExpr(
            "*",
            "greatest(0, band_start - slack + 1) AS first",
            "least(last_suffix, band_start) AS last",
            f"substring(passage, band_start + 1, {min_bytes} - slack + 1) AS q_gram",
        )
    )
    return _deduplicate_passages(
        banded.selectExpr(
            "xxhash64(bucket, band, q_gram) AS bucket",
            "slack",
            "lead - first AS lead",
            f"substring(passage, first + 1, last - first + {min_bytes}) AS passage",
            "copies",
            *DOCUMENT_KEY,
            "start + first AS start",
        )
    )


def _unique_suffixes(min_bytes: int, passages: pa.RecordBatch) -> Columns:
    """Return runs of consecutive suffixes whose first ``min_bytes`` are unique in their bucket."""
    candidate_buckets = passages["bucket"].filter(pc.equal(passages["copies"], 1))
    passages = passages.filter(pc.is_in(passages["bucket"], candidate_buckets))
    texts = as_texts(passages["passage"])
    _, pointers = sort_suffixes(texts.codes(), min_bytes)
    counts = np.diff(texts.offsets) - min_bytes + 1
    suffixes = concat_ranges(texts.offsets[:-1], counts)
    occurrences = np.bincount(
        pointers[suffixes], np.repeat(passages["copies"].to_numpy(), counts)
    )
    is_unique = occurrences[pointers[suffixes]] == 1
    passage_ids, suffixes = (
        np.repeat(np.arange(len(counts)), counts)[is_unique],
        suffixes[is_unique],
    )
    run_starts = np.flatnonzero(np.diff(suffixes + passage_ids, prepend=-2) > 1)
    passage_ids = passage_ids[run_starts]
    starts = (
        suffixes[run_starts]
        - texts.offsets[passage_ids]
        + passages["start"].to_numpy()[passage_ids]
    )
    return {
        **{column: passages[column].take(passage_ids) for column in DOCUMENT_KEY},
        "starts": starts[:, None].tolist(),
        "n_windows": np.diff(run_starts, append=len(suffixes)),
        "repeated": np.zeros(len(run_starts), bool),
    }


def _remove_duplicate_spans(
    min_bytes: int, column: pa.Array, marks: pa.Array
) -> Iterator[Columns]:
    for rows, texts in blocks(column):
        duplicate_spans = marked_spans(marks[rows], texts.offsets, min_bytes)
        yield {
            "n_removed": [total_span_length(spans) for spans in duplicate_spans],
            "repeats": duplicate_spans,
            "rest": [
                remove_byte_spans(texts.text(index), spans) if spans else None
                for index, spans in enumerate(duplicate_spans)
            ],
        }
