"""Word-level substring deduplication using seed-and-extend matching.

Passages are joined on their winnowed anchor. Each is paired only with the earliest passage for that
anchor, so the number of pairs grows linearly with the number of occurrences. Each match is extended
word by word to the left and right of the seed. Two later passages may still share a window that is
not in the earliest one, so unmatched windows are deduplicated separately. Overlapping matches are
then merged into maximal duplicate spans.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    count,
    decode,
    explode,
    isnotnull,
    reverse,
    sequence,
    sha2,
    split,
    struct,
    substring,
    unhex,
    when,
    zip_with,
)

from airlens.cluster.scratch import Scratch, materialize
from airlens.llm.anchors import Winnowing, marked_spans, with_marks
from airlens.llm.frames import (
    DOCUMENT_KEY,
    Columns,
    add_columns,
    with_document_key,
    unnest_columns,
    workspace,
)
from airlens.llm.spans import SPANS_TYPE, total_span_length, remove_word_spans
from airlens.llm.texts import blocks


def remove_repeated_words(
    documents: DataFrame, window: int = 20, seed: int = 8, max_group: int = 1024
) -> DataFrame:
    """Remove every sequence of ``window`` or more words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. Earlier means a smaller
    ``doc_id``, or a smaller offset in the same document, based on the original input. ``seed``
    (words per anchor) and ``max_group`` (maximum passages per anchor sent to one task) affect
    performance but not the result.

    Adds ``n_words``, ``n_removed``, ``repeats`` (maximal spans of removed words) and
    ``clean_text``, which preserves the layout of the remaining text. Nothing is removed from null
    or short texts. Rows with the same id and text count as one document and get the same result.
    Null ids sort last, and different texts with the same id are ordered by hash. Empty input
    returns an empty result.
    """
    documents = with_document_key(documents)
    with workspace(documents.sparkSession) as scratch:
        shared = Winnowing(window, seed, by_words=True).shared_passages(documents)
        passages = scratch.materialize(shared)
        matches = scratch.materialize(
            _extend_seed_matches(_seed_pairs(passages, max_group, scratch), window)
        )
        marks = materialize(
            _intra_document_duplicates(passages)
            .unionByName(_matched_windows(matches))
            .unionByName(_unmatched_windows(matches, window))
        )
    deduplicated = add_columns(
        with_marks(documents, marks),
        partial(_remove_duplicate_spans, window),
        f"n_words long, n_removed long, repeats {SPANS_TYPE}, rest string",
        "row.text",
        "marks",
    ).withColumn("clean_text", coalesce("rest", "row.text"))
    return unnest_columns(deduplicated, "n_words", "n_removed", "repeats", "clean_text")


def _words(passage_col: str) -> Column:
    """Split a passage into words. Latin-1 is lossless, so even invalid UTF-8 compares exactly."""
    return split(decode(passage_col, "ISO-8859-1"), " ")


def _select_marks(
    df: DataFrame, start: str, n_windows: str, repeated: bool = True
) -> DataFrame:
    mark_exprs = (
        f"array({start}) AS starts",
        f"{n_windows} AS n_windows",
        f"{repeated} AS repeated",
    )
    return df.selectExpr(*DOCUMENT_KEY, *mark_exprs)


def _seed_pairs(passages: DataFrame, max_group: int, scratch: Scratch) -> DataFrame:
    """Pair each later passage with its ``source``, the earliest passage with the same anchor.

    Sources for skewed anchors are precomputed so that their passages can be salted.
    """
    position = struct(*DOCUMENT_KEY, "start")
    passages = passages.withColumn("start", col("starts")[0]).withColumn(
        "place", position
    )
    source_struct = struct("place", "lead", "passage")
    anchor_stats = passages.groupBy("anchor").agg(
        count("*").alias("n"), F.min("place").alias("place")
    )
    skewed_anchors = scratch.materialize(anchor_stats.filter(col("n") > max_group))
    source_lookup = scratch.materialize(
        passages.join(skewed_anchors, ["anchor", "place"]).select(
            "anchor", source_struct.alias("looked_up")
        )
    )
    salted_window = Window.partitionBy(
        "anchor", when(isnotnull("looked_up"), col("doc_hash"))
    )
    return (
        passages.join(source_lookup, "anchor", "left")
        .withColumn(
            "source", coalesce("looked_up", F.min(source_struct).over(salted_window))
        )
        .filter("place != source.place")
    )


def _common_prefix_length(words: Column, other_words: Column) -> Column:
    is_equal = zip_with(words, other_words, lambda word, other: word.eqNullSafe(other))
    return (array_position(array_append(is_equal, False), False) - 1).cast("int")


def _extend_seed_matches(pairs: DataFrame, window: int) -> DataFrame:
    """Extend each seed to find the windows ``[matched_from, matched_to)`` also in its source."""
    sides = [
        (_words(f"{prefix}passage"), col(f"{prefix}lead")) for prefix in ("", "source.")
    ]
    left_words = (reverse(F.slice(words, 1, lead)) for words, lead in sides)
    right_words = (F.slice(words, lead + 1, window) for words, lead in sides)
    # Fast path: most pairs are identical, which a single binary comparison detects.
    is_equal = col("passage") == col("source.passage")
    n_words = col("n_windows") + window - 1
    extended = pairs.withColumns(
        {
            "left": when(is_equal, col("lead")).otherwise(
                _common_prefix_length(*left_words)
            ),
            "right": when(is_equal, n_words - col("lead")).otherwise(
                _common_prefix_length(*right_words)
            ),
        }
    )
    covers_window = col("left") + col("right") >= window
    last_window = col("lead") + col("right") - window
    return extended.select(
        *DOCUMENT_KEY,
        "start",
        "n_windows",
        when(~is_equal, col("passage")).alias("passage"),
        when(covers_window, col("lead") - col("left"))
        .otherwise(0)
        .alias("matched_from"),
        when(covers_window, last_window + 1).otherwise(0).alias("matched_to"),
    )


def _intra_document_duplicates(passages: DataFrame) -> DataFrame:
    """Mark all but the first occurrence of a passage within a document as duplicates."""
    return passages.filter("size(starts) > 1").selectExpr(
        *DOCUMENT_KEY,
        "slice(starts, 2, size(starts)) AS starts",
        "n_windows",
        "true AS repeated",
    )


def _matched_windows(matches: DataFrame) -> DataFrame:
    valid_matches = matches.filter("matched_to > 0")
    return _select_marks(
        valid_matches, "start + matched_from", "matched_to - matched_from"
    )


def _unmatched_windows(matches: DataFrame, window: int) -> DataFrame:
    """Mark windows not matched by their source as duplicates, except for each first occurrence."""
    gaps = (
        matches.filter("matched_to - matched_from < n_windows")
        .selectExpr(
            "*",
            "stack(2, 0, matched_from, matched_to, n_windows) AS (gap_from, gap_to)",
        )
        .filter("gap_from < gap_to")
    )
    windows = gaps.withColumn("words", _words("passage")).withColumn(
        "shift", explode(sequence("gap_from", col("gap_to") - 1))
    )
    window_text = array_join(F.slice("words", col("shift") + 1, window), " ")
    digest = substring(unhex(sha2(window_text, 256)), 1, 16)
    position = struct(*DOCUMENT_KEY, (col("start") + col("shift")).alias("start"))
    first_occurrences = (
        windows.groupBy(digest).agg(F.min(position).alias("place")).select("place.*")
    )
    duplicate_marks = _select_marks(gaps, "start + gap_from", "gap_to - gap_from")
    return duplicate_marks.unionByName(
        _select_marks(first_occurrences, "start", "1", repeated=False)
    )


def _remove_duplicate_spans(
    window: int, column: pa.Array, marks: pa.Array
) -> Iterator[Columns]:
    for rows, texts in blocks(column):
        words = texts.words()
        duplicate_spans = marked_spans(marks[rows], words.bounds, window)
        yield {
            "n_words": np.diff(words.bounds),
            "n_removed": [total_span_length(spans) for spans in duplicate_spans],
            "repeats": duplicate_spans,
            "rest": [
                remove_word_spans(texts, words, index, spans) if spans else None
                for index, spans in enumerate(duplicate_spans)
            ],
        }
