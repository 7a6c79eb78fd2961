"""Detect and remove benchmark contamination in training text, using an FM-index per shard.

Each task splits its documents into shards, indexes the words of each shard, and searches it for
every benchmark n-gram. The corpus is never shuffled. The benchmark is sent to the tasks in blocks
of bounded size; a benchmark larger than one block requires one corpus scan per block.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from airlens.cluster.scratch import materialize
from airlens.llm.fm_index import FMIndex
from airlens.llm.frames import (
    DOCUMENT_KEY,
    Columns,
    add_columns,
    with_document_key,
    unnest_columns,
)
from airlens.llm.spans import (
    SPANS_TYPE,
    Span,
    total_span_length,
    remove_word_spans,
    merge_spans,
)
from airlens.llm.texts import (
    Texts,
    Words,
    as_texts,
    blocks,
    offsets_to_segment_ids,
    concat_ranges,
)
from airlens.operators.joins import union_by_name

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_WORD_BYTES = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
_DOCUMENT_END, _FIRST_WORD = 1, 2
_MATCH_SCHEMA = (
    f"n_words long, n_hit long, spans {SPANS_TYPE}, item_ids array<string>, rest string"
)


def _words(texts: Texts) -> Words:
    return Texts(texts.data.lower(), texts.offsets).words(_WORD_BYTES)


class _BenchmarkNgrams:
    """The word n-grams of a block of benchmark items, stored as start offsets and lengths."""

    def __init__(self, items: pa.Table, window: int):
        words = _words(as_texts(items["text"].combine_chunks()))
        word_counts = np.diff(words.bounds)
        ngram_counts = np.maximum(word_counts - window + 1, np.sign(word_counts))
        self._item_ids = items["item_id"].to_pylist()
        self._words, self._vocabulary = words.numbered()
        self._items = np.repeat(np.arange(len(word_counts)), ngram_counts)
        self._starts = concat_ranges(words.bounds[:-1], ngram_counts)
        self._lengths = np.minimum(word_counts, window)[self._items]

    def occurrences(
        self, shard: Words
    ) -> Iterator[tuple[set[str], dict[int, list[Span]]]]:
        """Yield the item ids and per-document spans of each distinct n-gram found in a shard."""
        word_ids, vocabulary = shard.numbered()
        index = FMIndex(
            np.insert(word_ids + _FIRST_WORD, shard.bounds[1:], _DOCUMENT_END)
        )
        shard_word_ids = pc.fill_null(
            pc.index_in(self._vocabulary, vocabulary), -_FIRST_WORD
        )
        symbols = (shard_word_ids.to_numpy() + _FIRST_WORD)[self._words]
        first_rows, counts = index.search(symbols, self._starts, self._lengths)

        matched = np.flatnonzero(counts)
        unique_matches, match_ids = np.unique(
            np.stack([first_rows, counts, self._lengths], 1)[matched],
            axis=0,
            return_inverse=True,
        )
        first_rows, counts, lengths = unique_matches.T
        item_ids = [set() for _ in unique_matches]
        for match_id, item_idx in zip(
            match_ids.tolist(), self._items[matched].tolist()
        ):
            item_ids[match_id].add(self._item_ids[item_idx])

        positions = index.locate(concat_ranges(first_rows, counts))
        offsets = shard.bounds + np.arange(len(shard.bounds))
        doc_indices = offsets_to_segment_ids(offsets)[positions]
        locations = zip(
            doc_indices.tolist(), (positions - offsets[doc_indices]).tolist()
        )
        for ids, count, length in zip(item_ids, counts.tolist(), lengths.tolist()):
            spans = {}
            for _, (doc_idx, start) in zip(range(count), locations):
                spans.setdefault(doc_idx, []).append((start, start + length))
            yield ids - {None}, spans


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2 << 20,
    benchmark_block_bytes: int = 8 << 20,
) -> DataFrame:
    """Find and remove every n-gram of ``window`` words that also occurs in a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Items shorter than ``window`` are matched in full.
    Matching ignores ASCII case, punctuation and whitespace. ``shard_bytes`` and
    ``benchmark_block_bytes`` affect performance but not the result.

    Adds ``n_words``, ``n_hit``, ``spans`` (maximal spans of matched words), ``item_ids`` (distinct,
    sorted as strings) and ``clean_text``. Null text in either input has no words. Matches for an
    item with a null id are removed but the id is not listed, and duplicate items are listed once.
    Each document row is processed independently. An empty benchmark matches nothing, and empty
    ``documents`` produce an empty result.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")

    def add_matches(df: DataFrame, block_df: DataFrame) -> DataFrame:
        match_fn = partial(
            _find_contamination,
            _BenchmarkNgrams(block_df.toArrow(), window),
            shard_bytes,
        )
        return add_columns(
            df, match_fn, _MATCH_SCHEMA, "row.text", "known_spans", "known_items"
        )

    items_df = (
        benchmark.select(col("item_id").cast("string"), "text")
        .filter("text != ''")
        .distinct()
    )
    *earlier_blocks, last_block = _split_benchmark(items_df, benchmark_block_bytes)
    keyed_df = with_document_key(documents).withColumns(
        {
            "known_spans": lit(None).cast(SPANS_TYPE),
            "known_items": lit(None).cast("array<string>"),
        }
    )
    if earlier_blocks:
        hit_dfs = (
            add_matches(keyed_df, block).filter("n_hit > 0") for block in earlier_blocks
        )
        known_df = union_by_name(
            *(
                materialize(df.select(*DOCUMENT_KEY, "spans", "item_ids"))
                for df in hit_dfs
            )
        )
        known_df = known_df.groupBy(*DOCUMENT_KEY).agg(
            flatten(collect_set("spans")).alias("known_spans"),
            flatten(collect_set("item_ids")).alias("known_items"),
        )
        keyed_df = with_document_key(documents).join(known_df, DOCUMENT_KEY, "left")
    result_df = add_matches(keyed_df, last_block).withColumn(
        "clean_text", coalesce("rest", "row.text")
    )
    return unnest_columns(
        result_df, "n_words", "n_hit", "spans", "item_ids", "clean_text"
    )


def _split_benchmark(
    items_df: DataFrame, max_bytes: int, depth: int = 0
) -> Iterator[DataFrame]:
    """Hash-partition the benchmark until each block fits in ``max_bytes`` or has a single item."""
    item_bytes = octet_length(concat_ws("", "item_id", "text"))
    n_items, total_bytes = items_df.agg(F.count("*"), F.sum(item_bytes)).first()
    if n_items <= 1 or total_bytes <= max_bytes:
        yield items_df
        return
    n_blocks = math.ceil(1.25 * total_bytes / max_bytes)
    block_id_col = pmod(xxhash64(lit(depth), "item_id", "text"), lit(n_blocks))
    for block_id in range(n_blocks):
        yield from _split_benchmark(
            items_df.filter(block_id_col == block_id), max_bytes, depth + 1
        )


def _find_contamination(
    ngrams: _BenchmarkNgrams,
    shard_bytes: int,
    column: pa.Array,
    known_spans: pa.Array,
    known: pa.Array,
) -> Iterator[Columns]:
    for rows, texts in blocks(column, shard_bytes):
        words = _words(texts)
        hit_spans = [
            [(s["start"], s["end"]) for s in doc_spans or []]
            for doc_spans in known_spans[rows].to_pylist()
        ]
        item_ids = [set(known_ids or []) for known_ids in known[rows].to_pylist()]
        for ids, spans_by_document in ngrams.occurrences(words):
            for doc_idx, spans in spans_by_document.items():
                hit_spans[doc_idx] += spans
                item_ids[doc_idx] |= ids
        merged_spans = [merge_spans(spans) for spans in hit_spans]
        yield {
            "n_words": np.diff(words.bounds),
            "n_hit": [total_span_length(spans) for spans in merged_spans],
            "spans": merged_spans,
            "item_ids": [sorted(ids) for ids in item_ids],
            "rest": [
                remove_word_spans(texts, words, doc_idx, spans) if spans else None
                for doc_idx, spans in enumerate(merged_spans)
            ],
        }
