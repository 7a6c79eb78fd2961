"""Find candidate duplicate passages by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The *anchor* (fingerprint) of each sliding window is the seed (a shorter k-gram) with the minimum
hash in that window. Identical windows select the same seed at the same offset, so a window can only
be a duplicate if its anchor is. Adjacent windows usually share an anchor and together form a
*passage*; every window belongs to exactly one. Only anchors are shuffled for the whole corpus.
Hashes only generate candidates, so collisions add work but never change the result.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_set, count, struct, when

from airlens.llm.frames import DOCUMENT_KEY, Columns, flat_map
from airlens.llm.spans import Span
from airlens.llm.texts import Texts, blocks, sizes_to_offsets, span_hashes

_WINDOW_BATCH_SIZE = 1 << 15
_POSITION_MASK = np.uint64(0xFFFFFFFF)

# Duplicate status of an anchor occurrence within a single batch of documents.
_ALONE, _FIRST_OF_SEVERAL, _LATER = 0, 1, 2


class Passages(NamedTuple):
    """Parallel arrays of each passage's text index, anchor hash and position, and symbol range."""

    owners: np.ndarray
    anchors: np.ndarray
    positions: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def winnow(
    symbols: np.ndarray, bounds: np.ndarray, window_size: int, seed_size: int
) -> Passages:
    """Split a block's texts into passages. ``bounds`` holds the offsets of the texts."""
    batch_runs = [np.empty((3, 0), np.int64)]
    for offset in range(0, len(symbols) - window_size + 1, _WINDOW_BATCH_SIZE):
        batch = symbols[offset : offset + _WINDOW_BATCH_SIZE + window_size - 1]
        hashes = span_hashes(
            batch, slice(len(batch) - seed_size + 1), slice(seed_size, None)
        )
        sort_keys = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
        min_keys = _sliding_minimum(sort_keys, window_size - seed_size + 1)
        starts = np.flatnonzero(np.append(True, min_keys[1:] != min_keys[:-1]))
        positions = (min_keys[starts] & _POSITION_MASK).astype(np.int64)
        batch_runs.append(
            [hashes[positions].view(np.int64), positions + offset, starts + offset]
        )
    runs = np.concatenate(batch_runs, axis=1)
    anchors, positions, starts = runs[:, np.diff(runs[1], prepend=-1) != 0]
    ends = np.append(starts[1:] + window_size - 1, len(symbols))[: len(starts)]
    text_idx = np.searchsorted(bounds, positions, "right") - 1
    starts = np.maximum(starts, bounds[text_idx])
    ends = np.minimum(ends, bounds[text_idx + 1])
    valid = ends - starts >= window_size
    return Passages(
        text_idx[valid], anchors[valid], positions[valid], starts[valid], ends[valid]
    )


@dataclass(frozen=True)
class Winnowing:
    """Winnowing with the given ``window`` and ``seed`` sizes, in symbols (words or bytes)."""

    window: int
    seed: int
    by_words: bool

    def __post_init__(self):
        if not 1 <= self.seed <= self.window:
            raise ValueError(
                f"A seed of {self.seed} does not fit a window of {self.window}."
            )

    def shared_passages(self, documents_df: DataFrame) -> DataFrame:
        """Find the passages of keyed documents whose anchor occurs more than once in the corpus.

        Returns the document key, ``anchor``, ``lead`` (number of symbols before the anchor),
        ``n_windows``, ``passage`` (as bytes, with words joined by a single space) and ``starts``
        (the sorted offsets of every occurrence of this exact passage in the document).
        """
        occurrences_df = flat_map(
            documents_df.select("doc_hash", "row.text"),
            self._occurrences,
            "doc_hash long, anchor long, standing byte",
        )
        # Only an anchor's first occurrence in each batch needs counting. Salt the rest to avoid
        # skew, so that even the hottest anchor sends only one row per batch to its task.
        salt = when(col("standing") == _LATER, col("doc_hash"))
        occurrence_count = count("*").over(Window.partitionBy("anchor", salt))
        shared_anchors_df = (
            occurrences_df.withColumn("witnesses", occurrence_count)
            .where((col("witnesses") > 1) | (col("standing") != _ALONE))
            .groupBy("doc_hash")
            .agg(collect_set("anchor").alias("anchors"))
        )
        return flat_map(
            documents_df.select(*DOCUMENT_KEY, "row.text")
            .join(shared_anchors_df, "doc_hash")
            .select(*DOCUMENT_KEY, "text", "anchors"),
            self._passages,
            "doc_rank long, doc_hash long, anchor long, lead int, n_windows int, passage binary, "
            "starts array<int>",
        )

    def _occurrences(
        self, doc_hashes: pa.Array, text_column: pa.Array
    ) -> Iterator[Columns]:
        chunks = []
        for rows, texts in blocks(text_column):
            passages, _ = self._cut(texts)
            passage_doc_hashes = doc_hashes[rows].to_numpy()[passages.owners]
            block = pd.DataFrame(
                {"doc_hash": passage_doc_hashes, "anchor": passages.anchors}
            )
            block["again"] = block["anchor"].duplicated(keep=False)
            chunks += [block[~block["again"]], block[block["again"]].drop_duplicates()]
        batch = pd.concat(chunks, ignore_index=True)
        is_repeat = batch["anchor"].duplicated()
        has_duplicates = batch["again"] | batch["anchor"].isin(
            batch["anchor"][is_repeat]
        )
        status = np.select(
            [is_repeat, has_duplicates], [_LATER, _FIRST_OF_SEVERAL], _ALONE
        )
        yield {
            "doc_hash": batch["doc_hash"],
            "anchor": batch["anchor"],
            "standing": status,
        }

    def _passages(
        self,
        ranks: pa.Array,
        doc_hashes: pa.Array,
        text_column: pa.Array,
        shared_anchors: pa.Array,
    ) -> Iterator[Columns]:
        for rows, texts in blocks(text_column):
            passages, bounds = self._cut(texts)
            is_shared = (
                pd.Series(passages.anchors)
                .isin(shared_anchors[rows].flatten().to_numpy())
                .to_numpy()
            )
            text_idx, anchors, positions, starts, ends = (
                values[is_shared] for values in passages
            )
            contents = self._contents(texts, starts, ends)
            relative_starts = (starts - bounds[text_idx]).tolist()
            groups = defaultdict(list)
            for i, key in enumerate(zip(text_idx.tolist(), contents)):
                groups[key].append(i)
            first_idx = np.array([indices[0] for indices in groups.values()], np.int64)
            yield {
                "doc_rank": ranks[rows].take(text_idx[first_idx]),
                "doc_hash": doc_hashes[rows].take(text_idx[first_idx]),
                "anchor": anchors[first_idx],
                "lead": (positions - starts)[first_idx],
                "n_windows": (ends - starts)[first_idx] - self.window + 1,
                "passage": [content for _, content in groups],
                "starts": [
                    [relative_starts[i] for i in indices] for indices in groups.values()
                ],
            }

    def _cut(self, texts: Texts) -> tuple[Passages, np.ndarray]:
        """Return a block's passages and the symbol offsets of its texts."""
        if self.by_words:
            words = texts.words()
            symbols, bounds = words.hashes(), words.bounds
        else:
            symbols, bounds = texts.codes(), texts.offsets
        return winnow(symbols, bounds, self.window, self.seed), bounds

    def _contents(
        self, texts: Texts, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[bytes]:
        data = texts.data
        if self.by_words:
            words = texts.words()
            data = np.insert(words.joined, np.cumsum(words.sizes), ord(" ")).tobytes()
            offsets = sizes_to_offsets(words.sizes + 1)
            starts, ends = offsets[starts], offsets[ends] - 1
        return (data[start:end] for start, end in zip(starts.tolist(), ends.tolist()))


def with_marks(documents_df: DataFrame, marks_df: DataFrame) -> DataFrame:
    """Add a ``marks`` array to each keyed document, or null if it has no marks.

    A mark flags the ``n_windows`` windows from each offset in ``starts`` either as ``repeated`` or
    as exclusions from a repeated range. Marks of the same kind never share a window.
    """
    marks_agg = collect_set(struct("starts", "n_windows", "repeated")).alias("marks")
    return documents_df.join(
        marks_df.groupBy(*DOCUMENT_KEY).agg(marks_agg), DOCUMENT_KEY, "left"
    )


def marked_spans(
    marks: pa.Array, bounds: np.ndarray, window_size: int
) -> list[list[Span]]:
    """Return the merged symbol spans covered by repeated windows, for each text in a block."""
    mark_starts, n_windows, repeated = marks.flatten().flatten()
    mark_idx = mark_starts.value_parent_indices()
    offsets = bounds[marks.value_parent_indices().take(mark_idx).to_numpy()]
    starts = mark_starts.flatten().to_numpy() + offsets
    signs = np.where(repeated.take(mark_idx), 1, -1)
    edges = np.concatenate([starts, starts + n_windows.take(mark_idx).to_numpy()])
    order = np.argsort(edges)
    edges = edges[order]
    coverage = np.cumsum(np.concatenate([signs, -signs])[order])
    covered_idx = np.flatnonzero((coverage[:-1] > 0) & (edges[:-1] < edges[1:]))
    starts = edges[covered_idx]
    ends = edges[covered_idx + 1] + window_size - 1
    text_idx = np.searchsorted(bounds, starts, "right") - 1
    breaks = np.ones(len(text_idx) + 1, bool)
    breaks[1:-1] = (starts[1:] > ends[:-1]) | (text_idx[1:] != text_idx[:-1])
    text_idx = text_idx[breaks[:-1]]
    starts = starts[breaks[:-1]]
    ends = ends[breaks[1:]]
    spans: list[list[Span]] = [[] for _ in range(len(marks))]
    for i, start, end in zip(
        text_idx, starts - bounds[text_idx], ends - bounds[text_idx]
    ):
        spans[i].append((int(start), int(end)))
    return spans
