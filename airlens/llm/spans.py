"""Utilities for merging and removing text spans. Spans are half-open: ``[start, end)``."""

from collections.abc import Iterable

import numpy as np

from airlens.llm.texts import Texts, Words

SPANS_TYPE = "array<struct<start: long, end: long>>"

Span = tuple[int, int]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def total_span_length(spans: list[Span]) -> int:
    """Return the total length of the spans, which must not overlap."""
    return sum(end - start for start, end in spans)


def remove_byte_spans(text: bytes, spans: Iterable[Span]) -> bytes:
    """Remove byte spans from the text. The spans must be sorted."""
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def remove_word_spans(texts: Texts, words: Words, index: int, spans: list[Span]) -> str:
    """Remove sorted word spans and their trailing separators from the text at ``index``."""
    text = texts.text(index)
    starts = (
        words.starts[words.bounds[index] : words.bounds[index + 1]]
        - texts.offsets[index]
    )
    starts = np.append(starts, len(text))
    kept_bytes = remove_byte_spans(
        text, [(starts[start], starts[end]) for start, end in spans]
    )
    return kept_bytes.decode(errors="replace")
