"""Build chat training examples from multi-party dialogues, one per speaker."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    col,
    collect_set,
    concat,
    concat_ws,
    explode_outer,
    expr,
    length,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from airlens.cluster.scratch import materialize
from airlens.llm.frames import (
    Columns,
    add_columns,
    sanitise_utf8,
    unnest_columns,
    workspace,
    nest_columns,
)
from airlens.llm.texts import BLOCK_BYTES, blocks, sizes_to_offsets
from airlens.llm.tokenization import Encoder
from airlens.operators.joins import broadcast_if_small, join_null_safe
from airlens.operators.numbering import add_row_numbers


@dataclass(frozen=True)
class ChatTemplate:
    """ChatML message format: ``start``, a header line, the content, ``end`` and a newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system_role: str = "system"

    def defused(self, text: Column) -> Column:
        """Escape message delimiters in the text by inserting a space after their first character."""
        for marker in (self.start, self.end):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text

    def message(self, turn: Column, speaker: Column) -> Column:
        """Convert a turn to a (role, name, content) struct, with ``speaker`` as the assistant."""
        is_speaker = turn["role"] == speaker
        is_system = turn["role"] == self.system_role
        return struct(
            when(is_speaker, "assistant")
            .when(is_system, "system")
            .otherwise("user")
            .alias("role"),
            when(~is_speaker & ~is_system, turn["role"]).alias("name"),
            turn["text"].alias("content"),
        )

    def rendered(self, message: Column) -> Column:
        """Render a message's ``header`` and ``body``. ``trained`` flags bodies used in the loss."""
        name = regexp_replace(self.defused(message["name"]), r"\s", "_")
        sender = concat_ws(" name=", message["role"], name)
        return struct(
            concat(lit(self.start), sender, lit("\n")).alias("header"),
            concat(self.defused(message["content"]), lit(self.end)).alias("body"),
            (message["role"] == "assistant").alias("trained"),
        )


def _split_long_dialogues(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Add a ``part`` index to each turn. Sorts only the keys of long dialogues, never the text."""
    key = struct("conv_id", "order").alias("key")
    # The digest is 128 bits regardless of key size, so the row count bounds the broadcast size.
    digest = struct(xxhash64("key.conv_id"), xxhash64("key.order")).alias("digest")
    keyed_df = turns_df.select("*", key)
    with workspace(turns_df.sparkSession) as scratch:
        counts_df = turns_df.groupBy("conv_id").count()
        oversized_df = scratch.materialize(
            counts_df.filter(col("count") > max_turns).select("conv_id")
        )
        if oversized_df.isEmpty():
            return turns_df.withColumn("part", lit(0).cast("long"))
        keys_df = join_null_safe(
            keyed_df, oversized_df, ["conv_id"], "left_semi"
        ).select("conv_id", "key")
        numbered_df = add_row_numbers(
            scratch.materialize(keys_df.distinct()), "key", scratch
        )
        offsets_df = scratch.materialize(
            numbered_df.groupBy("conv_id").agg(F.min("number").alias("first"))
        )
        parts_df = join_null_safe(numbered_df, offsets_df, ["conv_id"]).select(
            digest, expr(f"(number - first) DIV {max_turns} AS part")
        )
        later_parts_df = materialize(parts_df.filter("part > 0"))
    joined_df = keyed_df.select("*", digest).join(
        broadcast_if_small(later_parts_df), "digest", "left"
    )
    return joined_df.fillna(0, "part")


def rotate_perspectives(
    conversations_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 512,
) -> DataFrame:
    """Render each dialogue once per participant, with that ``speaker`` as the assistant.

    Expects ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``; other columns are ignored.
    Dialogues longer than ``max_turns`` are split into parts, which bounds row and task size without
    dropping turns. Each part is rendered only for the participants who speak in it.

    Returns ``conv_id``, ``part``, ``speaker``, ``n_turns``, ``messages`` (role, name, content),
    ``text``, ``loss_spans`` and ``n_loss_chars``. Spans use zero-based code point offsets and cover
    the speaker's message content, including the end markers.

    Turns are ordered by ``turn`` (nulls last), with ties broken by role and then by text hash.
    Duplicate rows are dropped and null text is treated as empty. A null role becomes an unnamed user
    and gets no example of its own. Rows with a null ``conv_id`` form one dialogue. A part in which
    no participant speaks is rendered once, with a null speaker and no spans. Empty input produces
    an empty result.
    """
    if max_turns < 1:
        raise ValueError("A part has at least one turn.")
    role = make_valid_utf8("role").alias("role")
    text = sanitise_utf8("text").alias("text")
    sort_key = struct(col("turn").isNull(), "turn", "role", xxhash64("text"))
    turns_df = conversations_df.select("conv_id", "turn", role, text).withColumn(
        "order", sort_key
    )
    # This is the only shuffle of the text. Partial aggregation deduplicates rows map-side first.
    parts_df = (
        _split_long_dialogues(turns_df, max_turns)
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_set(struct("order", "role", "text"))).alias("turns"))
    )
    speakers = F.filter(
        array_distinct("turns.role"), lambda role: role != template.system_role
    )
    messages = transform("turns", lambda turn: template.message(turn, col("speaker")))
    examples_df = parts_df.withColumn("speaker", explode_outer(speakers)).select(
        "conv_id",
        "part",
        "speaker",
        size("turns").cast("long").alias("n_turns"),
        messages.alias("messages"),
    )
    return _render(examples_df, template)


def _loss_spans(rendered_col: str) -> Column:
    """Compute the spans of the ``trained`` bodies, accounting for a newline after each message."""

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + message["header"]
        span = struct(start.alias("start"), (start + message["body"]).alias("end"))
        spans = when(message["trained"], array_append(acc["spans"], span))
        return struct(
            (span["end"] + 1).alias("length"),
            spans.otherwise(acc["spans"]).alias("spans"),
        )

    def get_lengths(message: Column) -> Column:
        lengths = (length(message[field]).alias(field) for field in ("header", "body"))
        return struct(*lengths, message["trained"].alias("trained"))

    empty_spans = array().cast("array<struct<start: long, end: long>>")
    initial = struct(lit(0).cast("long").alias("length"), empty_spans.alias("spans"))
    return aggregate(transform(rendered_col, get_lengths), initial, accumulate_spans)[
        "spans"
    ]


def _render(examples_df: DataFrame, template: ChatTemplate) -> DataFrame:
    lines = transform(
        "rendered", lambda msg: concat(msg["header"], msg["body"], lit("\n"))
    )
    return (
        examples_df.withColumn("rendered", transform("messages", template.rendered))
        .withColumns(
            {"text": array_join(lines, ""), "loss_spans": _loss_spans("rendered")}
        )
        .drop("rendered")
        .selectExpr(
            "*",
            "aggregate(loss_spans, 0L, (n, s) -> n + s.end - s.start) AS n_loss_chars",
        )
    )


def with_token_masks(examples_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``token_ids`` and a ``loss_mask`` (true within the loss spans) to rendered dialogues.

    Segments between span boundaries are tokenized separately, so no token crosses a boundary.
    """
    encoder = Encoder(tokenizer_path)

    def tokenize(text_column: pa.Array, loss_spans: pa.Array) -> Iterator[Columns]:
        for rows, texts in blocks(text_column, 8 * BLOCK_BYTES):
            segments = []
            segment_mask = []
            segment_offsets = [0]
            for i, spans in enumerate(loss_spans[rows].to_pylist()):
                text = texts.text(i).decode()
                edges = [
                    0,
                    *(edge for span in spans for edge in span.values()),
                    len(text),
                ]
                segments += [text[start:end] for start, end in pairwise(edges)]
                segment_mask += [False, True] * len(spans) + [False]
                segment_offsets.append(len(segments))
            _, ids, offsets = zip(*encoder.ids(pa.array(segments)))
            sizes = np.concatenate(
                [np.diff(block_offsets) for block_offsets in offsets]
            )
            bounds = sizes_to_offsets(sizes)[segment_offsets]
            yield {
                "token_ids": pa.ListArray.from_arrays(bounds, np.concatenate(ids)),
                "loss_mask": pa.ListArray.from_arrays(
                    bounds, np.repeat(segment_mask, sizes)
                ),
            }

    schema = "token_ids array<int>, loss_mask array<boolean>"
    tokenized_df = add_columns(
        nest_columns(examples_df), tokenize, schema, "row.text", "row.loss_spans"
    )
    return unnest_columns(tokenized_df, "token_ids", "loss_mask")
