"""Parallel CSV record reader with support for multiline quoted fields.

Spark's built-in reader processes each multiline file in a single task. This module splits files
into lines as usual. A line's quote-state transition depends only on that line, so the state at the
start of each block can be derived from one summary row per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lag,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from airlens.cluster import files
from airlens.cluster.scratch import MaterializeFn, Scratch, materialize
from airlens.errors import InvalidExportError
from airlens.functions.file_names import source_file_name
from airlens.operators.csv_lines import CSV_SUFFIX

_BLOCK_KEY = ["file_name", "block"]

# A quote opens a field only at the start of the field. Inside it, a doubled quote is an escape.
_OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = rf'\A\x{{FEFF}}?+(?:(?:{_OPEN_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTED_FIELD_PATTERN}\z'


def read_records(
    spark: SparkSession,
    locations: Sequence[str],
    materialize_fn: MaterializeFn = materialize,
) -> DataFrame:
    """Read CSV files or directories into ``file_name``, ``line_no`` and ``line_text`` per record.

    ``line_no`` is the record number, starting at 1 for the header. An unclosed quote raises
    ``InvalidExportError``.
    """
    reader = spark.read.option("pathGlobFilter", f"*{CSV_SUFFIX}")
    with Scratch(spark) as scratch:
        lines = scratch.materialize(
            reader.text([files.literal(location) for location in locations]).select(
                source_file_name().alias("file_name"),
                col("_metadata.file_block_start").alias("block"),
                monotonically_increasing_id().alias("position"),
                col("value").alias("line_text"),
                _ends_in_quotes(col("value")).alias("opens"),
            )
        )
        if lines.filter("opens = 1").isEmpty():
            return materialize_fn(
                _add_block_offsets(lines, "position", count("*"), scratch)
            )
        return materialize_fn(_merge_multiline_records(lines, scratch))


def _ends_in_quotes(line: Column) -> Column:
    return (line.contains('"') & line.rlike(_ENDS_IN_QUOTES_PATTERN)).cast("int")


def _add_block_offsets(
    lines: DataFrame, counter_col: str, record_count: Column, scratch: Scratch
) -> DataFrame:
    """Convert a per-block counter to a file-level ``line_no`` using cumulative record counts."""
    block_stats = lines.groupBy(*_BLOCK_KEY).agg(
        record_count.alias("records"), F.max(counter_col).alias("last")
    )
    running_total = F.sum("records").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets = scratch.materialize(
        block_stats.select(*_BLOCK_KEY, (running_total - col("last")).alias("shift"))
    )
    numbered_lines = lines.join(offsets, _BLOCK_KEY).withColumn(
        "line_no", col(counter_col) + col("shift")
    )
    return numbered_lines.select("file_name", "line_no", "line_text")


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's quote-state transition with the cumulative transition over ``window``.

    ``opens`` and ``stays`` indicate whether a row ends inside quotes when it starts outside or
    inside them, respectively. If they are equal, the row resets the state regardless of earlier
    rows. Otherwise it preserves or toggles the state.
    """
    flip_count = F.sum(expr("int(opens > stays)")).over(window)
    last_reset = last(expr("IF(opens = stays, opens + flips, NULL)"), True).over(window)
    return (
        transitions.withColumn("flips", flip_count)
        .withColumn("known", last_reset)
        .withColumns(
            {
                "opens": expr("(coalesce(known, 0) + flips) % 2"),
                "stays": expr("(coalesce(known, 1) + flips) % 2"),
            }
        )
        .drop("flips", "known")
    )


def _merge_multiline_records(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Merge the lines of each CSV record into a single row."""
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("position")
    file_window = Window.partitionBy("file_name").orderBy("block")
    stays_in_quotes = _ends_in_quotes(concat(lit('"'), "line_text"))
    lines = scratch.materialize(
        _accumulate_quote_state(
            lines.withColumn("stays", stays_in_quotes), block_window
        )
    )
    block_transitions = lines.groupBy(*_BLOCK_KEY).agg(
        *(max_by(c, "position").alias(c) for c in ("opens", "stays"))
    )
    block_states = scratch.materialize(
        _accumulate_quote_state(block_transitions, file_window).select(
            *_BLOCK_KEY,
            lag("opens", default=0).over(file_window).alias("starts_inside"),
            ((col("opens") == 1) & lead("block").over(file_window).isNull()).alias(
                "unclosed"
            ),
        )
    )
    if unclosed_block := block_states.filter("unclosed").first():
        raise InvalidExportError(
            f"{unclosed_block.file_name} ends inside a quoted cell. Close the quote."
        )
    starts_in_quotes = lag(expr("IF(starts_inside = 1, stays, opens)")).over(
        block_window
    )
    indexed_lines = scratch.materialize(
        lines.join(block_states, _BLOCK_KEY)
        .withColumn("begins", 1 - coalesce(starts_in_quotes, "starts_inside"))
        .select(
            *_BLOCK_KEY,
            F.sum("begins").over(block_window).alias("begun"),
            struct("block", "position", "line_text").alias("line_text"),
        )
    )
    record_text = array_join(sort_array(collect_list("line_text"))["line_text"], "\n")
    numbered_lines = _add_block_offsets(indexed_lines, "begun", F.max("begun"), scratch)
    return numbered_lines.groupBy("file_name", "line_no").agg(
        record_text.alias("line_text")
    )
