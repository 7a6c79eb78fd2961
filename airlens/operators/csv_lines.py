"""Parse the lines of CSV exports into typed rows, using each file's own header.

Spark's CSV reader applies one header to all files and would swap reordered columns. Here every
line is joined to the column positions of its file, so any mix of layouts is read in one pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from airlens.cluster.partitioning import repartition_if_small
from airlens.cluster.scratch import materialize
from airlens.config import EXPORT_HEADERS, MEASURES, REQUIRED_COLUMNS
from airlens.functions.cells import parse_timestamp, split_csv
from airlens.operators.cleaning import drop_null_timestamps, parse_measures
from airlens.operators.joins import join_lookup_table

CSV_SUFFIX = ".csv"
LOADED = "loaded"
UNSUPPORTED_FORMAT = "unsupported_format"
MISSING_COLUMN = "missing_column"


def _is_csv() -> Column:
    return col("file_name").endswith(CSV_SUFFIX)


def _export_headers(columns: Sequence[str]) -> Column:
    return lit([EXPORT_HEADERS[column] for column in columns])


def parse_valid_layouts(lines: DataFrame) -> DataFrame:
    """Return one row of column positions for each CSV file that has every required header.

    ``ts_at`` and the array ``measures_at`` are zero-based, with -1 for a missing column.
    """
    without_byte_order_mark = r"regexp_replace(line_text, r'\A\x{FEFF}', '')"
    headers = lines.filter(_is_csv() & (col("line_no") == 1)).select(
        "file_name",
        split_csv(without_byte_order_mark).alias("header"),
        _export_headers(REQUIRED_COLUMNS).alias("required"),
        _export_headers(MEASURES).alias("measures"),
    )
    return headers.filter("size(array_except(required, header)) = 0").selectExpr(
        "file_name",
        f"int(array_position(header, '{EXPORT_HEADERS['ts']}')) - 1 AS ts_at",
        "transform(measures, name -> int(array_position(header, name)) - 1) AS measures_at",
    )


def with_file_status(export_files: DataFrame, layouts: DataFrame) -> DataFrame:
    """Add a ``status`` column that marks each file as loadable or gives its rejection reason."""
    status = (
        when(~_is_csv(), UNSUPPORTED_FORMAT)
        .when(isnull("ts_at"), MISSING_COLUMN)
        .otherwise(LOADED)
    )
    return export_files.join(layouts, "file_name", "left").select(
        *export_files.columns, status.alias("status")
    )


def _split_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    joined = join_lookup_table(
        repartition_if_small(lines).filter("line_no > 1"),
        layouts,
        "file_name",
        "line_no",
    )
    return joined.withColumn("cells", split_csv("line_text"))


def extract_raw_cells(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Extract the raw string value of each known column from the data lines of valid files."""
    measures = (
        f"get(cells, measures_at[{i}]) AS {name}" for i, name in enumerate(MEASURES)
    )
    ts = "get(cells, ts_at) AS ts"
    return _split_lines(lines, layouts).selectExpr(
        "file_name", "line_no", ts, *measures
    )


def parse_data_lines(
    lines: DataFrame, layouts: DataFrame, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse the data lines of valid files. Blank lines and repeated headers get a null ``ts``."""
    timestamp = parse_timestamp("get(cells, ts_at)", time_formats)
    rows = _split_lines(lines, layouts).withColumn("ts", timestamp)
    parsed = parse_measures(
        rows, texts="transform(measures_at, position -> get(cells, position))"
    )
    return parsed.select("file_name", "line_no", *EXPORT_HEADERS)


def extract_csv_readings(lines: DataFrame) -> DataFrame:
    """Return the typed readings of all valid files, without deduplication or clamping."""
    return drop_null_timestamps(
        parse_data_lines(lines, materialize(parse_valid_layouts(lines)))
    )
