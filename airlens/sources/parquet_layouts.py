"""Reader for Parquet exports with heterogeneous schemas.

A single Spark scan handles missing and reordered columns, but not a column that is a string in one
file and numeric in another. Executors therefore read the footers first. If no types conflict, Spark
scans the directory; otherwise tasks decode the listed files one row group at a time. In both cases
only the distinct layouts are collected to the driver, never the file listing.
"""

import json
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, convert_timezone, expr, lit, when
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from airlens.cluster import files
from airlens.cluster.partitioning import get_parallelism
from airlens.cluster.scratch import MaterializeFn
from airlens.config import EXPORT_HEADERS, MEASURES
from airlens.functions import cells, clock
from airlens.functions.file_names import source_file_name
from airlens.operators.cleaning import parse_measures
from airlens.operators.joins import union_by_name

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARQUET_SUFFIX = ".parquet"

# String timestamps may not have fractional seconds, so typed timestamps that do are serialized
# with a marker suffix.
STORED_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS 'stored'"

# Maps each known column in a file to a Spark type or "epoch <unit> <zone>". Timestamps are read
# as epoch integers because Spark rejects nanoseconds and discards the writer's time zone.
ColumnTypes = dict[str, str]

_TO_MICROSECONDS = {"ms": "* 1000", "us": "", "ns": "DIV 1000"}

# By default, Spark only splits files larger than this.
_SPLIT_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class Layout:
    """A group of files with the same columns and types, encoded as JSON in ``signature``."""

    signature: str
    first_path: str
    largest_bytes: int
    total_bytes: int

    @property
    def kinds(self) -> ColumnTypes:
        """The data type of each column."""
        return json.loads(self.signature)


def _infer_column_type(field: pa.Field, physical_type: str | None) -> str:
    if pa.types.is_timestamp(field.type) and physical_type == "INT64":
        return f"epoch {field.type.unit} {field.type.tz or 'UTC'}"
    if pa.types.is_null(field.type):
        return "int"
    if pa.types.is_unsigned_integer(field.type):
        return {32: "bigint", 64: "decimal(20,0)"}.get(field.type.bit_width, "int")
    return from_arrow_type(field.type, prefer_timestamp_ntz=True).simpleString()


def _open(url: str) -> pyarrow.parquet.ParquetFile:
    filesystem, path = pyarrow.fs.FileSystem.from_uri(
        quote(url, ":/@").replace("s3a://", "s3://", 1)
    )
    return pyarrow.parquet.ParquetFile(
        path, filesystem=filesystem, coerce_int96_timestamp_unit="us"
    )


def _read_footer(url: str) -> tuple[str, int]:
    """Return a file's schema signature and row group count."""
    with _open(url) as file:
        fields = {field.name: field for field in file.schema_arrow}
        physical_types = {column.path: column.physical_type for column in file.schema}
        column_types = {
            column: _infer_column_type(fields[header], physical_types.get(header))
            for column, header in EXPORT_HEADERS.items()
            if header in fields
        }
        return json.dumps(column_types), file.num_row_groups


def _read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        signatures, row_group_counts = zip(
            *map(_read_footer, batch["path"].to_pylist())
        )
        with_signatures = batch.append_column(
            "signature", pa.array(signatures, pa.string())
        )
        yield with_signatures.append_column(
            "row_groups", pa.array(row_group_counts, pa.int32())
        )


def _decode_row_groups(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode the listed row groups, using the types that Spark's native scan would return."""
    for split in (row for batch in batches for row in batch.to_pylist()):
        with _open(split["path"]) as file:
            headers = [
                header
                for header in EXPORT_HEADERS.values()
                if header in file.schema.names
            ]
            row_offset = sum(
                file.metadata.row_group(i).num_rows for i in range(split["row_group"])
            )
            for rows in file.iter_batches(
                row_groups=[split["row_group"]], columns=headers
            ):
                columns = [
                    pa.repeat(split["file_name"], len(rows)),
                    np.arange(len(rows)) + row_offset + 1,
                ]
                columns += [
                    rows[header] if header in headers else pa.nulls(len(rows))
                    for header in EXPORT_HEADERS.values()
                ]
                yield pa.record_batch(columns, schema.names).cast(schema)
                row_offset += len(rows)


def _load(reader: DataFrameReader, locations: Sequence[str], suffix: str) -> DataFrame:
    patterns = [files.literal(location) for location in locations]
    return reader.option("pathGlobFilter", f"*{suffix}").load(patterns)


def _to_local_timestamp(data_type: str, time_formats: Sequence[str]) -> Column:
    match data_type.split():
        case ["epoch", unit, zone]:
            utc_ts = clock.from_epoch(expr(f"ts {_TO_MICROSECONDS[unit]}"))
            return convert_timezone(lit("UTC"), lit(zone), utc_ts)
        case ["timestamp_ntz" | "timestamp" | "date"]:
            return col("ts").cast("timestamp_ntz")
        case _:
            return cells.parse_timestamp("string(ts)", time_formats)


def _stored_type(data_type: str) -> str:
    return "bigint" if data_type.startswith("epoch") else data_type


def list_files(
    spark: SparkSession, locations: Sequence[str], suffix: str = PARQUET_SUFFIX
) -> DataFrame:
    """List ``file_name``, ``path`` and ``length`` per file, given directories or file paths."""
    listing = _load(spark.read.format("binaryFile"), locations, suffix)
    return listing.select(source_file_name().alias("file_name"), "path", "length")


def _read_listed_files(
    listing: DataFrame, column_types: ColumnTypes, total_bytes: int
) -> DataFrame:
    column_defs = (
        f"{column} {_stored_type(column_types.get(column, 'double'))}"
        for column in EXPORT_HEADERS
    )
    schema = StructType.fromDDL(
        f"file_name string, row_no long, {', '.join(column_defs)}"
    )
    return (
        listing.where("row_groups > 0")
        .selectExpr(
            "file_name", "path", "explode(sequence(0, row_groups - 1)) AS row_group"
        )
        .repartition(max(get_parallelism(listing), total_bytes // _SPLIT_BYTES))
        .mapInArrow(partial(_decode_row_groups, to_arrow_schema(schema)), schema)
    )


def _read(
    spark: SparkSession, column_types: ColumnTypes, locations: Sequence[str]
) -> DataFrame:
    schema = ", ".join(
        f"`{EXPORT_HEADERS[c]}` {_stored_type(data_type)}"
        for c, data_type in column_types.items()
    )
    return _load(
        spark.read.format("parquet").schema(schema), locations, PARQUET_SUFFIX
    ).select(
        source_file_name().alias("file_name"),
        expr("_metadata.row_index + 1 AS row_no"),
        *(
            expr(
                f"`{header}` AS {column}"
                if column in column_types
                else f"double(NULL) AS {column}"
            )
            for column, header in EXPORT_HEADERS.items()
        ),
    )


def _cast_columns(
    df: DataFrame,
    column_types: ColumnTypes,
    time_formats: Sequence[str],
    repartition: bool,
) -> DataFrame:
    """Convert ``ts`` to a timestamp and measures to doubles, parsing other types as strings."""
    measures_to_parse = [
        measure
        for measure in MEASURES
        if column_types.get(measure, "double") != "double"
    ]
    if measures_to_parse:
        df = parse_measures(
            df.repartition(get_parallelism(df)) if repartition else df,
            measures_to_parse,
        )
    double_columns = {
        measure: cells.finite_or_null(measure)
        for measure in MEASURES
        if measure not in measures_to_parse
    }
    return df.withColumns(
        {"ts": _to_local_timestamp(column_types["ts"], time_formats), **double_columns}
    )


def _cast_to_text(df: DataFrame, column_types: ColumnTypes) -> DataFrame:
    """Cast export columns to strings that round-trip when parsed with ``STORED_TIME_FORMAT``."""
    string_columns = {column: col(column).cast("string") for column in EXPORT_HEADERS}
    if column_types["ts"].startswith(("epoch", "timestamp", "date")):
        ts_string = _to_local_timestamp(column_types["ts"], ()).cast("string")
        string_columns["ts"] = when(
            ts_string.contains("."), concat(ts_string, lit(" stored"))
        ).otherwise(ts_string)
    return df.withColumns(string_columns)


class ParquetFiles:
    """Reader for the Parquet files in ``file_listing``, optionally all those in ``locations``.

    ``listing`` has one row per file and is materialized by ``keep``. Only the distinct ``layouts``
    are collected to the driver.
    """

    def __init__(
        self,
        file_listing: DataFrame,
        keep: MaterializeFn,
        locations: Sequence[str] = (),
    ):
        self._locations = locations
        listing_schema = "file_name string, path string, length long, signature string, row_groups int"
        self.listing = keep(file_listing.mapInArrow(_read_footers, listing_schema))
        by_signature = self.listing.groupBy("signature")
        layout_stats = by_signature.agg(F.min("path"), F.max("length"), F.sum("length"))
        self.layouts = [Layout(*row) for row in sorted(layout_stats.collect())]
        self._total_bytes = sum(layout.total_bytes for layout in self.layouts)

    def scan(self, time_formats: Sequence[str]) -> DataFrame:
        """Read all files into typed ``file_name``, ``row_no``, ``ts`` and measure columns.

        To limit skew, repartition before parsing if one task would get over twice the average load.
        """
        largest_split = min(
            max(layout.largest_bytes for layout in self.layouts), _SPLIT_BYTES
        )
        is_skewed = largest_split > 2 * self._total_bytes / get_parallelism(
            self.listing
        )
        return union_by_name(
            *(
                _cast_columns(df, column_types, time_formats, is_skewed)
                for df, column_types in self._scans()
            )
        )

    def cells(self) -> DataFrame:
        """Return the same columns as ``scan``, with ``ts`` and the measures as strings."""
        return union_by_name(
            *(_cast_to_text(df, column_types) for df, column_types in self._scans())
        )

    def _scans(self) -> Iterator[tuple[DataFrame, ColumnTypes]]:
        groups = self._compatible_groups()
        for column_types, signatures in groups:
            if self._locations and len(groups) == 1:
                yield _read(
                    self.listing.sparkSession, column_types, self._locations
                ), column_types
            else:
                group_listing = self.listing.where(col("signature").isin(signatures))
                yield _read_listed_files(
                    group_listing, column_types, self._total_bytes
                ), column_types

    def _compatible_groups(self) -> list[tuple[ColumnTypes, list[str]]]:
        """Group layouts with no conflicting column types, so each group can be read in one scan."""
        groups: list[tuple[ColumnTypes, list[str]]] = []
        for layout in self.layouts:
            for merged_types, signatures in groups:
                if all(
                    merged_types.get(column, data_type) == data_type
                    for column, data_type in layout.kinds.items()
                ):
                    merged_types.update(layout.kinds)
                    signatures.append(layout.signature)
                    break
            else:
                groups.append((layout.kinds, [layout.signature]))
        return groups
