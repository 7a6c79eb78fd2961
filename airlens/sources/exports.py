"""Readers that parse station exports, from files or landed tables, into a common typed schema.

``time_formats`` are patterns such as ``dd-MM-yyyy HH:mm``, for loggers with non-ISO timestamps.
``keep`` materializes the file listing and the CSV records, so it determines a batch's lifetime.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airlens.cluster import files
from airlens.cluster.scratch import MaterializeFn, materialize, get_checkpoint_dir
from airlens.config import EXPORT_HEADERS, REQUIRED_COLUMNS
from airlens.errors import InvalidExportError, MissingDataError
from airlens.functions.file_names import HIDDEN_FILE_ALIAS_PREFIX
from airlens.operators import csv_lines
from airlens.operators.cleaning import parse_raw_columns
from airlens.operators.csv_lines import CSV_SUFFIX
from airlens.operators.joins import union_by_name
from airlens.sources.csv_records import read_records
from airlens.sources.parquet_layouts import PARQUET_SUFFIX, ParquetFiles, list_files

_DUPLICATE_NAME_MESSAGE = "Exports that are read together need different file names."


@dataclass(frozen=True)
class Exports:
    """A batch of exports.

    ``files`` lists the ``file_name`` of every export, including empty ones. ``rows`` contains
    ``file_name``, ``row_no``, ``ts`` and the measures, typed but not clamped; unparseable values
    are null. ``cells`` returns the same rows as raw strings.
    """

    files: DataFrame
    rows: DataFrame
    cells: Callable[[], DataFrame]


def parse_landed_exports(
    export_rows: DataFrame, time_formats: Sequence[str] = ()
) -> Exports:
    """Parse exports from a landing table of raw string rows."""
    parsed_rows = parse_raw_columns(export_rows, time_formats=time_formats)
    file_names = export_rows.select("file_name").distinct()
    columns = ["file_name", "row_no", *EXPORT_HEADERS]
    return Exports(
        file_names, parsed_rows.select(columns), lambda: export_rows.select(columns)
    )


def _validate_paths(spark: SparkSession, paths: Sequence[str]) -> None:
    if not paths:
        raise MissingDataError("No export was named.")
    for path in paths:
        if not files.exists(spark, path):
            raise MissingDataError(f"There is no export at {path}.")
        if invalid_path := files.find_path_with_colon(spark, path):
            raise InvalidExportError(
                f"Hadoop cannot open {invalid_path}. Rename it without the colon."
            )


def _create_file_name_table(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    file_names = [files.base_name(path) for path in paths]
    if len(set(file_names)) < len(file_names):
        raise InvalidExportError(_DUPLICATE_NAME_MESSAGE)
    return spark.createDataFrame(
        pa.table({"file_name": pa.array(file_names, pa.string())})
    )


def _is_hidden(path: str) -> bool:
    name = files.base_name(path)
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def _ensure_visible_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or a temporary copy's path if Spark would silently skip the file as hidden."""
    if not _is_hidden(path):
        return path
    temp_dir = files.TempFolder(spark, get_checkpoint_dir(spark))
    copy_path = files.join(
        temp_dir.path, HIDDEN_FILE_ALIAS_PREFIX + files.base_name(path)
    )
    files.copy(spark, path, copy_path)
    temp_dir.remove_at_exit()
    return copy_path


def list_hidden_exports(
    spark: SparkSession, folder: str, suffix: str = PARQUET_SUFFIX
) -> list[str]:
    """List the exports in ``folder`` that Spark skips as hidden files."""
    return [
        path
        for path in files.glob_paths(spark, folder, f"[_.]*{suffix}")
        if _is_hidden(path)
    ]


def _list_locations_with_hidden(
    spark: SparkSession, folder: str, suffix: str
) -> list[str]:
    return [
        folder,
        *(
            _ensure_visible_path(spark, path)
            for path in list_hidden_exports(spark, folder, suffix)
        ),
    ]


def _resolve_parquet_locations(spark: SparkSession, location: str) -> list[str]:
    if files.is_folder(spark, location):
        return _list_locations_with_hidden(spark, location, PARQUET_SUFFIX)
    if not location.endswith(PARQUET_SUFFIX):
        raise InvalidExportError(f"{location} is not a Parquet export.")
    return [_ensure_visible_path(spark, location)]


def read_parquet_exports(
    spark: SparkSession,
    *locations: str,
    time_formats: Sequence[str] = (),
    keep: MaterializeFn = materialize,
) -> Exports:
    """Read Parquet exports from directories or individual files.

    Columns are matched by exact header name, and may be strings or already typed.
    """
    _validate_paths(spark, locations)
    source_paths = [
        path
        for location in locations
        for path in _resolve_parquet_locations(spark, location)
    ]
    parquet_files = ParquetFiles(list_files(spark, source_paths), keep, source_paths)
    if not parquet_files.layouts:
        raise MissingDataError(
            f"There are no Parquet exports in {', '.join(locations)}."
        )
    exports = _build_validated_exports(parquet_files, time_formats)
    file_names = exports.files
    if (
        len(locations) > 1
        and not file_names.groupBy("file_name").count().filter("count > 1").isEmpty()
    ):
        raise InvalidExportError(_DUPLICATE_NAME_MESSAGE)
    return exports


def read_listed_exports(
    listing: DataFrame, keep: MaterializeFn, time_formats: Sequence[str] = ()
) -> Exports:
    """Read the Parquet exports in a file listing of ``file_name``, ``path`` and ``length``."""
    return _build_validated_exports(ParquetFiles(listing, keep), time_formats)


def _build_validated_exports(
    parquet_files: ParquetFiles, time_formats: Sequence[str]
) -> Exports:
    for layout in parquet_files.layouts:
        if missing_columns := [
            EXPORT_HEADERS[c] for c in REQUIRED_COLUMNS if c not in layout.kinds
        ]:
            raise InvalidExportError(
                f"{layout.first_path} lacks the required columns {missing_columns}."
            )
    return Exports(
        parquet_files.listing.select("file_name"),
        parquet_files.scan(time_formats),
        parquet_files.cells,
    )


def _read_csv(
    file_names: DataFrame,
    locations: Sequence[str],
    time_formats: Sequence[str],
    keep: MaterializeFn,
) -> tuple[Exports, DataFrame]:
    """Return CSV exports and per-file statuses, numbering data rows from 1 as in Parquet exports."""

    def select_export_columns(df: DataFrame) -> DataFrame:
        return df.selectExpr("file_name", "line_no - 1 AS row_no", *EXPORT_HEADERS)

    records = read_records(file_names.sparkSession, locations, keep)
    layouts = materialize(csv_lines.parse_valid_layouts(records))
    exports = Exports(
        layouts.select("file_name"),
        select_export_columns(
            csv_lines.parse_data_lines(records, layouts, time_formats)
        ),
        lambda: select_export_columns(csv_lines.extract_raw_cells(records, layouts)),
    )
    return exports, csv_lines.with_file_status(file_names, layouts)


def read_csv_exports(
    spark: SparkSession,
    paths: Sequence[str],
    time_formats: Sequence[str] = (),
    keep: MaterializeFn = materialize,
) -> tuple[Exports, DataFrame]:
    """Return the valid CSV exports in ``paths`` and the ``status`` of every input file."""
    _validate_paths(spark, paths)
    csv_paths = [
        _ensure_visible_path(spark, path) for path in paths if path.endswith(CSV_SUFFIX)
    ]
    return _read_csv(
        _create_file_name_table(spark, paths), csv_paths, time_formats, keep
    )


def _require_all_usable(exports: Exports, statuses: DataFrame) -> Exports:
    if rejected_file := statuses.filter(col("status") != csv_lines.LOADED).first():
        raise InvalidExportError(f"{rejected_file.file_name} lacks a required column.")
    return exports


def _union_exports(batches: Sequence[Exports]) -> Exports:
    return Exports(
        union_by_name(*(batch.files for batch in batches)),
        union_by_name(*(batch.rows for batch in batches)),
        lambda: union_by_name(*(batch.cells() for batch in batches)),
    )


def read_named_exports(
    spark: SparkSession,
    paths: Sequence[str],
    time_formats: Sequence[str] = (),
    csv_in_folders: bool = False,
    keep: MaterializeFn = materialize,
) -> Exports:
    """Read any mix of directories, Parquet files and CSV files, raising if any cannot be loaded.

    Directories are scanned for Parquet files, and also for CSV files if ``csv_in_folders`` is set.
    """
    _validate_paths(spark, paths)

    def contains_files(path: str, suffix: str) -> bool:
        return (
            files.is_folder(spark, path) and files.count(spark, path, f"*{suffix}") > 0
        )

    csv_files = [path for path in paths if path.endswith(CSV_SUFFIX)]
    csv_dirs = [
        path for path in paths if csv_in_folders and contains_files(path, CSV_SUFFIX)
    ]
    csv_only_paths = csv_files + [
        path for path in csv_dirs if not contains_files(path, PARQUET_SUFFIX)
    ]
    batches = []
    if parquet_paths := [path for path in paths if path not in csv_only_paths]:
        batches.append(
            read_parquet_exports(
                spark, *parquet_paths, time_formats=time_formats, keep=keep
            )
        )
    if csv_files:
        batches.append(
            _require_all_usable(*read_csv_exports(spark, csv_files, time_formats, keep))
        )
    if csv_dirs:
        locations = [
            location
            for path in csv_dirs
            for location in _list_locations_with_hidden(spark, path, CSV_SUFFIX)
        ]
        file_names = list_files(spark, locations, CSV_SUFFIX).select("file_name")
        batches.append(
            _require_all_usable(*_read_csv(file_names, locations, time_formats, keep))
        )
    return _union_exports(batches)
