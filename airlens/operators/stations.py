"""Resolve the station for export files and readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, localtimestamp, min_by

from airlens.cluster.scratch import Scratch, materialize
from airlens.config import DEFAULT_NETWORK, MEASURES, NetworkConfig
from airlens.functions import file_names
from airlens.operators.joins import join_lookup_table
from airlens.operators.numbering import add_row_numbers


def resolve_stations(
    files: DataFrame, registry: DataFrame, network: NetworkConfig = DEFAULT_NETWORK
) -> DataFrame:
    """Add ``site_id``, ``station_name`` and ``registered`` to a table with one row per file.

    Registered sites use the registry's station name. Others derive it from the file name.
    """
    files_with_site = files.withColumn("site_id", file_names.site_id("file_name"))
    fallback_name = file_names.extract_station_name(
        "file_name", "site_id", network.city
    )
    return files_with_site.join(registry, "site_id", "left").select(
        *files.columns,
        "site_id",
        coalesce("station_name", fallback_name).alias("station_name"),
        isnotnull("station_name").alias("registered"),
    )


def with_station_name(
    export_rows: DataFrame,
    registry: DataFrame,
    network: NetworkConfig = DEFAULT_NETWORK,
) -> DataFrame:
    """Add ``station_name`` to export rows. Names are resolved once per file, not per row."""
    resolved = resolve_stations(
        export_rows.select("file_name").distinct(), registry, network
    )
    station_names = materialize(resolved.select("file_name", "station_name"))
    return join_lookup_table(export_rows, station_names, "file_name", "row_no")


def build_new_stations(
    resolved_files: DataFrame,
    stations: DataFrame,
    network: NetworkConfig,
    scratch: Scratch,
) -> DataFrame:
    """Build station rows for the names that are not stored yet.

    IDs continue from the maximum stored ID, ordered by each station's first file, so they match
    the IDs that loading the files sequentially would assign.
    """
    new_stations = (
        resolved_files.join(stations, "station_name", "left_anti")
        .groupBy("station_name")
        .agg(
            F.min("file_name").alias("first_file"),
            min_by("site_id", "file_name").alias("site"),
        )
    )
    max_id = stations.agg(F.max("station_id")).first()[0] or 0
    return add_row_numbers(new_stations, "first_file", scratch).select(
        (col("number") + max_id).alias("station_id"),
        "station_name",
        lit(network.city).alias("city"),
        lit(network.state).alias("state"),
        col("site").alias("source_site"),
        localtimestamp().alias("created_at"),
    )


def with_station_id(rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``station_id`` to export rows by joining on ``station_name``."""
    station_ids = stations.select("station_name", "station_id")
    return join_lookup_table(rows, station_ids, "station_name", "row_no")


def join_station_names(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return all readings sorted by time, with ``station_name`` (null for unknown stations)."""
    station_names = stations.select("station_id", "station_name")
    return (
        join_lookup_table(readings, station_names, "station_id", "ts", "left")
        .select("station_id", "ts", "station_name", *MEASURES)
        .orderBy("ts", "station_id")
    )
