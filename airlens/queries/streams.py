"""Queries that run a streaming job over all available input and return its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airlens.cluster.scratch import new_scratch_path
from airlens.config import MEASURES
from airlens.operators.joins import join_lookup_table
from airlens.sources import outputs
from airlens.sources.store import Store
from airlens.sources.tables import TableFolder
from airlens.streaming import alerts, ingest, spells, status, summaries
from airlens.streaming.runner import read_stream


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, start_query: Callable, **options
) -> str:
    """Run a streaming job over the readings until it terminates, and return its output directory."""
    readings = read_stream(TableFolder(spark, data_dir), "measurements")
    output_dir = new_scratch_path(spark, "live")
    start_query(
        readings, output_dir, new_scratch_path(spark, "progress"), **options
    ).awaitTermination()
    return output_dir


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary table, which the stream updates for late-arriving readings."""
    output_dir = _run_stream_to_completion(
        spark, data_dir, summaries.keep_daily_summary
    )
    return summaries.read_daily_summary(spark, output_dir)


def stream_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the insights record, which the stream republishes after every micro-batch."""
    return outputs.read_insights(
        spark, _run_stream_to_completion(spark, data_dir, summaries.keep_insights)
    )


def stream_hourly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for station-hours whose mean exceeds the limit, excluding retracted alerts."""
    output_dir = _run_stream_to_completion(
        spark, data_dir, alerts.keep_alerts, tables=TableFolder(spark, data_dir)
    )
    return alerts.read_active_alerts(spark, output_dir)


def stream_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest PM2.5 and whether it has stopped reporting."""
    output_dir = _run_stream_to_completion(spark, data_dir, status.keep_station_status)
    return status.read_station_status(spark, output_dir)


def stream_pollution_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a station continuously reported PM2.5 above the limit."""
    return spells.read_spells(
        spark, _run_stream_to_completion(spark, data_dir, spells.keep_spells)
    )


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed exports into a store, and return the newly inserted readings."""
    tables = TableFolder(spark, data_dir)
    store = Store.create(spark, new_scratch_path(spark, "store"), history=data_dir)
    export_rows = read_stream(tables, "export_rows")
    checkpoint_dir = new_scratch_path(spark, "progress")
    ingest.start_ingest_stream(
        export_rows, store, tables.station_registry(), checkpoint_dir
    ).awaitTermination()
    station_names = store.stations().select("station_id", "station_name")
    new_readings = join_lookup_table(
        store.reading_table.read(), station_names, "station_id", "ts"
    )
    return new_readings.select("station_name", "ts", *MEASURES)
