"""Individual steps that load landed exports into a new store with the input tables as history."""

from pyspark.sql import DataFrame, SparkSession

from airlens import schemas
from airlens.cluster.scratch import new_scratch_path
from airlens.config import MEASURES
from airlens.operators.daily import find_stale_summaries
from airlens.operators.stations import join_station_names
from airlens.plans import load as plans
from airlens.sources.exports import Exports, parse_landed_exports
from airlens.sources.store import Store
from airlens.sources.tables import TableFolder


def _load_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[Store, Exports, DataFrame]:
    tables = TableFolder(spark, data_dir)
    store = Store.create(spark, new_scratch_path(spark, "store"), history=data_dir)
    return store, parse_landed_exports(tables.export_rows()), tables.station_registry()


def upsert_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the exports' stations and return all stations with an ``is_new`` flag."""
    return plans.register_stations(*_load_inputs(spark, data_dir)).drop("created_at")


def append_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new readings from the exports and return the inserted rows."""
    with plans.begin_load(*_load_inputs(spark, data_dir)) as load:
        return load.append_readings().rows.select(*schemas.READING_KEY, *MEASURES)


def append_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append summaries for exported station-days that have none and return the inserted rows."""
    with plans.begin_load(*_load_inputs(spark, data_dir)) as load:
        return load.append_summaries().rows.select(schemas.DAILY_SUMMARY.names)


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new readings and return the refreshed summary of each affected station-day."""
    return plans.load_and_refresh(*_load_inputs(spark, data_dir))


def stale_daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a standard load and return the summaries left stale by late or duplicate readings."""
    with plans.begin_load(*_load_inputs(spark, data_dir)) as load:
        load.run()
    return find_stale_summaries(load.store.daily_summary(), load.store.measurements())


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary table, one row per station and day, and return it."""
    return Store.create(
        spark, new_scratch_path(spark, "store"), history=data_dir
    ).daily_summary()


def read_stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the tables into a store and return its readings with station names, sorted by time."""
    store = Store.copy_of(
        TableFolder(spark, data_dir), new_scratch_path(spark, "store")
    )
    return join_station_names(store.measurements(), store.stations())
