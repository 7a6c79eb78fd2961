"""Data quality queries for the monitoring network: completeness, outages and faulty analysers."""

from pyspark.sql import DataFrame, SparkSession

from airlens.operators import (
    calibration,
    completeness,
    correlation,
    integrity,
    sensor_health,
)
from airlens.sources.store import open_tables


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's PM2.5 outages longer than one hour."""
    return sensor_health.reporting_gaps(open_tables(spark, data_dir).measurements())


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing PM2.5 values across gaps of up to two hours."""
    return sensor_health.fill_short_gaps(open_tables(spark, data_dir).measurements())


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of eight or more identical PM2.5 readings from an analyser."""
    return sensor_health.stuck_sensor_runs(open_tables(spark, data_dir).measurements())


def spike_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find PM2.5 readings that are physically possible but are outliers for their day."""
    return sensor_health.spike_readings(open_tables(spark, data_dir).measurements())


def slot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's monthly data completeness, counting absent rows as missing."""
    return completeness.slot_completeness(open_tables(spark, data_dir).measurements())


def approx_monitored_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monitored and polluted station-hours per state and month (exact, despite the name)."""
    tables = open_tables(spark, data_dir)
    return completeness.monitored_hours(tables.measurements(), tables.stations())


def station_pair_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hourly agreement between pairs of stations in the same city."""
    tables = open_tables(spark, data_dir)
    return correlation.station_pair_agreement(tables.measurements(), tables.stations())


def analyser_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often particulate and nitrogen readings are inconsistent, per station and month."""
    return sensor_health.analyser_consistency(
        open_tables(spark, data_dir).measurements()
    )


def calibration_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date of each station's largest PM2.5 step change relative to the rest of its city."""
    tables = open_tables(spark, data_dir)
    return calibration.calibration_shifts(tables.measurements(), tables.stations())


def store_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows with missing fields, duplicate keys, unknown stations or invalid values."""
    tables = open_tables(spark, data_dir)
    return integrity.count_constraint_violations(
        tables.measurements(), tables.stations()
    )
