"""Queries that run the ten standard analyses, individually or together."""

from pyspark.sql import DataFrame, SparkSession

from airlens.cluster.scratch import new_scratch_path
from airlens.operators import analyses
from airlens.plans.reports import write_standard_analyses
from airlens.sources.store import Store, open_tables


def _load_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.cells(open_tables(spark, data_dir).measurements())


def _load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir).pm25_summary()


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean and peak PM2.5 by month to show seasonality."""
    return analyses.monthly_trend(_load_cells(spark, data_dir))


def hourly_pollutant_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PM2.5, PM10 and NO2 levels by hour of day."""
    return analyses.hourly_pollutant_pattern(_load_cells(spark, data_dir))


def top_exceedance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 station-days that exceeded the PM2.5 limit the most."""
    return analyses.top_exceedance_days(_load_summary(spark, data_dir))


def top_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest PM2.5 readings, with their other regulated pollutant values."""
    return analyses.top_readings(open_tables(spark, data_dir).measurements())


def paired_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean PM2.5 and NO2 by hour of day, using only readings that have both."""
    return analyses.paired_hourly_means(_load_cells(spark, data_dir))


def monthly_missing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing PM2.5 and PM10 values per month."""
    return analyses.monthly_missing_audit(_load_cells(spark, data_dir))


def wind_category_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean PM2.5 for each of the four wind categories."""
    return analyses.wind_category_means(_load_cells(spark, data_dir))


def day_type_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare PM2.5, NO2 and CO between weekdays and weekends."""
    return analyses.day_type_comparison(_load_cells(spark, data_dir))


def rolling_7day_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling mean of network-wide daily PM2.5 over seven days with data."""
    return analyses.rolling_7day_mean(_load_cells(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of station-days in each air-quality category."""
    return analyses.category_share(_load_summary(spark, data_dir))


def analysis_report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ten analyses and return their names and row counts."""
    if Store.exists(spark, data_dir):
        store = Store.open(spark, data_dir)
    else:
        store = Store.create(spark, new_scratch_path(spark, "store"), history=data_dir)
    return write_standard_analyses(store, new_scratch_path(spark, "analyses"))
