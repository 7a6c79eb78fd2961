"""Compliance and trend queries at station and network level."""

from pyspark.sql import DataFrame, SparkSession

from airlens.operators import air_quality_index, compliance, correlation, network
from airlens.sources.store import open_tables


def station_annual_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days exceeding each daily limit, per station and year."""
    return compliance.annual_compliance(open_tables(spark, data_dir).measurements())


def exceedance_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find smog episodes: runs of consecutive days above the PM2.5 limit."""
    return compliance.exceedance_episodes(open_tables(spark, data_dir).measurements())


def station_rolling_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 24-hour PM2.5 and its category, per station and hour."""
    return compliance.rolling_24h(open_tables(spark, data_dir).measurements())


def daily_air_quality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the AQI (0 to 500) and the pollutant that determines it, per station and day."""
    return air_quality_index.daily_index(open_tables(spark, data_dir).measurements())


def network_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly PM2.5 at station, city, state and network level."""
    tables = open_tables(spark, data_dir)
    return network.network_rollup(tables.measurements(), tables.stations())


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's monthly PM2.5 with the same month of the previous year."""
    return network.year_over_year_change(open_tables(spark, data_dir).measurements())


def dominant_pollutant_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of days on which each pollutant is dominant, per city and month."""
    tables = open_tables(spark, data_dir)
    return network.dominant_pollutant_share(tables.daily_summary(), tables.stations())


def pollution_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each station's PM2.5 by wind direction."""
    return network.pollution_rose(open_tables(spark, data_dir).measurements())


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between all measures."""
    return correlation.measure_correlations(open_tables(spark, data_dir).measurements())


def airshed_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations with correlated daily PM2.5 within each state."""
    tables = open_tables(spark, data_dir)
    return correlation.airshed_groups(tables.measurements(), tables.stations())
