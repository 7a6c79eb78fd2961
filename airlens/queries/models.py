"""Statistical and machine learning models of PM2.5."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airlens.cluster.scratch import new_scratch_path
from airlens.models import clusters, season, source_factors, weather
from airlens.plans import forecasting
from airlens.sources.store import open_tables

# Train/test split: ML models train on earlier dates and are tested from this date onward.
TEST_FROM = date(2025, 7, 1)


def season_adjusted_station_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station levels adjusted for network-wide monthly effects, for a fair ranking."""
    return season.season_adjusted_levels(open_tables(spark, data_dir).measurements())


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by the shape of their diurnal PM2.5 profile."""
    return clusters.station_profile_clusters(
        open_tables(spark, data_dir).measurements()
    )


def station_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each station's PM2.5 on wind speed, temperature and humidity."""
    return weather.station_weather_regression(
        open_tables(spark, data_dir).measurements()
    )


def weather_normalised_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's monthly PM2.5, normalised to average weather conditions."""
    return weather.weather_normalised_trend(open_tables(spark, data_dir).measurements())


def pollution_source_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily traffic, dust and industry contributions to each city's pollutant mix."""
    tables = open_tables(spark, data_dir)
    return source_factors.pollution_source_factors(
        tables.measurements(), tables.stations()
    )


def next_day_pm25_forecast(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Train and save a next-day PM2.5 model, and return its test-period forecasts."""
    readings = open_tables(spark, data_dir).measurements()
    return forecasting.backtest_levels(
        readings, test_from, new_scratch_path(spark, "models")
    )


def next_day_exceedance_risk(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Train and save a next-day exceedance risk model, and return its test-period predictions."""
    readings = open_tables(spark, data_dir).measurements()
    return forecasting.backtest_risks(
        readings, test_from, new_scratch_path(spark, "models")
    )


def impute_missing_pm25(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Write estimates for missing PM2.5 and, for evaluation, for observed test-period values."""
    readings = open_tables(spark, data_dir).measurements()
    return forecasting.write_pm25_estimates(
        readings, test_from, new_scratch_path(spark, "estimates")
    )
