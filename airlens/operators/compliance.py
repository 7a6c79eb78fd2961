"""Station compliance with daily limits. Windows run over daily or hourly aggregates only."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_sub,
    expr,
    struct,
    to_date,
    year,
)

from airlens.config import LIMITS
from airlens.functions import clock, exact
from airlens.functions.bands import aqi_category
from airlens.operators.daily import compute_daily_pm25_means
from airlens.operators.pollutants import get_pollutant_limit


def _annual_stats(pollutant: str) -> Column:
    return struct(
        count(pollutant).alias("valid_days"),
        count_if(col(pollutant) > LIMITS[pollutant]).alias("exceed_days"),
        avg(pollutant).alias("annual_mean"),
        F.max(pollutant).alias("worst_day_mean"),
    )


def annual_compliance(readings: DataFrame) -> DataFrame:
    """Summarise valid days and exceedance days per station, year and regulated pollutant."""
    daily_tallies = readings.groupBy("station_id", to_date("ts").alias("day")).agg(
        *(exact.tally_agg(name).alias(name) for name in LIMITS)
    )
    annual_stats = (
        daily_tallies.withColumns({name: exact.mean(name) for name in LIMITS})
        .groupBy("station_id", year("day").alias("year"))
        .agg(*(_annual_stats(name).alias(name) for name in LIMITS))
    )
    by_pollutant = annual_stats.unpivot(
        ["station_id", "year"], list(LIMITS), "pollutant", "days"
    )
    return by_pollutant.filter("days.valid_days > 0").select(
        "station_id",
        "year",
        "pollutant",
        get_pollutant_limit("pollutant").alias("limit_value"),
        "days.valid_days",
        "days.exceed_days",
        exact.percent("days.exceed_days", "days.valid_days").alias("exceed_pct"),
        "days.annual_mean",
        "days.worst_day_mean",
    )


def exceedance_episodes(readings: DataFrame) -> DataFrame:
    """Find runs of consecutive days on which a station's mean PM2.5 exceeded the limit."""
    exceedance_days = compute_daily_pm25_means(readings).filter(
        col("pm25") > LIMITS["pm25"]
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    row_number = F.row_number().over(Window.partitionBy("station_id").orderBy("day"))
    return (
        exceedance_days.withColumn("episode", date_sub("day", row_number))
        .groupBy("station_id", "episode")
        .agg(
            F.min("day").alias("start_date"),
            F.max("day").alias("end_date"),
            count("*").alias("days"),
            avg("pm25").alias("avg_pm25"),
            F.max("pm25").alias("peak_pm25"),
            expr("min_by(day, struct(-pm25, day)) AS peak_date"),
        )
        .drop("episode")
    )


def hourly_pm25_tallies(readings: DataFrame) -> DataFrame:
    """Aggregate non-null PM2.5 readings into a ``pm25`` tally per station and clock hour."""
    return (
        readings.filter("pm25 IS NOT NULL")
        .groupBy("station_id", clock.hour_start("ts").alias("hour_start"))
        .agg(exact.tally_agg("pm25").alias("pm25"))
    )


def rolling_24h(readings: DataFrame) -> DataFrame:
    """Compute the rolling 24-hour mean and AQI category for each station-hour with PM2.5."""
    window_24h = Window.partitionBy("station_id").orderBy("hour").rangeBetween(-23, 0)
    rolling_tallies = (
        hourly_pm25_tallies(readings)
        .withColumn("hour", clock.epoch_hour("hour_start"))
        .withColumn("span", exact.merge_over_window("pm25", window_24h))
    )
    return rolling_tallies.select(
        "station_id",
        "hour_start",
        exact.mean("pm25").alias("hourly_pm25"),
        col("span.n").alias("readings_24h"),
        exact.mean("span").alias("pm25_24h"),
    ).withColumn("aqi_category", aqi_category("pm25_24h"))
