"""The ten standard analyses. They pool all stations and round half away from zero.

Seven of them take *cells*: rows of grouping keys and partial aggregates. ``cells`` projects each
reading to one cell, so a standalone analysis benefits from column pruning. ``roll_up_cells``
pre-aggregates them into a table whose size depends only on the date range, so that all seven can
share a single scan.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    expr,
    format_string,
    hour,
    isnotnull,
    lit,
    to_date,
)

from airlens.config import LIMITS
from airlens.functions import bands, clock, exact

_CELL_KEYS = ("day", "hour_of_day", "wind_category", "has_pm25", "has_no2")
_TALLIED_MEASURES = ("pm25", "pm10", "no2", "co")


def cells(readings: DataFrame) -> DataFrame:
    """Project each reading to a cell of grouping keys and partial aggregates."""
    return readings.select(
        to_date("ts").alias("day"),
        hour("ts").alias("hour_of_day"),
        bands.wind_category("ws").alias("wind_category"),
        isnotnull("pm25").alias("has_pm25"),
        isnotnull("no2").alias("has_no2"),
        lit(1).alias("readings"),
        col("pm25").alias("peak"),
        *(exact.row_tally(name).alias(name) for name in _TALLIED_MEASURES),
    )


def _merged(cells: DataFrame, *keys: str | Column) -> DataFrame:
    return cells.groupBy(*keys).agg(
        F.sum("readings").alias("readings"),
        F.max("peak").alias("peak"),
        *(exact.merge(name).alias(name) for name in _TALLIED_MEASURES),
    )


def _averages(*measures: str) -> list[Column]:
    return [F.round(exact.mean(name), 2).alias(f"avg_{name}") for name in measures]


def roll_up_cells(cells: DataFrame) -> DataFrame:
    """Pre-aggregate cells by their grouping keys, leaving at most twenty rows per clock hour."""
    return _merged(cells, *_CELL_KEYS)


def monthly_trend(cells: DataFrame) -> DataFrame:
    """Compute mean and peak PM2.5 for each month with PM2.5 data."""
    monthly_df = _merged(
        cells.filter("has_pm25"), clock.month_start("day").alias("month_start")
    )
    return monthly_df.select(
        clock.month_label("month_start").alias("month"),
        *_averages("pm25"),
        F.round("peak", 2).alias("peak_pm25"),
        "readings",
    ).orderBy("month")


def hourly_pollutant_pattern(cells: DataFrame) -> DataFrame:
    """Compute mean PM2.5, PM10 and NO2 by hour of day, over readings that have PM2.5."""
    hourly_df = _merged(cells.filter("has_pm25"), "hour_of_day")
    return hourly_df.select("hour_of_day", *_averages("pm25", "pm10", "no2")).orderBy(
        "hour_of_day"
    )


def paired_hourly_means(cells: DataFrame) -> DataFrame:
    """Compute mean PM2.5 and NO2 by hour of day, over readings that have both."""
    hourly_df = _merged(cells.filter("has_pm25 AND has_no2"), "hour_of_day")
    return hourly_df.select(
        format_string("%02d", "hour_of_day").alias("hour"), *_averages("pm25", "no2")
    ).orderBy("hour")


def monthly_missing_audit(cells: DataFrame) -> DataFrame:
    """Count the null PM2.5 and PM10 values in each month's stored rows."""
    monthly_df = _merged(cells, clock.month_start("day").alias("month_start"))
    return monthly_df.select(
        clock.month_label("month_start").alias("month"),
        col("readings").alias("total_slots"),
        expr("readings - pm25.n").alias("missing_pm25"),
        expr("readings - pm10.n").alias("missing_pm10"),
        F.round(exact.percent("pm25.n", "readings"), 1).alias("pm25_availability_pct"),
    ).orderBy("month")


def wind_category_means(cells: DataFrame) -> DataFrame:
    """Compute mean PM2.5 per wind category, highest first."""
    by_wind_df = _merged(
        cells.filter("has_pm25 AND wind_category IS NOT NULL"), "wind_category"
    )
    sorted_df = by_wind_df.orderBy(exact.mean("pm25").desc(), "wind_category")
    return sorted_df.select("wind_category", *_averages("pm25"), "readings")


def day_type_comparison(cells: DataFrame) -> DataFrame:
    """Compute mean PM2.5, NO2 and CO for weekdays and weekends, over readings that have PM2.5."""
    by_day_type_df = _merged(
        cells.filter("has_pm25"), clock.day_type("day").alias("day_type")
    )
    return by_day_type_df.select(
        "day_type", *_averages("pm25", "no2", "co"), "readings"
    )


def rolling_7day_mean(cells: DataFrame) -> DataFrame:
    """Compute daily mean PM2.5 and its rolling mean over the last seven days that have data."""
    daily_df = _merged(cells.filter("has_pm25"), "day").withColumn(
        "level", exact.mean("pm25")
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    rolling_window = Window.orderBy("day").rowsBetween(-6, Window.currentRow)
    return daily_df.select(
        "day",
        F.round("level", 2).alias("daily_avg"),
        F.round(exact.round_float_noise(avg("level").over(rolling_window)), 2).alias(
            "rolling_7day_avg"
        ),
    ).orderBy("day")


def top_readings(readings: DataFrame, count: int = 10) -> DataFrame:
    """Return the highest PM2.5 readings, earliest first on ties (common at the upper bound)."""
    return (
        readings.filter("pm25 IS NOT NULL")
        .select("station_id", "ts", *LIMITS)
        .orderBy(desc("pm25"), "ts", "station_id")
        .limit(count)
    )


def top_exceedance_days(summary: DataFrame, count: int = 30) -> DataFrame:
    """Return the station-days whose published (rounded) mean exceeds the PM2.5 limit the most."""
    return (
        summary.filter(col("avg_pm25") > LIMITS["pm25"])
        .selectExpr(
            "station_id", "summary_date", "avg_pm25 AS daily_avg_pm25", "aqi_category"
        )
        .orderBy(desc("daily_avg_pm25"), "summary_date", "station_id")
        .limit(count)
    )


def category_counts(summary: DataFrame) -> DataFrame:
    """Count the station-days in each air-quality category."""
    counts_df = summary.groupBy("aqi_category").agg(
        F.count("aqi_category").alias("days")
    )
    return counts_df.filter("days > 0")


def category_share(summary: DataFrame) -> DataFrame:
    """Return ``category_counts`` with each category's percentage of station-days, largest first."""
    share_pct = F.round(exact.percent("days", "sum(days) OVER ()"), 1)
    return (
        category_counts(summary)
        .withColumn("pct", share_pct)
        .orderBy(desc("days"), "aqi_category")
    )
