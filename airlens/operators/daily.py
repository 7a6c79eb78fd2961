"""Station-day aggregates, the grain at which limits apply and from which most reports are built.

Every aggregate here uses map-side partial aggregation, so a station that logs every second
shuffles no more data than one that logs every hour.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, count, greatest, to_date

from airlens.config import DOMINANT_CANDIDATES, LIMITS
from airlens.functions import exact
from airlens.functions.bands import aqi_category, first_matching_label
from airlens.schemas import SUMMARY_KEY


def daily_pm25_tallies(readings: DataFrame) -> DataFrame:
    """Aggregate ``rows``, the ``pm25`` tally and its ``peak`` for each station-day with any row."""
    return readings.groupBy("station_id", to_date("ts").alias("day")).agg(
        count("*").alias("rows"),
        exact.tally_agg("pm25").alias("pm25"),
        F.max("pm25").alias("peak"),
    )


def compute_daily_pm25_means(readings: DataFrame) -> DataFrame:
    """Return the unrounded mean, as ``pm25``, for each station-day with PM2.5 readings."""
    daily_tallies = daily_pm25_tallies(readings.filter("pm25 IS NOT NULL"))
    return daily_tallies.select("station_id", "day", exact.mean("pm25").alias("pm25"))


def pm25_summary(daily_tallies: DataFrame) -> DataFrame:
    """Derive the daily summary's PM2.5 mean and AQI category from ``daily_pm25_tallies``."""
    return daily_tallies.withColumn("level", exact.mean("pm25")).select(
        "station_id",
        col("day").alias("summary_date"),
        bround("level", 2).alias("avg_pm25"),
        aqi_category("level").alias("aqi_category"),
    )


def daily_summary(
    readings: DataFrame,
    group_cols: Sequence[str] = ("station_id",),
    **extra_aggs: Column,
) -> DataFrame:
    """Return one row per station and date, with means, AQI category and dominant pollutant.

    The dominant pollutant is the highest relative to its limit. It and the category are computed
    before the means are rounded to two decimals. ``extra_aggs`` are additional aggregates over a
    day's readings. ``readings`` may be a streaming DataFrame.
    """
    tallies = readings.groupBy(*group_cols, to_date("ts").alias("summary_date")).agg(
        F.max("pm25").alias("max_pm25"),
        *(exact.tally_agg(name).alias(name) for name in LIMITS),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    means = {f"avg_{name}": exact.mean(name) for name in LIMITS}
    ratios = {
        f"{name}_load": exact.mean(name, LIMITS[name]) for name in DOMINANT_CANDIDATES
    }
    daily_stats = tallies.withColumns(means | ratios).withColumn(
        "top_load", greatest(*ratios)
    )
    dominant = {name.upper(): f"{name}_load = top_load" for name in DOMINANT_CANDIDATES}
    pm25_mean, *other_means = means
    return daily_stats.select(
        *group_cols,
        "summary_date",
        *(
            bround(name, 2).alias(name)
            for name in (pm25_mean, "max_pm25", *other_means)
        ),
        aqi_category("avg_pm25").alias("aqi_category"),
        first_matching_label(dominant).alias("dominant_poll"),
        col("pm25.n").alias("readings_count"),
        *extra_aggs,
    )


def find_stale_summaries(summary: DataFrame, readings: DataFrame) -> DataFrame:
    """Find station-days whose stored summary is missing or differs from the recomputed one."""
    metric_cols = ", ".join(
        column for column in summary.columns if column not in SUMMARY_KEY
    )
    stored = summary.selectExpr(*SUMMARY_KEY, f"struct({metric_cols}) AS stored")
    actual = daily_summary(readings).selectExpr(
        *SUMMARY_KEY, f"struct({metric_cols}) AS actual"
    )
    output_cols = ("readings_count", "avg_pm25", "aqi_category")
    return (
        stored.join(actual, SUMMARY_KEY, "full")
        .filter("stored IS DISTINCT FROM actual")
        .selectExpr(
            *SUMMARY_KEY,
            *(
                f"{side}.{c} AS {side}_{c}"
                for c in output_cols
                for side in ("stored", "actual")
            ),
        )
    )
