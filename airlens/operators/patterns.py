"""Aggregations for the patterns page. Each section has ``label`` and ``amount`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bround, col, hour, lit

from airlens.config import LIMITS
from airlens.functions import bands, clock, exact
from airlens.operators.joins import union_by_name


def aggregate_pattern_cells(readings: DataFrame) -> DataFrame:
    """Pre-aggregate regulated pollutants by hour of day, day type and wind bin (max 288 rows)."""
    return readings.groupBy(
        hour("ts").alias("hour"),
        clock.day_type("ts").alias("day_type"),
        bands.wind_bin("ws").alias("wind_bin"),
    ).agg(*(exact.tally_agg(name).alias(name) for name in LIMITS))


def _mean_pm25_by(cells: DataFrame, key: str) -> DataFrame:
    groups = cells.groupBy(col(key).alias("label")).agg(
        exact.merge("pm25").alias("pm25")
    )
    return groups.select("label", exact.mean("pm25").alias("amount"))


def hourly_profile(cells: DataFrame) -> DataFrame:
    """Compute mean PM2.5 by hour of day. Hours with rows but no PM2.5 get a null ``amount``."""
    return _mean_pm25_by(cells, "hour").withColumn("label", clock.hour_label("label"))


def wind_bin_means(cells: DataFrame) -> DataFrame:
    """Compute mean PM2.5 by wind bin, omitting bins with no values."""
    return _mean_pm25_by(cells, "wind_bin").dropna()


def day_type_means(cells: DataFrame) -> DataFrame:
    """Compute mean PM2.5 for weekdays and weekends."""
    return _mean_pm25_by(cells, "day_type")


def day_type_gap(cells: DataFrame) -> DataFrame:
    """Return the day type with the higher mean PM2.5 and the difference between the means.

    The means are first rounded to one decimal place to match the displayed values.
    """
    rounded_means = day_type_means(cells).selectExpr(
        f"bround(max(amount) FILTER (WHERE label = '{clock.WEEKDAY}'), 1) AS weekday",
        f"bround(max(amount) FILTER (WHERE label = '{clock.WEEKEND}'), 1) AS weekend",
    )
    return rounded_means.dropna().selectExpr(
        f"IF(weekday > weekend, '{clock.WEEKDAY}', '{clock.WEEKEND}') AS label",
        "round(abs(weekday - weekend), 1) AS amount",
    )


def pollutant_mix(cells: DataFrame) -> DataFrame:
    """Compute the overall mean of each regulated pollutant, omitting those with no values."""
    totals = cells.agg(*(exact.merge(name).alias(name) for name in LIMITS))
    unpivoted = totals.unpivot([], list(LIMITS), "label", "total")
    return unpivoted.select(
        "label", bround(exact.mean("total"), 2).alias("amount")
    ).dropna()


def build_pattern_sections(cells: DataFrame) -> DataFrame:
    """Union all five sections into one DataFrame with a ``section`` column."""
    sections = {
        "hour": hourly_profile(cells),
        "wind": wind_bin_means(cells),
        "day_type": day_type_means(cells),
        "gap": day_type_gap(cells),
        "pollutant": pollutant_mix(cells),
    }
    section_dfs = (
        df.select(lit(name).alias("section"), "*") for name, df in sections.items()
    )
    return union_by_name(*section_dfs)
