"""Metrics for the overview page, rolled up from daily aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, zeroifnull

from airlens.config import AQI_BANDS
from airlens.functions import clock, exact
from airlens.functions.bands import aqi_category
from airlens.operators.daily import daily_pm25_tallies
from airlens.operators.insights import build_insights_from_cells
from airlens.operators.joins import combine_single_rows

_CATEGORY_COUNT_COLUMNS = {
    label.lower().replace(" ", "_") + "_days": label for label in AQI_BANDS
}
_INSIGHT_FIELDS = (
    "naaqs_exceed_days",
    "naaqs_exceed_pct",
    "worst_month",
    "worst_month_pm25",
    "best_month",
    "best_month_pm25",
)


def aggregate_network_days(readings: DataFrame) -> DataFrame:
    """Compute each day's row count, PM2.5 tally and peak, and station count per AQI category."""
    station_days = daily_pm25_tallies(readings).withColumn("level", exact.mean("pm25"))
    return (
        station_days.withColumn("category", aqi_category("level"))
        .groupBy("day")
        .agg(
            F.sum("rows").alias("rows"),
            exact.merge("pm25").alias("pm25"),
            F.max("peak").alias("peak"),
            *(
                expr(f"count_if(category = '{label}')").alias(name)
                for name, label in _CATEGORY_COUNT_COLUMNS.items()
            ),
        )
    )


def compute_headline_metrics(daily: DataFrame) -> DataFrame:
    """Return one row with the row count, date range, PM2.5 metrics and station-days by category."""
    totals = daily.agg(
        zeroifnull(F.sum("rows")).alias("row_count"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        exact.merge("pm25").alias("avg_pm25"),
        F.max("peak").alias("peak_pm25"),
    ).withColumn("avg_pm25", exact.mean("avg_pm25"))
    cells = daily.selectExpr("day", "int(NULL) AS hour", "string(NULL) AS wind", "pm25")
    category_counts = daily.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in _CATEGORY_COUNT_COLUMNS)
    )
    return combine_single_rows(
        totals,
        build_insights_from_cells(cells).select(*_INSIGHT_FIELDS),
        category_counts,
    )


def monthly_category_trend(cells: DataFrame) -> DataFrame:
    """Compute monthly mean PM2.5 and AQI category from rows with a ``day`` and a ``pm25`` tally."""
    monthly = cells.groupBy(clock.month_start("day").alias("month_start")).agg(
        exact.merge("pm25").alias("pm25")
    )
    means = monthly.select(
        clock.month_label("month_start").alias("month"),
        exact.mean("pm25").alias("avg_pm25"),
    )
    return means.withColumn("category", aqi_category("avg_pm25")).orderBy("month")
