"""Data completeness metrics per pollutant, station and state."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bround,
    coalesce,
    col,
    count,
    expr,
    lead,
    month,
    to_date,
    try_divide,
)

from airlens.config import LIMITS, POLLUTANT_LABELS, REPORTED_POLLUTANTS
from airlens.functions import clock, exact
from airlens.operators.joins import union_by_name
from airlens.operators.pollutants import create_pollutant_table

SLOTS_PER_DAY = 96


def availability_cells(readings: DataFrame) -> DataFrame:
    """Aggregate ``rows``, ``valid``, ``total`` and ``peak`` by month of year and pollutant.

    Each reported pollutant also gets a placeholder row, so it appears even without readings.
    """
    monthly_stats = readings.groupBy(month("ts").alias("month")).agg(
        count("*").alias("rows"),
        *(
            expr(
                f"struct(count({p}) AS valid, sum({p}) AS total, max({p}) AS peak) AS {p}"
            )
            for p in REPORTED_POLLUTANTS
        ),
    )
    cells = monthly_stats.unpivot(
        ["month", "rows"], list(REPORTED_POLLUTANTS), "pollutant", "cell"
    )
    pollutants = create_pollutant_table(readings.sparkSession)
    placeholders = pollutants.selectExpr("pollutant", "0 AS rows", "0 AS valid")
    return union_by_name(
        cells.select("pollutant", "month", "rows", "cell.*"), placeholders
    )


def completeness_summary(cells: DataFrame) -> DataFrame:
    """Return the valid and missing counts, mean and maximum for each reported pollutant."""
    totals = cells.groupBy("pollutant").agg(
        F.sum("rows").alias("total_readings"),
        F.sum("valid").alias("valid"),
        F.sum("total").alias("total"),
        F.max("peak").alias("max_value"),
    )
    return totals.select(
        "pollutant",
        col("pollutant").alias("label"),
        "total_readings",
        "valid",
        expr("total_readings - valid").alias("missing"),
        exact.percent("valid", "total_readings").alias("availability_pct"),
        try_divide("total", "valid").alias("mean_value"),
        "max_value",
    ).replace(POLLUTANT_LABELS, subset="label")


def availability_matrix(cells: DataFrame) -> DataFrame:
    """Return each pollutant's non-null percentage of stored rows, pivoted by month of year."""
    percentages = cells.withColumn("share", bround(exact.percent("valid", "rows"), 1))
    return percentages.groupBy("pollutant").agg(
        *clock.pivot_month_columns("month", "share")
    )


def slot_completeness(readings: DataFrame) -> DataFrame:
    """Compute each station's monthly coverage of 15-minute slots, including gap months.

    The 48 slots of a half day are encoded as a bitmask. Aggregating with bitwise OR counts distinct
    slots without shuffling them individually.
    """
    slots = readings.selectExpr(
        "station_id",
        "to_date(ts) AS day",
        "hour(ts) DIV 12 AS half",
        "shiftleft(1L, int(hour(ts) % 12 * 4 + minute(ts) DIV 15)) AS slot",
        "pm25",
    )
    half_days = slots.groupBy("station_id", "day", "half").agg(
        expr("bit_count(bit_or(slot)) AS stored"),
        expr("bit_count(bit_or(IF(pm25 IS NULL, 0, slot))) AS captured"),
    )
    monthly_counts = half_days.groupBy(
        "station_id", clock.month_start("day").alias("active")
    ).agg(F.sum("stored").alias("stored"), F.sum("captured").alias("captured"))
    next_active = lead("active").over(
        Window.partitionBy("station_id").orderBy("active")
    )
    gap_filled = monthly_counts.withColumn(
        "silent_until", coalesce(add_months(next_active, -1), "active")
    ).selectExpr(
        "*",
        "explode(sequence(0, int(months_between(silent_until, active)))) AS later",
    )
    slot_counts = gap_filled.withColumn(
        "month_start", add_months("active", "later")
    ).select(
        "station_id",
        clock.month_label("month_start").alias("month"),
        expr(f"{SLOTS_PER_DAY}L * day(last_day(month_start)) AS expected_slots"),
        expr("IF(later = 0, stored, 0) AS stored_slots"),
        expr("IF(later = 0, captured, 0) AS pm25_slots"),
    )
    return slot_counts.withColumn(
        "capture_pct", exact.percent("pm25_slots", "expected_slots")
    )


def monitored_hours(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Count station-hours with PM2.5, and those with a reading above the limit, by state and month.

    A 24-bit mask per station-day is exact and smaller than a distinct-count sketch.
    """
    daily_counts = (
        readings.filter("pm25 IS NOT NULL")
        .withColumn("hour_bit", expr("shiftleft(1, hour(ts))"))
        .groupBy("station_id", to_date("ts").alias("day"))
        .agg(
            count("*").alias("readings"),
            expr("bit_count(bit_or(hour_bit)) AS hours"),
            expr(
                f"bit_count(bit_or(IF(pm25 > {LIMITS['pm25']}, hour_bit, 0))) AS high_hours"
            ),
        )
    )
    monthly_counts = (
        daily_counts.join(stations.select("station_id", "state"), "station_id")
        .groupBy("state", clock.month_start("day").alias("month"))
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("hours").alias("station_hours"),
            F.sum("high_hours").alias("high_station_hours"),
        )
    )
    return monthly_counts.withColumn("month", clock.month_label("month"))
