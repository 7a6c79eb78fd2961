"""Network-wide reports. Readings are aggregated per station before joining station metadata."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from airlens.config import LIMITS
from airlens.functions import bands, clock, exact

_LOCATION_COLUMNS = ("state", "city", "station_name")


def _aggregate_pm25_by(readings: DataFrame, key: str | Column) -> DataFrame:
    return (
        readings.filter("pm25 IS NOT NULL")
        .groupBy("station_id", key)
        .agg(
            count("*").alias("readings"),
            F.sum("pm25").alias("total"),
            F.max("pm25").alias("peak"),
            expr(f"count_if(pm25 > {LIMITS['pm25']}) AS above"),
        )
    )


def _aggregate_station_months(readings: DataFrame) -> DataFrame:
    return _aggregate_pm25_by(readings, clock.month_start("ts").alias("month_start"))


def network_rollup(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Roll up monthly PM2.5 metrics at station, city, state and network level."""
    monthly = _aggregate_station_months(readings).withColumn(
        "month", clock.month_label("month_start")
    )
    grouping_sets = [
        ["month", *_LOCATION_COLUMNS[:depth]]
        for depth in range(len(_LOCATION_COLUMNS) + 1)
    ]
    level = "elt(bit_count(grouping_id()) + 1, 'station', 'city', 'state', 'network')"
    metrics = {
        "station_count": count("*"),
        "readings": F.sum("readings"),
        "avg_pm25": F.sum("total") / F.sum("readings"),
        "peak_pm25": F.max("peak"),
        "readings_above": F.sum("above"),
    }
    return (
        monthly.join(stations.select("station_id", *_LOCATION_COLUMNS), "station_id")
        .groupingSets(grouping_sets, "month", *_LOCATION_COLUMNS)
        .agg(
            expr(level).alias("level"),
            *(value.alias(name) for name, value in metrics.items()),
        )
        .select("month", "level", *_LOCATION_COLUMNS, *metrics)
    )


def year_over_year_change(readings: DataFrame) -> DataFrame:
    """Compare each station's monthly mean PM2.5 with the same month of the previous year."""
    monthly = _aggregate_station_months(readings).select(
        "station_id",
        clock.month_label("month_start").alias("month"),
        expr("total / readings AS avg_pm25"),
        expr("year(month_start) * 12 + month(month_start) AS month_no"),
    )
    prior_year_window = (
        Window.partitionBy("station_id").orderBy("month_no").rangeBetween(-12, -12)
    )
    return (
        monthly.withColumn("prior_pm25", F.max("avg_pm25").over(prior_year_window))
        .withColumn("change_pct", exact.percent("avg_pm25 - prior_pm25", "prior_pm25"))
        .drop("month_no")
    )


def dominant_pollutant_share(summary: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the count and share of station-days by dominant pollutant, per city and month."""
    counts = (
        summary.join(stations.select("station_id", "state", "city"), "station_id")
        .groupBy(
            "state",
            "city",
            clock.month_start("summary_date").alias("month"),
            "dominant_poll",
        )
        .agg(count("dominant_poll").alias("station_days"))
        .filter("station_days > 0")
    )
    total_sql = "sum(station_days) OVER (PARTITION BY state, city, month)"
    return counts.withColumns(
        {
            "month": clock.month_label("month"),
            "share_pct": exact.percent("station_days", total_sql),
        }
    )


def pollution_rose(readings: DataFrame) -> DataFrame:
    """Aggregate each station's PM2.5 by wind direction, with calm conditions as a ninth sector."""
    with_sector = readings.filter("ws IS NOT NULL").withColumn(
        "sector", bands.wind_sector("ws", "wd")
    )
    total_sql = "sum(readings) OVER (PARTITION BY station_id)"
    return _aggregate_pm25_by(
        with_sector.filter("sector IS NOT NULL"), "sector"
    ).select(
        "station_id",
        "sector",
        "readings",
        expr("total / readings AS avg_pm25"),
        exact.percent("readings", total_sql).alias("share_pct"),
        exact.percent("above", "readings").alias("exceed_pct"),
    )
