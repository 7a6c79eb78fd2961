"""Detect step changes in analyser bias, such as after a bad calibration or a repair.

Weather and season affect all stations in a city similarly, so a working analyser keeps a stable
ratio to its peers. The shift date is the single change point that best fits that ratio.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    expr,
    isnotnull,
    isnull,
    least,
    ln,
    row_number,
    var_pop,
    when,
)

from airlens.functions import exact
from airlens.functions.bands import first_matching_label
from airlens.operators.daily import daily_pm25_tallies


def peer_log_ratios(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the daily ``log_ratio`` of each station's PM2.5 to its peers' geometric mean.

    Peers are the other stations in the city. Their mean is derived by subtracting the station's
    value from the city total, which avoids a self-join. A day without a positive mean has a null
    ``level`` and is excluded from peer means. A station missing from ``stations`` has a null
    ``known`` and no peers. The ratio is null when there are no peers.
    """
    locations_df = stations.selectExpr("station_id", "state", "city", "true AS known")
    unknown_station_key = when(isnull("known"), col("station_id"))
    city_day_window = Window.partitionBy("state", "city", unknown_station_key, "day")
    return (
        daily_pm25_tallies(readings)
        .join(locations_df, "station_id", "left")
        .withColumn("level", ln(exact.mean("pm25")))
        .withColumn("peers", count("level").over(city_day_window) - 1)
        .withColumn("peer_total", F.sum("level").over(city_day_window) - col("level"))
        .withColumn("log_ratio", expr("level - try_divide(peer_total, peers)"))
        .select("station_id", "day", "known", "level", "log_ratio")
    )


def _candidate_change_points(ratios_df: DataFrame, min_days: int) -> DataFrame:
    """Add the mean log ratios before and from each day, and flag splits with enough days in both."""
    station_window = Window.partitionBy("station_id")
    preceding_window = station_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    stats_df = ratios_df.withColumns(
        {
            "levels": count("level").over(station_window),
            "days": count("log_ratio").over(station_window),
            "total": F.sum("log_ratio").over(station_window),
            "variance": var_pop("log_ratio").over(station_window),
            "days_before": count("log_ratio").over(preceding_window),
            "total_before": F.sum("log_ratio").over(preceding_window),
        }
    )
    has_min_days = least("days_before", "days_after") >= min_days
    return (
        stats_df.withColumn("days_after", expr("days - days_before"))
        .withColumn("eligible", isnotnull("log_ratio") & has_min_days)
        .withColumn("before", expr("try_divide(total_before, days_before)"))
        .withColumn("after", expr("try_divide(total - total_before, days_after)"))
    )


def calibration_shifts(
    readings: DataFrame, stations: DataFrame, min_days: int = 5, min_factor: float = 1.2
) -> DataFrame:
    """Find each station's most likely change point, with its peer ratio before and after.

    A change point needs ``min_days`` days with a ratio on each side. A station is ``suspect`` if
    its ratio shifted up or down by at least ``min_factor`` and the shift explains most of the
    variance. In a city with two stations, both show the shift, in opposite directions.

    Returns one row per station with readings. If a station could not be assessed, its metrics are
    null and ``status`` gives the reason.
    """
    # Round so that floating-point error does not break ties between equally good change points.
    explained_variance_expr = (
        "round(days_before * days_after * pow((after - before) / days, 2), 10)"
    )
    rank_window = Window.partitionBy("station_id").orderBy(
        desc_nulls_last("explained"), "day"
    )
    metric_exprs = {
        "shift_date": "day",
        "days_before": "days_before",
        "days_after": "days_after",
        "ratio_before": "exp(before)",
        "ratio_after": "exp(after)",
        "suspect": f"abs(after - before) >= ln({min_factor}) AND explained > variance / 2",
    }
    status_conditions = {
        "assessed": "eligible",
        "unknown_station": "known IS NULL",
        "no_pm25": "levels = 0",
        "no_peers": "days = 0",
        "too_few_days": "true",
    }
    return (
        _candidate_change_points(peer_log_ratios(readings, stations), min_days)
        .withColumn("explained", expr(f"IF(eligible, {explained_variance_expr}, NULL)"))
        .withColumn("rank", row_number().over(rank_window))
        .filter("rank = 1")
        .select(
            "station_id",
            *(
                expr(f"IF(eligible, {sql}, NULL) AS {name}")
                for name, sql in metric_exprs.items()
            ),
            first_matching_label(status_conditions).alias("status"),
        )
    )
