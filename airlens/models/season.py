"""Seasonally adjust station levels so that stations with different date coverage are comparable.

The fixed-effects model ``daily mean = station level + month effect`` is fitted exactly by least
squares. Given the month effects, a station's level is a simple mean, so the levels can be
eliminated. This leaves one equation per calendar month, whose coefficients Spark sums over stations.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    map_from_arrays,
    map_from_entries,
    struct,
)

from airlens.cluster.scratch import materialize
from airlens.functions import clock
from airlens.operators.daily import compute_daily_pm25_means


def _month_equations(monthly_df: DataFrame, months: list[date]) -> list[Row]:
    """Collect each month's normal equation terms: ``days``, ``excess`` and ``overlap``.

    ``excess`` sums the daily deviations from the station means. The ``overlap`` with another month
    sums, over this month's station-days, the fraction of the station's days in that other month.
    """
    station_window = Window.partitionBy("station_id")
    month_counts = collect_list(struct("month", "days")).over(station_window)
    with_totals_df = monthly_df.withColumns(
        {
            "station_days": F.sum("days").over(station_window),
            "station_total": F.sum("total").over(station_window),
            "days_in": map_from_entries(month_counts),
        }
    )
    overlap_exprs = ", ".join(
        f"sum(days * zeroifnull(days_in[DATE '{month}']) / station_days)"
        for month in months
    )
    equations_df = with_totals_df.groupBy("month").agg(
        F.sum("days").alias("days"),
        expr("sum(total - days * station_total / station_days) AS excess"),
        expr(f"array({overlap_exprs}) AS overlap"),
    )
    return sorted(equations_df.collect())


def _month_effects(equations: list[Row]) -> np.ndarray:
    """Solve for month effects, with a day-weighted mean of 0 in each connected set of months."""
    days, excess, overlap = (
        np.array([row[name] for row in equations], float)
        for name in ("days", "excess", "overlap")
    )
    connected = np.linalg.matrix_power(overlap > 0, len(days))
    centring = connected * np.outer(days, days) / (connected @ days)
    return np.linalg.solve(np.diag(days) - overlap + centring, excess)


def season_adjusted_levels(readings: DataFrame) -> DataFrame:
    """Return each station's day count and its raw and seasonally adjusted mean daily PM2.5."""
    monthly_df = materialize(
        compute_daily_pm25_means(readings)
        .groupBy("station_id", clock.month_start("day").alias("month"))
        .agg(count("*").alias("days"), F.sum("pm25").alias("total"))
    )
    months = sorted(monthly_df.agg(collect_set("month")).first()[0])
    month_effect = lit(0.0)
    if months:
        effects = _month_effects(_month_equations(monthly_df, months))
        month_effect = map_from_arrays(clock.date_array(months), lit(effects))[
            col("month")
        ]
    return monthly_df.groupBy("station_id").agg(
        F.sum("days").alias("days"),
        (F.sum("total") / F.sum("days")).alias("raw_pm25"),
        (F.sum(col("total") - col("days") * month_effect) / F.sum("days")).alias(
            "adjusted_pm25"
        ),
    )
