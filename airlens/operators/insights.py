"""Headline PM2.5 metrics: the worst and best months and hours, and weekend and wind effects.

One scan pre-aggregates the readings into *cells*: a tally per date, and one per hour of day and
wind class. Every metric is a roll-up of those cells, for the whole network or for each city.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_distinct, expr, hour, month, to_date

from airlens import schemas
from airlens.cluster.scratch import materialize
from airlens.config import LIMITS
from airlens.functions import bands, clock, exact

_FACETS = ("day", "month", "day_type", "hour", "wind")


def aggregate_insight_cells(
    readings: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate PM2.5 by ``day``, and separately by ``hour`` and ``wind``. Supports streaming."""
    keyed = readings.select(
        *group_cols,
        to_date("ts").alias("day"),
        hour("ts").alias("hour"),
        bands.wind_extreme("ws").alias("wind"),
        "pm25",
    )
    grouping_sets = [[*group_cols, "day"], [*group_cols, "hour", "wind"]]
    grouped = keyed.groupingSets(grouping_sets, *group_cols, "day", "hour", "wind")
    return grouped.agg(exact.tally_agg("pm25").alias("pm25"))


def _compute_facet_means(cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the mean ``level`` for each value of each facet; a row's other facets are null."""
    faceted = cells.withColumns(
        {"month": month("day"), "day_type": clock.day_type("day")}
    )
    grouped = faceted.groupingSets(
        [[*group_cols, facet] for facet in _FACETS], *group_cols, *_FACETS
    )
    return grouped.agg(exact.merge("pm25").alias("pm25")).withColumn(
        "level", exact.mean("pm25")
    )


def _facet_extremes(facet: str) -> list[Column]:
    """Select the facet values with the highest and lowest mean. Ties go to the earliest."""
    non_null_filter = f"FILTER (WHERE {facet} IS NOT NULL AND level IS NOT NULL)"
    return [
        expr(
            f"min_by({facet}, struct(-level, {facet})) {non_null_filter} AS worst_{facet}"
        ),
        expr(f"max(level) {non_null_filter} AS worst_{facet}_pm25"),
        expr(
            f"min_by({facet}, struct(level, {facet})) {non_null_filter} AS best_{facet}"
        ),
        expr(f"min(level) {non_null_filter} AS best_{facet}_pm25"),
    ]


def _facet_mean(facet: str, value: str) -> Column:
    return expr(f"max(level) FILTER (WHERE {facet} = '{value}')")


def build_insights_from_cells(
    cells: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build one insights row per group. Without grouping, even empty input yields one row."""
    metrics = (
        _compute_facet_means(cells, group_cols)
        .groupBy(*group_cols)
        .agg(
            *_facet_extremes("month"),
            *_facet_extremes("hour"),
            _facet_mean("day_type", clock.WEEKDAY).alias("weekday_pm25"),
            _facet_mean("day_type", clock.WEEKEND).alias("weekend_pm25"),
            _facet_mean("wind", bands.CALM).alias("calm_pm25"),
            _facet_mean("wind", bands.WINDY).alias("windy_pm25"),
            expr(
                f"count(day) FILTER (WHERE level > {LIMITS['pm25']}) AS naaqs_exceed_days"
            ),
            count("day").alias("days"),
        )
    )
    formatted = metrics.withColumns(
        {
            "worst_month": expr("monthname(make_date(2000, worst_month, 1))"),
            "best_month": expr("monthname(make_date(2000, best_month, 1))"),
            "worst_hour": clock.hour_label("worst_hour"),
            "best_hour": clock.hour_label("best_hour"),
            "naaqs_exceed_pct": exact.percent("naaqs_exceed_days", "greatest(days, 1)"),
            "wind_lift": exact.round_float_noise(expr("calm_pm25 - windy_pm25")),
        }
    )
    output_exprs = (
        (
            f"bround({field.name}, 1) AS {field.name}"
            if field.dataType == schemas.DOUBLE
            else field.name
        )
        for field in schemas.INSIGHTS
    )
    return formatted.selectExpr(*group_cols, *output_exprs)


def insights(readings: DataFrame) -> DataFrame:
    """Build a single insights row across all stations. Metrics without data are null."""
    return build_insights_from_cells(aggregate_insight_cells(readings))


def build_city_insights(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Build an insights row for each city with readings, with its contributing station count."""
    city_key = ["state", "city"]
    cells = aggregate_insight_cells(readings, ["station_id"])
    joined = materialize(
        cells.join(stations.select("station_id", *city_key), "station_id")
    )
    counts = joined.groupBy(*city_key).agg(
        count_distinct("station_id").alias("station_count")
    )
    return counts.join(build_insights_from_cells(joined, city_key), city_key)
