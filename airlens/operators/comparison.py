"""Station comparisons built from ``daily.daily_pm25_tallies`` or the daily summary.

Station names are joined after aggregation. Outputs keyed by name exclude stations without one.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count_if,
    desc,
    desc_nulls_last,
    month,
    row_number,
    struct,
    when,
    year,
)

from airlens.config import AQI_BANDS, LIMITS
from airlens.functions import clock, exact
from airlens.functions.bands import aqi_category
from airlens.operators.daily import pm25_summary


def _join_station_names(metrics_df: DataFrame, stations: DataFrame) -> DataFrame:
    columns = [column for column in metrics_df.columns if column != "station_id"]
    names_df = stations.select("station_id", "station_name")
    return metrics_df.join(names_df, "station_id").select("station_name", *columns)


def station_means(daily_df: DataFrame) -> DataFrame:
    """Compute each station's mean over all its PM2.5 readings, and that mean's AQI category."""
    totals_df = daily_df.groupBy("station_id").agg(exact.merge("pm25").alias("pm25"))
    means_df = totals_df.select("station_id", exact.mean("pm25").alias("avg_pm25"))
    return means_df.withColumn("category", aqi_category("avg_pm25"))


def worst_days(summary: DataFrame) -> DataFrame:
    """Return each station's day with the highest published mean, breaking ties by earliest date."""
    rank_window = Window.partitionBy("station_id").orderBy(
        desc("avg_pm25"), "summary_date"
    )
    ranked_df = summary.withColumn("rank", row_number().over(rank_window))
    return ranked_df.filter("rank = 1 AND avg_pm25 IS NOT NULL").selectExpr(
        "station_id",
        "summary_date AS worst_date",
        "avg_pm25 AS worst_day_pm25",
        "aqi_category AS worst_day_category",
    )


def station_ranking(daily_df: DataFrame, stations: DataFrame) -> DataFrame:
    """Rank stations by mean PM2.5 in descending order, including each station's worst day."""
    metrics_df = station_means(daily_df).join(
        worst_days(pm25_summary(daily_df)), "station_id", "left"
    )
    return sort_by_pollution_desc(_join_station_names(metrics_df, stations))


def sort_by_pollution_desc(ranking_df: DataFrame) -> DataFrame:
    """Sort by mean PM2.5 descending with nulls last, then by station name."""
    return ranking_df.orderBy(desc_nulls_last("avg_pm25"), "station_name")


def station_monthly_trend(daily_df: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute each station's monthly mean PM2.5, weighting readings equally."""
    monthly_df = daily_df.groupBy(
        "station_id", clock.month_start("day").alias("month_start")
    ).agg(exact.merge("pm25").alias("pm25"))
    means_df = monthly_df.select(
        "station_id",
        clock.month_label("month_start").alias("month"),
        exact.mean("pm25").alias("avg_pm25"),
    )
    return _join_station_names(means_df, stations)


def station_month_matrix(summary: DataFrame, stations: DataFrame) -> DataFrame:
    """Pivot unweighted monthly averages of the published daily means to one row per station-year."""
    monthly_df = summary.groupBy(
        "station_id",
        year("summary_date").alias("year"),
        month("summary_date").alias("month"),
    ).agg(exact.tally_agg("avg_pm25").alias("day_means"))
    pivoted_df = (
        monthly_df.withColumn("level", bround(exact.mean("day_means"), 1))
        .groupBy("station_id", "year")
        .agg(*clock.pivot_month_columns("month", "level"))
    )
    return _join_station_names(pivoted_df, stations)


def monthly_digest(summary: DataFrame, stations: DataFrame) -> DataFrame:
    """Summarise each station-month: day counts by category, mean daily PM2.5 and the worst day.

    Stations missing from ``stations`` are kept with a null name.
    """
    daily_pm25 = col("avg_pm25")
    worst_day_sort_key = when(
        daily_pm25.isNotNull(), struct(-daily_pm25, "summary_date")
    )
    count_aggs = {
        "days": F.count("*"),
        "exceed_days": count_if(daily_pm25 > LIMITS["pm25"]),
        **{
            f"{label.lower().replace(' ', '_')}_days": count_if(
                col("aqi_category") == label
            )
            for label in AQI_BANDS
        },
    }
    monthly_df = summary.groupBy(
        "station_id", clock.month_start("summary_date").alias("start")
    ).agg(
        *(count.alias(name) for name, count in count_aggs.items()),
        exact.tally_agg("avg_pm25").alias("day_means"),
        F.min(worst_day_sort_key)["summary_date"].alias("worst_date"),
        F.max(daily_pm25).alias("worst_day_pm25"),
    )
    return monthly_df.join(stations, "station_id", "left").select(
        "station_id",
        clock.month_label("start").alias("month"),
        "station_name",
        *count_aggs,
        bround(exact.mean("day_means"), 1).alias("mean_daily_pm25"),
        "worst_date",
        "worst_day_pm25",
    )
