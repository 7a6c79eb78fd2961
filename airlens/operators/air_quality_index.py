"""Daily air-quality index (AQI), based on all regulated pollutants rather than PM2.5 alone."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    greatest,
    least,
    lit,
    to_date,
    when,
    zip_with,
)

from airlens.config import (
    AQI_BANDS,
    EIGHT_HOUR_POLLUTANTS,
    INDEX_BREAKPOINTS,
    INDEX_STEPS,
    LIMITS,
)
from airlens.functions import clock, exact
from airlens.functions.bands import first_matching_label

MIN_HOURS_OF_DAY = 16
MIN_HOURS_OF_EIGHT = 6
MIN_POLLUTANTS = 3


def regulatory_levels(readings: DataFrame) -> DataFrame:
    """Compute each regulated pollutant's regulatory average per station and day.

    This is the daily mean or, for CO and ozone, the maximum 8-hour rolling mean ending that day.
    The average is null if too few of its hours have data.
    """
    hourly_df = readings.groupBy(
        "station_id", clock.hour_start("ts").alias("hour_start")
    ).agg(*(exact.tally_agg(name).alias(name) for name in LIMITS))
    eight_hour_window = (
        Window.partitionBy("station_id").orderBy("hour").rangeBetween(-7, 0)
    )
    rolling_df = hourly_df.withColumn(
        "hour", clock.epoch_hour("hour_start")
    ).withColumns(
        {
            name: when(
                count(f"{name}.milli").over(eight_hour_window) >= MIN_HOURS_OF_EIGHT,
                exact.merge_over_window(name, eight_hour_window),
            )
            for name in EIGHT_HOUR_POLLUTANTS
        }
    )
    daily_mean_pollutants = [
        name for name in LIMITS if name not in EIGHT_HOUR_POLLUTANTS
    ]
    daily_df = rolling_df.groupBy("station_id", to_date("hour_start").alias("day")).agg(
        *(
            when(count(f"{name}.milli") >= MIN_HOURS_OF_DAY, exact.merge(name)).alias(
                name
            )
            for name in daily_mean_pollutants
        ),
        *(F.max(exact.mean(name)).alias(name) for name in EIGHT_HOUR_POLLUTANTS),
    )
    return daily_df.withColumns(
        {name: exact.mean(name) for name in daily_mean_pollutants}
    )


def _sub_indices() -> Column:
    """Linearly interpolate each pollutant's sub-index between breakpoints, capped at the maximum."""
    concentrations = array(*LIMITS)
    pollutant_breakpoints = lit([list(INDEX_BREAKPOINTS[name]) for name in LIMITS])

    def interpolate(concentration: Column, breakpoints: Column) -> Column:
        increments = (
            (end - start)
            * (
                least(greatest(concentration, breakpoints[i]), breakpoints[i + 1])
                - breakpoints[i]
            )
            / (breakpoints[i + 1] - breakpoints[i])
            for i, (start, end) in enumerate(pairwise(INDEX_STEPS))
        )
        return when(
            concentration.isNotNull(),
            F.round(exact.round_float_noise(sum(increments))).cast("int"),
        )

    return zip_with(concentrations, pollutant_breakpoints, interpolate)


def daily_index(readings: DataFrame) -> DataFrame:
    """Compute each station-day's AQI (its highest sub-index) and the leading pollutant.

    An AQI requires averages for at least three pollutants, including PM2.5 or PM10. Other days are
    kept with their sub-indices and a null AQI, and ``status`` gives the reason.
    """
    sub_index_cols = {
        f"{name}_index": get("sub_indices", i) for i, name in enumerate(LIMITS)
    }
    pollutant_count_expr = " + ".join(f"int({name} IS NOT NULL)" for name in LIMITS)
    status_conditions = {
        "too_few_pollutants": f"{pollutant_count_expr} < {MIN_POLLUTANTS}",
        "no_dust": "coalesce(pm25, pm10) IS NULL",
        "indexed": "true",
    }
    daily_df = (
        regulatory_levels(readings)
        .withColumn("status", first_matching_label(status_conditions))
        .withColumn("sub_indices", _sub_indices())
        .withColumns(sub_index_cols)
        .withColumn("aqi", when(col("status") == "indexed", greatest(*sub_index_cols)))
    )
    category_conditions = {
        label: f"aqi <= {end}" for label, end in zip(AQI_BANDS, INDEX_STEPS[1:])
    }
    return daily_df.select(
        "station_id",
        "day",
        "aqi",
        first_matching_label(category_conditions).alias("aqi_category"),
        first_matching_label({name: f"{name}_index = aqi" for name in LIMITS}).alias(
            "leading_pollutant"
        ),
        *sub_index_cols,
        "status",
    )
