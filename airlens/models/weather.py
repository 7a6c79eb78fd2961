"""Per-station weather regressions and weather-normalised PM2.5 trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from airlens.config import VALID_WIND_RANGE
from airlens.functions import clock
from airlens.models import least_squares

REGRESSORS = ("ws", "air_temp", "rh")

# Predictors used for weather normalisation.
_WEATHER_TERMS = {
    "wind": "log1p(ws)",
    "rain": "double(rf > 0)",
    "warmth": "air_temp",
    "humidity": "rh",
}


def station_weather_regression(
    readings: DataFrame, min_readings: int = 100
) -> DataFrame:
    """Regress each station's PM2.5 on wind speed, temperature and humidity by least squares.

    Only a station's centred sums are shuffled, regardless of how many readings it has.
    """
    columns = [*REGRESSORS, "pm25"]
    stats_df = (
        readings.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))
        .groupBy("station_id")
        .agg(
            count("*").alias("readings"),
            least_squares.scatter_matrix_agg(columns).alias("scatter"),
            *(avg(column).alias(column) for column in columns),
        )
        .filter(col("readings") >= min_readings)
    )
    pairs = least_squares.column_pairs(columns)
    mean_effect_expr = " + ".join(
        f"slopes[{i}] * {name}" for i, name in enumerate(REGRESSORS)
    )
    explained_ss_expr = " + ".join(
        f"slopes[{i}] * scatter[{pairs.index((name, 'pm25'))}]"
        for i, name in enumerate(REGRESSORS)
    )
    return stats_df.withColumn(
        "slopes", least_squares.solve_slopes("scatter", len(REGRESSORS))
    ).selectExpr(
        "station_id",
        "readings",
        f"pm25 - ({mean_effect_expr}) AS intercept",
        *(f"slopes[{i}] AS {name}_slope" for i, name in enumerate(REGRESSORS)),
        f"try_divide({explained_ss_expr}, scatter[{len(pairs) - 1}]) AS r_squared",
    )


def _monthly_weather_stats(readings: DataFrame) -> DataFrame:
    """Compute PM2.5 and weather means per station-month, and the daily values' scatter matrix."""
    daily_df = (
        readings.filter("pm25 IS NOT NULL")
        .groupBy("station_id", to_date("ts").alias("day"))
        .agg(
            count("*").alias("readings"),
            avg("pm25").alias("pm25"),
            *(expr(f"avg({term}) AS {name}") for name, term in _WEATHER_TERMS.items()),
        )
        .withColumn("month_start", clock.month_start("day"))
    )
    month_window = Window.partitionBy("station_id", "month_start")
    deviations = {
        f"{name}_swing": zeroifnull(col(name) - avg(name).over(month_window))
        for name in _WEATHER_TERMS
    }
    return (
        daily_df.withColumns(
            {name: F.round(deviation, 9) for name, deviation in deviations.items()}
        )
        .groupBy("station_id", "month_start")
        .agg(
            count("*").alias("days"),
            F.sum("readings").alias("readings"),
            expr("sum(pm25 * readings) / sum(readings) AS observed_pm25"),
            least_squares.scatter_matrix_agg([*deviations, "log1p(pm25)"]).alias(
                "scatter"
            ),
            *(avg(name).alias(name) for name in _WEATHER_TERMS),
        )
    )


def _to_seasonal_anomalies(monthly_df: DataFrame) -> DataFrame:
    """Replace each weather term with its deviation from the station's seasonal mean."""
    exploded_df = monthly_df.withColumn("shift", explode(lit([-1, 0, 1])))
    season_window = Window.partitionBy(
        "station_id", expr("(month(month_start) + shift) % 12")
    )

    def compute_anomaly(name: str) -> Column:
        weight = when(isnotnull(name), col("days"))
        seasonal_mean = try_divide(
            F.sum(weight * col(name)).over(season_window),
            F.sum(weight).over(season_window),
        )
        return zeroifnull(col(name) - seasonal_mean)

    return exploded_df.withColumns(
        {name: compute_anomaly(name) for name in _WEATHER_TERMS}
    ).filter("shift = 0")


def weather_normalised_trend(
    readings: DataFrame,
    prior_days: int = 10,
    wind_range: tuple[float, float] = VALID_WIND_RANGE,
) -> DataFrame:
    """Compute each station's observed and weather-normalised monthly mean PM2.5.

    The wind, rain, temperature and humidity slopes are fitted on within-month daily variation, so
    seasonality and real trends are not attributed to weather. The effect is shrunk towards zero,
    by half when the station has ``prior_days`` within-month degrees of freedom.

    The baseline is the station's mean weather over that month and the two adjacent months, across
    all years. Missing weather values and wind speeds outside ``wind_range`` are treated as normal.
    Months with few days are noisy, so the correction for n days is scaled by n / (n + 1).
    """
    readings = readings.withColumn(
        "ws", when(col("ws").between(*wind_range), col("ws"))
    )
    terms = list(_WEATHER_TERMS)
    station_window = Window.partitionBy("station_id")
    scatter_indices = range(len(least_squares.column_pairs([*terms, "pm25"])))
    degrees_of_freedom = F.sum(col("days") - 1).over(station_window)
    pooled_df = _monthly_weather_stats(readings).withColumns(
        {
            "scatter": array(
                *(
                    F.sum(col("scatter")[i]).over(station_window)
                    for i in scatter_indices
                )
            ),
            "trust": degrees_of_freedom / (degrees_of_freedom + prior_days),
        }
    )
    effect_expr = " + ".join(f"slopes[{i}] * {name}" for i, name in enumerate(terms))
    return (
        _to_seasonal_anomalies(pooled_df)
        .withColumn(
            "slopes", least_squares.solve_slopes("scatter", len(terms), ridge=0.05)
        )
        .withColumn("factor", expr(f"exp(trust * days / (days + 1) * ({effect_expr}))"))
        .select(
            "station_id",
            clock.month_label("month_start").alias("month"),
            "days",
            "readings",
            "observed_pm25",
            expr("try_divide(observed_pm25, factor) AS normalised_pm25"),
            expr("100 * (factor - 1) AS weather_effect_pct"),
        )
    )
