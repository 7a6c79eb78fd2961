"""Forecast each station's next-day mean PM2.5 and its probability of exceeding the limit.

Both models use the same features, built from the data available for a station at the end of a day.
To prevent leakage, no feature uses data from the forecast date or later.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    expr,
    isnotnull,
    log1p,
    to_date,
    unix_date,
    when,
)

from airlens.config import LIMITS, PHYSICAL_RANGES, VALID_WIND_RANGE
from airlens.functions import exact
from airlens.models.fitting import Prior, fit

LOOKBACK_DAYS = 28

_LIMIT = LIMITS["pm25"]
_YEAR_ANGLE = "2 * pi() * dayofyear(forecast_date) / 365.25D"

# Pollution varies multiplicatively, so levels are log-transformed, which also dampens spikes.
_FEATURES = {
    "level": f"typical - log1p({_LIMIT})",
    "spikiness": "log1p(previous_pm25) - typical",
    "evening_rise": "zeroifnull(evening - typical)",
    "past_week": "week - typical",
    "past_month": "four_weeks - typical",
    "unusual_wind": "zeroifnull(wind - usual_wind)",
    "season_sin": f"sin({_YEAR_ANGLE})",
    "season_cos": f"cos({_YEAR_ANGLE})",
}

# Log odds of an exceedance in the station's lookback window, smoothed by adding 0.5 to each count.
_RECENT_BREACH_LOG_ODDS = (
    "ln((recent_breaches + 0.5D) / (recent_days - recent_breaches + 0.5D))"
)


def build_forecast_features(
    readings: DataFrame, wind_range: tuple[float, float] = VALID_WIND_RANGE
) -> DataFrame:
    """Build one feature row for the day after each station-day with PM2.5.

    ``actual_pm25`` holds the observed mean where available. Wind speeds outside ``wind_range`` are
    sensor faults and are treated as null; the rest of the reading is still used.
    """
    daily_df = (
        readings.filter("pm25 IS NOT NULL")
        .groupBy("station_id", to_date("ts").alias("day"))
        .agg(
            exact.tally_agg("pm25").alias("pm25"),
            expr("avg(log1p(pm25)) AS typical"),
            expr("log1p(avg(IF(hour(ts) >= 18, pm25, NULL))) AS evening"),
            log1p(avg(when(col("ws").between(*wind_range), col("ws")))).alias("wind"),
        )
        .withColumn("previous_pm25", exact.mean("pm25"))
    )
    station_window = Window.partitionBy("station_id").orderBy(unix_date("day"))
    lookback_window = station_window.rangeBetween(1 - LOOKBACK_DAYS, 0)
    return daily_df.select(
        "station_id",
        date_add("day", 1).alias("forecast_date"),
        "previous_pm25",
        F.max("previous_pm25")
        .over(station_window.rangeBetween(1, 1))
        .alias("actual_pm25"),
        "typical",
        "evening",
        "wind",
        avg("typical").over(station_window.rangeBetween(-6, 0)).alias("week"),
        avg("typical").over(lookback_window).alias("four_weeks"),
        avg("wind").over(lookback_window).alias("usual_wind"),
        count("*").over(lookback_window).alias("recent_days"),
        count_if(col("previous_pm25") > _LIMIT)
        .over(lookback_window)
        .alias("recent_breaches"),
    )


def _training_examples(
    features_df: DataFrame, cutoff_date: date, label_expr: str
) -> DataFrame:
    observed_df = features_df.filter(
        isnotnull("actual_pm25") & (col("forecast_date") < cutoff_date)
    )
    return observed_df.selectExpr("*", f"{label_expr} AS label", "1D AS weight")


def fit_level_model(features_df: DataFrame, cutoff_date: date) -> PipelineModel:
    """Fit a linear regression of the day-over-day log change in mean PM2.5.

    Trains on forecast dates before ``cutoff_date``. The prior assumes no change.
    """
    train_df = _training_examples(
        features_df, cutoff_date, "log1p(actual_pm25) - log1p(previous_pm25)"
    )
    estimator = LinearRegression(solver="normal", standardization=False)
    return fit(train_df, _FEATURES, estimator, Prior(label=0, weight=5, stiffness=0.3))


def forecast_levels(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Predict ``forecast_pm25`` for each row, alongside the previous-day and actual means."""
    low, high = PHYSICAL_RANGES["pm25"]
    # Nondeterministic summation order changes the fit's last digits, so round for reproducibility.
    forecast_expr = "previous_pm25 + round((previous_pm25 + 1) * expm1(prediction), 3)"
    return model.transform(features_df).selectExpr(
        "station_id",
        "forecast_date",
        "previous_pm25",
        "actual_pm25",
        f"least(greatest({forecast_expr}, {low}D), {high}D) AS forecast_pm25",
    )


def fit_risk_model(features_df: DataFrame, cutoff_date: date) -> PipelineModel:
    """Fit a logistic regression of daily limit exceedance on dates before ``cutoff_date``.

    The prior odds are the station's recent exceedance odds times the cubed level-to-limit ratio.
    The prior has the weight of one day, so predictions quickly approach the observed exceedance
    rate. The recent log odds are scaled by 1/4 as a feature, so overriding them takes many examples
    and a station whose air has recently improved gets a correspondingly low risk.
    """
    train_df = _training_examples(
        features_df, cutoff_date, f"double(actual_pm25 > {_LIMIT})"
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", offsetCol="offset", tol=1e-4
    )
    # Spark scales the logistic L2 penalty by the label variance, which is small for rare events.
    prior = Prior(label=0.5, weight=1, stiffness=20)
    feature_exprs = _FEATURES | {"record": f"{_RECENT_BREACH_LOG_ODDS} / 4"}
    return fit(
        train_df,
        feature_exprs,
        estimator,
        prior,
        offset=f"{_RECENT_BREACH_LOG_ODDS} + 3 * ({_FEATURES['level']})",
    )


def forecast_risks(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Predict each row's exceedance probability, ``risk``, with the actual outcome where known."""
    return model.transform(features_df).selectExpr(
        "station_id",
        "forecast_date",
        f"actual_pm25 > {_LIMIT} AS exceeded",
        "round(prediction, 5) AS risk",
    )
