"""Train, save and backtest models using a date-based train/test split."""

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airlens.cluster import files
from airlens.cluster.scratch import materialize
from airlens.errors import MissingDataError
from airlens.models import forecast, imputation
from airlens.operators.joins import combine_single_rows
from airlens.operators.search import filter_by_date_range
from airlens.sources import outputs

LEVEL_MODEL = "pm25_forecast_model"
RISK_MODEL = "exceedance_risk_model"


def _backtest_levels(features: DataFrame, test_from: date, folder: str) -> DataFrame:
    model = forecast.fit_level_model(features, test_from)
    model.write().overwrite().save(files.join(folder, LEVEL_MODEL))
    return forecast.forecast_levels(
        model, features.filter(col("forecast_date") >= test_from)
    )


def _backtest_risks(features: DataFrame, test_from: date, folder: str) -> DataFrame:
    model = forecast.fit_risk_model(features, test_from)
    model.write().overwrite().save(files.join(folder, RISK_MODEL))
    return forecast.forecast_risks(
        model, features.filter(col("forecast_date") >= test_from)
    )


def backtest_levels(readings: DataFrame, test_from: date, folder: str) -> DataFrame:
    """Train and save a next-day PM2.5 model, and return its forecasts from ``test_from`` on."""
    return _backtest_levels(
        materialize(forecast.build_forecast_features(readings)), test_from, folder
    )


def backtest_risks(readings: DataFrame, test_from: date, folder: str) -> DataFrame:
    """Train and save a next-day exceedance model, and return risk scores from ``test_from`` on."""
    return _backtest_risks(
        materialize(forecast.build_forecast_features(readings)), test_from, folder
    )


def train(readings: DataFrame, test_from: date, folder: str) -> DataFrame:
    """Train and save both models from one scan, and return one row of evaluation metrics.

    Metrics cover dates from ``test_from`` on. ``forecast_error`` is the mean absolute error (MAE).
    Compare it with ``no_change_error``, the MAE of a persistence baseline that repeats the previous
    day. ``brier_score`` is the mean squared error of the predicted risk.
    """
    features = materialize(forecast.build_forecast_features(readings))
    level_metrics = _backtest_levels(features, test_from, folder).selectExpr(
        "count(actual_pm25) AS tested_days",
        "avg(abs(forecast_pm25 - actual_pm25)) AS forecast_error",
        "avg(abs(previous_pm25 - actual_pm25)) AS no_change_error",
    )
    risks = _backtest_risks(features, test_from, folder)
    risk_metrics = risks.selectExpr("avg(pow(risk - int(exceeded), 2)) AS brier_score")
    return combine_single_rows(level_metrics, risk_metrics)


def _load_model(spark: SparkSession, folder: str, name: str) -> PipelineModel:
    path = files.join(folder, name)
    if not files.exists(spark, path):
        raise MissingDataError(
            f"There is no {name} in {folder}. Train the models first."
        )
    return PipelineModel.load(path)


def forecast_day(readings: DataFrame, day: date, folder: str) -> DataFrame:
    """Forecast ``day`` with the saved models for each station that reported the previous day."""
    level_model = _load_model(readings.sparkSession, folder, LEVEL_MODEL)
    risk_model = _load_model(readings.sparkSession, folder, RISK_MODEL)
    recent_readings = filter_by_date_range(
        readings, day - timedelta(forecast.LOOKBACK_DAYS), day - timedelta(1)
    )
    features = materialize(
        forecast.build_forecast_features(recent_readings).filter(
            col("forecast_date") == day
        )
    )
    levels = forecast.forecast_levels(level_model, features)
    risks = forecast.forecast_risks(risk_model, features)
    return levels.join(risks, ["station_id", "forecast_date"]).drop(
        "actual_pm25", "exceeded"
    )


def write_pm25_estimates(
    readings: DataFrame, test_from: date, folder: str
) -> DataFrame:
    """Write imputed PM2.5 values to their own table, separate from the measured values."""
    estimates = imputation.impute_with_holdout(readings, test_from)
    return outputs.write_table(estimates, folder, "pm25_estimates")
