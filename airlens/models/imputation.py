"""Impute PM2.5 from a reading's other measures during analyser outages.

PM2.5 is a fraction of PM10, so it is estimated as PM10 times a share. The baseline share is the
station's median, and a network-wide regression adjusts it for PM10 level, combustion gases,
humidity and season.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, zeroifnull

from airlens.cluster.scratch import materialize
from airlens.config import PHYSICAL_RANGES
from airlens.models.fitting import Prior, fit
from airlens.operators.joins import join_lookup_table

_LOG_SHARE = "log((pm25 + 1) / (pm10 + 1))"

# With no training data, PM2.5 is assumed to be half of PM10. Station shares are shrunk towards the
# network share, which has the weight of _PRIOR_READINGS readings.
_DEFAULT_LOG_SHARE = -0.7
_PRIOR_READINGS = 20

# A reading whose log share deviates this much from its station's baseline gets half weight.
_CAUCHY_SCALE = 0.5

_YEAR_ANGLE = "2 * pi() * dayofyear(ts) / 365.25D"

_FEATURES = {
    "dust": "log1p(pm10)",
    "co_per_dust": "zeroifnull(log((100 * co + 1) / (pm10 + 1)))",
    "no2_per_dust": "zeroifnull(log((no2 + 1) / (pm10 + 1)))",
    "humidity": "zeroifnull(rh / 100)",
    "lacks_co": "int(co IS NULL)",
    "lacks_no2": "int(no2 IS NULL)",
    "lacks_rh": "int(rh IS NULL)",
    "season_sin": f"sin({_YEAR_ANGLE})",
    "season_cos": f"cos({_YEAR_ANGLE})",
}


@dataclass(frozen=True)
class ShareModel:
    """Station and network baseline log shares, plus the regression fitted to the residuals."""

    station_shares: DataFrame
    network_share: float
    regression: PipelineModel


def _with_station_share(
    readings: DataFrame, station_shares: DataFrame, network_share: float
) -> DataFrame:
    smoothed_share = (zeroifnull("share_sum") + _PRIOR_READINGS * network_share) / (
        zeroifnull("share_count") + _PRIOR_READINGS
    )
    return join_lookup_table(
        readings, station_shares, "station_id", "ts", "left"
    ).withColumn("station_share", smoothed_share)


def fit_share_model(readings: DataFrame, cutoff_date: date) -> ShareModel:
    """Fit the share model on readings before ``cutoff_date`` that have both PM2.5 and PM10.

    Medians and Cauchy weights make the fit robust to outliers from faulty analysers.
    """
    train_df = readings.filter(
        f"ts < TIMESTAMP_NTZ '{cutoff_date}' AND pm25 IS NOT NULL AND pm10 IS NOT NULL"
    )
    # Rounding limits the median aggregation to at most 15,000 distinct log shares per station.
    station_shares = materialize(
        train_df.groupBy("station_id").agg(
            expr(f"median(rint(1000 * {_LOG_SHARE})) * count(*) / 1000 AS share_sum"),
            F.count("*").alias("share_count"),
        )
    )
    total, count = station_shares.agg(F.sum("share_sum"), F.sum("share_count")).first()
    network_share = total / count if count else _DEFAULT_LOG_SHARE
    weighted_df = (
        _with_station_share(train_df, station_shares, network_share)
        .withColumn("label", expr(f"{_LOG_SHARE} - station_share"))
        .withColumn("weight", expr(f"1 / (1 + pow(label / {_CAUCHY_SCALE}, 2))"))
    )
    estimator = LinearRegression(solver="normal", standardization=False)
    regression = fit(
        weighted_df, _FEATURES, estimator, Prior(label=0, weight=1, stiffness=0.3)
    )
    return ShareModel(station_shares, network_share, regression)


def estimate_pm25(model: ShareModel, readings: DataFrame) -> DataFrame:
    """Add a PM2.5 ``estimate`` to readings that have PM10, without using their observed PM2.5."""
    low, high = PHYSICAL_RANGES["pm25"]
    enriched_df = _with_station_share(
        readings, model.station_shares, model.network_share
    )
    estimate_expr = (
        "rint(100 * ((pm10 + 1) * exp(station_share + prediction) - 1)) / 100"
    )
    return model.regression.transform(enriched_df).selectExpr(
        *readings.columns,
        f"least(greatest({estimate_expr}, {low}D), {high}D) AS estimate",
    )


def impute_with_holdout(readings: DataFrame, holdout_start: date) -> DataFrame:
    """Impute missing PM2.5, and predict observed values from ``holdout_start`` on as a test set."""
    scoring_df = readings.filter(
        f"pm10 IS NOT NULL AND (pm25 IS NULL OR ts >= TIMESTAMP_NTZ '{holdout_start}')"
    )
    return estimate_pm25(
        fit_share_model(readings, holdout_start), scoring_df
    ).selectExpr(
        "station_id",
        "ts",
        "IF(pm25 IS NULL, 'imputed', 'test') AS role",
        "pm25",
        "estimate",
    )
