"""Validate the models against brute-force fits, synthetic ground truth and holdout dates."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, desc, expr

from airlens.cluster.scratch import materialize
from airlens.models import (
    clusters,
    forecast,
    imputation,
    season,
    source_factors,
    weather,
)
from airlens.plans import forecasting
from airlens.queries import models as queries
from airlens.queries.definitions import load_sql_definition
from airlens.queries.models import TEST_FROM
from airlens.sources.tables import TableFolder
from tests.helpers import (
    assert_same_rows,
    at,
    make_dataframe,
    make_reading,
    collect_rows,
    run_sql,
    series,
    collect_sorted_rows,
    make_station,
)

on_both_networks = pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])


def query_station_day_levels(folder: str) -> pd.DataFrame:
    return run_sql(folder, load_sql_definition("station_day_levels")).to_pandas()


@on_both_networks
def test_station_levels_match_dense_least_squares_fit(spark, request, tables):
    folder = request.getfixturevalue(tables)
    days = query_station_day_levels(folder)
    stations = pd.get_dummies(days.station_id, dtype=float)
    months = pd.get_dummies(days.day.astype(str).str[:7], dtype=float)
    coefficients = np.linalg.lstsq(np.hstack([stations, months]), days.level)[0]
    levels, effects = np.split(coefficients, [stations.shape[1]])
    incidence = (stations.T @ months).to_numpy() > 0
    connected_days = (
        np.linalg.matrix_power(incidence @ incidence.T, len(incidence))
        @ stations.T.to_numpy()
    )
    mean_effects = (
        connected_days @ (months.to_numpy() @ effects) / connected_days.sum(axis=1)
    )
    result = (
        queries.season_adjusted_station_levels(spark, folder)
        .orderBy("station_id")
        .toPandas()
    )
    np.testing.assert_allclose(result.adjusted_pm25, levels + mean_effects, 1e-9)
    np.testing.assert_allclose(
        result.raw_pm25, days.groupby("station_id")["level"].mean(), 1e-9
    )


def test_stations_with_disjoint_months_are_adjusted_independently(spark):
    rows = [make_reading(1, "2025-01-01", 100), make_reading(1, "2025-02-01", 40)]
    rows += [make_reading(2, "2025-02-01", 10)]
    rows += [make_reading(3, "2025-06-01", 7), make_reading(3, "2025-07-01", 9)]
    levels = collect_sorted_rows(
        season.season_adjusted_levels(make_dataframe(spark, rows))
    )
    assert [row[-1] for row in levels] == pytest.approx([60, 30, 8])


@on_both_networks
def test_clusters_converge_and_are_no_worse_than_peak_time_baseline(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    readings = run_sql(
        folder, "SELECT station_id, hour(ts) AS hour, pm25 FROM measurements"
    )
    hourly_means = (
        readings.to_pandas().pivot_table("pm25", "station_id", "hour").dropna()
    )
    result = (
        queries.station_profile_clusters(spark, folder).orderBy("station_id").toPandas()
    )
    profiles = pd.DataFrame(np.stack(result.profile))
    np.testing.assert_allclose(
        profiles, hourly_means.div(hourly_means.mean(axis=1), axis=0)
    )

    centroids = profiles.groupby(result.cluster_id).mean()
    assert list(centroids.index) == list(result.groupby("cluster_id").station_id.min())
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert len(centroids) == 4
    assert list(centroids.index[distances.argmin(axis=1)]) == list(result.cluster_id)
    np.testing.assert_allclose(result.distance, distances.min(axis=1), atol=1e-12)
    baseline_residuals = profiles - profiles.groupby(
        profiles.idxmax(axis=1) // 6
    ).transform("mean")
    assert (result.distance**2).sum() <= (
        baseline_residuals**2
    ).to_numpy().sum() + 1e-12


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    rising = list(range(1, 25))
    late_peak = [5] * 23 + [6]
    hourly_values = {
        1: rising,
        2: [3 * v for v in rising],
        3: late_peak,
        4: [0] * 24,
        5: rising[:23],
    }
    rows = [
        r
        for i, values in hourly_values.items()
        for r in series(i, "2025-01-01", values, 60)
    ]
    result = clusters.station_profile_clusters(make_dataframe(spark, rows))
    assert collect_sorted_rows(result, "station_id", "cluster_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


@on_both_networks
def test_weather_regression_matches_dense_fit(spark, request, tables):
    folder = request.getfixturevalue(tables)
    readings = run_sql(
        folder, "SELECT station_id, pm25, ws, air_temp, rh FROM measurements"
    )
    expected = []
    for station_id, rows in readings.to_pandas().dropna().groupby("station_id"):
        design = np.column_stack([np.ones(len(rows)), rows[list(weather.REGRESSORS)]])
        coefficients, residual, *_ = np.linalg.lstsq(design, rows.pm25)
        if len(rows) >= 100:
            r_squared = 1 - residual[0] / (len(rows) * rows.pm25.var(ddof=0))
            expected.append((station_id, len(rows), *coefficients, r_squared))
    result = collect_sorted_rows(queries.station_weather_regression(spark, folder))
    np.testing.assert_allclose(result, expected, 1e-7)


def test_weather_regression_handles_constant_and_collinear_inputs(spark):
    rows = []
    for i in range(100):
        ts = at("2025-01-01") + timedelta(hours=i)
        ws = i % 7 / 10
        air_temp = i % 11 + 0.1
        rows.append(make_reading(1, ts, i, ws=ws, air_temp=air_temp, rh=33.3))
        rows.append(
            make_reading(
                2, ts, i, ws=ws, air_temp=air_temp, rh=round(ws + 3 * air_temp, 1)
            )
        )
        rows.append(make_reading(3, ts, 12.3, ws=ws, air_temp=air_temp, rh=i))
    result = collect_sorted_rows(
        weather.station_weather_regression(make_dataframe(spark, rows))
    )
    constant_regressor, collinear, constant_target = (row[2:] for row in result)
    assert constant_regressor == collinear == (None,) * 5
    assert constant_target == (pytest.approx(12.3), 0, 0, 0, None)


def test_normalisation_removes_wind_effect_and_preserves_emission_reduction(spark):
    rng, rows = np.random.default_rng(3), []
    for day in pd.date_range("2024-01-01", "2025-12-31"):
        is_second_year = day.year == 2025
        for station_id, wind, emission in [
            (1, 1 + is_second_year, 100),
            (2, 1, 70 if is_second_year else 100),
        ]:
            ws = wind * rng.uniform(0.5, 3)
            pm25 = emission * (1 + ws) ** -0.7 * rng.lognormal(0, 0.05)
            rows.append(
                make_reading(station_id, day, pm25, ws=ws, rh=rng.uniform(20, 90))
            )
    rows.append(make_reading(3, "2025-01-01", 40))
    monthly = weather.weather_normalised_trend(make_dataframe(spark, rows)).toPandas()
    yearly = monthly.groupby([monthly.month.str[:4], "station_id"]).mean(
        numeric_only=True
    )
    yoy_ratio = yearly.loc["2025"] / yearly.loc["2024"]
    assert yoy_ratio.observed_pm25[1] < 0.8
    assert yoy_ratio.normalised_pm25[1] == pytest.approx(1, abs=0.04)
    assert yoy_ratio.normalised_pm25[2] == pytest.approx(0.7, abs=0.02)
    assert yearly.normalised_pm25["2025", 3] == 40


def test_source_factors_recover_synthetic_sources(spark):
    rng = np.random.default_rng(4)
    markers = source_factors.SOURCE_MARKERS.values()
    profiles = np.array(
        [
            np.where(np.isin(source_factors.SPECIES, species), 20, 1)
            for species in markers
        ]
    )
    strengths = rng.gamma(1.5, 1, (120, 3))
    levels = np.where(
        rng.random((120, profiles.shape[1])) < 0.05, None, strengths @ profiles
    )
    days = pd.date_range("2025-01-01", periods=120)
    samples = (dict(zip(source_factors.SPECIES, values)) for values in levels)
    rows = [make_reading(1, day, **sample) for day, sample in zip(days, samples)]
    stations = make_dataframe(spark, [make_station(1)], "stations")
    factors = source_factors.pollution_source_factors(
        make_dataframe(spark, rows), stations
    ).toPandas()
    assert factors.explained_pct.min() > 99.9
    for name, true_strengths in zip(source_factors.SOURCES, strengths.T):
        contributions = factors[factors.source == name].sort_values("day").contribution
        assert np.corrcoef(contributions, true_strengths)[0, 1] > 0.97


@on_both_networks
def test_source_factors_are_non_negative_and_daily_shares_sum_to_100(
    spark, request, tables
):
    factors = queries.pollution_source_factors(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    numeric_values = factors.select_dtypes("number").to_numpy()
    assert np.isfinite(numeric_values).all() and (numeric_values >= 0).all()
    totals = factors.groupby(["state", "city", "day"]).share_pct.sum()
    assert set(totals.round(6)) - {0} == {100}


def test_forecast_beats_baselines_on_holdout(spark, sample_dir):
    days = query_station_day_levels(sample_dir)
    result = queries.next_day_pm25_forecast(spark, sample_dir).toPandas()
    assert len(result) == (days.day >= TEST_FROM - timedelta(days=1)).sum()
    assert result.forecast_pm25.between(0, 1500).all()

    def compute_mae(prediction):
        return (result.actual_pm25 - prediction).abs().mean()

    assert compute_mae(result.forecast_pm25) < 0.75 * compute_mae(
        days.level[days.day < TEST_FROM].mean()
    )
    assert compute_mae(result.forecast_pm25) < 0.95 * compute_mae(result.previous_pm25)


def test_risk_model_beats_base_rate_on_holdout(spark, sample_dir):
    days = query_station_day_levels(sample_dir)
    base_rate = (days.level[days.day < TEST_FROM] > 60).mean()
    result = queries.next_day_exceedance_risk(spark, sample_dir).toPandas()
    outcome = result.exceeded.astype(float)
    assert result.risk.between(0, 1).all()
    assert ((result.risk - outcome) ** 2).mean() < 0.7 * (
        (base_rate - outcome) ** 2
    ).mean()


def test_imputation_beats_mean_baseline_on_holdout(spark, sample_dir):
    readings = run_sql(
        sample_dir, "FROM measurements WHERE pm10 IS NOT NULL"
    ).to_pandas()
    is_train = readings.ts.dt.date < TEST_FROM
    result = queries.impute_missing_pm25(spark, sample_dir).toPandas()
    expected_counts = {
        "test": readings.pm25[~is_train].count(),
        "imputed": readings.pm25.isna().sum(),
    }
    assert dict(result.role.value_counts()) == expected_counts
    assert result.estimate.between(0, 1500).all()
    baseline_mae = (result.pm25 - readings.pm25[is_train].mean()).abs().mean()
    assert (result.pm25 - result.estimate).abs().mean() < 0.5 * baseline_mae


def perturb_pm25_from(readings, start_date: date):
    return readings.withColumn(
        "pm25", expr(f"IF(to_date(ts) >= DATE '{start_date}', pm25 / 3, pm25)")
    )


def test_forecasts_do_not_leak_future_data_and_are_reproducible_from_saved_models(
    spark, tmp_path, sample_dir
):
    readings = TableFolder(spark, sample_dir).measurements()
    today = date(2025, 10, 7)

    def backtest_through_today(df, folder):
        levels = forecasting.backtest_levels(df, TEST_FROM, str(folder)).drop(
            "actual_pm25"
        )
        risks = forecasting.backtest_risks(df, TEST_FROM, str(folder)).drop("exceeded")
        joined = levels.join(risks, ["station_id", "forecast_date"])
        return joined.where(col("forecast_date") <= today)

    original = backtest_through_today(readings, tmp_path / "first")
    perturbed = perturb_pm25_from(readings, today).repartition(5)
    assert_same_rows(backtest_through_today(perturbed, tmp_path / "second"), original)

    reproduced = forecasting.forecast_day(readings, today, str(tmp_path / "first"))
    assert reproduced.count() > 1
    assert_same_rows(reproduced, original.where(col("forecast_date") == today))


def test_imputation_does_not_leak_holdout_pm25(spark, sample_dir):
    readings = TableFolder(spark, sample_dir).measurements()
    estimates = [
        imputation.impute_with_holdout(df, TEST_FROM).drop("pm25")
        for df in (readings, perturb_pm25_from(readings, TEST_FROM).repartition(5))
    ]
    assert_same_rows(*estimates)


def test_models_fall_back_to_priors_without_training_data(spark, tmp_path):
    readings = make_dataframe(spark, [make_reading(1, "2025-08-01", 60, pm10=100)])
    levels = forecasting.backtest_levels(readings, TEST_FROM, str(tmp_path))
    assert collect_rows(levels) == [(1, date(2025, 8, 2), 60, None, 60)]
    risks = forecasting.backtest_risks(readings, TEST_FROM, str(tmp_path))
    # The only day equals the limit without exceeding it, so the smoothed odds are 0.5 to 1.5.
    assert collect_rows(risks, "exceeded", "risk") == [(None, 0.25)]
    (result,) = imputation.impute_with_holdout(readings, TEST_FROM).collect()
    assert result.estimate == pytest.approx(50, abs=2)


def test_models_handle_constant_history(spark, tmp_path):
    days = pd.date_range("2025-05-01", "2025-07-01")
    readings = make_dataframe(
        spark, [make_reading(1, day, 20, pm10=40) for day in days]
    )
    levels = forecasting.backtest_levels(readings, TEST_FROM, str(tmp_path))
    assert collect_rows(levels, "forecast_pm25") == [(20,), (20,)]
    assert (
        forecasting.backtest_risks(readings, TEST_FROM, str(tmp_path)).first().risk
        < 0.1
    )
    assert collect_rows(
        imputation.impute_with_holdout(readings, TEST_FROM), "estimate"
    ) == [(20,)]


def test_constant_regressor_is_detected_across_partitions(spark):
    rng = np.random.default_rng(5)
    timestamps = pd.date_range("2025-01-01", periods=149, freq="h")
    rows = [
        make_reading(
            i, ts, rng.uniform(0, 99), ws=rng.random(), air_temp=ts.hour, rh=i / 10
        )
        for i in range(300, 360)
        for ts in timestamps
    ]
    fits = weather.station_weather_regression(
        make_dataframe(spark, rows).repartition(3)
    )
    assert collect_rows(fits, "rh_slope") == [(None,)] * 60


def test_source_factors_fully_apportion_dust_storm_and_report_non_convergence(spark):
    rng = np.random.default_rng(6)
    rows = [
        make_reading(
            1, day, **{name: rng.uniform(10, 30) for name in source_factors.SPECIES}
        )
        for day in pd.date_range("2025-01-01", periods=60)
    ]
    rows[30] |= {"pm10": 500, "pm25": 450}
    tables = make_dataframe(spark, rows), make_dataframe(
        spark, [make_station(1)], "stations"
    )
    dust = source_factors.pollution_source_factors(*tables).where("source = 'dust'")
    storm = dust.orderBy(desc("contribution")).first()
    assert storm.day == date(2025, 1, 31) and storm.converged
    assert storm.contribution * storm.profile_pm10 == pytest.approx(500, rel=0.1)
    assert (
        not source_factors.pollution_source_factors(*tables, max_sweeps=1)
        .first()
        .converged
    )


def test_imputation_learns_low_pm25_to_pm10_ratio_despite_outliers(spark):
    timestamps = pd.date_range("2025-05-01", "2025-09-02", freq="h")
    pm10_values = np.random.default_rng(7).uniform(100, 900, len(timestamps))
    rows = [
        make_reading(1, ts, 0.04 * pm10, pm10=pm10)
        for ts, pm10 in zip(timestamps, pm10_values)
    ]
    for row in rows[:1400:50]:
        row["pm25"] = 1500
    result = imputation.impute_with_holdout(
        make_dataframe(spark, rows), TEST_FROM
    ).toPandas()
    assert (result.pm25 - result.estimate).abs().mean() < 0.05 * result.pm25.mean()


def test_risk_model_tracks_base_rate_smoothly_with_short_history(spark):
    levels = [50 + day * 7 % 9 for day in range(120)]
    levels[9] = 61
    features = materialize(
        forecast.build_forecast_features(
            make_dataframe(spark, series(1, "2025-06-01", levels, 1440))
        )
    )

    def compute_mean_risk(train_size: int) -> float:
        model = forecast.fit_risk_model(
            features, date(2025, 6, 2) + timedelta(train_size)
        )
        return forecast.forecast_risks(model, features).agg(avg("risk")).first()[0]

    risk_29_days = compute_mean_risk(29)
    risk_30_days = compute_mean_risk(30)
    assert 0 < risk_29_days - risk_30_days < 0.005
    assert risk_30_days == pytest.approx(1 / 30, abs=0.03)


@pytest.mark.parametrize("breach_day", [2, 25])
def test_risk_model_beats_base_rate_with_short_history(spark, tmp_path, breach_day):
    levels = [61 if day == breach_day else 50 + day * 7 % 9 for day in range(301)]
    readings = make_dataframe(spark, series(1, "2025-06-04", levels, 1440))
    risks = (
        forecasting.backtest_risks(readings, TEST_FROM, str(tmp_path))
        .dropna()
        .toPandas()
    )
    assert len(risks) == 274 and not risks.exceeded.any()
    assert (risks.risk**2).mean() < 0.8 * (1 / 27) ** 2


def test_normalised_trend_preserves_observed_monthly_means(spark, sample_dir):
    result = queries.weather_normalised_trend(spark, sample_dir)
    expected_sql = """SELECT station_id, strftime(ts, '%Y-%m') AS month, avg(pm25) AS observed_pm25
                  FROM measurements WHERE pm25 IS NOT NULL GROUP BY ALL"""
    actual = result.select("station_id", "month", "observed_pm25")
    assert_same_rows(actual, run_sql(sample_dir, expected_sql))
    effects = result.toPandas().weather_effect_pct
    assert effects.abs().max() < 50 and abs(effects.mean()) < 2
