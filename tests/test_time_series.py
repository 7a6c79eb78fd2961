"""Tests for gaps, runs, spikes and rolling means against hand-calculated expected values."""

from datetime import date

import pytest

from airlens.operators import air_quality_index, completeness, compliance, sensor_health
from airlens.operators.calibration import calibration_shifts
from tests.helpers import (
    at,
    make_dataframe,
    make_reading,
    collect_rows,
    series,
    collect_sorted_rows,
    make_station,
)


def test_reporting_gap_spans_days_with_only_nulls(spark):
    rows = series(
        1, "2024-12-31 22:00", [None, 1, 2, *[None] * 50, 3, None], minutes=60
    )
    expected_gap = (1, at("2025-01-01 00:00"), at("2025-01-03 03:00"), 51 * 3600, 50)
    assert collect_rows(sensor_health.reporting_gaps(make_dataframe(spark, rows))) == [
        expected_gap
    ]


def test_interpolates_only_gaps_up_to_two_hours(spark):
    values = [None, 10, None, None, None, 50, None, None, None, None, 0]
    filled_df = sensor_health.fill_short_gaps(
        make_dataframe(spark, series(1, "2024-12-31 22:30", values, 30))
    )
    filled_values = [
        value for _, value in collect_sorted_rows(filled_df, "ts", "filled_pm25")
    ]
    assert filled_values == [None, 20, 30, 40, None, None, None, None]


def test_stuck_sensor_run_spans_days_and_nulls_but_ends_on_value_change(spark):
    values = [5] * 7 + [6] + [5, None] * 8
    runs_df = sensor_health.stuck_sensor_runs(
        make_dataframe(spark, series(1, "2025-01-01", values, 480))
    )
    assert collect_rows(runs_df) == [
        (1, at("2025-01-03 16:00"), at("2025-01-08 08:00"), 5, 8)
    ]


def test_spike_must_exceed_ten_median_absolute_deviations(spark):
    values = [10.0] * 4 + [10.1] * 3 + [10.2] * 3 + [11.1, 11.11]
    spikes_df = sensor_health.spike_readings(
        make_dataframe(spark, series(1, "2025-01-01", values))
    )
    assert collect_rows(spikes_df, "pm25", "day_median", "day_mad") == [
        (11.11, 10.1, 0.1)
    ]


def test_completeness_includes_empty_months_and_counts_distinct_slots(spark):
    rows = [
        make_reading(1, "2024-01-31 23:45", 1),
        make_reading(1, "2024-01-31 23:59:59", 2),
    ]
    completeness_df = completeness.slot_completeness(
        make_dataframe(spark, [*rows, make_reading(1, "2024-03-01")])
    )
    assert collect_sorted_rows(
        completeness_df, "month", "expected_slots", "stored_slots", "pm25_slots"
    ) == [
        ("2024-01", 2976, 1, 1),
        ("2024-02", 2784, 0, 0),
        ("2024-03", 2976, 1, 0),
    ]


def test_daily_mean_equal_to_limit_ends_exceedance_episode(spark):
    readings_df = make_dataframe(
        spark, series(1, "2024-12-30", [70, 90, 90, 60, 61], minutes=1440)
    )
    assert collect_sorted_rows(
        compliance.exceedance_episodes(readings_df), "start_date", "days", "peak_date"
    ) == [
        (date(2024, 12, 30), 3, date(2024, 12, 31)),
        (date(2025, 1, 3), 1, date(2025, 1, 3)),
    ]


def test_rolling_24h_uses_time_based_window(spark):
    rows = [
        make_reading(1, "2025-01-01 00:59", 100),
        *series(1, "2025-01-01 23:00", [20, 30], 60),
    ]
    rolling_means = collect_sorted_rows(
        compliance.rolling_24h(make_dataframe(spark, rows)), "hour_start", "pm25_24h"
    )
    assert [mean for _, mean in rolling_means] == [100, 60, 25]


def test_daily_index_uses_peak_eight_hour_ozone_mean(spark):
    hourly_readings = series(1, "2025-06-01", [45] * (24 + 15), minutes=60)
    rows = [
        {**row, "no2": 20, "ozone": 134 if 10 <= row["ts"].hour < 18 else 10}
        for row in hourly_readings
    ]
    gas_only_overrides = {
        "station_id": 2,
        "pm25": None,
        "no2": 20,
        "so2": 40,
        "co": 1.5,
    }
    rows += [{**row, **gas_only_overrides} for row in hourly_readings[:24]]
    assert collect_sorted_rows(
        air_quality_index.daily_index(make_dataframe(spark, rows))
    ) == [
        (
            1,
            date(2025, 6, 1),
            150,
            "Moderate",
            "ozone",
            75,
            None,
            25,
            None,
            None,
            150,
            "indexed",
        ),
        (1, date(2025, 6, 2), *[None] * 8, 88, "too_few_pollutants"),
        (2, date(2025, 6, 1), *[None] * 5, 25, 50, 75, None, "no_dust"),
    ]


def test_flags_calibration_shift_but_not_citywide_pollution(spark):
    ambient_pm25 = [40, 50, 30, 45] * 2 + [200, 240, 180, 220] * 3
    shifted_pm25 = [
        level * (1.5 if day >= 12 else 1) for day, level in enumerate(ambient_pm25)
    ]
    pm25_by_station = {
        1: shifted_pm25,
        2: ambient_pm25,
        3: ambient_pm25,
        4: ambient_pm25,
        5: shifted_pm25,
        6: ambient_pm25,
        7: [None],
        8: ambient_pm25[:9],
    }
    rows = [
        row
        for i, values in pm25_by_station.items()
        for row in series(i, "2025-01-01", values, 1440)
    ]
    stations = [
        *(make_station(i) for i in (1, 2, 3, 4, 7, 8)),
        make_station(5, state="Elsewhere"),
    ]
    shifts_df = calibration_shifts(
        make_dataframe(spark, rows), make_dataframe(spark, stations, "stations")
    )
    (station_id, shift_date, *shift_metrics, is_suspect, status), *other_rows = (
        collect_sorted_rows(shifts_df)
    )
    assert (station_id, shift_date, is_suspect, status) == (
        1,
        date(2025, 1, 13),
        True,
        "assessed",
    )
    assert shift_metrics == pytest.approx([12, 8, 1, 1.5])
    assert [(row[0], *row[-2:]) for row in other_rows] == [
        *((peer_id, False, "assessed") for peer_id in (2, 3, 4)),
        (5, None, "no_peers"),
        (6, None, "unknown_station"),
        (7, None, "no_pm25"),
        (8, None, "too_few_days"),
    ]
