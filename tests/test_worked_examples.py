"""Tests for reports on a two-station network against hand-calculated expected values."""

from datetime import date

import pytest

from airlens.operators.daily import daily_summary, find_stale_summaries
from airlens.queries import network, quality
from tests.helpers import (
    make_dataframe,
    make_reading,
    collect_sorted_rows,
    make_station,
    write_tables,
)

# The 4th of January 2025 is a Saturday. The other two dates are Mondays.
READINGS = [
    make_reading(1, "2024-01-08 08:00", 40, pm10=30, ws=0.1, wd=0),
    make_reading(1, "2025-01-04 08:00", 20, pm10=120, ws=4, wd=90),
    make_reading(
        1, "2025-01-06 08:00", 70, pm10=100, ws=4, wd=95, nitric_oxide=0, no2=0, nox=9
    ),
    make_reading(
        1,
        "2025-01-06 20:00",
        90,
        pm10=110,
        ws=1.5,
        wd=180,
        nitric_oxide=0,
        no2=0,
        nox=1,
    ),
    make_reading(2, "2025-01-06 20:00", 100),
]


@pytest.fixture(scope="module")
def answer(spark, tmp_path_factory):
    stations = [make_station(1, "Mill"), make_station(2, "Quay", city="Eskwick")]
    data_dir = write_tables(
        tmp_path_factory.mktemp("tiny"), measurements=READINGS, stations=stations
    )
    return lambda query, *columns: collect_sorted_rows(query(spark, data_dir), *columns)


def test_network_rollup(answer):
    columns = (
        "month level station_count readings avg_pm25 peak_pm25 readings_above".split()
    )
    assert answer(network.network_rollup, *columns)[4:] == [
        ("2025-01", "city", 1, 1, 100, 100, 1),
        ("2025-01", "city", 1, 3, 60, 90, 2),
        ("2025-01", "network", 2, 4, 70, 100, 3),
        ("2025-01", "state", 2, 4, 70, 100, 3),
        ("2025-01", "station", 1, 1, 100, 100, 1),
        ("2025-01", "station", 1, 3, 60, 90, 2),
    ]


def test_year_over_year_change(answer):
    assert answer(network.year_over_year_change) == [
        (1, "2024-01", 40, None, None),
        (1, "2025-01", 60, 40, 50),
        (2, "2025-01", 100, None, None),
    ]


def test_pollution_rose(answer):
    assert answer(network.pollution_rose) == [
        (1, "Calm", 1, 40, 25, 0),
        (1, "E", 2, 45, 50, 50),
        (1, "S", 1, 90, 25, 100),
    ]


def test_annual_compliance(answer):
    compliance_rows = [
        row[2:]
        for row in answer(network.station_annual_compliance)
        if row[:2] == (1, 2025)
    ]
    assert compliance_rows == [
        ("no2", 80, 1, 0, 0, 0, 0),
        ("pm10", 100, 2, 2, 100, 112.5, 120),
        ("pm25", 60, 2, 1, 50, 50, 80),
    ]


def test_dominant_pollutant_share(answer):
    columns = "city month dominant_poll share_pct".split()
    assert answer(network.dominant_pollutant_share, *columns) == [
        ("Eskwick", "2025-01", "PM25", 100),
        ("Velmora", "2024-01", "PM25", 100),
        ("Velmora", "2025-01", "PM10", 50),
        ("Velmora", "2025-01", "PM25", 50),
    ]


def test_analyser_consistency(answer):
    assert answer(quality.analyser_consistency) == [
        (1, "2024-01", 1, 1, 0, 0),
        (1, "2025-01", 3, 0, 2, 1),
        (2, "2025-01", 0, 0, 0, 0),
    ]


def test_stale_summaries(spark):
    stale_df = find_stale_summaries(
        daily_summary(make_dataframe(spark, READINGS[:3])),
        make_dataframe(spark, READINGS),
    )
    assert collect_sorted_rows(stale_df) == [
        (1, date(2025, 1, 6), 1, 2, 70, 80, "Moderate", "Moderate"),
        (2, date(2025, 1, 6), None, 1, None, 100, None, "Poor"),
    ]


def test_correlation_does_not_overflow_on_large_values(spark, tmp_path):
    values = [(1, 2, 1e160), (2, 4, 5), (3, 6, 7)]
    rows = [make_reading(1, f"2025-01-0{x}", x, pm10=y, nox=z) for x, y, z in values]
    correlations_df = network.measure_correlations(
        spark, write_tables(tmp_path, measurements=rows)
    )
    coefficients = [
        r
        for (r,) in collect_sorted_rows(
            correlations_df.filter("readings > 0"), "correlation"
        )
    ]
    assert coefficients == pytest.approx([-(3**0.5) / 2, -(3**0.5) / 2, 1])
