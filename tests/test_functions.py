"""Edge-case tests for parsing, clamping and binning expressions."""

import pyarrow as pa
import pytest

from airlens.functions import bands, cells, clock
from tests.helpers import at


def evaluate_expression(spark, expression, inputs, column="x") -> dict:
    df = spark.createDataFrame(pa.table({column: list(inputs)}))
    return dict(zip(inputs, (row[0] for row in df.select(expression).collect())))


def test_parses_numbers_and_returns_null_for_invalid_input(spark):
    numbers = {
        "7": 7,
        "+7": 7,
        " -7.50 ": -7.5,
        ".5": 0.5,
        "5.": 5,
        "1.2e2": 120,
        "1E-2": 0.01,
    }
    # Synthetic malformed values.
    invalid_values = [
        None,
        "",
        "NA",
        "NaN",
        "inf",
        "1e999",
        "1d",
        "1_0",
        "12,5",
        "0x1p3",
        "４２",
        "7\n",
        ".",
    ]
    expected = numbers | dict.fromkeys(invalid_values)
    assert (
        evaluate_expression(spark, cells.parse_numbers("array(x)")[0], expected)
        == expected
    )


def test_parse_timestamp_preserves_wall_clock_time(spark):
    valid_values = ["2025-03-09 02:30", " 2025-03-09T02:30:00 "]
    valid_values += ["2025-03-09 02:30Z", "2025-03-09T02:30+04:30"]
    # Synthetic malformed values.
    invalid_values = [
        None,
        "2025",
        "2025-03-09",
        "2025-02-29 02:30",
        "2025-03-09 24:00",
        "09-03-2025 02:30",
    ]
    expected = dict.fromkeys(valid_values, at("2025-03-09 02:30")) | dict.fromkeys(
        invalid_values
    )
    assert evaluate_expression(spark, cells.parse_timestamp("x"), expected) == expected


@pytest.mark.parametrize(
    ("measure", "expected"),
    [
        ("pm25", {-5.0: 0, 0.0: 0, 1500.0: 1500, 1800.0: 1500, None: None}),
        ("air_temp", {-20.0: -10, -3.5: -3.5, 61.0: 60}),
    ],
)
def test_clamp_preserves_nulls(spark, measure, expected):
    assert (
        evaluate_expression(spark, cells.clamp(measure), expected, measure) == expected
    )


def test_split_csv_handles_quoted_and_empty_fields(spark):
    expected = {
        "a,,c,": ["a", "", "c", ""],
        ',"b,1",""': ["", "b,1", ""],
        '"say ""hi"", twice",7': ['say ""hi"", twice', "7"],
        '"' + 'long, ""very"" ' * 5000 + '",7': ['long, ""very"" ' * 5000, "7"],
        "": [""],
    }
    assert evaluate_expression(spark, cells.split_csv("x"), expected) == expected


def test_aqi_category_lower_bound_is_inclusive(spark):
    expected = {
        0.0: "Good",
        29.99: "Good",
        30: "Satisfactory",
        60: "Moderate",
        90: "Poor",
    }
    expected |= {120: "Very Poor", 250: "Severe", -1: "Severe", None: None}
    assert evaluate_expression(spark, bands.aqi_category("x"), expected) == expected


@pytest.mark.parametrize(
    ("scheme", "expected"),
    [
        (
            bands.wind_category,
            {-1.0: "Calm (<1 m/s)", 1: "Light (1-2 m/s)", 4: "Strong (>4 m/s)"},
        ),
        (bands.wind_bin, {0.0: None, 1: "<1 m/s", 5: "3–5", 100: ">5", 101: None}),
        (bands.wind_extreme, {0.99: "Calm", 1: None, 2.99: None, 3: "Windy"}),
    ],
)
def test_wind_binning_schemes_differ_at_boundaries(spark, scheme, expected):
    assert evaluate_expression(spark, scheme("x"), [*expected, None]) == expected | {
        None: None
    }


def test_wind_sector_wraps_around_at_north(spark):
    expected = {
        0.0: "N",
        22.4: "N",
        22.5: "NE",
        337.4: "NW",
        337.5: "N",
        360: "N",
        361: None,
    }
    wind_df = spark.createDataFrame(
        pa.table({"wd": list(expected), "ws": [2.0] * len(expected)})
    )
    assert (
        dict(wind_df.select("wd", bands.wind_sector("ws", "wd")).collect()) == expected
    )


def test_hour_start_is_unaffected_by_dst_gap(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ '2025-03-09 02:45:00' AS ts")
    assert df.select(clock.hour_start("ts")).first()[0] == at("2025-03-09 02:00")
