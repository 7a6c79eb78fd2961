"""Test report behaviour that unordered row comparisons miss: ordering, side outputs and reruns."""

import json

import pytest

from airlens import schemas
from airlens.errors import MissingDataError
from airlens.operators import analyses, daily, insights
from airlens.plans import reports
from airlens.queries import analyses as analysis_queries
from airlens.queries import loading as loading_queries
from airlens.queries import search as search_queries
from airlens.queries.definitions import load_sql_definition
from airlens.sources import outputs
from airlens.sources.store import Store
from airlens.sources.tables import TableFolder
from tests.helpers import (
    assert_same_rows,
    make_dataframe,
    make_reading,
    collect_rows,
    run_sql,
    series,
    collect_sorted_rows,
)


@pytest.mark.parametrize(
    ("query", "column", "descending"),
    [
        (analysis_queries.monthly_trend, "month", False),
        (analysis_queries.hourly_pollutant_pattern, "hour_of_day", False),
        (analysis_queries.paired_hourly_means, "hour", False),
        (analysis_queries.monthly_missing_audit, "month", False),
        (analysis_queries.rolling_7day_mean, "day", False),
        (analysis_queries.top_exceedance_days, "daily_avg_pm25", True),
        (analysis_queries.wind_category_means, "avg_pm25", True),
        (analysis_queries.category_share, "days", True),
        (loading_queries.read_stored_readings, "ts", False),
        (search_queries.resample_hourly, "ts", False),
    ],
)
def test_results_are_sorted(spark, awkward_dir, query, column, descending):
    values = [row[column] for row in query(spark, awkward_dir).collect()]
    sorted_non_null = sorted(
        (value for value in values if value is not None), reverse=descending
    )
    assert (
        len(sorted_non_null) > 1 and values[: len(sorted_non_null)] == sorted_non_null
    )


def test_standard_analyses_are_written_and_overwritten_on_rerun(
    spark, tmp_path, awkward_dir
):
    store = Store.create(spark, str(tmp_path / "store"), awkward_dir)
    first_run, second_run = (
        collect_rows(reports.write_standard_analyses(store, str(tmp_path)))
        for _ in range(2)
    )
    assert first_run == second_run
    for _, name, _ in second_run:
        actual = spark.read.parquet(str(tmp_path / name))
        assert_same_rows(actual, run_sql(awkward_dir, load_sql_definition(name)))
    station_count_sql = (
        "SELECT count(DISTINCT station_name) FROM daily_summary NATURAL JOIN stations"
    )
    assert spark.sql(station_count_sql).first()[0] == 8


def test_overview_page_raises_when_tables_are_missing(spark, tmp_path):
    with pytest.raises(MissingDataError, match="no measurements table"):
        reports.write_overview_page(TableFolder(spark, str(tmp_path)), str(tmp_path))


def test_insights_are_written_as_single_json_object_with_all_fields(
    spark, tmp_path, awkward_dir, empty_dir
):
    assert collect_rows(outputs.read_insights(spark, str(tmp_path))) == [(None,) * 15]
    for tables_dir in (awkward_dir, empty_dir):
        reports.publish_insights(TableFolder(spark, tables_dir), str(tmp_path))
    (file,) = (tmp_path / outputs.INSIGHTS_NAME).glob("*.json")
    assert list(json.loads(file.read_text())) == schemas.INSIGHTS.names


def test_daily_aqi_category_is_assigned_before_rounding(spark):
    station_values = [[29.996], [0.125], [0.135], [59.9, 60.0, 60.1]]
    rows = [
        row
        for i, values in enumerate(station_values)
        for row in series(i, "2025-01-01", values)
    ]
    summary = daily.daily_summary(make_dataframe(spark, rows))
    assert collect_sorted_rows(summary, "station_id", "avg_pm25", "aqi_category") == [
        (0, 30, "Good"),
        (1, 0.12, "Good"),
        (2, 0.14, "Good"),
        (3, 60, "Moderate"),
    ]


def test_dominant_pollutant_ties_resolve_in_priority_order(spark):
    rows = [
        make_reading(1, "2025-01-01", 0.66, pm10=1.1, no2=0.88, so2=0.88),
        make_reading(2, "2025-01-01", pm10=0.7, no2=0.56, so2=0.56),
        make_reading(3, "2025-01-01", co=50, ozone=600),
    ]
    summary = daily.daily_summary(make_dataframe(spark, rows))
    dominant = collect_sorted_rows(summary, "station_id", "dominant_poll")
    assert dominant == [(1, "PM25"), (2, "PM10"), (3, None)]


def test_exceedance_that_rounds_to_limit_is_counted_but_not_listed(spark):
    readings = make_dataframe(spark, [make_reading(1, "2025-01-01", 60.004)])
    assert collect_rows(insights.insights(readings), "naaqs_exceed_days") == [(1,)]
    assert analyses.top_exceedance_days(daily.daily_summary(readings)).isEmpty()


def test_month_and_hour_ties_resolve_to_earliest(spark):
    rows = series(1, "2025-03-31 05:00", [0.1] * 100) + [
        make_reading(1, "2025-01-01 03:00")
    ]
    result = insights.insights(make_dataframe(spark, rows))
    extremes = collect_rows(
        result, "worst_month", "best_month", "worst_hour", "best_hour"
    )
    assert extremes == [("Mar", "Mar", "00:00", "00:00")]


def test_differences_and_rolling_means_round_as_exact_decimals(spark):
    wind_readings = [
        make_reading(1, "2025-01-01", 60.45, ws=0),
        make_reading(2, "2025-01-01", 60.2, ws=3),
    ]
    assert collect_rows(
        insights.insights(make_dataframe(spark, wind_readings)), "wind_lift"
    ) == [(0.2,)]
    aggregates = analyses.cells(
        make_dataframe(spark, series(1, "2025-01-01", [2.01, 0], minutes=1440))
    )
    assert collect_rows(analyses.rolling_7day_mean(aggregates), "rolling_7day_avg") == [
        (2.01,),
        (1.01,),
    ]
