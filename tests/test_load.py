"""Tests for loading export files into a store, checked against hand-calculated results."""

from datetime import date
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from airlens.config import EXPORT_HEADERS, REQUIRED_COLUMNS
from airlens.errors import InvalidExportError, MissingDataError
from airlens.operators import analyses
from airlens.operators.daily import daily_summary
from airlens.plans import load
from airlens.sources.exports import read_parquet_exports
from airlens.sources.store import Store
from airlens.sources.tables import TableFolder
from tests.helpers import (
    assert_same_rows,
    at,
    make_dataframe,
    make_reading,
    collect_rows,
    series,
    collect_sorted_rows,
    make_station,
    write_export,
    write_tables,
)

# Synthetic export with null markers, malformed and out-of-range values, and a duplicate row.
COLUMNS = ("ts", "pm25", "pm10", "no2", "so2", "ws")
EXPORT = [
    ("2025-01-03 22:00:00", "50", "100", "40", "8", "0"),
    ("2025-01-03 22:15:00", "70", "100", "NA", "8", "1"),
    ("2025-01-04 04:00:00", "-5", "2500", "20", "---", "3"),
    ("2025-01-04 04:15:00", "20", "200", "20", "None", "4"),
    ("2025-01-04 04:15:00", "20", "200", "20", "None", "4"),
    ("2025-02-03 10:00:00", "NA", "NA", "160", "NA", "2"),
    ("2025-02-04 10:00:00", "1800", "abc", "10", "10", "0.5"),
    ("not a date", "10", "10", "10", "10", "1"),
]


@pytest.fixture(scope="module")
def registry(spark):
    return make_dataframe(
        spark, [{"site_id": "site_1", "station_name": "Depot"}], "station_registry"
    )


@pytest.fixture(scope="module")
def raw_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("raw")
    write_export(
        folder / "x_site_1.parquet", **dict(zip(COLUMNS, map(list, zip(*EXPORT))))
    )
    return str(folder)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory, raw_folder, registry):
    root = str(tmp_path_factory.mktemp("loaded") / "store")
    report_df = load.load_exports(spark, [raw_folder], root, registry)
    return Store.open(spark, root), report_df


def stop(*_):
    raise InterruptedError


def snapshot_store(store: Store) -> list:
    return [
        collect_sorted_rows(store.stations().drop("created_at")),
        collect_sorted_rows(
            store.measurements().drop("measurement_id", "inserted_at", "load_id")
        ),
        collect_sorted_rows(store.daily_summary()),
        collect_rows(store.insights()),
    ]


def test_load_report_accounts_for_every_row(loaded):
    store, report_df = loaded
    assert collect_rows(report_df) == [("x_site_1.parquet", 1, "Depot", 8, 1, 6, 1, 4)]
    assert collect_rows(load.compute_load_totals(store, report_df))[0][:5] == (
        1,
        1,
        7,
        6,
        4,
    )


def test_daily_summary_includes_duplicate_source_rows(loaded):
    columns = [
        "avg_pm25",
        "avg_pm10",
        "readings_count",
        "aqi_category",
        "dominant_poll",
    ]
    assert collect_sorted_rows(loaded[0].daily_summary(), "summary_date", *columns) == [
        (date(2025, 1, 3), 60, 100, 2, "Moderate", "PM25"),
        (date(2025, 1, 4), 13.33, 800, 3, "Good", "PM10"),
        (date(2025, 2, 3), None, None, 0, None, "NO2"),
        (date(2025, 2, 4), 1500, None, 1, "Severe", "PM25"),
    ]


def test_insights_summarize_loaded_readings(loaded):
    assert collect_rows(loaded[0].insights()) == [
        (
            "Feb",
            1500,
            "Jan",
            32,
            "10:00",
            1500,
            "04:00",
            13.3,
            540,
            13.3,
            1,
            25,
            775,
            13.3,
            761.7,
        )
    ]


def test_analyses_of_stored_readings(loaded):
    aggregates_df = analyses.cells(loaded[0].measurements())
    expected_trend = [("2025-01", 35, 70, 4), ("2025-02", 1500, 1500, 1)]
    assert collect_rows(analyses.monthly_trend(aggregates_df)) == expected_trend
    rolling_means = collect_rows(
        analyses.rolling_7day_mean(aggregates_df), "daily_avg", "rolling_7day_avg"
    )
    assert rolling_means == [(60, 60), (10, 35), (1500, 523.33)]
    assert collect_rows(analyses.wind_category_means(aggregates_df)) == [
        ("Calm (<1 m/s)", 775, 2),
        ("Light (1-2 m/s)", 70, 1),
        ("Strong (>4 m/s)", 20, 1),
        ("Moderate (2-4 m/s)", 0, 1),
    ]


def test_load_is_idempotent(spark, loaded, raw_folder, registry):
    store, _ = loaded
    before = snapshot_store(store)
    report_df = load.load_exports(spark, [raw_folder], store.root, registry)
    assert collect_rows(report_df, "inserted", "skipped", "days_added") == [(0, 7, 0)]
    assert snapshot_store(store) == before
    assert collect_sorted_rows(store.report_table.read(), "load_id", "inserted") == [
        (1, 6),
        (2, 0),
    ]


def test_load_recovers_from_interruption_at_each_step(
    spark, tmp_path, monkeypatch, loaded, raw_folder, registry
):
    root = str(tmp_path / "store")
    for step in (
        "append_stations",
        "append_readings",
        "append_summaries",
        "write_insights",
    ):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Store, step, stop)
            load.load_exports(spark, [raw_folder], root, registry)
    load.load_exports(spark, [raw_folder], root, registry)
    assert snapshot_store(Store.open(spark, root)) == snapshot_store(loaded[0])


@pytest.mark.parametrize("copy", [False, True], ids=["in place", "copied"])
def test_late_readings_refresh_daily_summaries_of_existing_tables(
    spark, tmp_path, registry, copy
):
    existing_rows = [
        make_reading(4, f"2025-01-0{day} 10:00", 10, measurement_id=70 + day)
        for day in (1, 2, 3)
    ]
    tables_dir = write_tables(
        tmp_path / "tables",
        stations=[make_station(4, "Depot")],
        measurements=existing_rows,
    )
    root = str(tmp_path / "store")
    if copy:
        store = Store.copy_of(TableFolder(spark, tables_dir), root)
    else:
        store = Store.create(spark, root, tables_dir)
    times = ["2025-01-01 10:00", "2025-01-02 11:00", "2025-02-01 10:00"]
    path = write_export(tmp_path / "site_1.parquet", ts=times, pm25=["50"] * 3)
    late_exports = read_parquet_exports(spark, path)

    refreshed_df = load.load_and_refresh(store, late_exports, registry)

    outcomes = collect_sorted_rows(refreshed_df, "avg_pm25", "outcome")
    assert outcomes == [(10, "unchanged"), (30, "updated"), (50, "new")]
    assert_same_rows(store.daily_summary(), daily_summary(store.measurements()))
    ids = [
        row[0] for row in collect_sorted_rows(store.measurements(), "measurement_id")
    ]
    assert ids[:3] == [71, 72, 73] and len(set(ids)) == 5
    assert store.readings_of_load(1).filter("inserted_at IS NOT NULL").count() == 2


def test_rejected_csv_files_do_not_modify_store(spark, tmp_path, registry):
    header = ",".join(EXPORT_HEADERS[column] for column in REQUIRED_COLUMNS)
    file_contents = {
        "a_site_1.csv": f"{header}\n2025-01-01 10:00,1\n2025-01-01 10:00,2\n",
        "b_site_2_Partial.csv": "Timestamp\n2025-01-01 10:00\n",
        "c_site_3_Notes.txt": f"{header}\n2025-01-01 10:00,3\n",
        "d_site_4_Empty.csv": "",
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    paths = [str(tmp_path / name) for name in file_contents]
    root = str(tmp_path / "store")
    expected_rejections = [
        ("b_site_2_Partial.csv", "Partial", "missing_column", None, None, None),
        ("c_site_3_Notes.txt", "Notes", "unsupported_format", None, None, None),
        ("d_site_4_Empty.csv", "Empty", "missing_column", None, None, None),
    ]

    assert (
        collect_rows(load.load_csv_exports(spark, paths[2:3], root, registry))
        == expected_rejections[1:2]
    )
    assert not Path(root).exists()

    report_df = load.load_csv_exports(spark, paths, root, registry)
    assert collect_sorted_rows(report_df) == [
        ("a_site_1.csv", "Depot", "loaded", 2, 1, 1),
        *expected_rejections,
    ]
    store = Store.open(spark, root)
    assert collect_rows(store.stations(), "station_name") == [("Depot",)]
    assert collect_rows(store.measurements(), "ts", "pm25", "row_no") == [
        (at("2025-01-01 10:00"), 1, 1)
    ]


def test_load_writes_nothing_if_required_column_is_missing(spark, tmp_path, registry):
    path = write_export(tmp_path / "site_1.parquet", ts=["2025-01-01 10:00"], co=None)
    with pytest.raises(InvalidExportError):
        load.load_exports(spark, [path], str(tmp_path / "store"), registry)
    with pytest.raises(MissingDataError, match="no store"):
        Store.open(spark, str(tmp_path / "store"))


def test_skewed_month_is_written_as_balanced_non_overlapping_files(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = series(1, "2025-01-01", [1] * 2000) + series(2, "2025-01-01", [2] * 400)
    incoming_df = (
        make_dataframe(spark, rows)
        .selectExpr("*", "'a' AS file_name", "1L AS row_no")
        .repartition(3)
    )
    store = Store.create(spark, str(tmp_path))
    store.append_readings(incoming_df, store.next_load_id(), [date(2025, 1, 1)])
    file_stats_df = (
        store.measurements()
        .groupBy("_metadata.file_name")
        .agg(
            F.min(struct("station_id", "ts")),
            F.max(struct("station_id", "ts")),
            count("*"),
        )
    )
    sorted_ranges = sorted(row[1:] for row in file_stats_df.collect())
    assert all(row_count < 600 for _, _, row_count in sorted_ranges)
    assert all(
        previous[1] < current[0] for previous, current in pairwise(sorted_ranges)
    )


def test_interrupted_store_copy_completes_on_retry_and_preserves_lineage(
    spark, tmp_path, monkeypatch, loaded
):
    (store, _), root = loaded, str(tmp_path / "copy")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "_mark_complete", stop)
        Store.copy_of(store, root)
    assert not Store.exists(spark, root)

    copied_store = Store.copy_of(store, root)
    for read_table in (
        Store.measurements,
        Store.stations,
        Store.daily_summary,
        Store.insights,
    ):
        assert_same_rows(read_table(copied_store), read_table(store))
    assert_same_rows(copied_store.report_table.read(), store.report_table.read())
    assert copied_store.next_load_id() == store.next_load_id()
