"""Store maintenance across loads: partition pruning, compaction, audits and downstream tables."""

from datetime import date
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from airlens.config import EXPORT_HEADERS, REQUIRED_COLUMNS
from airlens.errors import BrokenStoreError, InvalidExportError, MissingDataError
from airlens.operators.daily import daily_summary
from airlens.plans import compaction, inspection, load, reports
from airlens.sources import outputs
from airlens.sources.load_log import LoadLog
from airlens.sources.parquet_table import ParquetTable
from airlens.sources.store import Store
from airlens.streaming import alerts, ingest, summaries
from airlens.streaming.following import follow_store
from tests.helpers import (
    assert_same_rows,
    at,
    make_dataframe,
    collect_rows,
    series,
    collect_sorted_rows,
    write_export,
)

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


@pytest.fixture
def store(spark, tmp_path):
    return Store.create(spark, str(tmp_path / "store"))


@pytest.fixture
def registry(spark):
    return make_dataframe(
        spark, [{"site_id": "site_1", "station_name": "Depot"}], "station_registry"
    )


def add(store: Store, start: str, values=(70,)) -> None:
    """Append one load of readings at one-minute intervals. All must fall in the month of `start`."""
    readings_df = make_dataframe(store.spark, series(1, start, values, minutes=1))
    incoming_df = readings_df.selectExpr("*", "'a' AS file_name", "1L AS row_no")
    store.append_readings(
        incoming_df, store.next_load_id(), [at(start).date().replace(day=1)]
    )


def list_partition_files(store: Store, month: date) -> list[Path]:
    return sorted(
        Path(store.reading_table.path, f"month_start={month}").glob("*.parquet")
    )


def corrupt_files(paths: list[Path]) -> None:
    for path in paths:
        path.write_text("Deliberately corrupted for the test.")


def stop(*args):
    raise InterruptedError


def test_load_log_returns_last_started_load_id(spark, tmp_path):
    log = LoadLog(spark, str(tmp_path))
    for load_id in range(1, 12):
        assert log.last_begun() == load_id - 1
        log.begin(load_id)


def test_load_reads_only_affected_month_partitions(spark, tmp_path, store, registry):
    add(store, "2025-01-05")
    (max_id,) = collect_rows(store.measurements(), "measurement_id")
    corrupt_files(list_partition_files(store, JANUARY))
    path = write_export(
        tmp_path / "site_1.parquet", ts=["2025-02-01 10:00"], pm25=["5"]
    )
    assert collect_rows(
        load.load_exports(spark, [path], store.root, registry), "inserted"
    ) == [(1,)]
    assert collect_rows(store.measurements([FEBRUARY]), "measurement_id") > [max_id]


def test_compaction_preserves_rows_and_respects_target_file_size(store):
    noise = np.random.default_rng(1).uniform(0, 99, 1400)
    for day in range(1, 9):
        add(store, f"2025-01-0{day}", noise + day)
    add(store, "2025-02-01")
    rows_before = store.measurements().toArrow()
    february_files = list_partition_files(store, FEBRUARY)
    target_bytes = 5 * max(
        path.stat().st_size for path in list_partition_files(store, JANUARY)
    )

    report_df = compaction.compact_store(store, target_bytes)

    counts = collect_sorted_rows(
        report_df, "month", "readings", "files_before", "files_after"
    )
    assert counts == [("2025-01", 11_200, 8, 2), ("2025-02", 1, 1, 1)]
    assert_same_rows(store.measurements(), rows_before)
    compacted_files = list_partition_files(store, JANUARY)
    compaction.compact_store(store, target_bytes)
    assert (
        list_partition_files(store, JANUARY),
        list_partition_files(store, FEBRUARY),
    ) == (compacted_files, february_files)


def test_compaction_detects_row_loss_and_recovers_on_retry(store, monkeypatch):
    add(store, "2025-01-01")
    add(store, "2025-01-02")
    rows_before = store.measurements().toArrow()
    with monkeypatch.context() as patch, pytest.raises(BrokenStoreError):
        patch.setattr(
            ParquetTable, "_arrange_in", lambda table, df, counts: df.limit(1)
        )
        compaction.compact_store(store)
    compaction.compact_store(store)
    assert_same_rows(store.measurements(), rows_before)
    assert len(list_partition_files(store, JANUARY)) == 1


def test_watch_folder_compacts_small_files_and_retracts_superseded_alert(
    spark, tmp_path, store, registry, monkeypatch
):
    monkeypatch.setattr(compaction, "SMALL_FILES_TOLERATED", 1)
    raw_dir = tmp_path / "raw"
    output_dir = str(tmp_path / "live")
    alerts_per_run = []
    refresh = alerts.bootstrap_alerts(store, output_dir)
    for prefix, ts, pm25 in [
        ("b", "10:00", "90"),
        ("c", "11:00", 80.0),
        ("a", "10:00", "20"),
    ]:
        write_export(
            raw_dir / f"{prefix}_site_1.parquet", ts=[f"2025-01-01 {ts}"], pm25=[pm25]
        )
        checkpoint_dir = str(tmp_path / "progress")
        ingest.watch_folder(
            str(raw_dir), store, registry, checkpoint_dir, refresh=refresh
        ).awaitTermination()
        alerts_per_run.append(
            collect_sorted_rows(
                alerts.read_active_alerts(spark, output_dir), "mean_value"
            )
        )
        assert len(list_partition_files(store, JANUARY)) == 1
    assert alerts_per_run == [[(90,)], [(80,), (90,)], [(80,)]]


def test_follow_store_counts_interrupted_and_compacted_loads_exactly_once(
    spark, tmp_path, store, monkeypatch
):
    output_dir = str(tmp_path / "live")
    checkpoint_dir = str(tmp_path / "progress")
    refresh = partial(summaries.refresh_daily_summary, folder=output_dir)
    add(store, "2025-01-01 10:00", [10])
    follow_store(store, refresh, checkpoint_dir).awaitTermination()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(LoadLog, "finish", stop)
        add(store, "2025-02-01 10:00", [50])
    add(store, "2025-01-01 11:00", [30])
    compaction.compact_table(store.reading_table)
    follow_store(store, refresh, checkpoint_dir).awaitTermination()
    summary_df = summaries.read_daily_summary(spark, output_dir)
    assert collect_sorted_rows(summary_df, "avg_pm25", "readings_count") == [
        (20, 2),
        (50, 1),
    ]
    assert store.measurements().select("measurement_id").distinct().count() == 3


def test_rollup_reports_do_not_read_measurement_files(spark, tmp_path, store):
    add(store, "2025-01-01 23:59", [61.25, 29.25])
    store.append_summaries(daily_summary(store.measurements()))
    corrupt_files(list_partition_files(store, JANUARY))
    digest_df = reports.write_rollup_reports(store, str(tmp_path / "out"))
    assert collect_rows(digest_df) == [
        (1, "2025-01", None, 2, 1, 1, 0, 1, 0, 0, 0, 45.2, JANUARY, 61.25)
    ]
    assert set(outputs.read_insights(spark, str(tmp_path / "out")).first()) == {None}


def test_folder_audit_matches_subsequent_load(spark, tmp_path, store, registry):
    raw_dir = tmp_path / "raw"
    output_dir = str(tmp_path / "audit")
    initial_export = write_export(
        tmp_path / "site_1.parquet", ts=["2025-01-01 10:00"], pm25=["5"]
    )
    load.load_exports(spark, [initial_export], store.root, registry)
    timestamps = pa.array([at("2025-01-01 11:00"), at("2025-01-01 11:00:00.5")])
    write_export(raw_dir / "b_site_1.parquet", ts=timestamps, pm25=[1.0, 2000.0])
    header = ",".join(
        ["Remarks", *(EXPORT_HEADERS[column] for column in REQUIRED_COLUMNS)]
    )
    records = ['"a\nb",2025-01-01 10:00,6', ",never,7", ",2025-01-01 11:00,1d"]
    (raw_dir / "a_site_1.csv").write_text(
        "\n".join([header, *records]), encoding="utf-8"
    )

    assert collect_sorted_rows(
        inspection.audit_files([str(raw_dir)], registry, store, output_dir)
    ) == [
        ("a_site_1.csv", "Depot", 3, 1, 1, 0, 1, 1, 1, 0, 1),
        ("b_site_1.parquet", "Depot", 2, 0, 0, 1, 1, 2, 0, 1, 0),
    ]
    quarantined_df = spark.read.parquet(f"{output_dir}/quarantine").filter(
        "file_name LIKE '%.csv'"
    )
    assert collect_sorted_rows(quarantined_df, "row_no", "pm25") == [(1, "6"), (2, "7")]
    report_df = load.load_exports(
        spark, [str(raw_dir)], store.root, registry, csv_in_folders=True
    )
    assert collect_rows(report_df, "inserted") == [(1,), (1,)]


def test_audit_raises_on_empty_folder_or_missing_required_column(
    tmp_path, store, registry
):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    run_audit = partial(
        inspection.audit_files, [str(raw_dir)], registry, store, str(tmp_path / "audit")
    )
    with pytest.raises(MissingDataError, match="exports in"):
        run_audit()
    (raw_dir / "a.csv").write_text("Timestamp\n")
    with pytest.raises(InvalidExportError, match="a.csv lacks a required column"):
        run_audit()
