"""Streaming results must match batch results regardless of arrival order, batching and restarts."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from airlens.config import MEASURES
from airlens.operators.daily import daily_summary
from airlens.queries.definitions import load_sql_definition
from airlens.sources import outputs
from airlens.sources.store import Store
from airlens.sources.tables import TableFolder
from airlens.streaming import alerts, ingest, runner, spells, status, summaries
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    at,
    make_reading,
    collect_rows,
    run_sql,
    series,
)


class LandingTable:
    """A Parquet source table that receives new files while a stream reads it."""

    def __init__(self, spark, folder: Path, table: str):
        self.tables = TableFolder(spark, str(folder))
        self.table = table
        self.folder = folder / f"{table}.parquet"
        self.output = str(folder / "output")
        self.checkpoint = str(folder / "checkpoint")
        self.folder.mkdir()

    def add(self, arrow_table) -> None:
        """Add a file atomically, with a modification time 30 days before the previous file's."""
        file_index = len(list(self.folder.iterdir()))
        temp_path = self.folder / ".draft"
        pq.write_table(arrow_table, temp_path)
        mtime = (datetime.now() - file_index * timedelta(days=30)).timestamp()
        os.utime(temp_path, (mtime, mtime))
        temp_path.rename(self.folder / f"{file_index}.parquet")

    def stream(self):
        return runner.read_stream(self.tables, self.table)


def stream_in_thirds_with_replay(
    landing: LandingTable, source_dir: str, start_query, module, monkeypatch
) -> None:
    """Stream a table in three runs, failing the second after its write to force a replay."""

    def start_failing_query(stream_df, output_mode, write_batch, *args):
        def write_then_fail(batch_df):
            write_batch(batch_df)
            raise InterruptedError("died after writing")

        return runner.start(stream_df, output_mode, write_then_fail, *args)

    source_table = pq.read_table(f"{source_dir}/{landing.table}.parquet")
    for chunk_index in range(3):
        landing.add(source_table[chunk_index::3])
        if chunk_index == 1:
            with monkeypatch.context() as patch:
                patch.setattr(module, "start", start_failing_query)
                with pytest.raises(StreamingQueryException, match="died after writing"):
                    start_query().awaitTermination()
        start_query().awaitTermination()


@pytest.mark.parametrize(
    ("module", "keep", "read", "statement"),
    [
        (
            summaries,
            summaries.keep_daily_summary,
            summaries.read_daily_summary,
            "daily_summary",
        ),
        (summaries, summaries.keep_insights, outputs.read_insights, "insights"),
        (alerts, alerts.keep_alerts, alerts.read_active_alerts, "hourly_alerts"),
        (
            status,
            status.keep_station_status,
            status.read_station_status,
            "station_status",
        ),
        (spells, spells.keep_spells, spells.read_spells, "pollution_spells"),
    ],
    ids=["summary", "insights", "alerts", "status", "spells"],
)
def test_streaming_tables_match_batch_sql(
    spark, tmp_path, monkeypatch, awkward_dir, module, keep, read, statement
):
    landing = LandingTable(spark, tmp_path, "measurements")
    options = {"tables": TableFolder(spark, awkward_dir)} if module is alerts else {}

    def start_query():
        return keep(landing.stream(), landing.output, landing.checkpoint, **options)

    stream_in_thirds_with_replay(landing, awkward_dir, start_query, module, monkeypatch)
    assert_same_rows(
        read(spark, landing.output),
        run_sql(awkward_dir, load_sql_definition(statement)),
    )


def test_streaming_ingest_matches_batch_load(spark, tmp_path, monkeypatch, awkward_dir):
    landing = LandingTable(spark, tmp_path, "export_rows")
    store = Store.create(spark, landing.output, awkward_dir)
    registry = TableFolder(spark, awkward_dir).station_registry()

    def start_query():
        return ingest.start_ingest_stream(
            landing.stream(),
            store,
            registry,
            landing.checkpoint,
            refresh_summaries=True,
        )

    stream_in_thirds_with_replay(landing, awkward_dir, start_query, ingest, monkeypatch)

    ingested_df = store.reading_table.read().join(store.stations(), "station_id")
    expected_readings = run_sql(awkward_dir, load_sql_definition("streamed_readings"))
    assert_same_rows(
        ingested_df.select("station_name", "ts", *MEASURES), expected_readings
    )
    assert_same_rows(store.daily_summary(), daily_summary(store.measurements()))
    assert (
        store.measurements()
        .groupBy("measurement_id")
        .count()
        .where("count > 1")
        .isEmpty()
    )
    expected_audit = run_sql(
        awkward_dir, load_sql_definition("ingest_audit")
    ).to_pandas()
    assert (
        ingest.read_audit(store).toPandas().dropped.sum()
        == expected_audit.dropped.sum()
    )


def test_late_reading_retracts_alert(spark, tmp_path, empty_dir):
    landing = LandingTable(spark, tmp_path, "measurements")
    tables = TableFolder(spark, empty_dir)
    active_alert_counts = []
    for row in (
        make_reading(1, "2025-01-01 10:00", 60.1),
        make_reading(1, "2025-01-01 10:59", 59.9),
    ):
        landing.add(make_arrow_table("measurements", [row]))
        readings_df = landing.stream()
        query = alerts.keep_alerts(
            readings_df, landing.output, landing.checkpoint, tables=tables
        )
        query.awaitTermination()
        active_alert_counts.append(
            alerts.read_active_alerts(spark, landing.output).count()
        )
    assert active_alert_counts == [1, 0]
    assert (
        "RocksDBStateStoreProvider"
        in Path(landing.checkpoint, "offsets", "0").read_text()
    )


def test_running_stream_merges_spells_across_year_boundary(spark, tmp_path):
    landing = LandingTable(spark, tmp_path, "measurements")
    query = spells.keep_spells(
        landing.stream(), landing.output, landing.checkpoint, "1 second"
    )
    try:
        for timestamps in (
            ["2024-12-31 23:30", "2025-01-01 01:30"],
            ["2025-01-01 00:30"],
        ):
            landing.add(
                make_arrow_table(
                    "measurements", [make_reading(1, ts, 70) for ts in timestamps]
                )
            )
            query.processAllAvailable()
    finally:
        query.stop()
    merged_spell = (1, at("2024-12-31 23:30"), at("2025-01-01 01:30"), 3, 70, 70)
    assert collect_rows(spells.read_spells(spark, landing.output)) == [merged_spell]


def test_late_reading_extends_multi_month_spell(spark, tmp_path):
    landing = LandingTable(spark, tmp_path, "measurements")
    june_partition = Path(landing.output, "spells", "month_start=2025-06-01")
    long_spell = series(1, "2025-01-31 23:00", [70] * 700, 60)
    june_files_per_run = []
    for rows in (
        [*long_spell, make_reading(1, "2025-06-01", 70)],
        [make_reading(1, "2025-01-31 22:00", 70)],
    ):
        landing.add(make_arrow_table("measurements", rows))
        spells.keep_spells(
            landing.stream(), landing.output, landing.checkpoint
        ).awaitTermination()
        june_files_per_run.append(sorted(june_partition.rglob("*.parquet")))
    assert sorted(
        collect_rows(spells.read_spells(spark, landing.output), "readings")
    ) == [(1,), (701,)]
    assert june_files_per_run[0] == june_files_per_run[1]


@pytest.mark.parametrize(
    "keep", [summaries.keep_daily_summary, alerts.keep_alerts, spells.keep_spells]
)
def test_late_reading_rewrites_one_file_in_month_partition(
    spark, tmp_path, empty_dir, keep
):
    landing = LandingTable(spark, tmp_path, "measurements")
    files_per_run = []
    options = (
        {"tables": TableFolder(spark, empty_dir)} if keep is alerts.keep_alerts else {}
    )
    march_readings = [make_reading(i, f"2025-03-0{i} 10:00", 70) for i in range(1, 7)]
    for rows in (march_readings, [make_reading(1, "2025-03-01 10:15", 90)]):
        landing.add(make_arrow_table("measurements", rows))
        keep(
            landing.stream(), landing.output, landing.checkpoint, **options
        ).awaitTermination()
        files_per_run.append(set(Path(landing.output).rglob("*.parquet")))
    files_before, files_after = files_per_run
    assert (
        len(files_before) > 3
        and len(files_before - files_after) == len(files_after - files_before) == 1
    )
