"""Load exports into the store.

Each step is idempotent: it inserts only the rows missing from its target table, based solely on the
exports and that table. Rerunning a load interrupted at any point therefore produces the same store
as an uninterrupted run. Only one load may write to a store at a time.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from airlens.cluster.concurrency import run_concurrently
from airlens.cluster.scratch import Scratch, materialize
from airlens.config import DEFAULT_NETWORK, NetworkConfig
from airlens.functions.bands import first_matching_label
from airlens.operators import cleaning, loading
from airlens.operators.daily import daily_summary
from airlens.operators.export_audit import build_audit_from_daily_summaries
from airlens.operators.insights import insights
from airlens.operators.joins import (
    broadcast_if_small,
    join_lookup_table,
    combine_single_rows,
    union_by_name,
)
from airlens.operators.stations import build_new_stations, resolve_stations
from airlens.schemas import SUMMARY_KEY
from airlens.sources.exports import Exports, read_csv_exports, read_named_exports
from airlens.sources.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AppendResult:
    """The rows appended to a table, with inserted and skipped row counts."""

    rows: DataFrame
    inserted: int
    skipped: int


def _build_append_result(label: str, rows: DataFrame, input_count: int) -> AppendResult:
    inserted = rows.count()
    log.info("%s: %d inserted, %d skipped.", label, inserted, input_count - inserted)
    return AppendResult(rows, inserted, input_count - inserted)


def _register_new_stations(
    store: Store, resolved: DataFrame, network: NetworkConfig, scratch: Scratch
) -> DataFrame:
    """Insert any new stations and return the ``file_name`` to ``station_name`` mapping."""
    file_stations = scratch.materialize(resolved)
    new_stations = build_new_stations(file_stations, store.stations(), network, scratch)
    if not new_stations.isEmpty():
        # A single file is committed atomically, so a rerun assigns the same IDs.
        store.append_stations(new_stations.repartition(1))
    return file_stations.select("file_name", "station_name")


def register_stations(
    store: Store,
    exports: Exports,
    registry: DataFrame,
    network: NetworkConfig = DEFAULT_NETWORK,
) -> DataFrame:
    """Insert the exports' new stations, matched by name. Return all stations with ``is_new``."""
    existing_stations = store.stations().selectExpr("station_id", "false AS is_new")
    with Scratch(store.spark) as scratch:
        _register_new_stations(
            store, resolve_stations(exports.files, registry, network), network, scratch
        )
    return (
        store.stations()
        .join(existing_stations, "station_id", "left")
        .fillna({"is_new": True})
    )


class Load:
    """The steps for loading one batch of exports. Create instances with ``begin_load``.

    ``readings`` holds the batch's cleaned readings with their ``station_id``, including duplicates.
    """

    def __init__(
        self,
        store: Store,
        files: DataFrame,
        rows: DataFrame,
        days: DataFrame,
        scratch: Scratch,
    ):
        self.store = store
        self.id = store.next_load_id()
        self.scratch = scratch
        station_ids = files.select("file_name", "station_id")
        self.readings = join_lookup_table(
            cleaning.drop_null_timestamps(rows), station_ids, "file_name", "row_no"
        )
        self._files = files
        self._days = days
        self._dated = join_lookup_table(
            days.dropna(subset="summary_date"), station_ids, "file_name", "summary_date"
        )
        self.footprint = loading.Footprint.of_days(self._dated)

    def audit(self) -> DataFrame:
        """Count each file's total rows, rows dropped for invalid timestamps and rows with PM2.5."""
        return build_audit_from_daily_summaries(self._days)

    def stored_nearby(self) -> DataFrame:
        """Return the currently stored readings covering at least this load's station-days."""
        return self.footprint.narrow(self.store.measurements(self.footprint.months))

    def append_readings(
        self, stream_id: str | None = None, replacements: DataFrame | None = None
    ) -> AppendResult:
        """Append the first reading for each station and timestamp that is not already stored.

        A stream passes its ``stream_id`` and may pass ``replacements`` for its earlier readings.
        """
        new_readings = loading.find_new_readings(self.readings, self.stored_nearby())
        months = self.footprint.months
        inserted_rows = self.store.append_readings(
            new_readings, self.id, months, stream_id, replacements
        )
        return _build_append_result(
            "Readings", inserted_rows, self.footprint.reading_count
        )

    def append_summaries(self) -> AppendResult:
        """Append the first per-file daily summary for each station-day that has none stored."""
        result = self._new_summaries()
        self.store.append_summaries(result.rows)
        return result

    def refresh_summaries(self) -> DataFrame:
        """Recompute the affected daily summaries from all stored readings and upsert them.

        Call after ``append_readings``. Returns those summaries, each with its ``outcome``: new,
        updated or unchanged.
        """
        stored_readings = self.stored_nearby().withColumn(
            "fresh", expr(f"load_id <=> {self.id}")
        )
        outcome = first_matching_label(
            {"new": "every(fresh)", "updated": "any(fresh)", "unchanged": "true"}
        )
        summaries = daily_summary(stored_readings, outcome=outcome)
        affected = summaries.join(
            broadcast_if_small(self.footprint.days), SUMMARY_KEY, "left_semi"
        )
        refreshed = self.scratch.materialize(affected)
        self.store.merge_summaries(refreshed)
        return refreshed

    def publish_insights(self) -> None:
        """Overwrite the store's insights record with one computed from this load's readings."""
        self.store.write_insights(insights(self.readings))

    def run(self) -> DataFrame:
        """Write readings, summaries and insights, and return a report with one row per file."""
        spark = self.store.spark
        reading_result, summary_result = run_concurrently(
            spark, self.append_readings, self._new_summaries
        )
        run_concurrently(
            spark,
            lambda: self.store.append_summaries(summary_result.rows),
            self.publish_insights,
        )
        return self._report(reading_result, summary_result)

    def _new_summaries(self) -> AppendResult:
        incoming = self._dated
        table = self.store.summaries()
        existing = table.read(table.folders_named(self.footprint.months))
        new_summaries = materialize(loading.find_new_summaries(incoming, existing))
        return _build_append_result(
            "Daily summaries", new_summaries, self.footprint.day_count
        )

    def _report(self, reading_result: AppendResult, days: AppendResult) -> DataFrame:
        counts = union_by_name(
            self.audit().select("file_name", "raw_rows", "dropped"),
            reading_result.rows.selectExpr("file_name", "1 AS inserted"),
            days.rows.selectExpr("file_name", "1 AS days_added"),
        )
        totals = counts.groupBy("file_name").agg(
            *(F.sum(c).alias(c) for c in counts.columns[1:])
        )
        report = self._files.join(totals, "file_name", "left").fillna(0)
        table = self.store.report_table.partition(self.id)
        table.append(
            report.withColumn("skipped", expr("raw_rows - dropped - inserted"))
        )
        return table.read()


@contextmanager
def begin_load(
    store: Store,
    exports: Exports,
    registry: DataFrame,
    network: NetworkConfig = DEFAULT_NETWORK,
) -> Iterator[Load]:
    """Register stations, clean the rows and yield a ``Load``. Drops scratch tables on exit."""
    store.reading_table.recover()
    with Scratch(store.spark) as scratch:

        def assign_station_ids() -> DataFrame:
            resolved = resolve_stations(exports.files, registry, network)
            file_stations = _register_new_stations(store, resolved, network, scratch)
            station_ids = store.stations().select("station_name", "station_id")
            return scratch.materialize(file_stations.join(station_ids, "station_name"))

        def parse_exports() -> tuple[DataFrame, DataFrame]:
            """Return the cleaned rows and their summaries by file and date.

            The rows are materialized because parsing costs more than all later passes. The
            summaries are reused for the footprint, the audit and the daily summary table.
            """
            rows = scratch.materialize(cleaning.clamp_readings(exports.rows))
            summaries = daily_summary(rows, ["file_name"], row_count=count("*"))
            return rows, scratch.materialize(summaries)

        files, parsed = run_concurrently(store.spark, assign_station_ids, parse_exports)
        yield Load(store, files, *parsed, scratch)


def load_exports(
    spark: SparkSession,
    paths: Sequence[str],
    store_root: str,
    registry: DataFrame,
    network: NetworkConfig = DEFAULT_NETWORK,
    csv_in_folders: bool = False,
) -> DataFrame:
    """Load a raw folder or individual files, and return a report with one row per file.

    The store is created if needed. Nothing is written if there are no exports or if one is missing
    a required column. Only Parquet files are loaded from folders unless ``csv_in_folders`` is set.
    """
    with Scratch(spark) as scratch:
        time_formats = network.time_formats
        materialize_fn = scratch.materialize
        exports = read_named_exports(
            spark, paths, time_formats, csv_in_folders, materialize_fn
        )
        store = Store.open(spark, store_root, create=True)
        with begin_load(store, exports, registry, network) as load:
            return load.run()


def load_csv_exports(
    spark: SparkSession,
    paths: Sequence[str],
    store_root: str,
    registry: DataFrame,
    network: NetworkConfig = DEFAULT_NETWORK,
) -> DataFrame:
    """Load the valid CSV files in ``paths`` and return a report covering every file.

    Rejected files do not affect the store and have null counts.
    """
    with Scratch(spark) as scratch:
        exports, statuses = read_csv_exports(
            spark, paths, network.time_formats, scratch.materialize
        )
        statuses = materialize(statuses)
        counts = statuses.limit(0).selectExpr(
            "file_name", "0L AS inserted", "0L AS skipped"
        )
        if not exports.files.isEmpty():
            store = Store.open(spark, store_root, create=True)
            with begin_load(store, exports, registry, network) as load:
                counts = load.run().select(counts.columns)
    report = resolve_stations(statuses, registry, network).join(
        counts, "file_name", "left"
    )
    extracted = expr("inserted + skipped AS extracted")
    return report.select(
        "file_name", "station_name", "status", extracted, "inserted", "skipped"
    )


def load_and_refresh(
    store: Store,
    exports: Exports,
    registry: DataFrame,
    network: NetworkConfig = DEFAULT_NETWORK,
) -> DataFrame:
    """Append new readings, then refresh the summary of each affected station-day."""
    with begin_load(store, exports, registry, network) as load:
        run_concurrently(store.spark, load.append_readings, store.summaries)
        return materialize(load.refresh_summaries())


def compute_load_totals(store: Store, report: DataFrame) -> DataFrame:
    """Return one row with the load's file and row counts, the store's row counts and insights."""
    return combine_single_rows(
        report.selectExpr("count(*) AS file_count"),
        store.stations().selectExpr("count(*) AS station_count"),
        report.selectExpr("zeroifnull(sum(raw_rows - dropped)) AS total_rows"),
        store.measurements().selectExpr("count(*) AS stored_readings"),
        store.daily_summary().selectExpr("count(*) AS stored_days"),
        store.insights(),
    )


def store_inventory(store: Store) -> DataFrame:
    """Return the reading count, time range and summary counts for each station with readings."""
    reading_stats = (
        store.measurements()
        .groupBy("station_id")
        .agg(
            count("*").alias("readings"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    summary_stats = (
        store.daily_summary()
        .groupBy("station_id")
        .agg(
            count("*").alias("summary_days"),
            F.sum("readings_count").alias("summarised_readings"),
        )
    )
    station_names = store.stations().select("station_id", "station_name")
    return (
        station_names.join(reading_stats, "station_id", "right")
        .join(summary_stats, "station_id", "left")
        .fillna(0)
    )
