"""The store: stations, readings, daily summaries and the insights record, under one directory.

::

    store.json                         store marker, containing the history path
    stations/
    measurements/month_start=<date>/   sorted by station and timestamp
    daily_summary/month_start=<date>/
    load_log/                          the months affected by each load
    load_reports/load_id=<n>/          per-file statistics for each load
    insights.json/

A store may extend a *history*: existing ``stations`` and ``measurements`` tables that are read in
place and never modified, so no data has to be copied.
"""

import json
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    localtimestamp,
    monotonically_increasing_id,
    when,
)

from airlens import schemas
from airlens.cluster import files
from airlens.errors import AirlensError, MissingDataError
from airlens.functions import clock
from airlens.operators.daily import daily_summary
from airlens.operators.joins import union_by_name
from airlens.schemas import DATE, LONG, READING_KEY, SUMMARY_KEY, TEXT
from airlens.sources import outputs
from airlens.sources.load_log import INHERITED_LOAD_ID, LoadLogEntry, LoadLog
from airlens.sources.parquet_table import ParquetTable
from airlens.sources.tables import StoredTables, TableFolder

_STORE_MARKER_FILE = "store.json"
_SUMMARISED_MARKER = "_inherited_summarised"

# Stored readings carry lineage columns: the source file and row, the stream (if any) and the load.
STORED_READINGS = schemas.build_schema(
    schemas.MEASUREMENTS,
    file_name=TEXT,
    row_no=LONG,
    stream_id=TEXT,
    load_id=LONG,
    month_start=DATE,
)

LOAD_REPORTS = schemas.build_schema(
    file_name=TEXT,
    station_id=LONG,
    station_name=TEXT,
    **dict.fromkeys(
        ("raw_rows", "dropped", "inserted", "skipped", "days_added", "load_id"), LONG
    ),
)


def with_month_partition(df: DataFrame, time_col: str) -> DataFrame:
    """Add the ``month_start`` partition column, derived from ``time_col``."""
    return df.withColumn("month_start", clock.month_start(time_col))


class Store:
    """The tables of one store. Use ``create``, ``copy_of`` or ``open`` to get an instance."""

    def __init__(self, spark: SparkSession, root: str, history: str | None):
        self.spark = spark
        self.root = root
        self.history = TableFolder(spark, history) if history else None
        self.station_table = ParquetTable(
            spark, files.join(root, "stations"), schemas.STATIONS
        )
        # Cluster by key to colocate each station-day, so later jobs can aggregate before shuffling.
        self.reading_table = ParquetTable(
            spark,
            files.join(root, "measurements"),
            STORED_READINGS,
            partition_by=["month_start"],
            key=READING_KEY,
            clustered=True,
        )
        self.report_table = ParquetTable(
            spark,
            files.join(root, "load_reports"),
            LOAD_REPORTS,
            partition_by=["load_id"],
        )
        self.log = LoadLog(spark, files.join(root, "load_log"))
        self._summary_table = ParquetTable(
            spark,
            files.join(root, "daily_summary"),
            schemas.build_schema(schemas.DAILY_SUMMARY, month_start=DATE),
            partition_by=["month_start"],
            key=SUMMARY_KEY,
        )

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        """Return whether a store exists at ``root``."""
        return files.exists(spark, files.join(root, _STORE_MARKER_FILE))

    @classmethod
    def create(
        cls, spark: SparkSession, root: str, history: str | None = None
    ) -> "Store":
        """Create a store, either empty or extending the tables in the ``history`` directory."""
        store = cls(spark, root, history and files.qualify_path(spark, history))
        if store.history:
            store.history.require("measurements")
        store._make_tables()
        if not store.history:
            store._mark_summarised()
        store._mark_complete()
        return store

    @classmethod
    def copy_of(cls, tables: StoredTables, root: str) -> "Store":
        """Copy existing stations and readings into a new store, preserving ids and timestamps.

        Unlike a history, the copy is partitioned and sorted, so searches and loads scan far less
        data. If the source is a store, its summaries, insights and load records are also copied
        unchanged. An interrupted copy cannot be opened; rerun the copy to complete it.
        """
        store = cls(tables.spark, root, history=None)
        stations = tables.stations()
        readings = tables.measurements()
        store._make_tables()
        store.append_stations(
            stations.join(store.stations(), "station_id", "left_anti")
        )
        new_readings = with_month_partition(
            readings.join(store.measurements(), READING_KEY, "left_anti"), "ts"
        )
        table = store.reading_table
        missing_cols = {
            name: lit(None)
            for name in table.schema.names
            if name not in new_readings.columns
        }
        table.append(table.arrange(new_readings).withColumns(missing_cols))
        if isinstance(tables, Store):
            store._copy_results_of(tables)
        store._mark_complete()
        return store

    @classmethod
    def open(cls, spark: SparkSession, root: str, create: bool = False) -> "Store":
        """Open the store at ``root``. If none exists and ``create`` is set, create an empty one."""
        if cls.exists(spark, root):
            metadata = json.loads(
                files.read_text(spark, files.join(root, _STORE_MARKER_FILE))
            )
            return cls(spark, root, metadata["history"])
        if create:
            return cls.create(spark, root)
        raise MissingDataError(
            f"There is no store at {root}. Load some exports into it first."
        )

    def stations(self) -> DataFrame:
        """Return one row per station."""
        stored_df = self.station_table.read()
        return (
            union_by_name(stored_df, self.history.stations())
            if self.history
            else stored_df
        )

    def measurements(self, months: Collection[date | str] | None = None) -> DataFrame:
        """Return one row per station and timestamp. Inherited readings have null lineage columns.

        ``months`` (month start dates) prunes the store's own partitions, but not the history.
        """
        partition_dirs = (
            None if months is None else self.reading_table.folders_named(months)
        )
        stored_df = self.reading_table.read(partition_dirs)
        return (
            union_by_name(
                stored_df, with_month_partition(self.history.measurements(), "ts")
            )
            if self.history
            else stored_df
        )

    def summaries(self) -> ParquetTable:
        """Return the daily summary table, backfilling it from inherited readings on first use."""
        table = self._summary_table
        table.recover()
        if not files.exists(self.spark, files.join(table.path, _SUMMARISED_MARKER)):
            inherited_readings = self.measurements().filter("load_id IS NULL")
            table.upsert(
                with_month_partition(daily_summary(inherited_readings), "summary_date")
            )
            self._mark_summarised()
        return table

    def monthly_tables(self) -> list[ParquetTable]:
        """Return the month-partitioned tables, which gain files with every load."""
        return [self.reading_table, self._summary_table]

    def daily_summary(self) -> DataFrame:
        """Return one summary row per station and date."""
        return self.summaries().read().drop("month_start")

    def pm25_summary(self) -> DataFrame:
        """Return the PM2.5 mean and AQI category per station and date."""
        return self.daily_summary().select(*SUMMARY_KEY, "avg_pm25", "aqi_category")

    def insights(self) -> DataFrame:
        """Return the most recently published insights record."""
        return outputs.read_insights(self.spark, self.root)

    def register_views(self) -> dict[str, DataFrame]:
        """Register the tables' current contents as temporary views and return them by name."""
        tables = {
            "measurements": self.measurements(),
            "daily_summary": self.daily_summary(),
        }
        if not self.history or self.history.has("stations"):
            tables["stations"] = self.stations()
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return tables

    def next_load_id(self) -> int:
        """Return an id greater than that of every load started so far."""
        return self.log.last_begun() + 1

    def readings_of_load(self, load_id: int) -> DataFrame:
        """Return the readings inserted or replaced by the given load."""
        entry = self.log.entry(load_id)
        return self.measurements(entry and entry.months).filter(
            col("load_id") == load_id
        )

    def append_stations(self, stations: DataFrame) -> None:
        """Append stations. Their names and ids must not already be in the store."""
        self.station_table.append(stations)

    def append_readings(
        self,
        readings: DataFrame,
        load_id: int,
        months: Collection[date],
        stream_id: str | None = None,
        replacements: DataFrame | None = None,
    ) -> DataFrame:
        """Append readings with new keys in the given ``months`` and return the inserted rows.

        Each row gets an insertion timestamp and an id greater than all existing ids. Ids are not
        consecutive, so tasks can assign them independently. ``replacements`` are upserted over the
        stored readings with the same keys.
        """
        table = self.reading_table
        previous_max_id = self._largest_id_after(load_id - 1)
        lineage_cols = {
            "inserted_at": localtimestamp(),
            "stream_id": lit(stream_id),
            "load_id": lit(load_id),
        }
        self.log.begin(load_id)
        new_id = monotonically_increasing_id() + previous_max_id + 1
        sorted_df = table.arrange(with_month_partition(readings, "ts"))
        table.append(sorted_df.withColumns({**lineage_cols, "measurement_id": new_id}))
        if replacements is not None:
            table.upsert(
                with_month_partition(replacements, "ts").withColumns(lineage_cols)
            )
        loaded_df = table.read(table.folders_named(months)).filter(
            col("load_id") == load_id
        )
        inserted_df = loaded_df.filter(col("measurement_id") > previous_max_id)
        max_id = inserted_df.agg(F.max("measurement_id")).first()[0] or previous_max_id
        self.log.finish(LoadLogEntry(load_id, sorted(map(str, months)), max_id))
        return inserted_df

    def append_summaries(self, summaries: DataFrame) -> None:
        """Append summaries. Their station-days must not already have one."""
        table = self.summaries()
        table.append(table.arrange(with_month_partition(summaries, "summary_date")))

    def merge_summaries(self, summaries: DataFrame) -> None:
        """Upsert summaries by station and date."""
        self.summaries().upsert(with_month_partition(summaries, "summary_date"))

    def write_insights(self, record: DataFrame) -> None:
        """Overwrite the insights record."""
        outputs.write_insights(record, self.root)

    def _make_tables(self) -> None:
        if self.exists(self.spark, self.root):
            raise AirlensError(f"There is a store at {self.root} already.")
        for table in (self.station_table, self.report_table, *self.monthly_tables()):
            table.create()

    def _copy_results_of(self, source: "Store") -> None:
        self._summary_table.upsert(source.summaries().read())
        self._mark_summarised()
        reports = source.report_table.read()
        self.report_table.append(reports.exceptAll(self.report_table.read()))
        self.write_insights(source.insights())
        for load_id in range(self.next_load_id(), source.next_load_id()):
            self.log.begin(load_id)

    def _mark_summarised(self) -> None:
        marker_path = files.join(self._summary_table.path, _SUMMARISED_MARKER)
        if not files.exists(self.spark, marker_path):
            files.write_text_atomic(self.spark, marker_path, "")

    def _mark_complete(self) -> None:
        self.log.finish(LoadLogEntry(INHERITED_LOAD_ID))
        metadata_json = json.dumps({"history": self.history and self.history.path})
        files.write_text_atomic(
            self.spark, files.join(self.root, _STORE_MARKER_FILE), metadata_json
        )

    def _largest_id_after(self, load_id: int) -> int:
        """Return the maximum measurement id after the given load.

        Only the first load, or one that follows an interrupted load, needs a table scan.
        """
        entry = self.log.entry(load_id)
        if entry is None or entry.largest_id is None:
            load_months = collect_set(
                when(col("load_id") == load_id, col("month_start"))
            )
            months, max_id = (
                self.measurements().agg(load_months, F.max("measurement_id")).first()
            )
            entry = LoadLogEntry(load_id, sorted(map(str, months)), max_id or 0)
            self.log.finish(entry)
        return entry.largest_id


def open_tables(spark: SparkSession, path: str) -> StoredTables:
    """Open ``path`` as a store if it is one, or otherwise as a directory of plain tables."""
    return (
        Store.open(spark, path)
        if Store.exists(spark, path)
        else TableFolder(spark, path)
    )
