"""Alerts for station-hours in which a regulated pollutant's mean exceeds its limit."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, to_date, when
from pyspark.sql.streaming import StreamingQuery

from airlens import schemas
from airlens.cluster import files
from airlens.cluster.scratch import Scratch
from airlens.config import LIMITS
from airlens.functions import clock, exact
from airlens.functions.bands import first_matching_label
from airlens.operators.loading import Footprint
from airlens.operators.pollutants import get_pollutant_limit
from airlens.schemas import BOOLEAN, DATE, DOUBLE, LONG, TEXT, TIME
from airlens.sources.parquet_table import ParquetTable
from airlens.sources.store import Store
from airlens.sources.tables import StoredTables
from airlens.streaming.following import RefreshCallback
from airlens.streaming.runner import MicroBatch, start

ALERT_KEY = ["station_id", "hour_start", "pollutant"]

ALERTS = schemas.build_schema(
    station_id=LONG,
    hour_start=TIME,
    pollutant=TEXT,
    station_name=TEXT,
    limit_value=DOUBLE,
    mean_value=DOUBLE,
    max_value=DOUBLE,
    readings=LONG,
    active=BOOLEAN,
    day=DATE,
)


def open_alert_table(spark: SparkSession, folder: str) -> ParquetTable:
    """Return the table of station-hours with any reading above a limit.

    An alert is ``active`` while the hourly mean also exceeds the limit.
    """
    path = files.join(folder, "alerts")
    return ParquetTable(spark, path, ALERTS, ["day"], ALERT_KEY, fine_grained=True)


def evaluate_hourly_exceedances(readings: DataFrame) -> DataFrame:
    """Return statistics for each station, hour and pollutant with any reading above the limit.

    ``active`` is true if the mean also exceeds the limit. A running maximum never decreases, so an
    hour that has had an alert stays in the result and is re-emitted if later readings withdraw it.
    """
    hourly_stats = readings.groupBy(
        "station_id", clock.hour_start("ts").alias("hour_start")
    ).agg(
        *(
            struct(
                exact.tally_agg(name).alias("tally"), F.max(name).alias("peak")
            ).alias(name)
            for name in LIMITS
        )
    )
    exceedances = (
        hourly_stats.unpivot(
            ["station_id", "hour_start"], list(LIMITS), "pollutant", "hour"
        )
        .withColumn("limit_value", get_pollutant_limit("pollutant"))
        .filter("hour.peak > limit_value")
    )
    return exceedances.select(
        *ALERT_KEY,
        "limit_value",
        exact.mean("hour.tally").alias("mean_value"),
        col("hour.peak").alias("max_value"),
        col("hour.tally.n").alias("readings"),
    ).withColumn("active", expr("mean_value > limit_value"))


def _to_alert_rows(exceedances: DataFrame, tables: StoredTables) -> DataFrame:
    station_names = tables.stations().select("station_id", "station_name")
    return exceedances.join(station_names, "station_id", "left").withColumn(
        "day", to_date("hour_start")
    )


def keep_alerts(
    readings: DataFrame,
    folder: str,
    checkpoint: str,
    trigger_interval: str | None = None,
    *,
    tables: StoredTables,
) -> StreamingQuery:
    """Start a stream that raises, updates and withdraws alerts.

    Station names are reloaded for each micro-batch.
    """
    table = open_alert_table(readings.sparkSession, folder).create()

    def upsert_batch(batch: MicroBatch) -> None:
        table.upsert(_to_alert_rows(batch.rows, tables))

    return start(
        evaluate_hourly_exceedances(readings),
        "update",
        upsert_batch,
        checkpoint,
        trigger_interval,
    )


def refresh_alerts(readings: DataFrame, folder: str, *, tables: StoredTables) -> None:
    """Recompute alerts for the station-days in ``readings``, which must hold all their readings.

    If an hour's only reading above the limit has been replaced, its alert is marked inactive and
    retains its previous statistics.
    """
    table = open_alert_table(readings.sparkSession, folder).create()
    table.recover()
    with Scratch(readings.sparkSession) as scratch:
        station_days = readings.select(
            "station_id", to_date("ts").alias("day")
        ).distinct()
        station_days = scratch.materialize(station_days)
        recomputed_alerts = scratch.materialize(
            _to_alert_rows(evaluate_hourly_exceedances(readings), tables)
        )
        existing_alerts = table.read(table.folders_of(station_days)).join(
            station_days, station_days.columns, "left_semi"
        )
        stale_alerts = existing_alerts.filter("active").join(
            recomputed_alerts, ALERT_KEY, "left_anti"
        )
        changed_alerts = recomputed_alerts.select(existing_alerts.columns).exceptAll(
            existing_alerts
        )
        table.upsert(
            changed_alerts.unionByName(stale_alerts.withColumn("active", lit(False)))
        )


def bootstrap_alerts(store: Store, folder: str) -> RefreshCallback:
    """Backfill alerts for the whole store once, and return a callback for incremental refreshes."""
    refresh = partial(refresh_alerts, folder=folder, tables=store)
    marker_path = files.join(open_alert_table(store.spark, folder).path, "_started")
    if not files.exists(store.spark, marker_path):
        refresh(store.measurements())
        files.write_text_atomic(store.spark, marker_path, "")
    return refresh


def alert_changes(store: Store, folder: str, first_load_id: int = 1) -> DataFrame:
    """Return the alerts raised, updated or withdrawn by loads from ``first_load_id`` onwards.

    There is one row per station, hour and pollutant with new data, with its previous and current
    mean.
    """
    is_new = expr(f"coalesce(load_id >= {first_load_id}, false)")
    footprint = Footprint.of(store.reading_table.read().filter(is_new))
    stored_readings = footprint.narrow(store.measurements(footprint.months))
    previous_readings = stored_readings.withColumns(
        {name: when(~is_new, col(name)) for name in LIMITS}
    )
    previous_stats = previous_readings.groupBy(
        "station_id", clock.hour_start("ts").alias("hour_start")
    ).agg(*(exact.tally_agg(name).alias(name) for name in LIMITS))
    table = open_alert_table(store.spark, folder)
    comparison_df = (
        table.read(
            table.folders_of(footprint.days.withColumnRenamed("summary_date", "day"))
        )
        .join(
            previous_stats.unpivot(ALERT_KEY[:2], list(LIMITS), "pollutant", "earlier"),
            ALERT_KEY,
        )
        .filter("readings > earlier.n")
        .withColumn("previous_mean", exact.mean("earlier"))
    )
    was_active = "previous_mean > limit_value"
    outcome = first_matching_label(
        {
            "updated": f"active AND {was_active}",
            "raised": "active",
            "withdrawn": was_active,
        }
    )
    return comparison_df.select(
        "station_name",
        "hour_start",
        "pollutant",
        outcome.alias("outcome"),
        "previous_mean",
        "mean_value",
        "readings",
    ).dropna(subset="outcome")


def read_active_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the currently active alerts."""
    return open_alert_table(spark, folder).read().filter("active").drop("active", "day")
