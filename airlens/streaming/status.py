"""Live status table with each station's latest PM2.5. Streaming state is one row per station."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from airlens import schemas
from airlens.cluster import files
from airlens.cluster.scratch import Scratch
from airlens.functions import clock
from airlens.functions.bands import aqi_category
from airlens.schemas import BOOLEAN, DATE, DOUBLE, LONG, TEXT, TIME
from airlens.sources import outputs
from airlens.sources.parquet_table import ParquetTable
from airlens.sources.store import with_month_partition
from airlens.streaming.runner import MicroBatch, start

_TABLE = "station_status"

STALE_AFTER = timedelta(hours=24)

STATION_STATUS = schemas.build_schema(
    station_id=LONG,
    readings=LONG,
    last_ts=TIME,
    pm25_ts=TIME,
    pm25=DOUBLE,
    aqi_category=TEXT,
    stale=BOOLEAN,
)

_DAILY_AGGREGATES_SCHEMA = schemas.build_schema(
    station_id=LONG,
    day=DATE,
    readings=LONG,
    last_ts=TIME,
    pm25_ts=TIME,
    pm25=DOUBLE,
    month_start=DATE,
)


def _open_status_table(spark: SparkSession, folder: str) -> ParquetTable:
    return ParquetTable(spark, files.join(folder, _TABLE), STATION_STATUS)


def _to_partial_aggregates(readings: DataFrame) -> DataFrame:
    return readings.selectExpr(
        "station_id",
        "to_date(ts) AS day",
        "1L AS readings",
        "ts AS last_ts",
        "IF(pm25 IS NULL, NULL, ts) AS pm25_ts",
        "pm25",
    )


def _merge_aggregates(partial_aggregates: DataFrame, *group_cols: str) -> DataFrame:
    """Compute each group's reading count, latest timestamp and latest PM2.5 by event time."""
    return partial_aggregates.groupBy(*group_cols).agg(
        F.sum("readings").alias("readings"),
        F.max("last_ts").alias("last_ts"),
        F.max("pm25_ts").alias("pm25_ts"),
        max_by("pm25", "pm25_ts").alias("pm25"),
    )


def _publish_status(stations: DataFrame, folder: str, stale_after: timedelta) -> None:
    with Scratch(stations.sparkSession) as scratch:
        latest = scratch.materialize(
            stations.withColumn("aqi_category", aqi_category("pm25"))
        )
        status = latest.withColumn("newest", latest.select(F.max("last_ts")).scalar())
        is_fresh = coalesce(
            clock.is_within_interval("pm25_ts", "newest", stale_after), lit(False)
        )
        outputs.write_table(
            status.withColumn("stale", ~is_fresh).drop("newest"), folder, _TABLE
        )


def keep_station_status(
    readings: DataFrame,
    folder: str,
    checkpoint: str,
    trigger_interval: str | None = None,
    stale_after: timedelta = STALE_AFTER,
) -> StreamingQuery:
    """Start a query that overwrites the status table after each micro-batch.

    A station is ``stale`` if its latest PM2.5 lags the network's newest reading by more than
    ``stale_after``. Any station's reading can make others stale, so the whole table is rewritten.
    """
    _open_status_table(readings.sparkSession, folder).create()

    def publish_batch(batch: MicroBatch) -> None:
        _publish_status(batch.rows, folder, stale_after)

    stations = _merge_aggregates(_to_partial_aggregates(readings), "station_id")
    return start(stations, "complete", publish_batch, checkpoint, trigger_interval)


def refresh_station_status(
    readings: DataFrame, folder: str, stale_after: timedelta = STALE_AFTER
) -> None:
    """Reaggregate a set of station-days from all of their readings and rebuild the status table.

    Daily aggregates are stored alongside the status table to avoid rescanning other days' readings.
    """
    key_cols = ["station_id", "day"]
    path = files.join(folder, "station_status_days")
    daily_table = ParquetTable(
        readings.sparkSession, path, _DAILY_AGGREGATES_SCHEMA, ["month_start"], key_cols
    ).create()
    daily_table.upsert(
        with_month_partition(
            _merge_aggregates(_to_partial_aggregates(readings), *key_cols), "day"
        )
    )
    _publish_status(
        _merge_aggregates(daily_table.read(), "station_id"), folder, stale_after
    )


def read_station_status(spark: SparkSession, folder: str) -> DataFrame:
    """Read the status table maintained by ``keep_station_status``."""
    return _open_status_table(spark, folder).read()
