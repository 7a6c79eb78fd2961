"""Incremental updates of the daily summary table and the insights record.

Both reuse the batch operators unchanged. Their partial aggregates form the streaming state: one per
station-day for the summary, and one per date or hour of day for the insights.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    collect_set,
    inline,
    struct,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from airlens import schemas
from airlens.cluster import files
from airlens.functions import clock
from airlens.operators.daily import daily_summary
from airlens.operators.insights import (
    aggregate_insight_cells,
    build_insights_from_cells,
)
from airlens.sources import outputs
from airlens.sources.parquet_table import ParquetTable
from airlens.sources.store import Store, with_month_partition
from airlens.streaming.runner import MicroBatch, start

# Each date has one daily cell, plus at most one cell for each hour and wind class.
_DAILY_INSIGHT_CELLS_SCHEMA = """
    date date,
    cells array<struct<
        day: date, hour: int, wind: string, pm25: struct<n: long, milli: long, pico: double>
    >>,
    month_start date
"""


def open_live_summary_table(spark: SparkSession, folder: str) -> ParquetTable:
    """Open the daily summary table, partitioned by date so a batch rewrites only affected dates."""
    fields = sorted(
        schemas.DAILY_SUMMARY, key=lambda field: field.name == "summary_date"
    )
    path = files.join(folder, "live_summary")
    key_cols = schemas.SUMMARY_KEY
    return ParquetTable(
        spark, path, StructType(fields), ["summary_date"], key_cols, fine_grained=True
    )


def keep_daily_summary(
    readings: DataFrame,
    folder: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts each micro-batch's updated days into the summary table."""
    table = open_live_summary_table(readings.sparkSession, folder).create()
    changed_days = daily_summary(readings)
    return start(
        changed_days,
        "update",
        lambda batch: table.upsert(batch.rows),
        checkpoint,
        trigger_interval,
    )


def refresh_daily_summary(readings: DataFrame, folder: str) -> None:
    """Recompute and upsert the summary for a set of station-days, given all of their readings."""
    open_live_summary_table(readings.sparkSession, folder).create().upsert(
        daily_summary(readings)
    )


def read_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read the live summary table."""
    return (
        open_live_summary_table(spark, folder)
        .read()
        .select(schemas.DAILY_SUMMARY.names)
    )


def keep_insights(
    readings: DataFrame,
    folder: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that publishes the cumulative insights record after each micro-batch."""

    def publish_batch(batch: MicroBatch) -> None:
        outputs.write_insights(build_insights_from_cells(batch.rows), folder)

    return start(
        aggregate_insight_cells(readings),
        "complete",
        publish_batch,
        checkpoint,
        trigger_interval,
    )


def refresh_insights(readings: DataFrame, folder: str, *, store: Store) -> None:
    """Reaggregate the dates in ``readings`` from the store and publish insights over all dates.

    Daily aggregates are stored alongside the record to avoid rescanning other months' readings.
    """
    path = files.join(folder, "insight_dates")
    schema = StructType.fromDDL(_DAILY_INSIGHT_CELLS_SCHEMA)
    table = ParquetTable(store.spark, path, schema, ["month_start"], ["date"]).create()
    (dates,) = readings.agg(collect_set(to_date("ts"))).first()
    stored_readings = store.measurements({date.replace(day=1) for date in dates})
    affected_readings = stored_readings.withColumn("date", to_date("ts")).filter(
        array_contains(clock.date_array(dates), col("date"))
    )
    cells = collect_list(struct("day", "hour", "wind", "pm25")).alias("cells")
    table.upsert(
        with_month_partition(
            aggregate_insight_cells(affected_readings, ["date"])
            .groupBy("date")
            .agg(cells),
            "date",
        )
    )
    outputs.write_insights(
        build_insights_from_cells(table.read().select(inline("cells"))), folder
    )
