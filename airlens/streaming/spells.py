"""Track spells: periods during which a station keeps reporting PM2.5 above the limit.

Spark's streaming session windows require a watermark and would drop late readings, so the spell
table serves as the state instead. Each spell is an interval with a partial aggregate, and merging
nearby intervals produces the same spells regardless of arrival order.
"""

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    to_date,
    trunc,
    unix_date,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from airlens import schemas
from airlens.cluster import files
from airlens.cluster.scratch import Scratch
from airlens.config import LIMITS
from airlens.functions import clock, exact
from airlens.operators.joins import union_by_name
from airlens.schemas import DATE, DOUBLE, LONG, TIME
from airlens.sources.parquet_table import ParquetTable
from airlens.sources.store import Store, with_month_partition
from airlens.streaming.runner import MicroBatch, start

MAX_SPELL_GAP = timedelta(hours=1)

STATION_BUCKETS = 16

SPELLS = schemas.build_schema(
    station_id=LONG,
    spell_start=TIME,
    spell_end=TIME,
    pm25=schemas.build_schema(n=LONG, milli=LONG, pico=DOUBLE),
    peak_pm25=DOUBLE,
    month_start=DATE,
    station_bucket=LONG,
)


def open_spell_table(spark: SparkSession, folder: str) -> ParquetTable:
    """Open the spell table, partitioned by end month and station bucket."""
    partition_cols = ["month_start", "station_bucket"]
    key_cols = ["station_id", "spell_start"]
    path = files.join(folder, "spells")
    return ParquetTable(
        spark, path, SPELLS, partition_cols, key_cols, fine_grained=True
    )


def with_partition_columns(spells: DataFrame) -> DataFrame:
    """Add the spell table's partition columns."""
    bucket = pmod(xxhash64("station_id"), lit(STATION_BUCKETS))
    return with_month_partition(spells, "spell_end").withColumn(
        "station_bucket", bucket
    )


def build_hourly_intervals(readings: DataFrame) -> DataFrame:
    """Aggregate readings above the limit into one interval per station-hour.

    This is safe because no gap within an hour can exceed ``MAX_SPELL_GAP``.
    """
    return (
        readings.filter(col("pm25") > LIMITS["pm25"])
        .groupBy("station_id", clock.hour_start("ts").alias("hour_start"))
        .agg(
            F.min("ts").alias("spell_start"),
            F.max("ts").alias("spell_end"),
            exact.tally_agg("pm25").alias("pm25"),
            F.max("pm25").alias("peak_pm25"),
        )
        .drop("hour_start")
    )


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge overlapping or nearby intervals. Each station has at most two intervals per hour."""
    window = Window.partitionBy("station_id").orderBy("spell_start")
    max_prior_end = F.max("spell_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_spell = ~clock.is_within_interval("reached", "spell_start", MAX_SPELL_GAP)
    return (
        intervals.withColumn("reached", max_prior_end)
        .withColumn("spell", count_if(is_new_spell).over(window))
        .groupBy("station_id", "spell")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            exact.merge("pm25").alias("pm25"),
            F.max("peak_pm25").alias("peak_pm25"),
        )
        .drop("spell")
    )


def find_mergeable_spells(intervals: DataFrame, stored_spells: DataFrame) -> DataFrame:
    """Return the stored spells that may merge with the given intervals.

    Partition pruning skips earlier months and unrelated station buckets.
    """
    lookback_day = unix_date(
        to_date(col("spell_start") - clock.interval(MAX_SPELL_GAP))
    )
    first_day, buckets = intervals.agg(
        F.min(lookback_day), collect_set("station_bucket")
    ).first()
    first_month = trunc(date_from_unix_date(lit(first_day).cast("int")), "month")
    candidates = stored_spells.filter(
        (col("month_start") >= first_month) & col("station_bucket").isin(buckets)
    )
    spans = intervals.groupBy(col("station_id").alias("of_station"), "month_start").agg(
        F.min("spell_start").alias("first_ts"), F.max("spell_end").alias("last_ts")
    )
    join_condition = (
        (col("station_id") == col("of_station"))
        & clock.is_within_interval("spell_end", "first_ts", MAX_SPELL_GAP)
        & clock.is_within_interval("last_ts", "spell_start", MAX_SPELL_GAP)
    )
    return candidates.join(spans.drop("month_start"), join_condition, "left_semi")


def _replace_spells(
    table: ParquetTable,
    change: str,
    old: DataFrame,
    new: DataFrame,
    partitions: DataFrame,
) -> None:
    def replace_rows(stored_spells: DataFrame) -> DataFrame:
        return union_by_name(stored_spells.join(old, list(table.key), "left_anti"), new)

    table.rewrite_once(change, partitions, replace_rows)


def keep_spells(
    readings: DataFrame,
    folder: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that merges each micro-batch into the affected partitions exactly once."""
    spark = readings.sparkSession
    table = open_spell_table(spark, folder).create()
    table.recover()

    def merge_batch(batch: MicroBatch) -> None:
        with Scratch(spark) as scratch:
            intervals = scratch.materialize(
                with_partition_columns(build_hourly_intervals(batch.rows))
            )
            mergeable = scratch.materialize(
                find_mergeable_spells(intervals, table.read())
            )
            merged = with_partition_columns(
                merge_intervals(union_by_name(mergeable, intervals))
            )
            _replace_spells(
                table,
                batch.name,
                mergeable,
                merged,
                partitions=union_by_name(mergeable, intervals),
            )

    exceedances = readings.select("station_id", "ts", "pm25").filter(
        col("pm25") > LIMITS["pm25"]
    )
    return start(exceedances, "append", merge_batch, checkpoint, trigger_interval)


def _load_readings_in_spans(spans: DataFrame, store: Store) -> DataFrame:
    """Load the stored readings within any of the spans, scanning only the months they cover."""
    span_days = spans.selectExpr(
        "station_id AS of_station",
        "spell_start",
        "spell_end",
        "explode(sequence(to_date(spell_start), to_date(spell_end))) AS day",
    )
    (months,) = span_days.agg(collect_set(clock.month_start("day"))).first()
    join_condition = expr(
        "station_id = of_station AND to_date(ts) = day AND ts BETWEEN spell_start AND spell_end"
    )
    return store.measurements(months).join(span_days, join_condition, "left_semi")


def refresh_spells(readings: DataFrame, folder: str, *, store: Store) -> None:
    """Recompute the spells for a set of station-days, given all of their readings.

    Stored spells that overlap or adjoin those days are also rebuilt from the store, so a replaced
    reading can split a spell and a late reading can merge two.
    """
    table = open_spell_table(store.spark, folder).create()
    table.recover()
    day_spans = readings.groupBy("station_id", to_date("ts").alias("day")).agg(
        F.min("ts").alias("spell_start"), F.max("ts").alias("spell_end")
    )
    with Scratch(store.spark) as scratch:
        day_spans = scratch.materialize(with_partition_columns(day_spans.drop("day")))
        mergeable = scratch.materialize(find_mergeable_spells(day_spans, table.read()))
        intervals = build_hourly_intervals(
            _load_readings_in_spans(union_by_name(day_spans, mergeable), store)
        )
        rebuilt = scratch.materialize(
            with_partition_columns(merge_intervals(intervals))
        )
        _replace_spells(
            table,
            uuid.uuid4().hex,
            mergeable,
            rebuilt,
            partitions=union_by_name(mergeable, rebuilt),
        )


def read_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Read all spells with their reading count, mean PM2.5 and peak PM2.5."""
    return (
        open_spell_table(spark, folder)
        .read()
        .select(
            "station_id",
            "spell_start",
            "spell_end",
            col("pm25.n").alias("readings"),
            exact.mean("pm25").alias("avg_pm25"),
            "peak_pm25",
        )
    )
