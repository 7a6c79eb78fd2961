"""Read-only audits of the export data that a load would drop, alter or ignore."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from airlens.cluster.scratch import materialize
from airlens.config import MEASURES, PHYSICAL_RANGES
from airlens.functions import cells, exact
from airlens.functions.bands import first_matching_label
from airlens.operators.cleaning import (
    clamp_readings,
    drop_null_timestamps,
    parse_raw_columns,
    parse_measures,
)
from airlens.operators.distributions import describe_distribution
from airlens.operators.joins import broadcast_if_small
from airlens.operators.loading import Footprint
from airlens.operators.stations import with_station_id
from airlens.schemas import READING_KEY

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def ingest_audit(parsed: DataFrame) -> DataFrame:
    """Count each file's total rows, rows dropped for an invalid timestamp and rows with PM2.5."""
    rows = parsed.selectExpr(
        "file_name",
        "ts AS summary_date",
        "1 AS row_count",
        "nvl2(pm25, 1, 0) AS readings_count",
    )
    return build_audit_from_daily_summaries(rows)


def build_audit_from_daily_summaries(daily_summaries: DataFrame) -> DataFrame:
    """Build the ``ingest_audit`` report from per-file daily summaries with ``row_count``."""
    counts = daily_summaries.groupBy("file_name").agg(
        F.sum("row_count").alias("raw_rows"),
        expr("sum(nvl2(summary_date, 0, row_count)) AS dropped"),
        expr("sum(nvl2(summary_date, row_count, 0)) AS kept"),
        expr("sum(nvl2(summary_date, readings_count, 0)) AS pm25_valid"),
    )
    return counts.withColumn("pm25_pct", exact.percent("pm25_valid", "kept"))


def profile_measures(parsed: DataFrame) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles per file and measure."""
    values = drop_null_timestamps(parsed).unpivot(
        "file_name", list(MEASURES), "measure", "value"
    )
    return describe_distribution(values, ["file_name", "measure"], QUARTILES)


def _count_cells(measure: str) -> Column:
    out_of_range = "0L AS below_range, 0L AS above_range"
    if measure in PHYSICAL_RANGES:
        low, high = PHYSICAL_RANGES[measure]
        out_of_range = (
            f"count_if({measure} < {low}) AS below_range, "
            f"count_if({measure} > {high}) AS above_range"
        )
    return expr(
        f"struct(count_if({measure}_missing) AS missing, count({measure}) AS numbers, {out_of_range})"
    )


def cell_audit(export_rows: DataFrame) -> DataFrame:
    """Count missing, numeric, unparseable and out-of-range values per file and measure."""
    flagged = export_rows.withColumns(
        {f"{m}_missing": cells.is_missing(m) for m in MEASURES}
    )
    counts = (
        parse_raw_columns(flagged)
        .groupBy("file_name")
        .agg(count("*").alias("rows"), *(_count_cells(m).alias(m) for m in MEASURES))
    )
    return counts.unpivot(
        ["file_name", "rows"], list(MEASURES), "measure", "counts"
    ).selectExpr(
        "file_name",
        "measure",
        "counts.missing",
        "counts.numbers",
        "rows - counts.missing - counts.numbers AS junk",
        "counts.below_range",
        "counts.above_range",
    )


def rejected_rows(
    raw_rows: DataFrame,
    stations: DataFrame,
    stored: DataFrame,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Return the raw rows that a load would reject, with the rejection ``reason``.

    ``raw_rows`` must have a ``station_name`` column. Keys are counted first, so only duplicate or
    already stored keys are joined back to the wide raw rows. They are broadcast if there are few;
    otherwise Spark splits any skewed partitions of the sort-merge join.
    """
    join_key = ["station_name", "time"]
    timestamped = raw_rows.withColumn("time", cells.parse_timestamp("ts", time_formats))
    key_counts = materialize(
        timestamped.groupBy(*join_key)
        .agg(
            F.min(struct("file_name", "row_no")).alias("first_row"),
            count("time").alias("n"),
        )
        .filter("n > 0")
        .join(stations.select("station_name", "station_id"), "station_name", "left")
    )
    pruned = Footprint.of(key_counts.withColumnRenamed("time", "ts")).narrow(stored)
    existing_keys = pruned.selectExpr("station_id", "ts AS time", "true AS is_stored")
    duplicate_keys = materialize(
        key_counts.join(existing_keys, ["station_id", "time"], "left")
        .filter("is_stored OR n > 1")
        .select(*join_key, "first_row", "is_stored")
    )
    reason = first_matching_label(
        {
            "bad_timestamp": "time IS NULL",
            "already_stored": "is_stored",
            "repeated": "first_row < struct(file_name, row_no)",
        }
    )
    joined = timestamped.join(broadcast_if_small(duplicate_keys), join_key, "left")
    return joined.select(*raw_rows.columns, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def conflicting_readings(
    raw_rows: DataFrame,
    stations: DataFrame,
    stored: DataFrame,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Return cleaned export values that differ from those stored for the same station and time.

    Most rows are not stored yet, so measures are parsed only after the join.
    """
    timestamped = raw_rows.withColumn("ts", cells.parse_timestamp("ts", time_formats))
    incoming = with_station_id(timestamped, stations)
    pruned = Footprint.of(incoming).narrow(stored)
    existing = pruned.selectExpr(
        *READING_KEY, *(f"{m} AS stored_{m}" for m in MEASURES)
    )
    matched = clamp_readings(parse_measures(incoming.join(existing, READING_KEY)))
    stack_args = ", ".join(f"'{m}', stored_{m}, {m}" for m in MEASURES)
    values = matched.selectExpr(
        "file_name",
        "row_no",
        *READING_KEY,
        f"stack({len(MEASURES)}, {stack_args}) AS (measure, stored_value, export_value)",
    )
    return values.filter("stored_value IS DISTINCT FROM export_value").select(
        "file_name", "row_no", "measure", *READING_KEY, "stored_value", "export_value"
    )
