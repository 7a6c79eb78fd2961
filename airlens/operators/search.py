"""Operators for a single search by station, date range, pollutant and time grain."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    expr,
    get,
    isnotnull,
    lit,
    posexplode,
    window,
)

from airlens.config import (
    ALL_STATIONS,
    DAILY,
    GRAINS,
    HOURLY,
    LIMITS,
    RAW,
    REPORTED_POLLUTANTS,
)
from airlens.errors import InvalidSearchError
from airlens.functions import exact
from airlens.operators.distributions import describe_distribution
from airlens.operators.joins import union_by_name

_BUCKET_LENGTHS = {HOURLY: "1 hour", DAILY: "1 day"}


@dataclass(frozen=True)
class SearchCriteria:
    """Search parameters. Both dates are inclusive, and ``None`` leaves that end unbounded."""

    station_name: str = ALL_STATIONS
    date_from: date | None = None
    date_to: date | None = None
    pollutant: str = "pm25"
    grain: str = RAW

    def __post_init__(self):
        if self.pollutant not in REPORTED_POLLUTANTS:
            raise InvalidSearchError(
                f"{self.pollutant!r} is not one of {REPORTED_POLLUTANTS}."
            )
        if self.grain not in GRAINS:
            raise InvalidSearchError(f"{self.grain!r} is not one of {GRAINS}.")


def dataset_extent(readings: DataFrame) -> DataFrame:
    """Return one row with ``row_count``, ``first_date`` and ``last_date``."""
    return readings.selectExpr(
        "count(*) AS row_count",
        "to_date(min(ts)) AS first_date",
        "to_date(max(ts)) AS last_date",
    )


def filter_by_station(
    readings: DataFrame, stations: DataFrame, station_name: str
) -> DataFrame:
    """Filter readings by exact station name. An unknown name returns no rows.

    The id is collected first, so predicate pushdown can skip other stations' row groups.
    """
    station = (
        stations.filter(col("station_name") == station_name)
        .select("station_id")
        .first()
    )
    return readings.filter(col("station_id") == station[0] if station else lit(False))


def filter_by_date_range(
    readings: DataFrame, date_from: date | None, date_to: date | None
) -> DataFrame:
    """Filter readings to an inclusive date range, pruning month partitions if there are any."""
    is_partitioned = "month_start" in readings.columns
    if date_from:
        readings = readings.filter(f"ts >= TIMESTAMP_NTZ '{date_from} 00:00:00'")
        if is_partitioned:
            readings = readings.filter(
                f"month_start >= DATE '{date_from.replace(day=1)}'"
            )
    if date_to:
        readings = readings.filter(f"ts <= TIMESTAMP_NTZ '{date_to} 23:59:59.999999'")
        if is_partitioned:
            readings = readings.filter(f"month_start <= DATE '{date_to}'")
    return readings


def series(readings: DataFrame, pollutant: str, grain: str) -> DataFrame:
    """Return the pollutant's raw values, hourly means or daily means, ordered by ``ts``.

    Stations are pooled. Hours or days with no values are omitted.
    """
    values = readings.select("ts", pollutant).filter(isnotnull(pollutant))
    if grain != RAW:
        bucket_start = window("ts", _BUCKET_LENGTHS[grain]).start
        values = values.groupBy(bucket_start.alias("ts")).agg(
            avg(pollutant).alias(pollutant)
        )
    return values.orderBy("ts", pollutant)


def pollutant_statistics(
    readings: DataFrame, pollutants: Sequence[str] = REPORTED_POLLUTANTS
) -> DataFrame:
    """Compute count, mean, min, max, exact 95th percentile and limit compliance per pollutant."""
    # Append an all-null row so every pollutant has an output row even when the input is empty.
    # Key pollutants by index until the final select, as that is a much cheaper grouping key.
    padded = union_by_name(
        readings.select(*pollutants), readings.sparkSession.range(1, numPartitions=1)
    )
    values = padded.select(posexplode(array(*pollutants)).alias("number", "value"))
    limits = array(*(lit(LIMITS.get(name)).cast("double") for name in pollutants))
    limit = get(limits, "number")
    exceedances = F.sum((col("value") > limit).cast("long") * col("copies"))
    return describe_distribution(
        values, ["number"], {"p95": 0.95}, exceedances.alias("above")
    ).select(
        get(lit(list(pollutants)), "number").alias("pollutant"),
        col("value_count").alias("records"),
        "mean_value",
        "max_value",
        "min_value",
        "p95",
        limit.alias("limit_value"),
        exact.percent("above", "value_count").alias("exceed_pct"),
        expr("above = 0").alias("compliant"),
    )
