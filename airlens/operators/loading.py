"""Deduplicate incoming readings and summaries, since Parquet does not enforce unique keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_set,
    count,
    to_date,
    zeroifnull,
)

from airlens.cluster.scratch import MaterializeFn, materialize
from airlens.functions import clock
from airlens.schemas import READING_KEY, SUMMARY_KEY

# Broadcast threshold: this many station-days take tens of megabytes.
BROADCAST_STATION_DAYS = 1_000_000


@dataclass(frozen=True)
class Footprint:
    """The station-days covered by an incoming batch, used to prune scans of the store."""

    days: DataFrame
    months: list[date]
    day_count: int
    reading_count: int

    @classmethod
    def of(cls, incoming: DataFrame, keep: MaterializeFn = materialize) -> "Footprint":
        """Build a footprint from ``station_id`` and ``ts``. ``keep`` materializes the days."""
        days = incoming.groupBy("station_id", to_date("ts").alias("summary_date"))
        return cls.of_days(keep(days.agg(count("*").alias("row_count"))))

    @classmethod
    def of_days(cls, days: DataFrame) -> "Footprint":
        """Build a footprint from materialized station-days with a ``row_count`` column.

        The input may contain duplicate station-days.
        """
        totals = days.agg(
            collect_set(clock.month_start("summary_date")),
            count("*"),
            zeroifnull(F.sum("row_count")),
        )
        return cls(days.select(SUMMARY_KEY), *totals.first())

    def months_of(self, table: DataFrame) -> DataFrame:
        """Filter a month-partitioned table to the affected partitions."""
        return table.filter(
            array_contains(clock.date_array(self.months), col("month_start"))
        )

    def narrow(self, stored: DataFrame) -> DataFrame:
        """Filter stored readings to a superset of the footprint's station-days.

        Other months are pruned. If the footprint is small enough to broadcast, other station-days
        are also dropped during the scan, so later shuffles scale with the batch, not the store.
        """
        if not self.months:
            return stored.limit(0)
        if "month_start" in stored.columns:
            stored = self.months_of(stored)
        first_month = min(self.months)
        last_month = max(self.months)
        filtered = stored.withColumn("summary_date", to_date("ts")).filter(
            f"summary_date BETWEEN DATE '{first_month}' AND last_day(DATE '{last_month}')"
        )
        if self.day_count <= BROADCAST_STATION_DAYS:
            filtered = filtered.join(broadcast(self.days), SUMMARY_KEY, "left_semi")
        return filtered.drop("summary_date")


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row for each key, ordered by ``order_by``.

    Spark applies the window group limit within each task before the shuffle, so a heavily
    duplicated key does not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("position", row_number).filter("position = 1").drop("position")


def deduplicate_readings(incoming: DataFrame) -> DataFrame:
    """Keep the first row for each station and timestamp, ordered by file name and row number."""
    return deduplicate_by_key(incoming, READING_KEY, ["file_name", "row_no"])


def find_new_readings(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Deduplicate incoming readings and drop those already stored, in a single shuffle."""
    return deduplicate_readings(incoming).join(stored, READING_KEY, "left_anti")


def find_new_summaries(file_summaries: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the first summary by file name for each station-day that is not already stored."""
    deduplicated = deduplicate_by_key(file_summaries, SUMMARY_KEY, ["file_name"])
    return deduplicated.join(stored, SUMMARY_KEY, "left_anti")
