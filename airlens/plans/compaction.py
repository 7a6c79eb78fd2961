"""Compact the small files that repeated loads leave in a store.

Only monthly partitions that need compaction are rewritten, in place. Values are unchanged, and
stations, insights and load reports are not touched. An interrupted compaction is completed by the
next compaction or load.
"""

import math
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    substring_index,
)

from airlens.cluster.concurrency import run_concurrently
from airlens.cluster.scratch import materialize
from airlens.functions import clock
from airlens.sources.parquet_table import ParquetTable
from airlens.sources.store import Store

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Streaming compacts a partition once its small-file count exceeds both this threshold and its
# count of full-size files.
SMALL_FILES_TOLERATED = 64


def _get_partition_file_stats(
    table: ParquetTable, target_bytes: int, folders: list[str] | None
) -> DataFrame:
    """Return each partition's file count, total bytes, small-file count and ``mergeable`` flag."""
    sorted_sizes = array_sort(collect_list("length"))
    return (
        table.data_files(folders)
        .groupBy("folder")
        .agg(
            count("*").alias("files"),
            F.sum("length").alias("bytes"),
            count_if(col("length") < target_bytes / 2).alias("small"),
            (get(sorted_sizes, 0) + get(sorted_sizes, 1) < target_bytes / 2).alias(
                "mergeable"
            ),
        )
    )


def _compact_partitions(
    table: ParquetTable, partition_stats: DataFrame, target_bytes: int
) -> list[str]:
    """Rewrite the mergeable partitions into fewer files and return their folders."""
    target_file_counts = {
        partition.folder: min(
            math.ceil(partition.bytes / target_bytes), partition.files - 1
        )
        for partition in partition_stats.filter("mergeable").collect()
    }
    if target_file_counts:
        table.merge_files(target_file_counts)
    return list(target_file_counts)


def compact_table(table: ParquetTable, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact until no two files in a partition total less than half the target size.

    Per-file overhead inflates the size of tiny files, so a second, cheaper pass may be needed.
    """
    table.recover()
    folders = None
    while folders != []:
        folders = _compact_partitions(
            table, _get_partition_file_stats(table, target_bytes, folders), target_bytes
        )


def compact_fragmented_months(store: Store, months: Sequence[date]) -> None:
    """Compact any of the given months with too many small files, to keep reads cheap."""
    for table in store.monthly_tables():
        folders = table.folders_named(months)
        if table.count_files(folders) > SMALL_FILES_TOLERATED:
            is_fragmented = expr(
                f"small > greatest({SMALL_FILES_TOLERATED}, files - small)"
            )
            _compact_partitions(
                table,
                _get_partition_file_stats(table, TARGET_FILE_BYTES, folders).filter(
                    is_fragmented
                ),
                TARGET_FILE_BYTES,
            )


def compact_store(store: Store, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact the readings and summaries, and return a report row for each month with readings.

    File counts cover only the store's own files. Historical input tables are never rewritten.
    """

    def count_files_by_month(count_col: str) -> DataFrame:
        month_start = (
            substring_index("folder", "=", -1).cast("date").alias("month_start")
        )
        files_by_month = store.reading_table.data_files().groupBy(month_start)
        return materialize(files_by_month.agg(count("*").alias(count_col)))

    store.reading_table.recover()
    tables = (store.reading_table, store.summaries())
    files_before = count_files_by_month("files_before")
    run_concurrently(
        store.spark, *(partial(compact_table, table, target_bytes) for table in tables)
    )
    reading_stats = (
        store.measurements()
        .groupBy("month_start")
        .agg(
            count("*").alias("readings"),
            count_distinct("station_id").alias("station_count"),
            avg("pm25").alias("avg_pm25"),
        )
    )
    summary_stats = (
        store.summaries()
        .read()
        .groupBy("month_start")
        .agg(
            count("*").alias("summary_days"),
            F.sum("readings_count").alias("summarised_readings"),
        )
    )
    report = reading_stats
    for stats in (summary_stats, files_before, count_files_by_month("files_after")):
        report = report.join(stats, "month_start", "left").fillna(0, stats.columns[1:])
    return report.select(
        clock.month_label("month_start").alias("month"), *report.columns[1:]
    )
