"""Partitioning helpers for CPU-heavy stages, where Spark's size-based splits leave cores idle."""

from pyspark.sql import DataFrame, GroupedData

from airlens.cluster import files

# Spark's minimum split size is 4 MB, so at this input size per core, half the cores would be idle.
_BYTES_PER_CORE = 2 * 1024 * 1024


def get_parallelism(df: DataFrame) -> int:
    """Return the cluster's default parallelism."""
    return df.sparkSession.sparkContext.defaultParallelism


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small file-backed DataFrame across all cores. Large inputs are not shuffled."""
    is_small = files.is_within_file_size_limit(
        df, get_parallelism(df) * _BYTES_PER_CORE
    )
    return df.repartition(get_parallelism(df)) if is_small else df


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count before AQE coalescing, with at least one per core."""
    return max(
        get_parallelism(df),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def group_with_fixed_partitions(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` using a fixed number of partitions, which AQE does not coalesce."""
    return df.repartition(get_shuffle_partitions(df), *keys).groupBy(*keys)
