"""Skew-tolerant joins for data in which one station or file has a large share of all rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, expr, lit, pmod, sequence

from airlens.cluster import files

BROADCAST_THRESHOLD_BYTES = 16 * 1024 * 1024
BROADCAST_ROWS = 250_000
NUM_SALT_BUCKETS = 32


def join_lookup_table(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    salt_by: str,
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Join unaggregated rows to a stored lookup table that has one row per join key.

    A lookup table whose files are small is broadcast to avoid a shuffle. Otherwise the join is
    salted by ``salt_by``, a column that varies among the rows of one key, and adaptive query
    execution splits any partition that is still too large. ``how`` is ``inner`` or ``left``.
    """
    if files.is_within_file_size_limit(lookup, broadcast_bytes):
        return df.join(broadcast(lookup), on, how)
    salted = df.withColumn("salt", pmod(F.hash(salt_by), lit(NUM_SALT_BUCKETS)))
    replicated = lookup.withColumn(
        "salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted.join(replicated, [on, "salt"], how).drop("salt")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast or sort-merge join by row count, where file size understates data size."""
    return df.hint("broadcast" if df.count() <= BROADCAST_ROWS else "merge")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the left side's join key columns."""
    renamed = {key: f"right_{key}" for key in on}
    condition = expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in renamed.items())
    )
    return left.join(right.withColumnsRenamed(renamed), condition, how).drop(
        *renamed.values()
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    unioned = union_by_name(*dfs)
    return unioned.selectExpr(
        *(f"max({column}) AS {column}" for column in unioned.columns)
    )
