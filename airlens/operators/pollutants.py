"""A dimension table of the reported pollutants, and lookup expressions keyed by pollutant name."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from airlens.config import LIMITS, REPORTED_POLLUTANTS


def create_pollutant_table(
    spark: SparkSession, names: Iterable[str] = REPORTED_POLLUTANTS
) -> DataFrame:
    """Create a DataFrame with a ``pollutant`` column and one row per name."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(names))).alias("pollutant")
    )


def get_pollutant_limit(pollutant_col: str) -> Column:
    """Return the limit for the pollutant named in ``pollutant_col``, or null if it has none."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {limit}D" for name, limit in LIMITS.items()
    )
    return expr(f"CASE {pollutant_col} {when_clauses} END")


def get_pollutant_value(pollutant_col: str) -> Column:
    """Return each row's value for the pollutant named in ``pollutant_col``."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {name}" for name in REPORTED_POLLUTANTS
    )
    return expr(f"CASE {pollutant_col} {when_clauses} END")
