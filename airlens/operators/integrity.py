"""Integrity checks for table constraints that a database would enforce but Parquet does not.

Normal loads preserve these constraints. Imported tables, manually added files and concurrent loads
may violate them, which would silently corrupt every report.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, zeroifnull

from airlens.config import MEASURES, PHYSICAL_RANGES
from airlens.operators.joins import combine_single_rows, union_by_name
from airlens.schemas import READING_KEY


def _count_if_any(conditions: Sequence[str]) -> Column:
    return expr(f"count_if({' OR '.join(conditions)})")


def _count_incomplete_rows(*required_cols: str) -> Column:
    return _count_if_any([f"{column} IS NULL" for column in required_cols]).alias(
        "required_fields"
    )


def _count_duplicates(df: DataFrame, key_cols: Sequence[str], rule: str) -> DataFrame:
    """Count duplicate rows beyond the first per key. As in SQL, null keys are never duplicates."""
    key_counts = df.dropna(subset=list(key_cols)).groupBy(*key_cols).count()
    return key_counts.agg(expr(f"zeroifnull(sum(count - 1)) AS {rule}"))


def _build_check_results(table: str, *counts: DataFrame) -> DataFrame:
    results = combine_single_rows(*counts).unpivot(
        "checked_rows", None, "rule", "violations"
    )
    return results.select(
        lit(table).alias("table_name"), "rule", "checked_rows", "violations"
    )


def _check_station_constraints(stations: DataFrame) -> DataFrame:
    incomplete_count = _count_incomplete_rows(
        "station_id", "station_name", "city", "state"
    )
    return _build_check_results(
        "stations",
        stations.agg(count("*").alias("checked_rows"), incomplete_count),
        _count_duplicates(stations, ["station_id"], "unique_id"),
        _count_duplicates(stations, ["station_name"], "unique_name"),
    )


def _check_reading_constraints(readings: DataFrame, stations: DataFrame) -> DataFrame:
    # Spark sorts NaN above infinity, so NaN counts as a violation of both checks.
    non_finite = [f"abs({measure}) >= double('inf')" for measure in MEASURES]
    out_of_range = [
        f"{m} NOT BETWEEN {low} AND {high}"
        for m, (low, high) in PHYSICAL_RANGES.items()
    ]
    by_station = readings.groupBy("station_id").agg(
        count("*").alias("checked_rows"),
        _count_incomplete_rows("measurement_id", *READING_KEY),
        _count_if_any(non_finite).alias("finite_values"),
        _count_if_any(out_of_range).alias("physical_ranges"),
    )
    known_stations = stations.selectExpr("station_id", "true AS is_known").distinct()
    counts = by_station.join(known_stations, "station_id", "left").selectExpr(
        *by_station.columns[1:],
        "IF(is_known OR station_id IS NULL, 0, checked_rows) AS known_station",
    )
    return _build_check_results(
        "measurements",
        counts.agg(*(zeroifnull(F.sum(name)).alias(name) for name in counts.columns)),
        _count_duplicates(readings, ["measurement_id"], "unique_id"),
        _count_duplicates(readings, READING_KEY, "unique_station_and_time"),
    )


def count_constraint_violations(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Count the violating rows per table and rule. All violation counts are 0 in a valid store."""
    return union_by_name(
        _check_station_constraints(stations),
        _check_reading_constraints(readings, stations),
    )
