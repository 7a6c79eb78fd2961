"""Helpers for building small test tables and comparing results."""

from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from airlens.config import EXPORT_HEADERS, REQUIRED_COLUMNS
from airlens.sources.tables import TABLE_SCHEMAS


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_reading(
    station_id: int, ts: str | datetime, pm25: float | None = None, **extra_columns
) -> dict:
    return {"station_id": station_id, "ts": at(str(ts)), "pm25": pm25, **extra_columns}


def series(station_id: int, start: str, values, minutes: float = 15) -> list[dict]:
    """Build evenly spaced PM2.5 readings."""
    step = timedelta(minutes=minutes)
    return [
        make_reading(station_id, at(start) + i * step, value)
        for i, value in enumerate(values)
    ]


def make_station(
    station_id: int, name: str | None = None, city="Velmora", state="Ostrevane"
) -> dict:
    name = f"Station {station_id}" if name is None else name
    return {
        "station_id": station_id,
        "station_name": name,
        "city": city,
        "state": state,
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_dataframe(
    spark: SparkSession, rows: list[dict], table_name: str = "measurements"
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_export(path: Path, **columns: list | pa.Array) -> str:
    """Write a Parquet export, filling omitted required columns with the ``NA`` marker."""
    n_rows = len(next(iter(columns.values())))
    defaults = {
        column: pa.array(["NA"] * n_rows, pa.string()) for column in REQUIRED_COLUMNS
    }
    data = {
        column: values
        for column, values in (defaults | columns).items()
        if values is not None
    }
    path.parent.mkdir(exist_ok=True)
    pq.write_table(pa.table({EXPORT_HEADERS.get(c, c): data[c] for c in data}), path)
    return str(path)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    return [tuple(row) for row in df.select(*columns or "*").collect()]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(
        collect_rows(df, *columns), key=lambda row: [(v is not None, v) for v in row]
    )


def measure_bytes_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of bytes a local session scans while running ``action``."""

    def get_total_bytes_read() -> int:
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    # Disable vectored reads, which Hadoop excludes from its statistics.
    vectored_io_key = "parquet.hadoop.vectored.io.enabled"
    bytes_before = get_total_bytes_read()
    spark.conf.set(vectored_io_key, "false")
    try:
        action()
    finally:
        spark.conf.unset(vectored_io_key)
    return get_total_bytes_read() - bytes_before


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``folder``."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use a 1e-9 tolerance."""
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    schemas = [list(zip(t.schema.names, t.schema.types)) for t in tables]
    assert schemas[0] == schemas[1]
    assert len(tables[0]) == len(tables[1])
    sort_columns = sorted(
        schemas[0], key=lambda column: pa.types.is_floating(column[1])
    )
    actual_sorted, expected_sorted = (
        t.sort_by([(name, "ascending") for name, _ in sort_columns]) for t in tables
    )
    for name, dtype in sort_columns:
        if pa.types.is_floating(dtype):
            assert (
                actual_sorted[name].is_null().equals(expected_sorted[name].is_null())
            ), name
            np.testing.assert_allclose(
                actual_sorted[name], expected_sorted[name], 1e-9, 1e-9, err_msg=name
            )
        else:
            assert (
                actual_sorted[name].to_pylist() == expected_sorted[name].to_pylist()
            ), name
