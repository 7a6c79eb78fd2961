"""Queries that read, clean and audit the landed exports."""

from pyspark.sql import DataFrame, SparkSession

from airlens.cluster.scratch import new_scratch_path
from airlens.operators import cleaning, csv_lines, export_audit
from airlens.operators.joins import union_by_name
from airlens.operators.stations import resolve_stations, with_station_name
from airlens.plans import inspection
from airlens.sources.exports import parse_landed_exports
from airlens.sources.tables import TableFolder


def extract_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw export rows into typed readings, dropping rows without a valid timestamp."""
    return cleaning.extract_readings(TableFolder(spark, data_dir).export_rows())


def extract_csv_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV exports into typed readings using each file's own header."""
    return csv_lines.extract_csv_readings(TableFolder(spark, data_dir).export_lines())


def resolve_export_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each export's site and station from its file name."""
    tables = TableFolder(spark, data_dir)
    file_names = union_by_name(tables.export_rows(), tables.export_lines()).select(
        "file_name"
    )
    return resolve_stations(file_names.distinct(), tables.station_registry())


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed and clamped readings with their station and air-quality category."""
    tables = TableFolder(spark, data_dir)
    return cleaning.clean_readings(tables.export_rows(), tables.station_registry())


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export's row count, rows that would be dropped and PM2.5 availability."""
    rows = TableFolder(spark, data_dir).export_rows()
    return export_audit.ingest_audit(cleaning.parse_raw_columns(rows, ["pm25"]))


def profile_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, spread, min, max and quartiles per export and measure."""
    return inspection.profile(
        parse_landed_exports(TableFolder(spark, data_dir).export_rows())
    )


def export_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw null markers, unparseable values and out-of-range values per export and measure."""
    return export_audit.cell_audit(TableFolder(spark, data_dir).export_rows())


def quarantine_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the export rows that a load would reject and return them with the reason."""
    tables = TableFolder(spark, data_dir)
    quarantined = inspection.quarantine_rejected_rows(
        tables.export_rows(),
        tables.station_registry(),
        tables,
        new_scratch_path(spark, "quarantine"),
    )
    return quarantined.selectExpr("file_name", "row_no", "ts AS raw_ts", "reason")


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return re-exported values that conflict with stored values and that a load would ignore."""
    tables = TableFolder(spark, data_dir)
    rows_with_station = with_station_name(
        tables.export_rows(), tables.station_registry()
    )
    return export_audit.conflicting_readings(
        rows_with_station, tables.stations(), tables.measurements()
    )
