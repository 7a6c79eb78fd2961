"""Pre-load export audits and post-load integrity checks. The store is never modified."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.cluster.concurrency import run_concurrently
from airlens.cluster.scratch import Scratch, materialize
from airlens.config import DEFAULT_NETWORK, NetworkConfig
from airlens.errors import BrokenStoreError
from airlens.operators import export_audit
from airlens.operators.cleaning import parse_raw_columns
from airlens.operators.integrity import count_constraint_violations
from airlens.operators.joins import join_lookup_table, union_by_name
from airlens.operators.stations import resolve_stations, with_station_name
from airlens.sources import outputs
from airlens.sources.exports import Exports, read_named_exports
from airlens.sources.parquet_layouts import STORED_TIME_FORMAT
from airlens.sources.tables import StoredTables


def profile(exports: Exports) -> DataFrame:
    """Compute summary statistics for each measure in each export."""
    return export_audit.profile_measures(exports.rows)


def profile_files(
    spark: SparkSession, paths: Sequence[str], network: NetworkConfig = DEFAULT_NETWORK
) -> DataFrame:
    """Profile the given Parquet files, CSV files or folders of Parquet files."""
    return profile(read_named_exports(spark, paths, network.time_formats))


def quarantine_rejected_rows(
    export_rows: DataFrame,
    registry: DataFrame,
    tables: StoredTables,
    folder: str,
    network: NetworkConfig = DEFAULT_NETWORK,
) -> DataFrame:
    """Write the rows that a load would reject, with their raw values and rejection reason."""
    rows_with_station = with_station_name(export_rows, registry, network)
    rejected = export_audit.rejected_rows(
        rows_with_station,
        tables.stations(),
        tables.measurements(),
        network.time_formats,
    )
    return outputs.write_table(rejected, folder, "quarantine")


def audit_files(
    paths: Sequence[str],
    registry: DataFrame,
    tables: StoredTables,
    folder: str,
    network: NetworkConfig = DEFAULT_NETWORK,
) -> DataFrame:
    """Report what a load would insert, drop, clamp or skip.

    Accepts Parquet and CSV exports, or folders of them, and reads them once, as a load would.
    Writes ``cell_audit``, ``quarantine``, ``conflicts`` and ``file_report``, and returns
    ``file_report``, which has one row per file.
    """
    spark = tables.spark
    time_formats = (*network.time_formats, STORED_TIME_FORMAT)
    stored_tables = tables.stations(), tables.measurements()
    with Scratch(spark) as scratch:
        exports = read_named_exports(
            spark,
            paths,
            network.time_formats,
            csv_in_folders=True,
            keep=scratch.materialize,
        )
        raw_rows = scratch.materialize(exports.cells())
        resolved = resolve_stations(exports.files, registry, network)
        station_names = scratch.materialize(
            resolved.select("file_name", "station_name")
        )
        rows_with_station = join_lookup_table(
            raw_rows, station_names, "file_name", "row_no"
        )

        def make_write_task(
            name: str, audit: Callable[..., DataFrame], *inputs
        ) -> Callable[[], DataFrame]:
            return lambda: outputs.write_table(audit(*inputs), folder, name)

        cell_audit, rejected, conflicts = run_concurrently(
            spark,
            make_write_task("cell_audit", export_audit.cell_audit, raw_rows),
            make_write_task(
                "quarantine",
                export_audit.rejected_rows,
                rows_with_station,
                *stored_tables,
                time_formats,
            ),
            make_write_task(
                "conflicts",
                export_audit.conflicting_readings,
                rows_with_station,
                *stored_tables,
                time_formats,
            ),
        )
        ingest_audit = export_audit.ingest_audit(
            parse_raw_columns(raw_rows, ["pm25"], time_formats)
        )
        report = _build_file_report(
            station_names, ingest_audit, cell_audit, rejected, conflicts
        )
        return outputs.write_table(report, folder, "file_report")


def _build_file_report(
    station_names: DataFrame,
    ingest_audit: DataFrame,
    cell_audit: DataFrame,
    rejected: DataFrame,
    conflicts: DataFrame,
) -> DataFrame:
    reason_exprs = (
        f"int(reason = '{reason}') AS {reason}"
        for reason in ("already_stored", "repeated")
    )
    out_of_range_expr = "below_range + above_range AS out_of_range_cells"
    counts = union_by_name(
        ingest_audit.select("file_name", "raw_rows", "dropped", "pm25_valid"),
        rejected.selectExpr("file_name", *reason_exprs),
        cell_audit.selectExpr("file_name", "junk AS junk_cells", out_of_range_expr),
        conflicts.selectExpr("file_name", "1 AS conflicting_cells"),
    )
    totals = counts.groupBy("file_name").agg(
        *(F.sum(c).alias(c) for c in counts.columns[1:])
    )
    return (
        station_names.join(totals, "file_name", "left")
        .fillna(0)
        .selectExpr(
            *(
                "file_name",
                "station_name",
                "raw_rows",
                "dropped",
                "already_stored",
                "repeated",
            ),
            "raw_rows - dropped - already_stored - repeated AS new_rows",
            *("pm25_valid", "junk_cells", "out_of_range_cells", "conflicting_cells"),
        )
    )


def require_integrity(tables: StoredTables) -> DataFrame:
    """Return the constraint check results, or raise on any violation so that a scheduler stops."""
    check_results = materialize(
        count_constraint_violations(tables.measurements(), tables.stations())
    )
    if failed_checks := sorted(check_results.filter("violations > 0").collect()):
        details = ", ".join(
            f"{row.table_name}.{row.rule} ({row.violations})" for row in failed_checks
        )
        raise BrokenStoreError(f"Stored rows break these rules: {details}.")
    return check_results
