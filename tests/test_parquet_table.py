"""Tests for ParquetTable writes and recovery from jobs that fail mid-write."""

from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path
from threading import Lock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from airlens.cluster import files
from airlens.cluster.scratch import Scratch
from airlens.errors import BrokenStoreError
from airlens.schemas import DATE, LONG, build_schema
from airlens.sources.parquet_table import ParquetTable
from tests.helpers import assert_same_rows, measure_bytes_read, collect_sorted_rows

SCHEMA = build_schema(id=LONG, value=LONG, month=DATE)
JAN, FEB = date(2025, 1, 1), date(2025, 2, 1)


def rows(spark, *values):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*values))), SCHEMA.names), SCHEMA
    )


def read_stored_rows(table):
    return sorted(map(tuple, table.read().collect()))


@pytest.fixture
def table(spark, tmp_path):
    table = ParquetTable(
        spark, str(tmp_path / "table"), SCHEMA, ["month"], ["id"]
    ).create()
    table.append(rows(spark, (1, 10, JAN), (2, 20, JAN), (3, 30, FEB)))
    return table


def test_upsert_rewrites_only_affected_partitions(spark, table):
    february_files = sorted(Path(table.path, f"month={FEB}").iterdir())
    table.upsert(rows(spark, (2, 21, JAN), (4, 40, JAN)))
    assert read_stored_rows(table) == [
        (1, 10, JAN),
        (2, 21, JAN),
        (3, 30, FEB),
        (4, 40, JAN),
    ]
    assert sorted(Path(table.path, f"month={FEB}").iterdir()) == february_files
    assert not list(Path(table.path, "_staged").iterdir())
    assert not list(Path(table.path, "_applied").iterdir())


def test_fine_grained_upsert_distributes_small_and_large_partitions_across_tasks(
    spark, table
):
    small_partition_rows = [(day, 0, FEB + timedelta(day)) for day in range(10, 40)]
    large_partition_rows = [(row_id, 0, JAN) for row_id in range(100, 130)]
    before = read_stored_rows(table)
    replace(table, fine_grained=True).upsert(
        rows(spark, *small_partition_rows, *large_partition_rows)
    )
    assert read_stored_rows(table) == sorted(
        before + small_partition_rows + large_partition_rows
    )

    def get_writer_task_ids(partition_glob: str) -> set[str]:
        return {
            file.name.split("-")[1]
            for file in Path(table.path).glob(f"{partition_glob}/*.parquet")
        }

    assert (
        len(get_writer_task_ids("month=2025-0[23]-*")) > 2
        and len(get_writer_task_ids(f"month={JAN}")) > 2
    )


def test_recovers_partition_lost_in_interrupted_overwrite(spark, table, monkeypatch):
    def fail_between_delete_and_rename(self, new_rows):
        new_rows.drop("month").limit(0).write.parquet(
            f"{self.path}/month={JAN}", "overwrite"
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            ParquetTable, "_overwrite_partitions", fail_between_delete_and_rename
        )
        table.upsert(rows(spark, (2, 21, JAN)))
    assert read_stored_rows(table) == [(3, 30, FEB)]

    table.upsert(rows(spark, (2, 22, JAN)))
    table.recover()
    assert read_stored_rows(table) == [(1, 10, JAN), (2, 22, JAN), (3, 30, FEB)]


def test_rewrite_once_is_idempotent_and_can_empty_partition(table):
    def move_and_increment(df):
        return df.withColumns({"month": lit(FEB), "value": col("value") + 1})

    for _ in range(2):
        table.rewrite_once("batch-1", table.read(), move_and_increment)
    assert read_stored_rows(table) == [(1, 11, FEB), (2, 21, FEB), (3, 31, FEB)]


def test_append_does_not_commit_task_output_from_failed_job(spark, table):
    stale_task_dir = Path(
        table.path, "_temporary/0/task_202501010000_0001_m_000000", f"month={JAN}"
    )
    stale_task_dir.mkdir(parents=True)
    pq.write_table(
        pa.table({"id": [4], "value": [40]}), stale_task_dir / "part-0.parquet"
    )
    table.append(rows(spark, (4, 40, JAN)))
    assert [row[0] for row in read_stored_rows(table)] == [1, 2, 3, 4]


@pytest.fixture(params=["mounted", "remote"])
def either_file_system(request, monkeypatch):
    if request.param == "remote":
        monkeypatch.setattr(files, "mounted", lambda spark, path: None)


def test_compaction_avoids_full_table_scan_per_partition(spark, table):
    month_expr = "add_months(DATE '2020-01-01', int(id % 16)) AS month"
    ids = spark.range(320_000, numPartitions=3)
    table.append(ids.selectExpr("id", "xxhash64(id) AS value", month_expr))
    before = table.read().toArrow()
    folders = [folder.name for folder in Path(table.path).glob("month=202[01]-*")]
    table_bytes = sum(
        file.stat().st_size for file in Path(table.path).glob("*/*.parquet")
    )

    read_amplification = (
        measure_bytes_read(spark, lambda: table.merge_files(dict.fromkeys(folders, 2)))
        / table_bytes
    )

    assert 1 < read_amplification < 10
    assert_same_rows(table.read(), before)
    for folder in folders:
        compacted_files = Path(table.path, folder).glob("*.parquet")
        low_ids, high_ids = sorted(
            pq.ParquetFile(file).read()["id"].to_pylist() for file in compacted_files
        )
        assert low_ids + high_ids == sorted(low_ids + high_ids)


@pytest.mark.usefixtures("either_file_system")
def test_recovers_partition_lost_in_interrupted_compaction(spark, table, monkeypatch):
    # Partitions are compacted concurrently, and two overwrites of the same directory
    # would delete each other's files.
    overwrite_lock = Lock()

    def fail_between_delete_and_rename(self, merged):
        with overwrite_lock:
            merged.drop("month").limit(0).write.parquet(
                f"{self.path}/month={JAN}", "overwrite"
            )
        raise InterruptedError

    table.append(rows(spark, (4, 40, JAN), (5, None, FEB)))
    before = read_stored_rows(table)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ParquetTable, "_overwrite", fail_between_delete_and_rename)
        table.merge_files(dict.fromkeys(table.folders_named([JAN, FEB]), 1))
    table.recover()
    assert read_stored_rows(table) == before
    assert collect_sorted_rows(table.data_files(), "folder") == [
        (f"month={JAN}",),
        (f"month={FEB}",),
    ]


def test_compaction_keeps_original_files_when_copy_is_incomplete(table, monkeypatch):
    def copy_one_row(self, source, folders):
        self.append(source.read(folders).limit(1))

    before = collect_sorted_rows(table.data_files())
    monkeypatch.setattr(ParquetTable, "append_copy", copy_one_row)
    with pytest.raises(BrokenStoreError):
        table.merge_files({f"month={JAN}": 1})
    assert collect_sorted_rows(table.data_files()) == before


@pytest.mark.usefixtures("either_file_system")
def test_append_copy_preserves_existing_rows(tmp_path, table):
    target = replace(table, path=str(tmp_path / "a copy [100%]")).create()
    target.append_copy(table)
    target.append_copy(table, [f"month={FEB}"])
    assert read_stored_rows(target) == [*read_stored_rows(table), (3, 30, FEB)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with Scratch(spark) as scratch:
        url = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()[0]
        file = Path(url.removeprefix("file:"))
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()
