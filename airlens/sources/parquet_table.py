"""A Parquet table with an explicit schema, written so that an interrupted job can be rerun.

Concurrent writers are not supported.
"""

import json
import os
import random
import shutil
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, substring_index, xxhash64
from pyspark.sql.types import StructType

from airlens.cluster import files
from airlens.cluster.concurrency import run_concurrently
from airlens.cluster.partitioning import get_parallelism, get_shuffle_partitions
from airlens.cluster.scratch import Scratch
from airlens.errors import BrokenStoreError
from airlens.operators.joins import broadcast_if_small

_CHANGE_MANIFEST_FILE = "change.json"
_APPLIED_CHANGES_DIR = "_applied"


def _checksum(df: DataFrame) -> str:
    """Return an order-independent checksum: the row count and the sum of the row hashes."""
    count, hash_sum = df.agg(
        F.count("*"), F.sum(xxhash64("*").cast("decimal(38, 0)"))
    ).first()
    return f"{count}:{hash_sum}"


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table at ``path``, whose files are sorted by ``key``.

    Partition columns must be non-null dates or numbers and come last in ``schema``. A ``clustered``
    table is range-partitioned so that each file holds a separate key range, which costs a sampling
    pass. A ``fine_grained`` table has so many partitions that opening files may cost more than
    writing them, so a write to many partitions is spread across tasks regardless of its size.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    key: Sequence[str] = ()
    clustered: bool = False
    fine_grained: bool = False

    def create(self) -> "ParquetTable":
        """Create an empty table if it does not exist."""
        files.make_folder(self.spark, self.path)
        return self

    def read(self, partition_dirs: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others.

        Files added after this call are not included in the result.
        """
        return self._load(
            self.spark.read.format("parquet"), self.schema, partition_dirs
        )

    def folders_named(self, values: Iterable) -> list[str]:
        """Return the directory names for the given values of the first partition column."""
        return [f"{self.partition_by[0]}={value}" for value in values]

    def folders_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition directories that the rows of ``df`` belong to."""
        partitions = df.select(*self.partition_by).distinct()
        return [name for (name,) in partitions.select(self._folder_name()).collect()]

    def count_files(self, partition_dirs: Sequence[str]) -> int:
        """Return the maximum file count across the given partitions."""
        counts = (
            files.count(self.spark, self.path, f"{folder}/*.parquet")
            for folder in partition_dirs
        )
        return max(counts, default=0)

    def data_files(self, partition_dirs: Sequence[str] | None = None) -> DataFrame:
        """List each data file's ``length`` in bytes, partition ``folder`` and ``name``."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        listing = self._load(
            reader, StructType.fromDDL(files.LISTING_SCHEMA), partition_dirs
        )
        depth = len(self.partition_by)
        folder = substring_index(substring_index("path", "/", -depth - 1), "/", depth)
        name = substring_index("path", "/", -1)
        return listing.select("length", folder.alias("folder"), name.alias("name"))

    def partition(self, value: int) -> "ParquetTable":
        """Return one top-level partition as a table, without its partition column."""
        partition_col, *remaining_cols = self.partition_by
        return replace(
            self,
            path=files.join(self.path, f"{partition_col}={value}"),
            schema=StructType(
                [field for field in self.schema if field.name != partition_col]
            ),
            partition_by=remaining_cols,
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition and sort ``df`` to write a few evenly sized files despite partition skew."""
        sort_cols = [*self.partition_by, *self.key]
        if self.clustered:
            balanced_df = df.repartitionByRange(*sort_cols)
        else:
            balanced_df = df.hint("rebalance", *self.partition_by)
        return balanced_df.sortWithinPartitions(*sort_cols)

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        # A failed job leaves its completed task output under _temporary/<attempt>. With the default
        # attempt id, the next job would commit that output along with its own.
        attempt_id = random.SystemRandom().randrange(1, 2**31)
        writer = self._writer(df).option(
            "mapreduce.job.application.attempt.id", attempt_id
        )
        writer.mode("append").parquet(self.path)

    def append_copy(
        self, source: "ParquetTable", partition_dirs: Sequence[str] | None = None
    ) -> None:
        """Append all rows, or only the given partitions, of a table with the same layout.

        On a mounted file system, tasks copy the files directly to avoid re-encoding the data.
        """
        source_root, target_root = (
            files.mounted(self.spark, table.path) for table in (source, self)
        )
        if not (source_root and target_root):
            self.append(source.read(partition_dirs))
            return
        batch_id = uuid.uuid4().hex

        def copy_file(file) -> None:
            target_dir = os.path.join(target_root, file.folder)
            os.makedirs(target_dir, exist_ok=True)
            temp_path = os.path.join(target_dir, f".{uuid.uuid4().hex}.draft")
            shutil.copyfile(
                os.path.join(source_root, file.folder, file.name), temp_path
            )
            # A retried task writes to the same file name, so retries do not duplicate rows.
            os.replace(
                temp_path, os.path.join(target_dir, f"part-{batch_id}-{file.name}")
            )

        listing = source.data_files(partition_dirs)
        listing.coalesce(get_parallelism(listing)).foreach(copy_file)

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key, rewriting only the affected partitions."""
        self.recover()
        with Scratch(self.spark) as scratch:
            if not files.count(self.spark, self.path, f"{self.partition_by[0]}=*"):
                self._overwrite_partitions(
                    scratch.materialize(df) if self.fine_grained else df
                )
                return
            updates_df = scratch.materialize(df.select(self.schema.names))
            existing_df = self.read(self.folders_of(updates_df))
            unchanged_df = existing_df.join(
                broadcast_if_small(updates_df), list(self.key), "left_anti"
            )
            self._replace_unnamed(
                unchanged_df.unionByName(updates_df).to(self.schema).write.parquet
            )

    def merge_files(self, file_counts: dict[str, int]) -> None:
        """Compact each partition into the given number of files, range-partitioned by key.

        The original files are removed only after a staged copy passes checksum verification. That
        copy is kept until the compacted files pass the same check.
        """
        self.recover()
        partition_dirs = list(file_counts)

        def copy_to(path: str) -> None:
            replace(self, path=path).create().append_copy(self, partition_dirs)

        checksum = _checksum(self.read(partition_dirs))
        self._replace_unnamed(copy_to, file_counts=file_counts, checksum=checksum)

    def rewrite_once(
        self,
        change: str,
        partitions: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the given partitions by applying ``transform`` to their rows.

        This is a no-op if the named ``change`` has already been applied, so ``transform`` does not
        need to be idempotent.
        """
        self.recover()
        if files.exists(self.spark, self._receipt(change)):
            return
        if partition_dirs := self.folders_of(partitions):
            transformed_df = transform(self.read(partition_dirs)).to(self.schema)
            self._replace(
                transformed_df.write.parquet, change, may_empty=partition_dirs
            )

    def recover(self) -> None:
        """Apply any change that an earlier run staged but did not commit."""
        for manifest_path in files.glob_paths(
            self.spark, self.path, f"_staged/*/{_CHANGE_MANIFEST_FILE}"
        ):
            self._apply(manifest_path.removesuffix(_CHANGE_MANIFEST_FILE))

    def _replace_unnamed(self, write_rows: Callable[[str], None], **metadata) -> None:
        commit_marker = files.TempFolder(
            self.spark, files.join(self.path, _APPLIED_CHANGES_DIR)
        )
        self._replace(
            write_rows, files.base_name(commit_marker.path), may_empty=[], **metadata
        )
        # The marker is unused once the staging directory is gone, and a stream would pile them up.
        commit_marker.remove()

    def _replace(
        self,
        write_rows: Callable[[str], None],
        change: str,
        may_empty: list[str],
        **metadata,
    ) -> None:
        """Stage and apply a change, so ``recover`` can retry the non-atomic partition overwrite."""
        staging_dir = files.TempFolder(self.spark, files.join(self.path, "_staged"))
        data_path = files.join(staging_dir.path, "rows")
        write_rows(data_path)
        non_empty_dirs = self.folders_of(self._read(data_path)) if may_empty else []
        manifest = {
            "change": change,
            "emptied": sorted(set(may_empty) - set(non_empty_dirs)),
            **metadata,
        }
        self._verify(self._read(data_path), manifest)
        files.write_text_atomic(
            self.spark,
            files.join(staging_dir.path, _CHANGE_MANIFEST_FILE),
            json.dumps(manifest),
        )
        self._apply(staging_dir.path)
        staging_dir.remove()

    def _apply(self, staging_path: str) -> None:
        manifest = json.loads(
            files.read_text(self.spark, files.join(staging_path, _CHANGE_MANIFEST_FILE))
        )
        commit_marker = self._receipt(manifest["change"])
        if files.exists(self.spark, commit_marker):
            return
        staged_df = self._read(files.join(staging_path, "rows"))
        if file_counts := manifest.get("file_counts"):
            self._overwrite_merged(staged_df, file_counts)
            self._verify(self.read(list(file_counts)), manifest)
        else:
            self._overwrite_partitions(staged_df)
        for partition_dir in manifest["emptied"]:
            empty_df = staged_df.drop(*self.partition_by).limit(0)
            empty_df.write.mode("overwrite").parquet(
                files.join(self.path, partition_dir)
            )
        files.write_text_atomic(self.spark, commit_marker, "")

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(files.literal(path))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.to(self.schema).write.partitionBy(*self.partition_by)

    def _overwrite_partitions(self, df: DataFrame) -> None:
        num_tasks = get_shuffle_partitions(df)
        sort_cols = [*self.partition_by, *self.key]
        if self.fine_grained and len(self.folders_of(df)) > num_tasks:
            self._overwrite(
                df.repartitionByRange(num_tasks, *sort_cols).sortWithinPartitions(
                    *sort_cols
                )
            )
        else:
            self._overwrite(self.arrange(df))

    def _overwrite(self, sorted_df: DataFrame) -> None:
        writer = self._writer(sorted_df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def _overwrite_merged(self, df: DataFrame, file_counts: dict[str, int]) -> None:
        """Run one compaction job per partition, each reading only its own staged directory."""

        def compact_partition(partition_dir: str, num_files: int) -> None:
            self._overwrite(
                self._arrange_in(
                    df.filter(self._folder_name() == partition_dir), num_files
                )
            )

        jobs = (
            partial(compact_partition, *partition) for partition in file_counts.items()
        )
        run_concurrently(self.spark, *jobs, at_most=2 * get_parallelism(df))

    def _arrange_in(self, df: DataFrame, num_files: int) -> DataFrame:
        """Split a partition into ``num_files`` sorted key ranges, with no shuffle for one file."""
        partitioned_df = (
            df.repartitionByRange(num_files, *self.key)
            if num_files > 1
            else df.coalesce(1)
        )
        return partitioned_df.sortWithinPartitions(*self.partition_by, *self.key)

    def _verify(self, df: DataFrame, manifest: dict) -> None:
        if "checksum" in manifest and _checksum(df) != manifest["checksum"]:
            raise BrokenStoreError(
                f"Rewritten rows of {self.path} differ from the stored ones."
            )

    def _receipt(self, change: str) -> str:
        return files.join(self.path, _APPLIED_CHANGES_DIR, change)

    def _folder_name(self) -> Column:
        parts = ", ".join(
            f"concat('{name}=', string({name}))" for name in self.partition_by
        )
        return expr(f"concat_ws('/', {parts})")

    def _load(
        self,
        reader: DataFrameReader,
        schema: StructType,
        partition_dirs: Sequence[str] | None,
    ) -> DataFrame:
        if partition_dirs is None:
            return reader.schema(schema).load(files.literal(self.path))
        if existing_paths := list(
            map(
                files.literal,
                files.find_existing_paths(self.spark, self.path, partition_dirs),
            )
        ):
            return (
                reader.schema(schema).option("basePath", self.path).load(existing_paths)
            )
        empty_df = self.spark.range(0).limit(0)
        return empty_df.select(
            *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
        )
