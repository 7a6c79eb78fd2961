"""Materialize intermediate DataFrames as Parquet in the shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, supports
column pruning and gives the planner accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airlens.cluster import files
from airlens.errors import AirlensError

# Writes a DataFrame and reads it back: either ``materialize`` or ``Scratch.materialize``.
MaterializeFn = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise AirlensError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = files.TempFolder(spark, tempfile.gettempdir())
    sc.setCheckpointDir(temp_dir.path)
    temp_dir.remove_at_exit()
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return files.join(
        get_checkpoint_dir(spark), f"airlens-{purpose}-{uuid.uuid4().hex}"
    )


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(files.literal(path))


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet and read it back. The files are deleted on application exit."""
    temp_dir = files.TempFolder(
        rows.sparkSession, get_checkpoint_dir(rows.sparkSession)
    )
    materialized_df = _write_and_read(rows, temp_dir.path)
    temp_dir.remove_at_exit()
    return materialized_df


class Scratch:
    """Context manager for intermediate tables that are deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._folder = files.TempFolder(spark, get_checkpoint_dir(spark))

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Write the DataFrame to Parquet and read it back. Only valid until the context exits."""
        return _write_and_read(rows, files.join(self._folder.path, uuid.uuid4().hex))
