"""Shared source, configuration and startup helpers for streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airlens.cluster import files
from airlens.sources.tables import TABLE_SCHEMAS, TableFolder

# State is never evicted, so default to RocksDB to keep it on disk and off the heap. Checkpoint only
# each batch's changes, and disable row tracking, which slows writes. Session settings take priority.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default, a file that lands with a week-old modification time would be ignored.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

MAX_BATCH_BYTES = 64 * 1024**3


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. If interrupted, it is replayed on restart with the same rows and ``name``."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def name(self) -> str:
        """A batch identifier that is unique across all streams."""
        return f"{self.stream_id}-{self.number}"


def read_stream(
    tables: TableFolder, table_name: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream a table's files with its declared schema, splitting any backlog into batches."""
    spark = tables.spark
    table_path = tables.require(table_name)
    options = {"maxBytesPerTrigger": max_batch_bytes, **UNLIMITED_FILE_AGE_OPTIONS}
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).options(**options)
    if files.is_folder(spark, table_path):
        return reader.parquet(files.literal(table_path))
    # The file source requires a directory or a glob, so match a single file with a glob pattern.
    pattern = "{" + files.base_name(table_path) + "}"
    return reader.parquet(files.join(files.literal(tables.path), pattern))


def start(
    stream_df: DataFrame,
    output_mode: str,
    write_batch: Callable[[MicroBatch], None],
    checkpoint: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` per batch, resuming from any existing checkpoint.

    With a ``trigger_interval``, such as ``"1 minute"``, the query runs until it is stopped.
    Without one, it processes all available data and terminates.
    """
    spark = stream_df.sparkSession

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        write_batch(MicroBatch(batch_df, stream_id, batch_id))

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
    )
    unset_keys = [
        key for key in _STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONFIG[key])
    try:
        return writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
