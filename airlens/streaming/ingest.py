"""Streaming ingestion of exports, from files in a landing directory or rows of a table.

Readings are deduplicated against the store itself, so duplicates of any age are detected and
replaying a batch after a restart is idempotent.
"""

from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from airlens.cluster import files
from airlens.cluster.partitioning import get_parallelism
from airlens.cluster.scratch import Scratch
from airlens.config import DEFAULT_NETWORK, NetworkConfig
from airlens.errors import MissingDataError
from airlens.functions.file_names import source_file_name
from airlens.operators.loading import deduplicate_readings
from airlens.plans.compaction import compact_fragmented_months
from airlens.plans.load import Load, begin_load
from airlens.schemas import READING_KEY
from airlens.sources.exports import (
    Exports,
    list_hidden_exports,
    parse_landed_exports,
    read_listed_exports,
    read_parquet_exports,
)
from airlens.sources.parquet_layouts import PARQUET_SUFFIX
from airlens.sources.store import Store
from airlens.streaming.following import RefreshCallback
from airlens.streaming.runner import (
    UNLIMITED_FILE_AGE_OPTIONS,
    MAX_BATCH_BYTES,
    MicroBatch,
    start,
)

_AUDIT_TABLE = "stream_audit"


def find_superseding_readings(
    incoming_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return incoming rows that supersede the stream's stored readings with the same key.

    A row supersedes a reading if it sorts earlier by file name and row number. It inherits that
    reading's ``measurement_id``.
    """
    existing_lineage = existing_df.select(
        *READING_KEY,
        struct("file_name", "row_no").alias("held_by"),
        "measurement_id",
    )
    return (
        deduplicate_readings(incoming_df)
        .join(existing_lineage, READING_KEY)
        .filter("struct(file_name, row_no) < held_by")
        .drop("held_by")
    )


def _parse_micro_batch(df: DataFrame, network: NetworkConfig) -> Exports:
    """Parse a micro-batch, repartitioning first if needed, as it is often a single small file."""
    if df.rdd.getNumPartitions() <= get_parallelism(df) / 2:
        df = df.repartition(get_parallelism(df))
    return parse_landed_exports(df, network.time_formats)


def _find_replacements(load: Load, stream_id: str) -> DataFrame | None:
    existing_df = load.stored_nearby().filter(col("stream_id") == stream_id)
    replacements = load.scratch.materialize(
        find_superseding_readings(load.readings, existing_df)
    )
    return None if replacements.isEmpty() else replacements


def _audit_path(store: Store, batch_name: str) -> str:
    return files.join(store.root, _AUDIT_TABLE, f"batch={batch_name}")


def _store_batch(
    load: Load,
    stream_id: str,
    batch_name: str,
    refresh_summaries: bool,
    refresh: RefreshCallback | None,
) -> None:
    """Write a batch to the store. The audit is written last and doubles as a completion marker."""
    load.append_readings(
        stream_id, _find_replacements(load, stream_id) if load.id > 1 else None
    )
    if refresh_summaries:
        load.refresh_summaries()
    if refresh:
        refresh(load.stored_nearby())
    compact_fragmented_months(load.store, load.footprint.months)
    load.audit().write.mode("overwrite").parquet(_audit_path(load.store, batch_name))


def start_ingest_stream(
    export_rows: DataFrame,
    store: Store,
    registry: DataFrame,
    checkpoint: str,
    trigger_interval: str | None = None,
    network: NetworkConfig = DEFAULT_NETWORK,
    refresh_summaries: bool = False,
    refresh: RefreshCallback | None = None,
) -> StreamingQuery:
    """Start a stream that registers new stations, stores new readings and audits each batch.

    As in a batch load, deduplication keeps the first row by file name and row number. If that row
    arrives late, it replaces the reading this stream stored. No other stored reading is modified.

    Each batch reads only the affected month partitions and compacts them once they are fragmented,
    so its cost does not grow with the number of earlier batches. ``refresh`` is called with the
    stored readings for the affected days.
    """

    def load_batch(batch: MicroBatch) -> None:
        with begin_load(
            store, _parse_micro_batch(batch.rows, network), registry, network
        ) as load:
            _store_batch(load, batch.stream_id, batch.name, refresh_summaries, refresh)

    return start(export_rows, "append", load_batch, checkpoint, trigger_interval)


def watch_folder(
    landing_dir: str,
    store: Store,
    registry: DataFrame,
    checkpoint: str,
    trigger_interval: str | None = None,
    network: NetworkConfig = DEFAULT_NETWORK,
    refresh_summaries: bool = False,
    refresh: RefreshCallback | None = None,
) -> StreamingQuery:
    """Ingest Parquet exports as they arrive in ``landing_dir``, like ``start_ingest_stream``.

    As in a batch load, each file is read with its own headers and types. Files must arrive by an
    atomic rename. Spark's file source ignores names that start with a dot or an underscore, so
    those exports are loaded at stream startup or with the next batch.
    """
    spark = store.spark
    if not files.is_folder(spark, landing_dir):
        raise MissingDataError(f"There is no folder to watch at {landing_dir}.")
    watcher_id = str(uuid5(NAMESPACE_URL, files.qualify_path(spark, landing_dir)))

    def store_exports(exports: Exports, batch_name: str) -> None:
        with begin_load(store, exports, registry, network) as load:
            _store_batch(load, watcher_id, batch_name, refresh_summaries, refresh)

    def load_hidden_exports() -> None:
        for path in list_hidden_exports(spark, landing_dir):
            batch_name = str(uuid5(NAMESPACE_URL, path))
            if not files.exists(
                spark, files.join(_audit_path(store, batch_name), "_SUCCESS")
            ):
                store_exports(
                    read_parquet_exports(
                        spark, path, time_formats=network.time_formats
                    ),
                    batch_name,
                )

    def load_batch(batch: MicroBatch) -> None:
        load_hidden_exports()
        with Scratch(spark) as scratch:
            exports = read_listed_exports(
                batch.rows, scratch.materialize, network.time_formats
            )
            store_exports(exports, batch.name)

    load_hidden_exports()
    file_stream = (
        spark.readStream.format("binaryFile")
        .schema(files.LISTING_SCHEMA)
        .options(
            pathGlobFilter=f"*{PARQUET_SUFFIX}",
            maxBytesPerTrigger=MAX_BATCH_BYTES,
            **UNLIMITED_FILE_AGE_OPTIONS,
        )
        .load(files.literal(landing_dir))
        .select(source_file_name().alias("file_name"), "path", "length")
    )
    return start(file_stream, "append", load_batch, checkpoint, trigger_interval)


def read_audit(store: Store) -> DataFrame:
    """Return the counts of rows read and dropped for invalid timestamps, per ``batch`` and file."""
    return store.spark.read.parquet(files.literal(files.join(store.root, _AUDIT_TABLE)))
