"""Incremental refresh of tables derived from a store, regardless of which job loads it.

The stream reads the store's load log and recomputes the station-days affected by each load from the
stored readings. It is therefore stateless, and neither replaced readings nor compaction cause
double counting.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from airlens.cluster import files
from airlens.cluster.scratch import Scratch
from airlens.operators.loading import Footprint
from airlens.sources.load_log import ENTRY_SCHEMA, INHERITED_LOAD_ID
from airlens.sources.store import Store
from airlens.streaming.runner import UNLIMITED_FILE_AGE_OPTIONS, MicroBatch, start

# Refreshes a derived table, given all stored readings for the affected station-days.
RefreshCallback = Callable[[DataFrame], None]

_LOADS_PER_BATCH = 1000


def follow_store(
    store: Store,
    refresh: RefreshCallback,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``refresh`` on all stored readings, then on the station-days affected by later loads."""

    def refresh_batch(batch: MicroBatch) -> None:
        loads = batch.rows.collect()
        load_ids = [load.load_id for load in loads]
        if INHERITED_LOAD_ID in load_ids:
            refresh(store.measurements())
            return
        stored_readings = store.measurements(
            {month for load in loads for month in load.months}
        )
        with Scratch(store.spark) as scratch:
            new_readings = stored_readings.filter(col("load_id").isin(load_ids))
            refresh(
                Footprint.of(new_readings, scratch.materialize).narrow(stored_readings)
            )

    options = {
        "pathGlobFilter": "*.json",
        "maxFilesPerTrigger": _LOADS_PER_BATCH,
        **UNLIMITED_FILE_AGE_OPTIONS,
    }
    reader = store.spark.readStream.schema(ENTRY_SCHEMA).options(**options)
    return start(
        reader.json(files.literal(store.log.path)),
        "append",
        refresh_batch,
        checkpoint,
        trigger_interval,
    )
