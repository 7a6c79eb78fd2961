"""Spark helpers shared by the operators: document keys, Arrow UDFs and size-bounded buckets."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airlens.cluster.scratch import Scratch

DOCUMENT_KEY = ["doc_rank", "doc_hash"]
LAST_RANK = 2**63 - 1

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = dict[str, object]


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """Yield a scratch space where shuffle files are cleaned up as soon as each table is written."""
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with Scratch(spark) as scratch:
            yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)


def nest_columns(df: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with intermediate columns."""
    return df.select(struct("*").alias("row"))


def unnest_columns(df: DataFrame, *new_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``new_cols``, replacing fields of the same name."""
    return df.select(col("row").dropFields(*new_cols).alias("row"), *new_cols).select(
        "row.*", *new_cols
    )


def with_document_key(documents: DataFrame) -> DataFrame:
    """Nest the document columns and add a non-null key that only duplicate rows share.

    The key orders documents by ``doc_id``, nulls last, and breaks ties by a hash.
    """
    return nest_columns(documents).select(
        coalesce(col("row.doc_id").cast("long"), lit(LAST_RANK)).alias("doc_rank"),
        xxhash64("row.doc_id", "row.text").alias("doc_hash"),
        "row",
    )


def sanitise_utf8(text_col: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so Python can decode it."""
    return coalesce(make_valid_utf8(text_col), lit(""))


def _record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[f.name], f.type) for f in schema], schema=schema
    )


def add_columns(
    df: DataFrame,
    batch_fn: Callable[..., Iterable[Columns]],
    schema: str,
    *input_cols: Column | str
) -> DataFrame:
    """Append the columns computed by ``batch_fn`` using an Arrow UDF.

    ``batch_fn`` receives a batch of ``input_cols`` and yields results for consecutive chunks of
    rows. Only ``input_cols`` are serialised out of the JVM.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in batch_fn(*batch.flatten()):
                yield _record_batch(columns, arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so the optimiser does not copy it into filters on its result.
    batch_udf = arrow_udf(apply, schema).asNondeterministic()
    computed_df = df.withColumn("computed", batch_udf(struct(*input_cols)))
    return computed_df.select(*df.columns, "computed.*")


def flat_map(
    df: DataFrame, batch_fn: Callable[..., Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``batch_fn`` to the columns of each Arrow batch and return the rows it yields."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in batch_fn(*batch.columns):
                yield _record_batch(columns, arrow_schema)

    return df.mapInArrow(apply, schema)


def split_oversized_buckets(
    df: DataFrame,
    split_fn: Callable[[DataFrame], DataFrame],
    max_rows: int,
    scratch: Scratch,
) -> DataFrame:
    """Recursively apply ``split_fn`` to oversized buckets until none exceeds ``max_rows``."""
    df = scratch.materialize(df)
    sizes_df = df.groupBy("bucket").count()
    oversized_df = scratch.materialize(
        sizes_df.where(col("count") > max_rows).select("bucket")
    )
    if oversized_df.isEmpty():
        return df
    split_df = split_fn(df.join(oversized_df, "bucket", "left_semi"))
    within_limit_df = df.join(oversized_df, "bucket", "left_anti")
    return within_limit_df.unionByName(
        split_oversized_buckets(split_df, split_fn, max_rows, scratch)
    )


def map_buckets(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Columns],
    schema: str,
    rows_per_call: int,
) -> DataFrame:
    """Apply ``batch_fn`` to batches of whole buckets, amortising call overhead for small ones."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
            while len(buffer) > rows_per_call:
                buckets = buffer["bucket"].to_numpy()
                end = np.searchsorted(buckets, buckets[rows_per_call - 1], "right")
                if end == len(buffer):
                    break
                yield _record_batch(batch_fn(buffer[:end]), arrow_schema)
                buffer = buffer[end:]
        if buffer is not None:
            yield _record_batch(batch_fn(buffer), arrow_schema)

    return (
        df.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(apply, schema)
    )
