"""Assign consecutive row numbers in sort order without shuffling to a single partition."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from airlens.cluster.scratch import Scratch

# monotonically_increasing_id stores a row's position within its partition in these low bits.
_POSITION_BITS = 33


def add_row_numbers(df: DataFrame, order_by: str, scratch: Scratch) -> DataFrame:
    """Add a 1-based ``number`` column ordered by ``order_by``, whose values must be unique.

    Rows are numbered within each range partition, then offset by the row counts of the preceding
    partitions. Only those counts are collected to the driver.
    """
    indexed = scratch.materialize(
        df.orderBy(order_by).withColumns(
            {
                "range_no": spark_partition_id(),
                "position": monotonically_increasing_id() % (1 << _POSITION_BITS),
            }
        )
    )
    counts = dict(indexed.groupBy("range_no").count().collect())
    offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=1
    )
    offset = get(lit(list(offsets)), "range_no")
    return indexed.select(*df.columns, (offset + col("position")).alias("number"))
