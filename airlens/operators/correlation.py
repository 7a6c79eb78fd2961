"""Correlations between measures and between neighbouring stations.

A self-join would emit a row for every pair of stations in every hour. Instead, each location's
stations are hashed into *tiles*, and each pair of tiles is compared as two small matrices in one
task. Block size is bounded regardless of the location's size, and tasks emit only aggregates.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    zeroifnull,
)

from airlens.cluster.partitioning import group_with_fixed_partitions
from airlens.cluster.scratch import materialize
from airlens.config import MEASURES
from airlens.functions import clock, exact
from airlens.operators import moments
from airlens.operators.compliance import hourly_pm25_tallies
from airlens.operators.components import component_roots
from airlens.operators.daily import compute_daily_pm25_means

STATIONS_PER_TILE = 256
HOURS_PER_BLOCK = 4096

_MOMENT_SCHEMA = "a long, b long, " + ", ".join(
    f"{name} double" for name in moments.MOMENTS
)
_BLOCK_KEY = ("place", "low_tile", "high_tile")


def _merge_moments(block_moments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge the per-block moments of each pair into ``n`` and ``correlation``.

    Block means are centred on the mean of the largest block, which keeps the sums small and
    leaves the sum of squares of a constant series at exactly 0.
    """
    window = Window.partitionBy("a", "b")
    shifted = block_moments.withColumns(
        {
            f"shift_{side}": col(f"mean_{side}")
            - max_by(f"mean_{side}", "n").over(window)
            for side in "ab"
        }
    )

    def pool_sum(within_blocks: str, x: str, y: str) -> str:
        between_blocks = f"sum(n * {x} * {y}) - sum(n * {x}) * sum(n * {y}) / sum(n)"
        return f"(sum({within_blocks}) + ({between_blocks}))"

    norms = (
        f"sqrt{pool_sum(f'squares_{s}', f'shift_{s}', f'shift_{s}')}" for s in "ab"
    )
    correlation = (
        f"try_divide({pool_sum('products', 'shift_a', 'shift_b')}, {' * '.join(norms)})"
    )
    return shifted.groupBy("a", "b").agg(
        F.sum("n").cast("long").alias("n"),
        expr(correlation).alias("correlation"),
        *extra_aggs,
    )


def _column_correlations(df: DataFrame) -> DataFrame:
    block_moments = df.mapInArrow(moments.column_moments, _MOMENT_SCHEMA)
    sum_of_squares = (
        "sum(squares_a + squares_b + n * (shift_a * shift_a + shift_b * shift_b))"
    )
    return _merge_moments(
        block_moments, expr(f"NOT {sum_of_squares} < 1e280 AS overflowed")
    )


def measure_correlations(
    readings: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute the Pearson correlation of each pair of measures, over readings that have both.

    Pairs whose sums of squares overflow are recomputed with the very large measures scaled down,
    which does not change the coefficient.
    """
    correlations = materialize(_column_correlations(readings.select(*measures)))
    if not correlations.filter("overflowed").isEmpty():
        max_abs_values = readings.agg(
            *(F.max(F.abs(name)) for name in measures)
        ).first()
        divisors = (max(1, (max_abs or 0) / 1e120) for max_abs in max_abs_values)
        scaled = readings.select(
            *((col(m) / d).alias(m) for m, d in zip(measures, divisors))
        )
        recomputed = _column_correlations(scaled).join(
            correlations.filter("overflowed"), ["a", "b"], "left_semi"
        )
        correlations = correlations.filter("NOT overflowed").unionByName(recomputed)
    last_index = len(measures) - 1
    pairs = readings.sparkSession.range(last_index, numPartitions=1).selectExpr(
        "id AS a", f"explode(sequence(id + 1, {last_index})) AS b"
    )
    measure_names = lit(list(measures))
    return pairs.join(correlations, ["a", "b"], "left").select(
        measure_names[col("a")].alias("measure_a"),
        measure_names[col("b")].alias("measure_b"),
        zeroifnull("n").alias("readings"),
        "correlation",
    )


def _replicate_to_blocks(
    points: DataFrame,
    stations: DataFrame,
    location_cols: Sequence[str],
    stations_per_tile: int,
) -> DataFrame:
    """Replicate each point (``station_id``, ``step``, ``value``) to every block with its tile."""
    locations = stations.groupBy(*location_cols).agg(
        F.min("station_id").alias("place"),
        ceil(count("*") / stations_per_tile).cast("int").alias("tiles"),
    )
    station_tiles = stations.join(locations, list(location_cols)).selectExpr(
        "station_id", "place", "tiles", "pmod(hash(station_id), tiles) AS tile"
    )
    replicated = points.join(station_tiles, "station_id").selectExpr(
        "*", "explode(sequence(0, tiles - 1)) AS other"
    )
    return replicated.selectExpr(
        "place",
        "least(tile, other) AS low_tile",
        "greatest(tile, other) AS high_tile",
        "tile",
        *points.columns,
    )


def station_pair_agreement(
    readings: DataFrame,
    stations: DataFrame,
    min_shared_hours: int = 24,
    stations_per_tile: int = STATIONS_PER_TILE,
    hours_per_block: int = HOURS_PER_BLOCK,
) -> DataFrame:
    """Compare hourly PM2.5 for each pair of stations in a city, to detect drift or redundancy."""
    hourly = hourly_pm25_tallies(readings).select(
        "station_id",
        clock.epoch_hour("hour_start").alias("step"),
        exact.mean("pm25").alias("value"),
    )
    blocks = _replicate_to_blocks(
        hourly, stations, ["state", "city"], stations_per_tile
    ).withColumn("span", expr(f"int(step DIV {hours_per_block})"))
    block_moments = group_with_fixed_partitions(
        blocks, *_BLOCK_KEY, "span"
    ).applyInArrow(moments.station_moments, f"{_MOMENT_SCHEMA}, distance double")
    pairs = _merge_moments(
        block_moments,
        expr("sum(n * (mean_a - mean_b)) / sum(n) AS mean_difference"),
        expr("sum(distance) / sum(n) AS mean_abs_difference"),
    )
    return pairs.filter(col("n") >= min_shared_hours).withColumnsRenamed(
        {"a": "station_a", "b": "station_b", "n": "shared_hours"}
    )


def airshed_groups(
    readings: DataFrame,
    stations: DataFrame,
    min_shared_days: int = 7,
    min_correlation: float = 0.9,
    stations_per_tile: int = 2 * STATIONS_PER_TILE,
) -> DataFrame:
    """Group the stations of a state whose daily PM2.5 is correlated, directly or transitively."""

    def count_links(block: pa.Table) -> pa.Table:
        return moments.count_station_links(block, min_shared_days, min_correlation)

    daily_means = compute_daily_pm25_means(readings)
    points = daily_means.selectExpr(
        "station_id", "unix_date(day) AS step", "pm25 AS value"
    )
    blocks = group_with_fixed_partitions(
        _replicate_to_blocks(points, stations, ["state"], stations_per_tile),
        *_BLOCK_KEY,
    )
    edges = materialize(
        blocks.applyInArrow(count_links, "station_id long, root long, links long")
    )
    roots = component_roots(edges, "station_id", "root").withColumnRenamed(
        "node", "station_id"
    )
    members = (
        edges.groupBy("station_id")
        .agg(F.sum("links").alias("links"))
        .join(roots, "station_id", "left")
        .withColumn("airshed_id", coalesce("root", "station_id"))
    )
    sizes = roots.groupBy(col("root").alias("airshed_id")).count()
    return members.join(sizes, "airshed_id", "left").selectExpr(
        "station_id", "airshed_id", "zeroifnull(count) + 1 AS airshed_size", "links"
    )
