"""Exact and sketch-based approximate quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
    year,
)

from airlens.cluster.scratch import materialize
from airlens.config import MEASURES
from airlens.operators.joins import join_null_safe

# Values are ranked in logarithmic buckets about 1.6% wide, regardless of the measure's scale.
_LOG_BUCKET_EXPR = "bigint(signum(value) * floor(log1p(abs(value)) * 64))"

# Values are divided by a nearby power of two before summing, which is exact and avoids overflow.
_SCALE_FACTOR_EXPR = (
    "pow(2, least(floor(abs(zeroifnull(bucket)) / (64 * ln(2))), 1023))"
)

ANNUAL_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}


def _rank_distinct_values(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each distinct value's count (``copies``), first ``rank``, and group size and mean."""
    bucket_key = [*group_cols, "bucket"]
    histogram = materialize(
        df.groupBy(*group_cols, "value")
        .agg(count("value").alias("copies"))
        .withColumn("bucket", expr(_LOG_BUCKET_EXPR))
    )
    buckets = histogram.groupBy(*bucket_key).agg(
        F.sum("copies").alias("size"),
        expr(f"sum(value / {_SCALE_FACTOR_EXPR} * copies) AS total"),
    )
    group_window = Window.partitionBy(*group_cols)
    # Sum by descending magnitude, so large values of opposite sign cancel before adding small ones.
    by_magnitude = group_window.orderBy(F.abs("bucket").desc(), "bucket")
    by_magnitude = by_magnitude.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = buckets.withColumn("group_size", F.sum("size").over(group_window)).select(
        *bucket_key,
        (F.sum("size").over(group_window.orderBy("bucket")) - col("size")).alias(
            "below"
        ),
        "group_size",
        F.sum(expr(f"try_divide(total, group_size) * {_SCALE_FACTOR_EXPR}"))
        .over(by_magnitude)
        .alias("group_mean"),
        F.max(expr(_SCALE_FACTOR_EXPR)).over(by_magnitude).alias("unit"),
    )
    cumulative_count = F.sum("copies").over(
        Window.partitionBy(*bucket_key).orderBy("value")
    )
    with_offsets = join_null_safe(histogram, offsets, bucket_key)
    return with_offsets.withColumn("rank", cumulative_count + expr("below - copies"))


def _interpolate_quantile(fraction: float) -> Column:
    position = f"{fraction}D * (group_size - 1)"
    lower = f"max(value) FILTER (WHERE rank <= floor({position}))"
    upper = f"max(value) FILTER (WHERE rank <= ceil({position}))"
    half_step = f"({upper} / 2 - {lower} / 2) * max({position} - floor({position}))"
    return expr(f"2 * ({lower} / 2 + {half_step})")


def describe_distribution(
    df: DataFrame,
    group_cols: Sequence[str],
    quantiles: Mapping[str, float],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quantiles of ``value`` per group.

    Quantiles are interpolated linearly between neighbouring values. ``percentile`` does the same,
    but holds all of a group's distinct values in the memory of one task. Here equal values are
    counted first and ranked within narrow buckets, so only bucket totals go to a single task.

    ``extra_aggs`` are additional aggregates over ``value`` and its frequency, ``copies``. A group
    that has only nulls still produces a row.
    """
    has_variance = "int(min(value) < max(value))"
    squares = f"sum(copies * pow(value / unit - group_mean / unit, 2)) * {has_variance}"
    return (
        _rank_distinct_values(df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("copies").alias("value_count"),
            expr(
                "least(greatest(max(group_mean), min(value)), max(value)) AS mean_value"
            ),
            expr(
                f"sqrt(try_divide({squares}, sum(copies) - 1)) * max(unit) AS std_value"
            ),
            F.min("value").alias("min_value"),
            *(
                _interpolate_quantile(fraction).alias(name)
                for name, fraction in quantiles.items()
            ),
            F.max("value").alias("max_value"),
            *extra_aggs,
        )
    )


def estimate_annual_quantiles(
    readings: DataFrame, sketch_size: int = 16384, fan_in: int = 256
) -> DataFrame:
    """Estimate the quantiles of every measure per year using mergeable KLL sketches.

    At the default size a sketch takes under half a megabyte, and the rank error is below 0.0002
    with 99% confidence. Every scan task builds its own sketches, far too many for one task per
    year to merge, so they are merged in two stages: per ``fan_in`` tasks, then by year and measure.
    """

    def build_sketch(measure: str) -> Column:
        sketch = kll_sketch_agg_double(measure, sketch_size)
        return struct(count(measure).alias("n"), sketch.alias("sketch")).alias(measure)

    df = readings.withColumn("branch", expr(f"spark_partition_id() DIV {fan_in}"))
    partials = df.groupBy(year("ts").alias("year"), "branch").agg(
        *map(build_sketch, MEASURES)
    )
    merged = expr(f"kll_merge_agg_double(part.sketch, {sketch_size})")
    estimates = kll_sketch_get_quantile_double(
        merged, lit(list(ANNUAL_QUANTILES.values()))
    )
    return (
        partials.unpivot("year", list(MEASURES), "measure", "part")
        .filter("part.n > 0")
        .groupBy("year", "measure")
        .agg(F.sum("part.n").alias("value_count"), estimates.alias("estimates"))
        .withColumns(
            {name: get("estimates", i) for i, name in enumerate(ANNUAL_QUANTILES)}
        )
        .drop("estimates")
    )
