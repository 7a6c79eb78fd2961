"""Tests for exact aggregation, using rational arithmetic as the reference."""

from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import bround

from airlens.functions import exact
from tests.helpers import make_dataframe, collect_rows, series, collect_sorted_rows


def compute_tallies(spark, groups):
    rows = [
        row
        for i, values in enumerate(groups)
        for row in series(i, "2025-01-01", values)
    ]
    repartitioned_df = make_dataframe(spark, rows).repartition(5)
    return repartitioned_df.groupBy("station_id").agg(
        exact.tally_agg("pm25").alias("tally")
    )


def compute_means(spark, *groups):
    rows = collect_sorted_rows(
        compute_tallies(spark, groups), "station_id", exact.mean("tally")
    )
    return [mean for _, mean in rows]


@st.composite
def values_with_a_short_mean(draw):
    """Generate ``(values, mean)`` with up to 12 decimal places per value and 3 in the mean."""
    mean = Fraction(draw(st.integers(100_000, 1_900_000)), 1000)
    unit = Fraction(1, 10 ** draw(st.integers(1, 12)))
    offsets = [unit * step for step in draw(st.lists(st.integers(-99, 99), max_size=9))]
    return [float(mean + offset) for offset in [*offsets, -sum(offsets)]], mean


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(values_with_a_short_mean(), min_size=40, max_size=40))
def test_three_decimal_mean_is_exact_and_rounds_half_even(spark, cases):
    mean = exact.mean("tally")
    tallies_df = compute_tallies(spark, [values for values, _ in cases])
    expected = [(i, float(m), float(round(m, 2))) for i, (_, m) in enumerate(cases)]
    assert (
        collect_sorted_rows(tallies_df, "station_id", mean, bround(mean, 2)) == expected
    )


def test_equal_fractions_give_the_same_double(spark):
    assert (
        len(
            set(
                compute_means(spark, [0.1, 0, 0], [0.1, 0.2] + [0] * 7, [0.05, 0.05, 0])
            )
        )
        == 1
    )
    assert compute_means(spark, [3.14159], [3.14159] * 7) == [3.14159, 3.14159]


def test_mean_preserves_precision_beyond_twelve_decimals(spark):
    near_30_mean, tiny_mean = compute_means(spark, [29.999999999999996], [1e-20])
    assert near_30_mean < 30
    assert tiny_mean == pytest.approx(1e-20, rel=1e-12, abs=0)


def test_mean_of_all_null_group_is_null(spark):
    assert compute_means(spark, [None, None], [None, 0]) == [None, 0]


def test_merges_trillions_of_readings_without_overflow_or_precision_loss(spark):
    partial_aggs_df = spark.range(3000).selectExpr(
        "struct(bigint(1e9) AS n, bigint(6e13) + IF(id = 0, 100, 0) AS milli, 0D AS pico) AS part"
    )
    merged_df = partial_aggs_df.agg(exact.merge("part").alias("tally"))
    assert collect_rows(merged_df, "tally.n", exact.mean("tally") > 60) == [
        (3 * 10**12, True)
    ]


def test_spark_double_rounding_matches_decimal_rounding_on_ties(spark):
    numbers_df = spark.range(5, 2_000_000, 10).selectExpr(
        "id / 1000 AS x", "id * 0.001 AS d"
    )
    mismatch_filter = (
        "bround(x, 2) != double(bround(d, 2)) OR round(x, 2) != double(round(d, 2))"
    )
    assert numbers_df.filter(mismatch_filter).isEmpty()
