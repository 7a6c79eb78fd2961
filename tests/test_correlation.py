"""Tests that correlations do not depend on how series are partitioned into tiles and blocks."""

import numpy as np
import pyarrow as pa
import pytest

from airlens.operators import correlation, moments
from airlens.operators.components import component_roots
from airlens.queries.definitions import load_sql_definition
from airlens.sources.tables import TableFolder
from tests.helpers import (
    assert_same_rows,
    make_dataframe,
    make_reading,
    run_sql,
    series,
    make_station,
    write_tables,
)


def test_station_pairs_match_sql_with_small_blocks(spark, awkward_dir):
    tables = TableFolder(spark, awkward_dir)
    pairs_df = correlation.station_pair_agreement(
        tables.measurements(), tables.stations(), stations_per_tile=2, hours_per_block=7
    )
    assert_same_rows(
        pairs_df, run_sql(awkward_dir, load_sql_definition("station_pair_agreement"))
    )


def test_constant_series_has_null_correlation_across_blocks(spark):
    constant_rows = series(1, "2025-01-01", [33.33, 33.33, None] * 60)
    readings_df = make_dataframe(
        spark, constant_rows + series(2, "2025-01-01", range(180))
    )
    stations_df = make_dataframe(spark, [make_station(1), make_station(2)], "stations")
    (pair,) = correlation.station_pair_agreement(
        readings_df, stations_df, hours_per_block=7
    ).collect()
    assert (pair.shared_hours, pair.correlation) == (45, None)


@pytest.mark.parametrize("stations_per_tile", [4, 512])
def test_airshed_grouping_is_transitive_across_tiles(
    spark, tmp_path, stations_per_tile
):
    # Each station's series is slightly phase-shifted from the previous one.
    # Two larger shifts split the chain into three connected components.
    lags = [0.3 * i + (i > 8) * 0.4 + (i > 15) * 0.4 for i in range(17)]
    ids = np.random.default_rng(1).permutation(len(lags)).tolist()
    phases = np.linspace(0, 2 * np.pi, 24, endpoint=False)
    values_by_station = {
        i: np.round(50 + 20 * np.sin(phases + lag), 2) for i, lag in zip(ids, lags)
    }
    rows = [
        r
        for i, values in values_by_station.items()
        for r in series(i, "2025-01-01", values, 1440)
    ]
    folder = write_tables(
        tmp_path, measurements=rows, stations=[make_station(i) for i in ids]
    )
    tables = TableFolder(spark, folder)

    groups = correlation.airshed_groups(
        tables.measurements(), tables.stations(), stations_per_tile=stations_per_tile
    ).toArrow()

    assert set(groups["airshed_size"].to_pylist()) == {9, 7, 1}
    assert_same_rows(groups, run_sql(folder, load_sql_definition("airshed_groups")))


def test_long_chain_forms_one_connected_component(spark):
    nodes = np.random.default_rng(2).permutation(200)
    edges_df = spark.createDataFrame(pa.table({"a": nodes[:-1], "b": nodes[1:]}))
    roots = component_roots(edges_df, "a", "b").collect()
    assert sorted(map(tuple, roots)) == [(node, 0) for node in range(1, 200)]


def test_measure_correlations_match_sql_with_small_batches(
    spark, awkward_dir, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    pairs_df = correlation.measure_correlations(
        TableFolder(spark, awkward_dir).measurements()
    )
    assert_same_rows(
        pairs_df, run_sql(awkward_dir, load_sql_definition("measure_correlations"))
    )


def test_column_moments_merges_batches_into_one_row_per_pair():
    x = [None, None, 1.0, 2, 4, 8, 3, None]
    y = [5.0, 6, 2, 1, 7, 9, None, 4]
    batches = pa.table({"x": x, "y": y, "stuck": [0.1] * 8}).to_batches(max_chunksize=2)
    (output_batch,) = moments.column_moments(iter(batches))
    x_y, x_stuck, _ = output_batch.select(moments.MOMENTS).to_pylist()
    assert list(x_y.values()) == pytest.approx([4, 3.75, 4.75, 28.75, 44.75, 32.75])
    assert (x_stuck["mean_b"], x_stuck["squares_b"]) == (0.1, 0)


def test_unpaired_outlier_does_not_cause_precision_loss(spark):
    rows = [make_reading(0, "2025-01-01", nox=1e13, bp=5, rf=9)]
    rows += [
        make_reading(i, "2025-01-01", i, nox=0.01 * i, bp=1e9 - i, rf=0.1)
        for i in range(1, 50)
    ]
    readings_df = make_dataframe(spark, rows).coalesce(1)
    pairs_df = correlation.measure_correlations(
        readings_df, ["pm25", "nox", "bp", "rf"]
    )
    actual = dict(
        pairs_df.filter("measure_a = 'pm25'")
        .select("measure_b", "correlation")
        .collect()
    )
    assert actual == {"nox": pytest.approx(1), "bp": pytest.approx(-1), "rf": None}
