"""Tests for the physical plan properties that queries need to scale on a large cluster."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from airlens.operators import loading, search, search_batch
from airlens.operators.daily import daily_summary
from airlens.queries import analyses, exports, network, quality
from airlens.queries import search as search_queries
from airlens.schemas import READING_KEY
from airlens.sources.store import Store
from airlens.sources.tables import TableFolder
from airlens.streaming import spells
from tests.helpers import assert_same_rows, make_dataframe, make_reading, collect_rows


@pytest.fixture
def explain(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})

    def capture_plan(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory, awkward_dir):
    return Store.copy_of(
        TableFolder(spark, awkward_dir), str(tmp_path_factory.mktemp("store"))
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (analyses.monthly_trend, ["ts", "pm25"]),
        (analyses.wind_category_means, ["pm25", "ws"]),
        (analyses.day_type_comparison, ["ts", "pm25", "no2", "co"]),
        (network.exceedance_episodes, ["station_id", "ts", "pm25"]),
    ],
)
def test_single_scan_uses_column_pruning_and_predicate_pushdown(
    spark, awkward_dir, explain, query, columns
):
    plan = explain(query(spark, awkward_dir))
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", schema) == columns
    assert re.search(r"PushedFilters: \[.*IsNotNull\(pm25\)", plan)


@pytest.mark.parametrize(
    "query",
    [
        exports.conflicting_readings,
        search_queries.pollutant_statistics,
        search_queries.search_request_statistics,
        search_queries.approx_search_p95,
        quality.station_pair_agreement,
        network.measure_correlations,
    ],
)
def test_plan_uses_only_equi_joins_and_no_row_wise_python_udfs(
    spark, awkward_dir, explain, query
):
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", explain(query(spark, awkward_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        quality.reporting_gaps,
        quality.fill_short_gaps,
        quality.stuck_sensor_runs,
        quality.spike_readings,
    ],
)
def test_readings_are_shuffled_by_station_and_day(spark, awkward_dir, explain, query):
    *above_scans, _ = explain(query(spark, awkward_dir)).split("FileScan")
    for operators in above_scans:
        first_shuffle = re.findall(r"Exchange (.*)", operators)[-1]
        assert re.match(r"hashpartitioning\(station_id#\w+, day#", first_shuffle)


@pytest.mark.parametrize("query", [quality.reporting_gaps, quality.fill_short_gaps])
def test_gap_detection_uses_single_scan(spark, awkward_dir, explain, query):
    result = query(spark, awkward_dir)
    result.collect()
    final_plan, _ = explain(result).split("== Initial Plan ==")
    assert final_plan.count("FileScan") == 1


def test_exact_quantiles_evaluate_input_once(spark):
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(len(batch))
            yield batch

    readings = (
        spark.range(101)
        .selectExpr("double(id) AS pm25")
        .mapInArrow(count_rows, "pm25 double")
    )
    (statistics,) = search.pollutant_statistics(readings, ["pm25"]).collect()
    assert (statistics.p95, rows_evaluated.value) == (95, 101)


def test_store_files_are_sorted_by_key(store):
    for url in store.measurements().inputFiles():
        keys = pq.ParquetFile(url.removeprefix("file:")).read(READING_KEY)
        assert keys == keys.sort_by([(column, "ascending") for column in READING_KEY])


def test_search_prunes_partitions_and_pushes_down_filters(store, explain):
    readings = search.filter_by_station(
        store.measurements(), store.stations(), "Mill Lane"
    )
    plan = explain(
        search.filter_by_date_range(readings, date(2024, 3, 5), date(2024, 3, 20))
    )
    assert re.search(r"PartitionFilters: \[.*month_start#\d+ >= 2024-03-01", plan)
    assert re.search(
        r"PushedFilters: \[.*EqualTo\(station_id,2\).*GreaterThanOrEqual\(ts", plan
    )


def test_load_filters_both_join_sides_before_shuffle(
    spark, store, explain, monkeypatch
):
    rows = [make_reading(1, "2024-03-10 00:00"), make_reading(1, "2024-03-10 00:00:07")]
    incoming = make_dataframe(spark, rows).selectExpr(
        "*", "'a' AS file_name", "measurement_id AS row_no"
    )
    footprint = loading.Footprint.of(incoming)
    with_broadcast = loading.find_new_readings(
        incoming, footprint.narrow(store.measurements())
    )
    plan = explain(with_broadcast)
    assert re.search(r"WindowGroupLimit .* Partial", plan) and "LeftSemi" in plan
    assert re.search(r"PartitionFilters: \[.*2024-03-01", plan)

    monkeypatch.setattr(loading, "BROADCAST_STATION_DAYS", 0)
    without_broadcast = loading.find_new_readings(
        incoming, footprint.narrow(store.measurements())
    )
    assert (
        "LeftSemi" not in explain(without_broadcast) and without_broadcast.count() == 1
    )
    assert_same_rows(without_broadcast, with_broadcast)


@pytest.mark.parametrize(
    "query",
    [
        analyses.top_exceedance_days,
        analyses.category_share,
        network.dominant_pollutant_share,
    ],
)
def test_daily_reports_scan_stored_summary_instead_of_measurements(spark, store, query):
    scanned_files = " ".join(query(spark, store.root).inputFiles())
    assert "/daily_summary/" in scanned_files and "/measurements/" not in scanned_files


def test_find_mergeable_spells_prunes_partitions_by_month_and_bucket(
    spark, tmp_path, explain
):
    table = spells.open_spell_table(spark, str(tmp_path))
    intervals = spells.with_partition_columns(
        spells.build_hourly_intervals(
            make_dataframe(spark, [make_reading(1, "2025-03-05 10:00", 70)])
        )
    )
    table.append(intervals)
    plan = explain(spells.find_mergeable_spells(intervals, table.read()))
    assert re.search(
        r"PartitionFilters: \[.*month_start#\d+ >= 2025-03-01.*station_bucket#\w+ = ",
        plan,
    )


@pytest.mark.parametrize(
    "answer", [search_batch.request_statistics, search_batch.request_p95]
)
def test_selective_search_aggregates_only_matching_readings(
    spark, store, monkeypatch, answer
):
    day, materialized = date(2024, 3, 10), []
    criteria = {
        "station_name": "Mill Lane",
        "date_from": day,
        "date_to": day,
        "pollutant": "pm25",
    }
    monkeypatch.setattr(
        search_batch, "materialize", lambda df: materialized.append(df) or df
    )
    requests = make_dataframe(spark, [{"request_id": 1, **criteria}], "search_requests")
    (result,) = answer(requests, store.measurements(), store.stations()).collect()
    period_counts = collect_rows(materialized[-1], "pollutant", "figures.n")
    assert (
        result.records > 0
        and len(period_counts) <= 4
        and set(period_counts) == {("pm25", result.records)}
    )


def test_codegen_methods_stay_below_jit_size_limit(
    spark, awkward_dir, explain, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    for result in (
        exports.clean_readings(spark, awkward_dir),
        exports.extract_csv_readings(spark, awkward_dir),
        exports.export_cell_audit(spark, awkward_dir),
        daily_summary(TableFolder(spark, awkward_dir).measurements()),
    ):
        sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", explain(result, "codegen"))
        assert sizes and all(0 < int(size) < 8000 for size in sizes)
