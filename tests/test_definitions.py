"""Tests that each query matches its SQL definition on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from airlens.queries import (
    analyses,
    exports,
    loading,
    network,
    quality,
    search,
    streams,
)
from airlens.queries.definitions import load_sql_definition
from tests.helpers import assert_same_rows, run_sql

# Queries that share a name with their SQL definition.
QUERIES = [
    exports.extract_readings,
    exports.extract_csv_readings,
    exports.resolve_export_stations,
    exports.clean_readings,
    exports.ingest_audit,
    exports.profile_exports,
    exports.export_cell_audit,
    exports.quarantine_export_rows,
    exports.conflicting_readings,
    loading.upsert_stations,
    loading.append_measurements,
    loading.append_daily_summary,
    loading.refresh_daily_summary,
    loading.stale_daily_summaries,
    loading.daily_summary,
    loading.read_stored_readings,
    analyses.monthly_trend,
    analyses.hourly_pollutant_pattern,
    analyses.top_exceedance_days,
    analyses.top_readings,
    analyses.paired_hourly_means,
    analyses.monthly_missing_audit,
    analyses.wind_category_means,
    analyses.day_type_comparison,
    analyses.rolling_7day_mean,
    analyses.category_share,
    analyses.analysis_report_pack,
    search.search_report,
    search.export_raw_series,
    search.resample_hourly,
    search.resample_daily,
    search.pollutant_statistics,
    search.search_request_statistics,
    search.search_request_series,
    quality.reporting_gaps,
    quality.fill_short_gaps,
    quality.stuck_sensor_runs,
    quality.spike_readings,
    quality.slot_completeness,
    quality.station_pair_agreement,
    quality.analyser_consistency,
    quality.calibration_shifts,
    quality.store_integrity,
    network.station_annual_compliance,
    network.exceedance_episodes,
    network.station_rolling_24h,
    network.daily_air_quality_index,
    network.network_rollup,
    network.year_over_year_change,
    network.dominant_pollutant_share,
    network.pollution_rose,
    network.measure_correlations,
    network.airshed_groups,
]

STATEMENTS = {query: query.__name__ for query in QUERIES} | {
    quality.approx_monitored_hours: "monitored_hours",
    streams.stream_daily_summary: "daily_summary",
    streams.stream_insights: "insights",
    streams.stream_hourly_alerts: "hourly_alerts",
    streams.stream_station_status: "station_status",
    streams.stream_pollution_spells: "pollution_spells",
    streams.stream_ingest_exports: "streamed_readings",
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(4)

    def submit(query, tables):
        folder = request.getfixturevalue(tables)
        return pool.submit(lambda: query(spark, folder).toArrow())

    yield {(case["query"], case["tables"]): submit(**case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("query", list(STATEMENTS))
def test_query_matches_sql_definition(results, request, query, tables):
    expected = run_sql(
        request.getfixturevalue(tables), load_sql_definition(STATEMENTS[query])
    )
    assert_same_rows(results[query, tables].result(), expected)
