"""Tests that queries succeed on empty tables and fixed-size reports still return every row."""

import pytest

from airlens.queries import exports, loading, models, network, quality, search, streams
from tests.helpers import collect_rows


@pytest.mark.parametrize(
    "query",
    [
        exports.profile_exports,
        exports.conflicting_readings,
        loading.refresh_daily_summary,
        search.export_raw_series,
        search.search_request_series,
        search.approx_measure_quantiles,
        quality.calibration_shifts,
        network.airshed_groups,
        streams.stream_pollution_spells,
        models.season_adjusted_station_levels,
        models.station_profile_clusters,
        models.next_day_exceedance_risk,
        models.impute_missing_pm25,
    ],
)
def test_query_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_measure_correlations_returns_all_pairs(spark, empty_dir):
    pairs_df = network.measure_correlations(spark, empty_dir)
    assert collect_rows(pairs_df, "readings", "correlation") == [(0, None)] * 153


def test_store_integrity_reports_no_violations(spark, empty_dir):
    checks_df = quality.store_integrity(spark, empty_dir)
    assert collect_rows(checks_df, "checked_rows", "violations") == [(0, 0)] * 9
