"""Tests for individual searches, their CSV exports and approximate quantiles."""

import math
from datetime import date

import numpy as np
import pytest

from airlens.config import DAILY, MEASURES, NetworkConfig
from airlens.errors import InvalidSearchError
from airlens.operators.distributions import estimate_annual_quantiles
from airlens.operators.search import SearchCriteria
from airlens.plans.search import export_series, search_report
from airlens.queries import search as queries
from airlens.queries.definitions import load_sql_definition
from airlens.sources.tables import TableFolder
from tests.helpers import (
    make_reading,
    collect_rows,
    run_sql,
    make_station,
    write_tables,
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    readings = [
        make_reading(1, "2025-01-31 23:59:59", 1),
        make_reading(1, "2025-02-01 00:00", 2, nh3=-4),
        make_reading(1, "2025-02-01 12:00", 3),
        make_reading(1, "2025-02-02 23:59:59.999999", 100),
        make_reading(2, "2025-02-03 00:00", 60),
    ]
    folder = tmp_path_factory.mktemp("tables")
    write_tables(folder, measurements=readings, stations=[make_station(1, "Depot")])
    return TableFolder(spark, str(folder))


def read_exported_lines(folder) -> list[str]:
    parts = [part.read_text().splitlines() for part in sorted(folder.glob("*.csv"))]
    return parts[0][:1] + [line for part in parts for line in part[1:]]


def test_date_range_is_inclusive_and_grain_affects_only_export(tables, tmp_path):
    search = SearchCriteria("Depot", date(2025, 2, 1), date(2025, 2, 2), grain=DAILY)
    (report,) = search_report(
        tables, search, str(tmp_path), NetworkConfig("Eskwick")
    ).collect()
    export_name = "eskwick_pm25_2025-02-01_2025-02-02.csv"
    assert tuple(report) == pytest.approx(
        (3, 35, 100, 2, 90.3, 60, 100 / 3, False, export_name, 2)
    )
    expected_lines = ["ts,pm25", "2025-02-01 00:00:00,2.5", "2025-02-02 00:00:00,100.0"]
    assert read_exported_lines(tmp_path / export_name) == expected_lines


def test_export_name_defaults_to_dataset_date_range(tables, tmp_path):
    report = search_report(
        tables, SearchCriteria("Depot", pollutant="nh3"), str(tmp_path)
    )
    export_name = "velmora_nh3_2025-01-31_2025-02-03.csv"
    assert collect_rows(report) == [
        (1, -4, -4, -4, -4, None, None, None, export_name, 1)
    ]


@pytest.mark.parametrize(
    "search",
    [
        SearchCriteria("depot"),
        SearchCriteria("Depot", date(2025, 2, 2), date(2025, 2, 1)),
    ],
)
def test_search_without_matches_returns_single_zero_count_row(tables, tmp_path, search):
    (report,) = search_report(tables, search, str(tmp_path)).collect()
    assert tuple(report)[:8] == (0, None, None, None, None, 60, None, None)
    assert read_exported_lines(tmp_path / report.export_name) == ["ts,pm25"]


@pytest.mark.parametrize("choice", [{"pollutant": "rh"}, {"grain": "Weekly avg"}])
def test_rejects_unsupported_pollutant_or_grain(choice):
    with pytest.raises(InvalidSearchError):
        SearchCriteria(**choice)


def test_export_is_sorted_by_timestamp_across_part_files(
    spark, tmp_path, awkward_dir, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    export_series(TableFolder(spark, awkward_dir), SearchCriteria(), str(tmp_path))
    (export_dir,) = tmp_path.iterdir()
    timestamps = [
        line.partition(",")[0] for line in read_exported_lines(export_dir)[1:]
    ]
    assert len(list(export_dir.glob("*.csv"))) > 1 and timestamps == sorted(timestamps)


def within_rank_error(
    estimate: float, sorted_values, probability: float, rank_error: float
) -> bool:
    n = len(sorted_values)
    low = math.floor((probability - rank_error) * n)
    high = math.ceil((probability + rank_error) * n) + 1
    return sorted_values[max(low, 1) - 1] <= estimate <= sorted_values[min(high, n) - 1]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_annual_quantiles_are_within_rank_error(spark, request, folder):
    folder = request.getfixturevalue(folder)
    readings = run_sql(
        folder, "SELECT year(ts) AS year, * FROM measurements"
    ).to_pandas()
    groups = (
        readings.melt("year", list(MEASURES))
        .dropna()
        .groupby(["year", "variable"])
        .value
    )
    estimates = queries.approx_measure_quantiles(spark, folder).collect()
    assert len(estimates) == groups.ngroups
    for year, measure, count, *quantiles in estimates:
        values = np.sort(groups.get_group((year, measure)))
        assert count == len(values) and quantiles == sorted(quantiles)
        for estimate, probability in zip(
            quantiles, [0.25, 0.5, 0.75, 0.95, 0.99], strict=True
        ):
            assert within_rank_error(estimate, values, probability, 0.001)


def test_annual_quantiles_merge_sketches_across_partitions(spark):
    count = 200_000
    readings = spark.range(count, numPartitions=7).selectExpr(
        "TIMESTAMP_NTZ '2025-01-01' AS ts",
        *(
            f"double({'id' if measure == 'sr' else 'NULL'}) AS {measure}"
            for measure in MEASURES
        ),
    )
    ((*key, p25, p50, p75, p95, p99),) = estimate_annual_quantiles(
        readings, fan_in=2
    ).collect()
    assert key == [2025, "sr", count]
    ranks = np.array([p25, p50, p75, p95, p99]) / count
    assert ranks == pytest.approx([0.25, 0.5, 0.75, 0.95, 0.99], abs=0.001)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_request_p95_is_within_rank_error(spark, request, folder):
    folder = request.getfixturevalue(folder)
    requested_values = run_sql(
        folder, load_sql_definition("requested_values")
    ).to_pandas()
    estimates = queries.approx_search_p95(spark, folder).collect()
    assert len(estimates) == len(run_sql(folder, "FROM search_requests"))
    for request_id, record_count, p95 in estimates:
        values = np.sort(
            requested_values.value[requested_values.request_id == request_id]
        )
        assert record_count == len(values)
        assert (
            within_rank_error(p95, values, 0.95, 0.02) if record_count else p95 is None
        )
