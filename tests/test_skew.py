"""Check that joins relying on adaptive query execution (AQE) qualify for skew join splitting."""

import pytest

from airlens.cluster.scratch import materialize
from airlens.config import ALL_STATIONS, DAILY, MEASURES
from airlens.operators import export_audit, joins, search_batch
from airlens.queries import exports, search
from airlens.queries.definitions import load_sql_definition
from tests.helpers import (
    assert_same_rows,
    make_dataframe,
    make_reading,
    run_sql,
    collect_sorted_rows,
    make_station,
)

HOT_KEY_ROWS = 20_000


@pytest.fixture(autouse=True)
def everything_counts_as_large(settings, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


@pytest.fixture
def stations(spark):
    return materialize(make_dataframe(spark, [make_station(1, "Depot")], "stations"))


@pytest.fixture
def stored(spark):
    return make_dataframe(spark, [make_reading(1, "2025-01-01 10:00", 5)])


@pytest.fixture
def copies_of_one_row(spark):
    return spark.range(HOT_KEY_ROWS, numPartitions=8).selectExpr(
        "'a' AS file_name",
        "id AS row_no",
        "'Depot' AS station_name",
        "IF(id >= 0, '2025-01-01 10:00', NULL) AS ts",
        *(f"'{7 if measure == 'pm25' else 'NA'}' AS {measure}" for measure in MEASURES),
    )


def assert_skew_join_applied(result, capsys):
    assert len(result.collect()) == HOT_KEY_ROWS
    result.explain()
    assert "skew=true" in capsys.readouterr().out


def test_conflicting_readings_uses_skew_join_for_hot_key(
    copies_of_one_row, stations, stored, capsys
):
    assert_skew_join_applied(
        export_audit.conflicting_readings(copies_of_one_row, stations, stored), capsys
    )


def test_rejected_rows_uses_skew_join_for_hot_key(
    copies_of_one_row, stations, stored, capsys
):
    assert_skew_join_applied(
        export_audit.rejected_rows(copies_of_one_row, stations, stored), capsys
    )


def test_request_statistics_uses_skew_join_for_hot_key(spark, stations, stored, capsys):
    criteria = {"station_name": ALL_STATIONS, "pollutant": "pm25", "grain": DAILY}
    requests = make_dataframe(
        spark,
        [{"request_id": i, **criteria} for i in range(HOT_KEY_ROWS)],
        "search_requests",
    )
    result = search_batch.request_statistics(requests.repartition(8), stored, stations)
    assert_skew_join_applied(result, capsys)
    assert collect_sorted_rows(result.select("records", "mean_value").distinct()) == [
        (1, 5)
    ]


@pytest.mark.parametrize(
    "query", [search.search_request_series, exports.quarantine_export_rows]
)
def test_results_are_unchanged_without_broadcast_joins(spark, awkward_dir, query):
    expected = run_sql(awkward_dir, load_sql_definition(query.__name__))
    assert_same_rows(query(spark, awkward_dir), expected)
