"""Tests for store integrity checks, using tables that violate every constraint."""

import pytest

from airlens.errors import BrokenStoreError
from airlens.plans.inspection import require_integrity
from airlens.queries.definitions import load_sql_definition
from airlens.queries.quality import store_integrity
from airlens.sources.tables import TableFolder
from tests.helpers import (
    assert_same_rows,
    make_reading,
    run_sql,
    collect_sorted_rows,
    make_station,
    write_tables,
)


@pytest.fixture(scope="module")
def broken_dir(tmp_path_factory):
    # Synthetic tables with deliberate constraint violations.
    readings = [
        *(make_reading(1, "2025-01-01", 1500, measurement_id=i) for i in (1, 2, 3)),
        make_reading(1, "2025-01-02", 1500.01, rh=-1, measurement_id=3),
        make_reading(2, "2025-01-01", ws=float("nan"), measurement_id=4),
        make_reading(2, "2025-01-02", bp=float("-inf"), measurement_id=5),
        *(make_reading(9, f"2025-01-0{day}", ws=-3) for day in (1, 2, 3)),
        *(make_reading(None, "2025-01-01", measurement_id=i) for i in (6, 7)),
    ]
    stations = [
        make_station(1),
        make_station(1),
        make_station(2, "Station 1"),
        make_station(3, "station 1", city=None),
    ]
    return write_tables(
        tmp_path_factory.mktemp("broken"), measurements=readings, stations=stations
    )


def test_counts_violations_for_each_constraint(spark, broken_dir):
    checks_df = store_integrity(spark, broken_dir)
    assert collect_sorted_rows(checks_df) == [
        ("measurements", "finite_values", 11, 2),
        ("measurements", "known_station", 11, 3),
        ("measurements", "physical_ranges", 11, 1),
        ("measurements", "required_fields", 11, 5),
        ("measurements", "unique_id", 11, 1),
        ("measurements", "unique_station_and_time", 11, 2),
        ("stations", "required_fields", 4, 1),
        ("stations", "unique_id", 4, 1),
        ("stations", "unique_name", 4, 2),
    ]
    assert_same_rows(
        checks_df, run_sql(broken_dir, load_sql_definition("store_integrity"))
    )


def test_require_integrity_raises_on_violations(spark, broken_dir):
    with pytest.raises(BrokenStoreError, match=r"measurements.known_station \(3\)"):
        require_integrity(TableFolder(spark, broken_dir))
