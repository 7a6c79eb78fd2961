"""Tests for live tables streamed from a store, including late-arriving and replaced readings."""

from functools import partial

import pytest

from airlens.operators.insights import insights
from airlens.sources import outputs
from airlens.sources.store import Store
from airlens.streaming import ingest, spells, status, summaries
from airlens.streaming.following import follow_store
from tests.helpers import (
    assert_same_rows,
    at,
    make_dataframe,
    collect_rows,
    collect_sorted_rows,
    write_export,
)


@pytest.fixture
def store(spark, tmp_path):
    return Store.create(spark, str(tmp_path / "store"))


def refresh_all(readings, folder: str, store: Store) -> None:
    summaries.refresh_insights(readings, folder, store=store)
    status.refresh_station_status(readings, folder)
    spells.refresh_spells(readings, folder, store=store)


def test_late_reading_merges_spells_and_replacement_splits_them(spark, tmp_path, store):
    raw_dir = tmp_path / "raw"
    output_dir = str(tmp_path / "live")
    registry_df = make_dataframe(
        spark, [{"site_id": "site_1", "station_name": "Depot"}], "station_registry"
    )
    refresh = partial(refresh_all, folder=output_dir, store=store)
    times = [
        "2025-01-31 22:45",
        "2025-01-31 23:30",
        "2025-02-01 00:15",
        "2025-02-01 05:00",
    ]
    evening, night, morning, dawn = map(at, times)

    def ingest_and_read_spells(
        prefix: str, ts: list[str], pm25: list[str]
    ) -> list[tuple]:
        write_export(raw_dir / f"{prefix}_site_1.parquet", ts=ts, pm25=pm25)
        ingest.watch_folder(
            str(raw_dir), store, registry_df, str(tmp_path / "loads")
        ).awaitTermination()
        follow_store(store, refresh, str(tmp_path / "progress")).awaitTermination()
        spells_df = spells.read_spells(spark, output_dir)
        return collect_sorted_rows(spells_df, "spell_start", "spell_end", "avg_pm25")

    separate_spells = [(evening, evening, 70), (morning, morning, 80), (dawn, dawn, 99)]
    assert (
        ingest_and_read_spells("b", [times[0], *times[2:]], ["70", "80", "99"])
        == separate_spells
    )
    assert ingest_and_read_spells("c", [str(night)], ["120"]) == [
        (evening, morning, 90),
        (dawn, dawn, 99),
    ]
    # The file whose name sorts first takes precedence, so this one replaces the 23:30 reading.
    assert ingest_and_read_spells("a", [str(night)], ["10"]) == separate_spells

    status_df = status.read_station_status(spark, output_dir)
    assert collect_rows(status_df, "readings", "pm25_ts", "pm25", "stale") == [
        (4, dawn, 99, False)
    ]
    assert_same_rows(
        outputs.read_insights(spark, output_dir), insights(store.measurements())
    )


def test_empty_store_produces_empty_tables(spark, tmp_path, store):
    output_dir = str(tmp_path / "live")
    refresh_all(store.measurements(), output_dir, store)
    assert spells.read_spells(spark, output_dir).isEmpty()
    assert status.read_station_status(spark, output_dir).isEmpty()
    assert_same_rows(
        outputs.read_insights(spark, output_dir), insights(store.measurements())
    )
