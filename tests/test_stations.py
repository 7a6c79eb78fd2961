"""Tests for resolving station names from file names and assigning IDs to new stations."""

from pyspark.sql.functions import expr

from airlens.cluster.scratch import Scratch, materialize
from airlens.config import NetworkConfig
from airlens.operators.joins import join_lookup_table
from airlens.operators.numbering import add_row_numbers
from airlens.operators.stations import build_new_stations, resolve_stations
from tests.helpers import (
    assert_same_rows,
    make_dataframe,
    collect_sorted_rows,
    make_station,
)

NETWORK = NetworkConfig("Eskwick", "Kelbenkold")


def resolve_file_names(spark, *names):
    files = make_dataframe(
        spark, [{"file_name": name} for name in names], "export_rows"
    ).select("file_name")
    registry = make_dataframe(
        spark, [{"site_id": "site_134", "station_name": "Depot"}], "station_registry"
    )
    return resolve_stations(files, registry, NETWORK)


def test_station_names_resolve_from_registry_with_file_name_fallback(spark):
    expected = [
        ("a_site_134_Whatever.csv", "site_134", "Depot", True),
        (
            "b_site_1340_Old_Mill_Eskwick_v1.2.parquet",
            "site_1340",
            "Old Mill v1.2",
            False,
        ),
        ("c_site_9_.parquet", "site_9", "", False),
        ("my__file", "unknown", "my  file", False),
        ("x_unknown_Gate.site_5", "unknown", "Gate", False),
    ]
    assert (
        collect_sorted_rows(resolve_file_names(spark, *(row[0] for row in expected)))
        == expected
    )


def test_new_station_ids_continue_from_max_id_ordered_by_first_file(spark):
    existing_stations = make_dataframe(
        spark, [make_station(2, "Depot"), make_station(9, "gate")], "stations"
    )
    files = resolve_file_names(
        spark, "d_site_3_Gate.x", "c_site_2_Yard.x", "a_site_1_Yard.x", "site_134.x"
    )
    with Scratch(spark) as scratch:
        assert collect_sorted_rows(
            build_new_stations(files, existing_stations, NETWORK, scratch).drop(
                "created_at"
            )
        ) == [
            (10, "Yard", "Eskwick", "Kelbenkold", "site_1"),
            (11, "Gate", "Eskwick", "Kelbenkold", "site_3"),
        ]


def test_row_numbers_are_consecutive_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    with Scratch(spark) as scratch:
        numbered = add_row_numbers(spark.range(500).repartition(3), "id", scratch)
        assert len(numbered.inputFiles()) > 1
        assert collect_sorted_rows(numbered) == [(i, i + 1) for i in range(500)]


def test_salted_join_matches_broadcast_join(spark):
    skewed_df = spark.range(900).withColumn("key", expr("IF(id % 3 = 0, 0, id % 40)"))
    lookup_df = materialize(spark.range(30).selectExpr("id AS key", "-id AS label"))
    salted_df = join_lookup_table(
        skewed_df, lookup_df, "key", "id", "left", broadcast_bytes=0
    )
    assert_same_rows(
        salted_df, join_lookup_table(skewed_df, lookup_df, "key", "id", "left")
    )
    assert salted_df.count() == 900
