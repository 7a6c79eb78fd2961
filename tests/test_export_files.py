"""Tests for reading and profiling Parquet and CSV export files."""

import csv
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from airlens.config import EXPORT_HEADERS, REQUIRED_COLUMNS
from airlens.errors import InvalidExportError, MissingDataError
from airlens.plans.inspection import profile_files
from airlens.sources.csv_records import read_records
from airlens.sources.exports import read_named_exports, read_parquet_exports
from tests.helpers import at, collect_rows, collect_sorted_rows, write_export

NOON = "2025-03-01 12:00"
CSV_HEADER = ",".join(EXPORT_HEADERS[column] for column in REQUIRED_COLUMNS)


def test_unions_files_with_different_schemas(spark, tmp_path):
    write_export(
        tmp_path / "text [1] 50%+.parquet", ts=[NOON], pm25=[" 7.5"], Remarks=["hello"]
    )
    write_export(
        tmp_path / "typed.parquet", ws=[2.0], pm25=[float("nan")], ts=[at(NOON)]
    )
    write_export(
        tmp_path / "whole.parquet",
        ts=[NOON],
        pm25=[8],
        ws=pa.array([0.1], pa.float32()),
    )
    write_export(
        tmp_path / "void.parquet", ts=[NOON], pm25=pa.nulls(1), ws=[Decimal("1.25")]
    )
    write_export(tmp_path / "zero rows.parquet", ts=pa.array([], pa.string()))
    write_export(
        tmp_path / "untyped.parquet", **dict.fromkeys(REQUIRED_COLUMNS, pa.nulls(0))
    )
    (tmp_path / "notes.txt").write_text("Not an export.")
    exports = read_parquet_exports(spark, str(tmp_path))
    assert exports.files.count() == 6
    assert collect_sorted_rows(
        exports.rows, "file_name", "row_no", "ts", "pm25", "ws"
    ) == [
        ("text [1] 50%+.parquet", 1, at(NOON), 7.5, None),
        ("typed.parquet", 1, at(NOON), None, 2.0),
        ("void.parquet", 1, at(NOON), None, 1.25),
        ("whole.parquet", 1, at(NOON), 8.0, 0.1),
    ]


@pytest.mark.parametrize(
    "times",
    [
        pa.array([at(NOON)], pa.timestamp("ms")),
        pa.array([at(NOON)], pa.timestamp("ns")),
        pa.array([at(f"{NOON}+04:30")], pa.timestamp("us", "+04:30")),
        pa.array([at(f"{NOON}+01:00")], pa.timestamp("ns", "Europe/Paris")),
    ],
    ids=lambda times: str(times.type),
)
def test_timestamp_types_preserve_wall_clock_time(spark, tmp_path, times):
    path = write_export(tmp_path / "typed.parquet", ts=times)
    assert collect_rows(read_parquet_exports(spark, path).rows, "ts") == [(at(NOON),)]


def test_reads_compact_and_legacy_encodings(spark, tmp_path):
    dtypes = {
        "pm10": "uint8",
        "no2": "uint16",
        "so2": "uint32",
        "co": "uint64",
        "ozone": "int8",
    }
    columns = {measure: pa.array([7], dtype) for measure, dtype in dtypes.items()}
    columns |= {
        "pm25": pa.array(["7"]).dictionary_encode(),
        "rh": pa.array(["7"], "large_string"),
    }
    path = write_export(tmp_path / "a.parquet", ts=[at(NOON)], **columns)
    pq.write_table(pq.read_table(path), path, use_deprecated_int96_timestamps=True)
    assert collect_rows(read_parquet_exports(spark, path).rows, "ts", *columns) == [
        (at(NOON), *[7] * 7)
    ]


def test_file_path_is_not_expanded_as_glob(spark, tmp_path):
    path = write_export(tmp_path / "a*.parquet", ts=[NOON])
    write_export(tmp_path / "ab.parquet", ts=[NOON])
    assert collect_rows(read_parquet_exports(spark, path).rows, "file_name") == [
        ("a*.parquet",)
    ]


def test_rejects_duplicate_file_names(spark, tmp_path):
    paths = [
        write_export(tmp_path / folder / "site_1.parquet", ts=[NOON]) for folder in "ab"
    ]
    with pytest.raises(InvalidExportError, match="different file names"):
        read_parquet_exports(spark, *paths)


def test_ignores_subdirectories(spark, tmp_path):
    write_export(tmp_path / "site_1.parquet", ts=[NOON])
    write_export(tmp_path / "archive" / "site_2.parquet", ts=[NOON])
    assert collect_rows(
        read_parquet_exports(spark, str(tmp_path)).rows, "file_name"
    ) == [("site_1.parquet",)]


def test_rejects_paths_without_exports(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("Not an export.")
    with pytest.raises(MissingDataError, match="no Parquet exports"):
        read_parquet_exports(spark, str(tmp_path))
    with pytest.raises(MissingDataError, match="no export at"):
        read_parquet_exports(spark, str(tmp_path / "elsewhere"))
    with pytest.raises(InvalidExportError, match="not a Parquet export"):
        read_named_exports(spark, [str(tmp_path / "notes.txt")])


def test_rejects_export_missing_required_column(spark, tmp_path):
    write_export(tmp_path / "whole.parquet", ts=[NOON])
    write_export(tmp_path / "partial.parquet", ts=[NOON], ozone=None)
    with pytest.raises(InvalidExportError, match="partial.parquet lacks .*Ozone"):
        read_parquet_exports(spark, str(tmp_path))


def test_reads_files_spark_treats_as_hidden(spark, tmp_path):
    names = [".site_1.parquet", "_site=2.parquet", "_site_3.parquet", "site_4.parquet"]
    paths = [write_export(tmp_path / name, ts=[NOON]) for name in names]
    for exports in (
        read_parquet_exports(spark, str(tmp_path)),
        read_parquet_exports(spark, *paths),
    ):
        expected = [(name,) for name in names]
        assert (
            collect_sorted_rows(exports.rows, "file_name")
            == collect_sorted_rows(exports.files)
            == expected
        )


def test_parses_custom_timestamp_formats_only_if_configured(spark, tmp_path):
    parquet_path = write_export(tmp_path / "a.parquet", ts=["09-03-2025 02:30"])
    (tmp_path / "b.csv").write_text(
        f"{CSV_HEADER}\n 09/03/2025 02:30 \n", encoding="utf-8"
    )
    paths = [parquet_path, str(tmp_path / "b.csv")]
    formats = ["dd-MM-yyyy HH:mm", "dd/MM/yyyy HH:mm"]
    assert collect_rows(read_named_exports(spark, paths).rows, "ts") == [(None,)] * 2
    exports = read_named_exports(spark, paths, formats)
    assert collect_rows(exports.rows, "ts") == [(at("2025-03-09 02:30"),)] * 2


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "500"})
    paths = [tmp_path / "a.csv", tmp_path / "b.csv"]
    for path in paths:
        path.write_text("".join(f"{number}\r\n" for number in range(1, 601)))
    expected = [
        (path.name, number, str(number)) for path in paths for number in range(1, 601)
    ]
    assert (
        collect_sorted_rows(read_records(spark, [str(path) for path in paths]))
        == expected
    )


def test_profiling_supports_parquet_and_csv(spark, tmp_path):
    parquet_path = write_export(
        tmp_path / "a.parquet", ts=[NOON] * 4, pm25=["1", "2", "3", "1800"]
    )
    (tmp_path / "b.csv").write_text(f"{CSV_HEADER}\n{NOON},5\n", encoding="utf-8")
    profile_df = profile_files(spark, [parquet_path, str(tmp_path / "b.csv")]).filter(
        "measure = 'pm25'"
    )
    assert collect_sorted_rows(
        profile_df, "file_name", "value_count", "p25", "p50", "max_value"
    ) == [
        ("a.parquet", 4, 1.75, 2.5, 1800),
        ("b.csv", 1, 5, 5, 5),
    ]


def test_profiles_are_exact_for_constants_and_finite_for_huge_values(spark, tmp_path):
    columns = {
        "pm25": ["0.1"] * 3,
        "nox": ["1.7e308", "-1.7e308", None],
        "sr": ["1e16", "6", "-1e16"],
    }
    profile_df = profile_files(
        spark, [write_export(tmp_path / "a.parquet", ts=[NOON] * 3, **columns)]
    )
    stats = {row.measure: row for row in profile_df.collect()}
    assert (stats["pm25"].mean_value, stats["pm25"].std_value) == (0.1, 0)
    assert (stats["nox"].mean_value, stats["nox"].p50) == (0, 0)
    assert stats["nox"].p75 == pytest.approx(0.85e308)
    assert (stats["sr"].mean_value, stats["sr"].std_value) == (2, pytest.approx(1e16))


@pytest.mark.parametrize("block_bytes", ["64", "1000000"])
def test_preserves_quoted_newlines_across_file_splits(
    spark, tmp_path, settings, block_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": block_bytes})
    rng, path = random.Random(1), tmp_path / "a.csv"
    fields = [
        "",
        "7",
        '5" hose',
        '"a,b"',
        '"say ""hi"""',
        '"two\nlines"',
        '"\n"",\n,""\n"',
        '"x,\n"',
    ]
    records = [",".join(rng.choices(fields, k=3)) for _ in range(80)]
    records.append('"' + "long\n" * 50 + '"')
    path.write_text("\n".join(records) + "\n")
    with path.open() as csv_file:
        assert len(list(csv.reader(csv_file))) == len(records)
    actual = collect_sorted_rows(
        read_records(spark, [str(path)]), "line_no", "line_text"
    )
    assert actual == list(enumerate(records, start=1))


def test_multiline_field_does_not_truncate_record(spark, tmp_path):
    path = tmp_path / "a.csv"
    header = CSV_HEADER.replace(",", ",Remarks,", 1)
    path.write_text(f'{header}\n{NOON},"door\nopen",5\n', encoding="utf-8")
    assert collect_rows(
        read_named_exports(spark, [str(path)]).rows, "row_no", "pm25"
    ) == [(1, 5)]
    path.write_text(f'{header}\n{NOON},"door open,5\n{NOON},,6\n', encoding="utf-8")
    with pytest.raises(InvalidExportError, match="a.csv ends inside a quoted cell"):
        read_named_exports(spark, [str(path)])


def test_rejects_colon_in_file_name_with_rename_hint(spark, tmp_path):
    path = write_export(tmp_path / "site_1_12:00.parquet", ts=[NOON])
    for location in (path, str(tmp_path)):
        with pytest.raises(InvalidExportError, match="12:00.parquet. Rename it"):
            read_named_exports(spark, [location])


def test_reads_conflicting_types_by_row_group_without_spark_file_scan(spark, tmp_path):
    for name, values in {"a": [1.0, 2.0, 3.0], "b": ["4", "5", "6"]}.items():
        path = write_export(tmp_path / f"{name}.parquet", ts=[NOON] * 3, pm25=values)
        pq.write_table(pq.read_table(path), path, row_group_size=2)
    df = read_parquet_exports(spark, str(tmp_path)).rows
    assert not any(str(tmp_path) in url for url in df.inputFiles())
    assert collect_sorted_rows(df, "pm25", "row_no") == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 1),
        (5, 2),
        (6, 3),
    ]
