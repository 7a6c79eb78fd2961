"""Edge-case test data for a small station network.

All data is synthetic, and much of it is deliberately malformed. Values are drawn from short lists
so that means often fall exactly on a limit or a rounding tie.
"""

import csv
import io
from datetime import date, timedelta
from random import Random

from airlens.config import (
    ALL_STATIONS,
    EXPORT_HEADERS,
    GRAINS,
    MEASURES,
    REPORTED_POLLUTANTS,
    REQUIRED_COLUMNS,
)
from tests.helpers import at, make_reading, series, make_station

MEASURE_VALUES = {
    "pm25": [
        None,
        0,
        0.125,
        29.996,
        30,
        59.9,
        60,
        60.004,
        60.1,
        60.01,
        90,
        3.14159,
        250,
        1500,
    ],
    "pm10": [None, 0, 50, 99.9, 100, 100.1, 150.01, 2000],
    "nitric_oxide": [None, -48.6, 0, 7.5, 1e12],
    "no2": [None, 40, 79.9, 80, 80.1, 0.005],
    "nh3": [None],
    "so2": [None, None, 80, 40.25],
    "co": [None, 1.9, 2, 2.1, 0.335],
    "ozone": [None, 100, 600, 0.015],
    "benzene": [None, 0.1],
    "air_temp": [None, -10, 12.3, 25.1, 31.7, 60],
    "rh": [None, 0, 35, 57, 81, 100],
    "ws": [None, -1, 0, 0.99, 1, 2, 3, 4, 5, 100, 101],
    "wd": [None, -1, 0, 22.5, 67.4, 180, 337.5, 360, 361],
}

# Cover a year boundary, a leap day, and the hours skipped and repeated by DST transitions.
START_TIMES = [
    "2024-02-28 20:00",
    "2024-03-10 00:00",
    "2024-11-03 00:00",
    "2024-12-31 18:00",
]
START_TIMES += [
    "2025-02-27 23:00",
    "2025-03-09 01:00",
    "2025-06-30 12:00",
    "2025-11-05 06:00",
]
STEP_SECONDS = [900] * 12 + [1, 0.000001, 1800, 3600, 3600.5, 7200, 90_000]

RAW_CELL_VALUES = [
    None,
    "NA",
    "None",
    "---",
    "",
    " ",
    " NA ",
    "na",
    "NaN",
    "inf",
    "-Infinity",
    "1d",
    "2f",
]
RAW_CELL_VALUES += [
    "1_0",
    "12,5",
    "0x1p3",
    "４２",
    "7\t",
    " 7",
    "1e999",
    "1e",
    ".",
    "+",
    "x" * 2000,
]
RAW_CELL_VALUES += [
    "+7",
    ".5",
    "5.",
    "1.2e2",
    "1E-2",
    " 60 ",
    "-5",
    "-0",
    "1800",
    "2500",
    "7.50",
] * 2
RAW_CELL_VALUES += ["59.9", "60", "60.1", "0.125", "3.14159", 'say "wet", twice'] * 2

INVALID_TIMESTAMPS = [
    None,
    "",
    "NA",
    "2025-02-30 10:00",
    "2025-01-01 24:00:00",
    "2025-01-01 10:00:60",
]
INVALID_TIMESTAMPS += [
    "2025-01-01",
    "2025",
    "01-02-2025 00:15",
    "2025-1-1 10:00",
    "0000-01-01 00:00:00",
]
INVALID_TIMESTAMPS += [
    "2025-01-01 10:00:00.5",
    "2025-01-01 10:00\t",
    "2025-01-01  10:00",
]
TIME_FORMATS = ["%F %H:%M:%S", "%FT%H:%M", " %F %H:%MZ ", "%FT%H:%M:%S-04:30"]

FILE_STEMS = [
    "a_site_20_Central_Supersite_Velmora",
    "a_site_20_Central_Supersite_Velmora (1)",
    "B_site_21_second_mast [copy]",
    "b_site_200_Mill_Lane_Velmora_v1.2",
    "c_site_30_new {draft}, 100%+",
    "d_site_99_",
    "e_unknown_Süd–Øst__Gate_Velmora_Velmora",
    "f_site_x_site_7_a_site_7_mill lane",
    "g#no site?*=",
    "_site_42_underscore",
    "_site=43",
    ".site_44_dot",
    "\U0001f32b_site_40_fog",
    "～_site_41_wave",
]


def _make_stations() -> list[dict]:
    return [
        make_station(1, "Central Supersite"),
        make_station(2, "Mill Lane"),
        make_station(3, "mill lane"),
        make_station(4, 'Süd–Øst, roof of the "Old Pump House" ' + "far " * 90),
        make_station(6, ALL_STATIONS, "Halvirlund"),
        make_station(7, "No Analyser", "Halvirlund", "Kelbenkold"),
        make_station(8, "Stuck"),
        make_station(9, "Lone Reading", "Yeltemirk"),
        make_station(40, "Never Reported", "Farnandral"),
    ]


def _make_measurements(rng: Random) -> list[dict]:
    rows = []
    for station_id, n_readings in {
        1: 220,
        2: 70,
        3: 70,
        4: 70,
        5: 20,
        6: 20,
        7: 10,
    }.items():
        for start in START_TIMES:
            ts = at(start)
            for _ in range(n_readings):
                values = {
                    m: rng.choice(MEASURE_VALUES.get(m, [None, 1.5, 20]))
                    for m in MEASURES
                }
                if station_id == 7:
                    values["pm25"] = None
                rows.append(
                    make_reading(
                        station_id, ts, **(values if rng.random() > 0.03 else {})
                    )
                )
                ts += timedelta(seconds=rng.choice(STEP_SECONDS))
    stuck_values = (
        [33.33] * 7
        + [0] * 8
        + [12.5, None] * 9
        + [33.33] * 250
        + [None] * 200
        + [33.33, 1]
    )
    rows += series(8, "2024-12-31 17:00", stuck_values + [5] * 9 + [1] * 3)
    rows += series(9, "2025-06-30 23:59:59.999999", [60.005])
    rows += series(10, "0001-01-01 00:00", [70, None, 71])
    rows += series(11, "1969-12-31 22:50", [61] * 9)
    rng.shuffle(rows)
    return [{**row, "measurement_id": 3 * i} for i, row in enumerate(rows)]


def _make_export(rng: Random, n_rows: int) -> list[dict]:
    def make_timestamp() -> str | None:
        start = at(rng.choice([*START_TIMES, "2026-01-31 22:00"]))
        ts = start + rng.randrange(12) * timedelta(minutes=15)
        valid_timestamp = ts.strftime(rng.choice(TIME_FORMATS))
        return (
            valid_timestamp if rng.random() > 0.15 else rng.choice(INVALID_TIMESTAMPS)
        )

    measures = [m for m in MEASURES if m in REQUIRED_COLUMNS or rng.random() > 0.3]
    return [
        {"ts": make_timestamp(), **{m: rng.choice(RAW_CELL_VALUES) for m in measures}}
        for _ in range(n_rows)
    ]


def _make_export_rows(rng: Random) -> list[dict]:
    files = {stem: _make_export(rng, 60) for stem in FILE_STEMS}
    extreme_timestamps = [
        "0001-01-01 00:00",
        "1582-10-10 12:00",
        "1969-12-31 23:59:59",
        "9999-12-31 23:59",
    ]
    files["h_site_49_wrong_clock"] = [
        {"ts": ts, "pm25": "61"} for ts in extreme_timestamps
    ]
    files["h_site_50_no_clock"] = [{"ts": "not logged", "pm25": "7\n"}] * 3
    rows = [
        {**row, "file_name": f"{stem}.parquet", "row_no": row_no}
        for stem, export in files.items()
        for row_no, row in enumerate(export, start=1)
    ]
    rng.shuffle(rows)
    return rows


def _make_csv_lines(rng: Random, columns: list[str]) -> list[str]:
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    header = [EXPORT_HEADERS.get(column, column) for column in columns]
    writer.writerow(header)
    for row in _make_export(rng, 40):
        cells = [
            row["ts"] if c == "ts" else rng.choice(RAW_CELL_VALUES) for c in columns
        ]
        writer.writerow(
            rng.choice([cells] * 6 + [cells[:9], cells + ["surplus"], [], header])
        )
    return (rng.choice(["", "﻿"]) + buffer.getvalue()).split("\r\n")


def _make_export_lines(rng: Random) -> list[dict]:
    columns = [*EXPORT_HEADERS, "Remarks", "pm25", "", " Timestamp", "NO (μg/m³)"]
    files = {
        f"{stem}.csv": _make_csv_lines(rng, rng.sample(columns, len(columns)))
        for stem in FILE_STEMS
    }
    files["i_site_60_few.csv"] = _make_csv_lines(rng, list(REQUIRED_COLUMNS))
    files["j_site_61_too_few.csv"] = _make_csv_lines(rng, list(REQUIRED_COLUMNS[:-1]))
    files["k_site_62_header_only.csv"] = _make_csv_lines(rng, columns)[:1]
    files["l_site_63_shouting.CSV"] = files["no_suffix"] = _make_csv_lines(rng, columns)
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, file_lines in files.items()
        for line_no, line in enumerate(file_lines, start=1)
    ]
    headerless_lines = enumerate(_make_csv_lines(rng, columns), start=2)
    return lines + [
        {"file_name": "m.csv", "line_no": n, "line_text": line}
        for n, line in headerless_lines
    ]


def _make_search_requests(rng: Random) -> list[dict]:
    station_names = (
        [s["station_name"] for s in _make_stations()]
        + [ALL_STATIONS] * 3
        + ["MILL LANE"]
    )
    dates = [None] * 4 + [at(start).date() for start in START_TIMES]
    dates += [date(2024, 3, 1), date(9999, 1, 1)]
    return [
        {
            "request_id": request_id,
            "station_name": rng.choice(station_names),
            "date_from": rng.choice(dates),
            "date_to": rng.choice(dates),
            "pollutant": rng.choice(
                [*REPORTED_POLLUTANTS, "pm25", "pm25", "PM25", "rh"]
            ),
            "grain": rng.choice([*GRAINS, *GRAINS, "daily avg"]),
        }
        for request_id in range(150)
    ]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    registry = dict.fromkeys(["site_20", "site_21"], "Central Supersite") | {
        "site_30": "Newcomer"
    }
    return {
        "stations": _make_stations(),
        "station_registry": [
            {"site_id": s, "station_name": name} for s, name in registry.items()
        ],
        "measurements": _make_measurements(rng),
        "export_rows": _make_export_rows(rng),
        "export_lines": _make_export_lines(rng),
        "search_requests": _make_search_requests(rng),
    }
