"""Explicit schemas for the input tables and the tables maintained by the jobs.

``ts`` is a station's local time, so all timestamps are timezone-naive (``TimestampNTZType``).
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from airlens.config import MEASURES

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


READING_KEY = ["station_id", "ts"]
SUMMARY_KEY = ["station_id", "summary_date"]

STATIONS = build_schema(
    station_id=LONG,
    station_name=TEXT,
    city=TEXT,
    state=TEXT,
    source_site=TEXT,
    created_at=TIME,
)

MEASUREMENTS = build_schema(
    measurement_id=LONG,
    station_id=LONG,
    ts=TIME,
    **dict.fromkeys(MEASURES, DOUBLE),
    inserted_at=TIME,
)

DAILY_SUMMARY = build_schema(
    station_id=LONG,
    summary_date=DATE,
    avg_pm25=DOUBLE,
    max_pm25=DOUBLE,
    avg_pm10=DOUBLE,
    avg_no2=DOUBLE,
    avg_so2=DOUBLE,
    avg_co=DOUBLE,
    avg_ozone=DOUBLE,
    aqi_category=TEXT,
    dominant_poll=TEXT,
    readings_count=LONG,
)

INSIGHTS = build_schema(
    worst_month=TEXT,
    worst_month_pm25=DOUBLE,
    best_month=TEXT,
    best_month_pm25=DOUBLE,
    worst_hour=TEXT,
    worst_hour_pm25=DOUBLE,
    best_hour=TEXT,
    best_hour_pm25=DOUBLE,
    weekday_pm25=DOUBLE,
    weekend_pm25=DOUBLE,
    naaqs_exceed_days=LONG,
    naaqs_exceed_pct=DOUBLE,
    calm_pm25=DOUBLE,
    windy_pm25=DOUBLE,
    wind_lift=DOUBLE,
)

STATION_REGISTRY = build_schema(site_id=TEXT, station_name=TEXT)

EXPORT_ROWS = build_schema(
    file_name=TEXT, row_no=LONG, ts=TEXT, **dict.fromkeys(MEASURES, TEXT), remarks=TEXT
)

EXPORT_LINES = build_schema(file_name=TEXT, line_no=LONG, line_text=TEXT)

SEARCH_REQUESTS = build_schema(
    request_id=LONG,
    station_name=TEXT,
    date_from=DATE,
    date_to=DATE,
    pollutant=TEXT,
    grain=TEXT,
)
