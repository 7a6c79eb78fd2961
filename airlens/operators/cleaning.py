"""Parse raw export strings into typed readings and clamp them to physically valid ranges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr

from airlens.cluster.partitioning import repartition_if_small
from airlens.config import DEFAULT_NETWORK, MEASURES, PHYSICAL_RANGES, NetworkConfig
from airlens.functions import cells
from airlens.functions.bands import aqi_category
from airlens.operators.stations import with_station_name


def parse_measures(
    raw_df: DataFrame, measures: Sequence[str] = MEASURES, texts: str | None = None
) -> DataFrame:
    """Parse each measure as a number, setting unparseable values to null.

    Reads the measure columns by default, or the string array expression in ``texts`` if given.
    """
    default_array_expr = (
        f"array({', '.join(f'string({measure})' for measure in measures)})"
    )
    parsed_df = raw_df.withColumn(
        "numbers", cells.parse_numbers(texts or default_array_expr)
    )
    measure_cols = {
        measure: expr(f"get(numbers, {i})") for i, measure in enumerate(measures)
    }
    return parsed_df.withColumns(measure_cols).drop("numbers")


def parse_raw_columns(
    raw_df: DataFrame,
    measures: Sequence[str] = MEASURES,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Parse ``ts`` and the measure columns from strings, setting unparseable values to null."""
    # The generator blocks predicate pushdown, so downstream filters do not re-parse the timestamp.
    parsed_ts = explode(array(cells.parse_timestamp("ts", time_formats)))
    return parse_measures(
        repartition_if_small(raw_df).withColumn("ts", parsed_ts), measures
    )


def drop_null_timestamps(parsed_df: DataFrame) -> DataFrame:
    """Drop rows with a null timestamp. Rows with no measures are kept to show logger uptime."""
    return parsed_df.filter("ts IS NOT NULL")


def extract_readings(raw_df: DataFrame) -> DataFrame:
    """Parse raw export rows into typed readings, without deduplicating or clamping."""
    return drop_null_timestamps(parse_raw_columns(raw_df)).select(
        "file_name", "row_no", "ts", *MEASURES
    )


def clamp_readings(readings: DataFrame) -> DataFrame:
    """Clamp measures to their physically valid ranges."""
    return readings.withColumns(
        {measure: cells.clamp(measure) for measure in PHYSICAL_RANGES}
    )


def clean_readings(
    raw_df: DataFrame, registry: DataFrame, network: NetworkConfig = DEFAULT_NETWORK
) -> DataFrame:
    """Parse and clamp raw export rows, adding the station name and air-quality category."""
    enriched_df = with_station_name(raw_df, registry, network)
    return clamp_readings(
        drop_null_timestamps(
            parse_raw_columns(enriched_df, time_formats=network.time_formats)
        )
    ).select(
        "file_name",
        "row_no",
        "station_name",
        "ts",
        *MEASURES,
        aqi_category("pm25").alias("aqi_category"),
    )
