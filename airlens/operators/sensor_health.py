"""Detect analyser faults: outages, stuck values, spikes and inconsistent readings.

Most checks need a station's readings in time order, and the data can be heavily skewed by station.
Readings are therefore only sorted within a station-day, which is just 86,400 rows even at one per
second. Day boundaries are resolved in a second step, using one or two rows per day.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lag,
    lead,
    median,
    rint,
    to_date,
    try_divide,
    when,
    window,
)

from airlens.functions import clock

_STATION_DAY_KEY = ["station_id", "day"]

# Micrograms per cubic metre for one part per billion, at 25 degrees Celsius and sea-level pressure.
_MICROGRAMS_PER_PPB = {"nitric_oxide": 1.23, "no2": 1.88}


def _with_day(readings: DataFrame) -> DataFrame:
    return readings.select("station_id", to_date("ts").alias("day"), "ts", "pm25")


def _repartition_by_station_day(readings: DataFrame) -> DataFrame:
    """Repartition by station-day so the same-day and cross-day steps share one scan and shuffle.

    Without the explicit null filter, Spark infers it on only one side of their join and shuffles
    twice.
    """
    with_day = _with_day(readings).filter("station_id IS NOT NULL AND day IS NOT NULL")
    return with_day.repartition(*_STATION_DAY_KEY)


def _station_day_window() -> WindowSpec:
    return Window.partitionBy(*_STATION_DAY_KEY).orderBy("ts")


def _add_same_day_neighbours(readings: DataFrame) -> DataFrame:
    """Add the timestamp and value of the previous and next non-null PM2.5 in the station-day."""
    df = readings.withColumn("valid_ts", expr("IF(pm25 IS NULL, NULL, ts)"))
    return df.withColumns(
        {
            f"{prefix}_{name}": expr(f"{func}({column}) IGNORE NULLS").over(
                _station_day_window()
            )
            for prefix, func in (("before", "lag"), ("after", "lead"))
            for name, column in (("ts", "valid_ts"), ("pm25", "pm25"))
        }
    )


def _fill_cross_day_neighbours(df: DataFrame, readings: DataFrame) -> DataFrame:
    """Fill missing neighbours with the nearest non-null PM2.5 on other days, at any distance."""
    valid_ts = "IF(pm25 IS NULL, NULL, ts)"
    day_boundaries = readings.groupBy(*_STATION_DAY_KEY).agg(
        expr(f"max({valid_ts}) AS before_ts"),
        expr(f"max_by(pm25, {valid_ts}) AS before_pm25"),
        expr(f"min({valid_ts}) AS after_ts"),
        expr(f"min_by(pm25, {valid_ts}) AS after_pm25"),
    )
    funcs = {
        "before_ts": "lag",
        "before_pm25": "lag",
        "after_ts": "lead",
        "after_pm25": "lead",
    }
    station_window = Window.partitionBy("station_id").orderBy("day")
    cross_day_neighbours = day_boundaries.select(
        *_STATION_DAY_KEY,
        *(
            expr(f"{func}({name}) IGNORE NULLS")
            .over(station_window)
            .alias(f"outside_{name}")
            for name, func in funcs.items()
        ),
    )
    return df.join(cross_day_neighbours, _STATION_DAY_KEY).withColumns(
        {name: coalesce(name, f"outside_{name}") for name in funcs}
    )


def _select_gap_candidates(readings: DataFrame, threshold: timedelta) -> DataFrame:
    """Keep null PM2.5 rows and the first and last non-null row per ``threshold``-sized bucket.

    A reportable gap cannot fit inside a bucket, so partial aggregation drops the values in between,
    which are nearly all of a high-frequency station's. In the result, ``pm25`` is only meaningful
    as a null indicator.
    """
    bucket = window(
        "ts", f"{threshold // timedelta(microseconds=1)} microseconds"
    ).start
    grouped = _with_day(readings).groupBy(
        *_STATION_DAY_KEY, bucket, expr("nvl2(pm25, NULL, ts)")
    )
    endpoints = grouped.agg(
        expr("array_distinct(array(min(ts), max(ts))) AS ends"),
        F.max("pm25").alias("pm25"),
    )
    return endpoints.select("station_id", explode("ends").alias("ts"), "pm25")


def reporting_gaps(
    readings: DataFrame, threshold: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Find gaps longer than ``threshold`` between PM2.5 values, and count the null rows in each."""
    in_or_after_gap = isnull("pm25") | ~clock.is_within_interval(
        "before_ts", "ts", threshold
    )
    with_day = _with_day(_select_gap_candidates(readings, threshold))
    candidates = _add_same_day_neighbours(with_day).filter(
        in_or_after_gap | isnull("before_ts")
    )
    gaps = (
        _fill_cross_day_neighbours(candidates, with_day)
        .filter(in_or_after_gap)
        .groupBy("station_id", col("before_ts").alias("gap_start"))
        .agg(
            F.max("valid_ts").alias("gap_end"),
            expr("count_if(pm25 IS NULL) AS null_rows"),
        )
    )
    return gaps.filter("gap_end IS NOT NULL").select(
        "station_id",
        "gap_start",
        "gap_end",
        clock.seconds_between("gap_start", "gap_end").cast("long").alias("gap_seconds"),
        "null_rows",
    )


def fill_short_gaps(
    readings: DataFrame, max_gap: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Return the null PM2.5 readings, linearly interpolated in time for gaps up to ``max_gap``."""
    partitioned = _repartition_by_station_day(readings)
    missing = _add_same_day_neighbours(partitioned).filter("pm25 IS NULL")
    elapsed, duration = (
        clock.seconds_between("before_ts", end).cast("double")
        for end in ("ts", "after_ts")
    )
    delta = col("after_pm25") - col("before_pm25")
    interpolated = col("before_pm25") + delta * try_divide(elapsed, duration)
    return _fill_cross_day_neighbours(missing, partitioned).select(
        "station_id",
        "ts",
        "before_ts",
        "after_ts",
        when(
            clock.is_within_interval("before_ts", "after_ts", max_gap), interpolated
        ).alias("filled_pm25"),
    )


def stuck_sensor_runs(readings: DataFrame, min_run_length: int = 8) -> DataFrame:
    """Find runs of at least ``min_run_length`` identical PM2.5 values.

    Only a different value ends a run; nulls and time gaps do not.
    """
    day_window = _station_day_window()
    values = _with_day(readings.filter("pm25 IS NOT NULL")).withColumns(
        {
            "previous": lag("pm25").over(day_window),
            "next": lead("pm25").over(day_window),
        }
    )
    segmented = values.withColumns(
        {
            "piece": expr("count_if(pm25 != previous)").over(day_window),
            "at_midnight": expr("previous IS NULL OR next IS NULL"),
        }
    )
    if min_run_length > 1:
        segmented = segmented.filter("at_midnight OR pm25 IN (previous, next)")
    segments = segmented.groupBy(*_STATION_DAY_KEY, "piece", "pm25").agg(
        F.min("ts").alias("start"),
        F.max("ts").alias("end"),
        count("*").alias("readings"),
        bool_or("at_midnight").alias("at_midnight"),
    )
    # An interior segment is already a complete run and gets its own window partition (``lane``).
    # Boundary segments, at most two per day, share a partition where adjacent equal values merge.
    candidates = segments.filter(
        f"at_midnight OR readings >= {min_run_length}"
    ).withColumn("lane", expr("IF(at_midnight, NULL, start)"))
    merge_window = Window.partitionBy("station_id", "lane").orderBy("start")
    is_run_start = (col("piece") > 0) | (col("pm25") != lag("pm25").over(merge_window))
    runs = (
        candidates.withColumn("run", count_if(is_run_start).over(merge_window))
        .groupBy("station_id", "lane", "run")
        .agg(
            F.min("start").alias("run_start"),
            F.max("end").alias("run_end"),
            F.max("pm25").alias("pm25"),
            F.sum("readings").alias("readings"),
        )
    )
    return runs.filter(col("readings") >= min_run_length).drop("lane", "run")


def spike_readings(
    readings: DataFrame, mad_threshold: int = 10, min_values: int = 12
) -> DataFrame:
    """Find readings over ``mad_threshold`` median absolute deviations from the station-day median.

    Values are scaled to integer multiples of 1e-11, so the medians and deviations are exact.
    """
    scale = 1e11
    day_window = Window.partitionBy(*_STATION_DAY_KEY)
    scaled = _with_day(readings.filter("pm25 IS NOT NULL")).withColumn(
        "units", rint(col("pm25") * scale)
    )
    with_stats = (
        scaled.withColumn("values", count("*").over(day_window))
        .withColumn("median", median("units").over(day_window))
        .withColumn("distance", expr("abs(units - median)"))
        .withColumn("mad", median("distance").over(day_window))
    )
    return with_stats.filter(
        f"values >= {min_values} AND mad > 0 AND distance > {mad_threshold} * mad"
    ).select(
        "station_id",
        "ts",
        "pm25",
        (col("median") / scale).alias("day_median"),
        (col("mad") / scale).alias("day_mad"),
    )


def analyser_consistency(readings: DataFrame, tolerance: float = 0.25) -> DataFrame:
    """Count cross-analyser consistency checks and violations per station and month.

    PM2.5 is a subset of PM10, so it cannot exceed it. NOx must equal NO plus NO2 once both are
    converted to ppb, within a relative ``tolerance`` of the NOx value plus 1 ppb.
    """
    sum_ppb = " + ".join(
        f"{name} / {factor}D" for name, factor in _MICROGRAMS_PER_PPB.items()
    )
    checks = {
        "dust": "pm25 > pm10",
        "nox": f"abs({sum_ppb} - nox) > {tolerance}D * abs(nox) + 1",
    }
    monthly = readings.groupBy(
        "station_id", clock.month_start("ts").alias("month")
    ).agg(
        *(
            expr(f"{agg_func}({violation}) AS {name}_{suffix}")
            for name, violation in checks.items()
            for agg_func, suffix in (
                ("count", "checks"),
                ("count_if", "contradictions"),
            )
        )
    )
    return monthly.withColumn("month", clock.month_label("month"))
