"""Evaluate a table of search requests in one batch.

Summary requests are never joined to raw readings. Readings are pre-aggregated once into *periods*:
days and months, per station and for the pooled network. A null ``station_id`` denotes the network,
and a null ``day`` the whole month. Each date range is split into whole months plus the remaining
days at either end, then equi-joined to those periods. A request therefore costs a few dozen rows,
however many readings it spans. Only the requested stations, pollutants and dates are aggregated.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    hour,
    inline,
    isnotnull,
    isnull,
    kll_sketch_agg_double,
    lit,
    percentile,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from airlens.cluster.scratch import materialize
from airlens.config import (
    ALL_STATIONS,
    DAILY,
    GRAINS,
    HOURLY,
    LIMITS,
    RAW,
    REPORTED_POLLUTANTS,
)
from airlens.functions import clock, exact
from airlens.operators.joins import broadcast_if_small, join_null_safe, union_by_name
from airlens.operators.pollutants import get_pollutant_value
from airlens.operators.search import filter_by_date_range

_PERIOD_KEY = ["station_id", "pollutant", "month", "day"]

# A period sketch's rank error rarely reaches 0.007; downsampling to 50 points adds at most 0.01.
_SKETCH_SIZE = 400
_POINTS_PER_PERIOD = 50


def _resolve_requests(requests: DataFrame, stations: DataFrame) -> DataFrame:
    """Look up each request's ``station_id`` and flag valid requests as ``answerable``."""
    is_valid = (
        expr(f"station_name = '{ALL_STATIONS}' OR station_id IS NOT NULL")
        & col("pollutant").isin(*REPORTED_POLLUTANTS)
        & expr("(date_from > date_to) IS NOT TRUE")
    )
    ids = stations.filter(col("station_name") != ALL_STATIONS).select(
        "station_name", "station_id"
    )
    return requests.join(ids, "station_name", "left").withColumn("answerable", is_valid)


@dataclass(frozen=True)
class _Demand:
    """The combined scope of all requests, with ``readings`` filtered to that scope.

    ``series`` has one row per station and pollutant, with the ``first`` and ``last`` requested
    dates. ``cut_months`` lists the months where a request starts or ends, which need daily periods.
    """

    series: DataFrame
    pollutants: list[str]
    readings: DataFrame

    @classmethod
    def of(cls, requests: DataFrame, readings: DataFrame) -> "_Demand":
        """Compute the scope of resolved requests, pushing dates and pollutants down to the scan."""
        boundaries = (
            collect_set(clock.month_start(bound)) for bound in ("date_from", "date_to")
        )
        series = materialize(
            requests.filter("answerable")
            .groupBy("station_id", "pollutant")
            .agg(
                expr("min(coalesce(date_from, DATE '0001-01-01')) AS first"),
                expr("max(coalesce(date_to, DATE '9999-12-31')) AS last"),
                array_union(*boundaries).alias("cut_months"),
            )
        )
        pollutants, date_from, date_to, has_pooled = series.selectExpr(
            "collect_set(pollutant)",
            "nullif(min(first), DATE '0001-01-01')",
            "nullif(max(last), DATE '9999-12-31')",
            "any(station_id IS NULL)",
        ).first()
        readings = filter_by_date_range(readings, date_from, date_to)
        if not has_pooled:
            readings = readings.join(
                broadcast_if_small(series), "station_id", "left_semi"
            )
        return cls(
            series, sorted(pollutants) or list(REPORTED_POLLUTANTS[:1]), readings
        )


def _split_requests_by_month(requests: DataFrame, calendar: DataFrame) -> DataFrame:
    """Explode each request into one row per month, bounded by ``first_day`` and ``last_day``.

    Only months present in ``calendar`` are used, which bounds open-ended ranges. A request that is
    invalid or matches no month keeps one row with a null ``month``.
    """
    months = clock.date_array(
        month for (month,) in calendar.select("month").distinct().collect()
    )
    out_of_range = "m > date_to OR last_day(m) < date_from"
    overlapping = expr(f"filter(months, m -> ({out_of_range}) IS NOT TRUE)")
    return (
        requests.withColumn("months", months)
        .withColumn("month", explode_outer(when(col("answerable"), overlapping)))
        .selectExpr(
            "request_id",
            "station_id",
            "pollutant",
            "grain",
            "month",
            "IF(date_from > month, date_from, month) AS first_day",
            "IF(date_to < last_day(month), date_to, last_day(month)) AS last_day",
        )
    )


def _build_pollutant_structs(
    fields_sql: Callable[[str], str], pollutants: Sequence[str] = REPORTED_POLLUTANTS
) -> list[Column]:
    return [expr(f"struct({fields_sql(name)}) AS {name}") for name in pollutants]


def _aggregate_periods(
    scope: _Demand, aggregate_sql: Callable[[str], str], merge_sql: Callable[[str], str]
) -> DataFrame:
    """Compute the aggregates of every non-empty period.

    ``aggregate_sql`` returns the SQL aggregates of a pollutant column over a station-day.
    ``merge_sql`` returns those that merge the resulting structs, and must include a count ``n``.
    """
    keys = ["station_id", "month", "day"]
    wide_df = (
        scope.readings.groupBy("station_id", to_date("ts").alias("day"))
        .agg(*_build_pollutant_structs(aggregate_sql, scope.pollutants))
        .withColumn("month", clock.month_start("day"))
        .groupingSets(
            [keys, ["station_id", "month"], ["month", "day"], ["month"]], *keys
        )
        .agg(*_build_pollutant_structs(merge_sql, scope.pollutants))
    )
    long_df = wide_df.unpivot(keys, scope.pollutants, "pollutant", "figures")
    return long_df.filter("figures.n > 0")


def _select_requested_values(scope: _Demand) -> DataFrame:
    """Emit each ``value`` once for every period that contains it and that a request may need.

    A station-day sketch is no smaller than its raw values, so other periods are not worth building.
    """
    values = (
        scope.readings.withColumn("day", to_date("ts"))
        .unpivot(["station_id", "day"], scope.pollutants, "pollutant", "value")
        .filter("value IS NOT NULL")
        .withColumn("month", clock.month_start("day"))
    )
    bounds = struct("station_id", "first", "last", "cut_months")
    per_station = scope.series.select("station_id", "pollutant", bounds.alias("own"))
    pooled = scope.series.filter("station_id IS NULL").select(
        "pollutant", bounds.alias("pooled")
    )
    return (
        values.join(
            broadcast_if_small(per_station), ["station_id", "pollutant"], "left"
        )
        .join(broadcast(pooled), "pollutant", "left")
        .select("pollutant", "month", "day", "value", inline(array("own", "pooled")))
        .filter("day BETWEEN first AND last")
        .selectExpr("*", "stack(2, NULL, day) AS single_day")
        .filter("single_day IS NULL OR array_contains(cut_months, month)")
        .selectExpr("station_id", "pollutant", "month", "single_day AS day", "value")
    )


def _join_request_periods(requests: DataFrame, periods: DataFrame) -> DataFrame:
    """Join each request to the aggregates (``figures``) of the periods covering its date range."""
    periods = materialize(periods)
    request_months = _split_requests_by_month(requests, periods)
    is_partial_month = "first_day > month OR last_day < last_day(month)"
    partial_month_days = expr(
        f"IF({is_partial_month}, sequence(first_day, last_day), NULL)"
    )
    exploded = request_months.withColumn("day", explode_outer(partial_month_days))
    return join_null_safe(exploded, periods, _PERIOD_KEY, "left").select(
        "request_id", "figures"
    )


def request_statistics(
    requests: DataFrame, readings: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute count, mean, min, max and the percentage of values above the limit per request."""

    def aggregate_sql(name: str) -> str:
        return f"""count({name}) AS n, sum({name}) AS total,
                   min({name}) AS low, max({name}) AS high,
                   sum(int({name} > {LIMITS.get(name, "NULL")})) AS above"""

    def merge_sql(name: str) -> str:
        return f"""sum({name}.n) AS n, sum({name}.total) AS total, min({name}.low) AS low,
                   max({name}.high) AS high, sum({name}.above) AS above"""

    requests = _resolve_requests(requests, stations)
    return (
        _join_request_periods(
            requests,
            _aggregate_periods(
                _Demand.of(requests, readings), aggregate_sql, merge_sql
            ),
        )
        .groupBy("request_id")
        .agg(expr(f"struct({merge_sql('figures')}) AS found"))
        .select(
            "request_id",
            zeroifnull("found.n").alias("records"),
            try_divide("found.total", "found.n").alias("mean_value"),
            col("found.high").alias("max_value"),
            col("found.low").alias("min_value"),
            exact.percent("found.above", "found.n").alias("exceed_pct"),
        )
    )


def request_p95(
    requests: DataFrame, readings: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute each request's value count and approximate 95th percentile (rank error up to 0.02).

    Each period's KLL sketch is downsampled to evenly spaced quantiles, which are small enough to
    replicate to every request. Each quantile represents an equal share of its period's values.
    """
    ranks = ", ".join(
        f"{(i + 0.5) / _POINTS_PER_PERIOD}D" for i in range(_POINTS_PER_PERIOD)
    )
    quantiles_sql = f"kll_sketch_get_quantile_double(sketch, array({ranks}))"
    requests = _resolve_requests(requests, stations)
    periods = (
        _select_requested_values(_Demand.of(requests, readings))
        .groupBy(*_PERIOD_KEY)
        .agg(
            count("*").alias("n"),
            kll_sketch_agg_double("value", _SKETCH_SIZE).alias("sketch"),
        )
        .selectExpr(*_PERIOD_KEY, f"struct(n, {quantiles_sql} AS points) AS figures")
    )
    return (
        _join_request_periods(requests, periods)
        .repartition("request_id")
        .select(
            "request_id", "figures.n", explode_outer("figures.points").alias("point")
        )
        .groupBy("request_id")
        .agg(
            expr(f"zeroifnull(sum(n)) DIV {_POINTS_PER_PERIOD} AS records"),
            percentile("point", 0.95, col("n")).alias("p95"),
        )
    )


def _mean_and_count_sql(name: str) -> str:
    return f"avg({name}) AS amount, count({name}) AS readings"


def _with_day_and_hour(readings: DataFrame) -> DataFrame:
    return readings.select(
        "station_id",
        "ts",
        to_date("ts").alias("day"),
        clock.hour_start("ts").alias("hour"),
        *REPORTED_POLLUTANTS,
    )


def _explode_requested_days(request_months: DataFrame, grain: str) -> DataFrame:
    return request_months.filter(col("grain") == grain).selectExpr(
        "request_id",
        "station_id",
        "pollutant",
        "explode(sequence(first_day, last_day)) AS day",
    )


def _select_mean_points(joined: DataFrame, start: Column) -> DataFrame:
    points = joined.withColumn("point", get_pollutant_value("pollutant"))
    return points.select("request_id", start.alias("ts"), "point.*").filter(
        "readings > 0"
    )


def _build_daily_series(request_months: DataFrame, rollups: DataFrame) -> DataFrame:
    daily = rollups.filter("hour IS NULL").withColumn("month", clock.month_start("day"))
    joined = join_null_safe(
        request_months.filter(col("grain") == DAILY), daily, ["station_id", "month"]
    )
    in_range = joined.filter("day BETWEEN first_day AND last_day")
    return _select_mean_points(in_range, col("day").cast("timestamp_ntz"))


def _build_hourly_series(
    request_months: DataFrame, rollups: DataFrame, readings: DataFrame
) -> DataFrame:
    """Build the hourly series, aggregating only the requested station-hours.

    Aggregating every station-hour would produce a quarter as many rows as the raw readings.
    """
    request_days = broadcast_if_small(_explode_requested_days(request_months, HOURLY))
    station_hours = (
        _with_day_and_hour(readings)
        .join(request_days, ["station_id", "day"], "left_semi")
        .groupBy("station_id", "day", "hour")
        .agg(*_build_pollutant_structs(_mean_and_count_sql))
    )
    hourly = union_by_name(station_hours, rollups.filter("hour IS NOT NULL"))
    return _select_mean_points(
        join_null_safe(request_days, hourly, ["station_id", "day"]), col("hour")
    )


def _build_raw_series(
    request_months: DataFrame, readings: DataFrame, pooled: bool
) -> DataFrame:
    """Build the raw series for either pooled or single-station requests.

    Pooled requests add the hour to the join key, as days alone are too few to partition evenly.
    """
    requested = _explode_requested_days(request_months, RAW).filter(
        isnull("station_id") == pooled
    )
    if pooled:
        requested = requested.withColumn(
            "hour_of_day", explode(sequence(lit(0), lit(23)))
        )
    join_key = ["day", "hour_of_day" if pooled else "station_id"]
    with_hour = _with_day_and_hour(readings).withColumn("hour_of_day", hour("ts"))
    joined = with_hour.join(broadcast_if_small(requested), join_key)
    return joined.select(
        "request_id",
        "ts",
        get_pollutant_value("pollutant").alias("amount"),
        expr("1L AS readings"),
    ).filter("amount IS NOT NULL")


def request_series(
    requests: DataFrame, readings: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return each request's time series at its requested grain, with a reading count per row.

    All daily and pooled hourly series share one scan. Each finer-grained kind needs its own scan,
    which is added to the plan only if a request needs it.
    """
    grouping_sets = [["station_id", "day"], ["day", "hour"], ["day"]]
    grouped = _with_day_and_hour(readings).groupingSets(
        grouping_sets, "station_id", "day", "hour"
    )
    rollups = materialize(grouped.agg(*_build_pollutant_structs(_mean_and_count_sql)))
    calendar = rollups.select(clock.month_start("day").alias("month"))
    exploded = _split_requests_by_month(_resolve_requests(requests, stations), calendar)
    request_months = materialize(
        exploded.filter(isnotnull("month") & col("grain").isin(*GRAINS))
    )
    request_types = (
        request_months.select("grain", isnull("station_id")).distinct().collect()
    )
    series = [_build_daily_series(request_months, rollups)]
    if any(grain == HOURLY for grain, _ in request_types):
        series.append(_build_hourly_series(request_months, rollups, readings))
    series += [
        _build_raw_series(request_months, readings, pooled)
        for grain, pooled in request_types
        if grain == RAW
    ]
    return union_by_name(*series)
