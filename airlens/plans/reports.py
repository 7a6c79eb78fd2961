"""The report pages and the analysts' pack.

Each scans the readings once into a small table, from which all of its results are rolled up.
A page writes its results under the output folder and returns the main one as written.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from airlens.cluster.concurrency import run_concurrently
from airlens.cluster.scratch import Scratch, materialize
from airlens.operators import (
    analyses,
    comparison,
    completeness,
    daily,
    insights,
    network,
    overview,
    patterns,
)
from airlens.sources import outputs
from airlens.sources.store import Store
from airlens.sources.tables import StoredTables


def _write_all(results: dict[str, DataFrame], folder: str) -> list[DataFrame]:
    spark = next(iter(results.values())).sparkSession
    writes = (
        partial(outputs.write_table, rows, folder, name)
        for name, rows in results.items()
    )
    return run_concurrently(spark, *writes)


def write_overview_page(tables: StoredTables, folder: str) -> DataFrame:
    """Write the headline row and the monthly trend with its categories."""
    with Scratch(tables.spark) as scratch:
        days = scratch.materialize(
            overview.aggregate_network_days(tables.measurements())
        )
        results = {
            "overview": overview.compute_headline_metrics(days),
            "monthly_category_trend": overview.monthly_category_trend(days),
        }
        return _write_all(results, folder)[0]


def write_station_comparison_page(tables: StoredTables, folder: str) -> DataFrame:
    """Write the ranking of stations, their monthly trends and the matrix for the heat map."""
    stations = tables.stations()
    with Scratch(tables.spark) as scratch:
        days = scratch.materialize(daily.daily_pm25_tallies(tables.measurements()))
        results = {
            "station_ranking": comparison.station_ranking(days, stations),
            "station_monthly_trend": comparison.station_monthly_trend(days, stations),
            "station_month_matrix": comparison.station_month_matrix(
                daily.pm25_summary(days), stations
            ),
        }
        return comparison.sort_by_pollution_desc(_write_all(results, folder)[0])


def write_patterns_page(tables: StoredTables, folder: str) -> DataFrame:
    """Write PM2.5 by hour, wind and day type, the weekend gap and the pollutant mix."""
    with Scratch(tables.spark) as scratch:
        cells = scratch.materialize(
            patterns.aggregate_pattern_cells(tables.measurements())
        )
        return outputs.write_table(
            patterns.build_pattern_sections(cells), folder, "patterns"
        )


def write_data_quality_page(tables: StoredTables, folder: str) -> DataFrame:
    """Write the completeness of each pollutant and its availability by month."""
    with Scratch(tables.spark) as scratch:
        cells = scratch.materialize(
            completeness.availability_cells(tables.measurements())
        )
        results = {
            "completeness": completeness.completeness_summary(cells),
            "availability_matrix": completeness.availability_matrix(cells),
        }
        return _write_all(results, folder)[0]


def write_rollup_reports(store: Store, folder: str) -> DataFrame:
    """Write the day-level reports and pass on the insights. Returns the monthly digest per station.

    Summaries and insights are taken as stored, and no reading is read.
    """
    summary = store.daily_summary()
    stations = store.stations()
    names = stations.select("station_id", "station_name")
    results = {
        "monthly_digest": comparison.monthly_digest(summary, stations),
        "top_exceedance_days": analyses.top_exceedance_days(summary),
        "category_share": analyses.category_share(summary),
        "station_month_matrix": comparison.station_month_matrix(summary, stations),
        "dominant_pollutant_share": network.dominant_pollutant_share(summary, stations),
        "worst_days": comparison.worst_days(summary).join(names, "station_id", "left"),
    }
    outputs.write_insights(materialize(store.insights()), folder)
    return _write_all(results, folder)[0]


def write_standard_analyses(store: Store, folder: str) -> DataFrame:
    """Write the ten standard analyses, and return the number of rows written for each.

    The tables are registered as views, which fixes the files that all ten read, and leaves them
    at hand for the analyst's own SQL.
    """
    spark, views = store.spark, store.register_views()
    readings = views["measurements"]
    summary = views["daily_summary"]
    with Scratch(spark) as scratch:
        cells = scratch.materialize(analyses.roll_up_cells(analyses.cells(readings)))
        pack = [
            (analyses.monthly_trend, cells),
            (analyses.hourly_pollutant_pattern, cells),
            (analyses.top_exceedance_days, summary),
            (analyses.top_readings, readings),
            (analyses.paired_hourly_means, cells),
            (analyses.monthly_missing_audit, cells),
            (analyses.wind_category_means, cells),
            (analyses.day_type_comparison, cells),
            (analyses.rolling_7day_mean, cells),
            (analyses.category_share, summary),
        ]

        def write(analysis: Callable[[DataFrame], DataFrame], rows: DataFrame) -> int:
            return outputs.write_table(
                analysis(rows), folder, analysis.__name__
            ).count()

        row_counts = run_concurrently(
            spark, *(partial(write, *report) for report in pack)
        )
    contents = {
        "report_no": pa.array(range(1, len(pack) + 1), pa.int32()),
        "report_name": [analysis.__name__ for analysis, _ in pack],
        "row_count": row_counts,
    }
    return spark.createDataFrame(pa.table(contents))


def publish_insights(tables: StoredTables, folder: str) -> DataFrame:
    """Publish the insights record of all stored readings as JSON, and return it as read back."""
    outputs.write_insights(insights.insights(tables.measurements()), folder)
    return outputs.read_insights(tables.spark, folder)


def publish_city_insights(tables: StoredTables, folder: str) -> DataFrame:
    """Publish one insights record per city as JSON, and return them as read back."""
    records = insights.build_city_insights(tables.measurements(), tables.stations())
    return outputs.write_json(records, folder, "city_insights.json")
