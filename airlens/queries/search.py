"""Single and batch search queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airlens.cluster.scratch import new_scratch_path
from airlens.config import DAILY, HOURLY
from airlens.operators import search as operators
from airlens.operators import search_batch
from airlens.operators.distributions import estimate_annual_quantiles
from airlens.operators.search import SearchCriteria
from airlens.plans import search as plans
from airlens.sources.store import open_tables
from airlens.sources.tables import TableFolder

SUPERSITE_WINTER = SearchCriteria(
    "Central Supersite", date(2024, 10, 1), date(2025, 2, 28), "pm25", HOURLY
)


def _load_batch_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the search requests, measurements and stations.

    ``search_requests`` is read directly from ``data_dir``, whether it holds a store or plain tables.
    """
    tables = open_tables(spark, data_dir)
    return (
        TableFolder(spark, data_dir).search_requests(),
        tables.measurements(),
        tables.stations(),
    )


def search_report(
    spark: SparkSession, data_dir: str, search: SearchCriteria = SUPERSITE_WINTER
) -> DataFrame:
    """Export one search's time series as CSV, and return its statistics and limit check."""
    return plans.search_report(
        open_tables(spark, data_dir), search, new_scratch_path(spark, "search")
    )


def export_raw_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all PM2.5 readings as CSV in timestamp order, and read the export back."""
    return plans.export_series(
        open_tables(spark, data_dir),
        SearchCriteria(),
        new_scratch_path(spark, "search"),
    )


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network-wide hourly mean PM2.5."""
    return plans.search_series(
        open_tables(spark, data_dir), SearchCriteria(grain=HOURLY)
    )


def resample_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network-wide daily mean PM2.5."""
    return plans.search_series(
        open_tables(spark, data_dir), SearchCriteria(grain=DAILY)
    )


def pollutant_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute search statistics and limit checks for all eight pollutants over all readings."""
    return operators.pollutant_statistics(open_tables(spark, data_dir).measurements())


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and upper percentiles per measure and year."""
    return estimate_annual_quantiles(open_tables(spark, data_dir).measurements())


def search_request_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, min, max and limit check for each search request."""
    return search_batch.request_statistics(*_load_batch_inputs(spark, data_dir))


def approx_search_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate 95th percentile for each search request."""
    return search_batch.request_p95(*_load_batch_inputs(spark, data_dir))


def search_request_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each search request's time series as CSV, and read the export back."""
    requests = TableFolder(spark, data_dir).search_requests()
    output_dir = new_scratch_path(spark, "search")
    return plans.export_request_series(
        open_tables(spark, data_dir), requests, output_dir
    )
