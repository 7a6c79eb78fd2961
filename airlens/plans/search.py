"""Run searches and export the resulting time series as CSV."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from airlens.config import ALL_STATIONS, DEFAULT_NETWORK, NetworkConfig
from airlens.operators import search as operators
from airlens.operators.search import SearchCriteria
from airlens.operators.search_batch import request_series
from airlens.sources import outputs
from airlens.sources.tables import StoredTables


def select_readings(tables: StoredTables, criteria: SearchCriteria) -> DataFrame:
    """Return the readings that match the station and date filters."""
    readings = tables.measurements()
    if criteria.station_name != ALL_STATIONS:
        readings = operators.filter_by_station(
            readings, tables.stations(), criteria.station_name
        )
    return operators.filter_by_date_range(
        readings, criteria.date_from, criteria.date_to
    )


def search_series(tables: StoredTables, criteria: SearchCriteria) -> DataFrame:
    """Return the matching time series at the requested grain, sorted by time."""
    return operators.series(
        select_readings(tables, criteria), criteria.pollutant, criteria.grain
    )


def export_name(
    tables: StoredTables,
    criteria: SearchCriteria,
    network: NetworkConfig = DEFAULT_NETWORK,
) -> str:
    """Build the CSV file name from the city, pollutant and date range.

    A missing date bound defaults to the first or last date of the whole dataset.
    """
    start_date = criteria.date_from
    end_date = criteria.date_to
    if not (start_date and end_date):
        extent = operators.dataset_extent(tables.measurements()).first()
        start_date = start_date or extent.first_date
        end_date = end_date or extent.last_date
    return f"{network.city.lower()}_{criteria.pollutant}_{start_date or 'open'}_{end_date or 'open'}.csv"


def export_series(
    tables: StoredTables,
    criteria: SearchCriteria,
    folder: str,
    network: NetworkConfig = DEFAULT_NETWORK,
) -> DataFrame:
    """Write the matching time series to a CSV named by ``export_name`` and read it back."""
    file_name = export_name(tables, criteria, network)
    return outputs.write_csv(search_series(tables, criteria), folder, file_name)


def search_report(
    tables: StoredTables,
    criteria: SearchCriteria,
    folder: str,
    network: NetworkConfig = DEFAULT_NETWORK,
) -> DataFrame:
    """Export the series and return one row of reading-level statistics, regardless of grain."""
    readings = select_readings(tables, criteria)
    file_name = export_name(tables, criteria, network)
    series = operators.series(readings, criteria.pollutant, criteria.grain)
    exported_rows = outputs.write_csv(series, folder, file_name).count()
    statistics = operators.pollutant_statistics(readings, [criteria.pollutant]).drop(
        "pollutant"
    )
    return statistics.withColumns(
        {
            "export_name": lit(file_name),
            "exported_rows": lit(exported_rows).cast("long"),
        }
    )


def export_request_series(
    tables: StoredTables, requests: DataFrame, folder: str
) -> DataFrame:
    """Write the time series for all requests as one CSV table and read it back."""
    series = request_series(requests, tables.measurements(), tables.stations())
    return outputs.write_csv(series, folder, "request_series.csv")
