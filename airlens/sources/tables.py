"""Read-only access to a directory of plain Parquet tables."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from airlens import schemas
from airlens.cluster import files
from airlens.errors import MissingDataError
from airlens.operators.daily import daily_summary, daily_pm25_tallies, pm25_summary

TABLE_SCHEMAS = {
    "stations": schemas.STATIONS,
    "measurements": schemas.MEASUREMENTS,
    "station_registry": schemas.STATION_REGISTRY,
    "export_rows": schemas.EXPORT_ROWS,
    "export_lines": schemas.EXPORT_LINES,
    "search_requests": schemas.SEARCH_REQUESTS,
}


class StoredTables(Protocol):
    """The read interface used by reports, implemented by ``TableFolder`` and ``Store``."""

    spark: SparkSession

    def stations(self) -> DataFrame: ...

    def measurements(self) -> DataFrame: ...

    def daily_summary(self) -> DataFrame: ...

    def pm25_summary(self) -> DataFrame: ...


@dataclass(frozen=True)
class TableFolder:
    """Tables named ``<table>.parquet``, each a single file or a directory of files."""

    spark: SparkSession
    path: str

    def has(self, table_name: str) -> bool:
        """Return whether the table exists."""
        return files.exists(self.spark, self._location(table_name))

    def require(self, table_name: str) -> str:
        """Return the table's path, raising ``MissingDataError`` if it does not exist."""
        if not self.has(table_name):
            raise MissingDataError(
                f"There is no {table_name} table in {self.path}. Check the path, or load exports first."
            )
        return self._location(table_name)

    def read(self, table_name: str) -> DataFrame:
        """Read the table with its declared schema."""
        reader = self.spark.read.schema(TABLE_SCHEMAS[table_name])
        return reader.parquet(files.literal(self.require(table_name)))

    def stations(self) -> DataFrame:
        """Return one row per station."""
        return self.read("stations")

    def measurements(self) -> DataFrame:
        """Return one row per station and timestamp."""
        return self.read("measurements")

    def daily_summary(self) -> DataFrame:
        """Aggregate readings by station and date. Unlike in a store, this is not precomputed."""
        return daily_summary(self.measurements())

    def pm25_summary(self) -> DataFrame:
        """Compute only the daily PM2.5 mean and AQI category, which is faster to plan."""
        return pm25_summary(daily_pm25_tallies(self.measurements()))

    def station_registry(self) -> DataFrame:
        """Return the mapping from known sites to their stored station names."""
        return self.read("station_registry")

    def export_rows(self) -> DataFrame:
        """Return the rows of landed Parquet exports, with every value as a string."""
        return self.read("export_rows")

    def export_lines(self) -> DataFrame:
        """Return the lines of landed text exports."""
        return self.read("export_lines")

    def search_requests(self) -> DataFrame:
        """Return one row per submitted search form."""
        return self.read("search_requests")

    def _location(self, table_name: str) -> str:
        return files.join(self.path, f"{table_name}.parquet")
