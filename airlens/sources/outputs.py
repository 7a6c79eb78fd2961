"""User-facing job outputs: result tables, insights records and CSV time series.

Spark writes each output as a named directory of part files inside the output directory,
overwriting any previous output with the same name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from airlens import schemas
from airlens.cluster import files

INSIGHTS_NAME = "insights.json"


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a result as Parquet and read it back."""
    path = files.join(folder, name)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(files.literal(path))


def write_json(records: DataFrame, folder: str, name: str) -> DataFrame:
    """Write records as JSON Lines, including null fields, and read them back."""
    path = files.join(folder, name)
    records.write.mode("overwrite").json(path, ignoreNullFields=False)
    return records.sparkSession.read.schema(records.schema).json(files.literal(path))


def write_csv(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write CSV with a header and read it back with the original types.

    Sort order is preserved when the part files are read in name order. Values are cast to and from
    strings to preserve microseconds, which the CSV writer's default timestamp format truncates.
    """
    path = files.join(folder, name)
    string_rows = rows.select(*(col(column).cast("string") for column in rows.columns))
    string_rows.write.mode("overwrite").csv(path, header=True)
    written_rows = rows.sparkSession.read.csv(
        files.literal(path), string_rows.schema, header=True
    )
    return written_rows.select(
        *(col(field.name).cast(field.dataType) for field in rows.schema)
    )


def write_insights(record: DataFrame, folder: str) -> None:
    """Overwrite the published insights record."""
    write_json(record, folder, INSIGHTS_NAME)


def read_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published insights record, or return an all-null row if none exists yet."""
    path = files.join(folder, INSIGHTS_NAME)
    if files.glob_paths(spark, path, "*.json"):
        return spark.read.schema(schemas.INSIGHTS).json(files.literal(path))
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schemas.INSIGHTS
    )
    return spark.range(1, numPartitions=1).select(*null_columns)
