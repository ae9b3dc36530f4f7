"""Spark catalog helpers for consumers who query the warehouse layers by name in SQL."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyvault.functions.columns import quoted, text_literal
from tallyvault.sources import schemas
from tallyvault.sources.folders import observe_row_count
from tallyvault.sources.raw import conform_schema


def create_layer(spark: SparkSession, layer: str, location: str) -> None:
    """Create the layer's database if it does not exist, so tables can be named ``<layer>.<table>``."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(layer)} LOCATION {text_literal(location)}"
    )


def create_table(spark: SparkSession, table_name: str, schema: StructType) -> None:
    """Create an empty table if it does not exist."""
    if not spark.catalog.tableExists(table_name):
        spark.catalog.createTable(table_name, source="parquet", schema=schema)


def create_table_as(df: DataFrame, table_name: str) -> DataFrame:
    """Create or replace a table with the schema and data of ``df``."""
    df.write.saveAsTable(table_name, format="parquet", mode="overwrite")
    return df.sparkSession.table(table_name)


def full_refresh(df: DataFrame, table_name: str) -> int:
    """Overwrite a table's data, preserving its schema, and return the number of rows written."""
    return _insert(df, table_name, overwrite=True)


def append_rows(df: DataFrame, table_name: str) -> int:
    """Append rows to a table, matching columns by name, and return the number of rows written."""
    return _insert(df, table_name, overwrite=False)


def insert_values(
    spark: SparkSession, table_name: str, values: Iterable[Sequence[object]]
) -> int:
    """Insert a few literal rows by position, casting strings to each column's date, timestamp or numeric type."""
    string_schema = schemas.table(
        schemas.optional(**dict.fromkeys(spark.table(table_name).columns, schemas.TEXT))
    )
    string_rows = [
        [None if value is None else str(value) for value in row] for row in values
    ]
    return append_rows(spark.createDataFrame(string_rows, string_schema), table_name)


def _insert(df: DataFrame, table_name: str, overwrite: bool) -> int:
    observed_df, observation = observe_row_count(
        conform_schema(df, df.sparkSession.table(table_name).schema)
    )
    observed_df.write.insertInto(table_name, overwrite=overwrite)
    return observation.get["rows"]
