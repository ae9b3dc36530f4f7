"""Read raw tables and conform DataFrames to a declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tallyvault.functions.columns import quoted
from tallyvault.sources.schemas import RAW_TABLES


def read_raw_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the raw table at ``<folder>/<table_name>.parquet`` (a file or a folder) with its declared schema."""
    df = spark.read.schema(RAW_TABLES[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )
    return (
        df
        if df.columns == RAW_TABLES[table_name].names
        else df.select(RAW_TABLES[table_name].names)
    )


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match the schema.

    Parquet enforces no constraints, so a null in a required column raises an error when the row is evaluated.
    """
    return df.selectExpr(*map(_build_conform_expr, schema))


def _build_conform_expr(field: StructField) -> str:
    quoted_name = quoted(field.name)
    expr = f"CAST({quoted_name} AS {field.dataType.simpleString()})"
    if not field.nullable:
        expr = f"coalesce({expr}, raise_error('Required column {field.name} is null'))"
    return f"{expr} AS {quoted_name}"
