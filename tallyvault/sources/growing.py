"""Incremental, file-level reads of Parquet tables that upstream systems append to."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyvault.functions.columns import text_literal
from tallyvault.sources.schemas import RAW_TABLES

# SQL expression for a file's ID. A file overwritten at the same path gets a new ID.
FILE_ID_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


@dataclass(frozen=True)
class GrowingTable:
    """Parquet files discovered recursively under one or more ``locations`` and read with an explicit schema."""

    spark: SparkSession
    locations: Sequence[str]
    schema: StructType

    @classmethod
    def raw(cls, spark: SparkSession, source: str, table_name: str) -> "GrowingTable":
        return cls(spark, [f"{source}/{table_name}.parquet"], RAW_TABLES[table_name])

    def files(self) -> dict[int, str]:
        """Return the current file paths keyed by file ID, without opening the files."""
        files_df = self.spark.read.load(
            list(self.locations), "binaryFile", recursiveFileLookup=True
        )
        return dict(
            files_df.selectExpr(FILE_ID_EXPR, "_metadata.file_path")
            .coalesce(1)
            .collect()
        )

    def read(self, paths: Iterable[str]) -> DataFrame:
        """Read the given files, adding each row's file ID as the ``file`` column. Other files are not opened."""
        path_literals = ", ".join(map(text_literal, paths)) or "NULL"
        df = self.spark.read.schema(self.schema).parquet(
            *self.locations, recursiveFileLookup=True
        )
        return df.filter(f"_metadata.file_path IN ({path_literals})").selectExpr(
            "*", f"{FILE_ID_EXPR} AS file"
        )
