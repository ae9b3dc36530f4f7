"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import os
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyvault.sources.schemas import RAW_TABLES

DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def get_data_folder(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001 and sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the folder's raw tables registered as views."""
    connection = duckdb.connect()
    for name in RAW_TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def _normalize_row(row: tuple) -> tuple:
    return tuple(
        float(f"{value:.10g}") if isinstance(value, float) else value for value in row
    )


def to_multiset(rows: DataFrame | list[tuple], *columns: str) -> Counter:
    """Return the rows as a multiset of tuples, optionally selecting ``columns`` from a DataFrame first."""
    if isinstance(rows, DataFrame):
        rows = (rows.selectExpr(*columns) if columns else rows).collect()
    return Counter(map(_normalize_row, rows))


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = actual - expected
    missing = expected - actual
    message = f"{extra.total()} surplus: {list(extra)[:3]}; {missing.total()} missing: {list(missing)[:3]}"
    assert extra.total() + missing.total() == 0, message


def assert_matches_sql(actual_df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the column names, types and rows match DuckDB's result for the query."""
    expected = connect_duckdb(folder).execute(sql)
    actual_columns = [
        (name, DUCKDB_TYPES.get(dtype, dtype.upper()))
        for name, dtype in actual_df.dtypes
    ]
    expected_columns = [(name, str(dtype)) for name, dtype, *_ in expected.description]
    assert (
        actual_columns == expected_columns
    ), f"{actual_columns} instead of {expected_columns}"
    assert_same_rows(actual_df, expected.fetchall())
