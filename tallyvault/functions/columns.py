"""Helpers for referencing, combining and comparing columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def as_struct(columns: Iterable[str]) -> Column:
    """Combine columns into a struct. Structs compare field by field; nulls compare equal and sort first."""
    return expr(f"struct({', '.join(map(quoted, columns))})")


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, so that ``agg`` can be used like ``selectExpr``."""
    return [expr(expression) for expression in expressions]


def text_literal(text: str) -> str:
    """Quote and escape text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def map_code_to_value(code_column: str, mapping: Mapping[str, int]) -> Column:
    """Map a column's codes to integers, returning 0 for null and unmapped codes."""
    branches = " ".join(
        f"WHEN {text_literal(code)} THEN {value}" for code, value in mapping.items()
    )
    return expr(f"CASE {quoted(code_column)} {branches} ELSE 0 END" if mapping else "0")


def format_temporal_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Cast date or timestamp columns to ISO strings.

    Open-ended periods end in the year 2999, which is outside the timestamp range of pandas and many reporting tools.
    """
    return df.withColumns({name: col(name).cast("string") for name in columns})
