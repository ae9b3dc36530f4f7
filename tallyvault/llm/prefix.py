"""Distributed prefix sums for groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallyvault.functions.columns import ColumnOrName, as_struct


def preceding_rows_window(
    group_cols: Sequence[ColumnOrName], order_cols: Sequence[ColumnOrName]
) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def sum_preceding(
    value_col: ColumnOrName,
    group_cols: Sequence[ColumnOrName],
    order_cols: Sequence[ColumnOrName],
) -> Column:
    """Sum ``value_col`` over the preceding rows in each group. Each group must fit in a single task."""
    return coalesce(
        F.sum(value_col).over(preceding_rows_window(group_cols, order_cols)), lit(0)
    )


def span_offsets(
    df: DataFrame, value_col: str, group_cols: Sequence[str], span_col: str
) -> DataFrame:
    """Return each span's ``offset``: the sum of ``value_col`` over the preceding spans in its group."""
    span_totals = df.groupBy(*group_cols, span_col).agg(F.sum(value_col).alias("total"))
    return span_totals.select(
        *group_cols,
        span_col,
        sum_preceding("total", group_cols, [span_col]).alias("offset")
    )


def prefix_sums(
    df: DataFrame,
    offsets: DataFrame,
    value_col: str,
    span_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Add a ``before`` column with the exclusive prefix sum of ``value_col`` within each group.

    ``span_cols`` identify a group and a contiguous range (span) within it; nulls are treated as regular key values.
    Rows are sorted only within their span, and the total of the preceding spans comes from ``offsets`` (see
    ``span_offsets``). Any extra columns in ``offsets`` are also added. The sort and the join share one shuffle.
    """
    local_sums = df.withColumn("_span", as_struct(span_cols)).withColumn(
        "before", sum_preceding(value_col, ["_span"], order_cols)
    )
    joined = local_sums.join(
        offsets.withColumn("_span", as_struct(span_cols)).drop(*span_cols), "_span"
    )
    return joined.withColumn("before", col("before") + col("offset")).drop(
        "_span", "offset"
    )
