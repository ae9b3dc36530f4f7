"""The date dimension and gap-filled daily counts."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, expr, lead, least, lit

from tallyvault.functions.columns import ColumnOrName, as_column
from tallyvault.functions.dates import date_key, date_parts
from tallyvault.sources import schemas


def date_bounds(df: DataFrame, time_col: ColumnOrName) -> DataFrame:
    """Return one row with ``first_day`` and ``last_day``; both are null if ``time_col`` has no non-null values."""
    day = as_column(time_col).cast("date")
    return df.agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))


def build_date_spine(df: DataFrame, time_col: ColumnOrName) -> DataFrame:
    """Generate one ``date_actual`` row per day from the earliest to the latest date in ``time_col``."""
    return date_bounds(df, time_col).selectExpr(
        "explode(sequence(first_day, last_day)) AS date_actual"
    )


def date_dimension(df: DataFrame, time_col: ColumnOrName) -> DataFrame:
    """Build a date dimension spanning ``time_col``. Holidays are weekends; the fiscal year is the calendar year."""
    days = build_date_spine(df, time_col).withColumns(
        {"date_key": date_key("date_actual"), **date_parts("date_actual")}
    )
    return days.selectExpr(
        "*",
        "day_of_week <= 5 AS is_weekday",
        "day_of_week > 5 AS is_holiday",
        "year AS fiscal_year",
    ).selectExpr(*schemas.CALENDAR.names)


def conditional_count_exprs(predicates: Mapping[str, str]) -> list[Column]:
    """Build a ``count_if`` aggregate for each named SQL predicate."""
    return [
        expr(f"count_if({predicate}) AS {name}")
        for name, predicate in predicates.items()
    ]


def conditional_counts(df: DataFrame, predicates: Mapping[str, str]) -> DataFrame:
    """Count the rows matching each predicate in a single pass, returning one row."""
    return df.agg(*conditional_count_exprs(predicates))


def counts_by_day(
    df: DataFrame, time_col: ColumnOrName, predicates: Mapping[str, str]
) -> DataFrame:
    """Count the rows matching each predicate per ``date_actual``. Null timestamps are grouped under a null date."""
    return df.groupBy(as_column(time_col).cast("date").alias("date_actual")).agg(
        *conditional_count_exprs(predicates)
    )


def fill_calendar(calendar: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join counts to the calendar on ``date_actual``, filling missing days with zeros."""
    return calendar.join(counts, "date_actual", "left").fillna(
        0, counts.drop("date_actual").columns
    )


def running_daily_counts(
    deltas: DataFrame,
    keys: Sequence[str],
    count_cols: Sequence[str],
    last_day: date | Column,
    step: str = "1 DAY",
) -> DataFrame:
    """Convert count deltas into running totals for every ``day`` up to ``last_day``.

    Each row of ``deltas`` adjusts its key's ``count_cols`` from its ``day`` onward. Deltas are aggregated before
    being exploded into days, so the work doesn't grow with the duration of individual periods, and a window
    has at most one row per day. Days on which the first count is 0 are omitted.
    """
    last_day = lit(last_day)
    window = Window.partitionBy(*keys).orderBy("day")
    net_deltas = deltas.groupBy(*keys, "day").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    running_totals = net_deltas.withColumns(
        {
            "next_day": lead("day").over(window),
            **{name: F.sum(name).over(window) for name in count_cols},
        }
    )
    return (
        running_totals.withColumn("held_to", least(date_sub("next_day", 1), last_day))
        .filter(f"{count_cols[0]} > 0 AND day <= held_to")
        .selectExpr(
            f"explode(sequence(day, held_to, INTERVAL {step})) AS day",
            *keys,
            *count_cols,
        )
    )
