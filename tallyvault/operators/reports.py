"""The warehouse's four reports.

Three are derived from two aggregates of the history table (*tallies*), by day and by account. These are additive
across loads, so the reports can be updated incrementally from each delta without rescanning the full history.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

from tallyvault.functions.clock import OPEN_END_TIME, timestamp_literal
from tallyvault.functions.columns import quoted
from tallyvault.functions.dates import weekday_name
from tallyvault.functions.numbers import percentage
from tallyvault.operators.calendar import counts_by_day, date_dimension, fill_calendar
from tallyvault.sources import schemas

# Each reported status is expressed as a percentage of the base status. Labels must match exactly.
BASE_STATUS = "opened"
REPORTED_STATUSES = ("blocked", "arrested", "reserved", "closed")

OPERATIONS = {
    "insert": "operation_type = 'I'",
    "update": "operation_type = 'U'",
    "delete": "operation_type = 'D'",
}
DAILY_COUNTS = {"full_that_day_operations": "true"} | {
    f"{name}_that_day_counts": predicate for name, predicate in OPERATIONS.items()
}

DAY_TALLY = schemas.table(
    schemas.optional(date_actual=schemas.DATE),
    schemas.required(**dict.fromkeys(DAILY_COUNTS, schemas.LONG)),
)
ACCOUNT_TALLY = schemas.table(
    schemas.required(
        **dict.fromkeys(["id", BASE_STATUS, *REPORTED_STATUSES], schemas.LONG)
    )
)


def day_tally(history: DataFrame, time: str = "create_dttm") -> DataFrame:
    """Count operations per day. By default, rows are grouped by account creation date."""
    return counts_by_day(history, time, DAILY_COUNTS)


def account_tally(
    history: DataFrame, statuses: Sequence[str] = REPORTED_STATUSES
) -> DataFrame:
    """Return one row per account id with a row count for each status, always including opened and closed."""
    status = col("status_nm")
    labels = dict.fromkeys([BASE_STATUS, *statuses, "closed"])
    return history.groupBy("id").agg(
        *(count_if(status == label).alias(label) for label in labels)
    )


def add_up(tally: DataFrame) -> DataFrame:
    """Group by the first column and sum the remaining count columns."""
    key, *count_columns = tally.columns
    return tally.groupBy(key).agg(
        *(expr(f"sum({name}) AS {name}") for name in map(quoted, count_columns))
    )


def negate_tally(tally: DataFrame) -> DataFrame:
    """Negate all counts, producing rows that retract the originals when summed with them."""
    key, *count_columns = map(quoted, tally.columns)
    return tally.selectExpr(key, *(f"-{name} AS {name}" for name in count_columns))


def group_by_closure(account_counts: DataFrame) -> DataFrame:
    """Rekey an ``account_tally`` result to id 1 for accounts that were ever closed and id 0 for the rest.

    Summing by id leaves at most two rows, which give the same ``compute_status_ratios`` result as the full input.
    """
    return account_counts.withColumn("id", expr("IF(closed > 0, 1L, 0L)"))


def get_current_records(
    history: DataFrame, as_of: datetime | None = None, include_deleted: bool = True
) -> DataFrame:
    """Return versions that end after ``as_of``, or open-ended versions by default. Start times are ignored."""
    valid_to = col("valid_to_dttm")
    current = history.filter(
        valid_to > timestamp_literal(as_of)
        if as_of
        else valid_to == timestamp_literal(OPEN_END_TIME)
    )
    if not include_deleted:
        current = current.filter("deleted_flg IS NULL")
    return current.selectExpr(*schemas.CURRENT_RECORDS.names)


def compute_operation_totals(daily_counts: DataFrame) -> DataFrame:
    """Sum a ``day_tally`` result into a single row of all-time insert, update and delete counts."""
    return daily_counts.selectExpr(
        *(
            f"coalesce(sum({name}_that_day_counts), 0) AS {name}_counts"
            for name in OPERATIONS
        )
    )


def build_daily_operations(
    daily_counts: DataFrame, calendar: DataFrame | None = None
) -> DataFrame:
    """Join a ``day_tally`` result to a date dimension, which by default spans the input's date range."""
    if calendar is None:
        calendar = date_dimension(daily_counts, "date_actual")
    report = fill_calendar(calendar, daily_counts).withColumn(
        "day_of_week_nm", weekday_name("day_of_week")
    )
    return report.selectExpr(*schemas.DAILY_OPERATIONS.names)


def compute_status_ratios(
    account_counts: DataFrame,
    statuses: Sequence[str] = REPORTED_STATUSES,
    base_status: str = BASE_STATUS,
) -> DataFrame:
    """Compute each status count as a percentage of the base status count, from an ``account_tally`` result.

    ``reopened_account`` counts the opened rows of accounts that also have a closed row, regardless of order.
    Use ``activity.find_reopened_accounts`` to find accounts that were opened after being closed.
    """
    totals = {
        label: expr(f"coalesce(sum({quoted(label)}), 0)")
        for label in (base_status, *statuses)
    }
    return account_counts.agg(
        *(
            percentage(totals[label], totals[base_status]).alias(f"percentage_{label}")
            for label in statuses
        ),
        expr("coalesce(sum(IF(closed > 0, opened, 0)), 0) AS reopened_account"),
    )
