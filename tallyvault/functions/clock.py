"""Timestamp and interval helpers.

Every warehouse timestamp is a ``timestamp_ntz`` in UTC. Spark's ``date_trunc``, ``date_format``
and ``unix_micros`` apply the session time zone, so this module never uses them on such columns.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import call_function, concat, expr, lit, rpad, rtrim, when

from tallyvault.functions.columns import ColumnOrName, as_column

# Sentinel end values for open-ended periods, and the interval between scheduled loads.
OPEN_END_DATE = date(2999, 12, 31)
OPEN_END_TIME = datetime(2999, 12, 31, 23, 59, 59)
LOAD_INTERVAL_MINUTES = 10

_EPOCH = datetime(1970, 1, 1)


def run_timestamp(as_of: datetime | None = None) -> datetime:
    """Return a run's reference timestamp as a naive UTC datetime, defaulting to the current time."""
    as_of = as_of or datetime.now(UTC)
    return as_of.astimezone(UTC).replace(tzinfo=None) if as_of.tzinfo else as_of


def timestamp_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{run_timestamp(value).isoformat(sep=' ')}'")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact signed number of seconds from ``start`` to ``end``, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def epoch_text(time: ColumnOrName) -> Column:
    """Seconds since 1970 in plain decimal, without trailing zeros: ``1730419200.25``, ``631152000``."""
    fixed_point = seconds_between(timestamp_literal(_EPOCH), time).cast("string")
    return rtrim(rtrim(fixed_point, lit("0")), lit("."))


def microsecond_text(time: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    text = as_column(time).cast("string")
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(
        concat(text, lit(".000000"))
    )


def truncate_day(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its day."""
    return as_column(time).cast("date").cast("timestamp_ntz")


def slot_number(time: ColumnOrName) -> Column:
    """Return the index of the ten-minute slot containing a timestamp, counted from year 1."""
    seconds = (as_column(time) - timestamp_literal(datetime.min)).cast("bigint")
    return call_function("div", seconds, lit(LOAD_INTERVAL_MINUTES * 60))


def _start_of_slot(slot_index: Column) -> Column:
    return timestamp_literal(datetime.min) + slot_index * expr(
        f"INTERVAL {LOAD_INTERVAL_MINUTES} MINUTES"
    )


def slot_start(time: ColumnOrName) -> Column:
    """Round a timestamp down to a ten-minute boundary."""
    return _start_of_slot(slot_number(time))


def load_mark(time: ColumnOrName) -> Column:
    """Return the next ten-minute boundary, when a scheduled load first picks up a row that landed at ``time``."""
    return _start_of_slot(slot_number(time) + 1)


def latest_scheduled_load(run_time: datetime) -> datetime:
    """Return the latest scheduled load time at or before ``run_time``."""
    run_time = run_timestamp(run_time)
    return run_time.replace(
        minute=run_time.minute - run_time.minute % LOAD_INTERVAL_MINUTES,
        second=0,
        microsecond=0,
    )
