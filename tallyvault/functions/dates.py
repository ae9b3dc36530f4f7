"""Calendar attributes of a date. Weeks start on Monday."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    get,
    lit,
    month,
    quarter,
    trunc,
    weekofyear,
    year,
)

from tallyvault.functions.columns import ColumnOrName, as_column

# English names of the ISO weekdays 1 to 7.
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def date_key(day: ColumnOrName) -> Column:
    """Return a date as a ``yyyyMMdd`` integer key."""
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def iso_weekday(day: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def weekday_name(weekday: ColumnOrName) -> Column:
    """Return the English name of an ISO weekday, or null if it is out of range."""
    return get(lit(list(WEEKDAY_NAMES)), as_column(weekday) - 1)


def week_start(time: ColumnOrName) -> Column:
    """Return the Monday of the week containing a date or timestamp."""
    return trunc(as_column(time).cast("date"), "week")


def date_parts(day: ColumnOrName) -> dict[str, Column]:
    """Return year, quarter, month, ISO week, day of month and ISO weekday expressions for ``withColumns``."""
    day = as_column(day)
    return {
        "year": year(day),
        "quarter": quarter(day),
        "month": month(day),
        "week": weekofyear(day),
        "day_of_month": dayofmonth(day),
        "day_of_week": iso_weekday(day),
    }
