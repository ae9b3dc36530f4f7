"""Strict parsing of strings into typed values.

A plain cast is too lenient: it accepts ``2024-1-5``, ``+7`` and ``yes``. Here the string must first match
the expected format, and the cast then rejects invalid dates and numeric overflow.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    try_to_timestamp,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType, DateType, StringType, TimestampNTZType

from tallyvault.functions.columns import ColumnOrName, as_column

_INTEGER_PATTERN = "-?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Regex for the canonical format of each type.
TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "boolean": "(?i:true|false|t|f)",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + "( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?",
}


@dataclass(frozen=True)
class TimeFormats:
    """Fallback Spark datetime patterns for a date and for an optional time that follows it after a space."""

    dates: Sequence[str] = ()
    times: Sequence[str] = ("HH:mm:ss",)

    def patterns(self, data_type: DataType) -> list[str]:
        with_time = [
            f"{date_format} {time_format}"
            for date_format in self.dates
            for time_format in self.times
        ]
        return {
            DateType(): [*self.dates],
            TimestampNTZType(): [*self.dates, *with_time],
        }.get(data_type, [])


def parse_value(
    text: ColumnOrName, data_type: DataType, formats: TimeFormats = TimeFormats()
) -> Column:
    """Parse a string as ``data_type``, returning null if it is malformed."""
    text = as_column(text)
    if isinstance(data_type, StringType):
        return text
    type_name = data_type.simpleString()
    canonical = when(
        text.rlike(rf"\A{TYPE_PATTERNS[type_name]}\z"), text.try_cast(type_name)
    )
    fallbacks = (
        parse_timestamp(text, pattern).cast(type_name)
        for pattern in formats.patterns(data_type)
    )
    return coalesce(canonical, *fallbacks)


def parse_timestamp(text: ColumnOrName, pattern: str = "yyyy/MM/dd HH:mm:ss") -> Column:
    """Parse a string as ``timestamp_ntz``, returning null unless it fully matches the pattern and is a valid time.

    The string is parsed as UTC because ``try_to_timestamp`` would otherwise apply the session time zone.
    """
    text = as_column(text)
    utc_timestamp = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    parsed = expr("TIMESTAMP_NTZ '1970-01-01'") + unix_micros(utc_timestamp) * expr(
        "INTERVAL 1 MICROSECOND"
    )
    return when(text.rlike(rf"\A{_format_to_regex(pattern)}\z"), parsed)


def _format_to_regex(pattern: str) -> str:
    """Convert a datetime pattern to a regex that checks each numeric field's ASCII digits and rejects year 0000."""

    def token_to_regex(token: str) -> str:
        if token == "yyyy":
            return "(?!0000)[0-9]{4}"
        if token[0] in "yMdHhms" and len(token) <= 2:
            return f"[0-9]{{{len(token)},{4 if token == 'y' else 2}}}"
        return re.escape(token) if token in "-/.: " else ".*"

    return (
        ".*"
        if "[" in pattern
        else "".join(
            token_to_regex(m[0]) for m in re.finditer(r"'[^']*'|(.)\1*", pattern)
        )
    )
