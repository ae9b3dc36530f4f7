"""Normalization of phone numbers and names, and predicates on string codes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    reflect,
    regexp_replace,
    trim,
    when,
)

from tallyvault.functions.columns import ColumnOrName, as_column

# A quality code counts as good if it contains this substring, ignoring case, so NOT_GOOD also matches.
GOOD_QUALITY = "GOOD"

# Minimum and maximum number of digits in a full international phone number.
PHONE_DIGITS = (11, 15)


def quality_flag(code: ColumnOrName, pattern: str = GOOD_QUALITY) -> Column:
    """Return whether the regex matches anywhere in the code, ignoring case; false for null."""
    return coalesce(as_column(code).rlike(f"(?i){pattern}"), lit(False))


def phone_digits(number: ColumnOrName) -> Column:
    """Extract the ASCII digits of a phone number, returning null if their count is outside ``PHONE_DIGITS``."""
    digits = regexp_replace(number, "[^0-9]+", "")
    return when(length(digits).between(*PHONE_DIGITS), digits)


def normal_name(name: ColumnOrName) -> Column:
    """Normalize a name: apply Unicode NFC, lowercase, collapse repeated spaces and trim.

    Spark has no NFC function, so this calls its bundled ICU library through reflection. Such a call is allowed
    in a ``select`` or ``where``, but not in a join condition or inside an aggregate function.
    """
    nfc_name = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), name, lit(False)
    )
    normalized = trim(regexp_replace(lower(nfc_name), " {2,}", " "))
    return when(as_column(name).isNotNull(), normalized)
