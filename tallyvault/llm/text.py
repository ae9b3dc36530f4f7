"""Column expressions for splitting text into words and shingles."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat_ws,
    greatest,
    least,
    lit,
    regexp_extract_all,
    size,
    transform,
)

from tallyvault.functions.columns import ColumnOrName

# A word is a run of anything but ASCII whitespace; a term is a run of letters, marks and digits.
WORD = r"[^\x20\x09-\x0D]+"
TERM = r"[\p{L}\p{M}\p{N}]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression inside a lambda for every element, which is quadratic in the text length.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def words(text: ColumnOrName, pattern: str = WORD) -> Column:
    """Extract the words of a text in order. Null text returns an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def shingles(
    word_array: Column,
    width: int,
    encode: Callable[[Column], Column] = lambda shingle: shingle,
) -> Column:
    """Return space-joined n-grams of ``width`` words, including duplicates, with ``encode`` applied to each.

    An array shorter than ``width`` produces a single shingle, and an empty array produces none.
    """

    def build_shingles(tokens: Column) -> Column:
        count = least(size(tokens), greatest(size(tokens) - (width - 1), lit(1)))
        return transform(
            F.slice(tokens, 1, count),
            lambda _, i: encode(concat_ws(" ", F.slice(tokens, i + 1, width))),
        )

    return let(word_array, build_shingles)


def first_words(text: ColumnOrName, count: Column) -> Column:
    """Truncate a text after ``count`` words, preserving the original whitespace."""
    words_with_whitespace = words(text, rf"\G[\x20\x09-\x0D]*+{WORD}")
    return array_join(F.slice(words_with_whitespace, 1, count.cast("int")), "")
