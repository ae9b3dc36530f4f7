"""Normalization, blocking keys and fuzzy name matching for party entity resolution.

To avoid an all-pairs comparison, records are compared only if they share a *blocking key* (the ``clue`` column):
a hash of part of a name or contact that is robust to a typo, word order or formatting differences.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower, regexp_extract_all, trim, when

from tallyvault.functions.text import normal_name, phone_digits
from tallyvault.operators.survivorship import PHONE_TYPES

PARTY = "counterparty_rk"

# Placeholders entered for missing values: a repeated digit, sequential digits, or a dummy email address.
PLACEHOLDER_PATTERN = (
    r"([0-9])\1{6}$|(123456789|987654321)0?$|^(no-?(reply|e?mail)|none|unknown|test)@"
)


def normalize_names(parties: DataFrame) -> DataFrame:
    """Add normalized forms of ``counterparty_name`` that tolerate common data entry errors.

    ``words`` ignores word order. ``letters`` also ignores transposed letters and misplaced spaces. ``pairs``
    hashes adjacent words, so that one pair can still match when a word is mistyped or missing.
    """
    tokens = regexp_extract_all(
        normal_name("counterparty_name"), lit(r"[\p{L}\p{N}]+"), 0
    )
    return parties.withColumn("parts", tokens).selectExpr(
        *parties.columns,
        "array_join(sort_array(parts), ' ') AS words",
        "xxhash64(sort_array(split(array_join(parts, ''), ''))) AS letters",
        """array_distinct(transform(
            parts, (part, place) -> xxhash64(sort_array(array(part, parts[(place + 1) % size(parts)])))
        )) AS pairs""",
    )


def name_blocking_keys(normalized: DataFrame, *extras: str) -> DataFrame:
    """Explode ``normalize_names`` output into one row per blocking key (``clue``), with ``kind`` name or pair."""
    keys = normalized.filter("words != ''").selectExpr(
        PARTY, *extras, "posexplode(array_prepend(pairs, letters))"
    )
    return keys.selectExpr(
        PARTY, *extras, "IF(pos = 0, 'name', 'pair') AS kind", "col AS clue"
    )


def names_match_sql(words: str, other_words: str, allow_missing: str) -> str:
    """Build a SQL predicate that fuzzy-matches two ``words`` values from ``normalize_names``.

    At most one difference is allowed: a single-character edit in a word longer than an initial or, where the SQL
    condition ``allow_missing`` is true, one word missing from a name of three or more words.
    """
    lhs = f"split({words}, ' ')"
    rhs = f"split({other_words}, ' ')"
    lhs_only = f"array_except({lhs}, {rhs})"
    rhs_only = f"array_except({rhs}, {lhs})"
    lhs_word = f"get({lhs_only}, 0)"
    rhs_word = f"get({rhs_only}, 0)"
    return f"""CASE size({lhs_only}) + size({rhs_only})
        WHEN 0 THEN true
        WHEN 1 THEN ({allow_missing}) AND abs(size({lhs}) - size({rhs})) = 1 AND least(size({lhs}), size({rhs})) > 1
        WHEN 2 THEN levenshtein({lhs_word}, {rhs_word}, 1) = 1 AND length({lhs_word} || {rhs_word}) > 4
    END IS TRUE"""


def normalize_contacts(contacts: DataFrame) -> DataFrame:
    """Return complete phone numbers and address-like contacts with their ``kind`` and normalized ``value``."""
    is_phone = col("contact_type_cd").isin(*PHONE_TYPES)
    is_address = col("contact_desc").rlike(r"\p{L}") & col("contact_desc").rlike(
        "[@,0-9]"
    )
    normalized_columns = {
        "kind": when(is_phone, "phone").otherwise(col("contact_type_cd")),
        "value": when(is_phone, phone_digits("contact_desc")).when(
            is_address, lower(trim("contact_desc"))
        ),
    }
    return contacts.withColumns(normalized_columns).filter(
        f"value IS NOT NULL AND {PARTY} IS NOT NULL"
    )
