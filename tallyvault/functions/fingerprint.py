"""Row fingerprints (hashes) that let a load detect changes it has already processed."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, expr, lit, sha2
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from tallyvault.functions.clock import epoch_text, timestamp_literal
from tallyvault.functions.columns import quoted

# Sentinels hashed in place of null strings and timestamps. Changing either invalidates stored fingerprints.
NULL_STRING_SENTINEL = "#$%^&"
NULL_TIMESTAMP_SENTINEL = datetime(1990, 1, 1)


def to_hash_input(field: StructField) -> Column:
    """Serialize a column to a non-null string for hashing."""
    if isinstance(field.dataType, TimestampNTZType):
        return epoch_text(
            coalesce(field.name, timestamp_literal(NULL_TIMESTAMP_SENTINEL))
        )
    return coalesce(col(field.name).cast("string"), lit(NULL_STRING_SENTINEL))


def row_fingerprint(schema: StructType, columns: Sequence[str]) -> Column:
    """Return the lowercase hex SHA-256 of the serialized columns, concatenated without a separator."""
    digest = sha2(concat(*(to_hash_input(schema[name]) for name in columns)), 256)
    # Make the digest non-nullable; otherwise a join on it rehashes every row for the null check.
    return coalesce(digest, lit(""))


def pack_fingerprint(name: str) -> Column:
    """Encode a hex fingerprint as binary, halving its size as a join or grouping key.

    Other strings are stored in full with a different tag byte. Null becomes an empty binary value.
    """
    column = quoted(name)
    tagged = f"IF(lower(hex(unhex({column}))) = {column}, X'00' || unhex({column}), X'01' || CAST({column} AS BINARY))"
    return expr(f"coalesce({tagged}, X'')")


def unpack_fingerprint(name: str) -> Column:
    """Decode the output of ``pack_fingerprint`` back to the original string."""
    tag = f"substr({quoted(name)}, 1, 1)"
    payload = f"substr({quoted(name)}, 2)"
    return expr(
        f"CASE {tag} WHEN X'00' THEN lower(hex({payload})) WHEN X'01' THEN CAST({payload} AS STRING) END"
    )
