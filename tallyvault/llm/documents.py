"""Helpers for joining operator results back to a document table.

A document table has ``doc_id``, ``text`` and any other columns. Ids should be unique, but duplicate and null ids
are supported: documents are identified by a composite key of id and text hash.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, min_by, struct, xxhash64

# The type of a key once materialized. Any other type would force a cast in joins, causing an extra shuffle.
KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def document_key() -> Column:
    """Build the ``key`` column. It is a struct, so it matches in joins even when the id is null."""
    return struct("doc_id", xxhash64("text")).cast(KEY_TYPE).alias("key")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return ``key`` and a ``row`` struct of all input columns, nested to avoid collisions with operator columns."""
    return docs.select(document_key(), struct("*").alias("row"))


def deduplicate_by_key(keyed_docs: DataFrame) -> DataFrame:
    """Deduplicate ``with_document_key`` output by key, keeping the row whose other columns sort first as a string."""
    return keyed_docs.groupBy("key").agg(
        min_by("row", col("row").dropFields("text").cast("string")).alias("row")
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``key`` is not in ``rejected``."""
    return (
        with_document_key(docs)
        .join(rejected.select("key"), "key", "left_anti")
        .select("row.*")
    )
