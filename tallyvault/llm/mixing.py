"""Mix sources to target weights using only DataFrame operations.

Each source's documents are ordered pseudorandomly by hash and repeated in that order until its word budget is met:
full epochs first, then a partial epoch truncated at the exact word. The ordering is bucketed by hash range, so
prefix sums are distributed across the cluster even for the largest source.

Sizes are word counts. Null and empty texts have size zero and are never selected. Null sources and ids are treated
as regular values. Ties in the ordering are broken by id and text. Duplicate rows are counted and hashed
individually, so they do not skew a single hash range.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    nullifzero,
    shiftright,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyvault.functions.columns import exprs
from tallyvault.llm.documents import document_key
from tallyvault.llm.prefix import prefix_sums, span_offsets
from tallyvault.llm.text import first_words, words
from tallyvault.operators.ordered import KeyedOrder, position
from tallyvault.operators.skew import NO_HOT_KEYS, get_hot_key_threshold, lookup_join
from tallyvault.sources.folders import materialize, materialize_with_counts

ROWS_PER_RANGE, MIN_RANGE_BITS = 100_000, 10


@dataclass(frozen=True)
class Mixture:
    """Configuration for mixing sources.

    ``weights`` is either a DataFrame with one ``weight`` per ``source`` (unlisted sources get zero weight), or a
    sequence of weights assigned round-robin to the sources in code point order, nulls last. The output contains
    ``share`` times the corpus word count. Each source contributes at most ``max_epochs`` times its own word count.
    """

    weights: DataFrame | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    The columns are ``doc_id``, ``size``, ``source_size``, ``target`` (the source's word budget), ``taken`` (words
    sampled from the row) and ``source``. Within a source, ``taken`` sums to the rounded target. Empty input
    produces empty output, and extra columns are ignored.
    """
    return _build_plan(docs, mixture).select(
        "key.doc_id", "size", "source_size", "target", "taken", "source"
    )


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the mixed dataset with all input columns, repeating each document once per epoch that includes it.

    For each source, the copy that crosses the word budget is truncated to fit, and its ``n_chars`` is updated if
    that column exists.
    """
    selected_by_key = _build_plan(docs, mixture).filter("taken > 0").groupBy("key")
    epochs = selected_by_key.agg(
        *exprs("sum(taken DIV size) AS whole", "max(taken % size) AS rest")
    )
    copy_counts = materialize(
        epochs.selectExpr("*", "whole + IF(rest > 0, 1, 0) AS count")
    )
    (max_copies,) = copy_counts.selectExpr("coalesce(max(count), 0)").first()
    selected_docs = (
        docs.select(_row_key(), struct("*").alias("row"))
        .dropDuplicates(["key"])
        .join(copy_counts, "key")
    )
    truncated_row = col("row").withField("text", first_words("row.text", col("rest")))
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        truncated_row = truncated_row.withField(
            "n_chars", length(truncated_row["text"]).cast(n_chars_type)
        )
    output_row = when(col("copy") == col("whole"), truncated_row).otherwise(col("row"))
    return (
        _replicate_rows(selected_docs, max_copies)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def _replicate_rows(df: DataFrame, max_copies: int) -> DataFrame:
    """Repeat each row ``count`` times, adding a zero-based ``copy`` index.

    If ``max_copies`` exceeds the hot key threshold, the copies are spread across tasks to avoid skew.
    """
    spark = df.sparkSession
    chunk_size = get_hot_key_threshold(spark)
    chunks = df.withColumn(
        "first", expr(f"explode(sequence(0L, count - 1, {chunk_size}L))")
    )
    if max_copies > chunk_size:
        chunks = chunks.repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "key", "first"
        )
    return chunks.withColumn(
        "copy",
        expr(f"explode(sequence(first, least(first + {chunk_size}, count) - 1))"),
    )


def _row_key() -> Column:
    """Return the document key, extended with a hash to distinguish rows that differ in any column."""
    other_columns = struct("*").dropFields("text").cast("string")
    extended_key = document_key().withField("others", xxhash64(other_columns, "source"))
    return extended_key.cast(
        "struct<doc_id: long, text_hash: long, others: long>"
    ).alias("key")


def _build_plan(docs: DataFrame, mixture: Mixture) -> DataFrame:
    if mixture.share < 0 or mixture.max_epochs < 1:
        raise ValueError(
            "The share cannot be negative, and there must be at least one epoch"
        )
    doc_sizes = docs.select(
        _row_key(), "source", size(words("text")).cast("long").alias("size")
    )
    doc_counts = materialize(doc_sizes.groupBy(doc_sizes.columns).count())
    n_rows, max_copies = (
        doc_counts.selectExpr("sum(count)", "max(count)").fillna(0).first()
    )
    range_bits = max(MIN_RANGE_BITS, (n_rows // ROWS_PER_RANGE).bit_length())
    sort_hash = xxhash64(
        lit(mixture.seed), "key.doc_id", "key.text_hash", nullifzero("copy")
    )
    bucketed = _replicate_rows(doc_counts, max_copies).withColumns(
        {"draw": sort_hash, "range": shiftright(sort_hash, 64 - range_bits)}
    )

    sources = doc_counts.groupBy("source").agg(expr("sum(size * count) AS source_size"))
    targets = _allocate_targets(_assign_weights(sources, mixture), mixture)
    offsets = span_offsets(bucketed, "size", ["source"], "range")
    ranges = lookup_join(
        offsets, targets, ["source"], hot=NO_HOT_KEYS, nulls_match=True
    )
    with_prefix_sums = prefix_sums(
        bucketed, ranges, "size", ["source", "range"], ["draw", "key", "copy"]
    )
    full_epoch_words = "budget DIV source_size * size"
    partial_epoch_words = "least(size, greatest(0, budget % source_size - before))"
    return with_prefix_sums.selectExpr(
        "*",
        "CAST(round(target) AS BIGINT) AS budget",
        f"IF(size = 0, 0, {full_epoch_words} + {partial_epoch_words}) AS taken",
    )


def _assign_weights(sources: DataFrame, mixture: Mixture) -> DataFrame:
    if isinstance(mixture.weights, DataFrame):
        source_weights = mixture.weights.groupBy("source").agg(
            F.sum("weight").cast("double").alias("weight")
        )
        return materialize(
            lookup_join(
                sources, source_weights, ["source"], hot=NO_HOT_KEYS, nulls_match=True
            )
        )
    sources, counts = materialize_with_counts(sources)
    is_small = counts["rows"] < get_hot_key_threshold(sources.sparkSession)
    order = KeyedOrder(
        sources, [], ["source"], hot=NO_HOT_KEYS if is_small else None, nulls_last=True
    )
    weights = lit([float(weight) for weight in mixture.weights])
    index = ((col("place") - 1) % len(mixture.weights)).cast("int")
    return order.scan(sources, place=position()).select(
        "source", "source_size", get(weights, index).alias("weight")
    )


def _allocate_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess until no source exceeds its cap.

    ``rate`` is the number of words per unit of weight. It increases monotonically, and each iteration caps more
    sources (water-filling).
    """
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * mixture.max_epochs
    rate = 0.0
    while True:
        is_capped = weight * rate >= cap
        remaining_budget = F.sum("source_size") * mixture.share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        (next_rate,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
        if next_rate is None or next_rate <= rate:
            return sources.select(
                "source", "source_size", least(weight * rate, cap).alias("target")
            )
        rate = next_rate
