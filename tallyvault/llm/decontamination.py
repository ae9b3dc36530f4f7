"""Benchmark contamination detection using only DataFrame operations.

An item's *containment* in a document is the fraction of its distinct shingles found in that document. Unlike
Jaccard similarity, it doesn't decrease as the document grows, and the MinHash search is designed accordingly:

- Items are partitioned by size. An item's signature is its k smallest shingle hashes, where k is the number of misses
  allowed for the largest item in its partition, plus two. A contained item therefore matches at least two of them.
- A document's sketch holds its hashes up to the maximum signature hash across the partitions whose items it is
  large enough to contain. Longer documents therefore get larger sketches.
- Candidate pairs with enough matches are verified on the actual shingles, with no false negatives or positives.

Shingles are built from lowercased letters and digits, so matching ignores case, whitespace and punctuation. A text
shorter than the shingle width is a single shingle; null and empty texts have none and never match. Null ids are
treated like any other id, and rows with the same id and text are counted once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    broadcast,
    count,
    explode,
    expr,
    lit,
    lower,
    when,
    xxhash64,
)

from tallyvault.functions.columns import exprs
from tallyvault.llm.documents import document_key, exclude_documents
from tallyvault.llm.text import TERM, let, shingles, words
from tallyvault.operators.skew import NO_HOT_KEYS, dictionary_join, lookup_join
from tallyvault.sources.folders import materialize

# Benchmarks with at most this many shingles are broadcast to avoid shuffling the document shingles.
MAX_BROADCAST_SHINGLES = 2_000_000


@dataclass(frozen=True)
class ContaminationConfig:
    """A document is contaminated if it contains at least ``threshold`` of an item's ``width``-word shingles."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be above 0 and at most 1"
            )

    def shingles(self) -> Column:
        return array_distinct(shingles(words(lower("text"), TERM), self.width))

    def hashes(self) -> Column:
        return shingles(words(lower("text"), TERM), self.width, xxhash64)

    def needed(self, size: str) -> str:
        """Return SQL for how many of ``size`` shingles must match. Decimals keep ties at the threshold exact."""
        return f"CAST(ceil({size} * {self.threshold:.9f}BD) AS INT)"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each ``doc_id`` and contained ``item_id``, with ``n_shingles``, ``n_shared`` and ``containment``.

    ``items`` must have ``item_id`` and ``text`` columns. If either table is empty, so is the result. Other columns
    are ignored.
    """
    return _find_contaminated_pairs(docs, items, config).selectExpr(
        "key.doc_id",
        "item.item_id",
        "n_shingles",
        "n_shared",
        "n_shared / n_shingles AS containment",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    return exclude_documents(
        docs, materialize(_find_contaminated_pairs(docs, items, config).select("key"))
    )


def _find_contaminated_pairs(
    docs: DataFrame, items: DataFrame, config: ContaminationConfig
) -> DataFrame:
    texts = docs.select(document_key(), "text")
    index = _index_items(items, config)
    # Sizes double from one partition to the next, so this collects at most 32 rows.
    partition_stats = (
        index.groupBy("upper_size")
        .agg(
            *exprs(
                "min(needed) AS needed",
                "max(array_max(signature)) AS ceiling",
                "sum(n_shingles) AS shingles",
            )
        )
        .collect()
    )
    use_broadcast = (
        sum(stats.shingles for stats in partition_stats) <= MAX_BROADCAST_SHINGLES
    )
    bounds = [(stats.needed, stats.ceiling) for stats in partition_stats]
    sketches = texts.select("key", explode(_build_sketch(config, bounds)).alias("hash"))
    signatures = index.selectExpr("item", "min_matches", "explode(signature) AS hash")
    matches = (
        _join_hashes(sketches, signatures, "inner", use_broadcast)
        .groupBy("key", "item", "min_matches")
        .count()
    )
    candidates = materialize(
        matches.filter("count >= min_matches").select("key", "item")
    )
    return _verify_candidates(texts, candidates, index, config, use_broadcast)


def _index_items(items: DataFrame, config: ContaminationConfig) -> DataFrame:
    """Index each distinct item with its shingles, its partition's ``upper_size`` and its signature."""
    shingled_items = (
        items.select("item_id", "text")
        .distinct()
        .select(
            expr("struct(item_id, xxhash64(text) AS text_hash) AS item"),
            explode(array(config.shingles())).alias("shingles"),
        )
    )
    non_empty_items = shingled_items.withColumn(
        "n_shingles", F.size("shingles").cast("long")
    ).filter("n_shingles > 0")
    index = non_empty_items.selectExpr(
        "*",
        f"{config.needed('n_shingles')} AS needed",
        "shiftleft(1, length(bin(n_shingles))) - 1 AS upper_size",
        f"upper_size - {config.needed('upper_size')} + 2 AS k",
        "slice(sort_array(transform(shingles, shingle -> xxhash64(shingle))), 1, k) AS signature",
        "size(signature) - (n_shingles - needed) AS min_matches",
    )
    return materialize(index)


def _build_sketch(config: ContaminationConfig, bounds: list[tuple[int, int]]) -> Column:
    """Return a document's distinct hashes up to the cutoff for its size.

    ``bounds`` holds each partition's minimum required shingle count and maximum signature hash.
    """

    def filter_hashes(hashes: Column) -> Column:
        eligible_cutoffs = [
            when(F.size(hashes) >= min_size, lit(max_hash))
            for min_size, max_hash in bounds
        ]
        cutoff = array_max(array(*eligible_cutoffs).cast("array<long>"))
        return let(
            cutoff,
            lambda upper_bound: F.filter(hashes, lambda value: value <= upper_bound),
        )

    return array_distinct(let(config.hashes(), filter_hashes))


def _verify_candidates(
    texts: DataFrame,
    candidates: DataFrame,
    index: DataFrame,
    config: ContaminationConfig,
    use_broadcast: bool,
) -> DataFrame:
    """Keep the candidate pairs that share enough shingles. Each document is shingled once for all its items."""
    candidate_docs = texts.join(candidates, "key", "left_semi")
    doc_shingles = candidate_docs.select(
        "key", explode(config.shingles()).alias("shingle")
    )
    item_hashes = index.select(explode("shingles").alias("shingle")).select(
        xxhash64("shingle").alias("hash")
    )
    hits = _join_hashes(
        doc_shingles.withColumn("hash", xxhash64("shingle")),
        item_hashes.distinct(),
        "left_semi",
        use_broadcast,
    )
    item_shingles = dictionary_join(candidates, index, ["item"], "inner").withColumn(
        "shingle", explode("shingles")
    )
    shared = item_shingles.join(hits, ["key", "shingle"], "left_semi").groupBy(
        "key", "item", "n_shingles", "needed"
    )
    return shared.agg(count("*").alias("n_shared")).filter("n_shared >= needed")


def _join_hashes(
    rows: DataFrame, item_hashes: DataFrame, how: str, use_broadcast: bool
) -> DataFrame:
    """Join on ``hash``, using a broadcast for a small benchmark and a shuffle with salted hot keys otherwise."""
    if use_broadcast:
        return lookup_join(rows, broadcast(item_hashes), ["hash"], how, hot=NO_HOT_KEYS)
    return lookup_join(rows, item_hashes, ["hash"], how)
