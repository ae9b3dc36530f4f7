"""String similarity self-join: find all pairs within edit distance two without a cross join.

When a string is split into four segments, two edits leave at least two segments unchanged. Each string is
therefore indexed in six *buckets*, one per choice of two edited segments, keyed by a hash of the other two.
Each string also probes the index for candidates up to two characters shorter, trying every possible length
change of the edited segments. (This extends the partition filter of Li et al., "Pass-Join", 2011.)

Strings with a long common substring produce oversized buckets. Strings in a bucket already match outside the
edited segments, so the search is repeated on those segments alone while that is cheaper than pairwise comparison.
There are no false negatives.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import char_length

from tallyvault.operators.skew import NO_HOT_KEYS, HotKeys, lookup_join
from tallyvault.sources.folders import materialize, materialize_with_counts

MAX_EDITS = 2
NUM_SEGMENTS = MAX_EDITS + 2

# Approximate cost of indexing a string in one more bucket, measured in comparisons.
INDEXING_COST = 8

# Approximate batch size when generating pairs from keys that share a string.
COMPARISON_BATCH_SIZE = 200

# Possible length differences (probe minus indexed string) of the first and second edited segments.
_LENGTH_DELTAS = ((0, 0), (1, -1), (-1, 1), (1, 0), (0, 1), (1, 1), (2, 0), (0, 2))

_UNIQUE_PAIR_CONDITION = "surplus > 0 OR text > other"


def _assign_buckets(
    texts: DataFrame, length_deltas: tuple[tuple[int, int], ...]
) -> DataFrame:
    """Rehash ``bucket`` with the unchanged segments of ``rest``, keeping the edited segments as the new ``rest``.

    ``surplus`` is the length of ``rest`` minus that of the candidates' ``rest``. The edited segments span
    offsets ``a`` to ``b`` and ``c`` to ``d``.
    """
    edit_patterns = [
        f"{first}, {second}, {first_delta}, {second_delta}"
        for first, second in combinations(range(NUM_SEGMENTS), 2)
        for first_delta, second_delta in length_deltas
        # If both edits fall in one segment, a single choice of the other segment is sufficient.
        if MAX_EDITS not in (first_delta, second_delta)
        or (first % 2, second) == (0, first + 1)
    ]
    offset_template = (
        f"CAST((char_length(rest) - surplus) * ({{}}) DIV {NUM_SEGMENTS} AS INT)"
    )
    return (
        texts.selectExpr(
            "*",
            f"stack({len(edit_patterns)}, {', '.join(edit_patterns)}) AS (first, second, first_grew, second_grew)",
        )
        .filter("first_grew + second_grew = surplus")
        .selectExpr(
            "*",
            f"{offset_template.format('first')} AS a",
            f"{offset_template.format('first + 1')} + first_grew AS b",
            f"{offset_template.format('second')} + first_grew AS c",
            f"{offset_template.format('second + 1')} + surplus AS d",
        )
        .filter("a <= b AND c <= d")
        .selectExpr(
            "text",
            "surplus",
            "xxhash64(bucket, first, second, left(rest, a), substr(rest, b + 1, c - b), substr(rest, d + 1)) AS bucket",
            "concat(substr(rest, a + 1, b - a), substr(rest, c + 1, d - c)) AS rest",
        )
    )


def _find_oversized_buckets(index: DataFrame, filing_cost: float) -> DataFrame:
    """Return the buckets that are cheaper to subdivide than to compare pairwise.

    Each pass halves ``rest`` and may triple the number of oversized buckets that a string belongs to. Once
    ``rest`` has two characters or fewer, all strings in the bucket are within the edit distance threshold.
    """
    bucket_sizes = index.groupBy("bucket", char_length("rest").alias("length")).count()
    return bucket_sizes.filter(
        f"length > {MAX_EDITS} AND count > {filing_cost} * pow(3, log2(length))"
    ).select("bucket")


def find_similar_texts(
    texts: DataFrame, filing_cost: float = INDEXING_COST
) -> DataFrame:
    """Return each pair of distinct ``text`` values within two edits once, as ``text``, ``other``, ``distance``."""
    index = texts.selectExpr(
        "text",
        "0 AS surplus",
        "CAST(char_length(text) AS BIGINT) AS bucket",
        "text AS rest",
    )
    probes = texts.selectExpr(
        "text",
        f"explode(sequence(0, least({MAX_EDITS}, char_length(text)))) AS surplus",
    )
    probes = probes.selectExpr(
        "*", "CAST(char_length(text) - surplus AS BIGINT) AS bucket", "text AS rest"
    )
    scored_pairs = []
    while True:
        index, probes = _assign_buckets(index, _LENGTH_DELTAS[:1]), _assign_buckets(
            probes, _LENGTH_DELTAS
        )
        oversized, counts = materialize_with_counts(
            _find_oversized_buckets(index, filing_cost)
        )
        hot = HotKeys.find(probes.select("bucket")) if counts["rows"] else NO_HOT_KEYS
        candidates = lookup_join(
            index, oversized, ["bucket"], "left_anti", hot=hot
        ).selectExpr("bucket", "text AS other")
        # Force a sort-merge join: Spark's size estimates ignore the row fan-out and could trigger a broadcast.
        pairs = lookup_join(
            probes,
            candidates.hint("merge"),
            ["bucket"],
            "inner",
            hot=hot,
            condition=_UNIQUE_PAIR_CONDITION,
        )
        scored_pairs.append(
            pairs.selectExpr(
                "text", "other", f"levenshtein(text, other, {MAX_EDITS}) AS distance"
            )
        )
        if not counts["rows"]:
            return (
                reduce(DataFrame.union, scored_pairs).filter("distance > 0").distinct()
            )
        index, probes = (
            materialize(lookup_join(side, oversized, ["bucket"], "left_semi", hot=hot))
            for side in (index, probes)
        )


def find_similar_keys(df: DataFrame, filing_cost: float = INDEXING_COST) -> DataFrame:
    """Return key pairs (``key_a`` < ``key_b``) whose ``text`` values are equal or within two edits.

    Strings are deduplicated before the similarity search. All keys that share a string must still be paired
    in the result, so they are hashed into batches to spread pair generation across tasks.
    """
    df = materialize(df.select("key", "text"))
    texts = materialize(
        df.groupBy("text")
        .count()
        .selectExpr("*", f"ceil(count / {COMPARISON_BATCH_SIZE}) AS hands")
    )
    fuzzy_matches = find_similar_texts(texts, filing_cost)
    # Emit fuzzy matches in both directions so that every key pair appears with the smaller key first.
    fuzzy_matches = fuzzy_matches.selectExpr(
        "stack(2, text, other, other, text) AS (text, other)", "distance"
    )
    exact_matches = texts.filter("count > 1").selectExpr(
        "text", "text AS other", "0 AS distance", "hands"
    )
    matches = materialize(
        exact_matches.unionByName(
            fuzzy_matches.join(texts.selectExpr("text AS other", "hands"), "other")
        )
    )

    hot = HotKeys.find(df.select("text"))
    left = lookup_join(df, matches, ["text"], "inner", hot=hot).selectExpr(
        "key AS key_a", "other", "distance", "explode(sequence(0, hands - 1)) AS hand"
    )
    right = lookup_join(df, texts, ["text"], "inner", hot=hot).selectExpr(
        "key AS key_b", "text AS other", "pmod(xxhash64(key), hands) AS hand"
    )
    # The join input is small but its output is large. An explicit partition count stops AQE coalescing it to one task.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        side.repartition(num_partitions, "other", "hand").hint("merge")
        for side in (left, right)
    )
    return (
        left.join(right, ["other", "hand"])
        .filter("key_a < key_b")
        .select("key_a", "key_b", "distance")
    )
