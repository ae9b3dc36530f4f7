"""Quality rules with risk-controlled thresholds, implemented with DataFrame operations only.

Two base rules always apply: a document must have at least ten words, and at most 20% of them may fall in repeated
n-grams. Cutoffs for the other rules are calibrated per stratum on labelled documents that pass the base rules. At
the configured confidence, the false rejection rate for such documents stays within the configured limit in every
stratum. A stratum with too few labels to support this guarantee gets no cutoffs.

Null and empty texts have no words and fail; long texts are not truncated. Null is treated as a regular stratum.
Rows are evaluated independently, regardless of id, and a value equal to a cutoff passes. Null, conflicting and
unmatched labels are ignored, and duplicate labelled rows are counted once.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat_ws,
    expr,
    from_json,
    get,
    inline,
    least,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyvault.functions.columns import exprs, quoted
from tallyvault.llm.documents import document_key, exclude_documents
from tallyvault.llm.risk import certify
from tallyvault.llm.text import WORD, let, shingles, words
from tallyvault.operators.skew import NO_HOT_KEYS, lookup_join
from tallyvault.sources.folders import materialize

SYMBOL = "[#*$%&|<>]"
REPEAT_WINDOW = 5
BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maximum rows collected to the driver during calibration; there is one per stratum, fold and combination of cutoffs.
MAX_PROFILES = 200_000

CUTOFF_SCHEMA = "stratum string, cutoffs map<string, double>, held_out long, rejected long, upper_bound double"


@dataclass(frozen=True)
class Rule:
    """Rejects a document when ``signal``, a SQL expression over ``COUNTS``, crosses the calibrated cutoff.

    ``cutoffs`` lists the candidates from lenient to strict: descending for an upper limit, ascending for a lower one.
    """

    name: str
    signal: str
    cutoffs: Sequence[float]
    upper: bool = True

    def rejects(self, cutoff: Column) -> Column:
        """Return whether the signal violates ``cutoff``, or null if either is null."""
        return expr(self.signal) > cutoff if self.upper else expr(self.signal) < cutoff

    def first_rejecting(self) -> Column:
        """Return the 1-based index of the most lenient cutoff that rejects, or ``len(cutoffs) + 1`` if none does."""
        return 1 + sum(
            when(self.rejects(lit(cutoff)), 0).otherwise(1) for cutoff in self.cutoffs
        )


RULES = (
    Rule(
        "symbols", "try_divide(n_symbols, n_words)", (2, 1, 0.5, 0.25, 0.1, 0.05, 0.02)
    ),
    Rule(
        "duplicate_lines",
        "try_divide(n_dup_lines, n_words)",
        (0.2, 0.1, 0.05, 0.02, 0.01),
    ),
    Rule("repeats", "try_divide(n_repeat_words, n_words)", (0.15, 0.1, 0.05)),
    Rule("long_words", "try_divide(word_chars, n_words)", (30, 20, 15, 12, 10, 8, 7)),
    Rule(
        "short_words",
        "try_divide(word_chars, n_words)",
        (1.5, 2, 2.5, 3, 3.5, 4),
        upper=False,
    ),
)


@dataclass(frozen=True)
class QualityPolicy:
    """The rules to calibrate and the false rejection guarantee required for each value of the ``stratum`` column.

    A ``tuning_share`` fraction of the good labelled documents, plus all bad ones, determines the order in which
    cutoffs are tested. The remaining good documents are held out for validation.
    """

    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    tuning_share: float = 0.25
    rules: Sequence[Rule] = RULES


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return ``doc_id``, the ``COUNTS``, ``base_failed``, ``kept``, ``stratum`` and ``failed_rules`` for each row.

    ``labels`` has the columns ``doc_id`` and ``quality`` (1 for good, 0 for bad). Empty input gives an empty
    result; other columns are ignored.
    """
    evaluated_df = _apply_quality_rules(docs, labels, policy)
    return evaluated_df.select(
        "key.doc_id", *COUNTS, "base_failed", "kept", "stratum", "failed_rules"
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns."""
    return exclude_documents(
        docs, _apply_quality_rules(docs, labels, policy).filter("NOT kept")
    )


def compute_quality_metrics(docs: DataFrame, stratum_col: str) -> DataFrame:
    """Compute ``key``, ``stratum``, ``COUNTS`` and ``base_failed`` per row, materialized to avoid another full scan."""
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    counts = let(
        words(text),
        lambda tokens: struct(
            size(tokens).alias("n_words"),
            F.length(concat_ws("", tokens)).alias("word_chars"),
            regexp_count(text, lit(SYMBOL)).alias("n_symbols"),
            let(lines, _count_duplicates).alias("n_dup_lines"),
            _count_repeated_words(tokens).alias("n_repeat_words"),
        ),
    )
    metrics_df = docs.select(
        document_key(),
        col(quoted(stratum_col)).cast("string").alias("stratum"),
        inline(array(counts)),
    )
    typed_df = metrics_df.withColumns({name: col(name).cast("long") for name in COUNTS})
    return materialize(typed_df.withColumn("base_failed", expr(BASE_FAILED)))


def calibrate_cutoffs(
    metrics_df: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    """Return the ``cutoffs`` of the enabled rules and their validation statistics for each labelled ``stratum``.

    ``rejected`` counts false rejections among the ``held_out`` good documents, and ``upper_bound`` is the confidence
    bound on the true rate. A Bonferroni correction makes the bounds hold simultaneously across strata.
    """
    counts_by_stratum = _count_profiles(metrics_df, labels, policy)
    max_levels = [len(rule.cutoffs) for rule in policy.rules]
    calibrations = []
    for stratum, folds in counts_by_stratum.items():
        alpha = (1 - policy.confidence) / len(counts_by_stratum)
        result = certify(
            max_levels,
            folds["good"],
            folds["bad"],
            folds["held_out"],
            policy.max_false_rejection,
            alpha,
        )
        cutoffs = {
            rule.name: rule.cutoffs[level - 1]
            for rule, level in zip(policy.rules, result.setting)
            if level
        }
        stats = dict(
            held_out=folds["held_out"].total(),
            rejected=result.rejected,
            upper_bound=result.upper_bound,
        )
        calibrations.append(dict(stratum=stratum, cutoffs=cutoffs, **stats))
    rows = from_json(lit(json.dumps(calibrations)), f"array<struct<{CUTOFF_SCHEMA}>>")
    return metrics_df.sparkSession.range(1, numPartitions=1).select(inline(rows))


def _count_profiles(
    metrics_df: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> dict[str, dict[str, Counter]]:
    """Count labelled documents by stratum, fold and profile. Duplicate texts hash to the same fold."""
    grouped_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy(
        "doc_id"
    )
    consensus_df = grouped_labels.agg(
        *exprs("min(quality) AS quality", "max(quality) AS best")
    ).filter("quality = best")
    labelled_df = (
        metrics_df.filter("NOT base_failed")
        .distinct()
        .join(consensus_df, col("key.doc_id") == col("doc_id"))
    )
    is_tuning = f"pmod(key.text_hash, 1000) < {1000 * policy.tuning_share}"
    counts_df = labelled_df.groupBy(
        "stratum",
        expr(
            f"CASE WHEN quality = 0 THEN 'bad' WHEN {is_tuning} THEN 'good' ELSE 'held_out' END"
        ),
        *(rule.first_rejecting() for rule in policy.rules),
    ).count()
    rows = counts_df.take(MAX_PROFILES + 1)
    if len(rows) > MAX_PROFILES:
        raise ValueError(
            f"Column {policy.stratum} has too many values to calibrate cutoffs for each"
        )
    counts_by_stratum = defaultdict(lambda: defaultdict(Counter))
    for stratum, fold, *profile, count in rows:
        counts_by_stratum[stratum][fold][tuple(profile)] = count
    return counts_by_stratum


def _apply_quality_rules(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    metrics_df = compute_quality_metrics(docs, policy.stratum)
    cutoffs_df = broadcast(
        calibrate_cutoffs(metrics_df, labels, policy).select("stratum", "cutoffs")
    )
    joined_df = lookup_join(
        metrics_df, cutoffs_df, ["stratum"], hot=NO_HOT_KEYS, nulls_match=True
    )
    failed_rules = [
        when(rule.rejects(col("cutoffs")[rule.name]), rule.name)
        for rule in policy.rules
    ]
    evaluated_df = joined_df.withColumn("failed_rules", concat_ws(",", *failed_rules))
    return evaluated_df.withColumn(
        "kept", expr("NOT base_failed AND failed_rules = ''")
    )


def _count_duplicates(values: Column) -> Column:
    """Count duplicate array elements, excluding first occurrences."""
    return size(values) - size(array_distinct(values))


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams. A hash pre-check avoids sorting the n-grams of most texts."""
    may_repeat = let(shingles(tokens, REPEAT_WINDOW, xxhash64), _count_duplicates) > 0
    ngrams = transform(
        shingles(tokens, REPEAT_WINDOW),
        lambda text, i: struct(text.alias("text"), i.alias("at")),
    )
    starts = sort_array(let(sort_array(ngrams), _duplicate_window_starts))
    return when(may_repeat, let(starts, _count_covered_words)).otherwise(0)


def _duplicate_window_starts(ordered: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        prev_window = get(ordered, index - 1)
        next_window = get(ordered, index + 1)
        return (window["text"] == prev_window["text"]) | (
            window["text"] == next_window["text"]
        )

    return F.filter(ordered, is_duplicate)["at"]


def _count_covered_words(starts: Column) -> Column:
    lengths = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW))
    )
    return aggregate(lengths, lit(0), lambda acc, length: acc + length)
