"""Tests for source mixing against exact fractional targets and a reference sampler."""

from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tallyvault.llm.mixing import Mixture, mix_sources, plan_mix
from tests.build import create_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document,
    documents,
    check_and_strip_extra_columns,
    generate_text,
    split,
)

SOURCES = ["web"] * 30 + ["Wiki"] * 9 + ["books"] * 5 + ["é", "😀", "￮", "", None]
ROWS = [
    make_document(
        doc_id, generate_text(doc_id, doc_id % 37) + "\n", source=SOURCES[doc_id % 49]
    )
    for doc_id in range(600)
]
ROWS.append(make_document(700, " ", source="silent"))


def compute_source_targets(rows, weights, share=1, epochs=3):
    sizes = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len(split(text))
    targets, remaining = dict.fromkeys(sizes, 0), Fraction(share) * sizes.total()
    uncapped = {source for source in sizes if weights.get(source)}
    while uncapped:
        scale = remaining / sum(weights[source] for source in uncapped)
        targets |= {
            source: min(scale * weights[source], epochs * sizes[source])
            for source in uncapped
        }
        capped = {
            source for source in uncapped if scale * weights[source] > targets[source]
        }
        remaining, uncapped = remaining - sum(targets[source] for source in capped), (
            uncapped - capped if capped else None
        )
    return targets, sizes


def assign_round_robin_weights(rows):
    return dict(
        zip(
            sorted(
                {row[3] for row in rows}, key=lambda source: (source is None, source)
            ),
            cycle((1, 2, 3)),
        )
    )


def sample_to_budget(docs, source_targets, source_sizes):
    """Yield the expected plan rows by cycling through each source's documents in hash order up to its word budget."""
    copy_index = expr(
        "nullif(row_number() OVER (PARTITION BY doc_id, text, lang, source ORDER BY doc_id) - 1L, 0)"
    )
    ordered = (
        docs.withColumn("copy", copy_index)
        .orderBy(expr("xxhash64(0, doc_id, xxhash64(text), copy)"))
        .collect()
    )
    for source, target in source_targets.items():
        source_docs = [
            (row.doc_id, len(split(row.text)))
            for row in ordered
            if row.source == source
        ]
        sampled, remaining = [0] * len(source_docs), int(target + Fraction(1, 2))
        while remaining:
            for i, (_, size) in enumerate(source_docs):
                sampled[i], remaining = sampled[i] + min(
                    size, remaining
                ), remaining - min(size, remaining)
        yield from (
            (*entry, source_sizes[source], float(target), n_words, source)
            for entry, n_words in zip(source_docs, sampled)
        )


@pytest.mark.parametrize("rows", [ROWS, ROWS + EDGE_CASE_ROWS], ids=["plain", "odd"])
def test_samples_each_source_to_exact_budget(spark, rows, either_way):
    docs, (source_targets, source_sizes) = documents(
        spark, rows
    ), compute_source_targets(rows, assign_round_robin_weights(rows))
    assert (
        1
        < sum(
            source_targets[source] == 3 * size for source, size in source_sizes.items()
        )
        < len(source_sizes)
    )
    assert_same_rows(
        plan_mix(docs, Mixture((1, 2, 3))),
        list(sample_to_budget(docs, source_targets, source_sizes)),
    )


@pytest.mark.parametrize("share", [0.25, 10])
def test_accepts_weights_dataframe(spark, share):
    docs = documents(spark, ROWS)
    weights = {"web": 1, None: 5, "books": 0, "absent": 9}
    mixture = Mixture(
        create_dataframe(spark, weights.items(), "source string, weight int"),
        share,
        max_epochs=2,
    )
    assert_same_rows(
        plan_mix(docs, mixture),
        list(sample_to_budget(docs, *compute_source_targets(ROWS, weights, share, 2))),
    )


def test_mixed_word_counts_match_plan(spark):
    rows = ROWS + EDGE_CASE_ROWS
    docs = documents(spark, rows)
    planned_counts = Counter()
    actual_counts = Counter()
    for row in plan_mix(docs, Mixture((1, 2, 3))).collect():
        planned_counts[row.doc_id, row.source] += row.taken
    samples = check_and_strip_extra_columns(mix_sources(docs, Mixture((1, 2, 3))))
    for doc_id, text, _, source, n_chars in samples:
        actual_counts[doc_id, source] += len(split(text))
        assert n_chars == len(text)
    assert actual_counts == +planned_counts
    truncated = [sample for sample in samples if sample not in set(rows)]
    assert 0 < len(truncated) == len({sample[3] for sample in truncated})
    assert all(
        any(
            row[0] == sample[0] and (row[1] or "").startswith(sample[1]) for row in rows
        )
        for sample in truncated
    )


def test_hot_key_duplicates_are_spread_across_partitions(spark, hot_keys):
    duplicate_row = make_document(None, generate_text(1, 9), source="books")
    rows = ROWS + [duplicate_row] * 300
    docs, (source_targets, source_sizes) = documents(
        spark, rows
    ), compute_source_targets(rows, assign_round_robin_weights(rows))
    expected_plan = list(sample_to_budget(docs, source_targets, source_sizes))
    assert_same_rows(plan_mix(docs, Mixture((1, 2, 3))), expected_plan)
    mixed = (
        mix_sources(docs, Mixture((1, 2, 3)))
        .select("doc_id", "text", spark_partition_id())
        .collect()
    )
    duplicates = [
        (text, partition_id) for doc_id, text, partition_id in mixed if doc_id is None
    ]
    assert sum(len(split(text)) for text, _ in duplicates) == sum(
        row[4] for row in expected_plan if row[0] is None
    )
    assert (
        max(Counter(partition_id for _, partition_id in duplicates).values())
        < len(duplicates) / 2
    )


@pytest.mark.parametrize(
    "rows",
    [[], [make_document(1, None), make_document(2, "")]],
    ids=["empty", "wordless"],
)
def test_samples_nothing_when_corpus_has_no_words(spark, rows):
    plan_df = plan_mix(documents(spark, rows), Mixture((1,)))
    assert_same_rows(plan_df, [(row[0], 0, 0, 0.0, 0, "web") for row in rows])
