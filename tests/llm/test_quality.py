"""Test quality metrics against plain Python, bounds against exact values, and the risk guarantee by simulation."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from tallyvault.llm import risk
from tallyvault.llm.quality import (
    QualityPolicy,
    calibrate_cutoffs,
    drop_low_quality,
    evaluate_quality,
    compute_quality_metrics,
)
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

LABELS_SCHEMA = "doc_id bigint, quality int"


def counts(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
        not failed,
    )


def test_applies_only_base_rules_without_labels(spark):
    rows = [
        make_document(doc_id, generate_text(doc_id, doc_id, 3).replace("w0 ", "w0\n"))
        for doc_id in range(80)
    ] + EDGE_CASE_ROWS
    rows += [
        make_document(
            100 + extra_words,
            f"a b c d e {generate_text(1, 39 + extra_words)} a b c d e",
        )
        for extra_words in (0, 1)
    ]
    result = evaluate_quality(
        documents(spark, rows), create_dataframe(spark, [], LABELS_SCHEMA)
    ).drop("stratum", "failed_rules")
    assert_same_rows(result, [(row[0], *counts(row[1])) for row in rows])
    assert [counts(row[1])[-1] for row in rows[-2:]] == [False, True]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(
        documents(spark, []), create_dataframe(spark, [(1, 1)], LABELS_SCHEMA)
    ).isEmpty()


@pytest.mark.parametrize(
    ("hits", "trials"),
    [(0, 0), (0, 60), (3, 100), (5, 100), (6, 100), (90, 1500), (7, 7)],
)
def test_binomial_cdf_matches_exact_value(hits, trials):
    rate = Fraction(1, 20)
    exact = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(hits + 1)
    )
    assert risk.binomial_cdf(hits, trials, 0.05) == pytest.approx(
        float(exact), rel=1e-9
    )


def test_upper_bound_matches_known_values():
    assert risk.upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05 ** (1 / 100))
    assert risk.upper_bound(5, 100, 0.025) == pytest.approx(0.11284, abs=1e-5)
    assert risk.upper_bound(0, 0, 0.05) == 1


def test_cutoffs_exceeding_false_rejection_limit_are_rarely_certified():
    """The four cutoffs have false rejection rates of 1%, 3%, 5.5% and 9%, and tuning favors the strictest."""
    rng = random.Random(1)
    selection_counts = Counter()
    profiles = [(level,) for level in range(1, 6)]
    weights = [1, 2, 2.5, 3.5, 91]
    good_counts = Counter(dict.fromkeys(profiles[1:], 1))
    bad_counts = Counter(dict(zip(profiles, (1000, 100, 20, 5))))
    for _ in range(200):
        held_out = Counter(rng.choices(profiles, weights, k=1000))
        selection_counts[
            risk.certify([4], good_counts, bad_counts, held_out, 0.05, 0.05).setting
        ] += 1
    assert selection_counts[(3,)] + selection_counts[(4,)] <= 10
    assert selection_counts[(2,)] >= 150


def build_labelled_corpus():
    """Return documents and labels where symbols indicate low-quality prose but are normal in code.

    One language has too few labels to certify any cutoff.
    """
    rows, labels = [], []
    for doc_id in range(2440):
        lang = "rare" if doc_id >= 2400 else ("en", "code", None)[doc_id % 3]
        is_bad = doc_id % 10 < 2
        text = generate_text(doc_id, 30)
        text = text.replace(" ", "% ") if is_bad or lang == "code" else text
        rows.append(
            make_document(
                doc_id + 1000,
                text.replace("w", "w" * 20) if is_bad and lang == "code" else text,
                lang,
            )
        )
        labels.append((doc_id + 1000, int(not is_bad)))
    return rows, labels


def test_calibrates_cutoffs_per_stratum_and_classifies_unlabelled_documents(spark):
    rows, ground_truth = build_labelled_corpus()
    edge_case_labels = [
        (None, 1),
        (1001, None),
        (1003, 0),
        (1003, 1),
        (77, 0),
        ground_truth[0],
    ]
    docs = documents(spark, rows)
    labels = create_dataframe(
        spark, ground_truth[::2] + edge_case_labels, LABELS_SCHEMA
    )
    calibrations = calibrate_cutoffs(
        compute_quality_metrics(docs, "lang"), labels, QualityPolicy()
    ).collect()
    assert {row.stratum: row.cutoffs for row in calibrations} == {
        "en": {"symbols": 0.5},
        None: {"symbols": 0.5},
        "code": {"long_words": 20},
        "rare": {},
    }
    for row in (row for row in calibrations if row.cutoffs):
        assert row.upper_bound == pytest.approx(1 - (0.05 / 4) ** (1 / row.held_out))
    expected = [
        row
        for row, (_, is_good) in zip(rows, ground_truth)
        if is_good or row[2] == "rare"
    ]
    valid_edge_cases = [row for row in EDGE_CASE_ROWS if counts(row[1])[-1]]
    assert_same_rows(
        check_and_strip_extra_columns(
            drop_low_quality(documents(spark, rows + EDGE_CASE_ROWS), labels)
        ),
        expected + valid_edge_cases,
    )
