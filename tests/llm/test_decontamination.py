"""Tests for contamination detection against a brute-force comparison of all documents and benchmark items."""

import random
from fractions import Fraction

import pytest
import regex

from tallyvault.llm import decontamination
from tallyvault.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
)
from tests.build import create_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document,
    documents,
    check_and_strip_extra_columns,
    generate_text,
)

ITEM_SCHEMA = "item_id bigint, text string"
COMMON_PHRASE = "which of the following statements is true"
BENCHMARK_ITEMS = [(i, generate_text(1000 + i, 5 + 3 * i)) for i in range(30)]
BENCHMARK_ITEMS += [
    (30 + i, f"{COMMON_PHRASE} {generate_text(2000 + i, 8)}") for i in range(10)
]
BENCHMARK_ITEMS += [
    (50, None),
    (51, " ?! "),
    (52, "One!"),
    BENCHMARK_ITEMS[3],
    (3, generate_text(77, 20)),
    (None, generate_text(909, 25)),
]


def build_corpus():
    rng, rows = random.Random(1), list(EDGE_CASE_ROWS)
    for doc_id in range(200):
        words = rng.choice(BENCHMARK_ITEMS[:40])[1].split()
        if doc_id % 2:
            words[rng.randrange(len(words))] = "changed"
        passage = " ".join(
            words[: round(len(words) * rng.choice([0.5, 0.8, 0.85, 0.9, 1]))]
        )
        rows.append(
            make_document(
                doc_id,
                f"{COMMON_PHRASE} {generate_text(doc_id, 30)} {passage} {generate_text(-doc_id - 300, 5)}",
            )
        )
    reformatted_item = BENCHMARK_ITEMS[3][1].upper().replace(" ", ",\n")
    return [
        *rows,
        make_document(
            300,
            f'{generate_text(300, 20_000)} "{reformatted_item}" {generate_text(77, 20)}',
        ),
    ]


def get_shingles(text, width):
    terms = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {
        tuple(terms[i : i + width]) for i in range(max(len(terms) - width + 1, 1))
    } - {()}


def find_overlaps_brute_force(rows, config):
    items = [
        (item_id, get_shingles(text, config.width))
        for item_id, text in set(BENCHMARK_ITEMS)
    ]
    for doc_id, text in {row[:2] for row in rows}:
        doc_shingles = get_shingles(text, config.width)
        for item_id, item_shingles in items:
            if item_shingles and Fraction(
                overlap := len(doc_shingles & item_shingles), len(item_shingles)
            ) >= Fraction(str(config.threshold)):
                yield text, (
                    doc_id,
                    item_id,
                    len(item_shingles),
                    overlap,
                    overlap / len(item_shingles),
                )


@pytest.mark.parametrize(
    "search",
    [ContaminationConfig(), ContaminationConfig(3, 0.1), ContaminationConfig(8, 1.0)],
    ids=str,
)
def test_find_contamination_matches_brute_force(spark, search):
    expected = [match for _, match in find_overlaps_brute_force(build_corpus(), search)]
    assert (300, 3) in {match[:2] for match in expected}
    assert_same_rows(
        find_contamination(
            documents(spark, build_corpus()),
            create_dataframe(spark, BENCHMARK_ITEMS, ITEM_SCHEMA),
            search,
        ),
        expected,
    )


def test_find_contamination_matches_brute_force_without_broadcast(
    spark, hot_keys, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SHINGLES", 0)
    expected = [
        match
        for _, match in find_overlaps_brute_force(build_corpus(), ContaminationConfig())
    ]
    assert any(match[-1] == 0.8 for match in expected)
    assert_same_rows(
        find_contamination(
            documents(spark, build_corpus()),
            create_dataframe(spark, BENCHMARK_ITEMS, ITEM_SCHEMA),
        ),
        expected,
    )


def test_drops_only_contaminated_rows(spark):
    contaminated_texts = {
        text
        for text, _ in find_overlaps_brute_force(build_corpus(), ContaminationConfig())
    }
    clean_df = drop_contaminated(
        documents(spark, build_corpus()),
        create_dataframe(spark, BENCHMARK_ITEMS, ITEM_SCHEMA),
    )
    assert_same_rows(
        check_and_strip_extra_columns(clean_df),
        [row for row in build_corpus() if row[1] not in contaminated_texts],
    )


def test_finds_no_contamination_for_empty_inputs(spark):
    assert find_contamination(
        documents(spark, []), create_dataframe(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)
    ).isEmpty()
    assert_same_rows(
        check_and_strip_extra_columns(
            drop_contaminated(
                documents(spark, EDGE_CASE_ROWS),
                create_dataframe(spark, [], ITEM_SCHEMA),
            )
        ),
        EDGE_CASE_ROWS,
    )
