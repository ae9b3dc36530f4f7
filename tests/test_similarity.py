"""Tests that compare the similar-name search with a brute-force comparison of all pairs."""

import random
import re
import unicodedata
from itertools import combinations, product

import pytest

from tallyvault.operators.similarity import (
    INDEXING_COST,
    COMPARISON_BATCH_SIZE,
    find_similar_keys,
)
from tallyvault.plans.common_sql import live_versions_sql
from tallyvault.plans.master_data import similar_master_names
from tests.build import create_dataframe
from tests.compare import assert_same_rows, connect_duckdb


def within(max_edits, left, right):
    prefix_length = next(
        (
            index
            for index, (a, b) in enumerate(zip(left, right, strict=False))
            if a != b
        ),
        None,
    )
    if prefix_length is None:
        return abs(len(left) - len(right)) <= max_edits
    edit_offsets = ((1, 1), (1, 0), (0, 1))
    return max_edits > 0 and any(
        within(max_edits - 1, left[prefix_length + a :], right[prefix_length + b :])
        for a, b in edit_offsets
    )


def find_similar_pairs_brute_force(keyed_texts):
    return [
        (
            key_a,
            key_b,
            next(distance for distance in range(3) if within(distance, text_a, text_b)),
        )
        for (key_a, text_a), (key_b, text_b) in combinations(sorted(keyed_texts), 2)
        if within(2, text_a, text_b)
    ]


def assert_matches_brute_force(spark, texts, **options):
    keyed_texts = list(enumerate(texts))
    assert_same_rows(
        find_similar_keys(
            create_dataframe(spark, keyed_texts, "key bigint, text string"), **options
        ),
        find_similar_pairs_brute_force(keyed_texts),
    )


def test_all_short_texts(spark):
    assert_matches_brute_force(
        spark,
        [
            "".join(letters)
            for length in range(1, 6)
            for letters in product("aя😀", repeat=length)
        ],
    )


def test_edited_copies_of_short_and_very_long_texts(spark):
    rng = random.Random(1)

    def apply_random_edits(text):
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index] + rng.choice(["", "x"]) + text[index + rng.randrange(2) :]
            )
        return text

    originals = [
        "".join(rng.choices("abcd ", k=length)) for length in [*range(6, 30), 1400]
    ]
    assert_matches_brute_force(
        spark, [apply_random_edits(text) for text in originals for _ in range(14)]
    )


@pytest.mark.parametrize(
    "filing_cost", [INDEXING_COST, 0.5], ids=["compared", "searched_again"]
)
def test_texts_in_skewed_bucket(spark, hot_keys, filing_cost):
    rng = random.Random(2)
    suffixes = [
        "".join(rng.choices("abcdef", k=rng.choice([5, 6]))) for _ in range(300)
    ]
    assert_matches_brute_force(
        spark,
        [
            f"trading company {suffix}"
            for suffix in suffixes + suffixes[:1] * 2 * COMPARISON_BATCH_SIZE
        ],
        filing_cost=filing_cost,
    )


def test_master_names(spark, small_source):
    sql = f"SELECT counterparty_rk, counterparty_name FROM {live_versions_sql('counterparty')} WHERE src_cd = 'MDMP'"
    normalized_names = [
        (key, re.sub(" +", " ", unicodedata.normalize("NFC", name).lower()).strip(" "))
        for key, name in connect_duckdb(small_source).execute(sql).fetchall()
    ]
    expected = find_similar_pairs_brute_force(normalized_names)
    assert expected
    assert_same_rows(similar_master_names(spark, small_source), expected)
