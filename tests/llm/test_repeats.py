"""Tests for repeated passage removal against a brute-force n-gram index."""

import math
import random
import time

import pytest
from pyspark.sql.functions import translate

from tallyvault.llm import repeats
from tallyvault.llm.repeats import remove_repeats
from tallyvault.sources.folders import materialize
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document,
    documents,
    generate_text,
    split,
)


def remove_repeats_brute_force(rows, length):
    docs = [
        (doc_id, math.inf if doc_id is None else doc_id, split(text))
        for doc_id, text, *_ in rows
    ]
    min_rank_by_ngram = {}
    for _, rank, words in sorted(docs, key=lambda doc: doc[1]):
        for i in range(len(words) - length + 1):
            min_rank_by_ngram.setdefault(tuple(words[i : i + length]), rank)
    for doc_id, rank, words in docs:
        starts = [
            i
            for i in range(len(words) - length + 1)
            if min_rank_by_ngram[tuple(words[i : i + length])] < rank
        ]
        removed = {start + offset for start in starts for offset in range(length)}
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def build_overlapping_corpus():
    """Return documents that share passages at varying offsets and lengths.

    Also includes documents with a two-word vocabulary, which produce many anchors.
    """
    rng, texts = random.Random(1), [generate_text(0, 80).split()]
    for doc_index in range(1, 150):
        words = []
        for segment in range(rng.randint(1, 4)):
            source = rng.choice(texts)
            start = rng.randrange(len(source))
            words += generate_text(10 * doc_index + segment, rng.randrange(9)).split()
            words += source[start : start + rng.randint(5, 30)]
        texts.append(words)
    texts += [generate_text(seed, 60, 2).split() for seed in range(40)]
    return [
        make_document(doc_id, " ".join(words))
        for doc_id, words in zip(rng.sample(range(400), len(texts)), texts)
    ]


@pytest.mark.parametrize(
    ("length", "chunk_bytes"), [(13, 1 << 20), (13, 8000), (8, 1 << 20), (1, 1 << 20)]
)
def test_removes_exactly_the_words_in_repeated_ngrams(spark, length, chunk_bytes):
    rows = (
        build_overlapping_corpus()
        + EDGE_CASE_ROWS
        + [make_document(950, f"x {generate_text(905, 20_000)} y " + "again " * 20)]
    )
    result = remove_repeats(documents(spark, rows), length, chunk_bytes)
    assert_same_rows(
        result.drop("repeats"), list(remove_repeats_brute_force(rows, length))
    )


def test_repeats_reference_matching_source_passage(spark):
    words_by_doc = {
        doc_id: split(text) for doc_id, text, *_ in build_overlapping_corpus()
    }
    result = remove_repeats(documents(spark, build_overlapping_corpus())).collect()
    assert sum(len(row.repeats) for row in result) > 100
    for row in result:
        assert (
            len(
                {
                    start + offset
                    for start, size, *_ in row.repeats
                    for offset in range(size)
                }
            )
            == row.n_removed
        )
        for start, size, source_id, source_start in row.repeats:
            assert source_id < row.doc_id and size >= 13
            assert (
                words_by_doc[row.doc_id][start : start + size]
                == words_by_doc[source_id][source_start : source_start + size]
            )


def test_match_extends_to_full_passage_at_any_alignment(spark):
    source = generate_text(1, 3000).split()
    spans = {
        1 + i: (101 * i, size) for i, size in enumerate([12] * 7 + [13] * 7 + [60] * 7)
    }
    rows = [
        make_document(
            doc_id, f"a{doc_id} {' '.join(source[start : start + size])} z{doc_id}"
        )
        for doc_id, (start, size) in spans.items()
    ]
    result = remove_repeats(
        documents(spark, [make_document(0, " ".join(source)), *rows])
    )
    expected = {
        doc_id: [(1, size, 0, start)] * (size >= 13)
        for doc_id, (start, size) in spans.items()
    }
    assert dict(result.select("doc_id", "repeats").collect()) == expected | {0: []}


def test_hash_collision_removes_nothing(spark, monkeypatch):
    def materialize_with_collision(df):
        """Simulate a hash collision by altering the passage text before materializing."""
        overrides = (
            {"passage": translate("passage", "x", "y")}
            if "passage" in df.columns
            else {}
        )
        return materialize(df.withColumns(overrides))

    monkeypatch.setattr(repeats, "materialize", materialize_with_collision)
    texts = [
        generate_text(1, 20),
        generate_text(1, 20),
        f"x {generate_text(2, 20)}",
        f"x {generate_text(2, 20)}",
    ]
    result = remove_repeats(
        documents(spark, [make_document(*entry) for entry in enumerate(texts)])
    )
    assert dict(result.select("doc_id", "n_removed").collect()) == {
        0: 0,
        1: 20,
        2: 0,
        3: 0,
    }


def test_hot_key_duplicates_are_searched_once(spark, monkeypatch, hot_keys):
    input_counts = []
    original_search = repeats._search

    def search_spy(texts, *args):
        input_counts.append(texts.count())
        return original_search(texts, *args)

    monkeypatch.setattr(repeats, "_search", search_spy)
    duplicates = [
        make_document(2, f"x {generate_text(1, 40)}"),
        make_document(None, f"{generate_text(1, 20)} y"),
        make_document(None, None),
    ] * 200
    rows = [make_document(1, generate_text(1, 30)), *duplicates]
    result = remove_repeats(documents(spark, rows), chunk_bytes=8000)
    assert_same_rows(result.drop("repeats"), list(remove_repeats_brute_force(rows, 13)))
    assert input_counts == [4]


def test_stalled_worker_fails_task(spark, monkeypatch):
    def stall(batches):
        time.sleep(60)
        yield from batches

    monkeypatch.setattr(repeats, "STALLED_SECONDS", 3)
    original_conf = spark.conf.getAll
    with pytest.raises(Exception, match="Python worker"):
        repeats._materialize_step(
            spark.range(1, numPartitions=1).mapInArrow(stall, "id long")
        )
    assert spark.conf.getAll == original_conf


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
