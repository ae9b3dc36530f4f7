"""Tests for the balance, stability and versioning of the slot-to-shard map."""

import zlib
from collections import Counter, defaultdict

import pytest

from tallyvault.llm.sharding import (
    ShardMapStore,
    assign_shards,
    find_moved_records,
    write_shards,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_document, documents, generate_text

ROWS = [
    make_document(doc_id, generate_text(doc_id % 1500, 3 + doc_id % 30))
    for doc_id in range(2000)
]


def group_values(assignments, key_col, value_col):
    groups = defaultdict(list)
    for row in assignments:
        groups[row[key_col]].append(row[value_col])
    return groups


def assert_balanced(assignments, n_shards):
    shard_sizes = {
        shard: sum(sizes)
        for shard, sizes in group_values(assignments, "shard", "size").items()
    }
    assert sorted(shard_sizes) == list(range(n_shards))
    assert list(shard_sizes.values()) == pytest.approx(
        [sum(shard_sizes.values()) / n_shards] * n_shards, rel=0.03
    )
    assert_contiguous_positions(assignments)


def assert_contiguous_positions(assignments):
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in group_values(assignments, "shard", "position").values()
    )


def test_shards_are_balanced_and_colocate_duplicates(spark, target):
    store = ShardMapStore(spark, target)
    assignments = assign_shards(documents(spark, ROWS), store, 8).collect()
    assert_balanced(assignments, 8)
    assert all(
        len(set(shards)) == 1
        for shards in group_values(assignments, "text_crc32", "shard").values()
    )
    assert_same_rows(
        assign_shards(documents(spark, ROWS[::-1]).repartition(5), store, 8),
        assignments,
    )
    assert store.latest() == 1


def test_oversized_duplicate_group_is_spread_across_shards(spark, target):
    store = ShardMapStore(spark, target)
    duplicates = [make_document(5000 + i, generate_text(1, 20)) for i in range(1000)]
    assert_balanced(
        assign_shards(documents(spark, ROWS + duplicates), store, 8).collect(), 8
    )
    assert len(store.load().spread) == 1


def test_rebalancing_moves_few_records_and_keeps_old_versions(spark, target):
    store = ShardMapStore(spark, target)
    docs = documents(spark, ROWS)
    initial_shards = dict(
        assign_shards(docs, store, 8).select("doc_id", "shard").collect()
    )
    scaled_up = assign_shards(docs, store, 9).collect()
    assert_balanced(scaled_up, 9)
    moved = [
        (row.doc_id, initial_shards[row.doc_id], row.shard)
        for row in scaled_up
        if row.shard != initial_shards[row.doc_id]
    ]
    assert_same_rows(find_moved_records(docs, store.load(1), store.load(2)), moved)
    assert len(moved) < 0.12 * len(ROWS) and {shard for *_, shard in moved} == {8}

    scaled_down = assign_shards(docs, store, 5).collect()
    assert_balanced(scaled_down, 5)
    assert {row.map_version for row in scaled_down} == {3}


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_assigns_every_row_to_a_shard(spark, target, rows):
    assignments = assign_shards(
        documents(spark, rows), ShardMapStore(spark, target), 4
    ).collect()
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    assert_same_rows(
        [row[:3] for row in assignments],
        [(doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in texts],
    )
    assert_contiguous_positions(assignments)


def test_written_shards_match_assignments(spark, tmp_path, target):
    store = ShardMapStore(spark, target)
    docs = documents(spark, ROWS + EDGE_CASE_ROWS)
    output_dir = str(tmp_path / "shards")
    assignments_df = assign_shards(docs, store, 4)
    write_shards(docs, store.load(), output_dir)
    written_df = spark.read.parquet(output_dir)
    assert_same_rows(
        written_df.select("doc_id", "shard"), assignments_df.select("doc_id", "shard")
    )
    assert Counter(row[:5] for row in written_df.collect()) == Counter(
        ROWS + EDGE_CASE_ROWS
    )
