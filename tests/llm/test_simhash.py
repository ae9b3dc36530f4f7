"""Tests for SimHash against a plain Python reference and brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyvault.llm.bit_slices import find_near_pairs
from tallyvault.llm.simhash import (
    SimHash,
    bucket_masks,
    drop_near_duplicates,
    find_near_duplicates,
    build_near_duplicate_edges,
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


def reference_simhash(text):
    words = [word.encode().lower() for word in split(text)]
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + 4]), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def find_pairs_within_radius(fingerprints, radius):
    return [
        pair
        for pair in combinations(set(fingerprints), 2)
        if (pair[0] ^ pair[1]).bit_count() <= radius
    ]


def generate_similar_fingerprints(seed, count):
    """Return distinct fingerprints, most within a small Hamming distance of an earlier one."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    for _ in range(count):
        flipped_bits = rng.sample(range(64), rng.choice([1, 3, 4, 5, 6, 30]))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return list(dict.fromkeys(fingerprints))


def build_corpus():
    rng, rows = random.Random(2), list(EDGE_CASE_ROWS)
    for doc_id in range(90):
        words = generate_text(doc_id % 9, 300).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(300)] = f"typo{doc_id}"
        rows.append(
            make_document(
                doc_id, rng.choice([str, str.upper])(rng.choice(" \n").join(words))
            )
        )
    return rows


@pytest.fixture(scope="module")
def expected():
    doc_fingerprints = [(row[0], reference_simhash(row[1])) for row in build_corpus()]
    fingerprints = [fingerprint for _, fingerprint in doc_fingerprints]
    components = reference_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 4)
    )
    assert max(map(len, components.values())) > 2

    def get_min_doc_id(fingerprint):
        return min(
            (
                doc_id
                for doc_id, other in doc_fingerprints
                if other in components[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    return [
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    ]


@pytest.mark.parametrize("radius", [0, 1, 4, 7, 8, 20, 63])
def test_bit_slices_find_pairs_within_radius(radius):
    fingerprints = generate_similar_fingerprints(radius, 300)
    starts, stops = np.random.default_rng(radius).integers(
        0, len(fingerprints) + 1, (2, len(fingerprints))
    )
    actual_pairs = [
        pair
        for batch in find_near_pairs(
            np.array(fingerprints, np.uint64), starts, stops, radius
        )
        for pair in zip(*batch)
    ]
    candidate_pairs = [
        (i, j) for i in range(len(fingerprints)) for j in range(starts[i], stops[i])
    ]
    expected_pairs = [
        (i, j)
        for i, j in candidate_pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
    assert sorted(actual_pairs) == expected_pairs


@pytest.mark.parametrize(("count", "tables"), [(10**3, 5), (10**9, 15), (10**11, 35)])
def test_any_near_pair_shares_a_bucket(count, tables):
    masks = bucket_masks(count, SimHash())
    rng = random.Random(3)
    assert len(masks) == tables
    for _ in range(2000):
        difference = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(difference & mask == 0 for mask in masks)


@pytest.mark.parametrize("tile_rows", [8192, 16])
def test_tiling_preserves_connected_components(spark, tile_rows):
    fingerprints = generate_similar_fingerprints(4, 700)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges_df, reordered_edges_df = (
        build_near_duplicate_edges(
            create_dataframe(spark, zip(ordering), "fingerprint bigint"),
            len(fingerprints),
            SimHash(tile_rows=tile_rows),
        )
        for ordering in (signed, reversed(signed))
    )
    assert_same_rows(reordered_edges_df, edges_df)
    edges = [(src % 2**64, dst % 2**64) for src, dst in edges_df.collect()]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 4)
    )


def test_fingerprints_and_components_match_reference(spark, expected, either_way):
    assert_same_rows(find_near_duplicates(documents(spark, build_corpus())), expected)


def test_keeps_one_row_per_component(spark, expected):
    deduplicated = check_and_strip_extra_columns(
        drop_near_duplicates(documents(spark, build_corpus()))
    )
    representatives = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, component in expected
        if doc_id == component
    }
    assert_same_rows(
        [(row[0], f"{reference_simhash(row[1]):016x}") for row in deduplicated],
        list(representatives),
    )
    assert (
        set(deduplicated) <= set(build_corpus())
        and make_document(907, generate_text(907, 40)) in deduplicated
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
