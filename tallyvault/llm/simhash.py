"""Near-duplicate detection with SimHash.

Fingerprints are deduplicated first, so each group of exact duplicates becomes a single row. Two fingerprints within
Hamming distance ``radius`` differ in at most that many segments, so bucketing on each combination of segments
co-locates them (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). Skewed buckets are split into
tiles that are compared in separate tasks. Tasks compare using ``bit_slices`` and emit a spanning forest rather than
all matching pairs.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    count,
    expr,
    lit,
    posexplode,
    translate,
    xxhash64,
)

from tallyvault.llm.bit_slices import find_near_pairs
from tallyvault.llm.documents import (
    KEY_TYPE,
    document_key,
    with_document_key,
    deduplicate_by_key,
)
from tallyvault.llm.tasks import Batches, map_batches, offsets_of
from tallyvault.llm.text import shingles, words
from tallyvault.operators.graph import connected_components
from tallyvault.operators.skew import dictionary_join, lookup_join
from tallyvault.sources.folders import materialize, materialize_with_counts

_HASH_BATCH_SIZE = 1 << 16
_ROW_BATCH_SIZE = 1 << 16
_MAX_TABLES = 256


@dataclass(frozen=True)
class SimHash:
    """SimHash settings: fingerprints use ``width``-word shingles and match within Hamming distance ``radius``.

    A task compares about ``tile_rows`` by ``tile_rows`` fingerprints at a time; this does not affect the result.
    """

    width: int = 4
    radius: int = 4
    tile_rows: int = 8192

    def __post_init__(self):
        if self.width < 1 or self.tile_rows < 1 or not 0 <= self.radius < 64:
            raise ValueError(
                "Shingles need a word, tiles a row, and the radius must lie between 0 and 63"
            )


def find_near_duplicates(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id`` (the smallest id in its component).

    Null and empty texts have fingerprint zero, which is matched like any other; long texts are not truncated. Rows
    are matched on text alone, even if ids are duplicated. ``component_id`` is null only if all ids in the component
    are null. Empty input gives an empty result, and other columns are ignored.
    """
    fingerprints_df = materialize(compute_fingerprints(docs, settings.width))
    leaders_df = materialize(_find_component_leaders(fingerprints_df, settings))
    return lookup_join(fingerprints_df, leaders_df, ["fingerprint"]).selectExpr(
        "key.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "leader.doc_id AS component_id",
    )


def drop_near_duplicates(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Keep only the row with the smallest id in each component, breaking ties by content. Preserves all columns."""
    leaders_df = _find_component_leaders(
        compute_fingerprints(docs, settings.width), settings
    )
    leader_keys_df = materialize(leaders_df.selectExpr("leader AS key").distinct())
    return (
        deduplicate_by_key(with_document_key(docs))
        .join(leader_keys_df, "key", "left_semi")
        .select("row.*")
    )


def compute_fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``: the bits set in more than half of its XXH64 shingle hashes.

    Only ASCII letters are lowercased, and every occurrence of a repeated shingle is counted.
    """
    lowercase_text = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    hashes_df = docs.select(
        document_key(), shingles(words(lowercase_text), width, xxhash64).alias("hashes")
    )
    return map_batches(
        hashes_df, _majority_vote_bits, f"key {KEY_TYPE}, fingerprint long"
    )


def build_near_duplicate_edges(
    distinct_df: DataFrame, n_fingerprints: int, settings: SimHash
) -> DataFrame:
    """Return (``node``, ``other``) edges between distinct fingerprints, with the same components as all near pairs."""
    masks = bucket_masks(n_fingerprints, settings)
    exploded_df = distinct_df.select(
        "fingerprint", posexplode(lit(masks).cast("array<long>")).alias("table", "mask")
    )
    bucketed_df = exploded_df.selectExpr(
        "fingerprint", "xxhash64(table, fingerprint & mask) AS bucket"
    )
    splits_df = bucketed_df.groupBy("bucket").agg(
        ceil(count("*") / settings.tile_rows).alias("pieces")
    )
    joined_df = dictionary_join(
        bucketed_df, materialize(splits_df.filter("pieces > 1")), ["bucket"]
    ).fillna({"pieces": 1})
    tiled_df = joined_df.selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), pieces) AS own",
        "explode(sequence(0, pieces - 1)) AS partner",
    ).selectExpr(
        "xxhash64(bucket, least(own, partner), greatest(own, partner)) AS tile",
        "CAST(sign(own - partner) AS TINYINT) AS side",
        "fingerprint",
    )
    # A total order keeps the output deterministic, so a task retried after executor loss emits the same forest.
    sorted_df = tiled_df.repartition("tile").sortWithinPartitions(
        "tile", "side", "fingerprint"
    )
    return map_batches(
        sorted_df, partial(_link_tiles, settings.radius), "node long, other long"
    )


def bucket_masks(n_fingerprints: int, settings: SimHash) -> list[int]:
    """Return signed bit masks such that near-duplicate fingerprints are equal under at least one of them.

    Larger inputs get more and wider masks.
    """
    radius, n_segments = settings.radius, settings.radius + 1
    while (
        n_fingerprints / 2 ** (64 * (n_segments - radius) / n_segments)
        > settings.tile_rows / 4
        and math.comb(n_segments + 1, radius) <= _MAX_TABLES
        and n_segments < 64
    ):
        n_segments += 1
    segment_masks = [
        (1 << stop) - (1 << start)
        for start, stop in pairwise(64 * i // n_segments for i in range(n_segments + 1))
    ]
    masks = [sum(subset) for subset in combinations(segment_masks, n_segments - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_component_leaders(fingerprints_df: DataFrame, settings: SimHash) -> DataFrame:
    """Map each distinct ``fingerprint`` to its component's ``leader``: the smallest key, with null ids last."""
    min_keys_df = fingerprints_df.groupBy("fingerprint").agg(
        expr("min(struct(key.doc_id IS NULL AS unnamed, key)) AS first")
    )
    distinct_df, counts = materialize_with_counts(min_keys_df)
    components_df = connected_components(
        build_near_duplicate_edges(distinct_df, counts["rows"], settings)
    )
    members_df = materialize(
        components_df.withColumnRenamed("node", "fingerprint").join(
            distinct_df, "fingerprint"
        )
    )
    leaders_df = materialize(
        members_df.groupBy("component").agg(F.min("first").alias("least"))
    )
    mapping_df = lookup_join(members_df, leaders_df, ["component"]).select(
        "fingerprint", "least"
    )
    return distinct_df.join(mapping_df, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(least, first).key AS leader"
    )


def _majority_vote_bits(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = batch["hashes"].value_lengths().to_numpy()
        hashes = batch["hashes"].flatten().to_numpy()
        offsets = offsets_of(counts)
        bit_counts = np.zeros((len(batch), 64), np.int64)
        for row, (start, stop) in enumerate(pairwise(offsets.tolist())):
            for slice_start in range(start, stop, _HASH_BATCH_SIZE):
                bits = np.unpackbits(
                    hashes[slice_start:stop][:_HASH_BATCH_SIZE].view(np.uint8),
                    bitorder="little",
                )
                bit_counts[row] += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
        fingerprints = np.packbits(
            2 * bit_counts > counts[:, None], bitorder="little"
        ).view("<i8")
        yield pa.record_batch({"key": batch["key"], "fingerprint": fingerprints})


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.Table]:
    """Rebatch rows sorted by tile so that no tile is split across batches."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ROW_BATCH_SIZE:
            table = pa.Table.from_batches(buffer)
            tiles = table["tile"].to_numpy()
            last_tile_start = np.searchsorted(tiles, tiles[-1])
            buffer = table[last_tile_start:].to_batches()
            if last_tile_start:
                yield table[:last_tile_start]
    if buffer:
        yield pa.Table.from_batches(buffer)


def _link_tiles(radius: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Emit a spanning forest of the near-duplicate pairs in each tile.

    Side -1 is compared with side 1. In a diagonal tile (side 0), each row is compared with the rows after it.
    """
    for table in _rebatch_by_tile(batches):
        tiles, sides, fingerprints = (
            table[name].to_numpy() for name in ("tile", "side", "fingerprint")
        )
        indices = np.arange(len(table))
        stops = np.searchsorted(tiles, tiles, "right")
        right_starts = np.minimum.accumulate(
            np.where(sides > 0, indices, len(table))[::-1]
        )[::-1]
        starts = np.select([sides < 0, sides == 0], [right_starts, indices + 1], stops)
        roots = indices.copy()
        for left, right in find_near_pairs(
            fingerprints.view(np.uint64), starts, stops, radius
        ):
            roots = _union_components(roots, left, right)
        has_parent = roots != indices
        yield pa.record_batch(
            {"node": fingerprints[has_parent], "other": fingerprints[roots[has_parent]]}
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run vectorized union-find until both nodes of every (``left``, ``right``) pair share a root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
