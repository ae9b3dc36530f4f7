"""Sharding with a fixed number of virtual slots.

Records are hashed by text into thousands of slots, which co-locates duplicates. The planner collects only the
byte count of each slot and assigns whole slots to shards. The assignment is stored as a small versioned table:
rebalancing updates it, and only records in the affected slots have to move.

If a text has too many duplicates to fit in one shard, its slot is marked as *spread* and its records are salted by id.
"""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    get,
    length,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyvault.functions.columns import exprs
from tallyvault.llm.documents import document_key, with_document_key
from tallyvault.llm.prefix import prefix_sums, span_offsets
from tallyvault.sources.folders import materialize
from tallyvault.sources.stored import SnapshotTable

VIRTUAL_SLOTS = 4096
BUCKETS_PER_SHARD = 1021
UNASSIGNED = -1


@dataclass(frozen=True)
class ShardMap:
    """Maps each virtual slot to a shard in ``range(shards)``. Records in the ``spread`` slots are salted by id."""

    shards: int
    shard_of: tuple[int, ...]
    spread: frozenset[int] = frozenset()

    def locate(self, df: DataFrame) -> DataFrame:
        """Add ``virtual_slot`` and ``shard`` columns based on the document ``key`` column."""
        n_slots = len(self.shard_of)
        base_slot = pmod("key.text_hash", n_slots)
        slot = (
            when(base_slot.isin(*self.spread), pmod(xxhash64("key"), n_slots))
            .otherwise(base_slot)
            .cast("int")
        )
        return df.withColumn("virtual_slot", slot).withColumn(
            "shard", get(_int_array_literal(self.shard_of), "virtual_slot")
        )

    def loads(self, slot_bytes: Sequence[int]) -> list[int]:
        """Return the total bytes assigned to each shard."""
        loads = [0] * self.shards
        for shard, size in zip(self.shard_of, slot_bytes):
            if shard != UNASSIGNED:
                loads[shard] += size
        return loads

    def edited(
        self, slot_bytes: Sequence[int], n_shards: int, tolerance: float
    ) -> "ShardMap":
        """Return a map that balances the bytes across ``n_shards`` shards.

        The map is unchanged if the shard count is the same and every load is within ``tolerance`` of the mean.
        Otherwise, each shard releases the largest slots that fit within its excess load. All unassigned slots are
        then assigned, largest first, to the least loaded shard.
        """
        shard_of = [
            shard if shard < n_shards else UNASSIGNED for shard in self.shard_of
        ]
        loads = ShardMap(n_shards, tuple(shard_of)).loads(slot_bytes)
        target_load = sum(slot_bytes) / n_shards
        if n_shards == self.shards and all(
            abs(load - target_load) <= tolerance * target_load for load in loads
        ):
            return self
        slots_by_size = sorted(range(len(shard_of)), key=lambda slot: -slot_bytes[slot])
        for slot in slots_by_size:
            if (
                shard_of[slot] != UNASSIGNED
                and 0 < slot_bytes[slot] <= loads[shard_of[slot]] - target_load
            ):
                loads[shard_of[slot]] -= slot_bytes[slot]
                shard_of[slot] = UNASSIGNED
        load_heap = sorted((load, shard) for shard, load in enumerate(loads))
        for slot in (slot for slot in slots_by_size if shard_of[slot] == UNASSIGNED):
            load, shard = load_heap[0]
            # Assign empty slots round-robin so that future records don't all land in one shard.
            shard_of[slot] = shard if slot_bytes[slot] else slot % n_shards
            heapq.heapreplace(load_heap, (load + slot_bytes[slot], shard))
        return replace(self, shards=n_shards, shard_of=tuple(shard_of))


class ShardMapStore:
    """Stores shard map versions in a folder, numbered from 1. Versions are written atomically and are immutable."""

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType.fromDDL(
            "shards int, shard_of array<int>, spread array<int>"
        )
        self._table = SnapshotTable(spark, path, schema)

    def latest(self) -> int:
        """Return the latest version number, or 0 if there is none."""
        return self._table.latest()

    def load(self, version: int | None = None) -> ShardMap | None:
        row = self._table.read(version).first()
        return row and ShardMap(row.shards, tuple(row.shard_of), frozenset(row.spread))

    def save(self, shard_map: ShardMap) -> None:
        columns = {
            "shards": lit(shard_map.shards),
            "shard_of": _int_array_literal(shard_map.shard_of),
            "spread": _int_array_literal(sorted(shard_map.spread)),
        }
        self._table.write(
            self._table.spark.range(1, numPartitions=1).withColumns(columns)
        )


def assign_shards(
    docs: DataFrame,
    store: ShardMapStore,
    n_shards: int,
    n_slots: int = VIRTUAL_SLOTS,
    tolerance: float = 0.02,
) -> DataFrame:
    """Rebalance the stored shard map for ``docs`` and ``n_shards``, then use it to assign each row to a shard.

    The first call creates version 1 with ``n_slots`` virtual slots; later calls save a new version only if the map
    changes. Returns ``doc_id``, ``size`` (the text's UTF-8 bytes plus 1), ``text_crc32``, ``shard``, ``position``
    within the shard (contiguous from 0), ``virtual_slot`` and ``map_version``.

    Null texts are treated as empty, and long texts are never split. Null ids and duplicate rows are assigned like
    any other; ties in position are broken by id and text. Empty input gives an empty result. Other columns are ignored.
    """
    stored_map = store.load()
    initial_map = stored_map or ShardMap(0, (UNASSIGNED,) * n_slots)
    if not 1 <= n_shards <= len(initial_map.shard_of):
        raise ValueError(
            "There must be at least one shard, and at least one virtual slot for each"
        )
    text_bytes = coalesce("text", lit("")).cast("binary")
    sizes_df = materialize(
        docs.select(
            document_key(),
            (length(text_bytes).cast("long") + 1).alias("size"),
            crc32(text_bytes).alias("text_crc32"),
        )
    )
    current_map = _rebalance(sizes_df, initial_map, n_shards, tolerance)
    if current_map != stored_map:
        store.save(current_map)
    assigned_df = current_map.locate(sizes_df).withColumns(
        {"one": lit(1), "stretch": _shard_bucket()}
    )
    offsets = span_offsets(assigned_df, "one", ["shard"], "stretch")
    return prefix_sums(
        assigned_df, offsets, "one", ["shard", "stretch"], ["key"]
    ).selectExpr(
        "key.doc_id",
        "size",
        "text_crc32",
        "shard",
        "before AS position",
        "virtual_slot",
        f"{store.latest()} AS map_version",
    )


def write_shards(docs: DataFrame, shard_map: ShardMap, path: str) -> None:
    """Write ``docs`` to a new folder as Parquet partitioned by ``shard``, replacing any existing ``shard`` column."""
    sort_cols = ["shard", _shard_bucket(), "key"]
    sorted_df = (
        shard_map.locate(with_document_key(docs))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    output_df = sorted_df.withColumn("row", col("row").dropFields("shard")).select(
        "row.*", "shard"
    )
    output_df.write.parquet(path, partitionBy="shard")


def find_moved_records(
    docs: DataFrame, old_map: ShardMap, new_map: ShardMap
) -> DataFrame:
    """Return ``doc_id``, ``from_shard`` and ``to_shard`` for each row whose shard differs between the two maps."""
    previous_df = old_map.locate(docs.select(document_key())).withColumnRenamed(
        "shard", "from_shard"
    )
    return (
        new_map.locate(previous_df)
        .filter("shard != from_shard")
        .selectExpr("key.doc_id", "from_shard", "shard AS to_shard")
    )


def _rebalance(
    sizes_df: DataFrame, shard_map: ShardMap, n_shards: int, tolerance: float
) -> ShardMap:
    """Rebalance the map. While hot slots with multiple records overload a shard, salt them and rebalance again."""
    while True:
        slot_bytes, splittable_bytes = [0] * len(shard_map.shard_of), []
        slot_stats_df = (
            shard_map.locate(sizes_df)
            .groupBy("virtual_slot")
            .agg(*exprs("sum(size)", "max(size)"))
        )
        for slot, total_bytes, max_record_bytes in slot_stats_df.collect():
            slot_bytes[slot] = total_bytes
            splittable_bytes.append((slot, total_bytes - max_record_bytes))
        new_map, target_load = (
            shard_map.edited(slot_bytes, n_shards, tolerance),
            sum(slot_bytes) / n_shards,
        )
        is_overloaded = [
            load > (1 + tolerance) * target_load for load in new_map.loads(slot_bytes)
        ]
        hot_slots = {
            slot
            for slot, size in splittable_bytes
            if size > tolerance * target_load and is_overloaded[new_map.shard_of[slot]]
        }
        if hot_slots <= shard_map.spread:
            return new_map
        shard_map = replace(shard_map, spread=shard_map.spread | hot_slots)


def _shard_bucket() -> Column:
    """Return a record's bucket within its shard. Unlike virtual slots, buckets spread duplicate texts across tasks."""
    return pmod(xxhash64("key"), BUCKETS_PER_SHARD)


def _int_array_literal(values: Sequence[int]) -> Column:
    return expr(f"CAST(array({', '.join(map(str, values))}) AS array<int>)")
