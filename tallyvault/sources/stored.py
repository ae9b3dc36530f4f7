"""Parquet tables with atomic, idempotent overwrites and appends.

Overwriting a Parquet folder deletes the old rows before the new ones exist, and appending to one duplicates
rows when a job is retried. Each write therefore goes to its own numbered subfolder, a *part*, which is committed
only once Spark has written its ``_SUCCESS`` marker. Writing an already committed part number is a no-op. Readers
never see a partial write, and a step can be retried after any failure.

Parts are grouped into shard directories of up to ``PARTS_PER_SHELF`` part numbers, and small appended parts are
compacted periodically. A table written every ten minutes thus opens about as fast after a year as after an hour.

Nothing is ever deleted; ``superseded`` lists the folders that a retention job can remove.
"""

import json
import logging
import math
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyvault.functions.columns import quoted
from tallyvault.sources.folders import (
    COMPACT_PARQUET_OPTIONS,
    observe_row_count,
    exists,
    list_folder,
    read_bytes,
    new_scratch_path,
    write_bytes,
)
from tallyvault.sources.raw import conform_schema

logger = logging.getLogger(__name__)

PARTS_PER_SHELF = 64

# Number of consecutive append table parts merged at each compaction level, largest first.
COMPACTION_SPANS = (256, 16)

_PART_NAME_PATTERN = re.compile(r"(\d+)-(\d+)-[0-9a-f]{8}")


class TablePart(NamedTuple):
    """A folder holding the rows of writes ``first`` through ``number``, which differ only for a compacted part."""

    number: int
    first: int
    folder: str


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


class MultipartTable:
    """A table stored as numbered parts. If a ``schema`` is given, rows are conformed to it on write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)

    def _folders(self, through: int) -> list[TablePart]:
        """List all parts numbered up to ``through``, including uncommitted ones."""
        shards = filter(str.isdigit, list_folder(self.spark, self.path))
        return [
            part
            for shard in shards
            for part in self._shelf(shard)
            if part.number <= through
        ]

    def _shelf(self, shard: str) -> list[TablePart]:
        matches = filter(
            None,
            map(
                _PART_NAME_PATTERN.fullmatch,
                list_folder(self.spark, f"{self.path}/{shard}"),
            ),
        )
        parts = [
            TablePart(int(match[1]), int(match[2]), f"{self.path}/{shard}/{match[0]}")
            for match in matches
        ]
        return sorted(parts, key=lambda part: (-part.number, part.first))

    def _parts(self, through: int | None = None, after: int = 0) -> Iterator[TablePart]:
        """Yield the fewest committed parts that cover the writes in ``(after, through]``, newest first."""
        through = math.inf if through is None else through
        for shard in (
            reversed(list_folder(self.spark, self.path)) if through > after else ()
        ):
            if shard.isdigit() and after - PARTS_PER_SHELF < int(shard) <= through:
                for part in self._shelf(shard):
                    if (
                        after < part.first
                        and part.number <= through
                        and exists(self.spark, f"{part.folder}/_SUCCESS")
                    ):
                        yield part
                        through = part.first - 1

    def _read(self, folders: list[str]) -> DataFrame:
        if folders:
            reader = (
                self.spark.read.schema(self.schema) if self.schema else self.spark.read
            )
            return reader.parquet(*folders)
        if not self.schema:
            raise FileNotFoundError(f"Nothing has been stored in {self.path}")
        return create_empty_dataframe(self.spark, self.schema)

    def latest(self, through: int | None = None) -> int:
        """Return the highest committed part number, or 0 if there is none. Numbers start at 1."""
        return next((part.number for part in self._parts(through)), 0)

    def has(self, number: int) -> bool:
        """Return whether the given part is committed."""
        return self.latest(through=number) == number

    def note(self, number: int) -> dict:
        """Return a part's sidecar metadata, or an empty dict if it has none or the part does not exist."""
        for part in self._parts(number, after=number - 1):
            if exists(self.spark, metadata_path := f"{part.folder}/_note.json"):
                return json.loads(read_bytes(self.spark, metadata_path))
        return {}

    def write(
        self, rows: DataFrame, number: int | None = None, note: dict | None = None
    ) -> int:
        """Write rows as the given part (the next one by default) and return the number of rows this call wrote."""
        if number is None:
            number = self.latest() + 1
        elif self.has(number):
            return 0
        observed_df, observation = observe_row_count(
            conform_schema(rows, self.schema) if self.schema else rows
        )
        self._store(observed_df, number, number, note)
        rows_written = observation.get["rows"]
        logger.info("%d rows written to %s as part %d", rows_written, self.path, number)
        return rows_written

    def _store(
        self, rows: DataFrame, first: int, number: int, note: dict | None = None
    ) -> None:
        folder = f"{self.path}/{number - number % PARTS_PER_SHELF:010d}/{number:010d}-{first}-{uuid.uuid4().hex[:8]}"
        if note:
            write_bytes(self.spark, f"{folder}/_note.json", json.dumps(note).encode())
        writer = rows.write.mode("append").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.options(**COMPACT_PARQUET_OPTIONS).parquet(
            folder, partitionBy=self.partition_by or None
        )


class SnapshotTable(MultipartTable):
    """A table in which each part is a full snapshot that replaces the previous one."""

    def read(self, through: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of part ``through``."""
        return self._read(next(([part.folder] for part in self._parts(through)), []))

    def replace(self, rows: DataFrame, number: int | None = None) -> DataFrame:
        """Write a new snapshot, which may be derived from the current one, and read it back."""
        self.write(rows, number)
        return self.read(number)

    def superseded(self, keep: int = 2) -> list[str]:
        """List the folders of all committed parts except the latest ``keep``."""
        return [part.folder for part in self._parts()][keep:]


class AppendTable(MultipartTable):
    """An append-only table that is the union of its parts.

    A write that completes one of ``merged_spans`` also compacts that span into one part, sorted by ``sort_by``,
    which subsequent reads use. Part 1 is never compacted, since it is often a large initial load.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        sort_by: Sequence[str] = (),
        merged_spans: Sequence[int] = COMPACTION_SPANS,
    ):
        super().__init__(spark, path, schema)
        self.sort_by = list(sort_by)
        self.merged_spans = merged_spans

    def folders(self, through: int | None = None, after: int = 0) -> list[str]:
        return [part.folder for part in self._parts(through, after)]

    def read(self, through: int | None = None, after: int = 0) -> DataFrame:
        """Read the parts with numbers in ``(after, through]``."""
        return self._read(self.folders(through, after))

    def part(self, number: int) -> DataFrame:
        return self.read(through=number, after=number - 1)

    def write(
        self, rows: DataFrame, number: int | None = None, note: dict | None = None
    ) -> int:
        number = number or self.latest() + 1
        rows_written = super().write(rows, number, note)
        if span := next(
            (span for span in self.merged_spans if number % span == 0), None
        ):
            self._merge(max(number - span, 1), number)
        return rows_written

    def append(self, rows: DataFrame, number: int | None = None) -> DataFrame:
        """Append rows as a part, unless that part is already committed, and read it back."""
        number = number or self.latest() + 1
        self.write(rows, number)
        return self.part(number)

    def superseded(self, keep: int = 2) -> list[str]:
        """List the folders that are no longer needed to read the full table as of its latest ``keep`` parts."""
        cutoff = self.latest() - keep
        retained_folders = self.folders(cutoff)
        return [
            part.folder
            for part in self._folders(cutoff)
            if part.folder not in retained_folders
        ]

    def _merge(self, after: int, through: int) -> None:
        if len(folders := self.folders(through, after)) > 1:
            df, sort_by = self._read(folders), self.sort_by
            compacted_df = (
                df.repartitionByRange(*sort_by).sortWithinPartitions(sort_by)
                if sort_by
                else df.hint("rebalance")
            )
            self._store(compacted_df, after + 1, through)


class UpsertTable:
    """A keyed merge-on-read table that supports small upserts without a full rewrite.

    ``merge`` reduces any mix of stored rows and updates to one row per key. Updates are appended and merged
    at read time; after ``compact_every`` updates, the table is compacted into a new base snapshot.
    Files are sorted by ``sort_by``, so that filters on those columns skip most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
        compact_every: int = 24,
        sort_by: Sequence[str] = (),
    ):
        self.base = SnapshotTable(spark, f"{path}/base", schema)
        self.updates = AppendTable(spark, f"{path}/updates", schema, merged_spans=())
        self.merge = merge
        self.compact_every = compact_every
        self.sort_by = list(sort_by)

    def unmerged(self, through: int | None = None) -> DataFrame:
        """Return the union of the base snapshot and later updates, so callers can filter by key before merging."""
        base_number = self.base.latest(through)
        updates_df = self.updates.read(through, after=base_number)
        return (
            updates_df.unionByName(self.base.read(base_number))
            if base_number
            else updates_df
        )

    def read(self, through: int | None = None) -> DataFrame:
        return self.merge(self.unmerged(through))

    def upsert(self, rows: DataFrame, number: int) -> None:
        """Write a numbered update, unless it is already committed, and compact the table when due."""
        self.updates.write(self._sorted(rows), number)
        if number - self.base.latest() >= self.compact_every:
            self.base.write(self._sorted(self.read(number)), number)

    def superseded(self, keep: int = 2) -> list[str]:
        """List the base and update folders no longer needed to read the table as of its latest ``keep`` updates."""
        base_number = self.base.latest(self.updates.latest() - keep)
        return [
            part.folder
            for part in (
                *self.base._folders(base_number - 1),
                *self.updates._folders(base_number),
            )
        ]

    def _sorted(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(self.sort_by) if self.sort_by else rows


def resolve_target_folder(spark: SparkSession, target: str | None) -> str:
    """Return a job's output folder: ``target`` if given, otherwise a new scratch folder."""
    return target or new_scratch_path(spark, "job")


def publish(
    rows: DataFrame, target: str | None, name: str, schema: StructType | None = None
) -> DataFrame:
    """Write a new snapshot of the table ``name`` in a job's target folder and read it back."""
    spark = rows.sparkSession
    return SnapshotTable(
        spark, f"{resolve_target_folder(spark, target)}/{name}", schema or rows.schema
    ).replace(rows)
