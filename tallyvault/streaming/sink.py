"""Shared logic for streaming jobs: starting, resuming, and backfilling from a stored table."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyvault.functions.clock import LOAD_INTERVAL_MINUTES
from tallyvault.sources.folders import (
    list_folder,
    get_filesystem_and_path,
    temporary_steps,
)
from tallyvault.sources.growing import GrowingTable
from tallyvault.sources.lease import Lease, exclusive_run
from tallyvault.sources.stored import MultipartTable

BACKFILL_BATCHES = 3

# Cap the files per micro-batch so that a failure in a large backlog reprocesses at most one batch. By default
# Spark ignores files that are a week older than the newest; the large maxFileAge disables that cutoff.
FILE_SOURCE_OPTIONS = {
    "maxFilesPerTrigger": "10000",
    "maxFileAge": "36500d",
    "recursiveFileLookup": "true",
}


def read_stream(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders with an explicit schema."""
    return (
        spark.readStream.schema(schema).options(**FILE_SOURCE_OPTIONS).parquet(folder)
    )


class BatchStager(MultipartTable):
    """Stages a copy of a table's rows in batches for a stream to consume.

    A single write commits all batches from the new files together with the list of files copied so far. Each row
    is therefore copied exactly once, regardless of batch boundaries or interrupted runs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, f"{folder}/deliveries", partition_by=["batch"])
        self.inbox = f"{folder}/inbox"
        fs, inbox_path = get_filesystem_and_path(spark, self.inbox)
        fs.mkdirs(inbox_path)

    def prepare(self, table: GrowingTable, arrival_col: str, num_batches: int) -> None:
        """Split the rows of the table's new files into roughly equal batches by quantiles of ``arrival_col``."""
        files = table.files()
        if new_files := files.keys() - self.note(self.latest()).get("files", ()):
            df = table.read(map(files.get, new_files)).drop("file")
            quantiles = [i / num_batches for i in range(1, num_batches + 1)]
            (bounds,) = df.select(
                percentile_approx(arrival_col, quantiles, 100).cast("array<string>")
            ).first()
            above_bound_flags = (
                col(arrival_col) > lit(bound).cast(table.schema[arrival_col].dataType)
                for bound in bounds or ()
            )
            batch_index = sum((flag.cast("int") for flag in above_bound_flags), lit(0))
            self.write(
                df.withColumn("batch", batch_index), None, {"files": sorted(files)}
            )

    def hand_over(self) -> Iterator[None]:
        """Move the staged batches to the inbox, yielding after each."""
        for part in islice(self._parts(), 1):
            for name in list_folder(self.spark, part.folder):
                if name.startswith("batch="):
                    fs, staged_path = get_filesystem_and_path(
                        self.spark, f"{part.folder}/{name}"
                    )
                    _, target_path = get_filesystem_and_path(
                        self.spark,
                        f"{self.inbox}/{part.number}-{name.removeprefix('batch=')}",
                    )
                    if not fs.rename(staged_path, target_path):
                        raise OSError(
                            f"{staged_path} could not be moved to {target_path}"
                        )
                    yield


class StreamSink(ABC):
    """Base class for sinks that update tables from a stream. The tables and the checkpoint share one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_no: int) -> None:
        """Merge a micro-batch. Must be idempotent for a given ``batch_no``, which starts at 1."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(
        self,
        stream_df: DataFrame,
        continuously: bool = False,
        lease: Lease | None = None,
    ) -> StreamingQuery:
        """Start from the checkpoint, either triggering every ten minutes or stopping once the backlog is processed."""

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            if lease:
                lease.confirm()
            with temporary_steps(self.spark):
                self.merge(batch_df, batch_id + 1)

        trigger = (
            {"processingTime": f"{LOAD_INTERVAL_MINUTES} minutes"}
            if continuously
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(merge_batch)
        return (
            writer.option("checkpointLocation", f"{self.folder}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def follow(
        self, inbox: str, schema: StructType, continuously: bool = False
    ) -> DataFrame:
        """Stream a folder's files under an exclusive lease on this sink, and return the result on termination."""
        with exclusive_run(self.spark, self.folder) as lease:
            self.start(
                read_stream(self.spark, inbox, schema), continuously, lease
            ).awaitTermination()
        return self.read()

    def backfill(
        self, table: GrowingTable, arrival_col: str, num_batches: int = BACKFILL_BATCHES
    ) -> DataFrame:
        """Stream a stored table's new files in batches ordered by ``arrival_col``, and return the result.

        The stream is resumed, drained and stopped for each batch. Pending batches from an interrupted run go first.
        """
        with exclusive_run(self.spark, self.folder) as lease:
            stager = BatchStager(self.spark, self.folder)

            def drain_inbox() -> None:
                self.start(
                    read_stream(self.spark, stager.inbox, table.schema), lease=lease
                ).awaitTermination()

            if stager.latest():
                drain_inbox()
                for _ in stager.hand_over():
                    drain_inbox()
            stager.prepare(table, arrival_col, num_batches)
            for _ in stager.hand_over():
                drain_inbox()
        return self.read()
