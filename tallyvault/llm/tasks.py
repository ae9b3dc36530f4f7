"""Utilities for running NumPy and Arrow code inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

import tallyvault
from tallyvault.sources.folders import (
    get_filesystem_and_path,
    new_scratch_path,
    write_bytes,
)

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 4 << 20


@cache
def _shipped_archives(context: SparkContext) -> list[str]:
    return []


def ship_library(spark: SparkSession) -> None:
    """Ship this library to executors, once per application, so they can import it without installing it."""
    shipped = _shipped_archives(spark.sparkContext)
    package_dir = Path(tallyvault.__file__).parent
    if shipped or not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    filesystem, path = get_filesystem_and_path(
        spark, f"{new_scratch_path(spark, 'library')}.zip"
    )
    shipped.append(filesystem.makeQualified(path).toString())
    write_bytes(spark, shipped[0], archive.getvalue())
    spark.sparkContext.addPyFile(shipped[0])


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after shipping this library to the executors."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = offsets_of(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return ``(start, stop)`` chunk bounds. A chunk exceeds ``target_size`` by at most its last item."""
    _, starts = np.unique(offsets_of(sizes)[:-1] // target_size, return_index=True)
    return pairwise([*starts.tolist(), len(sizes)])


def slice_text_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Slice batches to a few megabytes of ``text`` each to keep intermediate arrays small."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in split_by_size(sizes, SLICE_BYTES):
            yield batch[start:stop]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened and dictionary-encoded as ``codes`` into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    """Start offset of each text in ``codes``, followed by the end offset of the last text."""

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split on ASCII whitespace. A null text has no words."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = offsets_of(word_lists.value_lengths().to_numpy())
        empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        return cls(
            encoded.dictionary,
            np.delete(codes, empty_indices),
            offsets - np.searchsorted(empty_indices, offsets),
        )

    def distinct(self) -> list[str]:
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)
