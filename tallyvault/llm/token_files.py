"""Read and write token ids as compressed, seekable binary files.

Each ``doc_id`` range partition becomes one file, and file names sort in document order. File layout:

    blocks     concatenated token ids, encoded as patched frame-of-reference blocks (see ``pfor``)
    index      the byte offset of each block, followed by the end offset of the last (8 bytes each)
    documents  per document: ``doc_id`` (8), token count (8), and a flag for non-null ``doc_id`` (1)
    trailer    block count (8), document count (8), and magic bytes (8)

The ``manifest`` table lists each file with its global token offset. It is written last as a commit marker: a
folder without it is incomplete, and tasks can safely fail and be retried at any point before it is written.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tallyvault.llm import pfor
from tallyvault.llm.documents import document_key
from tallyvault.llm.prefix import sum_preceding
from tallyvault.llm.storage import create_file, create_folder, open_file
from tallyvault.llm.tasks import (
    Batches,
    to_list_array,
    map_batches,
    offsets_of,
    split_by_size,
    shuffle_partitions,
    slice_text_batches,
)
from tallyvault.llm.tokenizing import Vocabulary, encoder_for
from tallyvault.sources.folders import get_filesystem_and_path

MAGIC_BYTES = b"TVPFOR01"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("has_id", "?")])
TRAILER_DTYPE = np.dtype([("blocks", "<i8"), ("documents", "<i8"), ("mark", "S8")])

FILE_SCHEMA = "file string, n_documents long, n_tokens long, n_bytes long"
MANIFEST_SCHEMA = f"{FILE_SCHEMA}, start long"

_IDS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    percentile: float = 90,
    files: int | None = None,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and write the ids to a new folder in ascending ``doc_id`` order.

    Each block is packed at the bit width that fits ``percentile`` percent of its values. ``files`` defaults to
    the number of shuffle partitions chosen by the session. Returns the manifest.

    A null or empty text produces only ``end_id``, and long texts are not truncated. Null ``doc_id`` values sort
    first; rows with a duplicate ``doc_id`` are all written, ordered by text hash. Empty input produces no token
    files. Other columns are ignored.
    """
    if not 0 <= percentile <= 100:
        raise ValueError("The percentile must lie between 0 and 100")
    spark = docs.sparkSession
    folder = create_folder(spark, folder)
    # Rows with equal keys are identical, so any order works. The input partition id lets them span range partitions.
    texts = docs.select(document_key(), "text", spark_partition_id().alias("origin"))
    range_cols = ["key", "origin"]
    partitioned = (
        texts.repartitionByRange(files, *range_cols)
        if files
        else texts.repartitionByRange(*range_cols)
    )
    sorted_docs = partitioned.sortWithinPartitions("key").select("key.doc_id", "text")
    write = partial(
        _write_partition,
        folder,
        spark.sparkContext.broadcast(vocabulary),
        end_id,
        percentile,
    )
    file_stats = map_batches(sorted_docs, write, FILE_SCHEMA)
    file_stats.withColumn(
        "start", sum_preceding("n_tokens", [], ["file"])
    ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: one row per file with its name, sizes, and global token offset (``start``)."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Decode a folder of token files into one row per document.

    The columns are ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids_crc32`` (checksum of the
    token ids as little-endian 32-bit integers), ``file`` and, if ``with_ids`` is set, ``ids``.
    """
    filesystem, path = get_filesystem_and_path(spark, folder)
    read = partial(_read_files, filesystem.makeQualified(path).toString(), with_ids)
    manifest = (
        read_manifest(spark, folder)
        .select("file", "start")
        .repartition(shuffle_partitions(spark))
    )
    schema = (
        "doc_id long, start long, n_tokens long, ids_crc32 long, file string"
        + ", ids array<long>" * with_ids
    )
    return map_batches(manifest, read, schema)


class TokenFile:
    """Random-access reader for an open token file. Reads and decodes only the blocks with the requested ids."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        end = source.size() - TRAILER_DTYPE.itemsize
        trailer = self._read(TRAILER_DTYPE, end, 1)[0] if end >= 0 else None
        if trailer is None or trailer["mark"] != MAGIC_BYTES:
            raise ValueError("This is not a token file, or it is cut short")
        end -= trailer["documents"] * DOCUMENT_DTYPE.itemsize
        self.documents = self._read(DOCUMENT_DTYPE, end, trailer["documents"])
        self.offsets = offsets_of(self.documents["n_tokens"])
        self._block_starts = self._read(
            np.dtype("<i8"), end - 8 * (trailer["blocks"] + 1), trailer["blocks"] + 1
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)`` of this file."""
        if not 0 <= start < stop <= self.offsets[-1]:
            raise IndexError(f"The file has no ids from {start} to {stop}")
        first_block, offset_in_block = divmod(start, pfor.BLOCK_SIZE)
        bounds = self._block_starts[first_block : math.ceil(stop / pfor.BLOCK_SIZE) + 1]
        data = self._read(np.dtype("u1"), bounds[0], bounds[-1] - bounds[0])
        return pfor.decode_blocks(data, bounds[:-1] - bounds[0])[
            offset_in_block : offset_in_block + stop - start
        ]

    def _read(self, dtype: np.dtype, offset: int, count: int) -> np.ndarray:
        return np.frombuffer(
            self._source.read_at(count * dtype.itemsize, offset), dtype
        )


def _write_partition(
    folder: str, vocabulary: Broadcast, end_id: int, percentile: float, batches: Batches
) -> Iterator[pa.RecordBatch]:
    slices = slice_text_batches(batches)
    if (first_slice := next(slices, None)) is None:
        return
    encoder = encoder_for(vocabulary.value)
    documents = []
    block_sizes = []

    def encode_batch(batch: pa.RecordBatch) -> np.ndarray:
        ids, counts = encoder.encode_documents(batch["text"], end_id)
        doc_ids = batch["doc_id"]
        has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        documents.append(
            np.rec.fromarrays(
                [doc_ids.fill_null(0).to_numpy(), counts, has_id], dtype=DOCUMENT_DTYPE
            )
        )
        return ids

    file_name = f"tokens-{TaskContext.get().partitionId():08d}.pfor"
    with create_file(f"{folder}/{file_name}") as stream:
        for ids in _align_to_blocks(map(encode_batch, chain([first_slice], slices))):
            data, sizes = pfor.encode_blocks(ids, percentile)
            stream.write(data)
            block_sizes.append(sizes)
        index = offsets_of(np.concatenate(block_sizes)).astype("<i8")
        table = np.concatenate(documents)
        for section in (
            index,
            table,
            np.array((len(index) - 1, len(table), MAGIC_BYTES), TRAILER_DTYPE),
        ):
            stream.write(section.tobytes())
        entry = dict(
            file=file_name,
            n_documents=len(table),
            n_tokens=table["n_tokens"].sum(),
            n_bytes=stream.tell(),
        )
    yield pa.RecordBatch.from_pylist([entry])


def _align_to_blocks(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Rechunk token ids on block boundaries, so only the final chunk can contain a partial block."""
    remainder = np.empty(0, np.uint32)
    for chunk in chunks:
        ids = np.concatenate((remainder, chunk))
        full_blocks, remainder = np.split(ids, [len(ids) - len(ids) % pfor.BLOCK_SIZE])
        if len(full_blocks):
            yield full_blocks
    if len(remainder):
        yield remainder


def _read_files(
    folder: str, with_ids: bool, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder}/{entry['file']}") as source:
            file = TokenFile(source)
            for doc_start, doc_stop in split_by_size(
                file.documents["n_tokens"], _IDS_PER_READ
            ):
                documents, offsets = (
                    file.documents[doc_start:doc_stop],
                    file.offsets[doc_start : doc_stop + 1],
                )
                ids, rel_offsets = (
                    file.ids(offsets[0], offsets[-1]),
                    offsets - offsets[0],
                )
                columns = {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=~documents["has_id"]
                    ),
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids_crc32": [
                        zlib.crc32(ids[start:stop])
                        for start, stop in pairwise(rel_offsets.tolist())
                    ],
                    "file": pa.repeat(entry["file"], len(documents)),
                }
                yield pa.record_batch(
                    columns
                    | (
                        {"ids": to_list_array(ids.astype(np.int64), rel_offsets)}
                        if with_ids
                        else {}
                    )
                )
