"""Write flat token files (raw little-endian ids) and count the tokens in each of their documents.

These files have no index: documents are delimited by the end-of-document id. Each file is therefore split into
byte blocks that tasks scan for that id independently, and a prefix scan recovers the start offset of documents
that cross a block boundary.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyvault.functions.columns import exprs
from tallyvault.llm.prefix import preceding_rows_window, sum_preceding
from tallyvault.llm.storage import create_file, create_folder, open_file
from tallyvault.llm.tasks import (
    Batches,
    map_batches,
    shuffle_partitions,
    slice_text_batches,
)
from tallyvault.llm.tokenizing import Vocabulary, encoder_for
from tallyvault.sources.folders import materialize

BLOCK_BYTES = 8 << 20


def count_tokens(
    spark: SparkSession,
    folder: str,
    end_id: int,
    id_bytes: int = 2,
    block_bytes: int = BLOCK_BYTES,
    pattern: str = "*.bin",
) -> DataFrame:
    """Return one row per document in ``folder``: ``file``, ``ordinal``, ``start``, ``n_tokens``, ``terminated``.

    ``ordinal`` is the document's index in its file, ``start`` is its token offset, and ``n_tokens`` includes the
    end id. A document may span any number of blocks; an empty one consists of just its end id. Ids after a file's
    last delimiter form a document with ``terminated`` set to false. Empty files and folders produce no rows, and a
    file truncated in the middle of an id fails the job.
    """
    if (
        id_bytes not in (1, 2, 4, 8)
        or not 0 <= end_id < 256**id_bytes
        or block_bytes < id_bytes
    ):
        raise ValueError(
            "Ids take 1, 2, 4 or 8 bytes, the end id must fit in them, and a block must hold one"
        )
    block_ids = block_bytes // id_bytes
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(folder)
        .filter("length > 0")
    )
    blocks = files.selectExpr(
        "path",
        f"explode(sequence(0L, (length - 1) DIV {block_ids * id_bytes})) AS block",
    )
    doc_ends = materialize(
        map_batches(
            blocks.repartition(shuffle_partitions(spark)),
            partial(_find_document_ends, end_id, id_bytes, block_ids),
            "path string, block long, rank long, start long, stop long, terminated boolean",
        )
    )
    block_stats = doc_ends.groupBy("path", "block").agg(
        *exprs("count(*) AS documents", "max(stop) AS stop")
    )
    offsets = block_stats.select(
        "path",
        "block",
        sum_preceding("documents", ["path"], ["block"]).alias("documents_before"),
        F.max("stop")
        .over(preceding_rows_window(["path"], ["block"]))
        .alias("stop_before"),
    )
    doc_spans = doc_ends.join(offsets, ["path", "block"]).withColumn(
        "start", expr("coalesce(start, stop_before, 0)")
    )
    return doc_spans.selectExpr(
        "substring_index(path, '/', -1) AS file",
        "documents_before + rank AS ordinal",
        "start",
        "stop - start AS n_tokens",
        "terminated",
    )


def _find_document_ends(
    end_id: int, id_bytes: int, block_ids: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield the documents that end in each block. The first one's ``start`` is unknown here and is left null."""
    for block in chain.from_iterable(batch.to_pylist() for batch in batches):
        block_start = block["block"] * block_ids
        with open_file(block["path"]) as source:
            total_ids, trailing_bytes = divmod(source.size(), id_bytes)
            if trailing_bytes:
                raise ValueError(
                    f"{block['path']} does not hold a whole number of {id_bytes}-byte ids"
                )
            ids = np.frombuffer(
                source.read_at(block_ids * id_bytes, block_start * id_bytes),
                f"<u{id_bytes}",
            )
        is_end = ids == end_id
        is_end[-1] |= block_start + len(ids) == total_ids
        end_positions = np.flatnonzero(is_end)
        stops = block_start + end_positions + 1
        ranks = np.arange(len(end_positions))
        yield pa.record_batch(
            {
                "path": pa.repeat(block["path"], len(end_positions)),
                "block": pa.repeat(block["block"], len(end_positions)),
                "rank": ranks,
                "start": pa.array(np.roll(stops, 1), mask=ranks == 0),
                "stop": stops,
                "terminated": ids[end_positions] == end_id,
            }
        )


def write_flat_tokens(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, end_id: int, id_bytes: int = 2
) -> DataFrame:
    """Tokenize whole documents and write one flat file per partition to a new folder, without a shuffle.

    Returns each row's location: ``doc_id``, ``file`` and ``ordinal``. Every row is written regardless of its id, and
    null text is treated as empty. The job fails if a text encodes to ``end_id`` or an id overflows ``id_bytes``.
    """
    spark = docs.sparkSession
    write_partition = partial(
        _write_flat_partition,
        create_folder(spark, folder),
        spark.sparkContext.broadcast(vocabulary),
        end_id,
        id_bytes,
    )
    texts = docs.selectExpr("CAST(doc_id AS BIGINT)", "text")
    return materialize(
        map_batches(texts, write_partition, "doc_id long, file string, ordinal long")
    )


def _write_flat_partition(
    folder: str, vocabulary: Broadcast, end_id: int, id_bytes: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    slices = slice_text_batches(batches)
    if (first_batch := next(slices, None)) is None:
        return
    encoder = encoder_for(vocabulary.value)
    name = f"tokens-{TaskContext.get().partitionId():08d}.bin"
    n_written = 0
    with create_file(f"{folder}/{name}") as stream:
        for batch in chain([first_batch], slices):
            ids, _ = encoder.encode_documents(batch["text"], end_id)
            if (
                np.count_nonzero(ids == end_id) != len(batch)
                or int(ids.max()) >= 256**id_bytes
            ):
                raise ValueError(
                    f"A text encodes to the end id {end_id}, or to an id beyond {id_bytes} bytes"
                )
            stream.write(ids.astype(f"<u{id_bytes}"))
            ordinals = np.arange(n_written, n_written := n_written + len(batch))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "file": pa.repeat(name, len(batch)),
                    "ordinal": ordinals,
                }
            )
