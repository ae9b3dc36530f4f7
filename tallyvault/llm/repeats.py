"""Cross-document passage deduplication using fixed-block anchors.

Each document is indexed as non-overlapping blocks of half the minimum repeat length, so every repeat contains a
complete block of its source. Each step operates on *chunks*: hash partitions of a few megabytes of documents.

1. Probe. Look up every block-sized rolling window in the index.
2. Extend. Extend each hit to the minimum repeat length, trying every left/right split of the additional words,
   and match it to the earliest document with the same extension. Merge extensions that are consecutive in both
   documents into maximal repeats.
3. Verify. The previous steps compare only hashes, so compare each candidate with its source text and remove only
   exact matches.

A chunk emits each distinct anchor or extension once, to its hash bucket. A passage shared by millions of documents
therefore costs one entry per chunk, with no pairwise document comparison. Entries are shuffled as arrays, one row
per source (``sender``) and destination (``address``). Rows with the same id and text hash to the same chunk; if
they would overflow it, the search runs on deduplicated rows and the results are joined back.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from tallyvault.llm.documents import document_key
from tallyvault.llm.tasks import (
    Words,
    to_list_array,
    offsets_of,
    concat_ranges,
    ship_library,
    shuffle_partitions,
)
from tallyvault.operators.skew import lookup_join
from tallyvault.sources.folders import materialize

CHUNK_BYTES = 8 << 20

# Processing a chunk takes seconds, so a Python worker that is idle for this long is considered stalled.
STALLED_SECONDS = 120

_TAG_BITS = 29
_IS_BLOCK, _RECURS = 1, 2
_NULL_ID_SENTINEL = np.iinfo(np.int64).max

_MESSAGE_HEADER_SCHEMA = "address int, sender int"
_TAGS_SCHEMA = f"{_MESSAGE_HEADER_SCHEMA}, tag array<int>"
_EXTENSIONS_SCHEMA = f"{_MESSAGE_HEADER_SCHEMA}, high array<long>, low array<int>, doc_id array<long>, holder array<int>, at array<int>"
_PASSAGE_SCHEMA = "holder int, source_at int, n_words int"
_CANDIDATES_SCHEMA = f"address int, at int, {_PASSAGE_SCHEMA}, passage string"
_SOURCE_PASSAGES_SCHEMA = (
    f"{_PASSAGE_SCHEMA}, standing string, source_id long, source_start int"
)
_REPEAT_TYPE = "struct<start: int, n_words: int, source_id: long, source_start: int>"
_RESULT_SCHEMA = f"doc_id long, text_hash long, n_words long, n_removed long, repeats array<{_REPEAT_TYPE}>, text string"

Entries = dict[str, np.ndarray]


def remove_repeats(
    docs: DataFrame, min_words: int = 13, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Remove passages of at least ``min_words`` consecutive words that also occur in a document with a smaller id.

    For each row, returns ``doc_id``, ``n_words``, ``n_removed``, ``text`` (the remaining words joined by single
    spaces) and ``repeats``. Each repeat has ``start`` and ``n_words``, plus the ``source_id`` and ``source_start`` of
    its earliest occurrence. A repeat ends where the source diverges or an even earlier source matches.

    Words are compared without normalization, against the original input rather than the deduplicated text. Null and
    empty texts have no words, and long texts are not truncated. Rows with the same id are not deduplicated against
    each other, and null ids sort last. Empty input gives an empty result; other columns are ignored.
    ``chunk_bytes`` does not affect the result.
    """
    if min_words < 1:
        raise ValueError("A repeat has at least one word")
    texts = docs.select(document_key(), "text").select("key.*", "text")
    key_cols = ["doc_id", "text_hash"]
    row_bytes = coalesce(octet_length("text"), lit(0)) + 16
    sizes_df = texts.groupBy(key_cols).agg(
        F.sum(row_bytes).alias("total"), F.max(row_bytes).alias("once")
    )
    total_bytes, distinct_bytes, max_dup_bytes = (
        sizes_df.selectExpr("sum(total)", "sum(once)", "max(total - once)")
        .fillna(0)
        .first()
    )
    if max_dup_bytes <= chunk_bytes:
        return _search(texts, min_words, math.ceil(total_bytes / chunk_bytes)).drop(
            "text_hash"
        )
    result_df = materialize(
        _search(
            materialize(texts.distinct()),
            min_words,
            math.ceil(distinct_bytes / chunk_bytes),
        )
    )
    return lookup_join(
        materialize(texts.select(key_cols)),
        result_df,
        key_cols,
        "inner",
        nulls_match=True,
    ).drop("text_hash")


def _search(texts: DataFrame, min_words: int, min_chunks: int) -> DataFrame:
    """Run the probe, extend and verify steps, then remove the verified repeats."""
    spark = texts.sparkSession
    ship_library(spark)
    n_chunks = max(min_chunks, shuffle_partitions(spark))
    chunks = texts.withColumn(
        "chunk", pmod(xxhash64("doc_id", "text"), n_chunks).cast("int")
    ).groupBy("chunk")

    def emit_chunk_probes(chunk: pa.Table) -> pa.Table:
        return _emit_probes(min_words, n_chunks, chunk)

    probes_df = chunks.applyInArrow(emit_chunk_probes, _TAGS_SCHEMA)
    hits_df = _materialize_step(
        probes_df.groupBy("address").applyInArrow(_match_probes, _TAGS_SCHEMA)
    )

    def apply_cogrouped(
        mail: DataFrame, func: Callable[[pa.Table, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        return chunks.cogroup(mail.groupBy("address")).applyInArrow(func, schema)

    extensions_df = apply_cogrouped(
        hits_df, partial(_emit_extensions, min_words, n_chunks), _EXTENSIONS_SCHEMA
    )
    sources_df = extensions_df.groupBy("address").applyInArrow(
        _match_extensions, _EXTENSIONS_SCHEMA
    )
    matches_df = hits_df.unionByName(sources_df, allowMissingColumns=True)
    candidates_df = _materialize_step(
        apply_cogrouped(
            matches_df,
            partial(_build_repeat_candidates, min_words, n_chunks),
            _CANDIDATES_SCHEMA,
        )
    )
    join_keys = ["holder", "source_at", "n_words"]
    requests_df = (
        candidates_df.select(join_keys).distinct().withColumn("address", col("holder"))
    )
    joined_df = lookup_join(
        candidates_df,
        apply_cogrouped(requests_df, _fetch_source_passages, _SOURCE_PASSAGES_SCHEMA),
        join_keys,
        "inner",
    )
    return apply_cogrouped(
        joined_df.filter("passage = standing").drop("passage", "standing"),
        _remove_verified_repeats,
        _RESULT_SCHEMA,
    )


def _materialize_step(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with shuffle cleanup and a worker idle timeout. Existing session settings take precedence.

    Shuffle files are deleted when the step ends, rather than at a later garbage collection. A stalled worker is
    killed so that Spark retries its task instead of hanging.
    """
    conf = df.sparkSession.conf
    defaults = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.execution.pyspark.udf.idleTimeoutSeconds": str(STALLED_SECONDS),
        "spark.sql.execution.pyspark.udf.killOnIdleTimeout": "true",
    }
    unset_keys = defaults.keys() - conf.getAll.keys()
    try:
        for key in unset_keys:
            conf.set(key, defaults[key])
        return materialize(df)
    finally:
        for key in unset_keys:
            conf.unset(key)


class _TokenizedTexts:
    """A chunk's words as a flat array. Rows are sorted so that each word's index (``at``) is stable across steps."""

    def __init__(self, docs: pa.Table):
        self.docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number, self.doc_ids = (
            docs["chunk"][0].as_py(),
            self.docs["doc_id"].fill_null(_NULL_ID_SENTINEL).to_numpy(),
        )
        self.words = Words.split(self.docs["text"].combine_chunks())
        self.owners = self.words.owners()

    def start_in_document(self, at: np.ndarray) -> np.ndarray:
        return (at - self.words.offsets[self.owners[at]]).astype(np.int32)

    def joined(self, at: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words at indices ``at`` into space-separated strings with the word counts given by ``lengths``."""
        return pc.binary_join(
            to_list_array(
                self.words.vocabulary.take(self.words.codes[at]), offsets_of(lengths)
            ),
            " ",
        )


class _Chunk(_TokenizedTexts):
    """A tokenized chunk with an anchor hash for every rolling window that does not cross a document boundary."""

    def __init__(self, docs: pa.Table, min_words: int, buckets: int):
        super().__init__(docs)
        self.min_words = min_words
        self.block = (min_words + 1) // 2
        self.buckets = buckets
        self.places = self.start_in_document(np.arange(len(self.owners)))
        self.remaining = self.words.counts[self.owners] - self.places
        digests = b"".join(map(xxhash.xxh3_128_digest, self.words.distinct()))
        self.word_hashes = [
            half[self.words.codes]
            for half in np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        ]

        self.probes = np.flatnonzero(self.remaining >= self.block)
        hashes = _rolling_hashes(self.word_hashes[0], self.block)[self.probes]
        self.anchors = (
            self._bucket(hashes) << _TAG_BITS
            | hashes.view(np.int64) & (1 << _TAG_BITS) - 1
        )

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.buckets >> 32).view(np.int64)

    def extensions(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, Entries]:
        """Return the chunk offsets, buckets and entries of all extensions of each hit within its document."""
        buckets, hits = _unpack_messages(answers, "tag")
        is_hit = pc.is_in(
            pa.array(self.anchors), pa.array(buckets << _TAG_BITS | hits["tag"])
        )
        hit_starts = self.probes[is_hit.to_numpy(zero_copy_only=False)]
        is_start = np.zeros(len(self.owners), bool)
        for left_offset in range(self.min_words - self.block + 1):
            is_start[
                hit_starts[self.places[hit_starts] >= left_offset] - left_offset
            ] = True
        starts = np.flatnonzero(is_start & (self.remaining >= self.min_words))
        high, low = (
            _rolling_hashes(half, self.min_words)[starts] for half in self.word_hashes
        )
        entries = {
            "high": high.view(np.int64),
            "low": low.astype(np.int32),
            "doc_id": self.doc_ids[self.owners[starts]],
            "holder": np.full(len(starts), self.number, np.int32),
            "at": starts.astype(np.int32),
        }
        return starts, self._bucket(low), entries


def _rolling_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each window of ``width`` words as the sum of its word hashes, weighted by an odd multiplier per offset."""
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + len(hashes)] * np.uint64(
            xxhash.xxh64_intdigest(b"", offset) | 1
        )
    return hashes


def _emit_probes(min_words: int, buckets: int, docs: pa.Table) -> pa.Table:
    """Emit each distinct anchor with two flags: whether it is an indexed block in this chunk, and recurs in it."""
    chunk = _Chunk(docs, min_words, buckets)
    flagged_anchors = np.sort(
        chunk.anchors << 2 | (chunk.places[chunk.probes] % chunk.block == 0) * _IS_BLOCK
    )
    run_starts, run_lengths = _find_key_runs(flagged_anchors >> 2)
    distinct_anchors = (
        flagged_anchors[run_starts + run_lengths - 1] | (run_lengths > 1) * _RECURS
    )
    destinations, tags = np.divmod(distinct_anchors, 1 << _TAG_BITS + 2)
    return _pack_messages(chunk.number, destinations, {"tag": tags.astype(np.int32)})


def _match_probes(mail: pa.Table) -> pa.Table:
    """Return, for each chunk, its anchors that match an indexed block in any chunk and occur more than once."""
    senders, probes = _unpack_messages(mail, "tag")
    tags, senders = np.divmod(
        np.sort(probes["tag"].astype(np.int64) << 32 | senders), 1 << 32
    )
    run_starts, run_lengths = _find_key_runs(tags >> 2)
    flags = np.bitwise_or.reduceat(tags, run_starts)
    is_hit = np.repeat(
        (flags & _IS_BLOCK > 0) & ((run_lengths > 1) | (flags & _RECURS > 0)),
        run_lengths,
    )
    return _pack_messages(
        mail["address"][0].as_py(),
        senders[is_hit],
        {"tag": (tags[is_hit] >> 2).astype(np.int32)},
    )


def _emit_extensions(
    min_words: int, buckets: int, docs: pa.Table, answers: pa.Table
) -> pa.Table:
    """Emit each distinct extension with its earliest position in the chunk."""
    chunk = _Chunk(docs, min_words, buckets)
    _, destinations, entries = chunk.extensions(answers)
    is_first = _earliest_occurrences(entries) == np.arange(len(destinations))
    return _pack_messages(
        chunk.number, destinations[is_first], _take(entries, is_first)
    )


def _match_extensions(mail: pa.Table) -> pa.Table:
    """Send the earliest occurrence of each extension to the chunks that contain only later occurrences."""
    senders, entries = _unpack_messages(mail, "high", "low", "doc_id", "holder", "at")
    earliest = _earliest_occurrences(entries)
    is_later = earliest != np.arange(len(senders))
    return _pack_messages(
        mail["address"][0].as_py(),
        senders[is_later],
        _take(entries, earliest[is_later]),
    )


def _build_repeat_candidates(
    min_words: int, buckets: int, docs: pa.Table, answers: pa.Table
) -> pa.Table:
    """Merge consecutive extensions into one row per candidate repeat, with its text and source position."""
    chunk = _Chunk(docs, min_words, buckets)
    starts, _, local_entries = chunk.extensions(answers)
    _, remote_entries = _unpack_messages(answers, *local_entries)
    all_entries = {
        name: np.concatenate((local_entries[name], remote_entries[name]))
        for name in local_entries
    }
    sources = _take(all_entries, _earliest_occurrences(all_entries)[: len(starts)])
    is_repeat = sources["doc_id"] < local_entries["doc_id"]
    starts = starts[is_repeat]
    sources = _take(sources, is_repeat)

    doc_indices = chunk.owners[starts]
    source_chunks = sources["holder"]
    diagonals = sources["at"] - starts
    run_starts, run_lengths = _find_key_runs(
        starts - np.arange(len(starts)),
        doc_indices,
        sources["doc_id"],
        source_chunks,
        diagonals,
    )
    repeat_starts = starts[run_starts].astype(np.int32)
    lengths = (run_lengths + min_words - 1).astype(np.int32)
    return pa.table(
        {
            "address": np.full(len(repeat_starts), chunk.number, np.int32),
            "at": repeat_starts,
            "holder": source_chunks[run_starts],
            "source_at": sources["at"][run_starts],
            "n_words": lengths,
            "passage": chunk.joined(concat_ranges(repeat_starts, lengths), lengths),
        }
    )


def _fetch_source_passages(docs: pa.Table, wanted: pa.Table) -> pa.Table:
    """Return the text and source document of each requested passage."""
    texts = _TokenizedTexts(docs)
    starts = wanted["source_at"].to_numpy()
    lengths = wanted["n_words"].to_numpy()
    return pa.table(
        {
            "holder": wanted["holder"],
            "source_at": starts,
            "n_words": lengths,
            "standing": texts.joined(concat_ranges(starts, lengths), lengths),
            "source_id": texts.doc_ids[texts.owners[starts]],
            "source_start": texts.start_in_document(starts),
        }
    )


def _remove_verified_repeats(docs: pa.Table, verified: pa.Table) -> pa.Table:
    texts, verified = _TokenizedTexts(docs), verified.sort_by("at")
    spans = {name: verified[name].to_numpy() for name in verified.column_names}
    repeats = pa.StructArray.from_arrays(
        [
            texts.start_in_document(spans["at"]),
            spans["n_words"],
            spans["source_id"],
            spans["source_start"],
        ],
        ["start", "n_words", "source_id", "source_start"],
    )
    keep_mask = np.ones(len(texts.owners), bool)
    keep_mask[concat_ranges(spans["at"], spans["n_words"])] = False
    n_kept = np.diff(offsets_of(keep_mask)[texts.words.offsets])
    return pa.table(
        {
            "doc_id": texts.docs["doc_id"],
            "text_hash": texts.docs["text_hash"],
            "n_words": texts.words.counts,
            "n_removed": texts.words.counts - n_kept,
            "repeats": to_list_array(
                repeats,
                offsets_of(np.bincount(texts.owners[spans["at"]], minlength=len(docs))),
            ),
            "text": texts.joined(np.flatnonzero(keep_mask), n_kept),
        }
    )


def _earliest_occurrences(entries: Entries) -> np.ndarray:
    """For each extension, return the index of the entry with the same hash and the smallest id and position."""
    order = np.lexsort(
        [entries[name] for name in ("at", "holder", "doc_id", "low", "high")]
    )
    run_starts, run_lengths = _find_key_runs(
        entries["high"][order], entries["low"][order]
    )
    earliest = np.empty_like(order)
    earliest[order] = np.repeat(order[run_starts], run_lengths)
    return earliest


def _find_key_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(is_run_start))


def _take(entries: Entries, indexer: np.ndarray) -> Entries:
    return {name: values[indexer] for name, values in entries.items()}


def _pack_messages(sender: int, destinations: np.ndarray, entries: Entries) -> pa.Table:
    """Pack entries into array columns, with one row per destination."""
    order = np.argsort(destinations, kind="stable")
    run_starts, run_lengths = _find_key_runs(destinations[order])
    headers = {
        "address": destinations[order[run_starts]].astype(np.int32),
        "sender": np.full(len(run_starts), sender, np.int32),
    }
    return pa.table(
        headers
        | {
            name: to_list_array(values[order], offsets_of(run_lengths))
            for name, values in entries.items()
        }
    )


def _unpack_messages(mail: pa.Table, *columns: str) -> tuple[np.ndarray, Entries]:
    """Flatten the given array columns and return the sender of each entry along with the entries."""
    lengths = pc.list_value_length(mail[columns[0]]).fill_null(0).to_numpy()
    senders = np.repeat(mail["sender"].to_numpy().astype(np.int64), lengths)
    return senders, {name: pc.list_flatten(mail[name]).to_numpy() for name in columns}
