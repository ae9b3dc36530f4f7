"""Change log staging and detection of the *delta*: the staged rows that are not yet in history."""

from collections.abc import Callable
from datetime import datetime
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, struct, when, xxhash64

from tallyvault.functions.clock import timestamp_literal, load_mark, slot_number
from tallyvault.functions.columns import exprs
from tallyvault.functions.fingerprint import (
    NULL_TIMESTAMP_SENTINEL,
    pack_fingerprint,
    row_fingerprint,
    unpack_fingerprint,
)
from tallyvault.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    anti_join,
    dictionary_join,
    get_hot_key_threshold,
    lookup_join,
    prefilter_by_keys,
    sparse_join,
)
from tallyvault.session import run_concurrently
from tallyvault.sources import schemas
from tallyvault.sources.folders import materialize, materialize_with_counts

# The columns hashed into a change's fingerprint, in order. The id is excluded.
HASHED_COLUMNS = (
    "status_nm",
    "create_dttm",
    "update_dttm",
    "operation_type",
    "updated_dttm",
)


def stage_changes(log: DataFrame) -> DataFrame:
    """Add each log row's fingerprint as ``hash``."""
    return log.withColumn("hash", row_fingerprint(schemas.CHANGE, HASHED_COLUMNS))


def apply_without_fingerprints(
    rows: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a wide transformation, which must not read ``hash`` or modify the hashed columns.

    Fingerprints don't compress and would make up two thirds of the shuffle size, so they are recomputed afterwards.
    Only those that differ from the recomputed value are shuffled. If a hashed column is missing, all fingerprints
    are shuffled in packed form.
    """
    if "hash" not in rows.columns:
        return transform(rows)
    if not set(HASHED_COLUMNS) <= set(rows.columns):
        return transform(_packed(rows)).withColumn("hash", unpack_fingerprint("hash"))
    recomputed = row_fingerprint(schemas.CHANGE, HASHED_COLUMNS)
    transformed = transform(
        rows.withColumn(
            "hash", when(~col("hash").eqNullSafe(recomputed), struct("hash"))
        )
    )
    return transformed.withColumn(
        "hash", when(isnull("hash"), recomputed).otherwise(col("hash.hash"))
    )


def _packed(rows: DataFrame) -> DataFrame:
    return rows.withColumn("hash", pack_fingerprint("hash"))


def with_load_time(stage: DataFrame) -> DataFrame:
    """Add ``load_dttm``, the first scheduled load to pick up each row, unless the column already exists."""
    return (
        stage
        if "load_dttm" in stage.columns
        else stage.withColumn("load_dttm", load_mark("landed_dttm"))
    )


def _capture_time() -> Column:
    return coalesce("updated_dttm", timestamp_literal(NULL_TIMESTAMP_SENTINEL))


def _hash_determines_capture_time() -> Column:
    """Check that the operation code can't be read as part of the numeric capture time that ends the hash input."""
    return expr("contains('0123456789.-', right(operation_type, 1)) IS NOT TRUE")


def _slots_since_capture(column: str) -> Column:
    """Count ten-minute slots from capture time to ``column``; -1 if the hash doesn't determine the capture time."""
    return when(
        _hash_determines_capture_time(),
        slot_number(column) - slot_number(_capture_time()),
    ).otherwise(-1)


def capture_date() -> Column:
    """Return the capture date if the fingerprint determines it, else null. Lets lookups skip other dates."""
    return when(_hash_determines_capture_time(), _capture_time().cast("date"))


def by_capture_date(rows: DataFrame) -> DataFrame:
    """Add ``capture_date`` and sort by it, so ``prune_by_capture_date`` can skip pages using Parquet statistics."""
    return rows.withColumn("capture_date", capture_date()).sortWithinPartitions(
        "capture_date"
    )


def prune_by_capture_date(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the stored rows that could share a fingerprint with the batch, based on ``capture_date``.

    Even a large batch has few distinct dates, so they are collected into a literal filter that is pushed down to
    tables written with ``by_capture_date``. Only fingerprints with no determinable date are looked up in all dates.
    """
    dates = [row[0] for row in batch.select(capture_date()).distinct().collect()]
    date_column = (
        col("capture_date") if "capture_date" in stored.columns else capture_date()
    )
    is_candidate = date_column.isNull() | date_column.isin(
        exprs(*(f"DATE '{day}'" for day in dates if day))
    )
    if None not in dates or "hash" not in stored.columns:
        return stored.filter(is_candidate)
    undated = materialize(
        stage_changes(batch.filter(capture_date().isNull())).select("hash").distinct()
    )
    return stored.filter(is_candidate).union(
        dictionary_join(stored.filter(~is_candidate), undated, ["hash"], "left_semi")
    )


def detect_new_changes(
    stage: DataFrame,
    history: DataFrame,
    load_time: datetime,
    match: Literal["apart", "pair"] = "apart",
) -> DataFrame:
    """Return the delta for one load: the staged rows not in history, stamped with the load time.

    With ``apart``, id and hash are looked up separately, so a known account's change is treated as already loaded
    if any account has loaded the same fingerprint. With ``pair``, both must match the same history row.
    """
    stage, pruned_history = _packed(stage), _packed(
        prune_by_capture_date(history, stage).filter("hash IS NOT NULL")
    )
    hot_keys = HotKeys.find_in(stage, ["id"], ["hash"], ["id", "hash"])
    if match == "pair":
        delta = anti_join(stage, pruned_history, ["id", "hash"], hot=hot_keys)
    else:
        new_ids = materialize(
            anti_join(stage.select("id").distinct(), history, ["id"], hot=NO_HOT_KEYS)
        )
        delta = sparse_join(
            stage, new_ids.selectExpr("id", "true AS new_id"), ["id"], hot=hot_keys
        )
        known = (
            pruned_history.select("hash")
            .distinct()
            .selectExpr("hash", "true AS known_hash")
        )
        delta = lookup_join(delta, known, ["hash"], hot=hot_keys).filter(
            "id IS NULL OR new_id OR known_hash IS NULL"
        )
    stamped = delta.withColumns(
        {"hash": unpack_fingerprint("hash"), "load_dttm": timestamp_literal(load_time)}
    )
    return stamped.selectExpr(*schemas.DELTA.names)


class _DedupCandidates(NamedTuple):
    certain: DataFrame
    """Rows guaranteed to be in the first load for their fingerprint."""
    doubtful: DataFrame
    """All other rows: the duplicate candidates, which need a fingerprint lookup."""
    rivals: DataFrame
    """All rows that may share a fingerprint with a duplicate candidate."""
    n_doubtful: int


def _find_dedup_candidates(
    rows: DataFrame, known_versions: DataFrame | None = None
) -> _DedupCandidates:
    """Split off the few rows that need a fingerprint lookup, so that only those are shuffled.

    Most rows land in time for the first load after their capture, so no duplicate can have been loaded earlier.
    A row that breaks this assumption, for example by landing before its capture time, adds only the rows with
    the same fingerprint to the candidates.
    """
    timed = rows.withColumns(
        {"lateness": _slots_since_capture("load_dttm") - 1, "captured": _capture_time()}
    )
    known = rows.filter("false") if known_versions is None else known_versions
    known_early = known.filter(_slots_since_capture("load_dttm") < 1).select("hash")
    (late, counts), has_known_early = run_concurrently(
        rows.sparkSession,
        lambda: materialize_with_counts(
            timed.filter("lateness != 0").drop("hash"), early="lateness < 0"
        ),
        lambda: known_versions is not None and not known_early.isEmpty(),
    )
    on_time = timed.filter("lateness = 0")
    captures = late
    late = stage_changes(late).select(timed.columns)

    def find_matches(candidates: DataFrame) -> DataFrame:
        return stage_changes(
            prefilter_by_keys(timed.drop("hash"), candidates, ["captured"])
        )

    if not (counts["early"] or has_known_early):
        return _DedupCandidates(on_time, late, find_matches(captures), counts["rows"])
    early_hashes = materialize(
        late.filter("lateness < 0").select("hash").union(known_early).distinct()
    )
    extra, extra_counts = materialize_with_counts(
        dictionary_join(on_time, early_hashes, ["hash"], "left_semi")
    )
    captures = captures.unionByName(extra.drop("hash"))
    confirmed = dictionary_join(on_time, early_hashes, ["hash"], "left_anti")
    return _DedupCandidates(
        confirmed,
        late.union(extra),
        find_matches(captures),
        counts["rows"] + extra_counts["rows"],
    )


def new_rows(
    stage: DataFrame,
    known_ids: DataFrame | None = None,
    known_versions: DataFrame | None = None,
) -> DataFrame:
    """Return the delta for consecutive loads, equivalent to running ``detect_new_changes`` on each in turn.

    The first load to contain an id or fingerprint always inserts it, so a row is new if and only if its load
    is the first for its id or its hash. ``known_ids`` and ``known_versions`` come from earlier loads.
    The ``recovered`` column is preserved if present.
    """
    rows = with_load_time(stage)
    if known_versions is not None:
        known_versions = prune_by_capture_date(known_versions, stage)
    confirmed, candidates, matches, n_candidates = _find_dedup_candidates(
        rows, known_versions
    )
    hot_keys = NO_HOT_KEYS
    if n_candidates >= get_hot_key_threshold(rows.sparkSession):
        hot_keys = HotKeys.find_in(_packed(candidates), ["id"], ["hash"])
    duplicates = materialize(
        _repeated_fingerprints(candidates, matches, known_versions)
    )
    flagged = sparse_join(_packed(candidates), duplicates, ["hash"], hot=hot_keys).drop(
        "hash"
    )
    first_loads = _first_loads(rows, "id")
    if known_ids is not None:
        first_loads = first_loads.join(
            known_ids.select("id").distinct(), "id", "left_anti"
        )
    is_new = "load_dttm IN (first_id_load, IF(is_known, NULL, coalesce(first_hash_load, load_dttm)))"
    accepted = stage_changes(
        lookup_join(flagged, first_loads, ["id"], hot=hot_keys).filter(is_new)
    )
    columns = [
        name for name in (*schemas.DELTA.names, "recovered") if name in rows.columns
    ]
    return confirmed.selectExpr(*columns).union(accepted.selectExpr(*columns))


def _repeated_fingerprints(
    candidates: DataFrame, matches: DataFrame, known_versions: DataFrame | None
) -> DataFrame:
    """Return the packed fingerprints in ``matches`` that span several loads or are already known. The rest are new."""
    loads = matches.selectExpr("hash", "load_dttm", "false AS is_known")
    if known_versions is not None:
        known, lookup_keys = (
            rows.withColumn("digest", xxhash64("hash"))
            for rows in (known_versions, candidates)
        )
        loads = loads.union(
            prefilter_by_keys(known, lookup_keys, ["digest"]).selectExpr(
                "hash", "NULL", "true"
            )
        )
    aggs = exprs(
        "min(load_dttm) AS first_hash_load",
        "max(load_dttm) AS last_load",
        "bool_or(is_known) AS is_known",
    )
    is_duplicate = "last_load IS NOT NULL AND (is_known OR first_hash_load < last_load)"
    return (
        _packed(loads).groupBy("hash").agg(*aggs).filter(is_duplicate).drop("last_load")
    )


def _first_loads(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(expr(f"min(load_dttm) AS first_{key}_load"))


def find_masked_changes(stage: DataFrame) -> DataFrame:
    """Return the changes that ``new_rows`` never emits, with the account that loaded the same fingerprint first."""
    stage = with_load_time(stage)
    matches = _find_dedup_candidates(stage).rivals
    pairs = materialize(
        matches.groupBy("id", "hash").agg(
            *exprs("min(load_dttm) AS load_dttm", "count(*) AS log_rows")
        )
    )
    hot_keys = HotKeys.find_in(pairs, ["id"], ["hash"])
    first_seen = pairs.groupBy("hash").agg(expr("min(struct(load_dttm, id)) AS mask"))
    masked = lookup_join(
        pairs,
        first_seen,
        ["hash"],
        "inner",
        hot=hot_keys,
        condition="load_dttm > mask.load_dttm",
    )
    dropped = lookup_join(
        masked, _first_loads(stage, "id"), ["id"], "inner", hot=hot_keys
    ).filter("load_dttm > first_id_load")
    return dropped.selectExpr(
        "id", "hash", "load_dttm", "log_rows", "mask.id AS masked_by_id"
    )
