"""SCD Type 2 history with validity periods based on load time.

Each delta row becomes a version. An update or delete expires all of the account's versions from earlier
loads. End timestamps can be derived from the versions themselves, so storage is append-only and they are
computed on read.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tallyvault.functions.clock import OPEN_END_TIME, timestamp_literal
from tallyvault.functions.columns import exprs
from tallyvault.operators.delta import (
    HASHED_COLUMNS,
    apply_without_fingerprints,
    with_load_time,
)
from tallyvault.operators.ordered import KeyedOrder, lead_struct
from tallyvault.operators.skew import (
    dictionary_join,
    fits_broadcast,
    flag_possible_matches,
    filter_by_key_decisions,
)
from tallyvault.sources import schemas
from tallyvault.sources.folders import materialize

EXPIRES_VERSIONS = "operation_type IN ('U', 'D')"

STORED_VERSIONS_SCHEMA = schemas.table(
    [field for field in schemas.HISTORY if field.name != "valid_to_dttm"],
    schemas.optional(capture_date=schemas.DATE),
)


def open_versions(delta: DataFrame) -> DataFrame:
    """Convert each delta row to an open version valid from its load time. Deletes become tombstones."""
    return delta.selectExpr(
        "*",
        "load_dttm AS valid_from_dttm",
        f"TIMESTAMP_NTZ '{OPEN_END_TIME}' AS valid_to_dttm",
        "IF(operation_type = 'D', 'Y', NULL) AS deleted_flg",
        "IF(operation_type = 'D', updated_dttm, NULL) AS deleted_dttm",
    )


def latest_expiring_loads(delta: DataFrame) -> DataFrame:
    """Return the latest load that updates or deletes each account."""
    return (
        delta.filter(EXPIRES_VERSIONS)
        .groupBy("id")
        .agg(expr("max(load_dttm) AS ending_load"))
    )


def expire_versions(
    history: DataFrame, expiries: DataFrame, pending: DataFrame | None = None
) -> DataFrame:
    """Expire versions that predate their account's load in ``expiries``, effective one second before that load.

    Already expired versions get a new end timestamp too, so past periods overlap; see ``resolve_overlaps``.
    Earlier ``pending`` expiries are applied first, in the same pass, to the versions flagged ``is_old``.
    """
    when_clauses, temp_cols = "WHEN ending_load > valid_from_dttm THEN ending_load", [
        "ending_load"
    ]
    if pending is not None:
        expiries = materialize(
            expiries.join(
                pending.withColumnRenamed("ending_load", "pending_load"), "id", "full"
            )
        )
        when_clauses += (
            " WHEN is_old AND pending_load > valid_from_dttm THEN pending_load"
        )
        temp_cols += ["pending_load", "is_old"]
    valid_to = expr(
        f"coalesce(CASE {when_clauses} END - INTERVAL 1 SECOND, valid_to_dttm)"
    )

    def apply_expiries(versions: DataFrame) -> DataFrame:
        return (
            dictionary_join(versions, expiries, ["id"])
            .withColumn("valid_to_dttm", valid_to)
            .drop(*temp_cols)
        )

    return (
        apply_expiries(history)
        if fits_broadcast(expiries)
        else apply_without_fingerprints(history, apply_expiries)
    )


def prune_expired_versions(versions: DataFrame, expiries: DataFrame) -> DataFrame:
    """Filter out most expired versions, given ``latest_expiring_loads`` output that covers all the versions.

    An update or delete stays open only in its account's latest expiring load, so the rest can skip the shuffle.
    """
    if fits_broadcast(expiries):
        return versions
    latest_loads = expiries.withColumnRenamed("ending_load", "load_dttm")
    flagged = flag_possible_matches(
        versions, latest_loads, ["id", "load_dttm"], "is_last"
    )
    return flagged.filter(
        f"is_last OR ({EXPIRES_VERSIONS} AND valid_from_dttm <= load_dttm) IS NOT TRUE"
    ).drop("is_last")


def filter_open_versions(versions: DataFrame, expiries: DataFrame) -> DataFrame:
    """Return the versions still open after ``expiries``. If it is too large to broadcast, evaluate on keys only."""
    keys = ["id", "valid_from_dttm"]
    is_open = col("valid_to_dttm") == timestamp_literal(OPEN_END_TIME)
    if fits_broadcast(expiries):
        return expire_versions(versions, expiries).filter(is_open)
    key_validity = expire_versions(
        versions.filter(is_open).select(*keys, "valid_to_dttm"), expiries
    )
    key_decisions = materialize(
        key_validity.select(*keys, is_open.alias("kept")), compact=True
    )
    return filter_by_key_decisions(versions.filter(is_open), key_decisions, keys)


def as_open_history(
    history: DataFrame, delta: DataFrame, pending: DataFrame | None = None
) -> DataFrame:
    """Merge the delta of one or more loads into the history. ``pending`` holds expiries not yet applied to it."""
    new_rows = open_versions(delta).select(*history.columns)
    if pending is not None:
        history = history.withColumn("is_old", lit(True))
        new_rows = new_rows.withColumn("is_old", lit(False))
    return expire_versions(
        history.unionByName(new_rows), latest_expiring_loads(delta), pending
    )


def as_open(versions: DataFrame, *extra_columns: str) -> DataFrame:
    """Project stored versions to the history schema, with every version open."""
    open_rows = versions.withColumn("valid_to_dttm", timestamp_literal(OPEN_END_TIME))
    return open_rows.selectExpr(*schemas.HISTORY.names, *extra_columns)


def with_validity(
    versions: DataFrame, *extra_columns: str, delta: DataFrame | None = None
) -> DataFrame:
    """Derive the history's validity periods from all stored versions, applying an additional ``delta`` if given.

    Expiries are materialized first so that, if they are small enough to broadcast, the wide rows are not shuffled.
    """
    history = as_open(versions, *extra_columns)
    expiries = materialize(latest_expiring_loads(versions))
    return (
        expire_versions(history, expiries)
        if delta is None
        else as_open_history(history, delta, expiries)
    )


def resolve_overlaps(history: DataFrame) -> DataFrame:
    """Deduplicate versions and expire each one second before the next is loaded.

    This leaves one open version per account. A version superseded within the same load has an empty validity period.
    """
    versions = as_open(history)
    order = KeyedOrder(
        versions, ["id"], ["load_dttm", "updated_dttm", "hash", *HASHED_COLUMNS[:-1]]
    )
    deduplicated = apply_without_fingerprints(versions, lambda df: df.distinct())
    with_next = order.scan(deduplicated, next=lead_struct("valid_from_dttm"))
    valid_to = expr("coalesce(next.valid_from_dttm - INTERVAL 1 SECOND, valid_to_dttm)")
    return with_next.withColumn("valid_to_dttm", valid_to).drop("next")


def versions_per_account(history: DataFrame) -> DataFrame:
    """Return each account's version, open version and tombstone counts, and its latest load time."""
    return history.groupBy("id").agg(
        *exprs(
            "count(*) AS version_rows",
            f"count_if(valid_to_dttm = TIMESTAMP_NTZ '{OPEN_END_TIME}') AS open_rows",
            "count_if(deleted_flg = 'Y') AS tombstones",
            "max(load_dttm) AS last_load_dttm",
        )
    )


def build_load_journal(
    stage: DataFrame,
    delta: DataFrame,
    known_ids: DataFrame,
    staged_offset: int = 0,
    loaded_offset: int = 0,
) -> DataFrame:
    """Compute per-load metrics, with running totals that continue from the given offsets.

    An id's first load always inserts new rows, so an id counts as *expired* on any update or delete after its
    first load. Each id's expiring loads are collected into a set in a single shuffle. These sets and the windows
    hold at most one entry per ten-minute load.
    """
    landed_counts = (
        with_load_time(stage).groupBy("load_dttm").agg(expr("count(*) AS landed_rows"))
    )
    loaded_counts = delta.groupBy("load_dttm").agg(expr("count(*) AS new_rows"))
    expired_counts = (
        delta.selectExpr(
            "id",
            "load_dttm",
            f"IF({EXPIRES_VERSIONS}, load_dttm, NULL) AS ending",
            "false AS is_known",
        )
        .union(known_ids.selectExpr("id", "NULL", "NULL", "id IS NOT NULL"))
        .groupBy("id")
        .agg(
            *exprs(
                "min(load_dttm) AS first_load",
                "collect_set(ending) AS endings",
                "bool_or(is_known) AS is_known",
            )
        )
        .selectExpr(
            "explode(IF(is_known, endings, array_remove(endings, first_load))) AS load_dttm"
        )
        .groupBy("load_dttm")
        .agg(expr("count(*) AS expired_ids"))
    )
    load_metrics = landed_counts.join(loaded_counts, "load_dttm", "left").join(
        expired_counts, "load_dttm", "left"
    )
    return load_metrics.selectExpr(
        "load_dttm",
        "landed_rows",
        f"{staged_offset} + sum(landed_rows) OVER (ORDER BY load_dttm) AS staged_rows",
        "coalesce(new_rows, 0) AS new_rows",
        f"{loaded_offset} + sum(coalesce(new_rows, 0)) OVER (ORDER BY load_dttm) AS history_rows",
        "coalesce(expired_ids, 0) AS expired_ids",
    )
