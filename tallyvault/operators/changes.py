"""Change data capture (CDC) operators that derive account state and history from the change log.

A *change* is a distinct log row, ignoring landing time, with a capture time and an operation of I, U or D.
An account's changes are ordered by capture time, then operation (I, U, D), then column values, so results
do not depend on arrival order or duplicate delivery.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tallyvault.functions.clock import OPEN_END_TIME, timestamp_literal
from tallyvault.functions.columns import as_struct
from tallyvault.operators.ordered import KeyedOrder, lead_struct, running_sum
from tallyvault.operators.skew import (
    HotKeys,
    repartition_by_row_count,
    key_hash_sql,
    lookup_join,
)
from tallyvault.sources import schemas
from tallyvault.sources.folders import materialize

IMAGE_COLUMNS = ("status_nm", "create_dttm", "update_dttm")
CHANGE_COLUMNS = schemas.CHANGE.names
CHANGE_ORDER = (
    "updated_dttm",
    "operation_no",
    "update_dttm",
    "status_nm",
    "create_dttm",
)

IS_CHANGE = "updated_dttm IS NOT NULL AND operation_type IS NOT NULL AND operation_type IN ('I', 'U', 'D')"


def filter_valid_changes(log: DataFrame) -> DataFrame:
    """Return the valid log rows, including duplicates, with ``operation_no`` added for ordering."""
    return log.filter(IS_CHANGE).selectExpr(
        "*", "instr('IUD', operation_type) AS operation_no"
    )


def filter_invalid_changes(log: DataFrame) -> DataFrame:
    """Return the invalid log rows with their rejection ``reason``."""
    reason = (
        "IF(updated_dttm IS NULL, 'no_capture_time', 'unknown_operation') AS reason"
    )
    return log.filter(f"NOT ({IS_CHANGE})").selectExpr("*", reason)


def distinct_changes(log: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Return the valid changes, deduplicated.

    If ``rows_per_task`` is set, partitions hold about that many rows and each account's changes are co-located,
    except for hot keys. A later aggregation by account can then reduce them map-side before its own shuffle.
    """
    changes = filter_valid_changes(log).selectExpr(*CHANGE_COLUMNS, "operation_no")
    if rows_per_task is None:
        return changes.distinct()
    hot_keys = HotKeys.find(changes.select("id"))
    is_hot = hot_keys.contain(key_hash_sql(["id"])) if hot_keys else lit(False)
    salted = changes.withColumn("_lot", F.hash("id", when(is_hot, col("updated_dttm"))))
    return (
        repartition_by_row_count(salted, ["_lot"], changes.count(), rows_per_task)
        .distinct()
        .drop("_lot")
    )


def change_order(log: DataFrame) -> KeyedOrder:
    """Return the per-account ordering used to scan ``distinct_changes``."""
    return KeyedOrder(filter_valid_changes(log), ["id"], CHANGE_ORDER)


def last_changes(log: DataFrame, *extras: str) -> DataFrame:
    """Return each account's latest change, including deletes. Among duplicates, keep the greatest ``extras``."""
    latest = F.max(as_struct([*CHANGE_ORDER, "operation_type", *extras])).alias("last")
    columns = [name for name in (*CHANGE_COLUMNS, *extras) if name != "id"]
    return (
        filter_valid_changes(log)
        .groupBy("id")
        .agg(latest)
        .selectExpr("id", *(f"last.{name}" for name in columns))
    )


def state_as_of(log: DataFrame, as_of: datetime) -> DataFrame:
    """Return the accounts that existed at ``as_of``. ``known_then`` flags states that had landed by that time."""
    as_of = timestamp_literal(as_of)
    past = log.filter(col("updated_dttm") <= as_of).withColumn(
        "known_then", col("landed_dttm") <= as_of
    )
    return (
        last_changes(past, "known_then")
        .filter("operation_type != 'D'")
        .drop("operation_type")
    )


def compact_log(log: DataFrame, horizon: datetime) -> DataFrame:
    """Return the smallest log that reproduces all states from ``horizon`` onward: the earliest landed copy
    of every change since then and of each account's last change before it."""
    is_recent = col("updated_dttm") >= timestamp_literal(horizon)
    recent = log.filter(IS_CHANGE).filter(is_recent).groupBy(*CHANGE_COLUMNS)
    older = log.filter(~is_recent).selectExpr(
        "*", "updated_dttm - landed_dttm AS promptness"
    )
    return recent.agg(expr("min(landed_dttm) AS landed_dttm")).unionByName(
        last_changes(older, "promptness", "landed_dttm").drop("promptness")
    )


def build_scd2_history(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history in capture order. Each change is a version valid until the account's next change."""
    return _number_versions(
        distinct_changes(log).selectExpr("*", "1L AS step"), change_order(log)
    )


def merge_scd2_history(history: DataFrame, log: DataFrame) -> DataFrame:
    """Merge new log rows, including late arrivals, into the output of ``build_scd2_history``.

    Only versions that are current or end at or after an account's earliest incoming change are re-sorted and
    renumbered. Numbering resumes from the version number of the first of them.
    """
    incoming = filter_valid_changes(log)
    earliest = incoming.groupBy("id").agg(expr("min(updated_dttm) AS earliest"))
    history = lookup_join(history, earliest, ["id"])
    is_affected = expr(
        "earliest IS NOT NULL AND (is_current OR valid_to_dttm >= earliest)"
    )
    affected = history.filter(is_affected).selectExpr(
        "*",
        "valid_from_dttm AS updated_dttm",
        "IF(valid_from_dttm < earliest, version_no, 1) AS step",
    )
    columns = [*CHANGE_COLUMNS, "operation_no"]
    changes = (
        filter_valid_changes(affected)
        .selectExpr(*columns, "step")
        .union(incoming.selectExpr(*columns, "1L"))
    )
    changes = materialize(changes.distinct())
    renumbered = _number_versions(changes, KeyedOrder(changes, ["id"], CHANGE_ORDER))
    return history.filter(~is_affected).drop("earliest").unionByName(renumbered)


def _number_versions(changes: DataFrame, order: KeyedOrder) -> DataFrame:
    return order.scan(
        changes, version_no=running_sum("step"), next=lead_struct("updated_dttm")
    ).selectExpr(
        "id",
        "version_no",
        *IMAGE_COLUMNS,
        "operation_type",
        "updated_dttm AS valid_from_dttm",
        f"coalesce(next.updated_dttm, TIMESTAMP_NTZ '{OPEN_END_TIME}') AS valid_to_dttm",
        "next IS NULL AS is_current",
        "IF(operation_type = 'D', 'Y', NULL) AS deleted_flg",
    )


def deduplicate_dump(dump: DataFrame) -> DataFrame:
    """Return the most recently updated row for each id, dropping rows with a null id."""
    latest = expr("max(struct(update_dttm, status_nm, create_dttm)) AS newest")
    deduplicated = dump.filter("id IS NOT NULL").groupBy("id").agg(latest)
    return deduplicated.selectExpr("id", *(f"newest.{name}" for name in IMAGE_COLUMNS))


def _join_dump_and_log(dump: DataFrame, log: DataFrame) -> DataFrame:
    """Return each id's latest row images, ``dumped`` and ``logged``, and its last logged ``operation_type``."""
    image = as_struct(IMAGE_COLUMNS)
    dump_images = deduplicate_dump(dump).select("id", image.alias("dumped"))
    return dump_images.join(
        last_changes(log).select("id", "operation_type", image.alias("logged")),
        "id",
        "full",
    )


def apply_changes(dump: DataFrame, log: DataFrame) -> DataFrame:
    """Merge each id's latest change into a dump, returning one row per id in either input.

    ``effect`` is kept, inserted, updated, deleted, or absent (a delete of an id that is not in the dump).
    Filter on ``present`` to get the merged table.
    """
    return _join_dump_and_log(dump, log).selectExpr(
        "id",
        *(f"coalesce(logged, dumped).{name} AS {name}" for name in IMAGE_COLUMNS),
        "IF(logged IS NULL, 'dump', 'log') AS origin",
        "operation_type IS DISTINCT FROM 'D' AS present",
        """CASE WHEN logged IS NULL THEN 'kept'
                WHEN operation_type = 'D' THEN IF(dumped IS NULL, 'absent', 'deleted')
                ELSE IF(dumped IS NULL, 'inserted', 'updated') END AS effect""",
    )


def reconcile(dump: DataFrame, log: DataFrame) -> DataFrame:
    """Return the ids whose state differs between a dump and the log up to the time of the dump."""
    findings = _join_dump_and_log(dump, log).selectExpr(
        "id",
        """CASE WHEN logged IS NULL THEN 'never_logged'
                WHEN operation_type = 'D' THEN IF(dumped IS NULL, NULL, 'deleted_in_log')
                WHEN dumped IS NULL THEN 'missing_in_dump'
                WHEN dumped != logged THEN 'different' END AS finding""",
        "dumped.status_nm AS dump_status",
        "logged.status_nm AS log_status",
    )
    return findings.filter("finding IS NOT NULL")
