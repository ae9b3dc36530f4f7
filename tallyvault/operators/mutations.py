"""Inserts, updates and deletes on the operational account table, and the resulting CDC records.

Parquet cannot be modified in place, so each operation returns the new state of the table.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    expr,
    lit,
    md5,
    substring,
    when,
)

from tallyvault.functions.clock import timestamp_literal
from tallyvault.functions.columns import as_struct, quoted
from tallyvault.operators.ordered import KeyedOrder, position
from tallyvault.operators.skew import HotKeys, anti_join, lookup_join, semi_join
from tallyvault.sources import schemas
from tallyvault.sources.folders import materialize

NEW_STATUS = "opened"
UPDATABLE_CONDITION = "status_nm != 'closed'"


def get_next_key(table: DataFrame, key: str = "id") -> DataFrame:
    """Return a single row with ``next_key``: the maximum key plus one, or 1 if there are no keys."""
    return table.selectExpr(f"coalesce(max({quoted(key)}) + 1, 1) AS next_key")


def insert_with_keys(
    table: DataFrame, new_rows: DataFrame, order_by: Sequence[str], as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    """Insert an account for each new row, assigning consecutive ids in ``order_by`` order.

    Returns the updated table, including any extra columns from ``new_rows``, and the inserted accounts. Rows are
    numbered per range partition rather than in a single task, and only once, so both results have the same ids.
    """
    new_rows = materialize(new_rows)
    numbered = KeyedOrder(new_rows, [], order_by).scan(new_rows, id=position())
    new_values = {
        "id": col("id") - 1 + get_next_key(table).scalar(),
        "status_nm": lit(NEW_STATUS),
        "create_dttm": timestamp_literal(as_of),
        "update_dttm": timestamp_literal(as_of),
    }
    inserted = materialize(numbered.withColumns(new_values))
    return table.unionByName(inserted, allowMissingColumns=True), inserted


def update_by_keys(
    table: DataFrame,
    updates: DataFrame,
    as_of: datetime,
    condition: str = UPDATABLE_CONDITION,
) -> DataFrame:
    """Apply the requested ``status_nm`` to accounts, skipping those where the SQL ``condition`` is false or null.

    If an id has multiple updates, the maximum status is used. ``touched`` flags the updated rows.
    """
    deduplicated_updates = updates.groupBy("id").agg(
        expr("max(status_nm) AS requested_status")
    )
    joined = lookup_join(table, deduplicated_updates, ["id"], condition=condition)
    is_updated = expr("requested_status IS NOT NULL")
    return joined.withColumns(
        {
            "status_nm": coalesce("requested_status", "status_nm"),
            "update_dttm": when(is_updated, timestamp_literal(as_of)).otherwise(
                col("update_dttm")
            ),
            "touched": is_updated,
        }
    ).drop("requested_status")


def delete_by_keys(table: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete rows matching ``keys`` and return the remaining rows and the deleted rows."""
    hot_keys = HotKeys.find(table.select(*keys.columns))
    return anti_join(table, keys, keys.columns, hot=hot_keys), semi_join(
        table, keys, keys.columns, hot=hot_keys
    )


def to_change_records(
    row_images: DataFrame, operation: str, as_of: datetime
) -> DataFrame:
    """Convert account rows to change log records for ``operation``, with ``as_of`` as the capture and landing time."""
    cdc_metadata = {
        "operation_type": lit(operation),
        "updated_dttm": timestamp_literal(as_of),
        "landed_dttm": timestamp_literal(as_of),
    }
    return row_images.withColumns(cdc_metadata).selectExpr(*schemas.CHANGE_LOG.names)


def capture_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str], as_of: datetime
) -> DataFrame:
    """Diff two snapshots with unique keys into net changes: I and U carry the after image, D the before image."""
    value_cols = [name for name in before.columns if name not in keys]
    row_image = as_struct(value_cols)
    joined = before.select(*keys, row_image.alias("old")).join(
        after.select(*keys, row_image.alias("new")), list(keys), "full"
    )
    changed = joined.filter("old IS DISTINCT FROM new").selectExpr(
        *map(quoted, keys),
        *(f"coalesce(new, old).{name} AS {name}" for name in map(quoted, value_cols)),
        "CASE WHEN old IS NULL THEN 'I' WHEN new IS NULL THEN 'D' ELSE 'U' END AS operation_type",
    )
    return changed.withColumn("updated_dttm", timestamp_literal(as_of))


def sample_keys(
    table: DataFrame, key: str, fraction: float, seed: str, where: str = "true"
) -> DataFrame:
    """Sample a fraction of the distinct keys that have a row matching the SQL condition ``where``.

    Sampling uses a hash of the seed and key, so it is deterministic and each key is selected independently.
    """
    digest = md5(concat(lit(f"{seed}:"), col(key).cast("string")))
    hash_value = conv(substring(digest, 1, 12), 16, 10).cast("bigint")
    return (
        table.filter(where)
        .select(key)
        .filter(hash_value < int(fraction * 16**12))
        .distinct()
    )
