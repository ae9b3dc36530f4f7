"""Operations on versioned (SCD Type 2) tables, which have one row per key and validity period."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tallyvault.functions.clock import OPEN_END_DATE, timestamp_literal, run_timestamp
from tallyvault.functions.columns import as_struct, quoted

START = "effective_from_date"
END = "effective_to_date"


def business_day(as_of: date | datetime) -> date:
    """Return the business date for ``as_of``. A timestamp at exactly midnight maps to the previous day."""
    return (
        (run_timestamp(as_of) - timedelta(microseconds=1)).date()
        if isinstance(as_of, datetime)
        else as_of
    )


def is_valid_at(
    as_of: date | datetime, start_col: str = START, end_col: str = END
) -> Column:
    """Return a predicate for rows whose validity period contains ``as_of``. Null dates never match."""
    date_literal = f"DATE '{business_day(as_of)}'"
    return expr(
        f"{quoted(start_col)} <= {date_literal} AND {date_literal} < {quoted(end_col)}"
    )


def filter_valid_at(
    df: DataFrame, as_of: date | datetime, start_col: str = START, end_col: str = END
) -> DataFrame:
    """Return all rows valid at ``as_of``, without deduplicating by key."""
    return df.filter(is_valid_at(as_of, start_col, end_col))


def get_precedence_columns(columns: Sequence[str], keys: Sequence[str]) -> list[str]:
    """Return the columns used to rank versions of the same key. Higher values take precedence."""
    leading_cols = [START, "processed_dttm"]
    return leading_cols + [
        name for name in columns if name not in (*keys, *leading_cols)
    ]


def deduplicate_by_precedence(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the highest-precedence version of each key, using an aggregation to avoid skew from hot keys."""
    deduplicated_df = df.groupBy(*keys).agg(
        F.max(as_struct(get_precedence_columns(df.columns, keys))).alias("version")
    )
    return deduplicated_df.select(*keys, "version.*")


def get_live_versions(
    df: DataFrame, keys: Sequence[str], as_of: date | datetime
) -> DataFrame:
    """Return each key's highest-precedence version valid at ``as_of``, unless that version is a soft delete."""
    return deduplicate_by_precedence(filter_valid_at(df, as_of), keys).filter(
        "NOT deleted_flg"
    )


def to_ranked_periods(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert versions to the schema that ``periods`` expects, packing non-key columns into a ``value`` struct."""
    value_struct = as_struct(get_precedence_columns(df.columns, keys)).alias("value")
    return df.select(
        *keys, col(START).alias("start_date"), col(END).alias("end_date"), value_struct
    )


def add_audit_columns(df: DataFrame, load_time: datetime, user: str) -> DataFrame:
    """Add audit columns and an open-ended validity period starting on the load date."""
    validity_cols = {
        START: lit(run_timestamp(load_time).date()),
        END: lit(OPEN_END_DATE),
    }
    audit_cols = {
        "user_name": lit(user),
        "deleted_flg": lit(False),
        "processed_dttm": timestamp_literal(load_time),
    }
    return df.withColumns(validity_cols | audit_cols)


def refresh_versions(
    existing_df: DataFrame,
    snapshot_df: DataFrame,
    key: str,
    load_time: datetime,
    user: str,
) -> DataFrame:
    """Apply a full snapshot with one row per key and return the complete version history.

    New and changed keys get an open version. Keys missing from the snapshot get an open soft-delete version with
    their previous values. In both cases the previous version is closed on the load date, or replaced if it started
    on that date. All other keys are unchanged.
    """
    value_struct = as_struct(snapshot_df.drop(key).columns)
    is_open = col(END) == lit(OPEN_END_DATE)
    live_df = existing_df.filter(is_open & ~col("deleted_flg")).select(
        key, value_struct.alias("old")
    )
    changed_df = live_df.join(
        snapshot_df.select(key, value_struct.alias("new")), key, "full"
    ).filter("old IS DISTINCT FROM new")
    row_images_df = changed_df.selectExpr(
        quoted(key), "inline(array(coalesce(new, old)))", "new IS NULL AS vanished"
    )
    new_versions_df = add_audit_columns(row_images_df, load_time, user).withColumn(
        "deleted_flg", col("vanished")
    )
    joined_df = existing_df.join(
        new_versions_df.select(key, col(START).alias("ends_on")), key, "left"
    )
    should_close = is_open & col("ends_on").isNotNull()
    history_df = joined_df.filter(~should_close | (col(START) < col("ends_on")))
    history_df = history_df.withColumn(
        END, when(should_close, col("ends_on")).otherwise(col(END))
    )
    return history_df.select(existing_df.columns).union(
        new_versions_df.select(existing_df.columns)
    )


def merge_versions(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
) -> DataFrame:
    """Upsert versions by key and start date, and make the validity periods of affected keys contiguous.

    Incoming rows override existing rows, and the highest ``sequence_col`` takes precedence among incoming rows.
    ``from_feed`` flags the upserted rows and ``replaces`` flags those that overwrote an existing row. Versions are
    deduplicated by start date before the window, so each window partition has at most one row per calendar day.
    """
    merge_keys = [*keys, START]
    precedence_cols = get_precedence_columns(existing_df.columns, keys)[1:]
    candidates_df = incoming_df.selectExpr(
        *existing_df.columns, sequence_col, "true AS from_feed"
    ).unionByName(
        existing_df.selectExpr("*", "false AS from_feed"), allowMissingColumns=True
    )
    deduplicated_df = candidates_df.groupBy(*merge_keys).agg(
        F.max(as_struct(["from_feed", sequence_col, *precedence_cols])).alias("winner"),
        expr("bool_or(from_feed) AND NOT bool_and(from_feed) AS replaces"),
    )
    partition_clause = f"PARTITION BY {', '.join(map(quoted, keys))}"
    next_start = f"lead({START}) OVER ({partition_clause} ORDER BY {START})"
    end_date = expr(
        f"coalesce(IF(bool_or(from_feed) OVER ({partition_clause}), {next_start}, NULL), {END})"
    )
    merged_df = deduplicated_df.select(*merge_keys, "winner.*", "replaces").withColumn(
        END, end_date
    )
    return merged_df.selectExpr(*existing_df.columns, "from_feed", "replaces")
