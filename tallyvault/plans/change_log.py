"""Jobs that process the change log in capture order: SCD2 history, point-in-time state, compaction and activity."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from tallyvault.functions.clock import timestamp_literal, microsecond_text
from tallyvault.operators import activity, changes
from tallyvault.plans.defaults import DUMP_TIME, OUTAGE_TIME, YEAR_START
from tallyvault.plans.inputs import read_log
from tallyvault.session import run_concurrently
from tallyvault.sources import schemas
from tallyvault.sources.folders import stores_result
from tallyvault.sources.stored import SnapshotTable, publish, resolve_target_folder

COMPACTED_LOG_SCHEMA = schemas.table(
    schemas.CHANGE_LOG, schemas.required(change_date=schemas.DATE)
)


def quarantine_skipped_rows(log_df: DataFrame, target: str) -> DataFrame:
    """Write invalid change log rows to quarantine, each with its rejection reason."""
    return publish(changes.filter_invalid_changes(log_df), target, "set_aside/log_rows")


@stores_result
def strict_account_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    initial_load: datetime = DUMP_TIME,
) -> DataFrame:
    """Build a non-overlapping SCD2 history: write the initial load, then merge later rows in capture order."""
    log_df, target = read_log(spark, source), resolve_target_folder(spark, target)
    is_initial = col("landed_dttm") < timestamp_literal(initial_load)
    history_df, _ = run_concurrently(
        spark,
        lambda: publish(
            changes.build_scd2_history(log_df.filter(is_initial)),
            target,
            "strict_history",
        ),
        lambda: quarantine_skipped_rows(log_df, target),
    )
    history_df = publish(
        changes.merge_scd2_history(history_df, log_df.filter(~is_initial)),
        target,
        "strict_history",
    )
    return history_df.withColumn("valid_to_dttm", microsecond_text("valid_to_dttm"))


def account_state_as_of(
    spark: SparkSession, source: str, as_of: datetime = OUTAGE_TIME
) -> DataFrame:
    """Reconstruct account states at ``as_of``, flagging whether each state had been ingested by then."""
    return changes.state_as_of(read_log(spark, source), as_of)


@stores_result
def compact_change_log(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    horizon: datetime = YEAR_START,
) -> DataFrame:
    """Write a date-partitioned copy of the log, dropping duplicates and changes superseded before ``horizon``."""
    log_df, target = read_log(spark, source), resolve_target_folder(spark, target)
    compacted_df = changes.compact_log(log_df, horizon).withColumn(
        "change_date", to_date("updated_dttm")
    )
    table = SnapshotTable(
        spark,
        f"{target}/compacted_log",
        COMPACTED_LOG_SCHEMA,
        partition_by=["change_date"],
    )
    # Rebalancing keeps the file count per day low and, unlike a repartition, still splits skewed partitions.
    written_df, _ = run_concurrently(
        spark,
        lambda: table.replace(compacted_df.hint("rebalance", "change_date")),
        lambda: quarantine_skipped_rows(log_df, target),
    )
    return written_df


def daily_activity_report(spark: SparkSession, source: str) -> DataFrame:
    """Count changes by event date, with a seven-day moving average."""
    return activity.daily_activity(read_log(spark, source))


def status_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Compute the frequency and mean elapsed time of each account status transition."""
    return activity.status_transitions(read_log(spark, source))


def status_spells(spark: SparkSession, source: str) -> DataFrame:
    """Return the contiguous periods each account spent in a single status."""
    return activity.status_periods(read_log(spark, source))


def daily_status_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count accounts by status at the end of each day."""
    return activity.daily_status_counts(read_log(spark, source))


def reopened_accounts_in_order(spark: SparkSession, source: str) -> DataFrame:
    """Find accounts that were reopened after being closed."""
    return activity.find_reopened_accounts(read_log(spark, source))


def account_cohort_closures(spark: SparkSession, source: str) -> DataFrame:
    """Count cumulative closed or deleted accounts for each weekly cohort of new accounts, by age in weeks."""
    return activity.cohort_closures(read_log(spark, source))
