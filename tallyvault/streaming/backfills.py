"""Jobs that backfill a streaming sink from a full source table and return its result.

``live`` runs the same sinks continuously on a landing folder.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyvault.functions.columns import format_temporal_columns
from tallyvault.plans.defaults import RUN_TIME
from tallyvault.plans.inputs import open_growing_log, read_master_data
from tallyvault.sources.folders import stores_result
from tallyvault.sources.growing import GrowingTable
from tallyvault.sources.stored import resolve_target_folder
from tallyvault.streaming.changes import (
    BurstSink,
    OperationWindowSink,
    QuickClosureSink,
    ReplicaSink,
    StatusRatioSink,
)
from tallyvault.streaming.history import HistorySink
from tallyvault.streaming.parties import ContactRegisterSink, ModelFeedSink
from tallyvault.streaming.sink import StreamSink


def _backfill_from_change_log(
    sink: type[StreamSink], spark: SparkSession, source: str, target: str | None
) -> DataFrame:
    return sink(spark, resolve_target_folder(spark, target)).backfill(
        open_growing_log(spark, source), "landed_dttm"
    )


def stream_account_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stream the change log into history, calendar and reports, dropping duplicates and keeping late rows."""
    return format_temporal_columns(
        _backfill_from_change_log(HistorySink, spark, source, target), "valid_to_dttm"
    )


def stream_current_accounts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stream the change log into a replica of the account table."""
    return _backfill_from_change_log(ReplicaSink, spark, source, target)


def stream_operation_windows(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stream the change log into counts of operations and late arrivals per ten-minute window."""
    return _backfill_from_change_log(OperationWindowSink, spark, source, target)


def stream_status_ratios(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stream the change log into the status percentage report."""
    return _backfill_from_change_log(StatusRatioSink, spark, source, target)


def stream_change_bursts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stream the change log to find accounts that change faster than the load schedule can version them."""
    return _backfill_from_change_log(BurstSink, spark, source, target)


def stream_quick_closures(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stream the change log into alerts on accounts closed within 24 hours of creation."""
    return _backfill_from_change_log(QuickClosureSink, spark, source, target)


@stores_result
def stream_master_contacts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Stream contact records into a register of each customer's contact values."""
    sink = ContactRegisterSink(
        spark,
        resolve_target_folder(spark, target),
        read_master_data(spark, source, run_time),
    )
    return sink.backfill(
        GrowingTable.raw(spark, source, "counterparty_contact"), "processed_dttm"
    )


def stream_model_feed(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stream the model feed into the counterparty, account and link tables, and summarize their contents."""
    sink = ModelFeedSink(spark, resolve_target_folder(spark, target))
    return sink.backfill(GrowingTable.raw(spark, source, "model_feed"), "line_id")
