"""Tests for streaming sinks with out-of-order data, retried batches, failures and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyvault.functions.columns import format_temporal_columns
from tallyvault.operators import reports
from tallyvault.operators.calendar import date_dimension
from tallyvault.plans.defaults import RUN_TIME
from tallyvault.plans.inputs import (
    open_growing_log,
    read_contacts,
    read_log,
    read_master_data,
)
from tallyvault.plans.phone_mart import contact_drop_reasons
from tallyvault.sources import schemas
from tallyvault.sources.raw import read_raw_table
from tallyvault.streaming import backfills, backfills_sql, changes, live
from tallyvault.streaming.history import HistorySink
from tallyvault.streaming.parties import ContactRegisterSink, ModelFeedSink
from tallyvault.streaming.sink import read_stream
from tests.build import create_dataframe, time
from tests.compare import assert_matches_sql, assert_same_rows


def merge_random_batches(sink, df):
    """Merge a DataFrame into a sink in three random batches, replaying the second to simulate a retry."""
    rows = df.collect()
    random.Random(1).shuffle(rows)
    for batch_number in (1, 2, 2, 3):
        sink.merge(
            create_dataframe(sink.spark, rows[batch_number - 1 :: 3], df.schema),
            batch_number,
        )
    return sink.read()


@pytest.mark.parametrize(
    ("sink", "sql"),
    [
        ("replica", backfills_sql.REPLICA_SQL),
        ("windows", backfills_sql.OPERATION_WINDOWS_SQL),
        ("ratios", backfills_sql.DISTINCT_ROW_RATIOS_SQL),
        ("bursts", backfills_sql.CHANGE_BURSTS_SQL),
        ("closures", backfills_sql.QUICK_CLOSURES_SQL),
    ],
    ids=["replica", "windows", "ratios", "bursts", "closures"],
)
def test_sinks_are_order_independent_and_idempotent(
    spark, awkward_source, target, sink, sql
):
    result_df = merge_random_batches(
        live.LOG_SINKS[sink](spark, target), read_log(spark, awkward_source)
    )
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, sql, awkward_source)


@pytest.mark.parametrize("in_order", [True, False])
def test_reports_stay_consistent_with_history(spark, awkward_source, target, in_order):
    sink = HistorySink(spark, target)
    log = read_log(spark, awkward_source)
    log_table = open_growing_log(spark, awkward_source)
    history_df = (
        sink.backfill(log_table, "landed_dttm")
        if in_order
        else merge_random_batches(sink, log)
    )
    assert_matches_sql(
        format_temporal_columns(history_df, "valid_to_dttm"),
        backfills_sql.STREAMED_HISTORY_SQL,
        awkward_source,
    )
    assert_same_rows(
        sink.reports.calendar.read(), date_dimension(history_df, "create_dttm")
    )
    assert_same_rows(
        sink.reports.daily.read(),
        reports.build_daily_operations(reports.day_tally(history_df)),
    )
    assert_same_rows(
        sink.reports.totals.read(),
        reports.compute_operation_totals(reports.day_tally(history_df)),
    )
    assert_same_rows(
        sink.reports.ratios.read(),
        reports.compute_status_ratios(reports.account_tally(history_df)),
    )
    assert_same_rows(
        sink.reports.current.read().union(sink.reports.set_aside.read()),
        reports.get_current_records(history_df),
    )


def test_unmatched_contacts_are_quarantined(spark, awkward_source, target):
    sink = ContactRegisterSink(
        spark, target, read_master_data(spark, awkward_source, RUN_TIME)
    )
    register_df = merge_random_batches(sink, read_contacts(spark, awkward_source))
    assert_matches_sql(register_df, backfills_sql.CONTACT_REGISTER_SQL, awkward_source)
    drop_reasons = (
        contact_drop_reasons(spark, awkward_source)
        .filter("outcome != 'kept'")
        .collect()
    )
    assert sink.set_aside.read().count() == sum(
        row.contact_rows for row in drop_reasons
    )


def test_feed_lines_are_stored_once(spark, awkward_source, target):
    stored_df = merge_random_batches(
        ModelFeedSink(spark, target),
        read_raw_table(spark, awkward_source, "model_feed"),
    )
    assert_matches_sql(stored_df, backfills_sql.MODEL_FEED_SUMMARY_SQL, awkward_source)


def test_failed_stream_resumes_and_late_change_merges_two_bursts(
    spark, tmp_path, target, monkeypatch
):
    input_dir = str(Path(tmp_path, "inbox"))

    def append_changes(*event_times):
        rows = [
            (1, "opened", None, None, "U", time(f"2025-01-01T{event_time}"), RUN_TIME)
            for event_time in event_times
        ]
        create_dataframe(spark, rows, schemas.CHANGE_LOG).write.mode("append").parquet(
            input_dir
        )

    def raise_storage_error(df, batch_number):
        raise OSError("storage is gone")

    append_changes("10:00", "10:10", "10:30", "10:35")
    assert live.follow_change_log(spark, input_dir, target, "bursts").count() == 2

    append_changes("10:20", "10:00")
    failing_sink = changes.BurstSink(spark, target)
    monkeypatch.setattr(failing_sink.runs, "upsert", raise_storage_error)
    with pytest.raises(StreamingQueryException, match="storage is gone"):
        failing_sink.follow(input_dir, schemas.CHANGE_LOG)

    expected = [(1, time("2025-01-01T10:00"), time("2025-01-01T10:35"), 5)]
    assert_same_rows(
        live.follow_change_log(spark, input_dir, target, "bursts"), expected
    )


def test_continuous_stream_processes_backlog_and_stays_active(
    spark, awkward_source, tmp_path, target
):
    input_dir = str(tmp_path / "inbox")
    sink = changes.ReplicaSink(spark, target)
    read_log(spark, awkward_source).write.parquet(input_dir)
    query = sink.start(
        read_stream(spark, input_dir, schemas.CHANGE_LOG), continuously=True
    )
    try:
        while not query.lastProgress:
            query.awaitTermination(1)
        assert query.isActive
    finally:
        query.stop()
    assert_matches_sql(sink.read(), backfills_sql.REPLICA_SQL, awkward_source)


def test_contacts_and_feed_lines_are_streamed_from_input_dirs(
    spark, awkward_source, tmp_path, target
):
    contacts_dir = str(tmp_path / "contacts")
    feed_dir = str(tmp_path / "lines")
    read_contacts(spark, awkward_source).write.parquet(contacts_dir)
    read_raw_table(spark, awkward_source, "model_feed").write.parquet(feed_dir)
    register_df = live.follow_contacts(
        spark, awkward_source, contacts_dir, f"{target}/register", RUN_TIME
    )
    stored_df = live.follow_model_feed(spark, feed_dir, f"{target}/model")
    assert_matches_sql(register_df, backfills_sql.CONTACT_REGISTER_SQL, awkward_source)
    assert_matches_sql(stored_df, backfills_sql.MODEL_FEED_SUMMARY_SQL, awkward_source)


def test_backfill_is_idempotent(spark, awkward_source, target):
    backfills.stream_current_accounts(spark, awkward_source, target)
    replica_df = backfills.stream_current_accounts(spark, awkward_source, target)
    assert_matches_sql(replica_df, backfills_sql.REPLICA_SQL, awkward_source)
    assert changes.ReplicaSink(spark, target).set_aside.latest() == 3


def test_resumed_backfill_loses_no_rows_when_splits_change_or_source_grows(
    spark, awkward_source, tmp_path, target, monkeypatch
):
    source = str(tmp_path)
    log = read_log(spark, awkward_source)
    log.filter("id % 2 = 0").repartition(12).write.parquet(
        f"{source}/account_data_changes.parquet"
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(changes.OperationWindowSink, "merge", lambda *_: 1 / 0)
        backfills.stream_operation_windows(spark, source, target)

    new_session = spark.newSession()
    new_session.conf.set("spark.sql.files.minPartitionNum", "12")
    resumed_df = backfills.stream_operation_windows(new_session, source, target)
    assert_matches_sql(resumed_df, backfills_sql.OPERATION_WINDOWS_SQL, source)

    log.filter("id % 2 != 0").write.mode("append").parquet(
        f"{source}/account_data_changes.parquet"
    )
    after_append_df = backfills.stream_operation_windows(spark, source, target)
    assert_matches_sql(
        after_append_df, backfills_sql.OPERATION_WINDOWS_SQL, awkward_source
    )
