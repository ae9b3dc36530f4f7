"""Select the change log rows that a scheduled run needs to ingest.

Each row is assigned to the load at the first ten-minute boundary after its ``landed_dttm``. With a slow writer, a row
may become visible only after that load has run. Such a late-arriving row is flagged as ``recovered`` and assigned to
the first load after the last run that missed it.

To detect late arrivals without rescanning the log, each run checkpoints the files it has seen and which of them
contain rows that were not yet due. The next run reads only those files and any new ones. If files were rewritten or
deleted, or the log is a plain DataFrame, its overdue rows are compared with those already staged.
"""

from collections.abc import Callable
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from tallyvault.functions.clock import (
    LOAD_INTERVAL_MINUTES,
    timestamp_literal,
    latest_scheduled_load,
    load_mark,
)
from tallyvault.plans.defaults import END_OF_LOG
from tallyvault.sources import schemas
from tallyvault.sources.folders import exists, materialize, read_bytes, write_bytes
from tallyvault.sources.growing import GrowingTable
from tallyvault.sources.stored import AppendTable

LogSource = GrowingTable | DataFrame

LOAD_INTERVAL = timedelta(minutes=LOAD_INTERVAL_MINUTES)


class PendingBatch(NamedTuple):
    rows: DataFrame
    """The change log columns, plus each row's ``load_dttm`` and ``recovered`` flag."""
    note: dict
    """Checkpoint that must be stored with the batch's part so the next run can resume from it."""


def get_pending_batch(
    log: LogSource,
    sink: AppendTable,
    run_time: datetime,
    read_staged: Callable[[], DataFrame] | None = None,
) -> PendingBatch | None:
    """Return the rows due at ``run_time`` that ``sink`` has not yet ingested, or None if there are none.

    ``read_staged`` returns the log rows ingested so far. Without it, rows from a rewritten file are returned again.
    """
    checkpoint, cutoff = sink.note(sink.latest()), latest_scheduled_load(run_time)
    watermark = (
        datetime.fromisoformat(checkpoint["until"]) if checkpoint else datetime.min
    )
    last_run = max(watermark, _read_last_idle_run(sink))
    if cutoff <= last_run:
        return None

    files, df = _read_unprocessed_rows(log, checkpoint, watermark)
    file_stats = (
        df.groupBy("file")
        .agg(F.min("landed_dttm").alias("first"), F.max("landed_dttm").alias("last"))
        .collect()
    )
    earliest = min((stats.first for stats in file_stats), default=cutoff)
    df = df.filter(_landed_before(cutoff)).drop("file")
    is_idle = earliest >= cutoff

    is_append_only = bool(checkpoint.get("files")) and files.keys() >= set(
        checkpoint["files"]
    )
    if read_staged and earliest < watermark and not is_append_only:
        full_log = log.read(files.values()) if isinstance(log, GrowingTable) else log
        is_overdue = _landed_before(watermark) & ~_landed_before(earliest)
        late_rows = (
            full_log.filter(is_overdue)
            .select(df.columns)
            .exceptAll(read_staged().filter(is_overdue).select(df.columns))
        )
        df = df.filter(~_landed_before(watermark)).union(materialize(late_rows))
        is_idle = df.isEmpty()
    if is_idle:
        if run_time != END_OF_LOG:
            write_bytes(
                sink.spark, _idle_marker_path(sink), cutoff.isoformat().encode()
            )
        return None

    if run_time == END_OF_LOG:
        cutoff = (
            latest_scheduled_load(max(last_run, *(stats.last for stats in file_stats)))
            + LOAD_INTERVAL
        )
    load_dttm = greatest(
        load_mark("landed_dttm"), timestamp_literal(last_run + LOAD_INTERVAL)
    )
    unfinished_files = [stats.file for stats in file_stats if stats.last >= cutoff]
    return PendingBatch(
        df.withColumns({"load_dttm": load_dttm, "recovered": _landed_before(last_run)}),
        {
            "until": cutoff.isoformat(),
            "files": sorted(files),
            "unfinished": unfinished_files,
        },
    )


def _read_unprocessed_rows(
    log: LogSource, checkpoint: dict, watermark: datetime
) -> tuple[dict[int, str], DataFrame]:
    """Return the log's files and the rows that may not have been ingested yet, each tagged with its ``file``."""
    if isinstance(log, DataFrame):
        return {}, log.selectExpr(*schemas.CHANGE_LOG.names, "0L AS file")
    files = log.files()
    unprocessed = log.read(map(files.get, files.keys() - checkpoint.get("files", ())))
    if unfinished_files := files.keys() & checkpoint.get("unfinished", ()):
        unprocessed = unprocessed.union(
            log.read(map(files.get, unfinished_files)).filter(
                ~_landed_before(watermark)
            )
        )
    return files, unprocessed


def _landed_before(cutoff: datetime) -> Column:
    return col("landed_dttm") < timestamp_literal(cutoff)


def _idle_marker_path(sink: AppendTable) -> str:
    return f"{sink.path}/_last_idle_run"


def _read_last_idle_run(sink: AppendTable) -> datetime:
    """Return the cutoff of the last idle run. Such a run writes no part, but its loads still count as complete."""
    text = (
        read_bytes(sink.spark, _idle_marker_path(sink)).decode()
        if exists(sink.spark, _idle_marker_path(sink))
        else ""
    )
    return datetime.fromisoformat(text) if text else datetime.min
