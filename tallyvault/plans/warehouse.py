"""The scheduled warehouse load: change log, staging, delta, history, then date dimension and reports.

Loads are due every ten minutes. A *run* processes all pending loads and writes one numbered part to
every table. The journal part is written last and acts as the commit marker: readers see only committed
runs, and a restart resumes from the first missing part.

A run reads only the files that contain pending rows, regardless of how old their capture or landing
timestamps are; see ``intake``.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyvault.functions.clock import timestamp_literal, load_mark, run_timestamp
from tallyvault.functions.columns import format_temporal_columns
from tallyvault.operators import delta, history
from tallyvault.operators.calendar import conditional_count_exprs
from tallyvault.operators.skew import repartition_small_scan
from tallyvault.plans.defaults import DUMP_TIME, END_OF_LOG
from tallyvault.plans.inputs import open_growing_log, read_log
from tallyvault.plans.intake import LogSource, get_pending_batch
from tallyvault.plans.reports import Reports
from tallyvault.session import run_concurrently
from tallyvault.sources import schemas
from tallyvault.sources.folders import materialize, stores_result, temporary_steps
from tallyvault.sources.lease import Lease, exclusive_run
from tallyvault.sources.stored import (
    AppendTable,
    SnapshotTable,
    publish,
    resolve_target_folder,
)

logger = logging.getLogger(__name__)

RECOVERED_FIELDS = schemas.required(recovered=schemas.BOOLEAN)
STAGE_SCHEMA = schemas.table(
    schemas.STAGE, schemas.required(load_dttm=schemas.TIME), RECOVERED_FIELDS
)
DELTA_SCHEMA = schemas.table(schemas.DELTA, RECOVERED_FIELDS)
VERSIONS_SCHEMA = schemas.table(history.STORED_VERSIONS_SCHEMA, RECOVERED_FIELDS)


class Warehouse:
    """The warehouse layers under one folder, which holds all the state a run needs."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.stage = AppendTable(spark, f"{folder}/stage/account_changes", STAGE_SCHEMA)
        self.delta = SnapshotTable(
            spark, f"{folder}/delta/account_changes", DELTA_SCHEMA
        )
        self.versions = AppendTable(
            spark,
            f"{folder}/history/account_versions",
            VERSIONS_SCHEMA,
            ["capture_date"],
        )
        self.journal = AppendTable(
            spark, f"{folder}/journal/loads", schemas.LOAD_JOURNAL
        )
        self.reports = Reports(spark, folder)

    def read(self, table: AppendTable | SnapshotTable) -> DataFrame:
        """Read a warehouse table as of the last committed run."""
        return table.read(through=self.journal.latest())

    def history(self, *extra_columns: str) -> DataFrame:
        """Return all committed versions with their validity periods and any extra columns, such as ``recovered``."""
        return history.with_validity(self.read(self.versions), *extra_columns)

    def run(self, log_source: LogSource, run_time: datetime | None = None) -> None:
        """Resume any interrupted run, then process the loads due at ``run_time``."""
        with exclusive_run(self.spark, self.folder) as lease, temporary_steps(
            self.spark
        ):
            if self.stage.latest() > self.journal.latest():
                logger.warning("Resuming run %d", self.stage.latest())
                self.complete_run(lease)
            if self.stage_due_rows(log_source, run_timestamp(run_time)):
                self.complete_run(lease)

    def stage_due_rows(self, log_source: LogSource, run_time: datetime) -> int:
        """Start a run by staging the pending rows and return their count. No run starts if there are none."""
        if not (
            batch := get_pending_batch(
                log_source, self.stage, run_time, self.stage.read
            )
        ):
            return 0
        observation = Observation()
        staged = delta.stage_changes(repartition_small_scan(batch.rows))
        row_count = self.stage.write(
            staged.observe(observation, expr("count_if(recovered) AS recovered")),
            None,
            batch.note,
        )
        logger.info(
            "%d rows staged, %d of them recovered after their load had passed",
            row_count,
            observation.get["recovered"],
        )
        return row_count

    def new_versions(self) -> DataFrame:
        """Return the current run's new versions, first writing its delta if it does not exist."""
        run_id = self.stage.latest()
        if not self.delta.has(run_id):
            staged = self.stage.part(run_id)
            history_state = (
                (
                    self.reports.status_tally.of(staged, run_id - 1),
                    self.versions.read(run_id - 1),
                )
                if run_id > 1
                else ()
            )
            self.delta.write(delta.new_rows(staged, *history_state), run_id)
        return history.open_versions(self.delta.read(run_id))

    def load_history(self) -> None:
        """Idempotently append the current run's versions to history."""
        self.versions.write(
            delta.by_capture_date(self.new_versions()), self.stage.latest()
        )

    def complete_run(self, lease: Lease) -> None:
        """Apply the staged run to history, date dimension and reports, then commit the journal to make it visible."""
        run_id = self.stage.latest()
        new_versions = self.new_versions()

        def build_journal_entries() -> DataFrame:
            previous_totals = self.journal.part(run_id - 1).selectExpr(
                "max(staged_rows)", "max(history_rows)"
            )
            known_ids = self.reports.status_tally.of(new_versions, run_id - 1)
            entries = history.build_load_journal(
                self.stage.part(run_id),
                new_versions,
                known_ids,
                *(previous_totals.first() if run_id > 1 else ()),
            )
            return materialize(entries)

        *_, entries = run_concurrently(
            self.spark,
            self.load_history,
            lambda: self.reports.refresh(new_versions, run_id),
            build_journal_entries,
        )
        lease.confirm()
        self.journal.write(entries, run_id)


def run_warehouse(
    spark: SparkSession, source: str, target: str, run_time: datetime | None = None
) -> DataFrame:
    """Process loads due at ``run_time`` (default: now) and return the journal. This is the scheduler entry point."""
    warehouse = Warehouse(spark, target)
    warehouse.run(open_growing_log(spark, source), run_time)
    return warehouse.journal.read()


def recovered_rows(spark: SparkSession, target: str) -> DataFrame:
    """Count the late-arriving rows that earlier runs missed, for each load that recovered any."""
    warehouse = Warehouse(spark, target)
    count_exprs = conditional_count_exprs(
        {"landed_rows": "true", "recovered_rows": "recovered"}
    )
    return (
        warehouse.read(warehouse.stage)
        .groupBy("load_dttm")
        .agg(*count_exprs)
        .filter("recovered_rows > 0")
    )


def superseded_parts(spark: SparkSession, target: str, keep: int = 3) -> DataFrame:
    """List the superseded deltas, reports and merged parts that a retention job may delete."""
    warehouse = Warehouse(spark, target)
    tables = [
        warehouse.stage,
        warehouse.delta,
        warehouse.versions,
        warehouse.journal,
        *warehouse.reports.tables(),
    ]
    return spark.createDataFrame(
        [(folder,) for table in tables for folder in table.superseded(keep)],
        "folder string",
    )


def warehouse_cycle(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    initial_load: datetime = DUMP_TIME,
) -> DataFrame:
    """Populate a warehouse with an initial run and a catch-up run, then return the journal."""
    target = resolve_target_folder(spark, target)
    run_warehouse(spark, source, target, initial_load)
    return run_warehouse(spark, source, target, END_OF_LOG)


def warehouse_restart(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    initial_load: datetime = DUMP_TIME,
) -> DataFrame:
    """Simulate recovery: interrupt the catch-up run after the history write, restart it and summarize history."""
    target = resolve_target_folder(spark, target)
    run_warehouse(spark, source, target, initial_load)
    warehouse = Warehouse(spark, target)
    with exclusive_run(spark, target), temporary_steps(spark):
        if warehouse.stage_due_rows(open_growing_log(spark, source), END_OF_LOG):
            warehouse.load_history()
    run_warehouse(spark, source, target, END_OF_LOG)
    return history.versions_per_account(Warehouse(spark, target).history())


def stage_change_log(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reload a staging table with the full change log and each row's hash."""
    staged = delta.stage_changes(repartition_small_scan(read_log(spark, source)))
    return publish(staged, target, "staged_log", schemas.STAGE)


@stores_result
def detect_new_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loaded_until: datetime = DUMP_TIME,
) -> DataFrame:
    """Write the delta for one catch-up load, treating rows that landed before ``loaded_until`` as already loaded."""
    staged = delta.stage_changes(read_log(spark, source))
    load_time = (
        staged.select(load_mark(F.max("landed_dttm"))).first()[0] or loaded_until
    )
    loaded = staged.filter(col("landed_dttm") < timestamp_literal(loaded_until))
    pending = staged.filter(col("landed_dttm") >= timestamp_literal(loaded_until))
    return publish(
        delta.detect_new_changes(pending, loaded, load_time),
        target,
        "catch_up_delta",
        schemas.DELTA,
    )


class HistoryTable:
    """A standalone history table. Account ids are stored separately so loads need not scan history for them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.versions = AppendTable(
            spark,
            f"{folder}/account_versions",
            history.STORED_VERSIONS_SCHEMA,
            ["capture_date"],
        )
        self.ids = AppendTable(spark, f"{folder}/account_ids", schemas.CHANGE[:1])

    def merge(self, log_source: LogSource, run_time: datetime) -> int:
        """Append versions for the pending log rows and return the number of versions written."""
        batch, history_state = run_concurrently(
            self.spark,
            lambda: get_pending_batch(log_source, self.versions, run_time),
            self._known,
        )
        if not batch:
            return 0
        with temporary_steps(self.spark):
            # Most rows are accepted without a hash comparison, so defer hashing until the write.
            # Carrying the hash through the sort would double the row size and cause tasks to spill.
            new_rows = delta.new_rows(
                delta.stage_changes(batch.rows), *history_state
            ).drop("hash")
            sorted_rows = delta.by_capture_date(
                repartition_small_scan(new_rows, batch.rows)
            )
            return self.versions.write(
                history.open_versions(delta.stage_changes(sorted_rows)),
                None,
                batch.note,
            )

    def _known(self) -> tuple[DataFrame, ...]:
        """Update the id table from the newest history parts and return ``(ids, versions)``, or ``()`` if no parts exist."""
        if not self.versions.latest():
            return ()
        recent_ids = self.versions.read(after=self.ids.latest()).select("id").distinct()
        self.ids.write(
            recent_ids.join(self.ids.read(), "id", "left_anti"), self.versions.latest()
        )
        return self.ids.read(), self.versions.read()


def account_history_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    initial_load: datetime = DUMP_TIME,
) -> DataFrame:
    """Build a standalone history table: write the initial load, then merge the remaining changes."""
    table = HistoryTable(spark, resolve_target_folder(spark, target))
    for run_time in (initial_load, END_OF_LOG):
        table.merge(open_growing_log(spark, source), run_time)
    return format_temporal_columns(
        history.with_validity(table.versions.read()), "valid_to_dttm"
    )


def lost_changes_audit(spark: SparkSession, source: str) -> DataFrame:
    """List the changes missing from history because the same row hash was loaded for another account first."""
    return delta.find_masked_changes(delta.stage_changes(read_log(spark, source)))
