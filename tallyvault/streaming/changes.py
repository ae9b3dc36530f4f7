"""Streaming sinks that maintain a replica, metrics and alerts from the account change log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, to_date

from tallyvault.functions.clock import LOAD_INTERVAL_MINUTES, slot_number, slot_start
from tallyvault.functions.columns import exprs
from tallyvault.operators import changes, delta, reports
from tallyvault.operators.activity import OPERATION_COUNTS
from tallyvault.operators.calendar import conditional_count_exprs
from tallyvault.operators.changes import CHANGE_COLUMNS, IS_CHANGE
from tallyvault.operators.periods import assign_island_ids
from tallyvault.operators.skew import lookup_join
from tallyvault.plans.reports import StatusTally
from tallyvault.session import run_concurrently
from tallyvault.sources import schemas
from tallyvault.sources.folders import materialize
from tallyvault.sources.schemas import DATE, LONG, TEXT, TIME, optional, required
from tallyvault.sources.stored import AppendTable, SnapshotTable, UpsertTable
from tallyvault.streaming.sink import StreamSink

DEDUP_STATE_SCHEMA = schemas.table(
    schemas.CHANGE_LOG, optional(known_landed_dttm=TIME, capture_date=DATE)
)
NON_CHANGES_SCHEMA = schemas.table(schemas.CHANGE_LOG, required(reason=TEXT))
OPERATION_WINDOWS_SCHEMA = schemas.table(
    required(
        window_start=TIME, inserts=LONG, updates=LONG, deletes=LONG, late_changes=LONG
    )
)
SESSIONS_SCHEMA = schemas.table(
    required(id=LONG, first_dttm=TIME, last_dttm=TIME, last_date=DATE, changes=LONG)
)
ALERTS_SCHEMA = schemas.table(
    required(id=LONG, opened_dttm=TIME, closed_dttm=TIME, closed_date=DATE)
)

IS_NEW = "known_landed_dttm IS NULL"
LOAD_INTERVAL = f"INTERVAL {LOAD_INTERVAL_MINUTES} MINUTES"


class DeduplicationState(AppendTable):
    """State table of the distinct log rows seen so far (ignoring landing time), used to detect duplicates."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, f"{folder}/seen_rows", DEDUP_STATE_SCHEMA, ["capture_date"]
        )

    def record(self, batch_df: DataFrame, number: int) -> DataFrame:
        """Persist and return the batch rows that are new or that landed earlier than their stored duplicates.

        ``known_landed_dttm`` is the earliest landing time seen before this batch, or null for a new row.
        """
        seen_df = delta.prune_by_capture_date(self.read(number - 1), batch_df)
        combined_df = seen_df.selectExpr(
            *CHANGE_COLUMNS, "landed_dttm", "landed_dttm AS known_landed_dttm"
        ).union(batch_df.selectExpr(*CHANGE_COLUMNS, "landed_dttm", "NULL"))
        deduplicated_df = combined_df.groupBy(*CHANGE_COLUMNS).agg(
            *exprs(
                "min(landed_dttm) AS landed_dttm",
                "min(known_landed_dttm) AS known_landed_dttm",
            )
        )
        updates_df = deduplicated_df.filter(
            f"{IS_NEW} OR landed_dttm < known_landed_dttm"
        )
        return self.append(delta.by_capture_date(updates_df), number)


class ReplicaSink(StreamSink):
    """Keep each account's latest change. Deletes remain as tombstones so out-of-order changes cannot undo them."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.replica = UpsertTable(
            spark, f"{folder}/replica", schemas.CHANGE, changes.last_changes
        )
        self.set_aside = AppendTable(
            spark, f"{folder}/set_aside/log_rows", NON_CHANGES_SCHEMA
        )

    def merge(self, batch_df: DataFrame, number: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.replica.upsert(changes.last_changes(batch_df), number),
            lambda: self.set_aside.write(
                changes.filter_invalid_changes(batch_df), number
            ),
        )

    def read(self) -> DataFrame:
        return (
            self.replica.read().filter("operation_type != 'D'").drop("operation_type")
        )


class OperationWindowSink(StreamSink):
    """Count changes per ten-minute tumbling window of capture time. Each batch adds deltas to affected windows."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = DeduplicationState(spark, folder)
        self.windows = UpsertTable(
            spark,
            f"{folder}/operation_windows",
            OPERATION_WINDOWS_SCHEMA,
            reports.add_up,
        )

    def merge(self, batch_df: DataFrame, number: int) -> None:
        arrivals_df = self.seen.record(batch_df.filter(IS_CHANGE), number)
        deadline = f"updated_dttm + {LOAD_INTERVAL}"
        count_deltas_df = arrivals_df.groupBy(
            slot_start("updated_dttm").alias("window_start")
        ).agg(
            *conditional_count_exprs(
                {
                    name: f"{IS_NEW} AND {condition}"
                    for name, condition in OPERATION_COUNTS.items()
                }
            ),
            expr(
                f"count_if(landed_dttm > {deadline}) - count_if(known_landed_dttm > {deadline}) AS late_changes"
            ),
        )
        self.windows.upsert(count_deltas_df, number)

    def read(self) -> DataFrame:
        return self.windows.read()


class StatusRatioSink(StreamSink):
    """Maintain status percentages and the reopened count from per-account aggregates of deduplicated log rows."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = DeduplicationState(spark, folder)
        self.tally = StatusTally(spark, f"{folder}/tally")
        self.report = SnapshotTable(
            spark, f"{folder}/status_ratios", schemas.STATUS_RATIOS
        )

    def merge(self, batch_df: DataFrame, number: int) -> None:
        account_deltas_df = reports.account_tally(
            self.seen.record(batch_df, number).filter(IS_NEW)
        )
        self.report.write(self.tally.add(account_deltas_df, number), number)

    def read(self) -> DataFrame:
        return (
            self.report.read()
            if self.report.latest()
            else reports.compute_status_ratios(self.tally.totals.read(0))
        )


def _get_lookback_date(df: DataFrame) -> Column:
    """Return the day before the earliest capture. Date filters, unlike timestamp ones, allow Parquet data skipping."""
    return df.selectExpr("date_sub(min(to_date(updated_dttm)), 1)").scalar()


class BurstSink(StreamSink):
    """Detect bursts by sessionizing each account's changes with a maximum gap of ten minutes.

    Single-change sessions are stored too, since a late change may extend them. Each batch retracts the sessions
    it affects, by writing them with a negated count, and writes the merged sessions that replace them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = DeduplicationState(spark, folder)
        self.runs = UpsertTable(
            spark,
            f"{folder}/change_runs",
            SESSIONS_SCHEMA,
            _net_session_deltas,
            sort_by=["last_date"],
        )

    def merge(self, batch_df: DataFrame, number: int) -> None:
        new_df = self.seen.record(batch_df.filter(IS_CHANGE), number).filter(IS_NEW)
        recent_df = self.runs.unmerged(number - 1).filter(
            col("last_date") >= _get_lookback_date(new_df)
        )
        bounds_df = new_df.groupBy("id").agg(
            *exprs("min(updated_dttm) AS earliest", "max(updated_dttm) AS latest")
        )
        within_gap = f"last_dttm >= earliest - {LOAD_INTERVAL} AND first_dttm <= latest + {LOAD_INTERVAL}"
        affected_df = materialize(
            _net_session_deltas(
                lookup_join(
                    recent_df, bounds_df, ["id"], "left_semi", condition=within_gap
                )
            )
        )
        # Pre-aggregate by time slot, since changes in the same slot are never more than ten minutes apart.
        events_df = new_df.selectExpr(
            "id",
            "updated_dttm AS first_dttm",
            "updated_dttm AS last_dttm",
            "1 AS changes",
        )
        slot_sessions_df = _merge_sessions(
            events_df.withColumn("island", slot_number("first_dttm"))
        )
        # Each account now has at most two sessions per slot, so the slot count bounds its window partition size.
        candidates_df = affected_df.union(slot_sessions_df).withColumn(
            "reach", expr(f"last_dttm + {LOAD_INTERVAL}")
        )
        merged_df = _merge_sessions(
            assign_island_ids(candidates_df, ["id"], "first_dttm", "reach")
        )
        self.runs.upsert(
            merged_df.union(affected_df.withColumn("changes", -col("changes"))), number
        )

    def read(self) -> DataFrame:
        return self.runs.read().filter("changes > 1").drop("last_date")


def _net_session_deltas(runs: DataFrame) -> DataFrame:
    key_columns = runs.drop("changes").columns
    return (
        runs.groupBy(*key_columns)
        .agg(expr("sum(changes) AS changes"))
        .filter("changes != 0")
    )


def _merge_sessions(runs: DataFrame) -> DataFrame:
    """Merge the sessions that share an account and ``island`` ID into a single session."""
    merged_df = runs.groupBy("id", "island").agg(
        *exprs(
            "min(first_dttm) AS first_dttm",
            "max(last_dttm) AS last_dttm",
            "sum(changes) AS changes",
        )
    )
    return merged_df.withColumn("last_date", to_date("last_dttm")).selectExpr(
        *SESSIONS_SCHEMA.names
    )


class QuickClosureSink(StreamSink):
    """Emit an alert for each account closed within 24 hours of creation, regardless of event arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = DeduplicationState(spark, folder)
        self.alerts = AppendTable(
            spark, f"{folder}/quick_closures", ALERTS_SCHEMA, ["closed_date"]
        )

    def merge(self, batch_df: DataFrame, number: int) -> None:
        valid_df = batch_df.filter(
            "create_dttm IS NOT NULL AND updated_dttm IS NOT NULL"
        )
        open_close_df = valid_df.filter(
            "operation_type = 'I' OR operation_type = 'U' AND status_nm = 'closed'"
        )
        new_df = self.seen.record(open_close_df, number).filter(IS_NEW)
        seen_df = (
            self.seen.read(number - 1)
            .filter(IS_NEW)
            .filter(col("capture_date") >= _get_lookback_date(new_df))
        )
        events_df = new_df.selectExpr("*", "true AS is_new").union(
            seen_df.selectExpr("*", "false")
        )
        prior_alerts_df = self.alerts.read(number - 1).filter(
            col("closed_date") >= _get_lookback_date(new_df)
        )
        self.alerts.write(
            _find_quick_closures(events_df).join(
                prior_alerts_df, ALERTS_SCHEMA.names, "left_anti"
            ),
            number,
        )

    def read(self) -> DataFrame:
        return self.alerts.read().drop("closed_date")


def _find_quick_closures(events_df: DataFrame) -> DataFrame:
    """Return the quick closures that involve a new event. Openings join only to same-day and next-day closures."""
    join_keys = ["id", "create_dttm", "closed_date"]
    closures_df = events_df.filter("operation_type = 'U'").selectExpr(
        *join_keys[:2],
        "to_date(updated_dttm) AS closed_date",
        "updated_dttm AS closed_dttm",
        "is_new",
    )
    openings_df = events_df.filter("operation_type = 'I'").selectExpr(
        *join_keys[:2],
        "stack(2, to_date(updated_dttm), to_date(updated_dttm) + 1) AS closed_date",
        "updated_dttm AS opened_dttm",
        "is_new AS newly_opened",
    )
    condition = "closed_dttm BETWEEN opened_dttm AND opened_dttm + INTERVAL 24 HOURS AND (is_new OR newly_opened)"
    return (
        lookup_join(closures_df, openings_df, join_keys, "inner", condition=condition)
        .selectExpr(*ALERTS_SCHEMA.names)
        .distinct()
    )
