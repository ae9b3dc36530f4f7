"""The date dimension and the four reports on account history.

``Reports`` refreshes all five incrementally on each warehouse run. The standalone jobs below each
rebuild one table directly from the change log.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyvault.functions.columns import format_temporal_columns
from tallyvault.operators import calendar, delta, history, reports
from tallyvault.operators.quality import require_primary_key
from tallyvault.operators.skew import fits_broadcast, flag_possible_matches, sparse_join
from tallyvault.plans.inputs import read_log
from tallyvault.session import run_concurrently
from tallyvault.sources import schemas
from tallyvault.sources.folders import materialize, stores_result
from tallyvault.sources.stored import SnapshotTable, UpsertTable, resolve_target_folder


class StatusTally:
    """Row counts by account and status, with totals. Updates write and aggregate only the affected accounts."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.accounts = UpsertTable(
            spark, f"{folder}/accounts", reports.ACCOUNT_TALLY, reports.add_up
        )
        self.totals = SnapshotTable(
            spark, f"{folder}/status_totals", reports.ACCOUNT_TALLY
        )

    def of(self, rows: DataFrame, through: int) -> DataFrame:
        """Return the stored, unmerged counts for the ids in ``rows``."""
        return self.accounts.unmerged(through).join(
            rows.select("id").distinct(), "id", "left_semi"
        )

    def add(self, changes: DataFrame, number: int) -> DataFrame:
        """Idempotently upsert an ``account_tally`` as part ``number`` and return the updated status ratios."""
        self.accounts.upsert(changes, number)
        changes = self.accounts.updates.part(number)
        totals = reports.group_by_closure(changes)
        if number > 1:
            old_counts = reports.add_up(self.of(changes, number - 1))
            new_totals = reports.group_by_closure(
                reports.add_up(old_counts.union(changes))
            )
            totals = (
                self.totals.read(number - 1)
                .union(new_totals)
                .union(reports.negate_tally(reports.group_by_closure(old_counts)))
            )
        return reports.compute_status_ratios(
            self.totals.replace(reports.add_up(totals), number)
        )


class Revision(NamedTuple):
    """Versions retracted by a run, and all remaining earlier versions of the affected accounts."""

    withdrawn: DataFrame
    standing: DataFrame


class Reports:
    """The date dimension and report tables, with the running aggregates they are derived from."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.calendar = SnapshotTable(
            spark, f"{folder}/history/calendar", schemas.CALENDAR
        )
        self.current = SnapshotTable(
            spark, f"{folder}/report/current_records", schemas.CURRENT_RECORDS
        )
        self.totals = SnapshotTable(
            spark, f"{folder}/report/operation_totals", schemas.OPERATION_TOTALS
        )
        self.daily = SnapshotTable(
            spark, f"{folder}/report/daily_operations", schemas.DAILY_OPERATIONS
        )
        self.ratios = SnapshotTable(
            spark, f"{folder}/report/status_ratios", schemas.STATUS_RATIOS
        )
        self.set_aside = SnapshotTable(
            spark,
            f"{folder}/set_aside/current_records",
            schemas.CURRENT_RECORDS.toNullable(),
        )
        self.day_tally = SnapshotTable(spark, f"{folder}/tally/days", reports.DAY_TALLY)
        self.status_tally = StatusTally(spark, f"{folder}/tally")

    def tables(self) -> list[SnapshotTable | UpsertTable]:
        snapshot_tables = [
            table for table in vars(self).values() if isinstance(table, SnapshotTable)
        ]
        return [*snapshot_tables, self.status_tally.totals, self.status_tally.accounts]

    def refresh(
        self, new_versions: DataFrame, run_id: int, revision: Revision | None = None
    ) -> None:
        """Incrementally refresh all tables from the previous run using this run's new versions.

        Does not read the history table, and recomputes only the affected accounts.
        """

        def compute_net_counts(
            aggregate: Callable[[DataFrame], DataFrame],
        ) -> DataFrame:
            if revision is None:
                return aggregate(new_versions)
            return reports.add_up(
                aggregate(new_versions).union(
                    reports.negate_tally(aggregate(revision.withdrawn))
                )
            )

        def refresh_calendar_and_operations() -> None:
            counts = reports.add_up(
                self.day_tally.read(run_id - 1).unionByName(
                    compute_net_counts(reports.day_tally)
                )
            )
            daily_counts = self.day_tally.replace(
                counts.filter("full_that_day_operations > 0"), run_id
            ).coalesce(1)
            run_concurrently(
                self.spark,
                lambda: self.store_calendar(daily_counts, run_id),
                lambda: self.daily.write(
                    reports.build_daily_operations(daily_counts), run_id
                ),
                lambda: self.totals.write(
                    reports.compute_operation_totals(daily_counts), run_id
                ),
            )

        def refresh_status_ratios() -> None:
            self.ratios.write(
                self.status_tally.add(
                    compute_net_counts(reports.account_tally), run_id
                ),
                run_id,
            )

        def refresh_current_records() -> None:
            versions = reports.get_current_records(history.as_open(new_versions))
            if run_id == 1:
                self.store_current(versions, run_id)
                return
            previously_open = self.current.read(run_id - 1).union(
                self.set_aside.read(run_id - 1)
            )
            if revision is not None:
                restated = reports.get_current_records(
                    history.as_open(revision.standing)
                )
                revised_ids = materialize(revision.withdrawn.select("id").distinct())
                previously_open = sparse_join(
                    previously_open, revised_ids, ["id"], "left_anti"
                ).union(restated)
            self.store_current(versions, run_id, previously_open)

        run_concurrently(
            self.spark,
            refresh_current_records,
            refresh_status_ratios,
            refresh_calendar_and_operations,
        )

    def store_calendar(self, days: DataFrame, run_id: int | None = None) -> DataFrame:
        """Build the date dimension spanning ``days``, validate its primary key and write it."""
        date_dim = calendar.date_dimension(days, "date_actual")
        require_primary_key(date_dim, ["date_key"], "the calendar")
        return self.calendar.replace(date_dim, run_id)

    def store_current(
        self,
        versions: DataFrame,
        run_id: int | None = None,
        earlier: DataFrame | None = None,
    ) -> DataFrame:
        """Write the open versions that are not expired by another version.

        Previously open versions in ``earlier`` are re-evaluated only for accounts present in ``versions``.
        The report requires an operation type, so versions without one are quarantined in ``set_aside``.
        """
        affected = versions
        if earlier is not None:
            affected = affected.union(
                earlier.join(versions.select("id").distinct(), "id", "left_semi")
            )
        expiring_loads = materialize(history.latest_expiring_loads(affected))
        candidates = history.prune_expired_versions(versions, expiring_loads)
        unaffected = None
        if earlier is not None:
            if not fits_broadcast(expiring_loads):
                flagged = flag_possible_matches(
                    earlier, expiring_loads, ["id"], "may_end"
                )
                earlier, unaffected = (
                    flagged.filter(predicate).drop("may_end")
                    for predicate in ("may_end", "NOT may_end")
                )
            candidates = candidates.union(earlier)
        current_records = reports.get_current_records(
            history.filter_open_versions(candidates, expiring_loads)
        )
        if unaffected is not None:
            current_records = current_records.union(unaffected)
        report, _ = run_concurrently(
            self.spark,
            lambda: self.current.replace(
                current_records.filter("operation_type IS NOT NULL"), run_id
            ),
            lambda: self.set_aside.replace(
                current_records.filter("operation_type IS NULL"), run_id
            ),
        )
        return report


def _build_initial_versions(spark: SparkSession, source: str) -> DataFrame:
    """Build the versions produced by loading the full log into an empty warehouse, before any are expired."""
    staged = delta.stage_changes(read_log(spark, source))
    return history.open_versions(delta.new_rows(staged))


def _create_standalone_reports(spark: SparkSession, target: str | None) -> Reports:
    """Return separate report tables, so a rebuild never uses the part numbers of a warehouse in the same folder."""
    return Reports(spark, f"{resolve_target_folder(spark, target)}/rebuilt")


@stores_result
def date_dimension(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the date dimension from the earliest to the latest account creation date in history."""
    creation_dates = (
        _build_initial_versions(spark, source)
        .selectExpr("to_date(create_dttm) AS date_actual")
        .distinct()
    )
    return _create_standalone_reports(spark, target).store_calendar(
        materialize(creation_dates)
    )


@stores_result
def current_records_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the versions that are still open after the latest load, including tombstones."""
    # Drop the hash before materializing: it would dominate storage, and only open versions need it.
    new_rows = materialize(
        _build_initial_versions(spark, source).select(schemas.DELTA.names).drop("hash"),
        compact=True,
    )
    versions = reports.get_current_records(
        history.open_versions(delta.stage_changes(new_rows))
    )
    return format_temporal_columns(
        _create_standalone_reports(spark, target).store_current(versions),
        "valid_to_dttm",
    )


@stores_result
def operation_totals_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the total insert, update and delete counts across all history."""
    count_predicates = {
        f"{name}_counts": predicate for name, predicate in reports.OPERATIONS.items()
    }
    return _create_standalone_reports(spark, target).totals.replace(
        calendar.conditional_counts(
            _build_initial_versions(spark, source), count_predicates
        )
    )


@stores_result
def daily_operations_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish operation counts for each calendar day, grouped by account creation date."""
    daily_counts = materialize(
        reports.day_tally(_build_initial_versions(spark, source))
    )
    return _create_standalone_reports(spark, target).daily.replace(
        reports.build_daily_operations(daily_counts)
    )


@stores_result
def status_ratios_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the history row count for each status as a percentage of the ``opened`` row count."""
    account_counts = reports.account_tally(_build_initial_versions(spark, source))
    return _create_standalone_reports(spark, target).ratios.replace(
        reports.compute_status_ratios(account_counts)
    )
