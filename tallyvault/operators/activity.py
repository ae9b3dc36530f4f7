"""Account activity metrics derived from the change log.

Each function takes the raw log and processes its change events as defined and ordered by the ``changes`` module.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyvault.functions.clock import seconds_between
from tallyvault.functions.columns import exprs, as_struct
from tallyvault.functions.dates import iso_weekday, week_start
from tallyvault.functions.numbers import percentage
from tallyvault.operators.calendar import (
    conditional_count_exprs,
    date_bounds,
    build_date_spine,
    fill_calendar,
    running_daily_counts,
)
from tallyvault.operators.changes import (
    CHANGE_ORDER,
    change_order,
    filter_valid_changes,
    distinct_changes,
)
from tallyvault.operators.ordered import (
    lead_struct,
    last_before,
    lag_struct,
    running_sum,
)
from tallyvault.operators.reports import OPERATIONS
from tallyvault.sources.folders import materialize

OPERATION_COUNTS = {f"{name}s": predicate for name, predicate in OPERATIONS.items()}


def daily_activity(change_log: DataFrame) -> DataFrame:
    """Count changes and active accounts per day, with a seven-day moving average of the change count."""
    daily_counts = materialize(
        distinct_changes(change_log)
        .groupBy(expr("to_date(updated_dttm) AS date_actual"))
        .agg(
            *conditional_count_exprs(OPERATION_COUNTS),
            expr("count(DISTINCT id) AS active_accounts"),
        )
    )
    return fill_calendar(
        build_date_spine(daily_counts, "date_actual"), daily_counts
    ).select(
        expr("date_actual AS activity_date"),
        iso_weekday("date_actual").alias("day_of_week"),
        *OPERATION_COUNTS,
        "active_accounts",
        expr(
            "avg(inserts + updates + deletes) OVER (ORDER BY date_actual ROWS 6 PRECEDING) AS week_average"
        ),
    )


def find_sequence_violations(change_log: DataFrame) -> DataFrame:
    """Summarize changes that violate the expected operation order, per account and violation type."""
    changes = change_order(change_log).scan(
        distinct_changes(change_log), prior=lag_struct("operation_type", "status_nm")
    )
    violation_type = expr(
        """CASE WHEN operation_type = 'I' THEN IF(prior.operation_type != 'D', 'insert_while_present', NULL)
                WHEN prior IS NULL THEN 'no_insert'
                WHEN prior.operation_type = 'D' THEN 'change_after_delete'
                WHEN operation_type = 'U' AND prior.status_nm = 'closed' THEN 'update_after_close' END"""
    )
    violations = changes.withColumn("fault", violation_type).filter("fault IS NOT NULL")
    return violations.groupBy("id", "fault").agg(
        *exprs("count(*) AS changes", "min(updated_dttm) AS first_dttm")
    )


def status_transitions(change_log: DataFrame) -> DataFrame:
    """Compute the count, share and mean elapsed time of updates for each status transition."""
    prior = lag_struct("operation_type", "status_nm", "updated_dttm")
    transitions = (
        change_order(change_log)
        .scan(distinct_changes(change_log), prior=prior)
        .filter("operation_type = 'U' AND prior.operation_type != 'D'")
        .groupBy(*exprs("prior.status_nm AS from_status", "status_nm AS to_status"))
        .agg(
            expr("count(*) AS transitions"),
            F.sum(seconds_between("prior.updated_dttm", "updated_dttm")).alias(
                "seconds"
            ),
        )
    )
    return transitions.selectExpr(
        "from_status",
        "to_status",
        "transitions",
        "transitions / sum(transitions) OVER (PARTITION BY from_status) AS transition_share",
        "CAST(seconds AS DOUBLE) / transitions AS mean_seconds",
    )


def status_periods(change_log: DataFrame) -> DataFrame:
    """Return each account's contiguous periods in one status. An insert starts a new period and a delete ends one."""
    continues_period = "operation_type = 'U' AND prior.operation_type != 'D' AND prior.status_nm <=> status_nm"
    numbered_changes = change_order(change_log).scan_in_steps(
        distinct_changes(change_log),
        {
            "prior": lag_struct("operation_type", "status_nm"),
            "next": lead_struct("updated_dttm"),
        },
        {
            "spell_no": running_sum(
                expr(f"IF(operation_type = 'D' OR {continues_period}, 0, 1)")
            )
        },
    )
    periods = numbered_changes.filter("operation_type != 'D'").groupBy(
        "id", "spell_no", "status_nm"
    )
    return periods.agg(
        *exprs(
            "min(updated_dttm) AS started_dttm",
            "IF(bool_or(next IS NULL), NULL, max(next.updated_dttm)) AS ended_dttm",
            "count(*) AS changes",
        )
    )


def daily_status_counts(change_log: DataFrame) -> DataFrame:
    """Count the accounts in each status at the end of every day.

    Changes are first reduced to the latest per account and day, so an account's window has at most one row per day.
    """
    changes = filter_valid_changes(change_log)
    daily_latest = (
        changes.groupBy("id", expr("to_date(updated_dttm) AS day"))
        .agg(F.max(as_struct([*CHANGE_ORDER, "operation_type"])).alias("last"))
        .selectExpr(
            "last", "day", "lead(day) OVER (PARTITION BY id ORDER BY day) AS next_day"
        )
    )
    deltas = daily_latest.filter("last.operation_type != 'D'").selectExpr(
        "last.status_nm", "stack(2, day, 1, next_day, -1) AS (day, accounts)"
    )
    last_day = date_bounds(changes, "updated_dttm").select("last_day").scalar()
    counts = running_daily_counts(
        deltas.filter("day IS NOT NULL"), ["status_nm"], ["accounts"], last_day
    )
    return counts.withColumnRenamed("day", "status_date")


def find_reopened_accounts(change_log: DataFrame) -> DataFrame:
    """Find accounts that were updated to opened after being closed. An insert resets the account's state."""
    filtered_log = change_log.filter(
        "operation_type = 'I' OR status_nm IN ('opened', 'closed')"
    )
    closed_flag = expr(
        "CASE WHEN status_nm = 'closed' THEN true WHEN operation_type = 'I' THEN false END"
    )
    changes = change_order(filtered_log).scan(
        distinct_changes(filtered_log), was_closed=last_before(closed_flag)
    )
    reopened = changes.filter(
        "was_closed AND operation_type = 'U' AND status_nm = 'opened'"
    )
    return reopened.groupBy("id").agg(
        *exprs(
            "count(*) AS reopened_rows",
            "min(updated_dttm) AS first_reopened_dttm",
            "max(updated_dttm) AS last_reopened_dttm",
        )
    )


def cohort_closures(change_log: DataFrame) -> DataFrame:
    """Count cumulative closed or deleted accounts by week for each weekly cohort of new accounts.

    Only the week of closure or deletion matters, so each account is aggregated to one row per week before windowing.
    """
    changes = filter_valid_changes(change_log).withColumn(
        "week", week_start("updated_dttm")
    )
    account_weeks = (
        changes.filter("operation_type != 'U' OR status_nm = 'closed'")
        .groupBy("id", "week")
        .agg(
            *exprs(
                "min(IF(operation_type = 'I', updated_dttm, NULL)) AS first_insert",
                "max(IF(operation_type = 'D' OR status_nm = 'closed', updated_dttm, NULL)) AS last_ending",
            )
        )
        .selectExpr("*", "min(first_insert) OVER (PARTITION BY id) AS started")
        .filter("started IS NOT NULL")
    )
    accounts = account_weeks.groupBy(
        "id", week_start("started").alias("cohort_week")
    ).agg(expr("min(IF(last_ending >= started, week, NULL)) AS ended_week"))
    deltas = accounts.selectExpr(
        "cohort_week",
        "stack(2, cohort_week, 1, 0, ended_week, 0, 1) AS (day, accounts, ended_accounts)",
    ).filter("day IS NOT NULL")
    last_week = changes.selectExpr("max(week)").scalar()
    return running_daily_counts(
        deltas, ["cohort_week"], ["accounts", "ended_accounts"], last_week, "7 DAYS"
    ).select(
        "cohort_week",
        expr("CAST(datediff(day, cohort_week) DIV 7 AS INT) AS age_weeks"),
        "accounts",
        "ended_accounts",
        percentage("ended_accounts", "accounts").alias("ended_percentage"),
    )
