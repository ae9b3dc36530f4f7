"""Tests for change log analytics against hand-computed results for a single account's lifecycle."""

from datetime import timedelta
from decimal import Decimal

import pytest

from tallyvault.operators import activity, changes
from tallyvault.sources import schemas
from tests.build import create_dataframe, time
from tests.compare import assert_same_rows

MONDAY = time("2025-01-06")

# (day offset, operation, status). The account is closed, reopened and deleted, then its ID is reused.
ACCOUNT_LIFECYCLE = [
    (0, "I", "opened"),
    (1, "U", "opened"),
    (7, "U", "closed"),
    (8, "U", "opened"),
    (8, "D", "opened"),
    (10, "I", "blocked"),
    (14, "U", "opened"),
]


def days_after_monday(days):
    return MONDAY + timedelta(days)


@pytest.fixture(scope="module")
def log(spark):
    """Return a change log with every event duplicated and ingested in reverse order, plus invalid rows."""
    rows = [
        (
            1,
            status,
            MONDAY,
            days_after_monday(days),
            operation,
            days_after_monday(days),
            days_after_monday(50 - days),
        )
        for days, operation, status in ACCOUNT_LIFECYCLE
    ] * 2
    rows += [
        (1, "closed", None, None, "u", days_after_monday(3), days_after_monday(3)),
        (2, "opened", None, None, "I", None, days_after_monday(3)),
    ]
    return create_dataframe(spark, rows, schemas.CHANGE_LOG)


def test_status_periods(log):
    expected = [
        (1, 1, "opened", days_after_monday(0), days_after_monday(7), 2),
        (1, 2, "closed", days_after_monday(7), days_after_monday(8), 1),
        (1, 3, "opened", days_after_monday(8), days_after_monday(8), 1),
        (1, 4, "blocked", days_after_monday(10), days_after_monday(14), 1),
        (1, 5, "opened", days_after_monday(14), None, 1),
    ]
    assert_same_rows(activity.status_periods(log), expected)


def test_status_transitions(log):
    expected = [
        ("opened", "opened", 0.5, 1),
        ("opened", "closed", 0.5, 6),
        ("closed", "opened", 1, 1),
    ]
    transitions = activity.status_transitions(log).filter("from_status != 'blocked'")
    assert_same_rows(
        transitions.selectExpr(
            "from_status", "to_status", "transition_share", "mean_seconds / 86400"
        ),
        expected,
    )


def test_reused_id_is_not_a_sequence_violation_or_reopening(log):
    assert_same_rows(
        activity.find_reopened_accounts(log),
        [(1, 1, days_after_monday(8), days_after_monday(8))],
    )
    assert_same_rows(
        activity.find_sequence_violations(log),
        [(1, "update_after_close", 1, days_after_monday(8))],
    )


def test_status_counts_forward_fill_and_exclude_deleted_accounts(log):
    statuses = ["opened"] * 7 + ["closed", None, None] + ["blocked"] * 4 + ["opened"]
    expected = [
        (days_after_monday(days).date(), status, 1)
        for days, status in enumerate(statuses)
        if status
    ]
    assert_same_rows(activity.daily_status_counts(log), expected)


def test_daily_activity_has_no_date_gaps_and_totals_match(log):
    daily_rows = sorted(activity.daily_activity(log).collect())
    assert [row.activity_date for row in daily_rows] == [
        days_after_monday(offset).date() for offset in range(15)
    ]
    assert sum(row.inserts + row.updates + row.deletes for row in daily_rows) == len(
        ACCOUNT_LIFECYCLE
    )
    assert (daily_rows[2].week_average, daily_rows[8].week_average) == pytest.approx(
        (2 / 3, 3 / 7)
    )


def test_cohort_closures_are_cumulative(log):
    expected = [
        (MONDAY.date(), age, 1, n_closed, Decimal(100 * n_closed))
        for age, n_closed in enumerate([0, 1, 1])
    ]
    assert_same_rows(activity.cohort_closures(log), expected)


def test_scd2_merge_orders_late_arriving_changes(log):
    is_late = "operation_type = 'D' OR day(updated_dttm) = 16"
    merged_df = changes.merge_scd2_history(
        changes.build_scd2_history(log.filter(f"NOT ({is_late})")), log.filter(is_late)
    )
    assert [
        (row.operation_type, row.status_nm) for row in sorted(merged_df.collect())
    ] == [event[1:] for event in ACCOUNT_LIFECYCLE]
    assert_same_rows(
        changes.merge_scd2_history(merged_df, log), changes.build_scd2_history(log)
    )
