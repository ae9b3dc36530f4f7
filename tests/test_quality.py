"""Tests that each data quality check reports exactly the violations injected into its input."""

from datetime import date
from decimal import Decimal

from tallyvault.operators import quality
from tests.build import create_dataframe
from tests.compare import assert_same_rows


def test_missing_values(spark):
    df = create_dataframe(
        spark, [(1, ""), (None, "  "), (3, "\t")], "key int, text string"
    )
    expected = [
        ("key", 3, 1, 0, Decimal("33.333")),
        ("text", 3, 0, 2, Decimal("66.667")),
    ]
    assert_same_rows(quality.check_not_null(df), expected)
    assert_same_rows(
        quality.check_not_null(df.limit(0), ["text"]), [("text", 0, 0, 0, None)]
    )


def test_primary_key_check_distinguishes_duplicates_from_conflicts(spark):
    rows = [
        (1, "a"),
        (2, None),
        (2, None),
        (2, None),
        (3, "a"),
        (3, None),
        (None, "a"),
        (None, "b"),
    ]
    assert quality.check_primary_key(
        create_dataframe(spark, rows, "key int, text string"), ["key"]
    ).collect() == [(8, 2, 2, 3, 1)]


def test_finds_orphaned_foreign_keys(spark):
    child_df = create_dataframe(
        spark, [("01",), ("1",), ("1",), (None,)], "code string"
    )
    parent_df = create_dataframe(spark, [("01",), ("01",), (None,)], "parent string")
    assert_same_rows(
        quality.find_orphans(child_df, "code", parent_df, "parent"), [("1", 2)]
    )


def test_finds_overlaps_gaps_and_empty_periods(spark):
    def to_january_date(day):
        return day and date(2024, 1, day)

    periods = [(1, 10), (1, 10), (2, 3), (10, 12), (11, 11), (30, 5), (13, 20)]
    rows = [(1, to_january_date(start), to_january_date(end)) for start, end in periods]
    df = create_dataframe(
        spark, rows, "key int, effective_from_date date, effective_to_date date"
    )
    violations = [
        (2, 3, "overlap", 10),
        (11, 11, "empty", None),
        (30, 5, "empty", None),
        (13, 20, "gap", 12),
    ]
    expected = [
        (
            1,
            to_january_date(start),
            to_january_date(end),
            violation_type,
            to_january_date(covered_until),
        )
        for start, end, violation_type, covered_until in violations
    ]
    assert_same_rows(quality.check_periods(df, ["key"]), expected)


def test_account_numbers(spark):
    valid_number = "40817017000000000001"
    open_date = date(2024, 1, 2)
    rows = [
        (valid_number, "40817", "017", open_date, None, open_date),
        (valid_number, "40818", "17", open_date, date(2024, 1, 1), open_date),
        (valid_number + "\n", "0", "0", open_date, open_date, open_date),
    ]
    schema = """account_num string, second_order_account_num string, currency_cd string,
                account_open_date date, account_close_date date, effective_from_date date"""
    violations_df = quality.check_account_numbers(
        create_dataframe(spark, rows, schema)
    ).select("account_num", "rule_name")
    assert_same_rows(
        violations_df,
        [
            (valid_number, "balance"),
            (valid_number, "currency"),
            (valid_number, "dates"),
            (valid_number + "\n", "format"),
        ],
    )
