"""Tests for loading and querying the account model. All people and accounts are synthetic."""

import logging
from pathlib import Path

import pytest

from tallyvault.operators import accounts
from tallyvault.plans import model_loads
from tallyvault.plans.accounts import account_snapshot
from tallyvault.plans.catalog import account_status_report
from tallyvault.plans.inputs import read_accounts_and_links
from tallyvault.sources.raw import read_raw_table
from tallyvault.sources.stored import SnapshotTable
from tests.build import OPEN_END_DATE, parse_date, time, write_tables
from tests.compare import assert_same_rows

PROCESSED_AT = time("2023-04-16")
OPENED = parse_date("2010-04-12")
CLOSED = parse_date("2019-07-23")


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    """Write sample tables where account A is closed but its link stays open, and B opens later with two holders."""
    return write_tables(
        tmp_path_factory.mktemp("model"),
        counterparty=[
            (
                1,
                "Зорвант",
                1,
                OPENED,
                OPEN_END_DATE,
                "etl",
                False,
                PROCESSED_AT,
                "MDMP",
            ),
            (2, "Leyn", 1, OPENED, OPEN_END_DATE, "etl", False, PROCESSED_AT, "MDMP"),
        ],
        bank_account=[
            (
                "A",
                "loan",
                OPENED,
                None,
                "017",
                "45507",
                1,
                "0101",
                OPENED,
                CLOSED,
                "etl",
                False,
                PROCESSED_AT,
            ),
            (
                "A",
                "loan",
                OPENED,
                CLOSED,
                "017",
                "45507",
                2,
                "0101",
                CLOSED,
                OPEN_END_DATE,
                "etl",
                True,
                PROCESSED_AT,
            ),
            (
                "B",
                "card",
                CLOSED,
                None,
                "023",
                "40817",
                3,
                "0205",
                CLOSED,
                OPEN_END_DATE,
                "etl",
                False,
                PROCESSED_AT,
            ),
        ],
        counterparty_x_account=[
            (*link, OPENED, OPEN_END_DATE, "etl", False, PROCESSED_AT)
            for link in [(1, "A"), (1, "B"), (2, "B")]
        ],
        dict_status=[(3, "blocked", OPENED, OPEN_END_DATE, "etl", False, PROCESSED_AT)],
        model_feed=[
            (
                1,
                "counterparty",
                " 3 ;Mikor;1;2024-01-01;2999-12-31;clerk;F;2024-01-02;",
            ),
            (2, "counterparty_x_account", "3;B;2024-02-30;2999-12-31;;f;2024-01-02"),
            (
                3,
                "bank_account",
                "B;card;2019-07-23;;023;40817;1;0205;2024-01-01;2999-12-31;etl;f;2024-01-02 10:00:00",
            ),
            (4, "bank_accounts", None),
        ],
    )


def test_writes_one_snapshot_per_day(spark, example, target):
    for run_time in ("2019-07-22T12:00", "2019-07-23T12:00", "2019-07-23T12:00"):
        account_snapshot(spark, example, target, time(run_time))
    for snapshot_date, expected in [
        ("2019-07-22", [("A", 1)]),
        ("2019-07-23", [("B", 1), ("B", 2)]),
    ]:
        stored_df = SnapshotTable(
            spark, f"{target}/account_snapshot/{snapshot_date}"
        ).read()
        assert_same_rows(stored_df.select("account_num", "counterparty_rk"), expected)


def test_snapshot_includes_status_names_when_lookup_is_provided(spark, example):
    table_names = (
        "dict_currency",
        "dict_balance_account",
        "dict_bank_branch",
        "dict_counterparty_type",
        "dict_status",
    )
    lookups = accounts.AccountLookups(
        *(read_raw_table(spark, example, name) for name in table_names)
    )
    counterparties = read_raw_table(spark, example, "counterparty")
    snapshot = accounts.account_snapshot(
        *read_accounts_and_links(spark, example), counterparties, lookups, CLOSED
    )
    assert_same_rows(
        snapshot.select("counterparty_name", "status_name"),
        [("Зорвант", "blocked"), ("Leyn", "blocked")],
    )


def test_feed_load_is_idempotent_and_quarantines_invalid_lines(
    spark, example, target, caplog
):
    with caplog.at_level(logging.INFO, "tallyvault"):
        model_loads.account_model_load(spark, example, target)
    assert "counterparty_x_account: 0 rows appended, 1 rejected" in caplog.text
    assert model_loads.account_model_load(spark, example, target).count() == 4

    model = model_loads.ModelTables(spark, target)
    assert [model.read(table).count() for table in model.tables.values()] == [3, 4, 3]
    appended_df = model.read(model.tables["counterparty"]).filter("counterparty_rk = 3")
    assert_same_rows(
        appended_df,
        [
            (
                3,
                "Mikor",
                1,
                parse_date("2024-01-01"),
                OPEN_END_DATE,
                "clerk",
                False,
                time("2024-01-02"),
                None,
            )
        ],
    )
    rejection_reasons = model.read(model.quarantine).select(
        "line_id", "outcome", "bad_column"
    )
    assert_same_rows(
        rejection_reasons,
        [(2, "missing_value", "user_name"), (4, "unknown_target", None)],
    )


def test_uncommitted_load_is_invisible_until_next_load_completes_it(
    spark, example, target, monkeypatch
):
    feed_df, model = read_raw_table(
        spark, example, "model_feed"
    ), model_loads.ModelTables(spark, target)
    monkeypatch.setattr(model.receipts, "write", lambda rows, number: 0)
    model.load(feed_df.filter("line_id < 3"))
    assert model.read(model.tables["counterparty"]).isEmpty()

    model = model_loads.ModelTables(spark, target)
    model.load(feed_df)
    assert [
        model.read(table).count()
        for table in (*model.tables.values(), model.quarantine)
    ] == [1, 1, 0, 2]


def test_merge_closes_superseded_version_and_is_idempotent(
    spark, example, target, caplog
):
    with caplog.at_level(logging.INFO, "tallyvault"):
        merged_df = model_loads.account_versions_merge(spark, example, target)
    assert "1 versions inserted, 0 replaced" in caplog.text
    versions = merged_df.filter("account_num = 'B'").select(
        "status_cd", "effective_to_date", "from_feed"
    )
    assert_same_rows(versions, [(3, "2024-01-01", False), (1, "2999-12-31", True)])
    assert_same_rows(
        model_loads.account_versions_merge(spark, example, target), merged_df
    )


def test_lookup_load_adds_audit_columns_and_invalid_file_leaves_table_unchanged(
    spark, tmp_path, target
):
    csv_path = Path(tmp_path, "statuses.csv")
    csv_path.write_text("status_cd;status_name\n1;открыт\n", encoding="utf-8")
    expected = [
        (1, "открыт", PROCESSED_AT.date(), OPEN_END_DATE, "clerk", False, PROCESSED_AT)
    ]
    assert_same_rows(
        model_loads.load_dictionary(
            spark, "dict_status", str(csv_path), target, PROCESSED_AT, "clerk"
        ),
        expected,
    )

    csv_path.write_text("status_cd;status_name\n2;\n")
    with pytest.raises(Exception, match="Required column status_name is null"):
        model_loads.load_dictionary(spark, "dict_status", str(csv_path), target)
    assert_same_rows(SnapshotTable(spark, f"{target}/dict_status").read(), expected)


def test_status_report_is_archived_once_per_day(spark, example, target):
    for run_time in ("2019-07-22T12:00", "2019-07-23T12:00", "2019-07-23T12:00"):
        report = account_status_report(spark, example, target, "bank", time(run_time))
    assert_same_rows(report, [(CLOSED, 3, "blocked", 1)])
    assert_same_rows(
        spark.table("bank.status_archive"),
        [(parse_date("2019-07-22"), 1, "open", 1), (CLOSED, 3, "blocked", 1)],
    )
