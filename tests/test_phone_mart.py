"""Tests for building the phone mart from a worked example and for refreshing it. Phone numbers are synthetic."""

from dataclasses import replace

import pytest

from tallyvault.functions.columns import format_temporal_columns
from tallyvault.operators import masters, survivorship
from tallyvault.plans import phone_mart
from tallyvault.plans.inputs import read_contacts, read_master_data
from tallyvault.plans.phone_mart_sql import PHONE_MART_SQL
from tallyvault.sources.stored import SnapshotTable
from tests.build import OPEN_END_DATE, parse_date, time, write_tables
from tests.compare import assert_matches_sql, assert_same_rows

NOON = time("2023-06-01T12:00")
AUDIT_VALUES = ("etl", False, time("2020-01-01"))


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    """Write source tables with individuals 1 and 2, company 3, an active link 101 -> 1 and an expired link 102 -> 2."""
    contacts = [
        (
            1,
            parse_date("2021-01-01"),
            parse_date("2022-01-01"),
            "HomePhone",
            "A",
            False,
            "BAD",
            "MDMP",
        ),
        (
            1,
            parse_date("2022-01-01"),
            OPEN_END_DATE,
            "HomePhone",
            "A",
            False,
            "BAD",
            "MDMP",
        ),
        (
            101,
            parse_date("2022-06-01"),
            OPEN_END_DATE,
            "NotificPhone",
            "B",
            True,
            "good",
            "WAYN",
        ),
        (
            2,
            parse_date("2022-03-01"),
            OPEN_END_DATE,
            "ATMPhone",
            "B",
            False,
            "NOT_GOOD",
            "MDMP",
        ),
        (
            2,
            parse_date("2022-03-01"),
            OPEN_END_DATE,
            "ATMPhone",
            "B",
            False,
            "NOT_GOOD",
            "MDMP",
        ),
        (
            3,
            parse_date("2023-01-01"),
            OPEN_END_DATE,
            "HomePhone",
            "A",
            True,
            "GOOD",
            "MDMP",
        ),
        (
            102,
            parse_date("2022-01-01"),
            OPEN_END_DATE,
            "HomePhone",
            "C",
            True,
            "GOOD",
            "RTLL",
        ),
        (
            1,
            parse_date("2023-02-01"),
            OPEN_END_DATE,
            "HomePhone",
            "B",
            True,
            "GOOD",
            "OTHR",
        ),
    ]
    start_date = parse_date("2020-01-01")
    return write_tables(
        tmp_path_factory.mktemp("phones"),
        counterparty=[
            (key, "name", type_code, start_date, OPEN_END_DATE, *AUDIT_VALUES, "MDMP")
            for key, type_code in [(1, 1), (2, 1), (3, 2)]
        ],
        dict_counterparty_type=[
            (1, masters.INDIVIDUAL_LABEL, "MDMP", *AUDIT_VALUES),
            (2, "организация", "MDMP", *AUDIT_VALUES),
        ],
        counterparty_x_uniq_counterparty=[
            (101, 1, start_date, OPEN_END_DATE),
            (102, 2, start_date, parse_date("2021-01-01")),
        ],
        counterparty_contact=[(*contact, NOON) for contact in contacts],
    )


def test_default_priority_weights(spark, example):
    scores_df = phone_mart.contact_priority_scores(spark, example, NOON).select(
        "mdm_customer_rk", "phone_num", "weight"
    )
    assert_same_rows(
        scores_df, [(1, "A", 510), (1, "A", 100510), (1, "B", 111451), (2, "B", 101540)]
    )


def test_priority_rules_are_configurable(spark, example):
    contacts_df = masters.build_master_contacts(
        read_contacts(spark, example), read_master_data(spark, example, NOON)
    )
    rules = replace(
        survivorship.DEFAULT_RULES, unexpired=0, sources={}, quality_pattern="^GOOD"
    )
    weights_df = survivorship.priority_weight(contacts_df, NOON, rules).select("weight")
    assert_same_rows(weights_df, [(10,), (10,), (11051,), (40,)])


def test_mart_load_is_idempotent(spark, example, target):
    phone_mart.phone_mart(spark, example, target, NOON)
    assert_same_rows(
        phone_mart.phone_mart(spark, example, target, NOON),
        [
            (
                1,
                "HomePhone",
                parse_date("2021-01-01"),
                "2022-06-01",
                "A",
                False,
                False,
                False,
                False,
                True,
                False,
            ),
            (
                1,
                "NotificPhone",
                parse_date("2022-06-01"),
                "2999-12-31",
                "B",
                True,
                False,
                True,
                True,
                True,
                True,
            ),
            (
                2,
                "ATMPhone",
                parse_date("2022-03-01"),
                "2999-12-31",
                "B",
                False,
                True,
                False,
                True,
                False,
                True,
            ),
        ],
    )


def test_expiring_version_is_still_valid_at_exactly_midnight(spark, example):
    assert (
        read_master_data(spark, example, time("2021-01-01T00:00:00")).links().count()
        == 2
    )
    assert (
        read_master_data(spark, example, time("2021-01-01T00:00:01")).links().count()
        == 1
    )


def test_refresh_matches_full_rebuild_and_is_idempotent(spark, awkward_source, target):
    assert not phone_mart.phone_mart_refresh(spark, awkward_source, target).isEmpty()
    assert phone_mart.phone_mart_refresh(spark, awkward_source, target).isEmpty()
    mart_df = phone_mart.PhoneMart(spark, target).mart.read()
    assert_matches_sql(
        format_temporal_columns(mart_df, "business_end_dt"),
        PHONE_MART_SQL,
        awkward_source,
    )


def test_check_violations_are_persisted(spark, awkward_source, target):
    summary_df = phone_mart.phone_mart_checks(spark, awkward_source, target)
    violation_counts = dict(summary_df.select("check_name", "violations").collect())
    for grain, check_name in [
        ("rows", "bad_period"),
        ("customers", "no_main_phone"),
        ("numbers", "shared_without_owner"),
    ]:
        violations_df = SnapshotTable(
            spark, f"{target}/phone_mart_checks/failing_{grain}"
        ).read()
        assert violations_df.filter(check_name).count() == violation_counts[check_name]
