"""Data quality checks for the raw tables. They report violations and never fail a load."""

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from tallyvault.functions.clock import timestamp_literal
from tallyvault.functions.columns import format_temporal_columns
from tallyvault.operators import activity, changes, linkage, quality
from tallyvault.operators.versions import END, START
from tallyvault.plans.defaults import DUMP_TIME, RUN_TIME
from tallyvault.plans.inputs import read_bridge, read_log
from tallyvault.sources.raw import read_raw_table

BRIDGE_TABLE = "counterparty_x_uniq_counterparty"

UNCONSTRAINED_TABLES = (
    "account_data_changes",
    "account_data",
    "counterparty_contact",
    BRIDGE_TABLE,
)
VERSIONED_TABLES = {
    "bank_account": ["account_num"],
    "counterparty": ["counterparty_rk"],
    "counterparty_x_account": ["counterparty_rk", "account_num"],
}
PRIMARY_KEYS = {"account_data": ["id"]} | {
    table: [*keys, START] for table, keys in VERSIONED_TABLES.items()
}

# Each entry is (child table, foreign key column, parent table, referenced column).
FOREIGN_KEYS = (
    ("counterparty_contact", "counterparty_rk", "counterparty", "counterparty_rk"),
    ("counterparty_x_account", "counterparty_rk", "counterparty", "counterparty_rk"),
    (BRIDGE_TABLE, "counterparty_rk", "counterparty", "counterparty_rk"),
    (BRIDGE_TABLE, "uniq_counterparty_rk", "counterparty", "counterparty_rk"),
    ("counterparty_x_account", "account_num", "bank_account", "account_num"),
    ("bank_account", "currency_cd", "dict_currency", "currency_cd"),
    (
        "bank_account",
        "second_order_account_num",
        "dict_balance_account",
        "second_order_account_num",
    ),
    ("bank_account", "bank_cd", "dict_bank_branch", "bank_cd"),
)


def _union_table_findings(findings: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (df.selectExpr(f"'{table}' AS table_name", "*") for table, df in findings),
    )


def required_columns_check(spark: SparkSession, source: str) -> DataFrame:
    """Count missing values in every column of the raw tables that have no constraints."""
    return _union_table_findings(
        (table, quality.check_not_null(read_raw_table(spark, source, table)))
        for table in UNCONSTRAINED_TABLES
    )


def primary_key_check(spark: SparkSession, source: str) -> DataFrame:
    """Check that each table's primary key is non-null and unique, distinguishing exact duplicates from conflicts."""
    return _union_table_findings(
        (table, quality.check_primary_key(read_raw_table(spark, source, table), keys))
        for table, keys in PRIMARY_KEYS.items()
    )


def foreign_key_check(spark: SparkSession, source: str) -> DataFrame:
    """List the foreign keys and codes that have no match in their parent table."""
    findings = []
    for table, column, parent_table, parent_column in FOREIGN_KEYS:
        child_df = read_raw_table(spark, source, table)
        parent_df = read_raw_table(spark, source, parent_table)
        orphans = quality.find_orphans(child_df, column, parent_df, parent_column)
        findings.append((table, orphans.selectExpr(f"'{column}' AS column_name", "*")))
    return _union_table_findings(findings)


def validity_period_check(spark: SparkSession, source: str) -> DataFrame:
    """Find overlaps, gaps and invalid periods in the party, account and link tables."""
    findings = []
    for table, keys in VERSIONED_TABLES.items():
        violations = quality.check_periods(read_raw_table(spark, source, table), keys)
        entity_key = concat_ws("/", *keys).alias("entity_key")
        findings.append(
            (table, violations.select(entity_key, START, END, "fault", "covered_to"))
        )
    return format_temporal_columns(_union_table_findings(findings), END, "covered_to")


def account_number_check(spark: SparkSession, source: str) -> DataFrame:
    """Find accounts whose number is malformed or inconsistent with their codes, or that close before opening."""
    return quality.check_account_numbers(read_raw_table(spark, source, "bank_account"))


def change_sequence_check(spark: SparkSession, source: str) -> DataFrame:
    """Find accounts whose CDC events occur in an order that the source should not produce."""
    return activity.find_sequence_violations(read_log(spark, source))


def source_log_reconciliation(
    spark: SparkSession, source: str, dump_time: datetime = DUMP_TIME
) -> DataFrame:
    """Reconcile the operational dump with the state derived from the change log as of ``dump_time``."""
    log = read_log(spark, source).filter(
        col("updated_dttm") < timestamp_literal(dump_time)
    )
    return changes.reconcile(read_raw_table(spark, source, "account_data"), log)


def master_link_check(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Find source-system parties that don't map to exactly one valid master."""
    return linkage.find_invalid_links(
        read_raw_table(spark, source, "counterparty"),
        read_bridge(spark, source),
        run_time,
    )
