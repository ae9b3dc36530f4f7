"""Jobs that query the versioned model of parties, accounts and links."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyvault.functions.columns import format_temporal_columns
from tallyvault.operators import accounts
from tallyvault.operators.versions import business_day
from tallyvault.plans.defaults import FIRST_REPORTING_YEAR, RUN_TIME
from tallyvault.plans.inputs import read_accounts_and_links
from tallyvault.sources.folders import stores_result
from tallyvault.sources.raw import read_raw_table
from tallyvault.sources.stored import publish


@stores_result
def account_snapshot(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write a snapshot of live accounts under its business date, with holder, currency, balance account and branch."""
    lookups = accounts.AccountLookups(
        currencies=read_raw_table(spark, source, "dict_currency"),
        balance_accounts=read_raw_table(spark, source, "dict_balance_account"),
        branches=read_raw_table(spark, source, "dict_bank_branch"),
        party_types=read_raw_table(spark, source, "dict_counterparty_type"),
    )
    parties_df = read_raw_table(spark, source, "counterparty")
    snapshot_df = accounts.account_snapshot(
        *read_accounts_and_links(spark, source), parties_df, lookups, run_time
    )
    return publish(snapshot_df, target, f"account_snapshot/{business_day(run_time)}")


def account_owner_timeline(spark: SparkSession, source: str) -> DataFrame:
    """Combine account versions and links into a timeline of account ownership and state."""
    return format_temporal_columns(
        accounts.owner_timeline(*read_accounts_and_links(spark, source)), "end_date"
    )


def account_restatements(
    spark: SparkSession,
    source: str,
    first_year: int = FIRST_REPORTING_YEAR,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Find accounts whose state at a past year end was restated by late-arriving or corrected versions."""
    return accounts.find_restatements(
        read_raw_table(spark, source, "bank_account"), first_year, run_time.year - 1
    )


def month_end_account_counts(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count live accounts per branch and currency at every past month end."""
    return accounts.month_end_counts(
        read_raw_table(spark, source, "bank_account"), run_time
    )


def account_portfolio_totals(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Roll up counts of live accounts and distinct holders over the chart of accounts, with subtotals."""
    balance_accounts_df = read_raw_table(spark, source, "dict_balance_account")
    return accounts.portfolio_totals(
        *read_accounts_and_links(spark, source), balance_accounts_df, run_time
    )


def arrested_account_proximity(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Compute each party's shortest distance, in joint-account hops, to a holder of an arrested account."""
    return accounts.distance_to_status(
        accounts.get_active_holdings(*read_accounts_and_links(spark, source), run_time)
    )
