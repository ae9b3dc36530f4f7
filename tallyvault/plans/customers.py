"""Customer analytics jobs that combine phone, account and master data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, expr

from tallyvault.functions.columns import format_temporal_columns
from tallyvault.operators import accounts, masters, phones
from tallyvault.operators.masters import CUSTOMER
from tallyvault.operators.periods import subtract_periods
from tallyvault.operators.versions import business_day
from tallyvault.plans.defaults import RUN_TIME
from tallyvault.plans.inputs import (
    read_accounts_and_links,
    read_contacts,
    read_master_data,
)
from tallyvault.plans.phone_mart import customer_main_phone
from tallyvault.sources.folders import stores_result
from tallyvault.sources.raw import read_raw_table
from tallyvault.sources.stored import publish


def _read_customer_contacts(
    spark: SparkSession, source: str, run_time: datetime
) -> DataFrame:
    return masters.get_customer_contacts(
        read_contacts(spark, source), read_master_data(spark, source, run_time)
    )


def _read_current_numbers(
    spark: SparkSession, source: str, run_time: datetime
) -> DataFrame:
    return phones.get_current_numbers(
        _read_customer_contacts(spark, source, run_time), run_time
    )


def phone_number_periods(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the periods in which each customer held each phone number, merged across source systems."""
    return format_temporal_columns(
        phones.merge_holding_periods(
            _read_customer_contacts(spark, source, run_time).distinct()
        ),
        "end_date",
    )


def shared_phone_numbers(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Find phone numbers shared by multiple customers, including those the mart misses due to formatting."""
    return phones.find_shared_numbers(_read_current_numbers(spark, source, run_time))


def shared_phone_groups(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Group customers connected by shared phone numbers to identify likely households or duplicates."""
    return phones.group_customers_by_phone(
        _read_current_numbers(spark, source, run_time)
    )


def source_phone_agreement(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Measure how often each pair of source systems agrees on a customer's phone number."""
    return phones.compute_source_agreement(
        _read_current_numbers(spark, source, run_time)
    )


def phone_at_account_opening(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Join each party-account link to the phone number on file as of the link's start date."""
    links_df = read_raw_table(spark, source, "counterparty_x_account")
    return phones.get_phone_at_link_start(
        links_df, _read_customer_contacts(spark, source, run_time)
    )


def unreachable_owner_periods(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Find the past periods in which a customer held a live account but had no phone on file."""
    holding_periods_df = accounts.owner_timeline(
        *read_accounts_and_links(spark, source)
    ).selectExpr(
        f"counterparty_rk AS {CUSTOMER}",
        "start_date",
        f"least(end_date, DATE '{business_day(run_time)}') AS end_date",
    )
    phone_periods_df = phones.get_phone_periods(
        _read_customer_contacts(spark, source, run_time)
    )
    gaps_df = subtract_periods(holding_periods_df, phone_periods_df, [CUSTOMER])
    customer_gaps_df = gaps_df.join(
        read_master_data(spark, source, run_time).customers(), CUSTOMER, "left_semi"
    )
    return customer_gaps_df.withColumn("day_count", datediff("end_date", "start_date"))


@stores_result
def customer_profile(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write one row of profile metrics per individual customer."""
    holdings_df = accounts.get_active_holdings(
        *read_accounts_and_links(spark, source), run_time
    )
    metrics_df = accounts.holder_indicators(holdings_df).withColumnRenamed(
        "counterparty_rk", CUSTOMER
    )
    source_links_df = (
        read_master_data(spark, source, run_time)
        .links()
        .filter(f"counterparty_rk != {CUSTOMER}")
    )
    profile_df = (
        customer_main_phone(spark, source, run_time)
        .select(CUSTOMER, "phone_num")
        .join(metrics_df, CUSTOMER, "left")
        .join(
            source_links_df.groupBy(CUSTOMER).agg(expr("count(*) AS source_records")),
            CUSTOMER,
            "left",
        )
        .fillna(
            0, ["live_accounts", "currencies", "restricted_accounts", "source_records"]
        )
    )
    return publish(profile_df, target, "customer_profile")
