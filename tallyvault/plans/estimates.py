"""Approximate aggregation jobs that trade a bounded error for a much smaller shuffle."""

from pyspark.sql import DataFrame, SparkSession

from tallyvault.operators import estimates
from tallyvault.plans.inputs import read_contacts, read_log
from tallyvault.sources.stored import publish


def approx_active_accounts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write daily sketches of changed accounts and use them to estimate daily, weekly and monthly active accounts."""
    sketches_df = estimates.build_daily_account_sketches(read_log(spark, source))
    return estimates.active_accounts(
        publish(sketches_df, target, "daily_account_sketches")
    )


def approx_landing_delays(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the latency from change capture to warehouse ingestion, per day."""
    return estimates.ingestion_delays(read_log(spark, source))


def frequent_contact_values(
    spark: SparkSession, source: str, share: float = 0.001
) -> DataFrame:
    """Find high-frequency values in the contact table, such as placeholders and switchboard numbers."""
    return estimates.find_frequent_values(
        read_contacts(spark, source), "contact_desc", share
    )


def approx_source_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each source system's contacts: volume, trust, quality, and distinct owners and values."""
    return estimates.profile_sources(read_contacts(spark, source))
