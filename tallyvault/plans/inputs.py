"""Readers for the raw tables shared by multiple jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyvault.operators.masters import MasterData
from tallyvault.sources.growing import GrowingTable
from tallyvault.sources.raw import read_raw_table


def read_log(spark: SparkSession, source: str) -> DataFrame:
    return read_raw_table(spark, source, "account_data_changes")


def open_growing_log(spark: SparkSession, source: str) -> GrowingTable:
    return GrowingTable.raw(spark, source, "account_data_changes")


def read_contacts(spark: SparkSession, source: str) -> DataFrame:
    return read_raw_table(spark, source, "counterparty_contact")


def read_bridge(spark: SparkSession, source: str) -> DataFrame:
    return read_raw_table(spark, source, "counterparty_x_uniq_counterparty")


def read_accounts_and_links(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    return read_raw_table(spark, source, "bank_account"), read_raw_table(
        spark, source, "counterparty_x_account"
    )


def read_master_data(
    spark: SparkSession, source: str, run_time: datetime
) -> MasterData:
    parties_df = read_raw_table(spark, source, "counterparty")
    party_types_df = read_raw_table(spark, source, "dict_counterparty_type")
    return MasterData(parties_df, party_types_df, read_bridge(spark, source), run_time)
