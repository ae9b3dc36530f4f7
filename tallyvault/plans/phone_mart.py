"""Jobs that build, refresh and validate the phone mart of individual master customers."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyvault.functions.clock import timestamp_literal
from tallyvault.functions.columns import format_temporal_columns
from tallyvault.operators import masters, phones, survivorship
from tallyvault.operators.masters import CUSTOMER, MasterData
from tallyvault.operators.skew import HotKeys, anti_join, semi_join
from tallyvault.plans.defaults import RUN_TIME, YEAR_START
from tallyvault.plans.inputs import read_contacts, read_master_data
from tallyvault.session import run_concurrently
from tallyvault.sources.folders import materialize, stores_result
from tallyvault.sources.raw import read_raw_table
from tallyvault.sources.stored import SnapshotTable, publish, resolve_target_folder


def build_weighted_contacts(contacts: DataFrame, master_data: MasterData) -> DataFrame:
    """Return master contacts with priority weights, materialized because downstream steps read them repeatedly."""
    return materialize(
        survivorship.priority_weight(
            masters.build_master_contacts(contacts, master_data), master_data.as_of
        )
    )


class PhoneMart:
    """A persisted phone mart that can be refreshed incrementally with new contacts.

    The master contacts and their per-number flags are stored alongside the mart. The mart is
    written last, and its part number identifies the matching parts of the other tables.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.mart = SnapshotTable(spark, f"{folder}/phone_mart")
        self.contacts = SnapshotTable(spark, f"{folder}/phone_mart_contacts")
        self.changes = SnapshotTable(spark, f"{folder}/phone_mart_changes")

    def _next_part(self) -> int:
        return max(self.contacts.latest(), self.mart.latest()) + 1

    def build(self, contacts: DataFrame, master_data: MasterData) -> DataFrame:
        """Replace the mart with one built from all contacts."""
        part = self._next_part()
        weighted = build_weighted_contacts(contacts, master_data)
        hot_keys = survivorship.find_hot_numbers_and_customers(weighted)
        flagged = self.contacts.replace(
            survivorship.flag_duplicates(weighted, hot_keys), part
        )
        return self.mart.replace(
            survivorship.build_mart_versions(
                survivorship.flag_main_phone(flagged, hot=hot_keys), hot_keys
            ),
            part,
        )

    def refresh(
        self, contacts: DataFrame, new_contacts: DataFrame, master_data: MasterData
    ) -> DataFrame:
        """Merge ``new_contacts``, a subset of ``contacts``, into the mart and return the net changes.

        A new contact can change the flags of all rows with its phone number, and therefore the versions of all
        customers with that number; nothing else is recomputed. Master data must be unchanged since the build.
        """
        old_mart = self.mart.read()
        existing_contacts = self.contacts.read(self.mart.latest())
        part = self._next_part()
        hot_keys = HotKeys.find(
            contacts.select("contact_desc"), existing_contacts.select(CUSTOMER)
        )
        affected_numbers = new_contacts.selectExpr(
            "contact_desc", "contact_desc AS phone_num"
        )
        affected_contacts = semi_join(
            contacts,
            affected_numbers,
            ["contact_desc"],
            sparse=True,
            hot=hot_keys,
            nulls_match=True,
        )
        weighted = build_weighted_contacts(materialize(affected_contacts), master_data)
        unaffected_contacts = anti_join(
            existing_contacts,
            affected_numbers,
            ["phone_num"],
            sparse=True,
            hot=hot_keys,
            nulls_match=True,
        )
        flagged = self.contacts.replace(
            unaffected_contacts.unionByName(survivorship.flag_duplicates(weighted)),
            part,
        )

        affected_customer_contacts = materialize(
            semi_join(flagged, weighted, [CUSTOMER], sparse=True)
        )
        new_versions = materialize(
            survivorship.build_mart_versions(
                survivorship.flag_main_phone(affected_customer_contacts)
            )
        )
        old_versions = semi_join(
            old_mart, weighted, [CUSTOMER], sparse=True, hot=hot_keys
        )
        net_changes = self.changes.replace(
            survivorship.compute_net_difference(old_versions, new_versions), part
        )
        self.mart.write(
            anti_join(
                old_mart, weighted, [CUSTOMER], sparse=True, hot=hot_keys
            ).unionByName(new_versions),
            part,
        )
        return net_changes


def master_individuals(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish an intermediate table with all versions of the master system's individuals (natural persons)."""
    parties = read_raw_table(spark, source, "counterparty")
    party_types = read_raw_table(spark, source, "dict_counterparty_type")
    individuals = publish(
        masters.select_individuals(parties, party_types), target, "master_individuals"
    )
    return format_temporal_columns(individuals, "effective_to_date")


def master_contacts(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Map contacts from the five source systems to current customers and deduplicate them."""
    mapped_contacts = masters.build_master_contacts(
        read_contacts(spark, source), read_master_data(spark, source, run_time)
    )
    return format_temporal_columns(mapped_contacts, "effective_to_date")


def contact_priority_scores(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Score every master contact and flag the highest-priority contacts per phone number and per customer."""
    weighted = build_weighted_contacts(
        read_contacts(spark, source), read_master_data(spark, source, run_time)
    )
    return format_temporal_columns(
        survivorship.add_survivorship_flags(weighted), "effective_to_date"
    )


def _build_mart(
    spark: SparkSession, source: str, target: str | None, run_time: datetime
) -> DataFrame:
    mart_tables = PhoneMart(spark, resolve_target_folder(spark, target))
    return mart_tables.build(
        read_contacts(spark, source), read_master_data(spark, source, run_time)
    )


@stores_result
def phone_mart(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build the versioned phone mart from the raw tables and replace the stored one."""
    return format_temporal_columns(
        _build_mart(spark, source, target, run_time), "business_end_dt"
    )


@stores_result
def phone_mart_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    arrived_since: datetime = YEAR_START,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Merge newly loaded contacts into the mart and return the rows that changed.

    If the target has no mart yet, it is first built from the earlier contacts.
    """
    contacts = read_contacts(spark, source)
    master_data = read_master_data(spark, source, run_time)
    is_new = col("processed_dttm") >= timestamp_literal(arrived_since)
    mart_tables = PhoneMart(spark, resolve_target_folder(spark, target))
    if not mart_tables.mart.latest():
        mart_tables.build(contacts.filter(~is_new), master_data)
    return format_temporal_columns(
        mart_tables.refresh(contacts, contacts.filter(is_new), master_data),
        "business_end_dt",
    )


@stores_result
def phone_mart_checks(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build the mart, validate it against the business rules, and publish the failures and a summary."""
    target = resolve_target_folder(spark, target)
    results = phones.check_phone_mart(_build_mart(spark, source, target, run_time))
    summary = reduce(DataFrame.union, (result.summary() for result in results.values()))
    tables = {"summary": summary} | {
        f"failing_{grain}": result.failures() for grain, result in results.items()
    }
    writes = (
        partial(publish, df, target, f"phone_mart_checks/{name}")
        for name, df in tables.items()
    )
    return run_concurrently(spark, *writes)[0]


def customer_main_phone(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Select the main phone number for each current individual customer."""
    master_data = read_master_data(spark, source, run_time)
    flagged = survivorship.flag_duplicates(
        build_weighted_contacts(read_contacts(spark, source), master_data)
    )
    return survivorship.select_main_phones(flagged, master_data.customers(), run_time)


def contact_drop_reasons(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count raw contacts by outcome: either mapped to a customer, or the reason they were dropped."""
    return masters.count_contact_outcomes(
        read_contacts(spark, source), read_master_data(spark, source, run_time)
    )
