"""Master data cleanup jobs: merge chain resolution, duplicate detection, record linkage and golden records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyvault.functions.text import normal_name
from tallyvault.operators import golden, linkage, matching, similarity
from tallyvault.operators.masters import MASTER_SOURCE
from tallyvault.operators.versions import get_live_versions
from tallyvault.plans.defaults import RUN_TIME
from tallyvault.plans.inputs import read_bridge, read_contacts, read_master_data
from tallyvault.sources.folders import stores_result
from tallyvault.sources.raw import read_raw_table
from tallyvault.sources.stored import publish, resolve_target_folder


def master_chain_resolution(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Resolve chains of merged master records to the surviving record, which the mart's single-hop lookup misses."""
    return linkage.resolve_master_chains(read_bridge(spark, source), run_time)


def similar_master_names(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Find likely duplicate master records: those whose names are within an edit distance of two."""
    parties = get_live_versions(
        read_raw_table(spark, source, "counterparty"), ["counterparty_rk"], run_time
    )
    master_names = parties.filter(col("src_cd") == MASTER_SOURCE).select(
        col("counterparty_rk").alias("key"),
        normal_name("counterparty_name").alias("text"),
    )
    return similarity.find_similar_keys(master_names.filter("text != ''")).toDF(
        "rk_a", "rk_b", "distance"
    )


def master_match_model(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Train on the bridge table to propose master records for unmapped source-system parties."""
    return matching.propose_masters(
        read_master_data(spark, source, run_time), read_contacts(spark, source)
    )


def _build_golden_records(
    spark: SparkSession, source: str, run_time: datetime
) -> tuple[DataFrame, DataFrame]:
    return golden.build_golden_records(
        read_master_data(spark, source, run_time), read_contacts(spark, source)
    )


@stores_result
def golden_party_records(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Rebuild master data: publish the party-to-person mapping, then publish and return one record per person."""
    target = resolve_target_folder(spark, target)
    golden_records, members = _build_golden_records(spark, source, run_time)
    publish(members, target, "golden_party_members")
    return publish(golden_records, target, "golden_parties")


def golden_party_members(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Map each party record from every system to its golden record."""
    _, members = _build_golden_records(spark, source, run_time)
    return members
