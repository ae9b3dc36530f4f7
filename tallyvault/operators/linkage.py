"""Link validation and chain resolution for the bridge table that maps source-system parties to master records."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from tallyvault.functions.columns import exprs
from tallyvault.operators.graph import resolve_roots
from tallyvault.operators.masters import MASTER_SOURCE, filter_known_sources
from tallyvault.operators.skew import HotKeys, lookup_join
from tallyvault.operators.versions import START, is_valid_at, filter_valid_at


def master_rows(parties: DataFrame, as_of: date | datetime) -> DataFrame:
    """Return the current party records from the master system."""
    return filter_valid_at(parties, as_of).filter(col("src_cd") == MASTER_SOURCE)


def source_rows(parties: DataFrame, as_of: date | datetime) -> DataFrame:
    """Return the current party records from the known non-master source systems."""
    return filter_known_sources(filter_valid_at(parties, as_of)).filter(
        col("src_cd") != MASTER_SOURCE
    )


def find_invalid_links(
    parties: DataFrame, bridge: DataFrame, as_of: date | datetime
) -> DataFrame:
    """Return the current source-system parties that don't map to exactly one current master record."""
    valid_masters = (
        master_rows(parties, as_of)
        .selectExpr("counterparty_rk AS master", "true AS is_valid")
        .distinct()
    )
    current_master = when(is_valid_at(as_of), col("uniq_counterparty_rk"))
    links = bridge.select("counterparty_rk", current_master.alias("master"))
    link_counts = (
        lookup_join(
            links.distinct(),
            valid_masters,
            ["master"],
            hot=HotKeys.find(links.select("master")),
        )
        .groupBy("counterparty_rk")
        .agg(*exprs("count(master) AS masters", "count(is_valid) AS valid_masters"))
    )
    source_keys = source_rows(parties, as_of).select("counterparty_rk").distinct()
    findings = source_keys.join(link_counts, "counterparty_rk", "left").selectExpr(
        "counterparty_rk",
        """CASE WHEN masters IS NULL THEN 'never_linked'
                WHEN masters = 0 THEN 'no_current_link'
                WHEN masters > 1 THEN 'several_masters'
                WHEN valid_masters = 0 THEN 'invalid_master' END AS finding""",
        "coalesce(masters, 0) AS masters",
    )
    return findings.filter("finding IS NOT NULL")


def resolve_master_chains(bridge: DataFrame, as_of: date | datetime) -> DataFrame:
    """Resolve each party to its surviving record through its latest current link and the links of merged masters."""
    latest_target = expr(
        f"min(struct(-unix_date({START}), uniq_counterparty_rk)).uniq_counterparty_rk AS target"
    )
    links = filter_valid_at(bridge, as_of).filter(
        "counterparty_rk != uniq_counterparty_rk"
    )
    return resolve_roots(
        links.groupBy(col("counterparty_rk").alias("node")).agg(latest_target)
    ).selectExpr(
        "node AS counterparty_rk",
        "root AS final_rk",
        "CAST(hops AS INT) AS hops",
        "root IS NULL AS endless",
    )
