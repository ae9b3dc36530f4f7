"""Customer master data and the mapping of contacts from all source systems to master customers."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyvault.functions.columns import map_code_to_value
from tallyvault.operators.skew import HotKeys, dictionary_join, lookup_join
from tallyvault.operators.versions import END, START, filter_valid_at

# The master system, its party type label for individuals, and the source systems from most to least trusted.
MASTER_SOURCE = "MDMP"
INDIVIDUAL_LABEL = "физическое лицо"
SOURCES = ("MDMP", "WAYN", "RTLL", "RTLS", "CFTB")

SOURCE_BITS = {source: 1 << index for index, source in enumerate(SOURCES)}

CUSTOMER = "mdm_customer_rk"

_IS_MASTER_SOURCE = f"src_cd = '{MASTER_SOURCE}'"


def select_individuals(
    parties: DataFrame,
    party_types: DataFrame,
    source: str = MASTER_SOURCE,
    label: str = INDIVIDUAL_LABEL,
) -> DataFrame:
    """Return all versions of a source's parties whose type matches ``label``, once per matching lookup row."""
    in_source = col("src_cd") == source
    type_codes = party_types.filter(
        in_source & (col("counterparty_type_desc") == label)
    ).select("counterparty_type_cd")
    individuals = dictionary_join(
        parties.filter(in_source), type_codes, ["counterparty_type_cd"], "inner"
    )
    return individuals.selectExpr(
        "counterparty_rk", START, END, "counterparty_type_cd", "src_cd"
    )


def filter_known_sources(df: DataFrame) -> DataFrame:
    """Filter to rows from the five source systems that feed the mart."""
    return df.filter(col("src_cd").isin(*SOURCES))


def source_bit() -> Column:
    """Return the bit flag for a row's source system, so that sets of sources aggregate as integer bitmasks."""
    return map_code_to_value("src_cd", SOURCE_BITS)


@dataclass(frozen=True)
class MasterData:
    """A point-in-time view of individual customers and the source-system parties mapped to them."""

    parties: DataFrame
    types: DataFrame
    bridge: DataFrame
    as_of: date | datetime

    def customers(self) -> DataFrame:
        """Return the distinct keys of current individuals in the master system."""
        individuals = select_individuals(
            filter_valid_at(self.parties, self.as_of), self.types
        )
        return individuals.selectExpr(f"counterparty_rk AS {CUSTOMER}").distinct()

    def links(self) -> DataFrame:
        """Return the distinct current party-to-master links, without validating the master record."""
        current = filter_valid_at(self.bridge, self.as_of)
        return (
            current.selectExpr("counterparty_rk", f"uniq_counterparty_rk AS {CUSTOMER}")
            .dropna()
            .distinct()
        )

    def hot_keys(self, *other_dfs: DataFrame) -> HotKeys:
        """Find the hot master keys in the bridge table, along with the hot keys of ``other_dfs``."""
        return HotKeys.find(self.bridge.select("uniq_counterparty_rk"), *other_dfs)

    def routes(self, hot: HotKeys | None = None) -> DataFrame:
        """Return the party-to-customer mapping for contacts. Master-system parties map to themselves (``direct``);
        others map through one bridge table hop. Only mappings that resolve to a customer are included.
        """
        customers = self.customers()
        hot = self.hot_keys() if hot is None else hot
        bridge_mappings = lookup_join(
            self.links(), customers, [CUSTOMER], "left_semi", hot=hot
        )
        direct_mappings = customers.selectExpr(
            f"{CUSTOMER} AS counterparty_rk", CUSTOMER, "true AS direct"
        )
        return direct_mappings.unionByName(
            bridge_mappings.selectExpr("*", "false AS direct")
        )


def resolve_master_key(
    contacts: DataFrame,
    mappings: DataFrame,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the master customer key to each contact, producing one row per matching customer.

    With ``how="left"``, unmatched contacts are kept with a null customer key.
    """
    sources_sql = ", ".join(f"'{source}'" for source in SOURCES)
    join_condition = f"src_cd IN ({sources_sql}) AND IF(direct, {_IS_MASTER_SOURCE}, NOT {_IS_MASTER_SOURCE})"
    return lookup_join(
        contacts, mappings, ["counterparty_rk"], how, hot=hot, condition=join_condition
    ).drop("direct")


def flag_latest(
    df: DataFrame,
    reference_df: DataFrame,
    key_col: str,
    time_col: str,
    flag_col: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Flag rows whose ``time_col`` equals the latest value for their key in ``reference_df``. The join is null-safe."""
    latest = reference_df.groupBy(key_col).agg(F.max(time_col).alias("_latest"))
    joined = lookup_join(df, latest, [key_col], hot=hot, nulls_match=True)
    return joined.withColumn(
        flag_col, expr(f"coalesce({time_col} = _latest, false)")
    ).drop("_latest")


def get_customer_contacts(
    contacts: DataFrame, master_data: MasterData, hot: HotKeys | None = None
) -> DataFrame:
    """Return the contacts that map to a customer, using the mart's column names. Duplicates are not removed."""
    if hot is None:
        hot = master_data.hot_keys(contacts.select("counterparty_rk"))
    return resolve_master_key(contacts, master_data.routes(hot), hot=hot).selectExpr(
        CUSTOMER,
        START,
        END,
        "contact_type_cd AS phone_type_cd",
        "contact_desc AS phone_num",
        "trust_system_flg",
        "contact_quality_code",
        "src_cd",
    )


def build_master_contacts(contacts: DataFrame, master_data: MasterData) -> DataFrame:
    """Return the deduplicated contacts of each customer.

    ``date_weight_flg`` marks a phone number's latest start date across all contacts from the five sources.
    If only an unmatched contact has that date, none of the number's output rows is flagged.
    """
    contacts = filter_known_sources(contacts)
    hot = master_data.hot_keys(
        contacts.select("counterparty_rk"), contacts.select("contact_desc")
    )
    start_dates = contacts.selectExpr("contact_desc AS phone_num", START)
    customer_contacts = get_customer_contacts(contacts, master_data, hot)
    return flag_latest(
        customer_contacts, start_dates, "phone_num", START, "date_weight_flg", hot
    ).distinct()


def count_contact_outcomes(contacts: DataFrame, master_data: MasterData) -> DataFrame:
    """Count contacts by source and outcome: matched to a customer, or the reason for not matching."""
    customers = master_data.customers().selectExpr("*", "true AS is_customer")
    mapped_parties = (
        lookup_join(
            master_data.links(), customers, [CUSTOMER], hot=master_data.hot_keys()
        )
        .groupBy("counterparty_rk")
        .agg(expr("count(is_customer) > 0 AS reaches_customer"))
    )
    counts_by_party = (
        contacts.groupBy("counterparty_rk", "src_cd")
        .count()
        .join(mapped_parties, "counterparty_rk", "left")
        .join(
            customers.withColumnRenamed(CUSTOMER, "counterparty_rk"),
            "counterparty_rk",
            "left",
        )
        .withColumn("known_source", col("src_cd").isin(*SOURCES))
    )
    outcome = expr(f"""CASE WHEN known_source IS NOT TRUE THEN 'other_source'
                 WHEN counterparty_rk IS NULL THEN 'no_owner'
                 WHEN NOT {_IS_MASTER_SOURCE} AND reaches_customer IS NULL THEN 'unmapped'
                 WHEN IF({_IS_MASTER_SOURCE}, is_customer, reaches_customer) THEN 'kept'
                 ELSE 'not_individual' END AS outcome""")
    return counts_by_party.groupBy("src_cd", outcome).agg(
        expr("sum(count) AS contact_rows")
    )
