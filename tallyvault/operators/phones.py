"""Data quality checks for the phone mart and analyses of its source contacts."""

from datetime import date, datetime
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from tallyvault.functions.columns import exprs, map_code_to_value
from tallyvault.functions.numbers import percentage
from tallyvault.functions.text import phone_digits
from tallyvault.operators.graph import connected_components
from tallyvault.operators.masters import CUSTOMER, SOURCE_BITS, source_bit
from tallyvault.operators.periods import find_best_covering_value, assign_island_ids
from tallyvault.operators.skew import HotKeys, lookup_join
from tallyvault.operators.survivorship import TYPE_POINTS, filter_phone_contacts
from tallyvault.operators.versions import END, START, filter_valid_at
from tallyvault.sources.folders import materialize

# Numbers shared by more customers than this are treated as placeholders or switchboards, not household numbers.
MAX_HOUSEHOLD_HOLDERS = 10


class CheckResult(NamedTuple):
    """Checked records, with one boolean column per check that is true on failure."""

    units: DataFrame
    checks: tuple[str, ...]

    def failures(self) -> DataFrame:
        """Return the records that fail at least one check."""
        return self.units.filter(" OR ".join(self.checks))

    def summary(self) -> DataFrame:
        """Return the number of checked records and violations for each check."""
        counts = self.units.selectExpr(
            "count(*) AS checked",
            *(f"count_if({name}) AS {name}" for name in self.checks),
        )
        return counts.unpivot("checked", None, "check_name", "violations").select(
            "check_name", "checked", "violations"
        )


def check_phone_mart(mart: DataFrame) -> dict[str, CheckResult]:
    """Check business rules by grain: one main number per customer, one owner per shared number, valid periods."""
    main_number = "IF(main_phone_flg, phone_num, NULL)"
    owner = f"IF(main_dup_flg, {CUSTOMER}, NULL)"
    customers = mart.groupBy(CUSTOMER).agg(
        *exprs(
            "count_if(main_phone_flg) = 0 AS no_main_phone",
            f"min({main_number}) IS DISTINCT FROM max({main_number}) AS several_main_phones",
        )
    )
    numbers = (
        mart.filter("duplication_flg")
        .groupBy("phone_num")
        .agg(
            *exprs(
                f"count({owner}) = 0 AS shared_without_owner",
                f"min({owner}) IS DISTINCT FROM max({owner}) AS shared_several_owners",
            )
        )
    )
    rows = mart.selectExpr(
        "*", "(business_start_dt < business_end_dt) IS NOT TRUE AS bad_period"
    )
    return {
        "customers": CheckResult(customers, ("no_main_phone", "several_main_phones")),
        "numbers": CheckResult(
            numbers, ("shared_without_owner", "shared_several_owners")
        ),
        "rows": CheckResult(rows, ("bad_period",)),
    }


def get_phone_periods(contacts: DataFrame) -> DataFrame:
    """Return phone contacts valid for at least one day, with bounds renamed to ``start_date`` and ``end_date``."""
    return (
        filter_phone_contacts(contacts)
        .filter(f"{START} < {END}")
        .withColumnsRenamed({START: "start_date", END: "end_date"})
    )


def merge_holding_periods(contacts: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent validity periods for each customer and phone number."""
    keys = [CUSTOMER, "phone_num"]
    by_start_date = (
        get_phone_periods(contacts)
        .withColumn("source_bit", source_bit())
        .groupBy(*keys, "start_date")
    )
    periods = by_start_date.agg(
        *exprs(
            "max(end_date) AS end_date",
            "count(*) AS rows",
            "bit_or(source_bit) AS bits",
        )
    )
    by_island = assign_island_ids(periods, keys).groupBy(*keys, "island")
    return by_island.agg(
        *exprs(
            "min(start_date) AS start_date",
            "max(end_date) AS end_date",
            "sum(rows) AS contact_rows",
            "CAST(bit_count(bit_or(bits)) AS BIGINT) AS sources",
        )
    ).drop("island")


def get_current_numbers(contacts: DataFrame, as_of: date | datetime) -> DataFrame:
    """Return phone contacts valid at ``as_of`` that have a complete number, normalized as ``phone_digits``."""
    numbers = filter_phone_contacts(filter_valid_at(contacts, as_of)).withColumn(
        "phone_digits", phone_digits("phone_num")
    )
    return numbers.filter("phone_digits IS NOT NULL")


def find_shared_numbers(numbers: DataFrame) -> DataFrame:
    """Find numbers from ``get_current_numbers`` that multiple customers share, regardless of formatting."""
    by_number = numbers.withColumn("source_bit", source_bit()).groupBy("phone_digits")
    return by_number.agg(
        *exprs(
            f"count(DISTINCT {CUSTOMER}) AS customers",
            "count(DISTINCT phone_num) AS spellings",
            "CAST(bit_count(bit_or(source_bit)) AS BIGINT) AS sources",
            f"min(struct(-unix_date({START}), {CUSTOMER})).{CUSTOMER} AS newest_customer_rk",
        )
    ).filter("customers > 1")


def compute_source_agreement(numbers: DataFrame) -> DataFrame:
    """For each source pair, count customers present in both sources and those with a matching number in both.

    ``numbers`` is the output of ``get_current_numbers``. Five sources form only ten pairs, so each customer
    is aggregated to a bitmask of sources and a bitmask of agreeing pairs.
    """
    source_pairs = [
        (1 << index, src_a, src_b, SOURCE_BITS[src_a] | SOURCE_BITS[src_b])
        for index, (src_a, src_b) in enumerate(combinations(sorted(SOURCE_BITS), 2))
    ]
    agreement_sql = " | ".join(
        f"IF(bits & {mask} = {mask}, {pair_bit}, 0)"
        for pair_bit, _, _, mask in source_pairs
    )
    customers = (
        numbers.withColumn("source_bit", source_bit())
        .groupBy(CUSTOMER, "phone_digits")
        .agg(expr("bit_or(source_bit) AS bits"))
        .groupBy(CUSTOMER)
        .agg(*exprs("bit_or(bits) AS bits", f"bit_or({agreement_sql}) AS agreeing"))
    )
    stack_args = ", ".join(
        f"{pair_bit}, '{src_a}', '{src_b}', {mask}"
        for pair_bit, src_a, src_b, mask in source_pairs
    )
    return (
        customers.selectExpr(
            "*",
            f"stack({len(source_pairs)}, {stack_args}) AS (pair_bit, src_a, src_b, pair_sources)",
        )
        .filter("bits & pair_sources = pair_sources")
        .groupBy("src_a", "src_b")
        .agg(
            *exprs(
                "count(*) AS customers",
                "count_if(agreeing & pair_bit != 0) AS agreeing_customers",
            )
        )
        .withColumn(
            "agreement_percentage", percentage("agreeing_customers", "customers")
        )
    )


def group_customers_by_phone(
    numbers: DataFrame, max_holders: int = MAX_HOUSEHOLD_HOLDERS
) -> DataFrame:
    """Group customers linked directly or transitively by shared numbers from ``get_current_numbers``.

    Each holder of a number gets a single edge to the holder with the lowest key, which avoids generating all pairs.
    """
    customer_phones = materialize(numbers.select(CUSTOMER, "phone_digits").distinct())
    shared_numbers = (
        customer_phones.groupBy("phone_digits")
        .agg(*exprs("count(*) AS holders", f"min({CUSTOMER}) AS other"))
        .filter(f"holders BETWEEN 2 AND {max_holders}")
    )
    edges = lookup_join(
        customer_phones, shared_numbers, ["phone_digits"], "inner"
    ).selectExpr(f"{CUSTOMER} AS node", "other")
    components = connected_components(edges)
    component_sizes = components.groupBy("component").agg(expr("count(*) AS size"))
    groups = lookup_join(components, component_sizes, ["component"]).withColumnRenamed(
        "node", CUSTOMER
    )
    customers = (
        customer_phones.select(CUSTOMER).distinct().join(groups, CUSTOMER, "left")
    )
    return customers.selectExpr(
        CUSTOMER,
        f"coalesce(component, {CUSTOMER}) AS group_rk",
        "coalesce(size, 1) AS group_size",
    )


def get_phone_at_link_start(links: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return the customer's preferred phone as of the earliest start date of each customer-account link."""
    link_starts = (
        links.filter("NOT deleted_flg")
        .groupBy("counterparty_rk", "account_num")
        .agg(expr(f"min({START}) AS day"))
    )
    preference = struct(
        -map_code_to_value("phone_type_cd", TYPE_POINTS),
        expr("-unix_date(start_date)"),
        "phone_num",
        "phone_type_cd",
    )
    phones = get_phone_periods(contacts).select(
        col(CUSTOMER).alias("counterparty_rk"),
        "start_date",
        "end_date",
        preference.alias("value"),
    )
    preferred_phones = find_best_covering_value(
        link_starts, materialize(phones), ["counterparty_rk"], best="min"
    )
    hot = HotKeys.find(links.select("counterparty_rk", START))
    return lookup_join(
        link_starts, preferred_phones, ["counterparty_rk", "day"], hot=hot
    ).selectExpr(
        "counterparty_rk",
        "account_num",
        "day AS linked_date",
        "value.phone_num",
        "value.phone_type_cd",
    )
