"""Survivorship rules and versioning for the phone mart.

Surviving contacts are selected by aggregating per number or customer and joining back. A window function
would send all rows of a hot key, such as a placeholder number or the walk-in customer, to a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from tallyvault.functions.clock import OPEN_END_DATE
from tallyvault.functions.columns import exprs, as_struct, map_code_to_value
from tallyvault.functions.text import GOOD_QUALITY, quality_flag
from tallyvault.operators.masters import CUSTOMER
from tallyvault.operators.ordered import KeyedOrder, lead_struct, lag_struct
from tallyvault.operators.skew import HotKeys, lookup_join
from tallyvault.operators.versions import END, START, business_day, filter_valid_at
from tallyvault.sources.folders import materialize

# Priority points by source system and by contact type.
SOURCE_POINTS = {"MDMP": 500, "WAYN": 400, "RTLL": 300, "RTLS": 200, "CFTB": 100}
TYPE_POINTS = {
    "NotificPhone": 50,
    "ATMPhone": 40,
    "MobilePersonalPhone": 30,
    "MobileWorkNumber": 20,
    "HomePhone": 10,
}
PHONE_TYPES = tuple(TYPE_POINTS)

# The mart's contact type flags, and the tracked columns that trigger a new version when they change.
TYPE_FLAGS = {"notification_flg": "NotificPhone", "atm_flg": "ATMPhone"}
MART_FLAGS = (
    *TYPE_FLAGS,
    "trust_system_flg",
    "duplication_flg",
    "main_dup_flg",
    "main_phone_flg",
)
TRACKED_COLUMNS = (*MART_FLAGS, "contact_quality_code")

# A customer's rows are ordered by start date; the other columns are tiebreakers. Nulls sort last.
VERSION_ORDER = (
    START,
    "phone_num",
    END,
    "src_cd",
    "phone_type_cd",
    "contact_quality_code",
    "trust_system_flg",
)


@dataclass(frozen=True)
class PriorityRules:
    """Priority points per criterion. Each uses its own decimal digit, so it outweighs all lower criteria combined."""

    unexpired: int = 100_000
    trusted: int = 10_000
    good_quality: int = 1_000
    sources: Mapping[str, int] = field(default_factory=SOURCE_POINTS.copy)
    types: Mapping[str, int] = field(default_factory=TYPE_POINTS.copy)
    latest: int = 1
    quality_pattern: str = GOOD_QUALITY


DEFAULT_RULES = PriorityRules()


def add_indicator_flags(
    rows: DataFrame, column: str, flag_values: Mapping[str, str]
) -> DataFrame:
    """Add a boolean column per flag that is true when ``column`` equals the flag's value. Nulls yield false."""
    return rows.withColumns(
        {name: col(column).eqNullSafe(value) for name, value in flag_values.items()}
    )


def filter_phone_contacts(contacts: DataFrame) -> DataFrame:
    """Return master contacts with one of the five phone types and a non-null number."""
    return contacts.filter(col("phone_type_cd").isin(*PHONE_TYPES)).filter(
        "phone_num IS NOT NULL"
    )


def priority_weight(
    contacts: DataFrame, as_of: date | datetime, rules: PriorityRules = DEFAULT_RULES
) -> DataFrame:
    """Add a priority ``weight`` to each master contact. It is null if the trust flag or end date is null."""
    weight = (
        expr(f"""CAST({END} > DATE '{business_day(as_of)}' AS INT) * {rules.unexpired}
                + CAST(trust_system_flg AS INT) * {rules.trusted}
                + CAST(date_weight_flg AS INT) * {rules.latest}""")
        + quality_flag("contact_quality_code", rules.quality_pattern).cast("int")
        * rules.good_quality
        + map_code_to_value("src_cd", rules.sources)
        + map_code_to_value("phone_type_cd", rules.types)
    )
    return contacts.withColumn("weight", weight)


def find_hot_numbers_and_customers(contacts: DataFrame) -> HotKeys:
    """Detect hot join keys for both ``flag_duplicates`` and ``flag_main_phone``."""
    return HotKeys.find_in(contacts, ["phone_num", END], [CUSTOMER])


def flag_duplicates(weighted: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Add ``duplication_flg`` and ``main_dup_flg``.

    Rows are duplicates if they share a phone number and end date. A duplicate is flagged as main if it has
    the highest weight for its number across all end dates; non-duplicates are always main. The window
    function runs only after aggregating to one row per number and end date.
    """
    duplicate_groups = (
        weighted.filter("phone_num IS NOT NULL")
        .groupBy("phone_num", END)
        .agg(*exprs("count(*) AS sharers", "max(weight) AS top"))
        .selectExpr(
            "phone_num", END, "sharers", "max(top) OVER (PARTITION BY phone_num) AS top"
        )
        .filter("sharers > 1")
    )
    return lookup_join(
        weighted, duplicate_groups, ["phone_num", END], hot=hot, nulls_match=True
    ).selectExpr(
        *weighted.columns,
        "sharers IS NOT NULL AS duplication_flg",
        "sharers IS NULL OR weight = top AS main_dup_flg",
    )


def flag_main_phone(
    rows: DataFrame, weight_source: DataFrame | None = None, hot: HotKeys | None = None
) -> DataFrame:
    """Add ``main_phone_flg``, which is true for each customer's highest-weight rows, including ties.

    ``weight_source`` is an optional upstream DataFrame with the same customers and weights that is cheaper to read.
    """
    max_weights = (
        (rows if weight_source is None else weight_source)
        .groupBy(CUSTOMER)
        .agg(expr("max(weight) AS top"))
    )
    joined = lookup_join(rows, max_weights, [CUSTOMER], hot=hot)
    return joined.withColumn(
        "main_phone_flg", expr("coalesce(weight = top, false)")
    ).drop("top")


def add_survivorship_flags(
    weighted: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Flag survivors per number and per customer. ``weighted`` is read several times, so materialize it first."""
    if hot is None:
        hot = find_hot_numbers_and_customers(weighted)
    return flag_main_phone(flag_duplicates(weighted, hot), weighted, hot)


def compress_versions(
    rows: DataFrame,
    tracked_columns: Sequence[str] = TRACKED_COLUMNS,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Drop rows whose tracked columns are unchanged from the previous row for the same customer and number.

    Using the number as a sort key rather than a partition key lets ``close_intervals`` reuse the shuffle.
    """
    compared_columns = ["phone_num", *tracked_columns]
    order = KeyedOrder(
        rows,
        [CUSTOMER],
        list(dict.fromkeys(["phone_num", *VERSION_ORDER])),
        hot,
        nulls_last=True,
    )
    with_prior = order.scan(rows, prior=lag_struct(*compared_columns))
    return with_prior.filter(
        ~col("prior").eqNullSafe(as_struct(compared_columns))
    ).drop("prior")


def close_intervals(
    rows: DataFrame,
    keys: Sequence[str] = (CUSTOMER,),
    open_end: date = OPEN_END_DATE,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``business_end_dt``: the start date of the key's next row, or ``open_end`` if there is none.

    By default, a customer's next row closes the interval even if its number differs; add ``phone_num`` to ``keys``
    to close intervals per number instead.
    """
    order = KeyedOrder(
        rows,
        keys,
        [name for name in VERSION_ORDER if name not in keys],
        hot,
        nulls_last=True,
    )
    with_next = order.scan(rows, next=lead_struct(START))
    return with_next.withColumn(
        "business_end_dt", coalesce(f"next.{START}", lit(open_end))
    ).drop("next")


def build_mart_versions(flagged: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Build the versioned phone mart rows from master contacts with survivorship flags."""
    if hot is None:
        hot = HotKeys.find(flagged.select(CUSTOMER))
    # Splitting a hot customer key reads the input several times, so materialize it to avoid recomputation.
    maybe_materialize = materialize if hot else lambda rows: rows
    versions = compress_versions(
        maybe_materialize(add_indicator_flags(flagged, "phone_type_cd", TYPE_FLAGS)),
        hot=hot,
    )
    return select_mart_columns(close_intervals(maybe_materialize(versions), hot=hot))


def select_mart_columns(versions: DataFrame) -> DataFrame:
    """Select the eleven output columns of the phone mart."""
    return versions.selectExpr(
        CUSTOMER,
        "phone_type_cd",
        f"{START} AS business_start_dt",
        "business_end_dt",
        "phone_num",
        *MART_FLAGS,
    )


def select_main_phones(
    contacts: DataFrame, customers: DataFrame, as_of: date | datetime
) -> DataFrame:
    """Select one main phone number per customer from contacts processed by ``flag_duplicates``.

    This is the highest-weight phone valid at ``as_of`` among the rows with ``main_dup_flg`` set, which excludes
    duplicates outranked by another contact with the same number.
    """
    candidates = filter_phone_contacts(filter_valid_at(contacts, as_of)).filter(
        "weight IS NOT NULL AND main_dup_flg"
    )
    main_phones = candidates.groupBy(CUSTOMER).agg(
        *exprs(
            "min(struct(-weight AS rank, phone_num, phone_type_cd, src_cd, weight)) AS best",
            "count(DISTINCT phone_num) AS numbers",
        )
    )
    return customers.join(main_phones, CUSTOMER, "left").selectExpr(
        CUSTOMER,
        "best.phone_num",
        "best.phone_type_cd",
        "best.src_cd",
        "best.weight",
        "coalesce(numbers, 0) AS candidate_numbers",
    )


def compute_net_difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each distinct row whose count differs between two tables, with ``copies_change`` as new minus old."""
    signed = old.selectExpr("*", "-1 AS sign").unionByName(
        new.selectExpr("*", "1 AS sign")
    )
    return (
        signed.groupBy(*old.columns)
        .agg(expr("sum(sign) AS copies_change"))
        .filter("copies_change != 0")
    )
