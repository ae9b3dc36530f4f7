"""Queries over the versioned model of parties, accounts and the links between them."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, trunc

from tallyvault.functions.columns import exprs
from tallyvault.operators.calendar import running_daily_counts
from tallyvault.operators.graph import find_nearest_seeds
from tallyvault.operators.periods import build_timeline
from tallyvault.operators.skew import HotKeys, dictionary_join, lookup_join
from tallyvault.operators.versions import (
    business_day,
    get_live_versions,
    to_ranked_periods,
)
from tallyvault.sources.folders import materialize

# Account status codes.
STATUS_NAMES = {1: "open", 2: "closed", 3: "blocked", 4: "arrested", 5: "reserved"}
BLOCKED, ARRESTED = 3, 4
IS_RESTRICTED = f"status_cd IN ({BLOCKED}, {ARRESTED})"

ACCOUNT_KEY = ["account_num"]
PARTY_KEY = ["counterparty_rk"]
LINK_KEY = ["account_num", "counterparty_rk"]

# Cutoff for the initial year-end report: it includes versions processed before this day of January.
REPORTING_DAY = 10


@dataclass(frozen=True)
class AccountLookups:
    """Lookup tables that map account codes to names. Without ``statuses``, only the status code is returned."""

    currencies: DataFrame
    balance_accounts: DataFrame
    branches: DataFrame
    party_types: DataFrame
    statuses: DataFrame | None = None


def _find_hot_link_keys(links: DataFrame) -> HotKeys:
    return HotKeys.find_in(links, ACCOUNT_KEY, PARTY_KEY)


def get_active_holdings(
    accounts: DataFrame,
    links: DataFrame,
    as_of: date | datetime,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return one row per active link to an active account, with the account version in effect at ``as_of``."""
    holders = get_live_versions(links, LINK_KEY, as_of).select(*LINK_KEY)
    hot_keys = _find_hot_link_keys(links) if hot_keys is None else hot_keys
    return lookup_join(
        holders,
        get_live_versions(accounts, ACCOUNT_KEY, as_of),
        ACCOUNT_KEY,
        "inner",
        hot=hot_keys,
    )


def account_snapshot(
    accounts: DataFrame,
    links: DataFrame,
    parties: DataFrame,
    lookups: AccountLookups,
    as_of: date | datetime,
) -> DataFrame:
    """Return one row per account and holder active at ``as_of``, enriched with names from the lookup tables."""
    hot_keys = _find_hot_link_keys(links)
    holders = get_live_versions(parties, PARTY_KEY, as_of).select(
        *PARTY_KEY, "counterparty_name", "counterparty_type_cd", "src_cd"
    )
    snapshot = lookup_join(
        get_active_holdings(accounts, links, as_of, hot_keys),
        holders,
        PARTY_KEY,
        "inner",
        hot=hot_keys,
    )

    type_key = ["counterparty_type_cd", "src_cd"]
    type_labels = lookups.party_types.filter("NOT deleted_flg").groupBy(*type_key)
    label = expr("max(counterparty_type_desc) AS counterparty_type_desc")
    snapshot = dictionary_join(snapshot, type_labels.agg(label), type_key)

    output_cols = []
    for code, name, lookup in (
        ("status_cd", "status_name", lookups.statuses),
        ("currency_cd", "currency_abc_cd", lookups.currencies),
        ("second_order_account_num", "balance_name", lookups.balance_accounts),
        ("bank_cd", "bank_name", lookups.branches),
    ):
        output_cols.append(code)
        if lookup is not None:
            snapshot = dictionary_join(
                snapshot,
                get_live_versions(lookup, [code], as_of).select(code, name),
                [code],
            )
            output_cols.append(name)
    return snapshot.selectExpr(
        *LINK_KEY,
        "counterparty_name",
        "counterparty_type_desc",
        "account_type",
        "account_open_date",
        *output_cols,
    )


def owner_timeline(accounts: DataFrame, links: DataFrame) -> DataFrame:
    """Build the account ownership history as periods of constant status and branch.

    Each side is merged into maximal periods first. An account's periods don't overlap, so a link matches at most
    one per calendar day, and the intersection of two maximal periods is itself maximal.
    """
    account_periods = build_timeline(
        to_ranked_periods(accounts, ACCOUNT_KEY),
        ACCOUNT_KEY,
        "IF(value.deleted_flg, NULL, struct(value.status_cd, value.bank_cd))",
    ).withColumnsRenamed({"start_date": "state_start", "end_date": "state_end"})
    link_periods = build_timeline(
        to_ranked_periods(links, LINK_KEY), LINK_KEY, "nullif(value.deleted_flg, true)"
    ).drop("state")
    overlap = "start_date < state_end AND state_start < end_date"
    hot_keys = HotKeys.find(links.select(*ACCOUNT_KEY))
    return lookup_join(
        link_periods,
        account_periods,
        ACCOUNT_KEY,
        "inner",
        hot=hot_keys,
        condition=overlap,
    ).selectExpr(
        *LINK_KEY,
        "greatest(start_date, state_start) AS start_date",
        "least(end_date, state_end) AS end_date",
        "state.*",
    )


def month_end_counts(accounts: DataFrame, as_of: date | datetime) -> DataFrame:
    """Count active and restricted accounts per branch and currency at every month end up to ``as_of``.

    A period covers a month end if and only if it starts in or before that month and ends in a later one.
    Period bounds are therefore truncated to months, and only months in which an account changes are processed.
    """
    monthly_periods = to_ranked_periods(accounts, ACCOUNT_KEY).withColumns(
        {bound: trunc(bound, "month") for bound in ("start_date", "end_date")}
    )
    state = f"struct(value.bank_cd, value.currency_cd, CAST(value.{IS_RESTRICTED} AS INT) AS restricted)"
    deltas = build_timeline(
        monthly_periods, ACCOUNT_KEY, f"IF(value.deleted_flg, NULL, {state})"
    ).selectExpr(
        "state.bank_cd",
        "state.currency_cd",
        """stack(2, start_date, 1, state.restricted, end_date, -1, -state.restricted)
           AS (day, live_accounts, restricted_accounts)""",
    )
    last_month_end = (business_day(as_of) + timedelta(days=1)).replace(
        day=1
    ) - timedelta(days=1)
    keys = ["bank_cd", "currency_cd"]
    count_cols = ["live_accounts", "restricted_accounts"]
    running_totals = running_daily_counts(
        deltas, keys, count_cols, last_month_end, "1 MONTH"
    )
    return running_totals.selectExpr("last_day(day) AS month_end", *keys, *count_cols)


def find_restatements(
    accounts: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Find year ends at which an account's initially reported status or branch differs from the final value.

    A version applies to the final view from its effective year, and to the reported view from the first year
    end reported after it was processed. Each account is aggregated to one row per such year.
    """
    versions = to_ranked_periods(accounts, ACCOUNT_KEY).selectExpr(
        "account_num",
        "value",
        f"greatest(year(start_date), {first_year}) AS final_year",
        f"greatest(final_year, year(date_sub(to_date(value.processed_dttm), {REPORTING_DAY - 1}))) AS known_year",
    )
    yearly_versions = (
        versions.selectExpr(
            "*", "stack(2, final_year, nullif(known_year, final_year)) AS year"
        )
        .filter(f"year <= {last_year}")
        .groupBy("account_num", "year")
        .agg(
            *exprs(
                "max(value) AS final",
                "max(IF(year = known_year, value, NULL)) AS reported",
            )
        )
    )
    over_clause = "OVER (PARTITION BY account_num ORDER BY year)"
    views = yearly_versions.selectExpr(
        "account_num",
        "year",
        f"coalesce(lead(year) {over_clause} - 1, {last_year}) AS until_year",
        f"max(reported) {over_clause} AS reported",
        f"max(final) {over_clause} AS final",
    )
    output_cols = {
        f"{view}_{name}": expr(f"IF({view}.deleted_flg, NULL, {view}.{name})")
        for view in ("reported", "final")
        for name in ("status_cd", "bank_cd")
    }
    return (
        views.withColumns(output_cols)
        .filter(
            "reported_status_cd IS DISTINCT FROM final_status_cd OR reported_bank_cd IS DISTINCT FROM final_bank_cd"
        )
        .withColumn("year", expr("explode(sequence(year, until_year))"))
        .selectExpr("make_date(year, 12, 31) AS year_end", "account_num", *output_cols)
    )


def portfolio_totals(
    accounts: DataFrame,
    links: DataFrame,
    balance_accounts: DataFrame,
    as_of: date | datetime,
) -> DataFrame:
    """Roll up active accounts and distinct holders by the chart of accounts, with subtotals and a grand total."""
    chart_key = ["second_order_account_num"]
    levels = ["first_order_account_num", *chart_key, "currency_cd"]
    chart = get_live_versions(balance_accounts, chart_key, as_of).select(*levels[:2])
    active_accounts = get_live_versions(accounts, ACCOUNT_KEY, as_of).select(
        *ACCOUNT_KEY, *levels[1:]
    )
    classified = materialize(
        dictionary_join(active_accounts, chart, chart_key).fillna(
            {levels[0]: "unknown"}
        )
    )
    holders = get_live_versions(links, LINK_KEY, as_of).select(*LINK_KEY)
    holdings = lookup_join(
        holders,
        classified,
        ACCOUNT_KEY,
        "inner",
        hot=HotKeys.find(links.select(*ACCOUNT_KEY)),
    )
    facts = holdings.selectExpr(*levels, "0 AS accounts", *PARTY_KEY).union(
        classified.selectExpr(*levels, "1", "NULL")
    )

    count_exprs = exprs(
        "coalesce(sum(accounts), 0) AS accounts",
        "count(DISTINCT counterparty_rk) AS holders",
    )
    subtotals = facts.groupingSets([levels[:3], levels[:2], levels[:1]], *levels).agg(
        expr("3 - bit_count(grouping_id()) AS depth"), *count_exprs
    )
    # A rollup returns no grand total for empty input, but a global aggregate does.
    grand_total = facts.agg(expr("0 AS depth"), *count_exprs)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "depth", *levels, "accounts", "holders"
    )


def holder_indicators(holdings: DataFrame) -> DataFrame:
    """Aggregate the output of ``get_active_holdings`` into per-party metrics."""
    return holdings.groupBy(*PARTY_KEY).agg(
        *exprs(
            "count(*) AS live_accounts",
            "count(DISTINCT currency_cd) AS currencies",
            f"count_if({IS_RESTRICTED}) AS restricted_accounts",
            "min(account_open_date) AS first_open_date",
        )
    )


def distance_to_status(holdings: DataFrame, status: int = ARRESTED) -> DataFrame:
    """Compute each party's distance, in joint-account hops, to the nearest holder of an account in ``status``."""
    holdings = materialize(
        holdings.selectExpr(
            "counterparty_rk AS node", "account_num AS grp", "status_cd"
        )
    )
    distances = find_nearest_seeds(
        holdings.drop("status_cd"), holdings.filter(f"status_cd = {status}")
    )
    return distances.selectExpr(
        "node AS counterparty_rk", "distance", "seed AS seed_rk"
    )
