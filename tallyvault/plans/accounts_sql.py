"""DuckDB reference queries for the account model jobs."""

from tallyvault.plans.common_sql import version_order_sql, live_versions_sql

HOLDINGS_CTE = f"""
holdings AS (
    SELECT counterparty_rk, a.* FROM {live_versions_sql("bank_account")} a JOIN {live_versions_sql("counterparty_x_account")} USING (account_num)
)"""

ACCOUNT_SNAPSHOT_SQL = f"""
WITH {HOLDINGS_CTE}
SELECT account_num, counterparty_rk, counterparty_name,
    (
        SELECT max(counterparty_type_desc) FROM dict_counterparty_type t
        WHERE NOT t.deleted_flg AND t.counterparty_type_cd = p.counterparty_type_cd AND t.src_cd = p.src_cd
    ) AS counterparty_type_desc,
    account_type, account_open_date, status_cd, currency_cd, currency_abc_cd, second_order_account_num,
    balance_name, bank_cd, bank_name
FROM holdings JOIN {live_versions_sql("counterparty")} p USING (counterparty_rk)
LEFT JOIN {live_versions_sql("dict_currency")} USING (currency_cd)
LEFT JOIN {live_versions_sql("dict_balance_account")} USING (second_order_account_num)
LEFT JOIN {live_versions_sql("dict_bank_branch")} USING (bank_cd)
"""

OWNER_RUNS_CTE = f"""
turns AS (
    SELECT DISTINCT counterparty_rk, account_num,
        unnest([l.effective_from_date, l.effective_to_date, a.effective_from_date, a.effective_to_date]) AS day
    FROM counterparty_x_account l JOIN bank_account a USING (account_num)
),
linked AS (
    SELECT counterparty_rk, account_num, day
    FROM turns JOIN counterparty_x_account USING (counterparty_rk, account_num)
    WHERE effective_from_date <= day AND day < effective_to_date
    QUALIFY NOT deleted_flg AND row_number() OVER (
        PARTITION BY counterparty_rk, account_num, day ORDER BY {version_order_sql("counterparty_x_account")}
    ) = 1
),
held AS (
    SELECT counterparty_rk, account_num, day, status_cd, bank_cd
    FROM linked JOIN bank_account USING (account_num)
    WHERE effective_from_date <= day AND day < effective_to_date
    QUALIFY NOT deleted_flg AND row_number() OVER (
        PARTITION BY counterparty_rk, account_num, day ORDER BY {version_order_sql("bank_account")}
    ) = 1
),
switches AS (
    SELECT * FROM turns LEFT JOIN held USING (counterparty_rk, account_num, day)
    QUALIFY row(status_cd, bank_cd) IS DISTINCT FROM
        lag(row(status_cd, bank_cd)) OVER (PARTITION BY counterparty_rk, account_num ORDER BY day)
),
owner_runs AS (
    SELECT account_num, counterparty_rk, day AS start_date,
        lead(day) OVER (PARTITION BY counterparty_rk, account_num ORDER BY day) AS end_date, status_cd, bank_cd
    FROM switches QUALIFY status_cd IS NOT NULL
)"""

OWNER_TIMELINE_SQL = f"WITH {OWNER_RUNS_CTE} SELECT * REPLACE (end_date::VARCHAR AS end_date) FROM owner_runs"


def _year_end_view_sql(condition: str) -> str:
    return f"""(
    SELECT year_end, account_num, if(deleted_flg, NULL, status_cd) AS status, if(deleted_flg, NULL, bank_cd) AS bank
    FROM year_ends JOIN bank_account ON effective_from_date <= year_end AND {condition}
    QUALIFY row_number() OVER (PARTITION BY year_end, account_num ORDER BY {version_order_sql("bank_account")}) = 1
)"""


RESTATEMENTS_SQL = f"""
WITH year_ends AS (SELECT make_date(year, 12, 31) AS year_end FROM range(2012, 2025) years(year))
SELECT year_end, account_num, r.status AS reported_status_cd, r.bank AS reported_bank_cd,
    f.status AS final_status_cd, f.bank AS final_bank_cd
FROM {_year_end_view_sql("true")} f
LEFT JOIN {_year_end_view_sql("processed_dttm < year_end + 10")} r USING (year_end, account_num)
WHERE r.status IS DISTINCT FROM f.status OR r.bank IS DISTINCT FROM f.bank
"""

MONTH_END_COUNTS_SQL = f"""
WITH months AS (
    SELECT last_day(unnest(
        generate_series(date_trunc('month', min(effective_from_date)), DATE '2025-01-01', INTERVAL 1 MONTH)
    )) AS month_end
    FROM bank_account
),
standing AS (
    SELECT * FROM months JOIN bank_account ON effective_from_date <= month_end AND month_end < effective_to_date
    QUALIFY NOT deleted_flg
        AND row_number() OVER (PARTITION BY month_end, account_num ORDER BY {version_order_sql("bank_account")}) = 1
)
SELECT month_end, bank_cd, currency_cd, count(*) AS live_accounts,
    count(*) FILTER (status_cd IN (3, 4)) AS restricted_accounts
FROM standing GROUP BY ALL
"""

PORTFOLIO_TOTALS_SQL = f"""
WITH placed AS (
    SELECT coalesce(first_order_account_num, 'unknown') AS first_order_account_num, second_order_account_num,
        currency_cd, account_num, counterparty_rk
    FROM {live_versions_sql("bank_account")}
    LEFT JOIN {live_versions_sql("dict_balance_account")} USING (second_order_account_num)
    LEFT JOIN {live_versions_sql("counterparty_x_account")} USING (account_num)
)
SELECT (3 - bit_count(grouping(first_order_account_num, second_order_account_num, currency_cd)))::INT AS depth,
    first_order_account_num, second_order_account_num, currency_cd,
    count(DISTINCT account_num) AS accounts, count(DISTINCT counterparty_rk) AS holders
FROM placed GROUP BY ROLLUP (first_order_account_num, second_order_account_num, currency_cd)
"""

ARRESTED_PROXIMITY_SQL = f"""
WITH RECURSIVE {HOLDINGS_CTE},
reached(counterparty_rk, distance, seed_rk) USING KEY (counterparty_rk) AS (
    SELECT DISTINCT counterparty_rk, 0, counterparty_rk FROM holdings WHERE status_cd = 4
    UNION ALL
    SELECT other.counterparty_rk, min(distance) + 1, min(seed_rk)
    FROM reached JOIN holdings own USING (counterparty_rk) JOIN holdings other USING (account_num)
    WHERE other.counterparty_rk NOT IN (SELECT counterparty_rk FROM recurring.reached)
    GROUP BY other.counterparty_rk
)
SELECT * FROM reached
"""
