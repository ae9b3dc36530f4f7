"""DuckDB reference queries for the customer analytics jobs."""

from tallyvault.plans.accounts_sql import HOLDINGS_CTE, OWNER_RUNS_CTE
from tallyvault.plans.common_sql import IS_CURRENT, TODAY, percent_sql
from tallyvault.plans.phone_mart_sql import (
    IS_PHONE,
    MAIN_PHONES_SQL,
    PHONE_TYPES,
    mart_ctes,
)

_NUMBERS_CTE = f"""{mart_ctes()},
numbers AS (
    SELECT *, regexp_replace(phone_num, '[^0-9]', '', 'g') AS phone_digits FROM master_contacts
    WHERE {IS_CURRENT} AND {IS_PHONE} AND length(phone_digits) BETWEEN 11 AND 15
)"""

PHONE_PERIODS_SQL = f"""
WITH {mart_ctes()},
phones AS (SELECT * FROM master_contacts WHERE {IS_PHONE} AND effective_from_date < effective_to_date),
starts AS (
    SELECT DISTINCT mdm_customer_rk, phone_num, effective_from_date AS start_date FROM phones p
    WHERE NOT EXISTS (
        FROM phones e WHERE e.mdm_customer_rk = p.mdm_customer_rk AND e.phone_num = p.phone_num
            AND e.effective_from_date < p.effective_from_date AND p.effective_from_date <= e.effective_to_date
    )
)
SELECT p.mdm_customer_rk, p.phone_num, start_date, max(effective_to_date)::VARCHAR AS end_date,
    count(*) AS contact_rows, count(DISTINCT src_cd) AS sources
FROM phones p ASOF JOIN starts s
    ON p.mdm_customer_rk = s.mdm_customer_rk AND p.phone_num = s.phone_num AND effective_from_date >= start_date
GROUP BY ALL
"""

SHARED_NUMBERS_SQL = f"""
WITH {_NUMBERS_CTE}
SELECT phone_digits, count(DISTINCT mdm_customer_rk) AS customers, count(DISTINCT phone_num) AS spellings,
    count(DISTINCT src_cd) AS sources,
    first(mdm_customer_rk ORDER BY effective_from_date DESC, mdm_customer_rk) AS newest_customer_rk
FROM numbers GROUP BY phone_digits HAVING count(DISTINCT mdm_customer_rk) > 1
"""

PHONE_GROUPS_SQL = f"""
WITH RECURSIVE {_NUMBERS_CTE},
connecting AS (
    SELECT DISTINCT mdm_customer_rk, phone_digits FROM numbers
    QUALIFY count(DISTINCT mdm_customer_rk) OVER (PARTITION BY phone_digits) BETWEEN 2 AND 10
),
reach(mdm_customer_rk, origin) AS (
    SELECT mdm_customer_rk, mdm_customer_rk FROM numbers
    UNION
    SELECT other.mdm_customer_rk, origin
    FROM reach JOIN connecting own USING (mdm_customer_rk) JOIN connecting other USING (phone_digits)
    WHERE origin < other.mdm_customer_rk
)
SELECT mdm_customer_rk, min(origin) AS group_rk, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach GROUP BY mdm_customer_rk
"""

SOURCE_AGREEMENT_SQL = f"""
WITH {_NUMBERS_CTE},
counts AS (
    SELECT a.src_cd AS src_a, b.src_cd AS src_b, count(DISTINCT mdm_customer_rk) AS customers,
        count(DISTINCT mdm_customer_rk) FILTER (a.phone_digits = b.phone_digits) AS agreeing_customers
    FROM numbers a JOIN numbers b USING (mdm_customer_rk) WHERE a.src_cd < b.src_cd GROUP BY ALL
)
SELECT *, {percent_sql("agreeing_customers", "customers")} AS agreement_percentage FROM counts
"""

PHONE_AT_OPENING_SQL = f"""
WITH {mart_ctes()},
linked AS (
    SELECT counterparty_rk, account_num, min(effective_from_date) AS linked_date
    FROM counterparty_x_account WHERE NOT deleted_flg GROUP BY ALL
)
SELECT linked.*, phone_num, phone_type_cd
FROM linked LEFT JOIN (SELECT * FROM master_contacts WHERE {IS_PHONE})
    ON mdm_customer_rk = counterparty_rk AND effective_from_date <= linked_date AND linked_date < effective_to_date
QUALIFY row_number() OVER (
    PARTITION BY counterparty_rk, account_num
    ORDER BY list_position({PHONE_TYPES}, phone_type_cd), effective_from_date DESC, phone_num
) = 1
"""

UNREACHABLE_PERIODS_SQL = f"""
WITH {mart_ctes()}, {OWNER_RUNS_CTE},
spans AS (
    SELECT counterparty_rk AS mdm_customer_rk, start_date, end_date, true AS is_account FROM owner_runs
    UNION ALL
    SELECT mdm_customer_rk, effective_from_date, effective_to_date, false FROM master_contacts
    WHERE {IS_PHONE} AND effective_from_date < effective_to_date
),
edges AS (
    SELECT DISTINCT mdm_customer_rk, unnest([start_date, end_date, {TODAY}]) AS day
    FROM spans SEMI JOIN customers USING (mdm_customer_rk)
),
states AS (
    SELECT e.mdm_customer_rk, day, coalesce(bool_and(is_account), false) AND day < {TODAY} AS unreachable
    FROM edges e LEFT JOIN spans s ON s.mdm_customer_rk = e.mdm_customer_rk AND start_date <= day AND day < end_date
    GROUP BY e.mdm_customer_rk, day
),
flips AS (
    SELECT * FROM states
    QUALIFY unreachable IS DISTINCT FROM lag(unreachable) OVER (PARTITION BY mdm_customer_rk ORDER BY day)
)
SELECT mdm_customer_rk, day AS start_date, lead(day) OVER w AS end_date, (lead(day) OVER w - day)::INT AS day_count
FROM flips WINDOW w AS (PARTITION BY mdm_customer_rk ORDER BY day) QUALIFY unreachable
"""

CUSTOMER_PROFILE_SQL = f"""
WITH {HOLDINGS_CTE}
SELECT mdm_customer_rk, phone_num, count(account_num) AS live_accounts, count(DISTINCT currency_cd) AS currencies,
    count(*) FILTER (status_cd IN (3, 4)) AS restricted_accounts, min(account_open_date) AS first_open_date,
    (
        SELECT count(DISTINCT b.counterparty_rk) FROM counterparty_x_uniq_counterparty b
        WHERE uniq_counterparty_rk = mdm_customer_rk AND b.counterparty_rk <> uniq_counterparty_rk AND {IS_CURRENT}
    ) AS source_records
FROM ({MAIN_PHONES_SQL}) LEFT JOIN holdings ON counterparty_rk = mdm_customer_rk
GROUP BY mdm_customer_rk, phone_num
"""
