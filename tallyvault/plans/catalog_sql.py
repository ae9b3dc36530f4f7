"""DuckDB reference queries for the catalog jobs."""

from tallyvault.plans.common_sql import TODAY, live_versions_sql

LIVE_ACCOUNTS_SQL = f"""
SELECT account_num, account_type, account_open_date, currency_cd, second_order_account_num, status_cd, bank_cd
FROM {live_versions_sql("bank_account")}
"""

STATUS_COUNTS_SQL = f"""
SELECT {TODAY} AS report_date, status_cd,
    MAP {{1: 'open', 2: 'closed', 3: 'blocked', 4: 'arrested', 5: 'reserved'}}[status_cd] AS status_name,
    count(*) AS accounts
FROM {live_versions_sql("bank_account")} GROUP BY status_cd
"""
