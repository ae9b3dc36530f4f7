"""DuckDB reference queries for the operational table jobs."""

from tallyvault.plans.common_sql import (
    CHANGES_CTE,
    DUMP_CTE,
    DUMP_TIMESTAMP,
    QUALIFY_LATEST_PER_ID,
    RUN_TIMESTAMP,
)
from tallyvault.plans.reports_sql import CURRENT_RECORDS_SQL

INSERTED_ACCOUNTS_SQL = f"""
SELECT *, NULL::VARCHAR AS account_num FROM account_data
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM account_data) + row_number() OVER (ORDER BY account_num),
    'opened', {RUN_TIMESTAMP}, {RUN_TIMESTAMP}, account_num
FROM (SELECT DISTINCT account_num FROM bank_account)
"""

UPDATED_ACCOUNTS_SQL = f"""
WITH requests AS (
    SELECT id, first(status_nm ORDER BY updated_dttm DESC, status_nm DESC) AS requested
    FROM account_data_changes
    WHERE operation_type = 'U' AND status_nm IS NOT NULL AND updated_dttm >= {DUMP_TIMESTAMP}
    GROUP BY id
)
SELECT a.id, coalesce(requested, status_nm) AS status_nm, create_dttm,
    CASE WHEN requested IS NULL THEN update_dttm ELSE {RUN_TIMESTAMP} END AS update_dttm, requested IS NOT NULL AS touched
FROM account_data a LEFT JOIN requests r ON r.id = a.id AND a.status_nm <> 'closed'
"""

REMAINING_ACCOUNTS_SQL = f"""
SELECT * FROM account_data
ANTI JOIN (SELECT id FROM account_data_changes WHERE operation_type = 'D' AND updated_dttm >= {DUMP_TIMESTAMP}) USING (id)
"""

RECORDS_AFTER_CYCLE_SQL = f"""
WITH grown AS ({INSERTED_ACCOUNTS_SQL}),
updated AS ({UPDATED_ACCOUNTS_SQL.replace("FROM account_data a", "FROM grown a")}),
removed AS (
    FROM updated
    SEMI JOIN (SELECT id FROM account_data_changes WHERE operation_type = 'D' AND updated_dttm >= {DUMP_TIMESTAMP}) USING (id)
),
enlarged_log AS (
    FROM account_data_changes WHERE landed_dttm < {DUMP_TIMESTAMP}
    UNION ALL SELECT * EXCLUDE (account_num), 'I', {RUN_TIMESTAMP}, {RUN_TIMESTAMP} FROM grown WHERE account_num IS NOT NULL
    UNION ALL SELECT * EXCLUDE (touched), 'U', {RUN_TIMESTAMP}, {RUN_TIMESTAMP} FROM updated WHERE touched
    UNION ALL SELECT * EXCLUDE (touched), 'D', {RUN_TIMESTAMP}, {RUN_TIMESTAMP} FROM removed
)
FROM ({CURRENT_RECORDS_SQL.replace("account_data_changes", "enlarged_log")})
"""

PRESENT_ACCOUNTS_SQL = f"""
WITH {CHANGES_CTE}, {DUMP_CTE}, deciding AS (SELECT * FROM changes WHERE updated_dttm >= {DUMP_TIMESTAMP} {QUALIFY_LATEST_PER_ID})
SELECT *, 'dump' AS origin FROM dump ANTI JOIN deciding USING (id)
UNION ALL
SELECT id, status_nm, create_dttm, update_dttm, 'log' FROM deciding WHERE operation_type <> 'D'
"""

SAMPLED_KEYS_SQL = """
SELECT 'update' AS sample_name, id FROM account_data
WHERE status_nm <> 'closed' AND ('0x' || md5('update-0:' || id)[:12])::BIGINT < floor(0.10 * 16 ** 12)
UNION
SELECT 'delete', id FROM account_data WHERE ('0x' || md5('delete-0:' || id)[:12])::BIGINT < floor(0.01 * 16 ** 12)
"""
