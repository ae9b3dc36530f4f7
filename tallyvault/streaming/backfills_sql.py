"""DuckDB reference queries for the expected contents of each streaming sink after a full backfill."""

from tallyvault.plans.common_sql import (
    CHANGES_CTE,
    QUALIFY_LATEST_PER_ID,
    STAGED_CTE,
    HISTORY_FROM_ENTERED_CTE,
)
from tallyvault.plans.model_loads_sql import PARSED_LINES_CTE
from tallyvault.plans.phone_mart_sql import CUSTOMERS_CTE, SOURCES
from tallyvault.plans.reports_sql import STATUS_RATIOS_SELECT

STREAMED_HISTORY_SQL = f"""
WITH {STAGED_CTE},
entered AS (
    SELECT * FROM staged
    QUALIFY row_number() OVER (
        PARTITION BY id, hash
        ORDER BY landed_dttm, status_nm NULLS FIRST, create_dttm NULLS FIRST, update_dttm NULLS FIRST,
            operation_type NULLS FIRST, updated_dttm NULLS FIRST
    ) = 1
),{HISTORY_FROM_ENTERED_CTE}
SELECT * FROM history
"""

REPLICA_SQL = f"""
WITH {CHANGES_CTE}
SELECT id, status_nm, create_dttm, update_dttm, updated_dttm FROM changes {QUALIFY_LATEST_PER_ID} AND operation_type <> 'D'
"""

OPERATION_WINDOWS_SQL = f"""
WITH {CHANGES_CTE}
SELECT time_bucket(INTERVAL 10 MINUTES, updated_dttm) AS window_start,
    count(*) FILTER (operation_type = 'I') AS inserts,
    count(*) FILTER (operation_type = 'U') AS updates,
    count(*) FILTER (operation_type = 'D') AS deletes,
    count(*) FILTER (epoch_us(landed_dttm) - epoch_us(updated_dttm) > 600000000) AS late_changes
FROM changes GROUP BY ALL
"""

DISTINCT_ROW_RATIOS_SQL = f"""
WITH history AS (SELECT DISTINCT * EXCLUDE (landed_dttm) FROM account_data_changes) {STATUS_RATIOS_SELECT}
"""

CHANGE_BURSTS_SQL = f"""
WITH {CHANGES_CTE},
gaps AS (
    SELECT *, epoch_us(updated_dttm) - lag(epoch_us(updated_dttm)) OVER (PARTITION BY id ORDER BY seq) AS gap
    FROM changes
),
runs AS (SELECT *, count(*) FILTER (gap > 600000000) OVER (PARTITION BY id ORDER BY seq) AS run FROM gaps)
SELECT id, min(updated_dttm) AS first_dttm, max(updated_dttm) AS last_dttm, count(*) AS changes
FROM runs GROUP BY id, run HAVING count(*) > 1
"""

QUICK_CLOSURES_SQL = """
SELECT DISTINCT id, o.updated_dttm AS opened_dttm, c.updated_dttm AS closed_dttm
FROM account_data_changes o JOIN account_data_changes c USING (id, create_dttm)
WHERE o.operation_type = 'I' AND c.operation_type = 'U' AND c.status_nm = 'closed'
    AND c.updated_dttm BETWEEN o.updated_dttm AND o.updated_dttm + INTERVAL 24 HOURS
"""

CONTACT_REGISTER_SQL = f"""
WITH {CUSTOMERS_CTE}
SELECT mdm_customer_rk, contact_desc, count(DISTINCT src_cd) AS sources, min(processed_dttm) AS first_seen_dttm,
    max(processed_dttm) AS last_seen_dttm, coalesce(bool_or(trust_system_flg), false) AS any_trusted
FROM counterparty_contact LEFT JOIN bridge USING (counterparty_rk)
JOIN customers ON mdm_customer_rk = if(src_cd = 'MDMP', counterparty_rk, uniq_counterparty_rk)
WHERE src_cd IN {SOURCES} AND contact_desc IS NOT NULL
GROUP BY ALL
"""

MODEL_FEED_SUMMARY_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT target_table, outcome, count(*) AS line_count, max(cell['effective_from_date']::DATE) AS latest_from_date
FROM parsed GROUP BY ALL
"""
