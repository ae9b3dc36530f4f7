"""DuckDB reference queries for the debug views in ``tracing``."""

from tallyvault.operators.masters import SOURCES as SOURCE_CODES
from tallyvault.operators.survivorship import PHONE_TYPES
from tallyvault.plans.common_sql import (
    IS_CURRENT,
    DUMP_TIMESTAMP,
    HISTORY_CTE,
    RUN_TIMESTAMP,
    STAGED_CTE,
    HISTORY_FROM_ENTERED_CTE,
    epoch_sql,
)
from tallyvault.plans.phone_mart_sql import (
    CUSTOMERS_CTE,
    END_AS_TEXT,
    ROW_ORDER,
    SOURCES,
    mart_ctes,
)
from tallyvault.plans.reports_sql import daily_operations_sql

CURRENT_BRIDGE_SQL = f"SELECT {END_AS_TEXT} FROM (FROM counterparty_x_uniq_counterparty WHERE {IS_CURRENT})"

_FLAG_EXPRS = ", ".join(
    f"({column} = '{code}') IS TRUE AS {code.lower()}_flg"
    for column, codes in (("contact_type_cd", PHONE_TYPES), ("src_cd", SOURCE_CODES))
    for code in codes
)

FLAGGED_CONTACTS_SQL = f"""
SELECT {END_AS_TEXT}, (contact_quality_code ILIKE '%good%') IS TRUE AS good_flg, {_FLAG_EXPRS}
FROM counterparty_contact WHERE src_cd IN {SOURCES}
"""

LATEST_CONTACTS_SQL = f"WITH {mart_ctes()} SELECT {END_AS_TEXT} FROM taken"

ROUTED_CONTACTS_SQL = f"""
WITH {CUSTOMERS_CTE},
routes AS (
    SELECT mdm_customer_rk AS counterparty_rk, 'MDMP' AS src_cd, mdm_customer_rk FROM customers
    UNION
    SELECT counterparty_rk, unnest(['WAYN', 'RTLL', 'RTLS', 'CFTB']), mdm_customer_rk
    FROM bridge JOIN customers ON mdm_customer_rk = uniq_counterparty_rk
)
SELECT {END_AS_TEXT} FROM counterparty_contact LEFT JOIN routes USING (counterparty_rk, src_cd)
"""

ORDERED_CONTACTS_SQL = f"""
WITH {mart_ctes()}
SELECT {END_AS_TEXT} FROM (
    SELECT *, row_number() OVER w AS row_no, lag(phone_num) OVER w AS prior_phone_num,
        lag(effective_from_date) OVER w AS prior_start_date
    FROM master_contacts WINDOW w AS (PARTITION BY mdm_customer_rk ORDER BY {ROW_ORDER})
)
"""

SURVIVING_CONTACTS_SQL = f"WITH {mart_ctes()} SELECT {END_AS_TEXT} FROM (SELECT * EXCLUDE (state) FROM compressed)"

VERSIONS_BY_NUMBER_SQL = (
    f"WITH {mart_ctes(chained_by='mdm_customer_rk, phone_num')} SELECT * FROM mart"
)

FINGERPRINT_INPUTS_SQL = f"""
WITH {STAGED_CTE}
SELECT id, coalesce(status_nm, '#$%^&') AS status_nm_text, {epoch_sql("create_dttm")} AS create_dttm_text,
    {epoch_sql("update_dttm")} AS update_dttm_text, coalesce(operation_type, '#$%^&') AS operation_type_text,
    {epoch_sql("updated_dttm")} AS updated_dttm_text, hash
FROM staged
"""

CATCH_UP_HISTORY_SQL = f"""
WITH {STAGED_CTE},
loaded AS (SELECT * FROM staged WHERE landed_dttm < {DUMP_TIMESTAMP}),
entered AS (
    SELECT * FROM loaded
    QUALIFY load_dttm IN (min(load_dttm) OVER (PARTITION BY id), min(load_dttm) OVER (PARTITION BY hash))
    UNION ALL
    SELECT * REPLACE ({RUN_TIMESTAMP} AS load_dttm) FROM staged
    WHERE landed_dttm < {RUN_TIMESTAMP} AND (id NOT IN (SELECT id FROM loaded) OR hash NOT IN (SELECT hash FROM loaded))
),{HISTORY_FROM_ENTERED_CTE}
SELECT * FROM history
"""

CHAINED_HISTORY_SQL = f"""
WITH {HISTORY_CTE}
SELECT * REPLACE (
    coalesce((lead(load_dttm) OVER w - INTERVAL 1 SECOND)::VARCHAR, '2999-12-31 23:59:59') AS valid_to_dttm
)
FROM (SELECT DISTINCT * FROM history)
WINDOW w AS (
    PARTITION BY id
    ORDER BY load_dttm, updated_dttm NULLS FIRST, hash, status_nm NULLS FIRST, create_dttm NULLS FIRST,
        update_dttm NULLS FIRST, operation_type NULLS FIRST
)
"""

RECOVERY_DELTA_SQL = f"""
WITH {HISTORY_CTE}
SELECT * EXCLUDE (landed_dttm) REPLACE ({RUN_TIMESTAMP} AS load_dttm) FROM staged ANTI JOIN history USING (id, hash)
"""

OPERATIONS_BY_CAPTURE_DAY_SQL = daily_operations_sql("updated_dttm")

LANDINGS_BY_DAY_SQL = """
WITH days AS (
    SELECT unnest(generate_series(min(landed_dttm)::DATE, max(landed_dttm)::DATE, INTERVAL 1 DAY))::DATE AS date_actual
    FROM account_data_changes
)
SELECT date_actual, count(id) AS landed_rows, count(*) FILTER (updated_dttm < date_actual) AS carried_over_rows
FROM days LEFT JOIN account_data_changes ON landed_dttm::DATE = date_actual GROUP BY ALL
"""
