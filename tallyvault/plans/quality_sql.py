"""DuckDB reference queries for the data quality checks."""

from tallyvault.plans.common_sql import (
    CHANGES_CTE,
    IS_CURRENT,
    DUMP_CTE,
    DUMP_TIMESTAMP,
    QUALIFY_LATEST_PER_ID,
    percent_sql,
)
from tallyvault.plans.quality import (
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    UNCONSTRAINED_TABLES,
    VERSIONED_TABLES,
)
from tallyvault.sources.schemas import RAW_TABLES

MISSING_VALUES_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
        count(*) - count({column}) AS null_rows,
        count(*) FILTER (regexp_full_match({column}::VARCHAR, ' *')) AS blank_rows,
        {percent_sql("null_rows + blank_rows", "total_rows")} AS missing_percentage
    FROM {table}
    """ for table in UNCONSTRAINED_TABLES for column in RAW_TABLES[table].names)

PRIMARY_KEYS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS total_rows,
        ((SELECT count(*) FROM {table}) - coalesce(sum(copies), 0))::BIGINT AS null_key_rows,
        count(*) FILTER (copies > 1) AS repeated_keys, coalesce(sum(copies - 1), 0)::BIGINT AS surplus_rows,
        count(*) FILTER (variants > 1) AS conflicting_keys
    FROM (
        SELECT count(*) AS copies, count(DISTINCT whole_row) AS variants FROM {table} whole_row
        WHERE {" AND ".join(f"{key} IS NOT NULL" for key in keys)} GROUP BY {", ".join(keys)}
    )
    """ for table, keys in PRIMARY_KEYS.items())

ORPHANS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, child.{column}::VARCHAR AS missing_value,
        count(*) AS orphan_rows
    FROM {table} child ANTI JOIN {parent} parent ON parent.{parent_column} = child.{column}
    WHERE child.{column} IS NOT NULL GROUP BY child.{column}
    """ for table, column, parent, parent_column in FOREIGN_KEYS)

FAULTY_PERIODS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, entity_key, starts AS effective_from_date, ends::VARCHAR AS effective_to_date,
        CASE WHEN starts >= ends THEN 'empty' WHEN starts < covered THEN 'overlap' ELSE 'gap' END AS fault,
        CASE WHEN starts < ends THEN covered::VARCHAR END AS covered_to
    FROM (
        SELECT *, max(ends) FILTER (starts < ends) OVER (
            PARTITION BY entity_key ORDER BY starts, ends ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS covered
        FROM (
            SELECT DISTINCT concat_ws('/', {", ".join(keys)}) AS entity_key,
                effective_from_date AS starts, effective_to_date AS ends
            FROM {table}
        )
    )
    WHERE starts >= ends OR starts <> covered
    """ for table, keys in VERSIONED_TABLES.items())

FAULTY_ACCOUNTS_SQL = """
SELECT account_num, rule_name, count(*) AS failing_rows, min(effective_from_date) AS first_date
FROM (
    SELECT *, regexp_full_match(account_num, '[0-9]{20}') AS well_formed,
        unnest(['format', 'balance', 'currency', 'dates']) AS rule_name
    FROM bank_account
)
WHERE CASE rule_name WHEN 'format' THEN NOT well_formed
                     WHEN 'balance' THEN well_formed AND account_num[1:5] <> second_order_account_num
                     WHEN 'currency' THEN well_formed AND account_num[6:8] <> currency_cd
                     ELSE account_close_date < account_open_date END
GROUP BY ALL
"""

SEQUENCE_FAULTS_SQL = f"""
WITH {CHANGES_CTE}
SELECT c.id,
    CASE WHEN c.seq = 1 AND c.operation_type <> 'I' THEN 'no_insert'
         WHEN c.operation_type = 'I' AND p.operation_type IN ('I', 'U') THEN 'insert_while_present'
         WHEN c.operation_type IN ('U', 'D') AND p.operation_type = 'D' THEN 'change_after_delete'
         WHEN c.operation_type = 'U' AND p.status_nm = 'closed' THEN 'update_after_close' END AS fault,
    count(*) AS changes, min(c.updated_dttm) AS first_dttm
FROM changes c LEFT JOIN changes p ON p.id = c.id AND p.seq = c.seq - 1
WHERE fault IS NOT NULL GROUP BY ALL
"""

RECONCILIATION_SQL = f"""
WITH {CHANGES_CTE}, {DUMP_CTE}, logged AS (SELECT * FROM changes WHERE updated_dttm < {DUMP_TIMESTAMP} {QUALIFY_LATEST_PER_ID})
SELECT coalesce(d.id, l.id) AS id,
    CASE WHEN l.id IS NULL THEN 'never_logged'
         WHEN d.id IS NOT NULL AND operation_type = 'D' THEN 'deleted_in_log'
         WHEN d.id IS NULL AND operation_type <> 'D' THEN 'missing_in_dump'
         WHEN d.id IS NOT NULL AND row(d.status_nm, d.create_dttm, d.update_dttm)
             IS DISTINCT FROM row(l.status_nm, l.create_dttm, l.update_dttm) THEN 'different' END AS finding,
    d.status_nm AS dump_status, l.status_nm AS log_status
FROM dump d FULL JOIN logged l ON d.id = l.id WHERE finding IS NOT NULL
"""

FAULTY_LINKS_SQL = f"""
WITH parties AS (SELECT * FROM counterparty WHERE {IS_CURRENT}),
links AS (SELECT * FROM counterparty_x_uniq_counterparty WHERE {IS_CURRENT}),
counted AS (
    SELECT counterparty_rk, count(DISTINCT uniq_counterparty_rk) AS masters, min(uniq_counterparty_rk) AS master
    FROM parties LEFT JOIN links USING (counterparty_rk)
    WHERE src_cd IN ('WAYN', 'RTLL', 'RTLS', 'CFTB') GROUP BY ALL
)
SELECT * FROM (
    SELECT counterparty_rk,
        CASE WHEN NOT EXISTS (FROM counterparty_x_uniq_counterparty b WHERE b.counterparty_rk = c.counterparty_rk)
                 THEN 'never_linked'
             WHEN masters = 0 THEN 'no_current_link'
             WHEN masters > 1 THEN 'several_masters'
             WHEN master NOT IN (SELECT counterparty_rk FROM parties WHERE src_cd = 'MDMP') THEN 'invalid_master'
        END AS finding,
        masters
    FROM counted c
)
WHERE finding IS NOT NULL
"""
