"""DuckDB reference queries for the warehouse jobs."""

from tallyvault.plans.common_sql import DUMP_TIMESTAMP, HISTORY_CTE, STAGED_CTE

STAGED_LOG_SQL = f"WITH {STAGED_CTE} SELECT * EXCLUDE (load_dttm) FROM staged"

CATCH_UP_DELTA_SQL = f"""
WITH {STAGED_CTE}, loaded AS (SELECT * FROM staged WHERE landed_dttm < {DUMP_TIMESTAMP})
SELECT * EXCLUDE (landed_dttm, load_dttm), (SELECT max(load_dttm) FROM staged) AS load_dttm
FROM staged
WHERE id NOT IN (SELECT id FROM loaded) OR hash NOT IN (SELECT hash FROM loaded)
"""

HISTORY_SQL = f"WITH {HISTORY_CTE} SELECT * FROM history"

LOAD_JOURNAL_SQL = f"""
WITH {HISTORY_CTE},
landed AS (SELECT load_dttm, count(*) AS landed_rows FROM staged GROUP BY ALL),
loaded AS (
    SELECT load_dttm, count(*) AS entered_rows,
        count(DISTINCT id) FILTER (id_seen AND operation_type IN ('U', 'D')) AS ended_ids
    FROM entered GROUP BY ALL
)
SELECT load_dttm, landed_rows,
    (sum(landed_rows) OVER (ORDER BY load_dttm))::BIGINT AS staged_rows,
    coalesce(entered_rows, 0) AS new_rows,
    (sum(entered_rows) OVER (ORDER BY load_dttm))::BIGINT AS history_rows,
    coalesce(ended_ids, 0) AS expired_ids
FROM landed LEFT JOIN loaded USING (load_dttm)
"""

VERSIONS_PER_ACCOUNT_SQL = f"""
WITH {HISTORY_CTE}
SELECT id, count(*) AS version_rows,
    count(*) FILTER (valid_to_dttm = '2999-12-31 23:59:59') AS open_rows,
    count(deleted_flg) AS tombstones, max(load_dttm) AS last_load_dttm
FROM history GROUP BY id
"""

LOST_CHANGES_SQL = f"""
WITH {HISTORY_CTE},
masking AS (SELECT hash, first(id ORDER BY load_dttm, id) AS masked_by_id FROM staged GROUP BY hash)
SELECT id, hash, min(load_dttm) AS load_dttm, count(*) AS log_rows, masked_by_id
FROM staged ANTI JOIN history USING (id, hash) JOIN masking USING (hash)
GROUP BY ALL
"""
