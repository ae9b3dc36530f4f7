"""DuckDB reference queries for the change log jobs."""

from tallyvault.plans.common_sql import CHANGES_CTE, QUALIFY_LATEST_PER_ID, percent_sql

_DAYS_CTE = """
days AS (
    SELECT unnest(generate_series(min(updated_dttm)::DATE, max(updated_dttm)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM changes
)"""

STRICT_HISTORY_SQL = f"""
WITH {CHANGES_CTE}
SELECT c.id, c.seq AS version_no, c.status_nm, c.create_dttm, c.update_dttm, c.operation_type,
    c.updated_dttm AS valid_from_dttm,
    coalesce(strftime(n.updated_dttm, '%Y-%m-%d %H:%M:%S.%f'), '2999-12-31 23:59:59.000000') AS valid_to_dttm,
    n.id IS NULL AS is_current, CASE WHEN c.operation_type = 'D' THEN 'Y' END AS deleted_flg
FROM changes c LEFT JOIN changes n ON n.id = c.id AND n.seq = c.seq + 1
"""

STATE_AS_OF_SQL = f"""
WITH {CHANGES_CTE}
SELECT id, status_nm, create_dttm, update_dttm, updated_dttm, landed_dttm <= TIMESTAMP '2024-12-12' AS known_then
FROM changes WHERE updated_dttm <= TIMESTAMP '2024-12-12'
{QUALIFY_LATEST_PER_ID} AND operation_type <> 'D'
"""

COMPACTED_LOG_SQL = f"""
WITH {CHANGES_CTE}
SELECT * EXCLUDE (seq), updated_dttm::DATE AS change_date FROM changes
QUALIFY seq >= coalesce(max(seq) FILTER (updated_dttm < TIMESTAMP '2025-01-01') OVER (PARTITION BY id), 0)
"""

DAILY_ACTIVITY_SQL = f"""
WITH {CHANGES_CTE}, {_DAYS_CTE}
SELECT day AS activity_date, isodow(day)::INT AS day_of_week,
    count(*) FILTER (operation_type = 'I') AS inserts,
    count(*) FILTER (operation_type = 'U') AS updates,
    count(*) FILTER (operation_type = 'D') AS deletes,
    count(DISTINCT id) AS active_accounts,
    avg(count(id)) OVER (ORDER BY day ROWS 6 PRECEDING) AS week_average
FROM days LEFT JOIN changes ON updated_dttm::DATE = day GROUP BY day
"""

STATUS_TRANSITIONS_SQL = f"""
WITH {CHANGES_CTE}
SELECT p.status_nm AS from_status, c.status_nm AS to_status, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY p.status_nm) AS transition_share,
    avg(epoch_us(c.updated_dttm) - epoch_us(p.updated_dttm)) / 1e6 AS mean_seconds
FROM changes c JOIN changes p ON p.id = c.id AND p.seq = c.seq - 1
WHERE c.operation_type = 'U' AND p.operation_type IN ('I', 'U')
GROUP BY p.status_nm, c.status_nm
"""

STATUS_SPELLS_SQL = f"""
WITH {CHANGES_CTE},
breaks AS (
    SELECT *, max(seq) OVER (PARTITION BY id) AS last_seq FROM changes
    WINDOW w AS (PARTITION BY id ORDER BY seq)
    QUALIFY seq = 1 OR operation_type <> 'U' OR lag(operation_type) OVER w = 'D'
        OR lag(status_nm) OVER w IS DISTINCT FROM status_nm
)
SELECT id, count(*) FILTER (operation_type <> 'D') OVER w AS spell_no, status_nm, updated_dttm AS started_dttm,
    lead(updated_dttm) OVER w AS ended_dttm, coalesce(lead(seq) OVER w, last_seq + 1) - seq AS changes
FROM breaks WINDOW w AS (PARTITION BY id ORDER BY seq) QUALIFY operation_type <> 'D'
"""

DAILY_STATUS_COUNTS_SQL = f"""
WITH {CHANGES_CTE}, {_DAYS_CTE},
states AS (SELECT *, lead(updated_dttm::DATE) OVER (PARTITION BY id ORDER BY seq) AS next_day FROM changes)
SELECT day AS status_date, status_nm, count(*) AS accounts
FROM days JOIN states ON updated_dttm::DATE <= day AND day < coalesce(next_day, DATE '9999-12-31')
WHERE operation_type <> 'D' GROUP BY ALL
"""

REOPENED_ACCOUNTS_SQL = f"""
WITH {CHANGES_CTE},
reopened AS (
    SELECT * FROM changes WINDOW w AS (PARTITION BY id ORDER BY seq)
    QUALIFY operation_type = 'U' AND status_nm = 'opened'
        AND max(seq) FILTER (status_nm = 'closed') OVER w >= coalesce(max(seq) FILTER (operation_type = 'I') OVER w, 0)
)
SELECT id, count(*) AS reopened_rows, min(updated_dttm) AS first_reopened_dttm,
    max(updated_dttm) AS last_reopened_dttm
FROM reopened GROUP BY id
"""

COHORT_CLOSURES_SQL = f"""
WITH {CHANGES_CTE},
starts AS (SELECT id, min(updated_dttm) AS started FROM changes WHERE operation_type = 'I' GROUP BY id),
lives AS (
    SELECT id, date_trunc('week', started)::DATE AS cohort_week,
        min(updated_dttm) FILTER (updated_dttm >= started AND (operation_type = 'D' OR status_nm = 'closed')) AS ended
    FROM starts JOIN changes USING (id) GROUP BY ALL
),
ages AS (
    SELECT *, unnest(range(((SELECT max(updated_dttm)::DATE FROM changes) - cohort_week) // 7 + 1))::INT AS age_weeks
    FROM lives
)
SELECT cohort_week, age_weeks, count(*) AS accounts,
    count(*) FILTER (ended < cohort_week + 7 * (age_weeks + 1)) AS ended_accounts,
    {percent_sql("ended_accounts", "accounts")} AS ended_percentage
FROM ages GROUP BY cohort_week, age_weeks
"""
