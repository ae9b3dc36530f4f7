"""DuckDB reference queries for the date dimension and report jobs."""

from tallyvault.plans.common_sql import HISTORY_CTE, percent_sql


def _calendar_cte(timestamp_col: str) -> str:
    return f"""
calendar AS (
    SELECT strftime(day, '%Y%m%d')::INT AS date_key, day AS date_actual, year(day)::INT AS year,
        quarter(day)::INT AS quarter, month(day)::INT AS month, week(day)::INT AS week,
        dayofmonth(day)::INT AS day_of_month, isodow(day)::INT AS day_of_week,
        isodow(day) < 6 AS is_weekday, isodow(day) >= 6 AS is_holiday, year(day)::INT AS fiscal_year
    FROM (
        SELECT unnest(generate_series(min({timestamp_col})::DATE, max({timestamp_col})::DATE, INTERVAL 1 DAY))::DATE AS day
        FROM history
    )
)"""


def daily_operations_sql(timestamp_col: str) -> str:
    """Build the daily operations query, grouping history rows by the date of ``timestamp_col``."""
    return f"""
WITH {HISTORY_CTE}, {_calendar_cte(timestamp_col)}
SELECT date_key, date_actual, is_holiday, is_weekday, day_of_month, day_of_week,
    dayname(date_actual) AS day_of_week_nm, count(id) AS full_that_day_operations,
    count(*) FILTER (operation_type = 'I') AS insert_that_day_counts,
    count(*) FILTER (operation_type = 'U') AS update_that_day_counts,
    count(*) FILTER (operation_type = 'D') AS delete_that_day_counts
FROM calendar LEFT JOIN history ON {timestamp_col}::DATE = date_actual
GROUP BY ALL
"""


CALENDAR_SQL = (
    f"WITH {HISTORY_CTE}, {_calendar_cte('create_dttm')} SELECT * FROM calendar"
)

CURRENT_RECORDS_SQL = f"""
WITH {HISTORY_CTE}
SELECT id, status_nm, create_dttm, update_dttm, operation_type, load_dttm, hash, valid_from_dttm, valid_to_dttm
FROM history WHERE valid_to_dttm = '2999-12-31 23:59:59' AND operation_type IS NOT NULL
"""

OPERATION_TOTALS_SQL = f"""
WITH {HISTORY_CTE}
SELECT count(*) FILTER (operation_type = 'I') AS insert_counts,
    count(*) FILTER (operation_type = 'U') AS update_counts,
    count(*) FILTER (operation_type = 'D') AS delete_counts
FROM history
"""

DAILY_OPERATIONS_SQL = daily_operations_sql("create_dttm")


def _status_percent_sql(status: str) -> str:
    return percent_sql(
        f"count(*) FILTER (status_nm = '{status}')",
        "count(*) FILTER (status_nm = 'opened')",
    )


STATUS_RATIOS_SELECT = f"""
SELECT {_status_percent_sql("blocked")} AS percentage_blocked, {_status_percent_sql("arrested")} AS percentage_arrested,
    {_status_percent_sql("reserved")} AS percentage_reserved, {_status_percent_sql("closed")} AS percentage_closed,
    count(*) FILTER (status_nm = 'opened' AND ever_closed) AS reopened_account
FROM (SELECT *, bool_or(status_nm = 'closed') OVER (PARTITION BY id) AS ever_closed FROM history)
"""

STATUS_RATIOS_SQL = f"WITH {HISTORY_CTE} {STATUS_RATIOS_SELECT}"
