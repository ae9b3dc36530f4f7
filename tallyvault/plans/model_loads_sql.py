"""DuckDB reference queries for the account model load jobs."""

from tallyvault.operators.feed import FEED_TARGETS
from tallyvault.plans.common_sql import version_order_sql

_LAYOUT_VALUES = ", ".join(
    f"('{table}', {position}, '{field.name}', '{field.dataType.simpleString()}')"
    for table, schema in FEED_TARGETS.items()
    for position, field in enumerate(schema, start=1)
)

# Normalizes dotted, slash-separated and unpadded dates to yyyy-MM-dd, preserving any time component.
_NORMALIZED_FIELD_EXPR = r"""
if(kind NOT IN ('date', 'timestamp_ntz'), field, regexp_replace(regexp_replace(regexp_replace(regexp_replace(field,
    '^(\d\d)\.(\d\d)\.(\d{4})( |$)', '\3-\2-\1\4'),
    '^(\d{4})/(\d\d)/(\d\d)', '\1-\2-\3'),
    '^(\d{4})-(\d)-', '\1-0\2-'),
    '^(\d{4}-\d\d)-(\d)( |$)', '\1-0\2\3'))"""


def _parsed_lines_cte(cell_expr: str) -> str:
    return f"""
layout(target_table, place, name, kind) AS (VALUES {_LAYOUT_VALUES}),
cells AS (
    SELECT line_id, place, name, nullif(trim(string_split(line_text, ';')[place], ' '), '') AS field, {cell_expr} AS cell,
        CASE kind
            WHEN 'int' THEN regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS INT) IS NOT NULL
            WHEN 'bigint' THEN regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL
            WHEN 'boolean' THEN lower(cell) IN ('true', 'false', 't', 'f')
            WHEN 'date' THEN length(cell) = 10 AND try_cast(cell AS DATE)::VARCHAR = cell
            WHEN 'timestamp_ntz' THEN length(cell) IN (10, 19) AND try_cast(cell AS TIMESTAMP)::VARCHAR ^@ cell
            ELSE true
        END IS TRUE AS is_good
    FROM model_feed JOIN layout USING (target_table)
),
faults AS (
    SELECT line_id, count(*) AS width, map(list(name), list(cell)) AS cells,
        arg_min(name, place) FILTER (cell IS NULL AND name NOT IN ('account_close_date', 'src_cd')) AS missing,
        arg_min(name, place) FILTER (cell IS NOT NULL AND NOT is_good) AS bad
    FROM cells GROUP BY line_id
),
parsed AS (
    SELECT line_id, target_table,
        CASE WHEN width IS NULL THEN 'unknown_target'
             WHEN len(string_split(line_text, ';')) IS DISTINCT FROM width THEN 'field_count'
             WHEN missing IS NOT NULL THEN 'missing_value'
             WHEN bad IS NOT NULL THEN 'bad_value'
             ELSE 'loaded' END AS outcome,
        CASE WHEN outcome <> 'field_count' THEN coalesce(missing, bad) END AS bad_column,
        CASE WHEN outcome = 'loaded' THEN cells END AS cell
    FROM model_feed LEFT JOIN faults USING (line_id)
)"""


PARSED_LINES_CTE = _parsed_lines_cte("field")

RETRIED_LINES_SQL = f"""
SELECT line_id, target_table, first_outcome, outcome, bad_column,
    cell['counterparty_rk']::BIGINT AS counterparty_rk, cell['account_num'] AS account_num,
    cell['account_open_date'] AS account_open_date, cell['account_close_date'] AS account_close_date,
    cell['effective_from_date'] AS effective_from_date, cell['effective_to_date'] AS effective_to_date,
    cell['processed_dttm']::TIMESTAMP AS processed_dttm
FROM (WITH {_parsed_lines_cte(_NORMALIZED_FIELD_EXPR)} FROM parsed)
JOIN (WITH {PARSED_LINES_CTE} SELECT line_id, outcome AS first_outcome FROM parsed WHERE outcome <> 'loaded')
    USING (line_id)
"""

LINE_RECEIPTS_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT line_id, target_table, outcome, bad_column, cell['counterparty_rk']::BIGINT AS counterparty_rk,
    cell['account_num'] AS account_num, cell['effective_from_date']::DATE AS effective_from_date,
    cell['deleted_flg']::BOOLEAN AS deleted_flg, cell['processed_dttm']::TIMESTAMP AS processed_dttm
FROM parsed
"""

MERGED_ACCOUNTS_SQL = f"""
WITH {PARSED_LINES_CTE},
candidates AS (
    SELECT *, NULL::BIGINT AS line_id FROM bank_account
    UNION ALL
    SELECT cell['account_num'], cell['account_type'], cell['account_open_date']::DATE,
        cell['account_close_date']::DATE, cell['currency_cd'], cell['second_order_account_num'],
        cell['status_cd']::INT, cell['bank_cd'], cell['effective_from_date']::DATE, cell['effective_to_date']::DATE,
        cell['user_name'], cell['deleted_flg']::BOOLEAN, cell['processed_dttm']::TIMESTAMP, line_id
    FROM parsed WHERE outcome = 'loaded' AND target_table = 'bank_account'
),
winners AS (
    SELECT * EXCLUDE (line_id), line_id IS NOT NULL AS from_feed FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY account_num, effective_from_date ORDER BY line_id DESC NULLS LAST, {version_order_sql("bank_account")}
    ) = 1
)
SELECT * REPLACE (
    account_close_date::VARCHAR AS account_close_date,
    if(
        bool_or(from_feed) OVER (PARTITION BY account_num),
        lead(effective_from_date, 1, effective_to_date) OVER (PARTITION BY account_num ORDER BY effective_from_date),
        effective_to_date
    )::VARCHAR AS effective_to_date
)
FROM winners
"""
