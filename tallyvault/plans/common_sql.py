"""Shared DuckDB SQL fragments. Each raw table is exposed as a view with the same name."""

TODAY = "DATE '2025-02-01'"
RUN_TIMESTAMP = "TIMESTAMP '2025-02-01 12:00:00'"
DUMP_TIMESTAMP = "TIMESTAMP '2025-01-15 00:00:00'"
IS_CURRENT = f"effective_from_date <= {TODAY} AND {TODAY} < effective_to_date"

# Maps each versioned table to its key and the tie-breaker columns used to rank its versions.
_VERSIONED_TABLE_COLUMNS = {
    "bank_account": (
        "account_num",
        "account_type account_open_date account_close_date currency_cd second_order_account_num status_cd bank_cd"
        " effective_to_date user_name deleted_flg",
    ),
    "counterparty": (
        "counterparty_rk",
        "counterparty_name counterparty_type_cd effective_to_date user_name deleted_flg src_cd",
    ),
    "counterparty_x_account": (
        "counterparty_rk, account_num",
        "effective_to_date user_name deleted_flg",
    ),
    "dict_currency": (
        "currency_cd",
        "currency_abc_cd currency_name currency_country effective_to_date user_name deleted_flg",
    ),
    "dict_balance_account": (
        "second_order_account_num",
        "first_order_account_num balance_attribute balance_name effective_to_date user_name deleted_flg",
    ),
    "dict_bank_branch": (
        "bank_cd",
        "bank_name bank_address bank_phone effective_to_date user_name deleted_flg",
    ),
}


def version_order_sql(table: str) -> str:
    """Return the ORDER BY expressions that sort a key's highest-precedence version first."""
    columns = [
        "effective_from_date",
        "processed_dttm",
        *_VERSIONED_TABLE_COLUMNS[table][1].split(),
    ]
    return ", ".join(f"{column} DESC NULLS LAST" for column in columns)


def live_versions_sql(table: str) -> str:
    """Return a subquery that selects each key's live version as of ``TODAY``."""
    return f"""(
    SELECT * FROM {table} WHERE {IS_CURRENT}
    QUALIFY row_number() OVER (PARTITION BY {_VERSIONED_TABLE_COLUMNS[table][0]} ORDER BY {version_order_sql(table)}) = 1
        AND NOT deleted_flg
)"""


def percent_sql(numerator: str, denominator: str) -> str:
    """Return a percentage expression rounded to three decimal places, using exact arithmetic."""
    thousandths = f"(200000 * ({numerator})::HUGEINT + ({denominator})) // nullif(2 * ({denominator}), 0)"
    return f"(({thousandths})::DECIMAL(18, 0) * 0.001)::DECIMAL(18, 3)"


def epoch_sql(column: str) -> str:
    """Return an expression that formats a timestamp as epoch seconds for hashing. Nulls default to 1990-01-01."""
    micros = f"epoch_us(coalesce({column}, TIMESTAMP '1990-01-01'))"
    return f"rtrim(rtrim(({micros}::DECIMAL(30, 0) * 0.000001)::VARCHAR, '0'), '.')"


STAGED_CTE = f"""
staged AS (
    SELECT *,
        sha256(
            coalesce(status_nm, '#$%^&') || {epoch_sql("create_dttm")} || {epoch_sql("update_dttm")}
            || coalesce(operation_type, '#$%^&') || {epoch_sql("updated_dttm")}
        ) AS hash,
        time_bucket(INTERVAL 10 MINUTES, landed_dttm) + INTERVAL 10 MINUTES AS load_dttm
    FROM account_data_changes
)"""

HISTORY_FROM_ENTERED_CTE = """
history AS (
    SELECT id, status_nm, create_dttm, update_dttm, operation_type, updated_dttm, hash, load_dttm,
        load_dttm AS valid_from_dttm,
        CASE WHEN ending > load_dttm THEN (ending - INTERVAL 1 SECOND)::VARCHAR
             ELSE '2999-12-31 23:59:59' END AS valid_to_dttm,
        CASE WHEN operation_type = 'D' THEN 'Y' END AS deleted_flg,
        CASE WHEN operation_type = 'D' THEN updated_dttm END AS deleted_dttm
    FROM (
        SELECT *, max(load_dttm) FILTER (operation_type IN ('U', 'D')) OVER (PARTITION BY id) AS ending
        FROM entered
    )
)"""

HISTORY_CTE = f"""{STAGED_CTE},
entered AS (
    SELECT *, load_dttm > min(load_dttm) OVER (PARTITION BY id) AS id_seen FROM staged
    QUALIFY NOT id_seen OR load_dttm = min(load_dttm) OVER (PARTITION BY hash)
),{HISTORY_FROM_ENTERED_CTE}"""

CHANGES_CTE = """
changes AS (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY updated_dttm, CASE operation_type WHEN 'I' THEN 1 WHEN 'U' THEN 2 ELSE 3 END,
            update_dttm NULLS FIRST, status_nm NULLS FIRST, create_dttm NULLS FIRST
    ) AS seq
    FROM (
        SELECT id, status_nm, create_dttm, update_dttm, operation_type, updated_dttm,
            min(landed_dttm) AS landed_dttm
        FROM account_data_changes
        WHERE updated_dttm IS NOT NULL AND operation_type IN ('I', 'U', 'D')
        GROUP BY ALL
    )
)"""
QUALIFY_LATEST_PER_ID = "QUALIFY seq = max(seq) OVER (PARTITION BY id)"

DUMP_CTE = """
dump AS (
    SELECT * FROM account_data WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY update_dttm DESC NULLS LAST, status_nm DESC NULLS LAST, create_dttm DESC NULLS LAST
    ) = 1
)"""
