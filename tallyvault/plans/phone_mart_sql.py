"""DuckDB reference queries for the phone mart jobs."""

from tallyvault.plans.common_sql import IS_CURRENT, TODAY

# Sources and phone types in descending order of priority.
SOURCES = "['MDMP', 'WAYN', 'RTLL', 'RTLS', 'CFTB']"
PHONE_TYPES = "['NotificPhone', 'ATMPhone', 'MobilePersonalPhone', 'MobileWorkNumber', 'HomePhone']"
IS_PHONE = f"phone_type_cd IN {PHONE_TYPES} AND phone_num IS NOT NULL"

CUSTOMERS_CTE = f"""
individuals AS (
    SELECT counterparty_rk, effective_from_date, effective_to_date, counterparty_type_cd, src_cd
    FROM counterparty JOIN dict_counterparty_type USING (counterparty_type_cd, src_cd)
    WHERE src_cd = 'MDMP' AND counterparty_type_desc = 'физическое лицо'
),
customers AS (SELECT DISTINCT counterparty_rk AS mdm_customer_rk FROM individuals WHERE {IS_CURRENT}),
bridge AS (SELECT counterparty_rk, uniq_counterparty_rk FROM counterparty_x_uniq_counterparty WHERE {IS_CURRENT})"""

ROW_ORDER = """
    effective_from_date NULLS LAST, phone_num NULLS LAST, effective_to_date NULLS LAST, src_cd NULLS LAST,
    phone_type_cd NULLS LAST, contact_quality_code NULLS LAST, trust_system_flg NULLS LAST"""


def mart_ctes(
    contacts_table: str = "counterparty_contact", chained_by: str = "mdm_customer_rk"
) -> str:
    """Return the CTEs that build the mart from a contacts table or subquery."""
    return f"""{CUSTOMERS_CTE},
taken AS (
    SELECT *, rank() OVER (PARTITION BY contact_desc ORDER BY effective_from_date DESC NULLS LAST) = 1
        AND effective_from_date IS NOT NULL AS date_weight_flg
    FROM {contacts_table} WHERE src_cd IN {SOURCES}
),
master_contacts AS (
    SELECT DISTINCT mdm_customer_rk, effective_from_date, effective_to_date, contact_type_cd AS phone_type_cd,
        contact_desc AS phone_num, trust_system_flg, contact_quality_code, src_cd, date_weight_flg
    FROM taken LEFT JOIN bridge USING (counterparty_rk)
    JOIN customers ON mdm_customer_rk = if(src_cd = 'MDMP', counterparty_rk, uniq_counterparty_rk)
),
weighted AS (
    SELECT *, (
        100000 * (effective_to_date > {TODAY})::INT + 10000 * trust_system_flg::INT
        + if(contact_quality_code ILIKE '%good%', 1000, 0) + 100 * (6 - list_position({SOURCES}, src_cd))
        + 10 * coalesce(6 - list_position({PHONE_TYPES}, phone_type_cd), 0) + date_weight_flg::INT
    )::INT AS weight
    FROM master_contacts
),
scored AS (
    SELECT *, count(phone_num) OVER same_end > 1 AS duplication_flg,
        count(phone_num) OVER same_end < 2 OR weight = max(weight) OVER same_number AS main_dup_flg,
        (weight = max(weight) OVER (PARTITION BY mdm_customer_rk)) IS TRUE AS main_phone_flg
    FROM weighted
    WINDOW same_number AS (PARTITION BY phone_num), same_end AS (PARTITION BY phone_num, effective_to_date)
),
tracked AS (
    SELECT *, (phone_type_cd = 'NotificPhone') IS TRUE AS notification_flg,
        (phone_type_cd = 'ATMPhone') IS TRUE AS atm_flg,
        row(notification_flg, atm_flg, trust_system_flg, duplication_flg, main_dup_flg, main_phone_flg,
            contact_quality_code) AS state
    FROM scored
),
compressed AS (
    SELECT * FROM tracked
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY mdm_customer_rk, phone_num ORDER BY {ROW_ORDER})
),
mart AS (
    SELECT mdm_customer_rk, phone_type_cd, effective_from_date AS business_start_dt,
        coalesce(
            lead(effective_from_date) OVER (PARTITION BY {chained_by} ORDER BY {ROW_ORDER}), DATE '2999-12-31'
        )::VARCHAR AS business_end_dt,
        phone_num, notification_flg, atm_flg, trust_system_flg, duplication_flg, main_dup_flg, main_phone_flg
    FROM compressed
)"""


END_AS_TEXT = "* REPLACE (effective_to_date::VARCHAR AS effective_to_date)"

MASTER_INDIVIDUALS_SQL = f"WITH {CUSTOMERS_CTE} SELECT {END_AS_TEXT} FROM individuals"
MASTER_CONTACTS_SQL = f"WITH {mart_ctes()} SELECT {END_AS_TEXT} FROM master_contacts"
CONTACT_SCORES_SQL = f"WITH {mart_ctes()} SELECT {END_AS_TEXT} FROM scored"
PHONE_MART_SQL = f"WITH {mart_ctes()} SELECT * FROM mart"

_EARLIER_CONTACTS = (
    "(SELECT * FROM counterparty_contact WHERE processed_dttm < TIMESTAMP '2025-01-01')"
)

MART_DIFFERENCE_SQL = f"""
SELECT * EXCLUDE (sign), sum(sign)::BIGINT AS copies_change
FROM (
    (WITH {mart_ctes()} SELECT *, 1 AS sign FROM mart)
    UNION ALL
    (WITH {mart_ctes(_EARLIER_CONTACTS)} SELECT *, -1 FROM mart)
)
GROUP BY ALL HAVING sum(sign) <> 0
"""

MART_CHECKS_SQL = f"""
WITH {mart_ctes()},
by_customer AS (
    SELECT bool_or(main_phone_flg) AS has_main, count(DISTINCT phone_num) FILTER (main_phone_flg) AS mains
    FROM mart GROUP BY mdm_customer_rk
),
by_number AS (
    SELECT count(DISTINCT mdm_customer_rk) FILTER (main_dup_flg) AS owners
    FROM mart WHERE duplication_flg GROUP BY phone_num
)
SELECT 'no_main_phone' AS check_name, count(*) AS checked, count(*) FILTER (NOT has_main) AS violations FROM by_customer
UNION ALL SELECT 'several_main_phones', count(*), count(*) FILTER (mains > 1) FROM by_customer
UNION ALL SELECT 'shared_without_owner', count(*), count(*) FILTER (owners = 0) FROM by_number
UNION ALL SELECT 'shared_several_owners', count(*), count(*) FILTER (owners > 1) FROM by_number
UNION ALL SELECT 'bad_period', count(*),
    count(*) FILTER (business_start_dt IS NULL OR business_start_dt >= business_end_dt::DATE) FROM mart
"""

MAIN_PHONES_SQL = f"""
WITH {mart_ctes()},
chosen AS (
    SELECT *, count(DISTINCT phone_num) OVER (PARTITION BY mdm_customer_rk) AS numbers
    FROM scored WHERE {IS_CURRENT} AND {IS_PHONE} AND weight IS NOT NULL AND main_dup_flg
    QUALIFY row_number() OVER (PARTITION BY mdm_customer_rk ORDER BY weight DESC, phone_num) = 1
)
SELECT mdm_customer_rk, phone_num, phone_type_cd, src_cd, weight, coalesce(numbers, 0) AS candidate_numbers
FROM customers LEFT JOIN chosen USING (mdm_customer_rk)
"""

CONTACT_OUTCOMES_SQL = f"""
WITH {CUSTOMERS_CTE}
SELECT src_cd,
    CASE WHEN src_cd IS NULL OR src_cd NOT IN {SOURCES} THEN 'other_source'
         WHEN counterparty_rk IS NULL THEN 'no_owner'
         WHEN src_cd = 'MDMP' THEN if(counterparty_rk IN (FROM customers), 'kept', 'not_individual')
         WHEN counterparty_rk IN (SELECT counterparty_rk FROM bridge WHERE uniq_counterparty_rk IN (FROM customers))
             THEN 'kept'
         WHEN counterparty_rk IN (SELECT counterparty_rk FROM bridge WHERE uniq_counterparty_rk IS NOT NULL)
             THEN 'not_individual'
         ELSE 'unmapped' END AS outcome,
    count(*) AS contact_rows
FROM counterparty_contact GROUP BY 1, 2
"""
