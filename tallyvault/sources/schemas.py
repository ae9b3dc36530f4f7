"""Schema definitions for the raw tables and the warehouse layers."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
PERCENT = DecimalType(18, 3)
TEXT = StringType()
TIME = TimestampNTZType()


def required(**columns: DataType) -> list[StructField]:
    return [
        StructField(name, data_type, nullable=False)
        for name, data_type in columns.items()
    ]


def optional(**columns: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in columns.items()]


def table(*field_groups: list[StructField] | StructType) -> StructType:
    return StructType([field for group in field_groups for field in group])


# Validity is a half-open interval: [effective_from_date, effective_to_date).
VALIDITY_FIELDS = required(effective_from_date=DATE, effective_to_date=DATE)
AUDIT_FIELDS = required(user_name=TEXT, deleted_flg=BOOLEAN, processed_dttm=TIME)

# Account model.

COUNTERPARTY = table(
    required(counterparty_rk=LONG, counterparty_name=TEXT, counterparty_type_cd=INT),
    VALIDITY_FIELDS,
    AUDIT_FIELDS,
    optional(src_cd=TEXT),
)
BANK_ACCOUNT = table(
    required(account_num=TEXT, account_type=TEXT, account_open_date=DATE),
    optional(account_close_date=DATE),
    required(
        currency_cd=TEXT, second_order_account_num=TEXT, status_cd=INT, bank_cd=TEXT
    ),
    VALIDITY_FIELDS,
    AUDIT_FIELDS,
)
COUNTERPARTY_X_ACCOUNT = table(
    required(counterparty_rk=LONG, account_num=TEXT), VALIDITY_FIELDS, AUDIT_FIELDS
)
MODEL_FEED = table(required(line_id=LONG, target_table=TEXT), optional(line_text=TEXT))

DICT_CURRENCY = table(
    required(
        currency_cd=TEXT,
        currency_abc_cd=TEXT,
        currency_name=TEXT,
        currency_country=TEXT,
    ),
    VALIDITY_FIELDS,
    AUDIT_FIELDS,
)
DICT_STATUS = table(
    required(status_cd=INT, status_name=TEXT), VALIDITY_FIELDS, AUDIT_FIELDS
)
DICT_BALANCE_ACCOUNT = table(
    required(
        first_order_account_num=TEXT,
        second_order_account_num=TEXT,
        balance_attribute=TEXT,
        balance_name=TEXT,
    ),
    VALIDITY_FIELDS,
    AUDIT_FIELDS,
)
DICT_BANK_BRANCH = table(
    required(bank_cd=TEXT, bank_name=TEXT),
    optional(bank_address=TEXT, bank_phone=TEXT),
    VALIDITY_FIELDS,
    AUDIT_FIELDS,
)
DICT_COUNTERPARTY_TYPE = table(
    required(counterparty_type_cd=INT, counterparty_type_desc=TEXT),
    optional(src_cd=TEXT),
    AUDIT_FIELDS,
)

# Master data.

BRIDGE = table(
    optional(
        counterparty_rk=LONG,
        uniq_counterparty_rk=LONG,
        effective_from_date=DATE,
        effective_to_date=DATE,
    )
)
COUNTERPARTY_CONTACT = table(
    optional(
        counterparty_rk=LONG,
        effective_from_date=DATE,
        effective_to_date=DATE,
        contact_type_cd=TEXT,
        contact_desc=TEXT,
        trust_system_flg=BOOLEAN,
        contact_quality_code=TEXT,
        src_cd=TEXT,
    ),
    required(processed_dttm=TIME),
)

# The operational account table, its change log, and the layers loaded from that log.

_ROW_IMAGE_FIELDS = optional(status_nm=TEXT, create_dttm=TIME, update_dttm=TIME)

ACCOUNT_DATA = table(optional(id=LONG), _ROW_IMAGE_FIELDS)
CHANGE = table(
    required(id=LONG),
    _ROW_IMAGE_FIELDS,
    optional(operation_type=TEXT, updated_dttm=TIME),
)
CHANGE_LOG = table(CHANGE, required(landed_dttm=TIME))
STAGE = table(CHANGE_LOG, required(hash=TEXT))
DELTA = table(CHANGE, required(hash=TEXT, load_dttm=TIME))
HISTORY = table(
    DELTA,
    required(valid_from_dttm=TIME, valid_to_dttm=TIME),
    optional(deleted_flg=TEXT, deleted_dttm=TIME),
)
LOAD_JOURNAL = table(
    required(
        load_dttm=TIME,
        landed_rows=LONG,
        staged_rows=LONG,
        new_rows=LONG,
        history_rows=LONG,
        expired_ids=LONG,
    )
)

# Calendar dimension and reports.

CALENDAR = table(
    required(
        date_key=INT,
        date_actual=DATE,
        year=INT,
        quarter=INT,
        month=INT,
        week=INT,
        day_of_month=INT,
        day_of_week=INT,
        is_weekday=BOOLEAN,
        is_holiday=BOOLEAN,
        fiscal_year=INT,
    )
)
CURRENT_RECORDS = table(
    required(id=LONG),
    _ROW_IMAGE_FIELDS,
    required(
        operation_type=TEXT,
        load_dttm=TIME,
        hash=TEXT,
        valid_from_dttm=TIME,
        valid_to_dttm=TIME,
    ),
)
OPERATION_TOTALS = table(
    required(insert_counts=LONG, update_counts=LONG, delete_counts=LONG)
)
DAILY_OPERATIONS = table(
    required(
        date_key=INT,
        date_actual=DATE,
        is_holiday=BOOLEAN,
        is_weekday=BOOLEAN,
        day_of_month=INT,
        day_of_week=INT,
        day_of_week_nm=TEXT,
        full_that_day_operations=LONG,
        insert_that_day_counts=LONG,
        update_that_day_counts=LONG,
        delete_that_day_counts=LONG,
    )
)
STATUS_RATIOS = table(
    optional(
        percentage_blocked=PERCENT,
        percentage_arrested=PERCENT,
        percentage_reserved=PERCENT,
        percentage_closed=PERCENT,
    ),
    required(reopened_account=LONG),
)

RAW_TABLES = {
    "account_data": ACCOUNT_DATA,
    "account_data_changes": CHANGE_LOG,
    "bank_account": BANK_ACCOUNT,
    "counterparty": COUNTERPARTY,
    "counterparty_contact": COUNTERPARTY_CONTACT,
    "counterparty_x_account": COUNTERPARTY_X_ACCOUNT,
    "counterparty_x_uniq_counterparty": BRIDGE,
    "dict_balance_account": DICT_BALANCE_ACCOUNT,
    "dict_bank_branch": DICT_BANK_BRANCH,
    "dict_counterparty_type": DICT_COUNTERPARTY_TYPE,
    "dict_currency": DICT_CURRENCY,
    "dict_status": DICT_STATUS,
    "model_feed": MODEL_FEED,
}
