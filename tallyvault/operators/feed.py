"""Parse delimited text lines by field position into rows of the party, account and link tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, struct, when
from pyspark.sql.types import StructType

from tallyvault.functions.columns import text_literal
from tallyvault.functions.parsing import TimeFormats, parse_value
from tallyvault.sources import schemas

FEED_TARGETS = {
    "counterparty": schemas.COUNTERPARTY,
    "bank_account": schemas.BANK_ACCOUNT,
    "counterparty_x_account": schemas.COUNTERPARTY_X_ACCOUNT,
}
SEPARATOR = ";"

_VALIDATION_FIELDS = schemas.table(
    schemas.required(outcome=schemas.TEXT), schemas.optional(bad_column=schemas.TEXT)
)
_IDENTITY_FIELDS = schemas.optional(
    counterparty_rk=schemas.LONG,
    account_num=schemas.TEXT,
    effective_from_date=schemas.DATE,
    deleted_flg=schemas.BOOLEAN,
    processed_dttm=schemas.TIME,
)
QUARANTINE_SCHEMA = schemas.table(schemas.MODEL_FEED, _VALIDATION_FIELDS)
RECEIPTS_SCHEMA = schemas.table(
    schemas.MODEL_FEED[:2], _VALIDATION_FIELDS, _IDENTITY_FIELDS
)
RETRIES_SCHEMA = schemas.table(
    schemas.MODEL_FEED[:2],
    schemas.required(first_outcome=schemas.TEXT),
    _VALIDATION_FIELDS,
    schemas.optional(
        counterparty_rk=schemas.LONG,
        account_num=schemas.TEXT,
        account_open_date=schemas.DATE,
        account_close_date=schemas.DATE,
        effective_from_date=schemas.DATE,
        effective_to_date=schemas.DATE,
        processed_dttm=schemas.TIME,
    ),
)


def parse_lines(
    feed: DataFrame,
    targets: dict[str, StructType] = FEED_TARGETS,
    formats: TimeFormats = TimeFormats(),
) -> DataFrame:
    """Parse and validate every line in a single pass.

    Adds ``outcome`` (unknown_target, field_count, missing_value, bad_value or loaded), the ``bad_column``
    that failed validation, and one struct per target table holding the typed row for lines routed to it.
    """
    # Use generators so the fields and validation result are evaluated once, not in every filter that uses them.
    fields = (
        f"transform(split(line_text, '{SEPARATOR}'), field -> nullif(trim(field), ''))"
    )
    lines = feed.selectExpr("*", f"explode(array({fields})) AS fields")
    validation = expr(
        "struct('unknown_target' AS outcome, CAST(NULL AS STRING) AS bad_column)"
    )
    for name, schema in targets.items():
        is_target = col("target_table") == name
        lines = lines.withColumn(name, when(is_target, _parse_row(schema, formats)))
        validation = when(is_target, _first_validation_error(name, schema)).otherwise(
            validation
        )
    return lines.select(*feed.columns, *targets, inline(array(validation)))


def _field_sql(index: int) -> str:
    return f"get(fields, {index})"


def _parse_row(schema: StructType, formats: TimeFormats) -> Column:
    values = (
        parse_value(expr(_field_sql(index)), field.dataType, formats)
        for index, field in enumerate(schema)
    )
    return struct(*(value.alias(name) for value, name in zip(values, schema.names)))


def _first_validation_error(row_column: str, schema: StructType) -> Column:
    """Return a line's first validation error, or ``loaded``. Missing values are reported before unparseable ones."""

    def outcome_sql(name: str, column: str = "NULL") -> str:
        return f"struct('{name}' AS outcome, {column} AS bad_column)"

    null_checks, type_checks = [], []
    for index, field in enumerate(schema):
        column = text_literal(field.name)
        if not field.nullable:
            null_checks.append(
                f"WHEN {_field_sql(index)} IS NULL THEN {outcome_sql('missing_value', column)}"
            )
        if field.dataType != schemas.TEXT:
            parse_failed = (
                f"{_field_sql(index)} IS NOT NULL AND {row_column}.{field.name} IS NULL"
            )
            type_checks.append(
                f"WHEN {parse_failed} THEN {outcome_sql('bad_value', column)}"
            )
    count_check = f"WHEN fields IS NULL OR size(fields) != {len(schema)} THEN {outcome_sql('field_count')}"
    return expr(
        f"CASE {count_check} {' '.join(null_checks + type_checks)} ELSE {outcome_sql('loaded')} END"
    )


def loaded_rows(parsed: DataFrame, target: str) -> DataFrame:
    """Return the valid typed rows for one target table, each with its source ``line_id``."""
    return parsed.filter(f"outcome = 'loaded' AND target_table = '{target}'").select(
        f"{target}.*", "line_id"
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw text and rejection reason."""
    return parsed.filter("outcome != 'loaded'").selectExpr(*QUARANTINE_SCHEMA.names)


def receipts(parsed: DataFrame, schema: StructType = RECEIPTS_SCHEMA) -> DataFrame:
    """Return an audit record for each line: its outcome and any loaded values listed in ``schema``."""

    def loaded_value_sql(column: str) -> str:
        sources = [
            f"{name}.{column}"
            for name, target_schema in FEED_TARGETS.items()
            if column in target_schema.names
        ]
        return (
            f"IF(outcome = 'loaded', coalesce({', '.join(sources)}), NULL) AS {column}"
        )

    return parsed.selectExpr(
        *(
            name if name in parsed.columns else loaded_value_sql(name)
            for name in schema.names
        )
    )
