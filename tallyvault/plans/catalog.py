"""Jobs that publish the account model to the Spark catalog so analysts can query it by table name in SQL."""

import hashlib
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyvault.functions.clock import OPEN_END_DATE
from tallyvault.operators.accounts import ACCOUNT_KEY, STATUS_NAMES
from tallyvault.operators.versions import business_day, get_live_versions
from tallyvault.plans.defaults import LOAD_USER, RUN_TIME
from tallyvault.sources import catalog, schemas
from tallyvault.sources.raw import read_raw_table
from tallyvault.sources.stored import resolve_target_folder

STATUS_COUNTS_SCHEMA = schemas.table(
    schemas.required(report_date=schemas.DATE, status_cd=schemas.INT),
    schemas.optional(status_name=schemas.TEXT),
    schemas.required(accounts=schemas.LONG),
)


def _ensure_layer(
    spark: SparkSession, target: str | None, layer: str | None, *identity: str
) -> str:
    """Create the layer if needed and return its name.

    If no layer is given, calls in the same Spark application with the same target and identity share a scratch layer.
    """
    identity = repr([spark.sparkContext.applicationId, target, *identity])
    layer = layer or f"scratch_{hashlib.sha256(identity.encode()).hexdigest()[:16]}"
    catalog.create_layer(
        spark, layer, f"{resolve_target_folder(spark, target)}/{layer}"
    )
    return layer


def catalog_live_accounts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    layer: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Recreate ``<layer>.live_accounts`` with each account's live version as of ``run_time``."""
    live_df = get_live_versions(
        read_raw_table(spark, source, "bank_account"), ACCOUNT_KEY, run_time
    )
    metadata_cols = [
        field.name for field in schemas.VALIDITY_FIELDS + schemas.AUDIT_FIELDS
    ]
    live_df = live_df.drop("account_close_date", *metadata_cols)
    return catalog.create_table_as(
        live_df, f"{_ensure_layer(spark, target, layer, source, 'live')}.live_accounts"
    )


def account_status_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    layer: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Refresh ``<layer>.status_counts`` with live account counts per status, and archive it once a day.

    No source system supplies the status lookup table, so the first run seeds it.
    """
    layer, report_date = _ensure_layer(
        spark, target, layer, source, "status"
    ), business_day(run_time)
    lookup_table, report_table, archive_table = (
        f"{layer}.{name}" for name in ("dict_status", "status_counts", "status_archive")
    )
    for name, schema in (
        (lookup_table, schemas.DICT_STATUS),
        (report_table, STATUS_COUNTS_SCHEMA),
        (archive_table, STATUS_COUNTS_SCHEMA),
    ):
        catalog.create_table(spark, name, schema)
    if spark.table(lookup_table).isEmpty():
        metadata_values = (date(1970, 1, 1), OPEN_END_DATE, LOAD_USER, False, run_time)
        catalog.insert_values(
            spark,
            lookup_table,
            [(*status, *metadata_values) for status in STATUS_NAMES.items()],
        )

    counts_df = (
        catalog_live_accounts(spark, source, target, layer, run_time)
        .groupBy("status_cd")
        .count()
    )
    enriched_df = counts_df.join(
        get_live_versions(spark.table(lookup_table), ["status_cd"], report_date),
        "status_cd",
        "left",
    )
    catalog.full_refresh(
        enriched_df.withColumns(
            {"report_date": lit(report_date), "accounts": col("count")}
        ),
        report_table,
    )
    if spark.table(archive_table).filter(col("report_date") == report_date).isEmpty():
        catalog.append_rows(spark.table(report_table), archive_table)
    return spark.table(report_table)
