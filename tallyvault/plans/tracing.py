"""Debug views of the individual steps in the phone mart and warehouse load.

The jobs fuse these steps and do not persist intermediate results. Each view here shows one step over
the full input, to help trace why a row was dropped, flagged or expired.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyvault.functions.clock import timestamp_literal, truncate_day
from tallyvault.functions.columns import format_temporal_columns
from tallyvault.functions.fingerprint import to_hash_input
from tallyvault.functions.text import quality_flag
from tallyvault.operators import (
    calendar,
    delta,
    history,
    masters,
    reports,
    survivorship,
)
from tallyvault.operators.masters import CUSTOMER
from tallyvault.operators.ordered import KeyedOrder, position, lag_struct
from tallyvault.operators.versions import END, START, filter_valid_at
from tallyvault.plans.defaults import DUMP_TIME, RUN_TIME
from tallyvault.plans.inputs import (
    read_bridge,
    read_contacts,
    read_log,
    read_master_data,
)
from tallyvault.plans.phone_mart import build_weighted_contacts
from tallyvault.sources.folders import materialize


def current_bridge(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the bridge rows valid at ``run_time``, as used by the mart."""
    return format_temporal_columns(
        filter_valid_at(read_bridge(spark, source), run_time), END
    )


def flagged_contacts(spark: SparkSession, source: str) -> DataFrame:
    """Return contacts from the five source systems with flags for quality, each phone type and each source."""
    contacts = masters.filter_known_sources(read_contacts(spark, source))
    contacts = contacts.withColumn("good_flg", quality_flag("contact_quality_code"))
    for column, codes in (
        ("contact_type_cd", survivorship.PHONE_TYPES),
        ("src_cd", masters.SOURCES),
    ):
        contacts = survivorship.add_indicator_flags(
            contacts, column, {f"{code.lower()}_flg": code for code in codes}
        )
    return format_temporal_columns(contacts, END)


def latest_contacts(spark: SparkSession, source: str) -> DataFrame:
    """Flag the latest contacts per phone number for recency scoring, including contacts excluded from the mart."""
    contacts = masters.filter_known_sources(read_contacts(spark, source))
    return format_temporal_columns(
        masters.flag_latest(
            contacts, contacts, "contact_desc", START, "date_weight_flg"
        ),
        END,
    )


def routed_contacts(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Left join raw contacts to their master customers. Unmatched contacts get a null customer key."""
    routes = read_master_data(spark, source, run_time).routes()
    return format_temporal_columns(
        masters.resolve_master_key(read_contacts(spark, source), routes, "left"), END
    )


def _build_scored_contacts(
    spark: SparkSession, source: str, run_time: datetime
) -> DataFrame:
    weighted = build_weighted_contacts(
        read_contacts(spark, source), read_master_data(spark, source, run_time)
    )
    scored = survivorship.add_survivorship_flags(weighted)
    return materialize(
        survivorship.add_indicator_flags(
            scored, "phone_type_cd", survivorship.TYPE_FLAGS
        )
    )


def ordered_contacts(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Number each customer's contacts in version order and add the previous row's phone number and start date."""
    master_data = read_master_data(spark, source, run_time)
    contacts = materialize(
        masters.build_master_contacts(read_contacts(spark, source), master_data)
    )
    order = KeyedOrder(
        contacts, [CUSTOMER], survivorship.VERSION_ORDER, nulls_last=True
    )
    numbered = order.scan(
        contacts, row_no=position(), prior=lag_struct("phone_num", START)
    ).selectExpr(
        *contacts.columns,
        "row_no",
        "prior.phone_num AS prior_phone_num",
        f"prior.{START} AS prior_start_date",
    )
    return format_temporal_columns(numbered, END)


def surviving_contacts(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the contacts that become mart rows, with the source, quality and weight columns the mart omits."""
    return format_temporal_columns(
        survivorship.compress_versions(_build_scored_contacts(spark, source, run_time)),
        END,
    )


def versions_by_number(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return a variant of the mart where each version is closed only by the next one for the same phone number."""
    versions = survivorship.compress_versions(
        _build_scored_contacts(spark, source, run_time)
    )
    closed = survivorship.close_intervals(
        materialize(versions), keys=[CUSTOMER, "phone_num"]
    )
    return format_temporal_columns(
        survivorship.select_mart_columns(closed), "business_end_dt"
    )


def _stage_log(spark: SparkSession, source: str) -> DataFrame:
    return delta.stage_changes(read_log(spark, source))


def fingerprint_inputs(spark: SparkSession, source: str) -> DataFrame:
    """Return each log row's hash and its input strings, for comparison with hashes computed elsewhere."""
    staged = _stage_log(spark, source)
    hash_inputs = (
        to_hash_input(staged.schema[name]).alias(f"{name}_text")
        for name in delta.HASHED_COLUMNS
    )
    return staged.select("id", *hash_inputs, "hash")


def _build_initial_versions(staged: DataFrame, loaded_until: datetime) -> DataFrame:
    versions = history.open_versions(
        delta.new_rows(
            staged.filter(col("landed_dttm") < timestamp_literal(loaded_until))
        )
    )
    return materialize(versions, compact=True)


def catch_up_history(
    spark: SparkSession,
    source: str,
    loaded_until: datetime = DUMP_TIME,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Return the history that would result from pausing the schedule and processing the backlog in one load."""
    staged = _stage_log(spark, source).filter(
        col("landed_dttm") < timestamp_literal(run_time)
    )
    loaded = _build_initial_versions(staged, loaded_until)
    backlog = materialize(
        delta.detect_new_changes(staged, loaded, run_time), compact=True
    )
    return format_temporal_columns(
        history.with_validity(loaded, delta=backlog), "valid_to_dttm"
    )


def chained_history(spark: SparkSession, source: str) -> DataFrame:
    """Return a variant of history where each version is closed by the next, so validity periods don't overlap."""
    versions = materialize(
        history.open_versions(delta.new_rows(_stage_log(spark, source))), compact=True
    )
    return format_temporal_columns(history.resolve_overlaps(versions), "valid_to_dttm")


def recovery_delta(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the delta that would recover changes dropped because another account had the same row hash."""
    staged = _stage_log(spark, source)
    return delta.detect_new_changes(
        staged, delta.new_rows(staged), run_time, match="pair"
    )


def operations_by_capture_day(spark: SparkSession, source: str) -> DataFrame:
    """Return the daily operations report with history rows grouped by capture date."""
    daily_counts = reports.day_tally(
        delta.new_rows(_stage_log(spark, source)), "updated_dttm"
    )
    return reports.build_daily_operations(materialize(daily_counts))


def landings_by_day(spark: SparkSession, source: str) -> DataFrame:
    """Count the log rows that landed each day, and how many of them were captured on an earlier day."""
    change_log = read_log(spark, source).withColumn(
        "midnight", truncate_day("landed_dttm")
    )
    count_predicates = {
        "landed_rows": "true",
        "carried_over_rows": "updated_dttm < midnight",
    }
    daily_counts = materialize(
        calendar.counts_by_day(change_log, "landed_dttm", count_predicates)
    )
    return calendar.fill_calendar(
        calendar.build_date_spine(daily_counts, "date_actual"), daily_counts
    )
