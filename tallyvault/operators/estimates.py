"""Approximate aggregations that use mergeable sketches to avoid shuffling distinct values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count_if, expr

from tallyvault.functions.clock import LOAD_INTERVAL_MINUTES, seconds_between
from tallyvault.functions.columns import exprs, quoted
from tallyvault.functions.text import quality_flag

# A distinct-count sketch has 2^14 entries, which gives a standard error of about 0.8%.
SKETCH_BITS = 14

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2000

# A single task merges all partial sketches for a group, so cap the number of input partitions.
MAX_SUMMARIES = 8192


def build_daily_account_sketches(log: DataFrame) -> DataFrame:
    """Return the log row count and a theta sketch of account ids for each capture date.

    A theta sketch keeps the smallest hashes, so its estimate doesn't depend on row order.
    """
    by_day = log.filter("updated_dttm IS NOT NULL").groupBy(
        expr("to_date(updated_dttm) AS day")
    )
    return by_day.agg(
        *exprs(
            "count(*) AS log_rows", f"theta_sketch_agg(id, {SKETCH_BITS}) AS accounts"
        )
    )


def active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct accounts per day, week and month from the output of ``build_daily_account_sketches``."""
    periods = sketches.selectExpr(
        "*",
        "stack(3, 'day', day, 'week', trunc(day, 'week'), 'month', trunc(day, 'month')) AS (grain, period_start)",
    )
    return periods.groupBy("grain", "period_start").agg(
        *exprs(
            "sum(log_rows) AS log_rows",
            f"theta_sketch_estimate(theta_union_agg(accounts, {SKETCH_BITS})) AS active_accounts",
        )
    )


def ingestion_delays(log: DataFrame) -> DataFrame:
    """Summarize ingestion latency in seconds per capture date. Rows that take over one load interval are late."""
    delays = log.filter("updated_dttm IS NOT NULL").select(
        expr("to_date(updated_dttm) AS change_date"),
        seconds_between("updated_dttm", "landed_dttm").cast("double").alias("delay"),
    )
    quantiles = f"percentile_approx(delay, array(0.5, 0.95, 0.99), {QUANTILE_ACCURACY})"
    return delays.groupBy("change_date").agg(
        *exprs(
            "count(*) AS log_rows",
            f"count_if(delay > {LOAD_INTERVAL_MINUTES * 60}) AS late_rows",
            "max(delay) AS max_seconds",
            f"{quantiles}[0] AS p50_seconds",
            f"{quantiles}[1] AS p95_seconds",
            f"{quantiles}[2] AS p99_seconds",
        )
    )


def find_frequent_values(
    df: DataFrame, column: str, min_support: float = 0.001
) -> DataFrame:
    """Return the values that occur in at least a ``min_support`` fraction of a column's non-null rows.

    The first pass uses ``2 / min_support`` counters and is guaranteed to find every such value. The second
    counts these few candidates exactly, so the result has exact counts and no false positives.
    """
    quoted_column = quoted(column)
    values = df.select(column).filter(f"{quoted_column} IS NOT NULL")
    frequent_items = values.coalesce(MAX_SUMMARIES).freqItems([column], min_support / 2)
    candidates = frequent_items.toDF("items").selectExpr(
        f"explode(items) AS {quoted_column}"
    )
    total = values.count()
    counts = (
        values.join(broadcast(candidates), column, "left_semi").groupBy(column).count()
    )
    frequent = counts.filter(f"count >= {total} * {min_support}BD")
    return frequent.selectExpr(
        quoted_column, "count AS estimated_rows", f"{total}L AS total_rows"
    )


def profile_sources(contacts: DataFrame) -> DataFrame:
    """Count total, trusted and good-quality contacts per source system, and estimate distinct owners and values."""
    # The HLL sketch ignores empty strings, so hash the values first.
    value_hash = "IF(contact_desc IS NULL, NULL, xxhash64(contact_desc))"
    return (
        contacts.coalesce(MAX_SUMMARIES)
        .groupBy("src_cd")
        .agg(
            *exprs(
                "count(*) AS contact_rows", "count_if(trust_system_flg) AS trusted_rows"
            ),
            count_if(quality_flag("contact_quality_code")).alias("good_rows"),
            *exprs(
                f"hll_sketch_estimate(hll_sketch_agg(counterparty_rk, {SKETCH_BITS})) AS distinct_owners",
                f"hll_sketch_estimate(hll_sketch_agg({value_hash}, {SKETCH_BITS})) AS distinct_values",
            ),
        )
    )
