"""Tests that compare approximate aggregations with exact results."""

import pytest

from tallyvault.operators.estimates import active_accounts, build_daily_account_sketches
from tallyvault.plans import estimates
from tests.compare import assert_same_rows, connect_duckdb


@pytest.fixture(params=["medium_source", "awkward_source"])
def source(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_active_accounts(spark, source):
    exact = connect_duckdb(source).execute(
        """SELECT grain, date_trunc(grain, updated_dttm)::DATE, count(*), count(DISTINCT id)
           FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM account_data_changes)
           WHERE updated_dttm IS NOT NULL GROUP BY ALL"""
    )
    expected = {row[:2]: (row[2], approx_count(row[3])) for row in exact.fetchall()}
    assert {
        row[:2]: row[2:]
        for row in estimates.approx_active_accounts(spark, source).collect()
    } == expected


def test_high_cardinality_estimate_ignores_duplicates_and_row_order(spark):
    log_df = spark.range(0, 200_000, numPartitions=1).selectExpr(
        "id", "TIMESTAMP_NTZ '2025-01-06' AS updated_dttm"
    )
    baseline_counts, counts_with_duplicates = (
        {
            row.active_accounts
            for row in active_accounts(build_daily_account_sketches(df)).collect()
        }
        for df in (log_df, log_df.union(log_df).repartition(7))
    )
    assert (
        list(baseline_counts) == list(counts_with_duplicates) == [approx_count(200_000)]
    )


def test_landing_delays(spark, source):
    exact = connect_duckdb(source).execute(
        """SELECT updated_dttm::DATE, list_sort(list((epoch_us(landed_dttm) - epoch_us(updated_dttm)) / 1e6))
           FROM account_data_changes WHERE updated_dttm IS NOT NULL GROUP BY ALL"""
    )
    delays_by_day = dict(exact.fetchall())
    daily_stats = estimates.approx_landing_delays(spark, source).collect()
    assert len(daily_stats) == len(delays_by_day)
    for day, row_count, late_count, max_delay, *quantiles in daily_stats:
        delays = delays_by_day[day]
        assert (row_count, late_count, max_delay) == (
            len(delays),
            sum(delay > 600 for delay in delays),
            delays[-1],
        )
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            ranks = [
                rank for rank, delay in enumerate(delays, start=1) if delay == estimate
            ]
            assert (
                min(abs(rank - probability * row_count) for rank in ranks)
                <= 0.002 * row_count + 1
            )


def test_frequent_values(spark, source):
    exact = connect_duckdb(source).execute(
        """SELECT contact_desc, count(*) AS uses, (sum(count(*)) OVER ())::BIGINT AS total
           FROM counterparty_contact WHERE contact_desc IS NOT NULL GROUP BY contact_desc
           QUALIFY 1000 * uses >= total"""
    )
    assert_same_rows(estimates.frequent_contact_values(spark, source), exact.fetchall())


def test_source_profile(spark, source):
    exact = connect_duckdb(source).execute(
        """SELECT src_cd, count(*), count(*) FILTER (trust_system_flg),
               count(*) FILTER (contact_quality_code ILIKE '%good%'),
               count(DISTINCT counterparty_rk), count(DISTINCT contact_desc)
           FROM counterparty_contact GROUP BY ALL"""
    )
    expected = {
        row[0]: (*row[1:4], approx_count(row[4]), approx_count(row[5]))
        for row in exact.fetchall()
    }
    assert {
        row[0]: row[1:]
        for row in estimates.approx_source_profile(spark, source).collect()
    } == expected
