"""Property-based tests of change log invariants, using logs generated by Hypothesis."""

from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyvault.functions.clock import timestamp_literal
from tallyvault.operators import changes, delta, history, reports
from tallyvault.sources import schemas
from tallyvault.sources.folders import materialize
from tests.build import create_dataframe, time
from tests.compare import assert_same_rows

START = time("2024-12-31T23:40")

timestamp_strategy = st.sampled_from(
    [START + timedelta(minutes=minutes) for minutes in (0, 9, 10, 25)]
)
log_row_strategy = st.tuples(
    st.integers(1, 3),
    st.sampled_from(["opened", "closed", None]),
    st.sampled_from([START, START - timedelta(days=3), None]),
    st.none(),
    st.sampled_from(["I", "U", "D", None]),
    timestamp_strategy,
    timestamp_strategy,
)
change_log_strategy = st.lists(log_row_strategy, min_size=15, max_size=40)
property_test_settings = settings(max_examples=3, deadline=None, derandomize=True)


@property_test_settings
@given(rows=change_log_strategy)
def test_full_history_rebuild_matches_incremental_loads(spark, rows):
    staged_df = delta.stage_changes(create_dataframe(spark, rows, schemas.CHANGE_LOG))
    incremental_df = create_dataframe(spark, [], schemas.HISTORY)
    for load_time in (START + timedelta(minutes=minutes) for minutes in (10, 20, 30)):
        new_changes_df = delta.detect_new_changes(
            staged_df.filter(col("landed_dttm") < timestamp_literal(load_time)),
            incremental_df,
            load_time,
        )
        incremental_df = materialize(
            history.as_open_history(incremental_df, materialize(new_changes_df))
        )
    assert_same_rows(
        history.with_validity(
            history.open_versions(materialize(delta.new_rows(staged_df)))
        ),
        incremental_df,
    )
    assert delta.detect_new_changes(
        staged_df, incremental_df, START + timedelta(days=1)
    ).isEmpty()


@property_test_settings
@given(earlier=change_log_strategy, later=change_log_strategy)
def test_scd2_history_is_independent_of_arrival_order(spark, earlier, later):
    earlier, later = (
        create_dataframe(spark, rows, schemas.CHANGE_LOG) for rows in (earlier, later)
    )
    merged_df = changes.merge_scd2_history(
        materialize(changes.build_scd2_history(earlier)), later
    )
    assert_same_rows(
        merged_df, changes.build_scd2_history(later.union(earlier).repartition(3))
    )


@property_test_settings
@given(rows=change_log_strategy)
def test_daily_counts_have_no_gaps_and_sum_to_totals(spark, rows):
    counts_df = reports.day_tally(
        create_dataframe(spark, rows, schemas.CHANGE_LOG).filter(
            "create_dttm IS NOT NULL"
        )
    )
    daily_rows = sorted(reports.build_daily_operations(counts_df).collect())
    assert [
        (row.date_actual - daily_rows[0].date_actual).days for row in daily_rows
    ] == list(range(len(daily_rows)))
    expected_totals = tuple(
        sum(row[f"{operation}_that_day_counts"] for row in daily_rows)
        for operation in reports.OPERATIONS
    )
    assert reports.compute_operation_totals(counts_df).collect() == [expected_totals]
