"""Tests for operational table mutations and change log round trips."""

import pytest

from tallyvault.operators import changes, mutations
from tallyvault.plans.change_log import compact_change_log
from tallyvault.plans.defaults import DUMP_TIME, RUN_TIME, YEAR_START
from tallyvault.plans.inputs import read_log
from tallyvault.sources import schemas
from tallyvault.sources.stored import SnapshotTable
from tests.build import create_dataframe, time
from tests.compare import assert_same_rows


def test_ids_start_at_one_in_empty_table_regardless_of_partitioning(spark):
    numbers = [f"{i:03d}" for i in range(150)]
    inserts_df = create_dataframe(
        spark, [(number,) for number in reversed(numbers)], "number string"
    ).repartition(5)
    result_df, _ = mutations.insert_with_keys(
        create_dataframe(spark, [], schemas.ACCOUNT_DATA),
        inserts_df,
        ["number"],
        RUN_TIME,
    )
    assert_same_rows(
        result_df.select("id", "number"), list(enumerate(numbers, start=1))
    )


def test_sample_has_expected_size_and_selects_keys_independently(spark):
    def sample_ids(ids_df, seed="a"):
        return {
            row.id for row in mutations.sample_keys(ids_df, "id", 0.1, seed).collect()
        }

    sampled_keys = sample_ids(spark.range(20_000))
    assert abs(len(sampled_keys) - 2000) < 5 * 2000**0.5
    assert sample_ids(spark.range(5000).union(spark.range(5000)).repartition(3)) == {
        key for key in sampled_keys if key < 5000
    }
    assert len(sampled_keys & sample_ids(spark.range(20_000), seed="b")) < 300


def test_log_compaction_preserves_point_in_time_state(spark, awkward_source, target):
    log_df = read_log(spark, awkward_source)
    stored_df = compact_change_log(spark, awkward_source, target)
    assert all("change_date=" in file for file in stored_df.inputFiles())
    compacted_df = stored_df.drop("change_date")
    assert_same_rows(changes.compact_log(compacted_df, YEAR_START), compacted_df)
    for as_of in (YEAR_START, DUMP_TIME):
        assert_same_rows(
            changes.state_as_of(compacted_df, as_of), changes.state_as_of(log_df, as_of)
        )
    rejected_df = SnapshotTable(spark, f"{target}/set_aside/log_rows").read()
    assert (
        rejected_df.count() + changes.filter_valid_changes(log_df).count()
        == log_df.count()
    )
