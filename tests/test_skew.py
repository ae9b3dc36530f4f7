"""Tests that salted joins and sliced windows match their plain equivalents and spread hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    lag,
    last,
    lead,
    row_number,
    spark_partition_id,
    struct,
)

from tallyvault.operators import ordered
from tallyvault.operators.skew import (
    HotKeys,
    dictionary_join,
    lookup_join,
    repartition_small_scan,
)
from tests.build import create_dataframe
from tests.compare import assert_same_rows


@pytest.fixture
def shuffles_as_on_a_cluster(spark):
    """Disable automatic broadcast joins and partition coalescing so small tables shuffle like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_only_frequent_keys_are_detected_as_hot(spark):
    keys_df = spark.range(600_000).selectExpr("IF(id % 3 = 0, NULL, id % 1000) AS key")
    [estimated_count] = HotKeys.find(keys_df).rows.values()
    assert estimated_count == pytest.approx(200_000, rel=0.3)
    assert not HotKeys.find(keys_df.dropna())


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, hot_keys, how, nulls_match):
    keys = [1] * 60 + [None] * 30 + [2] * 20 + [3, 4]
    df = create_dataframe(
        spark, [(key, index % 3) for index, key in enumerate(keys)], "key int, own int"
    )
    lookup_df = create_dataframe(
        spark, [(1, 1), (1, 2), (None, 2), (3, 9), (5, 9)], "key bigint, found int"
    )
    key_condition = (
        df.key.eqNullSafe(lookup_df.key) if nulls_match else df.key == lookup_df.key
    )
    expected = df.join(lookup_df, key_condition & (df.own < lookup_df.found), how).drop(
        lookup_df.key
    )
    salted_df = lookup_join(
        df, lookup_df, ["key"], how, nulls_match=nulls_match, condition="own < found"
    )
    assert_same_rows(salted_df, expected)


@pytest.mark.parametrize("filled_partitions", [1, 32])
def test_salted_join_spreads_identical_rows_across_partitions(
    spark, shuffles_as_on_a_cluster, filled_partitions
):
    ids_df = spark.range(0, 400_000 * 32 // filled_partitions, numPartitions=32).filter(
        "id < 400000"
    )
    df = ids_df.selectExpr("IF(id % 10 = 0, id, 7) AS key")
    assert largest_task_share(df.join(df.distinct(), "key")) > 0.9
    assert largest_task_share(lookup_join(df, df.distinct(), ["key"], "inner")) < 0.35


def test_rows_are_sorted_before_salting_by_position(spark, capsys):
    df = spark.range(0, 200_000, numPartitions=1).selectExpr("id % 2 AS key", "id")
    lookup_join(df, df.select("key").distinct(), ["key"]).groupBy(
        "key"
    ).count().explain()
    assert "Sort [xxhash64(key" in capsys.readouterr().out


def test_dictionary_join_broadcasts_only_small_tables(
    spark, shuffles_as_on_a_cluster, capsys
):
    dictionary_join(spark.range(100), spark.range(10), ["id"]).explain()
    assert "Broadcast" in capsys.readouterr().out
    dictionary_join(spark.range(100), spark.range(10**9), ["id"]).explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize(
    ("keys", "nulls_last"), [(["key"], False), (["key"], True), ([], False)]
)
def test_sliced_scans_match_plain_windows(spark, hot_keys, keys, nulls_last):
    random_choice = random.Random(3).choice
    skewed_keys = [1, 1, 1, None, None, *range(2, 9)]
    mostly_null_values = [None] * 900 + list(range(100))
    df = create_dataframe(
        spark,
        [
            (
                random_choice(skewed_keys),
                random_choice([None, *"abc"]),
                index,
                random_choice(mostly_null_values),
            )
            for index in range(400)
        ],
        "key int, first string, second int, value int",
    )
    scanned_df = ordered.KeyedOrder(
        df, keys, ["first", "second"], nulls_last=nulls_last
    ).scan(
        df,
        before=ordered.lag_struct("second", "value"),
        after=ordered.lead_struct("value"),
        number=ordered.position(),
        total=ordered.running_sum("value"),
        highest=ordered.max_before("value"),
        latest=ordered.last_before("value"),
    )
    window = Window.partitionBy(*keys).orderBy(
        asc_nulls_last("first") if nulls_last else "first", "second"
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = df.select(
        "*",
        lag(struct("second", "value")).over(window),
        lead(struct("value")).over(window),
        row_number().over(window),
        F.sum("value").over(window),
        F.max("value").over(preceding_window),
        last("value", ignorenulls=True).over(preceding_window),
    )
    assert_same_rows(scanned_df, expected)


def test_scan_is_repartitioned_only_when_cores_would_be_idle(spark):
    tiny_df, small_df, large_df = (
        spark.range(row_count, numPartitions=1) for row_count in (100, 200_000, 10**12)
    )
    assert (
        repartition_small_scan(tiny_df) is tiny_df
        and repartition_small_scan(large_df) is large_df
    )
    assert repartition_small_scan(small_df, scan=large_df) is small_df
    repartitioned_df = repartition_small_scan(small_df)
    assert repartitioned_df.count() == repartitioned_df.distinct().count() == 200_000
    assert largest_task_share(repartitioned_df) < 1.1 / min(
        spark.sparkContext.defaultParallelism, 12
    )


def test_sliced_scan_spreads_hot_key_across_partitions(spark, shuffles_as_on_a_cluster):
    df = spark.range(300_000).selectExpr("IF(id % 10 = 0, id, 7) AS key", "id")
    scanned_df = ordered.KeyedOrder(df, ["key"], ["id"]).scan(
        df, number=ordered.position()
    )
    assert scanned_df.agg(F.max("number")).first()[0] == 270_000
    assert largest_task_share(scanned_df.filter("number > 0")) < 0.4
