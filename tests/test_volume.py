"""Tests for shuffle volume, storage size and task size when tables are too large to broadcast.

All names, numbers and hashes here are synthetic.
"""

from hashlib import shake_128
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import (
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallyvault.functions.clock import timestamp_literal
from tallyvault.operators import (
    delta,
    golden,
    graph,
    history,
    learning,
    matching,
    periods,
    reports,
    skew,
)
from tallyvault.operators.changes import distinct_changes
from tallyvault.plans import master_data
from tallyvault.plans.defaults import END_OF_LOG, RUN_TIME
from tallyvault.plans.reports import Reports, current_records_report
from tallyvault.plans.tracing import catch_up_history
from tallyvault.plans.warehouse import HistoryTable, Warehouse
from tallyvault.sources import schemas
from tallyvault.sources.folders import materialize
from tallyvault.sources.growing import GrowingTable
from tallyvault.streaming.history import HistorySink
from tallyvault.streaming.sink import BatchStager
from tests.build import OPEN_END_DATE, parse_date, create_dataframe, time, write_tables
from tests.compare import assert_same_rows
from tests.volume import (
    LOG_ROW_COUNT,
    as_if_large,
    generate_synthetic_log,
    measure_shuffle_bytes,
    measure_stored_bytes,
)


def generate_name(seed, word_length):
    return " ".join(
        shake_128(f"{seed} {word_index}".encode()).hexdigest(word_length // 2)
        for word_index in range(3)
    )


def write_parties(output_dir, parties):
    """Write the counterparty and contact tables from (name, source system, phone numbers) tuples."""
    valid_from = parse_date("2020-01-01")
    audit_values = ("etl", False, RUN_TIME)
    return write_tables(
        output_dir,
        counterparty=[
            (key, name, 1, valid_from, OPEN_END_DATE, *audit_values, system)
            for key, (name, system, _) in enumerate(parties)
        ],
        counterparty_contact=[
            (
                key,
                valid_from,
                OPEN_END_DATE,
                "HomePhone",
                f"+9992{phone:09d}",
                True,
                "GOOD",
                system,
                RUN_TIME,
            )
            for key, (_, system, phones) in enumerate(parties)
            for phone in phones
        ],
    )


def test_names_are_not_shuffled_with_each_match_key(spark, tmp_path, target):
    persons = [
        (generate_name(person, 100), range(10 * person + 1, 10 * person + 9))
        for person in range(500)
    ]
    parties = [
        (name, system, phones)
        for system in ("MDMP", "WAYN")
        for name, phones in persons
    ]
    source = write_parties(tmp_path / "source", parties)
    assert measure_shuffle_bytes(
        spark, lambda: master_data.golden_party_records(spark, source, target)
    ) < 3000 * len(parties)


def test_shared_placeholder_phone_does_not_generate_all_pairs(
    spark, tmp_path, monkeypatch
):
    master_count = 1200
    unmatched_count = 40
    pair_counts = []
    original_best_of_equals = matching._best_of_equals
    parties = [
        (generate_name(key, 10), "MDMP" if key < master_count else "WAYN", [0])
        for key in range(master_count + unmatched_count)
    ]

    def record_pair_count(pairs_df):
        pair_counts.append(pairs_df.count())
        return original_best_of_equals(pairs_df)

    monkeypatch.setattr(matching, "_best_of_equals", record_pair_count)
    proposals_df = master_data.master_match_model(
        spark, write_parties(tmp_path, parties)
    )
    assert proposals_df.filter("proposed_rk IS NOT NULL").count() == unmatched_count
    assert sum(pair_counts) < master_count


def test_names_with_typos_are_not_shuffled_with_each_match_key(spark, tmp_path):
    persons = [
        (generate_name(person, 100), range(10 * person + 1, 10 * person + 9))
        for person in range(500)
    ]
    typos = {"MDMP": "", "WAYN": "x"}
    parties = [
        (name + typo, system, phones)
        for system, typo in typos.items()
        for name, phones in persons
    ]
    source = write_parties(tmp_path, parties)
    members = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: members.extend(
            master_data.golden_party_members(spark, source).collect()
        ),
    )
    assert {row.counterparty_rk: row.golden_rk for row in members} == {
        key: key % 500 for key in range(1000)
    }
    assert shuffle_bytes < 6000 * len(parties)


@pytest.fixture(scope="module")
def log(spark):
    return generate_synthetic_log(spark)


@pytest.fixture(scope="module")
def versions(log):
    return materialize(
        history.as_open(
            history.open_versions(delta.with_load_time(delta.stage_changes(log)))
        )
    )


def test_delta_detection_shuffles_staged_rows_once(spark, log, versions):
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: delta.detect_new_changes(delta.stage_changes(log), versions, RUN_TIME),
    )
    assert shuffle_bytes < 130 * LOG_ROW_COUNT


def test_null_keys_and_nonstandard_hashes_are_compared_exactly(spark):
    def create_changes(*key_hash_pairs):
        rows = [
            (key, "opened", None, None, "U", None, row_hash, RUN_TIME)
            for key, row_hash in key_hash_pairs
        ]
        return create_dataframe(spark, rows, schemas.DELTA)

    existing_pairs = [(1, "ab"), (1, "no hex"), (1, "")]
    new_pairs = [(1, "AB"), (1, "0ab"), (1, None), (2, "ab"), (None, "ab")]
    with as_if_large(spark):
        result_df = delta.detect_new_changes(
            create_changes(*existing_pairs, *new_pairs),
            create_changes(*existing_pairs, (None, None)),
            RUN_TIME,
        )
        assert_same_rows(result_df.select("id", "hash"), new_pairs)


@pytest.mark.parametrize("load_time", [time("2025-01-12 00:00"), RUN_TIME])
def test_pending_expirations_behave_as_if_applied_before_delta(versions, load_time):
    stored_df = versions.filter("id < 20")
    delta_df = (
        stored_df.filter("id < 10")
        .select(schemas.DELTA.names)
        .withColumn("load_dttm", timestamp_literal(load_time))
    )
    expected = history.as_open_history(history.with_validity(stored_df), delta_df)
    assert_same_rows(history.with_validity(stored_df, delta=delta_df), expected)


def test_layers_store_fewer_bytes_per_row_than_hex_hash_length(spark, log, target):
    warehouse = Warehouse(spark, target)
    warehouse.stage_due_rows(log, END_OF_LOG)
    warehouse.load_history()
    for layer in (warehouse.stage, warehouse.delta, warehouse.versions):
        assert layer.read().filter("length(hash) = 64").count() == LOG_ROW_COUNT
        assert measure_stored_bytes(layer.path) < 64 * LOG_ROW_COUNT


def test_batches_are_staged_without_shuffle(spark, log, tmp_path, target):
    log.write.parquet(str(tmp_path / "account_data_changes.parquet"))
    table = GrowingTable.raw(spark, str(tmp_path), "account_data_changes")
    assert (
        measure_shuffle_bytes(
            spark, lambda: BatchStager(spark, target).prepare(table, "landed_dttm", 3)
        )
        < LOG_ROW_COUNT
    )


def test_batch_is_grouped_by_packed_hashes(spark, log, target, monkeypatch):
    monkeypatch.setattr(skew, "BUSY_CORE_BYTES", 0)
    assert (
        measure_shuffle_bytes(
            spark, lambda: HistorySink(spark, target)._new_versions(log, 1)
        )
        < 80 * LOG_ROW_COUNT
    )


def test_versions_are_expired_without_shuffling_hashes(spark, versions):
    mixed_hashes_df = versions.withColumn(
        "hash", expr("CASE id WHEN 1 THEN 'foreign' WHEN 2 THEN NULL ELSE hash END")
    )
    assert (
        measure_shuffle_bytes(spark, lambda: history.with_validity(mixed_hashes_df))
        < 64 * LOG_ROW_COUNT
    )
    expected = history.with_validity(mixed_hashes_df).filter("id < 20").collect()
    with as_if_large(spark):
        assert_same_rows(
            history.with_validity(mixed_hashes_df).filter("id < 20"), expected
        )


def test_closure_model_partition_size_is_bounded(spark, log, monkeypatch):
    partition_sizes = []

    def record_partition_sizes(*args):
        changes_df = distinct_changes(*args)
        partition_sizes.extend(
            size
            for _, size in changes_df.groupBy(spark_partition_id()).count().collect()
        )
        return changes_df

    monkeypatch.setattr(learning, "distinct_changes", record_partition_sizes)
    monkeypatch.setattr(learning, "CHANGES_PER_TASK", 1000)
    monkeypatch.setattr(skew, "DEFAULT_HOT_ROWS", 1000)
    skewed_df = log.withColumn("id", expr("IF(id % 4 = 0, 0, id)"))
    learning.predict_closures(skewed_df.union(skewed_df), time("2025-01-15 00:00"))
    assert sum(partition_sizes) == LOG_ROW_COUNT
    assert max(partition_sizes) < 1000


def test_refresh_does_not_shuffle_open_records_of_unchanged_accounts(
    spark, versions, target
):
    report_tables = Reports(spark, target)
    report_tables.refresh(
        materialize(
            delta.stage_changes(versions.withColumn("operation_type", lit("I")))
        ),
        1,
    )
    new_versions_df = versions.filter("id = 1").withColumns(
        dict.fromkeys(["load_dttm", "valid_from_dttm"], timestamp_literal(RUN_TIME))
    )
    assert (
        measure_shuffle_bytes(spark, lambda: report_tables.refresh(new_versions_df, 2))
        < 20 * LOG_ROW_COUNT
    )
    assert report_tables.current.read().count() == LOG_ROW_COUNT
    assert_same_rows(
        report_tables.current.read().filter("id = 1"),
        reports.get_current_records(new_versions_df),
    )


def test_new_row_detection_does_not_shuffle_on_time_rows(spark, log):
    assert (
        measure_shuffle_bytes(spark, lambda: delta.new_rows(delta.stage_changes(log)))
        < 15 * LOG_ROW_COUNT
    )


def test_resolve_overlaps_shuffles_hashes_once(spark, versions):
    assert (
        measure_shuffle_bytes(spark, lambda: history.resolve_overlaps(versions))
        < 150 * LOG_ROW_COUNT
    )


def test_timeline_partition_count_scales_with_period_count(spark, monkeypatch):
    monkeypatch.setattr(periods, "PERIODS_PER_TASK", 2)
    expected_partitions = 2 * spark.sparkContext.defaultParallelism
    rows = [
        (key, parse_date("2020-01-01"), OPEN_END_DATE, key)
        for key in range(2 * expected_partitions)
    ]
    timeline_df = periods.build_timeline(
        create_dataframe(
            spark, rows, "key int, start_date date, end_date date, value int"
        ),
        ["key"],
        "value",
    )
    assert timeline_df.rdd.getNumPartitions() == expected_partitions
    assert_same_rows(timeline_df, rows)


def test_current_records_do_not_shuffle_superseded_updates(spark, versions, target):
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: Reports(spark, target).store_current(
            reports.get_current_records(versions)
        ),
    )
    assert shuffle_bytes < 20 * LOG_ROW_COUNT


@pytest.mark.parametrize("join", [skew.semi_join, skew.anti_join])
def test_sparse_join_shuffles_only_candidate_matches(spark, versions, join):
    assert (
        measure_shuffle_bytes(
            spark, lambda: join(versions, spark.range(20), ["id"], sparse=True)
        )
        < 5 * LOG_ROW_COUNT
    )


@pytest.mark.parametrize("join", [skew.semi_join, skew.anti_join])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_sparse_join_is_exact_with_saturated_filter(
    spark, monkeypatch, join, nulls_match
):
    monkeypatch.setattr(skew, "FILTER_WORDS", 2)
    left_df = create_dataframe(
        spark, [(key,) for key in [None, *range(200)] * 2], "key bigint"
    )
    right_df = create_dataframe(
        spark, [(key,) for key in [None, *range(0, 200, 5)] * 2], "key int"
    )
    expected = join(left_df, right_df, ["key"], nulls_match=nulls_match).collect()
    with as_if_large(spark):
        assert_same_rows(
            join(left_df, right_df, ["key"], sparse=True, nulls_match=nulls_match),
            expected,
        )


def test_names_with_same_letters_match_without_being_shuffled(spark):
    names = [(key, generate_name(key // 2, 400), key // 2) for key in range(1000)]
    names_df = create_dataframe(
        spark, names, "counterparty_rk bigint, words string, letters bigint"
    )
    pairs_df = spark.range(0, 1000, 2).selectExpr(
        "id AS node", "id + 1 AS other", "true AS allow_missing"
    )
    matched_pairs = []
    assert measure_shuffle_bytes(
        spark,
        lambda: matched_pairs.extend(
            golden._filter_matching_pairs(pairs_df, names_df).collect()
        ),
    ) < 200 * len(names)
    assert_same_rows(pairs_df.drop("allow_missing"), matched_pairs)


def test_converged_components_are_excluded_from_later_iterations(spark, monkeypatch):
    isolated_pairs_df = spark.range(100, 1100, 2).selectExpr("id + 1", "id")
    edge_counts = []
    original_large_star = graph._large_star

    def record_edge_count(edges_df, hot_keys):
        edge_counts.append(edges_df.count())
        return original_large_star(edges_df, hot_keys)

    monkeypatch.setattr(graph, "_large_star", record_edge_count)
    edges_df = isolated_pairs_df.union(spark.range(8).selectExpr("id + 1", "id")).toDF(
        "node", "other"
    )
    expected = [(node, 0) for node in range(9)] + [
        (node, node - node % 2) for node in range(100, 1100)
    ]
    with as_if_large(spark):
        assert_same_rows(graph.connected_components(edges_df), expected)
    assert max(edge_counts[1:]) <= 8


def test_late_rows_are_shuffled_without_hashes(spark, log):
    late_df = delta.stage_changes(
        log.withColumn("landed_dttm", expr("landed_dttm + INTERVAL 1 HOUR"))
    )
    assert (
        measure_shuffle_bytes(spark, lambda: delta.new_rows(late_df))
        < 110 * LOG_ROW_COUNT
    )


def test_redelivered_rows_are_deduplicated_without_broadcasts(spark, log, monkeypatch):
    monkeypatch.setattr(skew, "FILTER_WORDS", 2)
    original_df = delta.stage_changes(log.filter("id < 20"))
    redelivered_df = original_df.withColumn(
        "landed_dttm", expr("landed_dttm + INTERVAL 30 DAYS")
    )
    rekeyed_df = redelivered_df.filter("operation_type = 'I'").withColumn(
        "id", expr("id + 100")
    )
    existing_df = delta.with_load_time(original_df.filter("id < 10"))
    new_df = original_df.filter("id >= 10").union(rekeyed_df)
    with as_if_large(spark):
        result_df = delta.new_rows(
            new_df.union(redelivered_df), existing_df, existing_df
        )
        assert_same_rows(
            result_df, delta.with_load_time(new_df).select(schemas.DELTA.names)
        )


def test_load_journal_shuffles_account_loads_once(spark, versions):
    daily_df = versions.withColumn(
        "load_dttm", expr("CAST(to_date(load_dttm) AS TIMESTAMP_NTZ)")
    )
    loads = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: loads.extend(
            history.build_load_journal(daily_df, daily_df, spark.range(0)).collect()
        ),
    )
    assert sum(load.new_rows for load in loads) == LOG_ROW_COUNT
    subsequent_load_count = (
        daily_df.select("id", "load_dttm").distinct().count()
        - daily_df.select("id").distinct().count()
    )
    assert sum(load.expired_ids for load in loads) == subsequent_load_count
    assert shuffle_bytes < 6 * LOG_ROW_COUNT


def test_records_that_stay_open_are_checked_by_key_only(spark, versions, target):
    report_tables = Reports(spark, target)
    unique_ids_df = versions.withColumn("id", monotonically_increasing_id())
    current_df = materialize(reports.get_current_records(unique_ids_df))
    assert (
        measure_shuffle_bytes(spark, lambda: report_tables.store_current(current_df))
        < 75 * LOG_ROW_COUNT
    )
    assert_same_rows(report_tables.current.read(), current_df)


def test_open_version_detection_is_exact_with_saturated_filter(
    spark, versions, monkeypatch
):
    monkeypatch.setattr(skew, "FILTER_WORDS", 2)
    duplicated_df = versions.union(versions).filter("id < 50")
    expected = (
        history.with_validity(duplicated_df)
        .filter("year(valid_to_dttm) = 2999")
        .collect()
    )
    with as_if_large(spark):
        assert_same_rows(
            history.filter_open_versions(
                duplicated_df, history.latest_expiring_loads(duplicated_df)
            ),
            expected,
        )


def test_history_is_sorted_before_derived_columns_are_added(
    spark, log, target, monkeypatch
):
    table = HistoryTable(spark, target)
    sorted_columns = set()
    original_by_capture_date = delta.by_capture_date

    def record_sorted_columns(df):
        sorted_columns.update(df.columns)
        return original_by_capture_date(df)

    monkeypatch.setattr(delta, "by_capture_date", record_sorted_columns)
    assert (
        table.merge(materialize(log.sortWithinPartitions("id")), END_OF_LOG)
        == LOG_ROW_COUNT
    )
    assert sorted_columns and not sorted_columns & {
        "hash",
        "valid_from_dttm",
        "deleted_dttm",
    }
    stored_df = table.versions.read()
    assert_same_rows(stored_df, delta.stage_changes(stored_df))
    for file in stored_df.inputFiles():
        capture_dates = spark.read.parquet(file).select("capture_date").collect()
        assert capture_dates == sorted(capture_dates)


def test_intermediate_versions_for_current_records_are_stored_compactly(
    spark, log, tmp_path, monkeypatch
):
    file_sizes = []
    original_store_current = Reports.store_current

    def record_file_sizes(report_tables, versions):
        file_sizes.extend(
            Path(urlparse(file).path).stat().st_size for file in versions.inputFiles()
        )
        return original_store_current(report_tables, versions)

    monkeypatch.setattr(Reports, "store_current", record_file_sizes)
    log.write.parquet(str(tmp_path / "account_data_changes.parquet"))
    assert current_records_report(spark, str(tmp_path)).count() == LOG_ROW_COUNT // 10
    assert 0 < sum(file_sizes) < 15 * LOG_ROW_COUNT
