"""Tests for the scheduled load: a worked example, a sequential reference model, rebatching, replays and failures."""

import os
from datetime import timedelta
from decimal import Decimal
from itertools import groupby
from pathlib import Path

import pytest

from tallyvault.functions.clock import OPEN_END_TIME
from tallyvault.functions.columns import format_temporal_columns
from tallyvault.operators import delta, history, reports
from tallyvault.operators.calendar import conditional_counts
from tallyvault.plans import reports_sql, warehouse_sql
from tallyvault.plans.defaults import DUMP_TIME, END_OF_LOG
from tallyvault.plans.inputs import open_growing_log, read_log
from tallyvault.plans.warehouse import (
    HistoryTable,
    Warehouse,
    account_history_load,
    recovered_rows,
    run_warehouse,
    stage_change_log,
    superseded_parts,
)
from tallyvault.sources import schemas
from tallyvault.sources.lease import LeaseLost, RunInProgress, exclusive_run
from tallyvault.sources.stored import MultipartTable, SnapshotTable
from tests.awkward import generate_edge_case_log
from tests.build import parse_date, create_dataframe, time, write_tables
from tests.compare import assert_matches_sql, assert_same_rows, to_multiset

CREATED = time("2023-05-05T10:00")
SECOND = timedelta(seconds=1)
LAST_LOAD = time("2023-05-08T09:10")


def make_change(account_id, status, operation, captured, created=CREATED, landed=None):
    return (
        account_id,
        status,
        created,
        time(captured),
        operation,
        time(captured),
        time(landed or captured),
    )


EXAMPLE_CHANGES = [
    make_change(1, "opened", "I", "2023-05-05T10:00"),
    make_change(2, "opened", "I", "2023-05-05T10:00"),
    make_change(1, "blocked", "U", "2023-05-07T09:00"),
    make_change(3, "opened", "I", "2023-05-07T09:01", time("2023-05-07T09:01")),
    make_change(3, "aressted", "U", "2023-05-07T09:02", time("2023-05-07T09:01")),
    make_change(1, "closed", "U", "2023-05-08T09:00"),
    make_change(2, "opened", "D", "2023-05-08T09:01"),
]


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("example")))
    for run_time in (time("2023-05-07T09:05"), LAST_LOAD):
        warehouse.run(
            create_dataframe(spark, EXAMPLE_CHANGES, schemas.CHANGE_LOG), run_time
        )
    return warehouse


def test_change_closes_all_versions_from_earlier_loads(example):
    assert to_multiset(
        example.history(), "id", "status_nm", "valid_to_dttm", "deleted_flg"
    ) == to_multiset(
        [
            (1, "opened", LAST_LOAD - SECOND, None),
            (1, "blocked", LAST_LOAD - SECOND, None),
            (1, "closed", OPEN_END_TIME, None),
            (2, "opened", LAST_LOAD - SECOND, None),
            (2, "opened", OPEN_END_TIME, "Y"),
            (3, "opened", OPEN_END_TIME, None),
            (3, "aressted", OPEN_END_TIME, None),
        ]
    )


def test_resolve_overlaps_closes_each_version_at_its_successor(example):
    second_load = time("2023-05-07T09:10")
    closed_df = history.resolve_overlaps(example.history()).filter(
        "year(valid_to_dttm) < 2999"
    )
    assert_same_rows(
        closed_df.select("id", "status_nm", "valid_to_dttm"),
        [
            (1, "opened", second_load - SECOND),
            (1, "blocked", LAST_LOAD - SECOND),
            (2, "opened", LAST_LOAD - SECOND),
            (3, "opened", second_load - SECOND),
        ],
    )


def test_row_hash_excludes_id(example):
    same_hash_df = example.read(example.stage).filter(
        "hash = sha2('opened16832808001683280800I1683280800', 256)"
    )
    assert_same_rows(same_hash_df.select("id"), [(1,), (2,)])


def test_reports_match_expected_values(example):
    assert example.read(example.reports.totals).collect() == [(3, 3, 1)]
    assert conditional_counts(example.history(), reports.OPERATIONS).collect() == [
        (3, 3, 1)
    ]
    assert example.read(example.reports.ratios).collect() == [
        (Decimal(25), Decimal(0), Decimal(0), Decimal(25), 1)
    ]
    assert_same_rows(
        example.read(example.reports.current).select("id"), [(1,), (2,), (3,), (3,)]
    )
    assert_same_rows(
        example.read(example.reports.daily),
        [
            (
                20230505,
                parse_date("2023-05-05"),
                False,
                True,
                5,
                5,
                "Friday",
                5,
                2,
                2,
                1,
            ),
            (
                20230506,
                parse_date("2023-05-06"),
                True,
                False,
                6,
                6,
                "Saturday",
                0,
                0,
                0,
                0,
            ),
            (
                20230507,
                parse_date("2023-05-07"),
                True,
                False,
                7,
                7,
                "Sunday",
                2,
                1,
                1,
                0,
            ),
        ],
    )


def test_report_options(example):
    active_df = reports.get_current_records(example.history(), include_deleted=False)
    assert_same_rows(active_df.select("id"), [(1,), (3,), (3,)])
    assert reports.get_current_records(example.history(), as_of=CREATED).count() == len(
        EXAMPLE_CHANGES
    )
    ratios_df = reports.compute_status_ratios(
        reports.account_tally(example.history(), ["aressted"]), ["aressted"]
    )
    assert ratios_df.first().percentage_aressted == 25


def test_journal_records_row_counts_per_load(example):
    expected = [
        (time("2023-05-05T10:10"), 2, 2, 2, 2, 0),
        (time("2023-05-07T09:10"), 3, 5, 3, 5, 1),
        (LAST_LOAD, 2, 7, 2, 7, 2),
    ]
    assert_same_rows(example.journal.read(), expected)


def test_run_without_new_data_is_noop(spark, example):
    example.run(create_dataframe(spark, EXAMPLE_CHANGES, schemas.CHANGE_LOG))
    assert (
        example.stage.latest()
        == example.journal.latest()
        == example.reports.daily.latest()
        == 2
    )


def test_only_snapshot_tables_have_superseded_parts(spark, example):
    folders = [
        row.folder for row in superseded_parts(spark, example.folder, keep=1).collect()
    ]
    assert len(folders) == 1 + sum(
        isinstance(table, SnapshotTable) for table in example.reports.tables()
    )
    assert all("/0000000001-" in folder for folder in folders)


def test_concurrent_run_is_rejected(spark, example):
    with exclusive_run(spark, example.folder), pytest.raises(RunInProgress):
        example.run(create_dataframe(spark, EXAMPLE_CHANGES, schemas.CHANGE_LOG))


# Concatenating the operation and capture time produces the same hash input for both rows.
HASH_COLLISION_ROWS = [
    (1, "opened", None, None, "U1", time("1993-02-22T22:13:20"), time("2024-10-01")),
    (7, "opened", None, None, "U", time("2024-11-01"), time("2024-11-01")),
]


@pytest.mark.parametrize(
    "log",
    [
        generate_edge_case_log(4, orderly=True),
        generate_edge_case_log(5),
        generate_edge_case_log(6, orderly=True) + HASH_COLLISION_ROWS,
    ],
    ids=["orderly", "landing_early", "lookalikes"],
)
def test_bulk_load_matches_sequential_loads(spark, tmp_path, log):
    source = write_tables(tmp_path, account_data_changes=log)
    staged_df = delta.with_load_time(
        delta.stage_changes(read_log(spark, source))
    ).select("load_dttm", "id", "hash")
    expected = []
    for _, rows in groupby(sorted(staged_df.collect()), lambda row: row.load_dttm):
        ids, hashes = {row.id for row in expected}, {row.hash for row in expected}
        expected += [row for row in rows if row.id not in ids or row.hash not in hashes]
    loaded_df = account_history_load(spark, source, initial_load=time("2024-10-15"))
    assert_same_rows(loaded_df.select(staged_df.columns), expected)


def assert_warehouse_matches_sql(warehouse, source):
    comparisons = [
        (
            warehouse.read(warehouse.stage).select(schemas.STAGE.names),
            warehouse_sql.STAGED_LOG_SQL,
        ),
        (warehouse.read(warehouse.journal), warehouse_sql.LOAD_JOURNAL_SQL),
        (
            format_temporal_columns(warehouse.history(), "valid_to_dttm"),
            warehouse_sql.HISTORY_SQL,
        ),
        (
            format_temporal_columns(
                warehouse.read(warehouse.reports.current), "valid_to_dttm"
            ),
            reports_sql.CURRENT_RECORDS_SQL,
        ),
        (warehouse.read(warehouse.reports.calendar), reports_sql.CALENDAR_SQL),
        (warehouse.read(warehouse.reports.daily), reports_sql.DAILY_OPERATIONS_SQL),
        (warehouse.read(warehouse.reports.totals), reports_sql.OPERATION_TOTALS_SQL),
        (warehouse.read(warehouse.reports.ratios), reports_sql.STATUS_RATIOS_SQL),
    ]
    for df, sql in comparisons:
        assert_matches_sql(df, sql, source)


def test_run_recovers_from_write_failure_at_each_step(
    spark, awkward_source, target, monkeypatch
):
    run_warehouse(spark, awkward_source, target, time("2024-12-30T00:07"))
    warehouse = Warehouse(spark, target)
    original_write = MultipartTable.write
    committed_state = (
        warehouse.history().count(),
        warehouse.read(warehouse.reports.totals).collect(),
    )

    for step in (
        "/stage/",
        "/delta/",
        "/account_versions",
        "/status_ratios",
        "/journal/",
    ):

        def failing_write(table, *args, step=step):
            if step in table.path:
                raise OSError("storage is gone")
            return original_write(table, *args)

        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="storage is gone"
        ):
            patch.setattr(MultipartTable, "write", failing_write)
            run_warehouse(spark, awkward_source, target, DUMP_TIME)
        assert (
            warehouse.history().count(),
            warehouse.read(warehouse.reports.totals).collect(),
        ) == committed_state

    run_warehouse(spark, awkward_source, target, END_OF_LOG)
    assert warehouse.journal.latest() == 3
    assert_warehouse_matches_sql(warehouse, awkward_source)
    null_operation_df = reports.get_current_records(warehouse.history()).filter(
        "operation_type IS NULL"
    )
    assert_same_rows(warehouse.read(warehouse.reports.set_aside), null_operation_df)


def write_change_log(spark, source, rows, mode="append"):
    create_dataframe(spark, rows, schemas.CHANGE_LOG).write.mode(mode).parquet(
        f"{source}/account_data_changes.parquet"
    )


def test_run_skips_already_processed_files(spark, tmp_path, target):
    log_df = create_dataframe(spark, EXAMPLE_CHANGES, schemas.CHANGE_LOG).selectExpr(
        "*", "to_date(landed_dttm) AS landed_date"
    )
    log_df.write.partitionBy("landed_date").parquet(
        str(tmp_path / "account_data_changes.parquet")
    )
    assert read_log(spark, str(tmp_path)).columns == schemas.CHANGE_LOG.names
    run_warehouse(spark, str(tmp_path), target, time("2023-05-07T12:00"))
    for processed_file in tmp_path.glob("*/landed_date=2023-05-05/*.parquet"):
        # Corrupt the file so any read fails, but preserve its size and mtime so it appears unchanged.
        file_stat = processed_file.stat()
        processed_file.write_bytes(bytes(file_stat.st_size))
        os.utime(processed_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    assert max(
        run_warehouse(spark, str(tmp_path), target).collect()
    ).history_rows == len(EXAMPLE_CHANGES)


@pytest.mark.parametrize("rewritten", [False, True], ids=["appended", "rewritten"])
def test_late_arriving_rows_are_recovered_exactly_once(
    spark, tmp_path, target, rewritten
):
    source = str(tmp_path)
    warehouse = Warehouse(spark, target)
    history_table = HistoryTable(spark, f"{target}/alone")
    late_rows = [make_change(3, "closed", "U", "2023-05-08T09:09"), EXAMPLE_CHANGES[0]]

    def run_loads(time_of_day):
        run_warehouse(spark, source, target, time(f"2023-05-08T{time_of_day}"))
        history_table.merge(
            open_growing_log(spark, source), time(f"2023-05-08T{time_of_day}")
        )

    write_change_log(spark, source, EXAMPLE_CHANGES)
    run_loads("09:10")
    run_loads("09:30")
    write_change_log(
        spark,
        source,
        *((EXAMPLE_CHANGES + late_rows, "overwrite") if rewritten else (late_rows,)),
    )
    run_loads("10:00")
    run_loads("10:10")

    recovery_time = time("2023-05-08T09:40")
    assert warehouse.journal.latest() == 2
    assert_same_rows(recovered_rows(spark, target), [(recovery_time, 2, 2)])
    assert to_multiset(
        warehouse.history("recovered").filter("recovered"), "id", "load_dttm"
    ) == to_multiset([(3, recovery_time)])
    assert warehouse.read(warehouse.reports.totals).collect() == [(3, 4, 1)]
    assert_same_rows(
        history_table.versions.read(), warehouse.versions.read().drop("recovered")
    )


def test_run_does_not_write_journal_after_losing_lease(spark, target, monkeypatch):
    warehouse = Warehouse(spark, target)
    monkeypatch.setattr(
        warehouse.reports, "refresh", lambda *_: Path(target, "_leases", "2").touch()
    )
    with pytest.raises(LeaseLost):
        warehouse.run(
            create_dataframe(spark, EXAMPLE_CHANGES, schemas.CHANGE_LOG), LAST_LOAD
        )
    assert warehouse.journal.latest() == 0


def test_anomalous_row_flags_only_same_hash_rows_as_dedup_candidates(spark):
    early_row = make_change(
        9, "closed", "U", "2023-05-08T09:00", landed="2023-05-08T08:59:59"
    )
    log_df = create_dataframe(
        spark,
        [*EXAMPLE_CHANGES, early_row, make_change(8, "opened", "", "2023-05-06T10:00")],
        schemas.CHANGE_LOG,
    )
    candidates = delta._find_dedup_candidates(
        delta.with_load_time(delta.stage_changes(log_df))
    )
    assert to_multiset(candidates.doubtful, "id", "status_nm") == to_multiset(
        [(1, "closed"), (9, "closed"), (8, "opened")]
    )


def test_empty_log_produces_empty_history_and_zero_totals(spark, tmp_path):
    versions_df = delta.new_rows(
        delta.stage_changes(read_log(spark, write_tables(tmp_path)))
    )
    assert (
        reports.build_daily_operations(reports.day_tally(versions_df)).collect() == []
    )
    assert reports.compute_operation_totals(
        reports.day_tally(versions_df)
    ).collect() == [(0, 0, 0)]
    assert reports.compute_status_ratios(
        reports.account_tally(versions_df)
    ).collect() == [(None, None, None, None, 0)]


@pytest.mark.parametrize("job", [stage_change_log, account_history_load])
def test_replay_is_idempotent(spark, awkward_source, target, job):
    first_run_rows = job(spark, awkward_source, target).collect()
    assert_same_rows(job(spark, awkward_source, target), first_run_rows)
