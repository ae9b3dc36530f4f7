"""Tests for stored tables, leases, delimited files and catalog tables."""

import os
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyvault.plans.reports import operation_totals_report
from tallyvault.session import run_concurrently
from tallyvault.sources import catalog, schemas, stored
from tallyvault.sources.delimited import read_delimited, write_delimited
from tallyvault.sources.folders import (
    exists,
    materialize,
    materialize_with_counts,
    new_scratch_path,
    temporary_steps,
)
from tallyvault.sources.lease import RunInProgress, exclusive_run
from tallyvault.sources.raw import conform_schema
from tallyvault.sources.stored import AppendTable, SnapshotTable, UpsertTable
from tests.build import parse_date, create_dataframe
from tests.compare import assert_same_rows

KEY_VALUE_SCHEMA = schemas.table(
    schemas.required(key=schemas.LONG), schemas.optional(value=schemas.TEXT)
)


def test_conform_schema_reorders_casts_and_enforces_required_columns(spark):
    conformed_df = conform_schema(
        create_dataframe(
            spark, [(5, "12", "x")], "value int, key string, other string"
        ),
        KEY_VALUE_SCHEMA,
    )
    assert conformed_df.collect() == [(12, "5")]
    with pytest.raises(Exception, match="Required column key is null"):
        conform_schema(
            create_dataframe(spark, [(None, "a")], KEY_VALUE_SCHEMA), KEY_VALUE_SCHEMA
        ).collect()


def test_snapshot_can_be_overwritten_from_its_own_data(spark, target):
    table = SnapshotTable(spark, target, KEY_VALUE_SCHEMA)
    assert table.read().collect() == []
    assert (
        table.write(create_dataframe(spark, [(1, "a"), (2, None)], KEY_VALUE_SCHEMA))
        == 2
    )
    assert_same_rows(table.replace(table.read().filter("key = 2")), [(2, None)])
    assert table.read(through=1).count() == 2
    assert [Path(folder).name[:10] for folder in table.superseded(keep=1)] == [
        "0000000001"
    ]


def test_failed_write_preserves_previous_snapshot(spark, target):
    table = SnapshotTable(spark, target, KEY_VALUE_SCHEMA)
    table.write(create_dataframe(spark, [(1, "a")], KEY_VALUE_SCHEMA))
    with pytest.raises(Exception, match="Required column"):
        table.write(spark.range(8).selectExpr("nullif(id, 5) AS key", "'b' AS value"))
    assert_same_rows(table.read(), [(1, "a")])
    assert_same_rows(
        table.replace(create_dataframe(spark, [(3, "c")], KEY_VALUE_SCHEMA)), [(3, "c")]
    )


def test_append_is_idempotent_and_ignores_incomplete_parts(spark, target):
    table = AppendTable(spark, target, KEY_VALUE_SCHEMA)
    for part_number, row in [
        (1, (1, "a")),
        (2, (2, "b")),
        (2, (2, "retried")),
        (3, (3, "interrupted")),
    ]:
        table.write(create_dataframe(spark, [row], KEY_VALUE_SCHEMA), part_number)
    next(Path(target).glob("*/0000000003-*/_SUCCESS")).unlink()
    assert_same_rows(table.read(), [(1, "a"), (2, "b")])
    assert_same_rows(
        table.append(create_dataframe(spark, [(3, "c")], KEY_VALUE_SCHEMA)), [(3, "c")]
    )
    assert_same_rows(table.read(after=1), [(2, "b"), (3, "c")])


def test_compacted_parts_supersede_small_parts(spark, target, monkeypatch):
    monkeypatch.setattr(stored, "PARTS_PER_SHELF", 3)
    table = AppendTable(spark, target, KEY_VALUE_SCHEMA, ["key"], merged_spans=(4, 2))
    for part_number in range(1, 8):
        table.write(
            create_dataframe(spark, [(part_number, None)], KEY_VALUE_SCHEMA),
            note={"mark": part_number},
        )
    assert len(table.folders()) == 4
    for after, through in [(0, 7), (2, 7), (0, 3), (3, 6), (5, 5)]:
        assert_same_rows(
            table.read(through, after),
            [(key, None) for key in range(after + 1, through + 1)],
        )
    assert table.note(4) == {"mark": 4}
    assert not {*table.superseded(keep=2)} & {*table.folders(7), *table.folders(6)}
    assert len(table.superseded(keep=2)) == 3


def test_upsert_results_are_consistent_across_compactions(spark, target):
    schema = schemas.table(schemas.required(key=schemas.LONG, total=schemas.LONG))
    table = UpsertTable(
        spark,
        target,
        schema,
        lambda df: df.groupBy("key").agg(F.sum("total").alias("total")),
        2,
    )
    for part_number in (1, 2, 2, 3):
        table.upsert(
            create_dataframe(spark, [(0, 1), (part_number, 10)], schema), part_number
        )
    assert table.base.latest() == 2
    assert_same_rows(table.read(), [(0, 3), (1, 10), (2, 10), (3, 10)])
    assert_same_rows(table.read(through=1), [(0, 1), (1, 10)])


def test_scratch_tables_are_stored_in_checkpoint_dir(spark):
    materialized_df, counts = materialize_with_counts(spark.range(10), odd="id % 2 = 1")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert counts == {"rows": 10, "odd": 5}
    assert materialized_df.count() == 10
    assert new_scratch_path(spark, "any").startswith(checkpoint_dir)


def test_temporary_steps_removes_only_tables_created_in_scope(spark):
    retained_df = materialize(spark.range(3))
    with temporary_steps(spark):
        [temporary_df] = run_concurrently(spark, lambda: materialize(retained_df))
        assert temporary_df.count() == 3
    assert not any(exists(spark, file) for file in temporary_df.inputFiles())
    assert retained_df.count() == 3


def test_job_removes_scratch_tables_after_writing_result(
    spark, awkward_source, tmp_path, target
):
    session = spark.newSession()
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.checkpoint.dir", str(tmp_path / "shared")
    )
    assert operation_totals_report(session, awkward_source, target).count() == 1
    assert (tmp_path / "shared").exists() and not list(
        (tmp_path / "shared").rglob("*.parquet")
    )


def test_only_one_run_holds_the_lease(spark, target):
    with exclusive_run(spark, target), pytest.raises(RunInProgress), exclusive_run(
        spark, target
    ):
        pass
    with pytest.raises(ZeroDivisionError), exclusive_run(spark, target):
        raise ZeroDivisionError
    with exclusive_run(spark, target):
        pass


def test_lease_of_killed_run_expires(spark, target):
    orphaned_lease = Path(target, "_leases", "4")
    orphaned_lease.parent.mkdir(parents=True)
    orphaned_lease.touch()
    with pytest.raises(RunInProgress), exclusive_run(spark, target):
        pass
    os.utime(orphaned_lease, (1, 1))
    with exclusive_run(spark, target, timedelta(minutes=1)), pytest.raises(
        RunInProgress
    ), exclusive_run(spark, target):
        pass
    assert orphaned_lease.exists()


def test_delimited_text_round_trips(spark, target):
    values = [
        None,
        "",
        " 007 ",
        'a;"b"',
        '"',
        '""',
        "two\nlines",
        "cr\r\nlf",
        "\\N",
        "back\\",
        "#1",
        "Отделение",
    ]
    write_delimited(
        create_dataframe(spark, enumerate(values), KEY_VALUE_SCHEMA), target
    )
    assert_same_rows(
        read_delimited(spark, target, KEY_VALUE_SCHEMA), list(enumerate(values))
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("value;key\n1;1\n", "CSV header does not conform"),
        ("key;value\n1;a;b\n", "MALFORMED"),
    ],
)
def test_read_fails_on_mismatched_header_or_malformed_record(
    spark, tmp_path, content, complaint
):
    (tmp_path / "file.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        read_delimited(spark, str(tmp_path / "file.csv"), KEY_VALUE_SCHEMA).collect()


def test_catalog_tables_keep_or_replace_their_schema(spark, target):
    catalog.create_layer(spark, "trial", target)
    catalog.create_table_as(
        create_dataframe(
            spark, [("007", parse_date("2020-01-01"))], "code string, since date"
        ),
        "trial.codes",
    )
    assert (
        catalog.insert_values(spark, "trial.codes", [("010", "2021-02-03"), (11, None)])
        == 2
    )
    assert_same_rows(
        spark.table("trial.codes"),
        [
            ("007", parse_date("2020-01-01")),
            ("010", parse_date("2021-02-03")),
            ("11", None),
        ],
    )

    reordered_df = create_dataframe(
        spark, [("2022-01-01", 5)], "since string, code int"
    )
    assert (
        catalog.full_refresh(reordered_df, "trial.codes")
        == catalog.append_rows(reordered_df, "trial.codes")
        == 1
    )
    assert_same_rows(spark.table("trial.codes"), [("5", parse_date("2022-01-01"))] * 2)
    assert (
        catalog.create_table_as(reordered_df, "trial.codes").dtypes
        == reordered_df.dtypes
    )
