"""Tests for the corpus jobs on the sample tables."""

import duckdb
import pytest

from tallyvault import cli
from tallyvault.llm import jobs, jobs_sql
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.benchmark_leaks, jobs_sql.CONTAINED_ITEMS_SQL),
        (jobs.repeated_passages, jobs_sql.REPEATED_WORDS_SQL),
    ],
    ids=["leaks", "repeats"],
)
def test_job_matches_reference_sql(spark, medium_source, job, sql):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.register(name, jobs.table(spark, medium_source, name).toArrow())
    expected = connection.sql(sql).fetchall()
    assert expected
    assert_same_rows(job(spark, medium_source), expected)


def test_certified_thresholds_separate_low_and_high_quality_documents(
    spark, medium_source
):
    labeled_df = jobs.quality_verdicts(spark, medium_source).join(
        jobs.table(spark, medium_source, "labels"), "doc_id"
    )
    english_df = labeled_df.filter("stratum = 'en' AND NOT base_failed")
    assert set(english_df.select("quality", "kept").collect()) == {
        (0, False),
        (1, True),
    }


def test_job_runs_from_cli(spark, small_source, tmp_path, target, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    output = str(tmp_path / "output")
    cli.main(
        f"shard_assignment --source {small_source} --target {target} --shards 3 --output {output}".split(),
        [jobs],
    )
    assert {row.shard for row in spark.read.parquet(output).collect()} == {0, 1, 2}
