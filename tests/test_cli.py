"""Tests for the command-line interface."""

import pytest

from tallyvault import cli
from tallyvault.plans.change_log import account_state_as_of
from tests.build import time
from tests.compare import assert_same_rows


def test_passes_options_to_job(spark, awkward_source, target, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "account_state_as_of",
            "--source",
            awkward_source,
            "--as-of",
            "2025-01-16 00:00",
            "--output",
            target,
        ]
    )
    assert_same_rows(
        spark.read.parquet(target),
        account_state_as_of(spark, awkward_source, time("2025-01-16")),
    )
