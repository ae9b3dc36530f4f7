"""Helpers for measuring shuffle size and generating synthetic test data."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyvault.operators import skew
from tallyvault.sources.folders import materialize

LOG_ROW_COUNT = 20_000


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable size-based broadcast joins so small tables are joined like large ones."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(skew, "MAX_DICTIONARY_BYTES", -1)
            yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _get_shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    sizes = {}
    for local_dir in (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    ):
        for file in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


def measure_shuffle_bytes(
    spark: SparkSession, job: Callable[[], DataFrame | None]
) -> int:
    """Return the shuffle bytes written by running a job and evaluating its result, without size-based broadcasts."""
    existing_files = _get_shuffle_file_sizes(spark)
    with as_if_large(spark):
        if (result_df := job()) is not None:
            result_df.write.format("noop").mode("overwrite").save()
    return sum(
        size
        for file, size in _get_shuffle_file_sizes(spark).items()
        if file not in existing_files
    )


def measure_stored_bytes(folder: str) -> int:
    return sum(file.stat().st_size for file in Path(folder).rglob("*.parquet"))


def generate_synthetic_log(
    spark: SparkSession, num_rows: int = LOG_ROW_COUNT
) -> DataFrame:
    """Generate a change log with ten changes per account, where one row in fifty arrives a day late."""
    num_accounts = num_rows // 10
    changes_df = spark.range(num_rows, numPartitions=1).selectExpr(
        "id AS number",
        "TIMESTAMP_NTZ '2025-01-01' AS start",
        "timestampadd(MICROSECOND, id * 30000000 + pmod(hash(id), 1000000), TIMESTAMP_NTZ '2025-01-10') AS captured",
    )
    return materialize(
        changes_df.selectExpr(
            f"number % {num_accounts} AS id",
            "IF(number % 3 = 0, 'opened', 'blocked') AS status_nm",
            "start AS create_dttm",
            "captured AS update_dttm",
            f"IF(number < {num_accounts}, 'I', 'U') AS operation_type",
            "captured AS updated_dttm",
            "timestampadd(DAY, IF(number % 50 = 0, 1, 0), captured) AS landed_dttm",
        )
    )
