"""Filesystem and materialization helpers for the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Concatenate

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Hex-encoded hashes dominate warehouse storage. Zstandard halves their size, while Snappy does not compress them.
# The Parquet v2 writer delta-encodes timestamps and keys.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
}

_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a local, HDFS or object store path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch all paths from the JVM as a single string to avoid a Py4J round trip per path.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
    return sorted(line.rpartition("/")[2] for line in listing.splitlines())


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def read_bytes(spark: SparkSession, path: str, max_bytes: int = 2**31 - 1) -> bytes:
    """Read a small file in full, or the first ``max_bytes`` bytes of any file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(max_bytes))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """The path of a new folder in the shared place that ``spark.checkpoint.dir`` names."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyvault-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/tallyvault-{sc.applicationId}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Store DataFrames materialized inside the block in a new scratch folder that is deleted on exit.

    Long-running processes need this to avoid accumulating scratch tables. Do not read the tables after the block.
    """
    folder = new_scratch_path(spark, "steps")
    token = _step_folder.set(folder)
    try:
        yield
    finally:
        _step_folder.reset(token)
        fs, hadoop_path = get_filesystem_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def stores_result[**P](job: Callable[Concatenate[SparkSession, P], DataFrame]):
    """Decorate a job to clean up its intermediate tables. Its result must be read from a table that it persists."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with temporary_steps(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an observation whose ``rows`` metric holds the row count once the DataFrame is written."""
    observation = Observation()
    return rows.observe(observation, expr("count(*) AS rows")), observation


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage, survives executor loss, and gives downstream joins accurate size statistics.
    Use ``compact`` for wide tables, but not for broadcast candidates, whose size it would understate.
    """
    spark = rows.sparkSession
    folder = _step_folder.get()
    path = f"{folder}/{uuid.uuid4().hex}" if folder else new_scratch_path(spark, "step")
    rows.write.options(**(COMPACT_PARQUET_OPTIONS if compact else {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_counts(
    rows: DataFrame, **conditions: str
) -> tuple[DataFrame, dict[str, int]]:
    """Like ``materialize``, but also return the total count as ``rows`` and a count per named SQL condition."""
    observation = Observation()
    metrics = [
        expr(f"count_if({condition}) AS {name}")
        for name, condition in {"rows": "true", **conditions}.items()
    ]
    return materialize(rows.observe(observation, *metrics)), observation.get
