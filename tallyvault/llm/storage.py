"""Binary files that tasks write to shared storage and read by byte range."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tallyvault.sources.folders import exists, get_filesystem_and_path

# Hadoop URI schemes mapped to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def create_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and return its fully qualified URI for use in tasks. Fails if it already exists."""
    if exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    filesystem, path = get_filesystem_and_path(spark, folder)
    filesystem.mkdirs(path)
    return filesystem.makeQualified(path).toString()


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = location.partition(":")
    if scheme == "file" or location.startswith("/"):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(f"{ARROW_SCHEMES.get(scheme, scheme)}:{rest}")


def open_file(location: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file. A retried task overwrites its previous output."""
    filesystem, path = _resolve_filesystem(location)
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}")
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)
