"""File-based leases that prevent concurrent runs on the same tables."""

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import SparkSession

from tallyvault.sources.folders import list_folder, get_filesystem_and_path

LEASE_TIMEOUT = timedelta(minutes=5)


class RunInProgress(RuntimeError):
    """Another run holds the lease."""


class LeaseLost(RuntimeError):
    """This run's lease expired, so another run may have taken over."""


class Lease:
    """A numbered lock file that its holder renews with a heartbeat.

    A lease left by a killed run expires after ``timeout``, and the next run supersedes it by creating the
    file with the next number.
    """

    def __init__(self, spark: SparkSession, folder: str, timeout: timedelta):
        self._spark = spark
        self._folder = f"{folder}/_leases"
        self._timeout = timeout.total_seconds()
        self._number = self._newest() + 1
        self._files, self._own = get_filesystem_and_path(
            spark, f"{self._folder}/{self._number}"
        )
        if self._is_fresh(self._number - 1) or not self._files.createNewFile(self._own):
            raise RunInProgress(f"Another run is working on {folder}")

    def confirm(self) -> None:
        """Raise ``LeaseLost`` unless the lease has been held continuously. Call this before a commit."""
        if not self._is_held():
            raise LeaseLost(f"The lease in {self._folder} has run out")

    def keep_fresh(self, stop_event: threading.Event) -> None:
        """Renew the lease periodically until ``stop_event`` is set. An expired lease is never renewed."""
        while not stop_event.wait(self._timeout / 5) and self._is_held():
            self._files.create(self._own, True).close()

    def release(self) -> None:
        self._files.delete(self._own, False)

    def _newest(self) -> int:
        return max(
            (
                int(name)
                for name in list_folder(self._spark, self._folder)
                if name.isdigit()
            ),
            default=0,
        )

    def _is_fresh(self, number: int) -> bool:
        fs, hadoop_path = get_filesystem_and_path(
            self._spark, f"{self._folder}/{number}"
        )
        modified_at = (
            fs.getFileStatus(hadoop_path).getModificationTime() / 1000
            if fs.exists(hadoop_path)
            else 0
        )
        return time.time() - modified_at < self._timeout

    def _is_held(self) -> bool:
        return self._newest() == self._number and self._is_fresh(self._number)


@contextmanager
def exclusive_run(
    spark: SparkSession, folder: str, timeout: timedelta = LEASE_TIMEOUT
) -> Iterator[Lease]:
    """Hold the lease on a folder for the duration of the block, or raise ``RunInProgress``."""
    lease = Lease(spark, folder, timeout)
    stop_event = threading.Event()
    heartbeat = threading.Thread(
        target=lease.keep_fresh, args=[stop_event], daemon=True
    )
    heartbeat.start()
    try:
        yield lease
    finally:
        stop_event.set()
        heartbeat.join()
        lease.release()
