"""Helpers for creating a SparkSession and running independent jobs concurrently."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These settings don't affect results; the library works in any session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_max_file_writers_lock = threading.Lock()
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_max_partition_bytes_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("airshed")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run a few independent jobs concurrently, so a small write doesn't leave the cluster idle.

    Results are returned in job order. The first failure is raised after all jobs have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily let each task keep one writer open per output partition, avoiding a sort by partition."""
    with _max_file_writers_lock:
        previous_value = spark.conf.get(_MAX_FILE_WRITERS_KEY)
        spark.conf.set(_MAX_FILE_WRITERS_KEY, 2**31 - 1)
        try:
            yield
        finally:
            spark.conf.set(_MAX_FILE_WRITERS_KEY, previous_value)


@contextmanager
def small_splits(spark: SparkSession, most_bytes: int) -> Iterator[None]:
    """Temporarily cap the input split size at ``most_bytes``. Parquet row groups are never split."""
    with _max_partition_bytes_lock:
        previous_value = spark.conf.get(_MAX_PARTITION_BYTES_KEY)
        configured_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        spark.conf.set(_MAX_PARTITION_BYTES_KEY, min(most_bytes, configured_bytes))
        try:
            yield
        finally:
            spark.conf.set(_MAX_PARTITION_BYTES_KEY, previous_value)
