"""Broadcast and parallelism decisions based on Spark's table size statistics."""

from pyspark.sql import DataFrame

from airshed.workspace import materialize

_BYTES_PER_TASK = 16 * 1024 * 1024
_UNKNOWN_BYTES = 2**63 - 1


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: based on file sizes for a stored table, far too high after a join."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame, copies: int = 1) -> bool:
    """Whether so many copies of ``frame`` are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) * copies <= threshold


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to get accurate size statistics if its estimate exceeds the broadcast threshold."""
    return df if fits_broadcast(df) else materialize(df, "measured")


def cpu_bound_task_count(df: DataFrame) -> int:
    """Return the task count for CPU-bound work on ``df``, at least one per core.

    By default, Spark sizes tasks by bytes alone and processes a few megabytes on a single core.
    """
    tasks_by_size = min(
        estimate_size_bytes(df) // _BYTES_PER_TASK, shuffle_partitions(df)
    )
    return max(df.sparkSession.sparkContext.defaultParallelism, tasks_by_size)


def size_based_task_count(df: DataFrame, bytes_per_task: int = _BYTES_PER_TASK) -> int:
    """Return a task count that scales with the source tables of ``df``, keeping the input per task fixed.

    This keeps sorts and aggregations in memory. Unknown sizes fall back to the shuffle partition count.
    """
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    total_bytes = sum(
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )
    tasks_by_size = (
        total_bytes // bytes_per_task
        if total_bytes < _UNKNOWN_BYTES
        else shuffle_partitions(df)
    )
    return max(df.sparkSession.sparkContext.defaultParallelism, tasks_by_size)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
