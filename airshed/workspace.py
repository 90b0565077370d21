"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

They outlive any executor. Lazy results may still read them after a function has returned, so the
library leaves them to the folder's retention rule, except within ``short_lived_tables``.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from airshed.session import unsorted_writes

_temp_folders: ContextVar[list[str]] = ContextVar("short_lived")


def is_single_process(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver process, as with ``local[8]``."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="airshed-"))
    return context.getCheckpointDir()


def unique_name(label: str) -> str:
    """Return ``label`` with a random UUID suffix."""
    return f"{label}_{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_folder(spark)}/airshed/{unique_name(label)}"


def materialize(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to an intermediate Parquet table and return a DataFrame that reads it.

    Besides truncating the lineage, this gives Spark accurate size statistics and enables column
    pruning downstream, neither of which ``checkpoint()`` does.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path, compression=compression)
    _temp_folders.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_revised(
    df: DataFrame,
    flag_col: str,
    transform: Callable[[DataFrame], DataFrame],
    label: str,
    compression: str | None = None,
) -> DataFrame:
    """Materialize ``df``, replacing the rows where ``flag_col`` is true with their ``transform`` output.

    ``df`` is computed once and partitioned by the flag, which must not be null, so ``transform`` and later
    filters on the flag benefit from partition pruning. Columns added by ``transform`` are null in unflagged rows.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    original_path = f"{path}/revision=0"
    revised_path = f"{path}/revision=1/{flag_col}=true"
    with unsorted_writes(spark):
        df.write.parquet(original_path, partitionBy=flag_col, compression=compression)
    _temp_folders.get([]).append(path)
    revised_df = transform(
        spark.read.schema(df.schema).parquet(original_path).filter(flag_col)
    )
    revised_df.drop(flag_col).write.parquet(revised_path, compression=compression)
    return (
        spark.read.schema(revised_df.schema)
        .parquet(path)
        .filter(f"revision = 1 OR NOT {flag_col}")
        .drop("revision")
    )


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Delete the tables materialized in this block on exit. They must not be read afterwards."""
    temp_paths: list[str] = []
    token = _temp_folders.set(temp_paths)
    try:
        yield temp_paths
    finally:
        _temp_folders.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, temp_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it created."""
    with short_lived_tables(spark) as temp_paths:
        result = materialize(build(), label)
        path = temp_paths.pop()
    _temp_folders.get([]).append(path)
    return result
