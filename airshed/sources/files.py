"""File system helpers for any Hadoop-compatible storage."""

import re
import uuid

from pyspark.sql import SparkSession

# Matches data files, marker files, their checksums, uncommitted writes and partition folders.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?(part-|_).*|\.spark-staging-.*|\.+draft-.*|\w+=.*"
)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they don't exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def data_file_sizes(spark: SparkSession, folder: str) -> list[int]:
    """Return the size in bytes of each file Spark would read in a folder, excluding markers and checksums."""
    file_system, hadoop_path = _resolve(spark, folder)
    statuses = file_system.listStatus(hadoop_path)
    return [
        status.getLen()
        for status in statuses
        if not status.getPath().getName().startswith(("_", "."))
    ]


def check_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise if the folder contains anything other than Spark output, since an overwrite would delete it."""
    unexpected = [
        name
        for name in list_names(spark, folder)
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]
    if unexpected:
        raise FileExistsError(
            f"{folder} is not an earlier output and won't be replaced; it holds {unexpected[0]}."
        )


def partition_values(spark: SparkSession, folder: str, column: str) -> list[int]:
    """List the values of an integer partition column from the subfolder names in ``folder``."""
    prefix = f"{column}="
    return [
        int(name.removeprefix(prefix))
        for name in list_names(spark, folder)
        if name.startswith(prefix)
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> None:
    """Write UTF-8 text using ``write_bytes_atomically``."""
    write_bytes_atomically(spark, folder, name, text.encode())


def write_bytes_atomically(
    spark: SparkSession, folder: str, name: str, content: bytes
) -> None:
    """Create a small file atomically by renaming a temporary file. Never overwrites an existing file."""
    file_system, temp_path = _resolve(spark, f"{folder}/.draft-{uuid.uuid4().hex}")
    _, target_path = _resolve(spark, f"{folder}/{name}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(f"{folder}/{name} was written by someone else.")
