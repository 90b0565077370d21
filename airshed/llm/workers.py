"""Utilities for Python workers: library distribution, shared storage I/O and size-bounded batching."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import TypeVar
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

import airshed
from airshed.sources.files import write_bytes_atomically
from airshed.workspace import new_scratch_path, unique_name

Item = TypeVar("Item")

_SHIPPED_LIBRARY_NAME = "airshed_library"
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 256


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on this session's Python workers, whether or not it is installed there."""
    if any(_SHIPPED_LIBRARY_NAME in path for path in spark.sparkContext.listFiles):
        return
    package_dir = Path(airshed.__file__).parent
    zip_buffer = io.BytesIO()
    if not package_dir.is_dir():
        return  # Running from an archive that spark-submit has already distributed.
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    directory = new_scratch_path(spark, "library")
    file_name = f"{unique_name(_SHIPPED_LIBRARY_NAME)}.zip"
    write_bytes_atomically(spark, directory, file_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{directory}/{file_name}")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(path, safe="/:@") if urlsplit(path).scheme else path
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file in shared storage for random-access reads."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def write_file_atomically(path: str, chunks: Iterable[bytes]) -> None:
    """Write a file to shared storage atomically, so no task attempt leaves a partial file at ``path``."""
    filesystem, fs_path = _resolve_filesystem(path)
    directory = fs_path.rpartition("/")[0]
    filesystem.create_dir(directory)
    temp_path = f"{directory}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as stream:
        for chunk in chunks:
            stream.write(chunk)
    filesystem.move(temp_path, fs_path)


def chunk_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Group consecutive items into chunks, yielding each as soon as its total size reaches ``target_size``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples, converting only a small slice of each batch to Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns)
            )


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert rows to record batches of a few megabytes. Only the last column may hold large values."""

    def estimate_row_size(row: tuple) -> int:
        return _ROW_BYTES + (len(row[-1]) if isinstance(row[-1], bytes | str) else 0)

    for chunk in chunk_by_size(rows, estimate_row_size, _BATCH_BYTES):
        yield pa.record_batch(
            [
                pa.array(values, field.type)
                for values, field in zip(zip(*chunk), schema)
            ],
            schema,
        )
