"""Store a tokenized corpus as seekable Zstandard files with random access to individual documents.

A store is a directory of token files (see ``token_format``) and a Parquet ``manifest`` that lists them
in order. The manifest is written last, so an interrupted job leaves no readable store, and orphaned
files from failed task attempts are never read.
"""

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit
from pyspark.sql.pandas.types import from_arrow_schema

from airshed.llm.token_format import (
    CorruptTokenFileError,
    DocumentFrame,
    compress,
    read_frames,
    build_trailer,
)
from airshed.llm.tokenizing import broadcast_tokenizer, encode_documents
from airshed.llm.workers import (
    to_record_batches,
    chunk_by_size,
    open_file,
    iter_rows,
    ship_library,
    write_file_atomically,
)
from airshed.operators.sizing import shuffle_partitions
from airshed.sources.files import qualify_path, exists
from airshed.workspace import materialize

_MANIFEST_INT_COLUMNS = [
    "part",
    "number",
    "first_doc_id",
    "last_doc_id",
    "n_documents",
    "n_tokens",
]
_MANIFEST_SCHEMA = pa.schema(
    {**dict.fromkeys(_MANIFEST_INT_COLUMNS, pa.int64()), "file": pa.string()}
)
_TOKENIZED_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_token_files(
    documents_df: DataFrame,
    directory: str,
    eos_token_id: int,
    tokenizer_path: str | None = None,
    file_bytes: int = 64 << 20,
) -> DataFrame:
    """Write each document's untruncated token ids, followed by ``eos_token_id``, in ascending ``doc_id`` order.

    Returns the manifest. A null or empty text is stored as ``eos_token_id`` alone. Every row is stored:
    null ids sort first, and rows with the same id are ordered by the CRC-32 of their text.
    Other columns are ignored, and empty input produces a store with no token files. An existing store
    is never overwritten. Each task buffers one file of about ``file_bytes`` at a time.
    """
    spark = documents_df.sparkSession
    directory = qualify_path(spark, directory)
    if exists(spark, f"{directory}/manifest"):
        raise FileExistsError(f"{directory} already holds a token store.")
    ship_library(spark)
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor()
        partition_id = TaskContext.get().partitionId()
        frames = (
            compress(doc_id, token_ids, compressor)
            for doc_id, token_ids in encode_documents(batches, tokenizer, eos_token_id)
        )
        chunks = enumerate(
            chunk_by_size(frames, lambda frame: len(frame.stored) + 256, file_bytes)
        )
        return to_record_batches(
            (
                _write_token_file(directory, partition_id, file_index, chunk)
                for file_index, chunk in chunks
            ),
            _MANIFEST_SCHEMA,
        )

    # The checksum acts as a salt, so the rows of a skewed doc_id can be split across tasks.
    texts_df = documents_df.select(
        "doc_id", crc32(col("text").cast("binary")).alias("checksum"), "text"
    )
    sorted_df = texts_df.repartitionByRange("doc_id", "checksum").sortWithinPartitions(
        *texts_df.columns
    )
    files_df = materialize(
        sorted_df.mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA)),
        "token_files",
    )
    # An unpartitioned window is acceptable here: there is only one small row per file.
    start_offset = F.sum("n_tokens").over(Window.orderBy("part", "number")) - col(
        "n_tokens"
    )
    files_df.withColumn("start", start_offset).drop("part", "number").write.parquet(
        f"{directory}/manifest"
    )
    return spark.read.parquet(f"{directory}/manifest")


def read_token_files(
    spark: SparkSession, directory: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read stored documents as ``doc_id``, ``start`` (token offset in the store), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. If ``doc_ids`` is given, files are pruned by id
    range and only the requested documents are decompressed. A corrupt frame fails the read.
    """
    ship_library(spark)
    directory = qualify_path(spark, directory)
    manifest_df = spark.read.parquet(f"{directory}/manifest")
    if doc_ids is not None:
        requested_ids = lit(list(doc_ids)).cast("array<bigint>")
        in_range = F.exists(
            requested_ids,
            lambda doc_id: doc_id.between(col("first_doc_id"), col("last_doc_id")),
        )
        manifest_df = manifest_df.where(in_range)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name, start_offset in iter_rows(batches):
            yield from to_record_batches(
                _read_token_file(f"{directory}/{file_name}", start_offset, doc_ids),
                _TOKENIZED_DOCUMENTS_SCHEMA,
            )

    files_df = manifest_df.select("file", "start").repartition(
        shuffle_partitions(manifest_df)
    )
    return files_df.mapInArrow(
        read_partition, from_arrow_schema(_TOKENIZED_DOCUMENTS_SCHEMA)
    )


def _write_token_file(
    directory: str, partition_id: int, file_index: int, frames: list[DocumentFrame]
) -> tuple:
    """Write a token file and return its ``_MANIFEST_SCHEMA`` row.

    The file name includes a hash, so task attempts share a name only if their content is identical.
    """
    trailer = build_trailer(frames)
    file_name = f"part-{partition_id:06d}-{file_index:04d}-{hashlib.sha256(trailer).hexdigest()[:16]}.tokens.zst"
    write_file_atomically(
        f"{directory}/{file_name}", [*(frame.stored for frame in frames), trailer]
    )
    doc_ids = [frame.doc_id for frame in frames if frame.doc_id is not None]
    n_tokens = sum(frame.n_tokens for frame in frames)
    return (
        partition_id,
        file_index,
        min(doc_ids, default=None),
        max(doc_ids, default=None),
        len(frames),
        n_tokens,
        file_name,
    )


def _read_token_file(
    path: str, base_offset: int, doc_ids: Sequence[int] | None
) -> Iterator[tuple]:
    with open_file(path) as file:
        try:
            for doc_id, token_offset, token_ids in read_frames(file, doc_ids):
                yield doc_id, base_offset + token_offset, len(
                    token_ids
                ), token_ids.tobytes()
        except CorruptTokenFileError as error:
            raise CorruptTokenFileError(f"{path}: {error}") from error
