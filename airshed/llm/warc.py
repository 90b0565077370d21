"""Read and write web pages as WARC 1.1 files (ISO 28500), with one gzip member per record.

An archive is a directory of WARC files and a Parquet ``index`` of their records. Spark commits the index,
so orphaned files from failed task attempts are never read. Use ``index_files`` to index files written
by other crawlers.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import suppress
from datetime import datetime
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.pandas.types import from_arrow_schema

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

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_NULL_CONTENT_HEADER = "WARC-Truncated: unspecified"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_TARGET_URI_PATTERN = re.compile(
    rb"^WARC-Target-URI:[ \t]*<?([^\r\n>]*)", re.IGNORECASE | re.MULTILINE
)
_HEADER_BYTES = 64 << 10
_READ_BYTES = 4 << 20
# Deflate's maximum compression ratio is about 1000:1, so this bounds the decompressed size per step.
_STEP_BYTES = 16 << 10
_PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
_INDEX_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        **dict.fromkeys(["record", "offset", "length", "page_id"], pa.int64()),
        "url": pa.string(),
    }
)


def write_archive(
    pages_df: DataFrame,
    directory: str,
    captured_at: datetime,
    file_bytes: int = 64 << 20,
) -> DataFrame:
    """Write one ``resource`` record per row to a new archive, dated ``captured_at`` (UTC), without a shuffle.

    Returns the index: ``file``, ``record`` (zero-based), ``offset``, ``length``, ``page_id`` and ``url``.
    Every row is written, including duplicates and rows with a null id. A null ``url`` is written as
    ``about:blank``, and null ``html`` as an empty record marked as truncated. Other columns are ignored,
    and empty input produces no WARC files. Each task buffers one file of about ``file_bytes`` at a time.
    """
    spark = pages_df.sparkSession
    ship_library(spark)
    directory, warc_date = qualify_path(spark, directory), captured_at.strftime(
        "%Y-%m-%dT%H:%M:%SZ"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        records = (
            (
                page_id,
                url,
                _encode_record(
                    f"{partition_id}/{row_index}/{page_id}", url, html, warc_date
                ),
            )
            for row_index, (page_id, url, html) in enumerate(iter_rows(batches))
        )
        for file_index, chunk in enumerate(
            chunk_by_size(records, lambda record: len(record[-1]), file_bytes)
        ):
            yield from to_record_batches(
                _write_warc_file(
                    directory, f"part-{partition_id:06d}-{file_index:04d}", chunk
                ),
                _INDEX_SCHEMA,
            )

    pages_df.select(*_PAGES_SCHEMA.names).mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    ).write.parquet(f"{directory}/index")
    return read_index(spark, directory)


def read_index(spark: SparkSession, directory: str) -> DataFrame:
    """Read an archive's index."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{directory}/index"
    )


def index_files(spark: SparkSession, directory: str) -> DataFrame:
    """Build a materialized index of a directory's ``.warc.gz`` files from any crawler, with one row per gzip member.

    ``url`` is the record's target URI, if any, and ``page_id`` is null. From the first corrupt or truncated
    member, the rest of the file is indexed as one final record with a null ``url``, so every byte is covered.
    Empty files and empty directories produce no rows. Files are streamed without buffering entire records.
    """
    ship_library(spark)
    directory = qualify_path(spark, directory)

    def iter_index_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (file_name,) in iter_rows(batches):
            for record_index, (offset, length, head) in enumerate(
                _iter_gzip_members(f"{directory}/{file_name}")
            ):
                uri_match = _TARGET_URI_PATTERN.search(head.partition(_BLANK_LINE)[0])
                yield file_name, record_index, offset, length, None, uri_match and uri_match[
                    1
                ].decode(
                    errors="replace"
                )

    files_df = spark.read.load(directory, "binaryFile", pathGlobFilter="*.warc.gz")
    file_names_df = files_df.select(
        substring_index("path", "/", -1).alias("file")
    ).repartition(shuffle_partitions(files_df))
    index_df = file_names_df.mapInArrow(
        lambda batches: to_record_batches(iter_index_entries(batches), _INDEX_SCHEMA),
        from_arrow_schema(_INDEX_SCHEMA),
    )
    return materialize(index_df, "warc_index")


def read_or_build_index(spark: SparkSession, directory: str) -> DataFrame:
    """Read the directory's index if it exists; otherwise build one with ``index_files``."""
    return (
        read_index(spark, directory)
        if exists(spark, f"{directory}/index")
        else index_files(spark, directory)
    )


def read_records(index_df: DataFrame, directory: str) -> DataFrame:
    """Read ``page_id``, ``url`` and ``html`` for the given index rows from any replica of the archive.

    ``html`` is the record's full content block, with invalid UTF-8 bytes replaced by U+FFFD.
    """
    ship_library(index_df.sparkSession)
    directory = qualify_path(index_df.sparkSession, directory)

    def iter_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for file_name, entries in groupby(
            iter_rows(batches), key=lambda entry: entry[0]
        ):
            with open_file(f"{directory}/{file_name}") as file:
                for _, _, offset, length, page_id, url in entries:
                    yield page_id, url, _decode_content(file.read_at(length, offset))

    sorted_df = index_df.select(*_INDEX_SCHEMA.names).sortWithinPartitions(
        "file", "offset"
    )
    return sorted_df.mapInArrow(
        lambda batches: to_record_batches(iter_pages(batches), _PAGES_SCHEMA),
        from_arrow_schema(_PAGES_SCHEMA),
    )


def _encode_record(
    record_key: str, url: str | None, html: str | None, warc_date: str
) -> bytes:
    block = (html or "").encode()
    target_uri = quote(url or "about:blank", safe=_URI_SAFE_CHARS)
    digest = base64.b32encode(hashlib.sha256(block).digest()).decode()
    header = [
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_uri} {warc_date} {record_key} {digest}').urn}>",
        f"WARC-Date: {warc_date}",
        f"WARC-Target-URI: {target_uri}",
        f"WARC-Block-Digest: sha256:{digest}",
        *([_NULL_CONTENT_HEADER] if html is None else []),
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(block)}",
    ]
    return zlib.compress(
        "\r\n".join(header).encode() + _BLANK_LINE + block + _BLANK_LINE, 3, _GZIP_WBITS
    )


def _decode_content(member: bytes) -> str | None:
    header, _, block = zlib.decompress(member, _GZIP_WBITS).partition(_BLANK_LINE)
    content = block.removesuffix(_BLANK_LINE)
    is_null = not content and _NULL_CONTENT_HEADER.encode() in header.split(b"\r\n")
    return None if is_null else content.decode(errors="replace")


def _iter_gzip_members(path: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and leading decompressed bytes of each gzip member in a file."""
    with open_file(path) as file:
        file_size = file.size()
        stream = pa.input_stream(file, compression=None, buffer_size=_READ_BYTES)
        offset, pending = 0, b""
        while offset < file_size:
            decompressor, head, end = zlib.decompressobj(_GZIP_WBITS), b"", offset
            with suppress(zlib.error):
                while not decompressor.eof and (
                    chunk := pending or stream.read(_STEP_BYTES)
                ):
                    head += decompressor.decompress(chunk)[: _HEADER_BYTES - len(head)]
                    pending = decompressor.unused_data
                    end += len(chunk) - len(pending)
            if not decompressor.eof:
                head, end = b"", file_size
            yield offset, end - offset, head
            offset = end


def _write_warc_file(
    directory: str, stem: str, records: list[tuple]
) -> Iterator[tuple]:
    """Write a WARC file and yield its index rows.

    The file name includes a hash, so task attempts share a name only if their content is identical.
    """
    digest = hashlib.sha256()
    for *_, member in records:
        digest.update(member)
    file_name = f"{stem}-{digest.hexdigest()[:16]}.warc.gz"
    offset = 0
    write_file_atomically(
        f"{directory}/{file_name}", (member for *_, member in records)
    )
    for record_index, (page_id, url, member) in enumerate(records):
        yield file_name, record_index, offset, len(member), page_id, url
        offset += len(member)
