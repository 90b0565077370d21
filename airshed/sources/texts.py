"""Whole-file and line-based readers for directories of text files. ``pattern`` is a file name glob."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, substring_index, url_decode

from airshed.sources.files import exists


def read_texts(
    spark: SparkSession, folder: str, pattern: str, include_empty: bool = True
) -> DataFrame:
    """Read each file's ``file_name`` and full ``text``. Including empty files collects all names to the driver."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter=pattern)
    texts = files.select(
        _decode_file_name("_metadata.file_name"), col("value").alias("text")
    )
    if not include_empty:
        return texts
    return texts.unionByName(
        list_empty_files(spark, folder, pattern).withColumn("text", lit(""))
    )


def read_lines(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read each LF-delimited ``line`` with its ``file_name`` and the ``block_start`` offset of its file split."""
    return _select_lines(spark.read.text(folder, lineSep="\n", pathGlobFilter=pattern))


def stream_lines(
    spark: SparkSession, folder: str, pattern: str, files_per_batch: int = 0
) -> DataFrame:
    """Stream the same rows as ``read_lines``. Each file is delivered once, within a single micro-batch."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _select_lines(reader.text(folder, lineSep="\n", pathGlobFilter=pattern))


def list_batch_files(spark: SparkSession, checkpoint: str, batch_id: int) -> DataFrame:
    """Return the ``file_name`` of each file in a file stream's micro-batch, including files that produced no rows.

    Reads the source log in the stream's checkpoint to avoid listing the input directory again.
    """
    log_path = f"{checkpoint}/sources/0/{batch_id}"
    entries = spark.read.json(
        log_path if exists(spark, log_path) else f"{log_path}.compact",
        "path string, batchId bigint",
    )
    return entries.filter(col("batchId") == batch_id).select(
        _decode_file_name(substring_index("path", "/", -1))
    )


def list_empty_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return the ``file_name`` of each zero-byte file. Spark lists these files but reads no rows from them."""
    files = spark.read.load(folder, "binaryFile", pathGlobFilter=pattern)
    names = pa.array(
        [uri.rpartition("/")[2] for uri in files.inputFiles()], pa.string()
    )
    all_files = spark.createDataFrame(pa.table({"file_name": names}))
    empty_files = all_files.join(
        files.select("_metadata.file_name"), "file_name", "left_anti"
    )
    return empty_files.select(_decode_file_name("file_name"))


def _select_lines(df: DataFrame) -> DataFrame:
    block_start = col("_metadata.file_block_start").alias("block_start")
    return df.select(
        _decode_file_name("_metadata.file_name"),
        block_start,
        col("value").alias("line"),
    )


def _decode_file_name(encoded: Column | str) -> Column:
    """Decode a percent-encoded file name. Spark leaves ``+`` unencoded, so escape it or it would decode to a space."""
    return url_decode(replace(encoded, lit("+"), lit("%2B"))).alias("file_name")
