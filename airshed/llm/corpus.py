"""Corpus table schemas and readers, with helpers for join keys and deduplication."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, lit, struct, transform, xxhash64

from airshed.operators.joins import split_by_keys
from airshed.sources.parquet import read_parquet, table_path
from airshed.workspace import materialize

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
LABELS_SCHEMA = {"doc_id": "bigint", "quality": "bigint"}
PAGES_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, "documents"), DOCUMENTS_SCHEMA)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table from ``data_dir``. ``quality`` is 1 for a good document and 0 for a bad one."""
    return read_parquet(spark, table_path(data_dir, "labels"), LABELS_SCHEMA)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled ``pages`` table from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, "pages"), PAGES_SCHEMA)


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(column, lit(""))


def document_join_key() -> Column:
    """Return a join key that identifies a document even when ids are null or shared by different texts."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate documents by id and text. Texts whose id is known to be unique aren't shuffled."""
    duplicate_ids_df = materialize(
        df.select("doc_id").groupBy("doc_id").count().filter("count > 1"),
        "repeated_ids",
    )
    if duplicate_ids_df.isEmpty():
        return df
    candidates_df, unique_df = split_by_keys(df, duplicate_ids_df, "doc_id")
    return (
        candidates_df.groupBy(document_join_key())
        .agg(F.min(struct("*")).alias("row"))
        .select("row.*")
        .union(unique_df)
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark's array functions would recompute it per element."""
    return transform(array(value), lambda x: func(x))[0]
