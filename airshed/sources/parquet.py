"""Read Parquet input tables from a data folder and write plain Parquet outputs."""

from pyspark.sql import DataFrame, SparkSession

from airshed.schemas import TABLES, Schema, to_ddl
from airshed.sources.files import check_replaceable


def is_parquet(path: str) -> bool:
    """Return whether the path's extension indicates a Parquet table rather than raw text files."""
    return path.rstrip("/").endswith(".parquet")


def table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` in ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet file or folder, matching columns to ``schema`` by name."""
    return spark.read.schema(to_ddl(schema)).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from ``data_dir`` using its declared schema."""
    return read_parquet(spark, table_path(data_dir, table), TABLES[table])


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several input tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def write_parquet(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    check_replaceable(frame.sparkSession, path)
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int = 0
) -> DataFrame:
    """Stream a single Parquet file or a folder of incoming Parquet files."""
    reader = spark.readStream.schema(to_ddl(schema))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source accepts a single file only if its path is a glob pattern.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")
