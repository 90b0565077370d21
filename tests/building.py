"""Helpers for building small test tables."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from airshed.schemas import READINGS, TABLES, Schema

NAN, INF = float("nan"), float("inf")

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO string without an offset into a naive datetime."""
    return datetime.fromisoformat(text)


def make_arrow_table(schema: Schema, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from mappings or tuples of the leading columns. Omitted columns are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_df(
    spark: SparkSession, schema: Schema, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame from rows in the format accepted by ``make_arrow_table``."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), ", ".join(f"{n} {t}" for n, t in schema.items())
    )


def make_readings_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build a readings DataFrame, with ``reading_id`` defaulting to the 1-based row number."""
    return make_df(
        spark,
        READINGS,
        [{"reading_id": reading_id, **row} for reading_id, row in enumerate(rows, 1)],
    )


def write_table(path: Path, schema: Schema, rows: Iterable[Mapping | tuple]) -> None:
    """Write the rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def write_data_folder(
    folder: Path, tables: Mapping[str, Iterable[Mapping | tuple]]
) -> str:
    """Write all input tables to ``folder`` and return its path. Tables not provided are written empty."""
    for name, schema in TABLES.items():
        write_table(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def write_text_files(folder: Path, texts: Mapping[str, str]) -> str:
    """Write each text as UTF-8 to its relative path under ``folder``, preserving line endings."""
    for name, text in texts.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)
