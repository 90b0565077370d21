"""Helpers to reshape and union DataFrames. Columns are always resolved by name, never by position."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from airshed.functions.values import is_finite
from airshed.schemas import Schema, quoted


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast exactly the schema's columns, matching its order, casing and types."""
    return df.selectExpr(
        *[
            f"CAST({quoted(name)} AS {sql_type}) AS {quoted(name)}"
            for name, sql_type in schema.items()
        ]
    )


def empty_frame(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    columns = [
        f"CAST(null AS {sql_type}) AS {quoted(name)}"
        for name, sql_type in schema.items()
    ]
    return spark.range(0).limit(0).selectExpr(*columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_finite_values(
    df: DataFrame, id_columns: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot ``measures`` into one row per finite value, with ``id_columns``, ``measure`` and ``value``."""
    return df.unpivot(list(id_columns), list(measures), "measure", "value").filter(
        is_finite("value")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
