"""Data reconciliation between the relational and time-series stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    when,
    zeroifnull,
)

from airshed.functions.values import nan_to_null
from airshed.operators.reshape import conform_to_schema, union_by_name
from airshed.plans.loads import CONSTRAINTS, MODEL, read_store
from airshed.sources.parquet import write_parquet

OUTCOMES = ("only_relational", "only_timeseries", "repeated", "different", "equal")

_COUNTS = ["key_count", "relational_rows", "timeseries_rows"]


def reconcile(
    spark: SparkSession, relational: str, timeseries: str, output: str
) -> DataFrame:
    """Compare two loaded stores row by row and write the mismatched keys to ``output``.

    Each key is written with its ``outcome`` and the columns that differ. Returns the key count and
    each store's row count per table and outcome. Neither store is modified.
    """
    stores = {
        "relational": read_store(spark, relational),
        "timeseries": read_store(spark, timeseries),
    }
    mismatches = union_by_name(
        _find_mismatches(table, *[store[table] for store in stores.values()])
        for table in MODEL
    )
    mismatch_counts = write_parquet(mismatches, output).selectExpr(
        "table_name", "outcome", "1L AS key_count", *_COUNTS[1:]
    )

    # An equal key has one row in each store, so the equal count is the total row count minus the mismatched rows.
    def to_equal_counts(df: DataFrame, count_expr: str) -> DataFrame:
        return df.selectExpr(
            "table_name",
            "'equal' AS outcome",
            *[f"{count_expr} AS {name}" for name in _COUNTS],
        )

    row_counts = union_by_name(
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS size")
        for name, df in stores["relational"].items()
    )
    all_outcomes = row_counts.select(
        "table_name", explode(lit(list(OUTCOMES))).alias("outcome")
    )
    partial_counts = union_by_name(
        [
            mismatch_counts,
            to_equal_counts(row_counts, "size"),
            to_equal_counts(mismatch_counts, "-relational_rows"),
            all_outcomes,
        ]
    )
    return partial_counts.groupBy("table_name", "outcome").agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in _COUNTS]
    )


def _find_mismatches(
    table: str, relational: DataFrame, timeseries: DataFrame
) -> DataFrame:
    """Return one table's mismatched keys, comparing coordinates as 32-bit floats and treating NaN as null."""
    (key,) = CONSTRAINTS[table].primary_key
    schema = {
        name: dtype.replace("double", "float") for name, dtype in MODEL[table].items()
    }
    float_columns = [name for name, dtype in schema.items() if dtype == "float"]
    combined = union_by_name(
        conform_to_schema(df, schema).withColumn("is_relational", lit(is_relational))
        for df, is_relational in ((relational, True), (timeseries, False))
    )
    diff_exprs = [
        when((count(name) == 1) | (F.min(name) != F.max(name)), lit(name))
        for name in schema
        if name != key
    ]
    per_key = (
        combined.withColumns(dict(zip(float_columns, nan_to_null(float_columns))))
        .groupBy(key)
        .agg(
            count_if("is_relational").alias("relational_rows"),
            count_if(~col("is_relational")).alias("timeseries_rows"),
            array_compact(array(*diff_exprs)).alias("columns"),
        )
    )
    outcome = expr(
        """
        CASE WHEN timeseries_rows = 0 THEN 'only_relational' WHEN relational_rows = 0 THEN 'only_timeseries'
             WHEN relational_rows + timeseries_rows > 2 THEN 'repeated' WHEN size(columns) > 0 THEN 'different' END"""
    )
    return per_key.filter(outcome.isNotNull()).select(
        lit(table).alias("table_name"),
        col(key).cast("string").alias("key"),
        outcome.alias("outcome"),
        *_COUNTS[1:],
        when(outcome == "different", col("columns")).alias("differing_columns"),
    )
