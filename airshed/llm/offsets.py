"""Skew-tolerant running totals per key, where one key may hold most of the table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from airshed.operators.sizing import shuffle_partitions

_MIN_BUCKETS = 256


def with_running_total(
    df: DataFrame, output_col: str, key: str, weight: Column, order_cols: Sequence[str]
) -> DataFrame:
    """Add ``output_col``, the sum of ``weight`` over preceding rows with the same ``key``. Null keys form one group.

    Each key's rows are bucketed by a hash of ``order_cols``, then ordered by bucket and ``order_cols``.
    No window partition exceeds one bucket's rows or one key's bucket totals. ``df`` is read twice.
    """
    num_buckets = max(_MIN_BUCKETS, shuffle_partitions(df))
    bucket = struct(
        col(key).alias("key"),
        pmod(xxhash64(*order_cols), lit(num_buckets)).alias("number"),
    )
    bucketed = df.select(
        struct("*").alias("row"),
        bucket.alias("bucket"),
        weight.cast("bigint").alias("weight"),
    )

    def sum_preceding_weights(partition_col: str, *sort_cols: str) -> Column:
        window = (
            Window.partitionBy(partition_col)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("weight").over(window) - col("weight")

    bucket_totals = bucketed.groupBy("bucket").agg(F.sum("weight").alias("weight"))
    bucket_starts = bucket_totals.select(
        "bucket",
        sum_preceding_weights("bucket.key", "bucket.number").alias("bucket_start"),
    )
    offset_in_bucket = sum_preceding_weights(
        "bucket", *[f"row.{column}" for column in order_cols]
    )
    return bucketed.join(bucket_starts, "bucket").select(
        "row.*", (col("bucket_start") + offset_in_bucket).alias(output_col)
    )
