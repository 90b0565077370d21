"""Distributed row numbering and running maxima for ordered data too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    row_number,
    spark_partition_id,
    struct,
)

from airshed.workspace import materialize

ALL_ROWS = -1
SLICE = "_slice"

# Largest limit for which a single-task top-N is preferable to a distributed sort.
_MAX_TOP_N_ROWS = 100_000


def assign_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows into similarly sized slices, with ascending partition ids in ``SLICE``.

    There are at most as many slices as shuffle partitions. Spark samples the data to pick the range
    boundaries, so the result is materialized to keep them stable for downstream steps.
    """
    sliced = df.repartitionByRange(*order_by).withColumn(SLICE, spark_partition_id())
    return materialize(sliced, "slices")


def take_ordered_rows(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows (or ``ALL_ROWS``) by ``order_by``, with a 1-based ``row_no``."""
    if limit < ALL_ROWS:
        raise ValueError(
            f"The limit is a row count, or {ALL_ROWS} for all rows; got {limit}."
        )
    if 0 <= limit <= _MAX_TOP_N_ROWS:
        row_no = row_number().over(Window.orderBy(*order_by)).cast("bigint")
        return df.orderBy(*order_by).limit(limit).select(row_no.alias("row_no"), "*")

    sliced = assign_range_slices(df, order_by)
    # The unpartitioned window and the broadcast are safe: both have only one row per slice.
    preceding_count = F.sum("count").over(Window.orderBy(SLICE)) - col("count")
    offsets = (
        sliced.groupBy(SLICE).count().select(SLICE, preceding_count.alias("_offset"))
    )
    row_no = col("_offset") + row_number().over(
        Window.partitionBy(SLICE).orderBy(*order_by)
    )
    numbered = sliced.join(broadcast(offsets), SLICE).select(
        row_no.alias("row_no"), *df.columns
    )
    return numbered if limit == ALL_ROWS else numbered.filter(col("row_no") <= limit)


def with_preceding_max(
    sliced: DataFrame, keys: Sequence[str], order_by: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``earlier_<column>`` for each column: its maximum over the preceding rows with the same key.

    ``sliced`` must come from ``assign_range_slices``, ordered by the keys and then ``order_by``. Only one
    key can span each slice boundary, so at most one row per slice is carried forward.
    """
    slice_keys = [*keys, SLICE]

    def preceding_window(partition_by: Sequence[str], sort_column: str) -> WindowSpec:
        return (
            Window.partitionBy(*partition_by)
            .orderBy(sort_column)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    preceding_slice_maxima = [
        F.max(name).over(preceding_window(keys, SLICE)).alias(name)
        for name in [SLICE, *columns]
    ]
    carried_maxima = (
        sliced.groupBy(*slice_keys)
        .agg(*[F.max(name).alias(name) for name in columns])
        .select(*slice_keys, struct(*preceding_slice_maxima).alias("_carried"))
        .filter(col("_carried")[SLICE].isNotNull())
    )
    maxima = {
        f"earlier_{name}": greatest(
            F.max(name).over(preceding_window(slice_keys, order_by)),
            col("_carried")[name],
        )
        for name in columns
    }
    return (
        sliced.join(broadcast(carried_maxima), slice_keys, "left")
        .withColumns(maxima)
        .drop("_carried")
    )
