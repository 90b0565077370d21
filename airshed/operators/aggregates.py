"""Aggregations with a map-side combine, so a hot key sends only a few rows to its reducer."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    desc,
    lit,
    pmod,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)

from airshed.functions.values import clamp, finite

_ROWS_PER_TASK = 300_000
_KEY_SLOTS = 1024


def partial_mean_aggregates(measures: Iterable[str]) -> list[Column]:
    """Return the mergeable partial aggregates ``<measure>_sum`` and ``<measure>_count`` over finite values."""
    return [
        agg_func(finite(measure)).alias(f"{measure}_{suffix}")
        for measure in measures
        for suffix, agg_func in (("sum", F.sum), ("count", F.count))
    ]


def merge_partial_mean(measure: str) -> Column:
    """Merge a group's ``partial_mean_aggregates`` into a mean, or null if it has no values."""
    return try_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_count"))


def merge_partial_means(measures: Iterable[str], prefix: str) -> list[Column]:
    """Apply ``merge_partial_mean`` to each measure, aliased as ``<prefix><measure>``."""
    return [merge_partial_mean(measure).alias(prefix + measure) for measure in measures]


def finite_means(measures: Iterable[str], prefix: str = "") -> list[Column]:
    """Return the mean of each measure's finite values, aliased as ``<prefix><measure>``."""
    return [avg(finite(measure)).alias(prefix + measure) for measure in measures]


def pearson_correlation(x_col: str, y_col: str) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant.

    Constant columns are detected by min and max, since rounding error can make merged variances nonzero.
    """
    both_vary = (F.min(x_col) < F.max(x_col)) & (F.min(y_col) < F.max(y_col))
    stddev_product = stddev_pop(x_col) * stddev_pop(y_col)
    return when(
        both_vary, clamp(try_divide(covar_pop(x_col, y_col), stddev_product), -1.0, 1.0)
    )


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based row number in ``place``.

    Spark applies the per-key limit within each input partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, sorting by ``order_by`` descending with nulls last."""
    return get_top_n_per_key(df, keys, [desc(name) for name in order_by], 1).drop(
        "place"
    )


def key_slot(keys: Sequence[str]) -> Column:
    """Return the hash slot that ``deduplicate_in_bounded_partitions`` assigns to a row."""
    return pmod(xxhash64(*keys), lit(_KEY_SLOTS))


def deduplicate_in_bounded_partitions(
    df: DataFrame,
    keys: Sequence[str],
    deduplicate: Callable[[DataFrame], DataFrame],
    slot_counts: Mapping[int, int] | None = None,
) -> DataFrame:
    """Apply ``deduplicate``, which keeps one row per key, in partitions whose size doesn't grow with ``df``.

    When most keys are unique, map-side deduplication buffers a whole input split without reducing the
    shuffle. Rows are therefore counted in ``_KEY_SLOTS`` hash slots first, and only slots skewed by a
    hot key are deduplicated twice. The result is partitioned by ``keys``.
    Pass ``slot_counts``, the row count per ``key_slot``, to skip the counting pass.
    """
    slot = key_slot(keys)
    counts = (
        dict(df.groupBy(slot).count().collect()) if slot_counts is None else slot_counts
    )
    total_rows = sum(counts.values())
    skewed_slots = [
        slot_id
        for slot_id, count in counts.items()
        if count > total_rows / _KEY_SLOTS + _ROWS_PER_TASK / 4
    ]
    if skewed_slots:
        df = df.filter(~slot.isin(skewed_slots)).unionByName(
            deduplicate(df.filter(slot.isin(skewed_slots)))
        )
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_rows / _ROWS_PER_TASK),
    )
    return deduplicate(df.repartition(num_partitions, *keys))
