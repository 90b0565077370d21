"""Sigma clipping: per-group mean and standard deviation after iterative outlier removal."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    collect_list,
    count,
    pandas_udf,
    stddev_pop,
    struct,
)

from airshed.functions.values import is_finite
from airshed.operators.joins import join_dimension
from airshed.operators.quantiles import MAX_LIST_VALUES
from airshed.workspace import materialize

# Prevents rounding error from dropping a value that lies exactly on the clipping threshold.
_TIE_MARGIN = 1 + 1e-12


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sigma: float,
    max_iterations: int,
    max_list_values: int = MAX_LIST_VALUES,
) -> DataFrame:
    """Return each group's finite ``value_count`` and its ``kept_count``, ``mean`` and ``spread`` after clipping.

    Each iteration drops values more than ``sigma`` population standard deviations (``spread``) from the mean
    of the remaining values. Groups with up to about ``max_list_values`` distinct values are clipped in memory
    as one array of value counts. Larger groups need one distributed aggregation per iteration.
    """
    if sigma < 1:
        raise ValueError(
            f"Clipping at less than one deviation could drop every value; got {sigma}."
        )
    values = df.where(is_finite(value_col)).select(
        *keys, col(value_col).cast("double").alias("value")
    )
    z_threshold = sigma * _TIE_MARGIN
    # This only chooses between two exact methods, so a cheap approximate count is enough.
    is_large = approx_count_distinct("value", rsd=0.2) > max_list_values
    group_sizes = values.groupBy(*keys).agg(
        count("*").alias("value_count"), is_large.alias("is_large")
    )
    large_groups = materialize(
        group_sizes.where("is_large").drop("is_large"), "large_groups"
    )
    if large_groups.isEmpty():
        return _sigma_clip_arrays(values, keys, z_threshold, max_iterations)
    small_group_values = join_dimension(values, large_groups, keys, "left_anti")
    large_group_values = materialize(
        join_dimension(values, large_groups, keys), "large_groups"
    )
    return _sigma_clip_arrays(
        small_group_values, keys, z_threshold, max_iterations
    ).unionByName(
        _sigma_clip_rows(large_group_values, keys, z_threshold, max_iterations)
    )


def _sigma_clip_arrays(
    values: DataFrame, keys: Sequence[str], z_threshold: float, max_iterations: int
) -> DataFrame:
    def clip_group(
        distinct_values: np.ndarray, counts: np.ndarray
    ) -> tuple[int, float, float]:
        for iteration in range(max_iterations + 1):
            kept_count = counts.sum()
            mean = distinct_values @ counts / kept_count
            deviations = np.abs(distinct_values - mean)
            stddev = np.sqrt(deviations**2 @ counts / kept_count)
            is_inlier = deviations <= z_threshold * stddev
            if iteration == max_iterations or is_inlier.all():
                break
            distinct_values = distinct_values[is_inlier]
            counts = counts[is_inlier]
        return kept_count, mean, stddev

    @pandas_udf("kept_count bigint, mean double, spread double")
    def clip_groups(distinct_values: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(clip_group, distinct_values, counts),
            columns=["kept_count", "mean", "spread"],
        )

    return (
        values.groupBy(*keys, "value")
        .count()
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("value_count"),
            collect_list(struct("value", "count")).alias("tally"),
        )
        .withColumn("clipped", clip_groups("tally.value", "tally.count"))
        .select(*keys, "value_count", "clipped.*")
    )


def _sigma_clip_rows(
    values: DataFrame, keys: Sequence[str], z_threshold: float, max_iterations: int
) -> DataFrame:
    """Sigma-clip large groups with one distributed aggregation per iteration.

    A group's inliers always form a contiguous range, so only its bounds are carried between iterations.
    """
    inliers = values
    for _ in range(max_iterations + 1):
        stats = materialize(
            inliers.groupBy(*keys, "value_count")
            .agg(
                count("*").alias("kept_count"),
                avg("value").alias("mean"),
                stddev_pop("value").alias("spread"),
                F.min("value").alias("lowest"),
                F.max("value").alias("highest"),
            )
            .selectExpr(
                "*",
                f"if(lowest = highest, lowest, greatest(lowest, mean - {z_threshold}D * spread)) AS low",
                f"if(lowest = highest, highest, least(highest, mean + {z_threshold}D * spread)) AS high",
            ),
            "clipped",
        )
        if stats.where("low > lowest OR high < highest").isEmpty():
            break
        inliers = join_dimension(
            values, stats.select(*keys, "low", "high"), keys
        ).where("value BETWEEN low AND high")
    return stats.select(*keys, "value_count", "kept_count", "mean", "spread")
