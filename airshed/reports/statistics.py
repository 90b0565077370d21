"""Statistics over all readings, regardless of timestamp: correlations and background levels."""

from collections.abc import Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, expr

from airshed.functions.values import finite
from airshed.operators.aggregates import pearson_correlation
from airshed.operators.clipping import sigma_clip
from airshed.schemas import MEASURES


def measure_correlations(
    readings: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute the Pearson correlation of each pair of measures, over the readings in which both are finite."""
    sorted_measures = sorted(measures)
    correlations = (
        readings.select(array(*map(finite, sorted_measures)).alias("values"))
        .selectExpr("values", "posexplode(values) AS (a, value_a)")
        .filter("value_a IS NOT NULL")
        .selectExpr(
            "a",
            "value_a",
            f"posexplode(slice(values, a + 2, {len(sorted_measures)})) AS (later, value_b)",
        )
        .filter("value_b IS NOT NULL")
        .groupBy("a", expr("a + 1 + later AS b"))
        .agg(
            count("*").alias("pair_count"),
            pearson_correlation("value_a", "value_b").alias("correlation"),
        )
    )
    indexed_pairs = combinations(enumerate(sorted_measures), 2)
    pair_rows = [
        {"a": a, "b": b, "measure_a": name_a, "measure_b": name_b}
        for (a, name_a), (b, name_b) in indexed_pairs
    ]
    pairs = readings.sparkSession.createDataFrame(pa.Table.from_pylist(pair_rows))
    return (
        pairs.join(correlations, ["a", "b"], "left")
        .drop("a", "b")
        .fillna(0, ["pair_count"])
    )


def clipped_baselines(
    readings: DataFrame,
    measure: str = "nox",
    num_stddevs: float = 3.0,
    iterations: int = 10,
) -> DataFrame:
    """Estimate each site's background level as the mean after removing outliers by sigma clipping."""
    clipped = sigma_clip(readings, ["site_id"], measure, num_stddevs, iterations)
    return clipped.withColumnsRenamed(
        {"mean": f"baseline_{measure}", "spread": f"spread_{measure}"}
    )
