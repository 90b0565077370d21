"""Clustering of sites into types, such as roadside or background, by their daily NO2 profile."""

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    expr,
    lit,
    row_number,
)

from airshed.functions.values import is_finite, all_not_null
from airshed.session import run_concurrently
from airshed.workspace import materialize

_HOURS = range(24)
# Profiles closer than this differ only by 32-bit rounding error in the readings.
_PROFILE_TOLERANCE = 1e-5


def compute_daily_profiles(readings: DataFrame, min_values: int = 5) -> DataFrame:
    """Compute each site's ``profile``: its 24 UTC hourly means divided by their average, ``level_no2``.

    A site needs at least ``min_values`` values in every hour of the day, and a level above 0.
    """
    hourly_means = ", ".join(f"max(if(hour = {hour}, mean, null))" for hour in _HOURS)
    return (
        readings.filter(all_not_null("date_time") & is_finite("no2"))
        .groupBy("site_id", F.hour("date_time").alias("hour"))
        .agg(count("*").alias("values"), avg("no2").alias("mean"))
        .filter(col("values") >= min_values)
        .groupBy("site_id")
        .agg(
            count("*").alias("hours"),
            avg("mean").alias("level_no2"),
            expr(f"array({hourly_means}) AS means"),
        )
        .filter(f"hours = {len(_HOURS)} AND level_no2 > 0")
        .selectExpr(
            "site_id",
            "level_no2",
            "transform(means, mean -> mean / level_no2) AS profile",
        )
    )


def cluster_sites(
    readings: DataFrame, num_clusters: int = 4, num_inits: int = 4
) -> DataFrame:
    """Run k-means on the daily profiles and return each site's ``cluster_id`` and distance to its centroid.

    Keeps the lowest-cost model of ``num_inits`` initialisations. Clusters are numbered by lowest site id.
    """
    profiles = materialize(compute_daily_profiles(readings), "daily_profiles")
    if profiles.isEmpty():
        labelled = profiles.withColumn("prediction", lit(0))
    else:
        features_df = profiles.withColumn("features", array_to_vector(col("profile")))
        fit_jobs = [
            partial(KMeans(k=num_clusters, seed=seed).fit, features_df)
            for seed in range(num_inits)
        ]
        best_model = min(
            run_concurrently(readings.sparkSession, *fit_jobs),
            key=lambda model: model.summary.trainingCost,
        )
        merged_label = lit(_map_duplicate_centres(best_model.clusterCenters()))[
            col("prediction")
        ]
        labelled = best_model.transform(features_df).withColumn(
            "prediction", merged_label
        )

    centre = array(*[avg(col("profile")[hour]) for hour in _HOURS])
    # The unpartitioned window and the broadcast are safe: one row per cluster.
    centres = (
        labelled.groupBy("prediction")
        .agg(F.min("site_id").alias("lowest_site"), centre.alias("centre"))
        .withColumn("cluster_id", row_number().over(Window.orderBy("lowest_site")) - 1)
    )
    distance = "sqrt(aggregate(zip_with(profile, centre, (own, mean) -> pow(own - mean, 2)), 0D, (a, b) -> a + b))"
    return labelled.join(broadcast(centres), "prediction").selectExpr(
        "site_id", "level_no2", "cluster_id", f"{distance} AS centre_distance"
    )


def _map_duplicate_centres(centres: list[np.ndarray]) -> list[int]:
    """Map each centre to the index of the first centre within ``_PROFILE_TOLERANCE`` of it.

    K-means can produce duplicate centres when there are fewer distinct profiles than clusters.
    """
    return [
        next(
            index
            for index, other in enumerate(centres)
            if np.linalg.norm(centre - other) < _PROFILE_TOLERANCE
        )
        for centre in centres
    ]
