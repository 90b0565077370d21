"""Distance-based reports: correlation between nearby stations and spatial interpolation."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, greatest, lit

from airshed.defaults import REPORT_YEAR
from airshed.functions.sphere import (
    EARTH_RADIUS_KM,
    great_circle_km,
    has_valid_coordinates,
    to_cartesian,
)
from airshed.functions.times import in_year
from airshed.functions.values import is_finite, all_not_null
from airshed.operators.aggregates import pearson_correlation
from airshed.operators.neighbours import find_pairs_within_radius
from airshed.reports.hourly import hourly_arrays
from airshed.workspace import materialize

# Distances to a cell's centre are clamped to this minimum to cap a station's weight.
_MIN_DISTANCE_KM = 0.1


def neighbour_correlation(
    readings: DataFrame,
    stations: DataFrame,
    measure: str = "no2",
    radius_km: float = 2.0,
    min_hours: int = 24,
) -> DataFrame:
    """Correlate the hourly values of each pair of stations within ``radius_km``.

    Each station-day is shuffled as one row of 24 values. The day is part of the spatial join key,
    so neighbours that never overlap in time are never paired.
    """
    site_days = (
        hourly_arrays(readings.filter(is_finite(measure)), [measure], 24)
        .select("site_id", col("stretch").alias("day"), col(measure).alias("hours"))
        .join(stations.select("site_id", "latitude", "longitude"), "site_id")
    )
    pair_cols = ["site_a", "site_b", "distance_km"]
    return (
        find_pairs_within_radius(
            materialize(site_days, "site_days"), "site_id", radius_km, ["day"]
        )
        .selectExpr(
            "a.site_id AS site_a",
            "b.site_id AS site_b",
            "distance_km",
            "b.hours AS hours_b",
            "posexplode(a.hours) AS (hour_of_day, value_a)",
        )
        .selectExpr(*pair_cols, "value_a", "hours_b[hour_of_day] AS value_b")
        .filter(all_not_null("value_a", "value_b"))
        .groupBy(*pair_cols)
        .agg(
            count("*").alias("shared_hours"),
            pearson_correlation("value_a", "value_b").alias("correlation"),
            expr("avg(abs(value_a - value_b)) AS mean_abs_difference"),
        )
        .filter(col("shared_hours") >= min_hours)
    )


def pollution_grid(
    readings: DataFrame,
    stations: DataFrame,
    measure: str = "no2",
    year: int = REPORT_YEAR,
    radius_km: float = 3.0,
    cells_per_degree: int = 100,
) -> DataFrame:
    """Interpolate annual means onto a grid, weighting stations within ``radius_km`` by inverse squared distance.

    Each station is exploded into its nearby cells, which avoids a join between cells and stations.
    """
    station_means = (
        readings.filter(in_year("date_time", year) & is_finite(measure))
        .groupBy("site_id")
        .agg(avg(measure).alias("level"))
        .join(stations.filter(has_valid_coordinates()), "site_id")
    )
    distance = great_circle_km("station", "centre")
    estimate = expr(
        "greatest(least(sum(level * weight) / sum(weight), max(level)), min(level))"
    )
    return (
        _explode_nearby_cells(station_means, radius_km, cells_per_degree)
        .withColumns(
            {
                "station": to_cartesian(),
                "centre": to_cartesian("centre_latitude", "centre_longitude"),
            }
        )
        .filter(distance <= radius_km)
        .withColumn("weight", F.pow(greatest(distance, lit(_MIN_DISTANCE_KM)), -2))
        .groupBy("cell_x", "cell_y")
        .agg(count("*").alias("station_count"), estimate.alias(f"{measure}_estimate"))
    )


def _explode_nearby_cells(
    points: DataFrame, radius_km: float, cells_per_degree: int
) -> DataFrame:
    """Explode each point into one row per grid cell in the bounding box of its search radius.

    The box wraps at the antimeridian, and spans all longitudes if the radius covers a pole.
    """
    angular_radius = radius_km / EARTH_RADIUS_KM
    half_height = math.degrees(angular_radius)
    half_width = f"nanvl(degrees(asin({math.sin(angular_radius)}D / cos(radians(latitude)))), 180D)"
    pole_y = 90 * cells_per_degree
    grid_width = 360 * cells_per_degree
    south = (
        f"greatest(floor((latitude - {half_height}D) * {cells_per_degree}), {-pole_y})"
    )
    north = (
        f"least(floor((latitude + {half_height}D) * {cells_per_degree}), {pole_y - 1})"
    )
    west = f"floor((longitude - half_width) * {cells_per_degree})"
    east = f"least(floor((longitude + half_width) * {cells_per_degree}), {west} + {grid_width - 1})"
    return (
        points.selectExpr("*", f"{half_width} AS half_width")
        .selectExpr("*", f"explode(sequence({south}, {north})) AS y")
        .selectExpr("*", f"explode(sequence({west}, {east})) AS x")
        .selectExpr(
            "*",
            f"int(pmod(x + {grid_width // 2}, {grid_width}) - {grid_width // 2}) AS cell_x",
            "int(y) AS cell_y",
        )
        .selectExpr(
            "*",
            f"(cell_x + 0.5D) / {cells_per_degree} AS centre_longitude",
            f"(cell_y + 0.5D) / {cells_per_degree} AS centre_latitude",
        )
    )
