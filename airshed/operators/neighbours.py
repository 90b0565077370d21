"""Radius and k-nearest-neighbour searches over points with a ``latitude`` and a ``longitude``."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    struct,
)

from airshed.functions.sphere import (
    AXES,
    great_circle_km,
    has_valid_coordinates,
    to_cartesian,
    chord_distance_km,
    arc_to_chord_km,
)
from airshed.operators.aggregates import get_top_n_per_key
from airshed.operators.cubes import (
    ROUNDING_MARGIN_KM,
    to_grid_cube,
    explode_nearby_cubes,
)
from airshed.operators.joins import SALT_COLUMN, join_dimension, salt_skewed_keys
from airshed.operators.sizing import (
    size_based_task_count,
    cpu_bound_task_count,
    shuffle_partitions,
)
from airshed.workspace import materialize

_COORDINATES = ["latitude", "longitude"]
_CUBE_KEY = ["side", "home"]

# Any two points in a cube this small are less than half a metre apart, which rounds to 0 m.
_MIN_CUBE_SIDE_KM = 0.00025
# Kept small because a point is sorted once for its own cube and again for every cube within the search radius.
_POINT_BYTES_PER_TASK = 2 * 1024 * 1024


def find_pairs_within_radius(
    points: DataFrame, id_column: str, radius_km: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Return all pairs of rows with equal ``keys`` and different ids that are at most ``radius_km`` apart.

    The result has the rows as structs ``a`` (the lower id) and ``b``, and their ``distance_km``. Dense
    cubes are salted in proportion to their share of all pairs. ``points`` is scanned several times.
    """
    chord_km = arc_to_chord_km(radius_km)
    # Join on flat columns: the two sides' cube structs differ in nullability, so Spark would shuffle one side twice.
    cube_columns = {f"_cube_{axis}": col("cube")[axis] for axis in AXES}
    side = max(4 * chord_km, _MIN_CUBE_SIDE_KM)
    join_keys = [*keys, *cube_columns]
    valid_points = points.filter(has_valid_coordinates())
    row = struct(*points.columns)
    left = explode_nearby_cubes(
        valid_points.select(*keys, row.alias("a"), to_cartesian().alias("a_at")),
        "a_at",
        chord_km,
        side,
    )
    right = valid_points.select(
        *keys, row.alias("b"), to_cartesian().alias("b_at")
    ).withColumn("cube", to_grid_cube("b_at", side))
    left, right = (df.withColumns(cube_columns).drop("cube") for df in (left, right))
    pair_counts = right.groupBy(*join_keys).agg(F.pow(count("*"), 2).alias("count"))
    # Repartition explicitly: AQE would coalesce these partitions by input size, ignoring how many pairs they produce.
    num_partitions = max(
        shuffle_partitions(points), size_based_task_count(points, _POINT_BYTES_PER_TASK)
    )
    left, right = (
        salted.repartition(num_partitions, *join_keys, SALT_COLUMN)
        for salted in salt_skewed_keys(left, right, join_keys, pair_counts)
    )
    return (
        left.join(right, [*join_keys, SALT_COLUMN])
        .filter(col("a")[id_column] < col("b")[id_column])
        .select("a", "b", great_circle_km("a_at", "b_at").alias("distance_km"))
        .filter(col("distance_km") <= radius_km)
    )


def find_nearest_neighbours(
    points: DataFrame, id_column: str, k: int, radius_km: float
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours within ``radius_km``, ranked by whole metres and then id.

    The result has the id, ``place`` (1-based rank), ``neighbour_id`` and ``distance_km``. The search is
    exact but avoids all-pairs comparison in dense areas: each point finds the smallest enclosing cube
    with enough points and uses that cube's diagonal to bound its search radius.
    """
    points = points.filter(has_valid_coordinates()).select(
        col(id_column).alias("id"), *_COORDINATES
    )
    chord_km = arc_to_chord_km(radius_km)
    # Points with identical coordinates share one search for k + 1 results, since each then excludes
    # itself. At most k + 1 points per location can appear as neighbours.
    top_n = k + 1
    targets = materialize(
        get_top_n_per_key(points, _COORDINATES, ["id"], top_n).withColumn(
            "at", to_cartesian()
        ),
        "targets",
    )
    targets = targets.repartition(cpu_bound_task_count(targets), "id")
    searches = materialize(_find_search_cubes(targets, top_n, chord_km), "searches")
    candidates = (
        searches.join(_find_candidates(searches, targets, chord_km), _CUBE_KEY)
        .withColumn("distance_km", great_circle_km("at", "neighbour_at"))
        .filter(col("distance_km") <= radius_km)
        .withColumn("metres", expr("floor(distance_km * 1000 + 0.5)"))
    )
    nearest = (
        get_top_n_per_key(candidates, _COORDINATES, ["metres", "neighbour_id"], top_n)
        .groupBy(*_COORDINATES)
        .agg(
            expr(
                "sort_array(collect_list(struct(place, neighbour_id, distance_km))) AS nearest"
            )
        )
    )
    nearest_excluding_self = (
        f"slice(filter(nearest, other -> other.neighbour_id != id), 1, {k})"
    )
    return (
        join_dimension(points, nearest, _COORDINATES)
        .selectExpr("id", f"posexplode({nearest_excluding_self}) AS (index, other)")
        .selectExpr(
            "id", "index + 1 AS place", "other.neighbour_id", "other.distance_km"
        )
        .withColumnRenamed("id", id_column)
    )


def _cube_sides(chord_km: float) -> list[float]:
    """Return at least two cube sizes, doubling from the minimum until the diagonal covers ``chord_km``."""
    sides = [_MIN_CUBE_SIDE_KM, 2 * _MIN_CUBE_SIDE_KM]
    while sides[-1] * math.sqrt(3) < chord_km:
        sides.append(sides[-1] * 2)
    return sides


def _find_search_cubes(
    targets: DataFrame, min_points: int, chord_km: float
) -> DataFrame:
    """Find each position's smallest enclosing cube (``side``, ``home``) with at least ``min_points`` points.

    In minimum-size cubes all distances round to 0 and ties are broken by id, so those searches get
    a ``highest_id`` above which candidates can be pruned.
    """
    sides = _cube_sides(chord_km)
    targets_by_side = targets.select("id", "at", explode(lit(sides)).alias("side"))
    lowest_ids = get_top_n_per_key(
        targets_by_side.withColumn("home", to_grid_cube("at", "side")),
        _CUBE_KEY,
        ["id"],
        min_points,
    )
    max_sparse_sides = (
        lowest_ids.withColumn(
            "points", F.max("place").over(Window.partitionBy(*_CUBE_KEY))
        )
        .filter(col("points") < min_points)
        .groupBy("id")
        .agg(F.max("side").alias("sparse_side"))
    )
    home_side = least(coalesce(col("sparse_side") * 2, lit(sides[0])), lit(sides[-1]))
    id_cutoffs = lowest_ids.filter(
        (col("side") == sides[0]) & (col("place") == min_points)
    )
    return (
        targets.filter("place = 1")
        .join(max_sparse_sides, "id", "left")
        .select(*_COORDINATES, "at", home_side.alias("side"))
        .withColumn("home", to_grid_cube("at", "side"))
        .join(
            id_cutoffs.select(*_CUBE_KEY, col("id").alias("highest_id")),
            _CUBE_KEY,
            "left",
        )
    )


def _find_candidates(
    searches: DataFrame, targets: DataFrame, chord_km: float
) -> DataFrame:
    """Return, per ``home`` cube, the targets that could be nearest neighbours of a position inside it."""
    diagonal = col("side") * math.sqrt(3)
    max_tie_distance_km = (floor(diagonal * 1000 + 0.5) + 0.5) / 1000
    home_cubes = (
        searches.select(*_CUBE_KEY, "highest_id")
        .distinct()
        .withColumn(
            "centre",
            struct(*[expr(f"(home.{axis} + 0.5D) * side AS {axis}") for axis in AXES]),
        )
        .withColumn("reach", diagonal / 2 + least(max_tie_distance_km, lit(chord_km)))
    )
    search_side = "side * 4"
    indexed_targets = (
        targets.selectExpr("id AS neighbour_id", "at AS neighbour_at")
        .withColumn("side", explode(lit(_cube_sides(chord_km))))
        .withColumn("cube", to_grid_cube("neighbour_at", search_side))
    )
    searched_cubes = materialize(
        explode_nearby_cubes(home_cubes, "centre", "reach", search_side),
        "searched_cubes",
    )
    return (
        join_dimension(indexed_targets, searched_cubes, ["side", "cube"])
        .filter(
            chord_distance_km("centre", "neighbour_at")
            <= col("reach") + ROUNDING_MARGIN_KM
        )
        .filter("highest_id IS NULL OR neighbour_id <= highest_id")
        .select(*_CUBE_KEY, "neighbour_id", "neighbour_at")
    )
