"""Distance-based (single-linkage) clustering of geographic points.

Points are bucketed into cells: grid cubes small enough that all points in one are within the radius
of each other. Clustering then runs on a graph of cells, whose size is bounded by the Earth's surface
area regardless of point density.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    expr,
    sqrt,
    struct,
    xxhash64,
)

from airshed.functions.sphere import (
    AXES,
    EARTH_RADIUS_KM,
    has_valid_coordinates,
    to_cartesian,
    arc_to_chord_km,
)
from airshed.operators.aggregates import get_top_n_per_key
from airshed.operators.components import connected_components
from airshed.operators.cubes import (
    ROUNDING_MARGIN_KM,
    to_grid_cube,
    explode_nearby_cubes,
)
from airshed.operators.joins import join_dimension
from airshed.operators.reshape import union_by_name
from airshed.workspace import materialize

# Sample size for comparing cubes. Denser cubes are subdivided if the sample is inconclusive.
_SAMPLE_POINTS_PER_CUBE = 32
# A cell's three coordinates are packed into one 64-bit id.
_BITS_PER_AXIS = 21
# Cells are first connected within blocks this many cells wide. The Earth's surface intersects at most
# tens of thousands of a block's cells, which bounds the task size for any input.
_BLOCK_CELLS = 128


def cluster_by_distance(
    points: DataFrame, id_column: str, radius_km: float
) -> DataFrame:
    """Cluster points by ``latitude`` and ``longitude``, transitively linking those within ``radius_km``.

    Returns the id, ``cluster_id`` (the cluster's minimum id) and ``cluster_size``.
    """
    chord_km = arc_to_chord_km(radius_km)
    side = 0.999 * chord_km / math.sqrt(3)
    if side * 2 ** (_BITS_PER_AXIS - 1) <= EARTH_RADIUS_KM:
        raise ValueError(f"The radius must be at least 11 metres; got {radius_km} km.")
    cell = to_grid_cube("at", side)
    node_id = sum(
        cell[axis] * 2 ** (_BITS_PER_AXIS * index) for index, axis in enumerate(AXES)
    )
    points = (
        points.filter(has_valid_coordinates())
        .select(id_column, to_cartesian().alias("at"))
        .withColumn("node", node_id)
    )

    components = connected_components(
        _find_connected_cells(points.select("node", "at").distinct(), chord_km, side)
    )
    cells = materialize(
        points.groupBy("node")
        .agg(F.min(id_column).alias("lowest_id"), count("*").alias("points"))
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node")),
        "cells",
    )
    clusters = cells.groupBy("component").agg(
        F.min("lowest_id").alias("cluster_id"), F.sum("points").alias("cluster_size")
    )
    labels = join_dimension(
        cells.select("node", "component"), clusters, ["component"]
    ).drop("component")
    return join_dimension(points.select(id_column, "node"), labels, ["node"]).drop(
        "node"
    )


def _find_connected_cells(
    positions: DataFrame, chord_km: float, side: float
) -> DataFrame:
    """Return edges ``(a, b, block)`` between cells that have a pair of points within ``chord_km``.

    Cubes are compared by their sampled points (``witnesses``). This is conclusive if the samples contain
    a close pair or cover all points. Otherwise both cubes are subdivided and their subcubes compared.
    """
    squared_distance = " + ".join(
        f"(p.{axis} - q.{axis}) * (p.{axis} - q.{axis})" for axis in AXES
    )
    is_linked = expr(
        f"exists(a.witnesses, p -> exists(b.witnesses, q -> {squared_distance} <= {chord_km**2}D))"
    )
    is_unresolved = f"NOT linked AND greatest(size(a.witnesses), size(b.witnesses)) = {_SAMPLE_POINTS_PER_CUBE}"
    axis_gaps = [
        expr(f"greatest(abs(a.cube.{axis} - b.cube.{axis}) - 1, 0)") for axis in AXES
    ]
    gap_in_cubes = sqrt(sum(gap * gap for gap in axis_gaps))
    block = xxhash64(to_grid_cube("a.witnesses[0]", side * _BLOCK_CELLS)).alias("block")

    cells = _sample_cube_points(positions, side, side)
    pairs = (
        explode_nearby_cubes(cells.selectExpr("part AS a"), "a.cube", reach=2, side=1)
        .filter("a.cube < cube")
        .join(
            cells.selectExpr("part AS b", "parent AS cube").hint("shuffle_hash"), "cube"
        )
    )
    edge_dfs = []
    while True:
        candidates = pairs.filter(gap_in_cubes * side <= chord_km + ROUNDING_MARGIN_KM)
        compared = materialize(
            candidates.select("a", "b", is_linked.alias("linked")), "cube_pairs"
        )
        edge_dfs.append(
            compared.filter("linked").select(
                expr("a.node AS a"), expr("b.node AS b"), block
            )
        )
        unresolved = compared.filter(is_unresolved)
        if unresolved.isEmpty():
            return union_by_name(edge_dfs)
        subcubes = _sample_cube_points(positions, side / 4, side)
        side /= 4
        pairs = (
            unresolved.selectExpr(
                "a.node AS a", "b.node AS b", "a.cube AS a_parent", "b.cube AS b_parent"
            )
            .join(union_by_name(edge_dfs), ["a", "b"], "left_anti")
            .select("a_parent", "b_parent")
            .join(subcubes.selectExpr("parent AS a_parent", "part AS a"), "a_parent")
            .join(subcubes.selectExpr("parent AS b_parent", "part AS b"), "b_parent")
        )


def _sample_cube_points(
    positions: DataFrame, side: float, parent_side: float
) -> DataFrame:
    """Return one row per non-empty cube: its ``parent`` cube and a ``part`` struct with sampled points."""
    indexed = positions.withColumns(
        {"cube": to_grid_cube("at", side), "parent": to_grid_cube("at", parent_side)}
    )
    return (
        get_top_n_per_key(indexed, ["cube"], [xxhash64("at")], _SAMPLE_POINTS_PER_CUBE)
        .groupBy("cube", "parent", "node")
        .agg(collect_list("at").alias("witnesses"))
        .select("parent", struct("node", "cube", "witnesses").alias("part"))
    )
