"""Point-in-polygon join, implemented as an equi-join between points and polygon edges.

Uses ray casting: a point is inside a ring if a ray from it crosses an odd number of the ring's edges
(Hormann and Agathos, "The point in polygon problem for arbitrary polygons", 2001). Only edges that span
the point's y coordinate can cross a horizontal ray, so edges and points are bucketed into thin
horizontal grid strips and joined by strip. No task needs a whole polygon.

Each polygon is indexed at the finest grid resolution at which it spans at most two columns, and each
point is indexed at every resolution. The cost per edge is therefore independent of polygon size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, explode, expr, lit

from airshed.functions.values import prevent_inlining, all_not_null
from airshed.operators.joins import SALT_COLUMN, salt_skewed_keys
from airshed.operators.sizing import fits_broadcast
from airshed.workspace import materialize

# Grid column widths in coordinate units. In degrees, they range from about 400 m to wider than the globe.
_GRID_WIDTHS = [4.0**exponent for exponent in range(-4, 6)]
_STRIPS_PER_WIDTH = 16


def locate_points(
    points: DataFrame,
    polygons: DataFrame,
    keys: Sequence[str] = (),
    x: str = "longitude",
    y: str = "latitude",
) -> DataFrame:
    """Join each point to every polygon with the same ``keys`` that contains or touches it.

    ``polygons`` has ``rings``, an array of rings of ``(x, y)`` structs with the outer ring first;
    its other columns must uniquely identify a polygon, and ``points`` must have no duplicate rows.
    Rings may be unclosed and have either winding order. Coordinates are treated as planar.

    Returns the columns of both tables except ``rings``, plus ``inside``: true if the point is
    strictly inside the outer ring and strictly outside every hole, false if it lies on any edge.
    """
    pair_columns = [
        *points.columns,
        *[name for name in polygons.columns if name not in ("rings", *keys)],
    ]
    # The cross product is positive if the point is to the left of the edge, and 0 if collinear.
    cross_product = f"(_x2 - _x1) * ({y} - _y1) - (_y2 - _y1) * ({x} - _x1)"
    touches = (
        f"{cross_product} = 0 AND {x} BETWEEN least(_x1, _x2) AND greatest(_x1, _x2)"
    )
    crosses = f"(_y1 > {y}) != (_y2 > {y}) AND ({cross_product} > 0) = (_y2 > _y1)"
    per_ring = (
        _join_by_strip(
            points.filter(all_not_null(x, y)), _with_grid(polygons), keys, x, y
        )
        .filter(
            f"{x} BETWEEN _left AND _right AND {y} BETWEEN least(_y1, _y2) AND greatest(_y1, _y2)"
        )
        .groupBy(*pair_columns, "_ring")
        .agg(
            expr(f"bool_or({touches}) AS _touched"),
            expr(f"count_if({crosses}) % 2 = 1 AS _encloses"),
        )
    )
    return (
        per_ring.groupBy(*pair_columns)
        .agg(
            expr("bool_or(_touched) AS _touched"),
            expr("max(if(_encloses, _ring, null)) = 0 AS _in_outer_ring_only"),
        )
        .filter("_touched OR _in_outer_ring_only")
        .select(*pair_columns, expr("NOT _touched AS inside"))
    )


def join_points_within_polygons(
    points: DataFrame, polygons: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Join each longitude/latitude point to every polygon that strictly contains it."""
    return locate_points(points, polygons, keys).filter("inside").drop("inside")


def _join_by_strip(
    points: DataFrame, polygons: DataFrame, keys: Sequence[str], x: str, y: str
) -> DataFrame:
    """Join points to edges by strip: broadcast the points if they fit, otherwise use a salted shuffle join."""
    join_keys = [*keys, "_width", "_column", "_strip"]
    if fits_broadcast(points, copies=len(_GRID_WIDTHS)):
        return _index_edges(polygons).join(
            broadcast(_index_points(points, x, y, _GRID_WIDTHS)), join_keys
        )
    polygons = materialize(polygons, "polygons")
    widths_in_use = [
        row["_width"] for row in polygons.select("_width").distinct().collect()
    ]
    indexed_points, edges = salt_skewed_keys(
        _index_points(points, x, y, widths_in_use), _index_edges(polygons), join_keys
    )
    # Force a sort-merge join: Spark underestimates the size of the exploded edges and might broadcast them.
    return indexed_points.join(edges.hint("merge"), [*join_keys, SALT_COLUMN])


def _clamp_to_grid(coordinate: str) -> str:
    """Return SQL that clamps a coordinate to the bounds of the coarsest grid, preserving order."""
    bound = _GRID_WIDTHS[-1] / 2
    return f"least(greatest({coordinate}, -{bound}D), {bound}D)"


def _grid_column_sql(x: str) -> str:
    return f"floor({_clamp_to_grid(x)} / _width)"


def _grid_strip_sql(y: str) -> str:
    return f"floor({_clamp_to_grid(y)} / _width * {_STRIPS_PER_WIDTH})"


def _index_points(points: DataFrame, x: str, y: str, widths: list[float]) -> DataFrame:
    """Return one row per point and grid width, with the point's grid column and strip."""
    exploded = points.withColumn("_width", explode(lit(widths).cast("array<double>")))
    return exploded.selectExpr(
        "*", f"{_grid_column_sql(x)} AS _column", f"{_grid_strip_sql(y)} AS _strip"
    )


def _with_grid(polygons: DataFrame) -> DataFrame:
    """Add each polygon's x bounds (``_left``, ``_right``) and the ``_width`` of its grid."""
    xs, ys = "flatten(rings).x", "flatten(rings).y"
    x_extent, y_extent = (
        f"{_clamp_to_grid(f'array_max({values})')} - {_clamp_to_grid(f'array_min({values})')}"
        for values in (xs, ys)
    )
    extent = expr(f"greatest({x_extent}, {y_extent})")
    grid_width = coalesce(
        *[expr(f"if(_extent <= {width}D, {width}D, null)") for width in _GRID_WIDTHS]
    )
    return (
        polygons.withColumn("_extent", prevent_inlining(extent))
        .withColumn("_width", grid_width)
        .selectExpr(
            "* EXCEPT (_extent)",
            f"inline(array(struct(array_min({xs}), array_max({xs})))) AS (_left, _right)",
        )
    )


def _index_edges(polygons: DataFrame) -> DataFrame:
    """Return one row per edge, strip the edge intersects and grid column its polygon spans."""
    next_vertices = "concat(slice(_corners, 2, size(_corners)), slice(_corners, 1, 1))"
    return (
        polygons.selectExpr(
            "* EXCEPT (rings)", "posexplode(rings) AS (_ring, _corners)"
        )
        .selectExpr(
            "* EXCEPT (_corners)",
            f"inline(arrays_zip(_corners, {next_vertices})) AS (_start, _end)",
        )
        .selectExpr(
            "* EXCEPT (_start, _end)",
            "_start.x AS _x1",
            "_start.y AS _y1",
            "_end.x AS _x2",
            "_end.y AS _y2",
        )
        .selectExpr(
            "*",
            f"explode(sequence({_grid_column_sql('_left')}, {_grid_column_sql('_right')})) AS _column",
        )
        .selectExpr(
            "*",
            f"explode(sequence({_grid_strip_sql('_y1')}, {_grid_strip_sql('_y2')})) AS _strip",
        )
    )
