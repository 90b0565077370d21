"""A 3D grid index over ``sphere.to_cartesian`` positions that turns distance searches into equi-joins.

Arguments are SQL expressions, so the cube size (``side``) and search radius (``reach``) may be
constants or vary per row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from airshed.functions.sphere import AXES

# Added to the search radius so that floating-point error can't exclude a point exactly on the boundary.
ROUNDING_MARGIN_KM = 1e-9


def to_grid_cube(point: str, side: str | float) -> Column:
    """Return the grid cube of size ``side`` that contains ``point``, as a struct of three integer indices."""
    return struct(
        *[expr(f"floor({point}.{axis} / double({side})) AS {axis}") for axis in AXES]
    )


def explode_nearby_cubes(
    df: DataFrame, point: str, reach: str | float, side: str | float
) -> DataFrame:
    """Explode each row into one row per ``cube`` that may contain a position within ``reach`` of ``point``."""
    columns = df.columns
    for axis in AXES:
        min_index = f"floor(({point}.{axis} - double({reach}) - {ROUNDING_MARGIN_KM}) / double({side}))"
        max_index = f"floor(({point}.{axis} + double({reach}) + {ROUNDING_MARGIN_KM}) / double({side}))"
        df = df.selectExpr(
            "*", f"explode(sequence({min_index}, {max_index})) AS _{axis}"
        )
    return df.select(*columns, expr("struct(_x AS x, _y AS y, _z AS z) AS cube"))
