"""Coordinates and distances on a spherical Earth.

A position is an Earth-centred Cartesian struct ``(x, y, z)`` in kilometres. Chord distance ranks pairs
in the same order as great-circle distance, and a 3D grid over positions needs no special handling of
the poles or the antimeridian.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, expr, least, lit

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Check that ``latitude`` and ``longitude`` are within their valid ranges."""
    return expr("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")


def to_cartesian(lat_col: str = "latitude", lon_col: str = "longitude") -> Column:
    """Convert latitude and longitude in degrees to a Cartesian position."""
    xy_radius = f"{EARTH_RADIUS_KM}D * cos(radians({lat_col}))"
    return expr(f"""struct({xy_radius} * cos(radians({lon_col})) AS x,
                   {xy_radius} * sin(radians({lon_col})) AS y,
                   {EARTH_RADIUS_KM}D * sin(radians({lat_col})) AS z)""")


def chord_distance_km(left_col: str, right_col: str) -> Column:
    """Return the Euclidean (chord) distance between two position columns."""
    deltas = [f"({left_col}.{axis} - {right_col}.{axis})" for axis in AXES]
    return expr(f"sqrt({' + '.join(f'{delta} * {delta}' for delta in deltas)})")


def great_circle_km(left_col: str, right_col: str) -> Column:
    """Return the great-circle distance between two position columns."""
    diameter = 2 * EARTH_RADIUS_KM
    return (
        asin(least(chord_distance_km(left_col, right_col) / diameter, lit(1.0)))
        * diameter
    )


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the equivalent chord distance."""
    diameter = 2 * EARTH_RADIUS_KM
    return diameter * math.sin(min(arc_km / diameter, math.pi / 2))
