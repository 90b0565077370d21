"""Assign stations to the constituencies whose boundaries contain them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from airshed.functions.text import parse_area_name
from airshed.operators.joins import join_dimension
from airshed.operators.point_in_polygon import locate_points
from airshed.sources.boundaries import parse_polygons
from airshed.sources.network import NetworkFiles
from airshed.sources.parquet import write_parquet


def match_constituencies(areas: DataFrame, constituencies: DataFrame) -> DataFrame:
    """Join ``areas`` to constituencies on the exact area name parsed from the boundary ``file_name``."""
    named_areas = areas.withColumn(
        "constituency_name", parse_area_name(col("file_name"))
    )
    return join_dimension(named_areas, constituencies, ["constituency_name"])


def locate_stations(
    stations: DataFrame, constituencies: DataFrame, boundary_files: DataFrame
) -> DataFrame:
    """Join each station to every constituency polygon that it is ``inside`` or on the boundary of."""
    return match_constituencies(
        locate_points(stations, parse_polygons(boundary_files)), constituencies
    )


def assign_to_constituencies(
    stations: DataFrame, constituencies: DataFrame, boundary_files: DataFrame
) -> DataFrame:
    """Return one row per station and constituency that strictly contains it, for one boundary edition.

    Stations on a boundary or outside all known areas are dropped; those in overlapping areas get multiple rows.
    """
    contained = locate_stations(stations, constituencies, boundary_files).filter(
        "inside"
    )
    return contained.select(
        "site_id", "station_name", "constituency_id", "latitude", "longitude"
    ).distinct()


def assign_primary_constituencies(
    stations: DataFrame, constituencies: DataFrame, boundary_files: DataFrame
) -> DataFrame:
    """Assign at most one constituency per station and edition, so joins never duplicate a reading.

    If several match, the lowest ID is used. The result has ``site_id``, ``edition``, ``constituency_id``
    and ``constituency_name``.
    """
    min_id = F.min("constituency_id").alias("constituency_id")
    unique_constituencies = constituencies.groupBy("constituency_name").agg(min_id)
    points = stations.select("site_id", "latitude", "longitude")
    return (
        locate_stations(points, unique_constituencies, boundary_files)
        .filter("inside")
        .groupBy("site_id", "edition")
        .agg(
            min_id,
            min_by("constituency_name", "constituency_id").alias("constituency_name"),
        )
    )


def write_station_table(
    spark: SparkSession, network: NetworkFiles, output: str
) -> DataFrame:
    """Overwrite the Parquet table at ``output`` with the assigned stations and read it back."""
    return write_parquet(assign_to_constituencies(*network.read(spark)), output)
