"""Pollution by area.

Readings are pre-aggregated by site or location, so only the aggregates go through the spatial join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    grouping_id,
    month,
    when,
    year,
)

from airshed.defaults import (
    INITIAL_BOUNDARY_EDITION,
    REVISED_BOUNDARY_EDITION,
    REVISED_BOUNDARY_VALID_FROM,
)
from airshed.functions.times import utc_literal
from airshed.functions.values import finite, all_not_null
from airshed.operators.aggregates import partial_mean_aggregates, merge_partial_means
from airshed.operators.asof import asof_join
from airshed.operators.point_in_polygon import join_points_within_polygons
from airshed.sources.boundaries import extract_area_names, parse_polygons
from airshed.workspace import materialize

_AREA_KEY = ["file_name", "edition"]

# Grouping columns for each rollup level.
ROLLUP_GRAINS = {
    "area_month": ("constituency_id", "year", "month"),
    "area_year": ("constituency_id", "year"),
    "area": ("constituency_id",),
    "year": ("year",),
    "all": (),
}


def stations_in_areas(stations: DataFrame, boundary_files: DataFrame) -> DataFrame:
    """Return one row per ``site_id`` and boundary file that strictly contains it, across all editions."""
    points = stations.select("site_id", "latitude", "longitude")
    return (
        join_points_within_polygons(points, parse_polygons(boundary_files))
        .select("site_id", *_AREA_KEY)
        .distinct()
    )


def area_means(
    readings: DataFrame,
    stations: DataFrame,
    boundary_files: DataFrame,
    measures: Sequence[str] = ("no2", "pm10", "pm2_5"),
) -> DataFrame:
    """Compute station counts, reading counts and means per boundary file, for a choropleth map."""
    per_site = readings.groupBy("site_id").agg(
        count("*").alias("rows"), *partial_mean_aggregates(measures)
    )
    area_stats = (
        stations_in_areas(stations, boundary_files)
        .join(per_site, "site_id", "left")
        .groupBy(*_AREA_KEY)
        .agg(
            count("*").alias("station_count"),
            F.sum("rows").alias("reading_count"),
            *merge_partial_means(measures, "mean_"),
        )
    )
    return (
        extract_area_names(boundary_files)
        .join(area_stats, _AREA_KEY, "left")
        .fillna(0, ["station_count", "reading_count"])
    )


def area_means_over_time(
    readings: DataFrame,
    station_versions: DataFrame,
    boundary_files: DataFrame,
    measure: str = "no2",
) -> DataFrame:
    """Compute yearly means per area, using the station location and boundary edition as of each reading."""
    facts = readings.filter(all_not_null("date_time")).select(
        "reading_id", "site_id", "date_time", measure
    )
    locations = station_versions.select(
        "site_id", "created_at", "version_id", "latitude", "longitude"
    )
    edition = when(
        col("date_time") < utc_literal(REVISED_BOUNDARY_VALID_FROM),
        INITIAL_BOUNDARY_EDITION,
    ).otherwise(REVISED_BOUNDARY_EDITION)
    per_location = (
        asof_join(facts, locations, ["site_id"])
        .groupBy(
            "site_id",
            "latitude",
            "longitude",
            edition.alias("edition"),
            year("date_time").alias("year"),
        )
        .agg(count("*").alias("rows"), *partial_mean_aggregates([measure]))
    )
    return (
        join_points_within_polygons(
            materialize(per_location, "stays"),
            parse_polygons(boundary_files),
            ["edition"],
        )
        .select("file_name", *per_location.columns)
        .distinct()
        .groupBy(*_AREA_KEY, "year")
        .agg(
            count_distinct("site_id").alias("site_count"),
            F.sum("rows").alias("reading_count"),
            *merge_partial_means([measure], "mean_"),
        )
    )


def constituency_time_rollup(
    readings: DataFrame, assignments: DataFrame, measure: str = "no2"
) -> DataFrame:
    """Compute counts, mean and maximum for each of ``ROLLUP_GRAINS``, given ``assign_primary_constituencies`` output."""
    dimensions = ROLLUP_GRAINS["area_month"]
    site_months = (
        readings.filter(all_not_null("date_time"))
        .groupBy(
            "site_id",
            year("date_time").alias("year"),
            month("date_time").alias("month"),
        )
        .agg(
            count("*").alias("rows"),
            F.max(finite(measure)).alias("highest"),
            *partial_mean_aggregates([measure]),
        )
        .join(assignments.select("site_id", "constituency_id"), "site_id")
    )
    grain = coalesce(
        *[
            when(grouping_id() == _grouping_id(dimensions, grouping_set), name)
            for name, grouping_set in ROLLUP_GRAINS.items()
        ]
    )
    aggregates = [
        F.sum("rows").alias("reading_count"),
        count_distinct("site_id").alias("site_count"),
        *merge_partial_means([measure], "mean_"),
        F.max("highest").alias(f"max_{measure}"),
    ]
    rollup = site_months.groupingSets(list(ROLLUP_GRAINS.values()), *dimensions).agg(
        *aggregates, grain.alias("grain")
    )
    return rollup.select("grain", *rollup.columns[:-1])


def _grouping_id(dimensions: Sequence[str], grouping_set: Sequence[str]) -> int:
    """Return Spark's ``grouping_id`` for a grouping set: one bit per dimension, set if it is rolled up."""
    return int("".join("0" if name in grouping_set else "1" for name in dimensions), 2)
