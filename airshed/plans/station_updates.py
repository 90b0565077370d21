"""Updates to the station table. Each replaces the table atomically, so an interrupted job loses no data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, struct, when

from airshed.functions.values import all_not_null
from airshed.operators.aggregates import get_latest_per_key
from airshed.plans.assignment import assign_primary_constituencies
from airshed.schemas import STATIONS
from airshed.sources.published import PublishedTable

_STATION_ATTRIBUTES = ("station_name", "latitude", "longitude")


def apply_station_log(table: PublishedTable, station_versions: DataFrame) -> DataFrame:
    """Upsert each station's name and coordinates from its latest timestamped version.

    Returns the updated table, with the ``action`` taken on each station.
    """
    existing = table.read()
    timestamped = station_versions.filter(all_not_null("created_at"))
    latest_versions = get_latest_per_key(
        timestamped, ["site_id"], ["created_at", "version_id"]
    ).select(*STATIONS)
    table.replace(
        existing.join(latest_versions, "site_id", "left_anti").unionByName(
            latest_versions
        )
    )

    attributes = struct(*_STATION_ATTRIBUTES)
    action = (
        when(isnull("earlier"), "inserted")
        .when(col("earlier") == attributes, "unchanged")
        .otherwise("updated")
    )
    previous_attributes = existing.select("site_id", attributes.alias("earlier"))
    return (
        table.read()
        .join(previous_attributes, "site_id", "left")
        .select(*STATIONS, action.alias("action"))
    )


def with_primary_constituency(
    stations: DataFrame, constituencies: DataFrame, boundary_files: DataFrame
) -> DataFrame:
    """Add each station's primary ``constituency_id`` for one boundary edition, or null if unassigned."""
    assignments = assign_primary_constituencies(
        stations, constituencies, boundary_files
    )
    return stations.select(*STATIONS).join(
        assignments.select("site_id", "constituency_id"), "site_id", "left"
    )


def apply_redrawn_boundaries(
    table: PublishedTable, constituencies: DataFrame, boundary_files: DataFrame
) -> DataFrame:
    """Rewrite a stored ``with_primary_constituency`` table using new boundaries and report each station's outcome."""
    existing = table.read()
    table.replace(with_primary_constituency(existing, constituencies, boundary_files))

    outcome = """CASE WHEN old_constituency_id = new_constituency_id THEN 'same'
                      WHEN old_constituency_id != new_constituency_id THEN 'moved'
                      WHEN new_constituency_id IS NOT NULL THEN 'gained'
                      WHEN old_constituency_id IS NOT NULL THEN 'lost'
                      ELSE 'none' END"""
    old_assignments = existing.selectExpr(
        "site_id", "constituency_id AS old_constituency_id"
    )
    new_assignments = table.read().selectExpr(
        "site_id", "constituency_id AS new_constituency_id"
    )
    return old_assignments.join(new_assignments, "site_id").withColumn(
        "outcome", expr(outcome)
    )
