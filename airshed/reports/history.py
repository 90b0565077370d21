"""Point-in-time reports built from the station and constituency change logs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, year

from airshed.functions.values import nan_to_null, all_not_null
from airshed.operators.aggregates import finite_means
from airshed.operators.asof import asof_join
from airshed.operators.runs import build_change_intervals

STATION_ATTRIBUTES = ("station_name", "constituency_id", "latitude", "longitude")


def build_validity_periods(station_versions: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity periods for each station, ignoring versions that change no attribute.

    A site's periods are contiguous and non-overlapping, and the last has a null ``valid_to``.
    """
    return build_change_intervals(
        station_versions, ["site_id"], "created_at", "version_id", STATION_ATTRIBUTES
    )


def with_station_asof(
    readings: DataFrame, station_versions: DataFrame, measure: str = "no2"
) -> DataFrame:
    """Join each reading to the station version in effect at its timestamp, with nulls if there is none."""
    facts = readings.select(
        "reading_id", "site_id", "date_time", *nan_to_null([measure])
    )
    versions = station_versions.select(
        "site_id", "created_at", "version_id", *STATION_ATTRIBUTES
    )
    return asof_join(facts, versions, ["site_id"])


def constituency_means_asof(
    readings: DataFrame, station_versions: DataFrame, constituency_versions: DataFrame
) -> DataFrame:
    """Compute yearly means per constituency, using the station membership and constituency name as of each reading."""
    measures = ["no2", "pm2_5"]
    facts = readings.filter(all_not_null("date_time")).select(
        "reading_id", "site_id", "date_time", *measures
    )
    memberships = station_versions.select(
        "site_id", "created_at", "version_id", "constituency_id"
    )
    assigned_readings = (
        asof_join(facts, memberships, ["site_id"])
        .drop("version_id")
        .filter(all_not_null("constituency_id"))
    )
    return (
        asof_join(
            assigned_readings,
            constituency_versions,
            ["constituency_id"],
            costly_facts=True,
        )
        .groupBy(
            "constituency_id", "constituency_name", year("date_time").alias("year")
        )
        .agg(
            count("*").alias("reading_count"),
            count_distinct("site_id").alias("site_count"),
            *finite_means(measures, "mean_"),
        )
    )
