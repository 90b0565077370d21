"""The five standard reports: yearly peak, rush-hour, all-time and monthly means, latest values.

They cover only sites in the stations table. Where possible, readings are aggregated to one row per
site before joining to stations, which keeps the join small and avoids skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from airshed.defaults import (
    NITROGEN_OXIDES,
    PARTICULATE_MEASURES,
    REPORT_YEAR,
    RUSH_HOUR,
)
from airshed.functions.times import in_year, time_bucket
from airshed.functions.values import finite, nan_to_null, all_not_null
from airshed.operators.aggregates import (
    finite_means,
    get_latest_per_key,
    partial_mean_aggregates,
    merge_partial_means,
)
from airshed.operators.joins import join_dimension
from airshed.operators.reshape import union_by_name


def with_station_names(
    readings: DataFrame, stations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``station_name``. Rows with no matching station are dropped unless ``how`` is ``"left"``."""
    return join_dimension(
        readings, stations.select("site_id", "station_name"), ["site_id"], how
    )


def readings_of_station(
    readings: DataFrame, stations: DataFrame, station_name: str
) -> DataFrame:
    """Return the readings of all sites whose name exactly matches ``station_name``."""
    site_ids = stations.filter(col("station_name") == station_name).select("site_id")
    return join_dimension(readings, site_ids, ["site_id"], "left_semi")


def is_rush_hour(year: int = REPORT_YEAR, hour: int = RUSH_HOUR) -> Column:
    """Check whether ``date_time`` falls in the given year and UTC hour of day."""
    return in_year("date_time", year) & (F.hour("date_time") == hour)


def readings_of_year(readings: DataFrame, year: int) -> DataFrame:
    """Filter readings to one UTC year, with partition pruning if they are partitioned by ``year``."""
    if "year" in readings.columns:
        readings = readings.filter(col("year") == year)
    return readings.filter(in_year("date_time", year))


def yearly_maximum(
    readings: DataFrame, measure: str = "nox", year: int = REPORT_YEAR
) -> DataFrame:
    """Return a single row with the year's highest finite value across all sites, as ``max_<measure>``."""
    return readings_of_year(readings, year).agg(
        F.max(finite(measure)).alias(f"max_{measure}")
    )


def peak_reading(
    readings: DataFrame,
    stations: DataFrame,
    measure: str = "nox",
    year: int = REPORT_YEAR,
    same_year_only: bool = False,
) -> DataFrame:
    """Return the timestamp and station of the year's highest value, including ties.

    ``year`` applies only to computing the maximum: readings with the same value in other years are
    also returned, unless ``same_year_only`` is set.
    """
    candidates = readings_of_year(readings, year) if same_year_only else readings
    return readings_at_peak(candidates, stations, measure, year).select(
        "date_time", "station_name", measure
    )


def readings_at_peak(
    readings: DataFrame, stations: DataFrame, measure: str, year: int
) -> DataFrame:
    """Return the IDs, timestamp, value and station name of the readings that equal the year's maximum."""
    peaks = readings.filter(
        col(measure) == yearly_maximum(readings, measure, year).scalar()
    )
    return with_station_names(
        peaks.select("reading_id", "site_id", "date_time", measure), stations
    )


def means_by_station_name(
    readings: DataFrame,
    stations: DataFrame,
    measures: Sequence[str] = PARTICULATE_MEASURES,
) -> DataFrame:
    """Compute ``mean_<measure>`` per station name, pooling sites that share a name and weighting readings equally."""
    site_partials = readings.groupBy("site_id").agg(*partial_mean_aggregates(measures))
    return (
        site_partials.join(stations, "site_id")
        .groupBy("station_name")
        .agg(*merge_partial_means(measures, "mean_"))
    )


def rush_hour_means(
    readings: DataFrame,
    stations: DataFrame,
    measures: Sequence[str] = PARTICULATE_MEASURES,
    year: int = REPORT_YEAR,
    hour: int = RUSH_HOUR,
) -> DataFrame:
    """Compute ``means_by_station_name`` for one UTC hour of the day in one year."""
    return means_by_station_name(
        readings_of_year(readings, year).filter(is_rush_hour(year, hour)),
        stations,
        measures,
    )


def monthly_station_means(
    readings: DataFrame,
    stations: DataFrame,
    station_name: str,
    measures: Sequence[str] = NITROGEN_OXIDES,
) -> DataFrame:
    """Compute ``avg_<measure>`` per calendar month for one station name.

    Rows are sorted descending by month and then by year, which puts the same month of all years together.
    """
    return (
        bucketed_station_means(readings, stations, station_name, "1M", measures)
        .selectExpr(
            "month(bucket_start) AS month",
            "year(bucket_start) AS year",
            "* EXCEPT (bucket_start)",
        )
        .orderBy(desc("month"), desc("year"))
    )


def bucketed_station_means(
    readings: DataFrame,
    stations: DataFrame,
    station_name: str,
    size: str,
    measures: Sequence[str] = NITROGEN_OXIDES,
) -> DataFrame:
    """Compute ``avg_<measure>`` per ``bucket_start`` for one station name, with a size such as ``6h`` or ``3M``."""
    timestamped = readings.select("site_id", "date_time", *measures).filter(
        all_not_null("date_time")
    )
    station_readings = readings_of_station(timestamped, stations, station_name)
    return station_readings.groupBy(
        time_bucket("date_time", size).alias("bucket_start")
    ).agg(*finite_means(measures, "avg_"))


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return each site's latest reading with a non-null timestamp, breaking ties by highest ``reading_id``.

    The latest timestamps are computed from just two columns, and only the matching readings are sorted.
    Readings with a null ``site_id`` never match the join, so they are added back as a separate group.
    """
    timestamped = readings.filter(all_not_null("date_time"))
    latest_times = timestamped.groupBy("site_id").agg(
        F.max("date_time").alias("date_time")
    )
    candidates = join_dimension(
        timestamped, latest_times, ["site_id", "date_time"], "left_semi"
    ).select(*readings.columns)
    return get_latest_per_key(
        candidates.union(timestamped.filter("site_id IS NULL")),
        ["site_id"],
        ["date_time", "reading_id"],
    )


def latest_by_site(
    readings: DataFrame, stations: DataFrame, measures: Sequence[str] = ("no2",)
) -> DataFrame:
    """Return each station's name with the values of its latest reading, even if they are null."""
    latest = latest_readings(
        readings.select("site_id", "date_time", "reading_id", *measures)
    )
    return latest.join(stations, "site_id").select(
        "station_name", *nan_to_null(measures)
    )


def all_reports(
    readings: DataFrame,
    stations: DataFrame,
    station_name: str,
    year: int = REPORT_YEAR,
    hour: int = RUSH_HOUR,
    bucket_size: str = "1M",
) -> DataFrame:
    """Union the five reports in long format, with one row per ``figure``. Stations are deduplicated first."""
    stations = stations.select("site_id", "station_name").distinct()
    bucket_means = bucketed_station_means(readings, stations, station_name, bucket_size)
    latest = latest_readings(
        readings.select("site_id", "date_time", "reading_id", *nan_to_null(["no2"]))
    )
    reports = {
        "peak_nox_reading": readings_at_peak(readings, stations, "nox", year).drop(
            "site_id"
        ),
        "rush_hour_means": rush_hour_means(readings, stations, year=year, hour=hour),
        "station_means": means_by_station_name(readings, stations),
        "monthly_station_means": bucket_means.withColumn(
            "station_name", lit(station_name)
        ),
        "latest_no2_by_site": latest.join(stations, "site_id").drop("site_id"),
    }
    id_cols = ["report", "station_name", "reading_id", "date_time"]

    def unpivot_report(name: str) -> DataFrame:
        report = (
            reports[name]
            .withColumnRenamed("bucket_start", "date_time")
            .withColumn("report", lit(name))
        )
        return report.unpivot(
            [column for column in id_cols if column in report.columns],
            None,
            "figure",
            "value",
        )

    return union_by_name(map(unpivot_report, reports)).select(
        *id_cols, "figure", col("value").cast("double")
    )
