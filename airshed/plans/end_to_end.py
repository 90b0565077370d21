"""A resumable, staged pipeline from a directory of CSV exports to the five standard reports."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from airshed.functions.values import all_not_null
from airshed.operators.aggregates import partial_mean_aggregates, merge_partial_means
from airshed.operators.reshape import conform_to_schema
from airshed.plans.assignment import assign_primary_constituencies
from airshed.plans.cleaning import is_in_time_range
from airshed.reports import standard
from airshed.schemas import READINGS
from airshed.session import run_concurrently
from airshed.sources import files
from airshed.sources.exports import (
    bad_lines,
    select_valid_lines,
    parse_export_lines,
    read_exports,
)
from airshed.sources.network import NetworkFiles
from airshed.sources.parquet import write_parquet

Stages = dict[str, Callable[[], DataFrame]]

_FINISHED_MARKER = "_FINISHED"


def run_reporting_pipeline(
    spark: SparkSession,
    exports_path: str,
    network: NetworkFiles,
    output: str,
    station_name: str,
) -> DataFrame:
    """Read, clean, assign, store and report, writing one Parquet table per stage under ``output``.

    ``station_name`` selects the station for the monthly report. Stages already completed in ``output``
    are skipped, so each new batch needs a new directory. Returns the particulate summary.
    """
    parsed = _run_pending_stages(
        spark,
        output,
        {
            "lines": lambda: parse_export_lines(read_exports(spark, exports_path)),
            "stations": lambda: _assign_stations(*network.read(spark)),
        },
    )
    lines = parsed["lines"]
    stations = parsed["stations"]
    cleaned = _run_pending_stages(
        spark,
        output,
        {
            "quarantine": lambda: bad_lines(lines),
            "readings": lambda: _deduplicate_readings(lines),
        },
    )
    readings = cleaned["readings"]
    _run_pending_stages(
        spark,
        f"{output}/reports",
        {
            "peak": lambda: standard.peak_reading(readings, stations),
            "rush_hour": lambda: standard.rush_hour_means(readings, stations),
            "all_time": lambda: standard.means_by_station_name(readings, stations),
            "monthly": lambda: standard.monthly_station_means(
                readings, stations, station_name
            ),
            "latest": lambda: standard.latest_by_site(readings, stations),
        },
    )
    return summarise_particulates(readings, stations)


def summarise_particulates(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute all-time and rush-hour particulate means per station name."""
    rush_hour_cols = {
        f"rush_{name}": when(standard.is_rush_hour(), col(name))
        for name in standard.PARTICULATE_MEASURES
    }
    return (
        readings.withColumns(rush_hour_cols)
        .groupBy("site_id")
        .agg(
            count("*").alias("rows"),
            *partial_mean_aggregates([*standard.PARTICULATE_MEASURES, *rush_hour_cols]),
        )
        .join(stations, "site_id")
        .groupBy("station_name")
        .agg(
            F.sum("rows").alias("reading_count"),
            *merge_partial_means(standard.PARTICULATE_MEASURES, "mean_"),
            *merge_partial_means(rush_hour_cols, ""),
        )
    )


def _assign_stations(
    stations: DataFrame, constituencies: DataFrame, boundary_files: DataFrame
) -> DataFrame:
    assignments = assign_primary_constituencies(
        stations, constituencies, boundary_files
    )
    return stations.join(assignments.select("site_id", "constituency_id"), "site_id")


def _deduplicate_readings(lines: DataFrame) -> DataFrame:
    """Return distinct valid, in-range readings, so ingesting a file twice has no effect."""
    valid = (
        select_valid_lines(lines)
        .drop("file_stem")
        .filter(all_not_null("reading_id", "site_id") & is_in_time_range())
    )
    return conform_to_schema(valid.distinct(), READINGS)


def _run_pending_stages(
    spark: SparkSession, output: str, stages: Stages
) -> dict[str, DataFrame]:
    """Run independent stages concurrently, skipping completed ones, and return each stage's table."""

    def run_stage(name: str) -> DataFrame:
        path = f"{output}/{name}"
        if files.exists(spark, f"{path}/{_FINISHED_MARKER}"):
            return spark.read.parquet(path)
        result = write_parquet(stages[name](), path)
        files.write_text_atomically(spark, path, _FINISHED_MARKER, "")
        return result

    return dict(
        zip(
            stages,
            run_concurrently(spark, *[partial(run_stage, name) for name in stages]),
        )
    )
