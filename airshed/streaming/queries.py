"""Entry points that run each streaming job over all available input in a data directory.

Each job writes to a new scratch path in the shared directory and returns its main output table.
"""

from pyspark.sql import DataFrame, SparkSession

from airshed.defaults import REVISED_BOUNDARY_EDITION
from airshed.plans.assignment import assign_primary_constituencies
from airshed.schemas import READING_FEED
from airshed.sources.network import NetworkFiles
from airshed.sources.parquet import read_table, stream_parquet, table_path
from airshed.streaming.alerts import ThresholdAlerts
from airshed.streaming.dashboards import DailyMeans, LatestBySite, SlidingAreaMeans
from airshed.streaming.ingest import (
    ApplyCorrections,
    IngestReadings,
    EnrichWithStations,
)
from airshed.streaming.landing import LoadExports
from airshed.streaming.sessions import SensorSessions
from airshed.workspace import new_scratch_path


def stream_ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each valid live message to a table exactly once, and quarantine invalid ones."""
    return IngestReadings(spark, new_scratch_path(spark, "ingest")).run(
        _stream_feed(spark, data_dir)
    )


def stream_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each CSV export exactly once, and return the ledger of per-file load statistics."""
    return LoadExports(
        spark, new_scratch_path(spark, "exports"), table_path(data_dir, "export_files")
    ).follow()


def stream_apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a stored copy of the readings, and return the inserted and updated rows."""
    readings = read_table(spark, data_dir, "readings")
    return ApplyCorrections(
        spark, new_scratch_path(spark, "corrections"), readings
    ).run(_stream_feed(spark, data_dir))


def stream_asof_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich live messages with the station details as of each reading's event time."""
    versions = read_table(spark, data_dir, "station_versions")
    return EnrichWithStations(spark, new_scratch_path(spark, "labelled"), versions).run(
        _stream_feed(spark, data_dir)
    )


def stream_latest_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest reading for each station."""
    stations = read_table(spark, data_dir, "stations")
    return LatestBySite(spark, new_scratch_path(spark, "latest"), stations).run(
        _stream_feed(spark, data_dir)
    )


def stream_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain provisional daily means per site from on-time messages."""
    return DailyMeans(spark, new_scratch_path(spark, "daily")).run(
        _stream_feed(spark, data_dir)
    )


def stream_sliding_area_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain 8-hour sliding-window NO2 means per constituency, using the revised boundaries."""
    assignments = assign_primary_constituencies(
        *NetworkFiles.in_data_folder(data_dir, REVISED_BOUNDARY_EDITION).read(spark)
    )
    return SlidingAreaMeans(spark, new_scratch_path(spark, "sliding"), assignments).run(
        _stream_feed(spark, data_dir)
    )


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a site's NO2 exceeds 100, and clear it when NO2 drops below 80."""
    return ThresholdAlerts(spark, new_scratch_path(spark, "alerts")).run(
        _stream_feed(spark, data_dir)
    )


def stream_sensor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each sensor is online, to detect outages."""
    return SensorSessions(spark, new_scratch_path(spark, "sessions")).run(
        _stream_feed(spark, data_dir)
    )


def _stream_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, "reading_feed"), READING_FEED)
