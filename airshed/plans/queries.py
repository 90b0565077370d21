"""Batch job entry points for the tables in a data directory. Each writes to a new path in the shared directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import dayofyear, lit, pmod

from airshed.defaults import (
    DEFAULT_STATION,
    REVISED_BOUNDARY_EDITION,
    REPORT_YEAR,
    RUSH_HOUR,
)
from airshed.operators.reshape import union_by_name
from airshed.plans import (
    assignment,
    cleaning,
    end_to_end,
    intake,
    ratification,
    reconciliation,
    station_updates,
)
from airshed.plans.compaction import FILE_MEGABYTES, TimeOrderedStore
from airshed.plans.monthly_rollup import MonthlyRollup
from airshed.plans.reading_store import ReadingStore, invalid_reason, upsert_feed
from airshed.plans.yearly_archive import YearlyArchive, summarise_site_years
from airshed.reports.standard import all_reports
from airshed.session import run_concurrently
from airshed.sources.catalog import Namespace
from airshed.sources.exports import read_exports
from airshed.sources.jdbc import DatabaseTable
from airshed.sources.network import NetworkFiles, read_boundary_edition
from airshed.sources.parquet import read_table, read_tables, table_path
from airshed.sources.published import PublishedTable
from airshed.workspace import materialize, new_scratch_path


def clean_and_crop_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw export, filter it to the study period, write it as CSV and read it back."""
    return cleaning.clean_export(
        spark, table_path(data_dir, "raw_readings"), new_scratch_path(spark, "cleaned")
    )


def assign_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each station with the constituency whose boundary contains it."""
    network = NetworkFiles.in_data_folder(data_dir)
    return assignment.write_station_table(
        spark, network, new_scratch_path(spark, "stations")
    )


def read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV exports with differing headers into one typed table, quarantining invalid lines."""
    export_files = read_exports(spark, table_path(data_dir, "export_files"))
    return intake.ingest_exports(export_files, new_scratch_path(spark, "exports"))


def read_boundary_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the GeoJSON files into one polygon table and return a per-file summary."""
    return intake.ingest_boundaries(
        read_table(spark, data_dir, "boundary_files"),
        new_scratch_path(spark, "polygons"),
    )


def compact_timeseries_store(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = 3,
    file_megabytes: float = FILE_MEGABYTES,
) -> DataFrame:
    """Store the readings in time order, append the feed in ``deliveries`` batches, and compact the store."""
    store = TimeOrderedStore(
        spark, new_scratch_path(spark, "time_ordered"), file_megabytes
    )
    store.load_if_absent(read_table(spark, data_dir, "readings"))
    valid_messages = read_table(spark, data_dir, "reading_feed").filter(
        invalid_reason().isNull()
    )
    for batch_index in range(deliveries):
        store.append(
            valid_messages.filter(
                pmod(dayofyear("received_at"), lit(deliveries)) == batch_index
            ).distinct()
        )
    store.compact()
    return store.read()


def ratify_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish corrected, deduplicated readings with impossible values, stuck values and spikes set to null."""
    return ratification.ratify(
        *read_tables(spark, data_dir, "readings", "reading_feed"),
        new_scratch_path(spark, "ratified"),
    )


def append_cleaned_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the cleaned export to a catalog table of the readings, and summarise that table."""
    namespace = Namespace.scratch(spark, "appended")
    namespace.create_table_as("readings", read_table(spark, data_dir, "readings"))
    namespace.append_rows(
        "readings", cleaning.clean_readings(read_table(spark, data_dir, "raw_readings"))
    )
    return summarise_site_years(namespace.read("readings"))


def crop_stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter a catalog table of the readings to the study period in place, and summarise it."""
    namespace = Namespace.scratch(spark, "cropped")
    namespace.create_table_as("readings", read_table(spark, data_dir, "readings"))
    namespace.replace_rows(
        "readings", namespace.read("readings").filter(cleaning.is_in_time_range())
    )
    return summarise_site_years(namespace.read("readings"))


def readings_in_time_range(
    spark: SparkSession,
    data_dir: str,
    start: str = "2022-01-01",
    end: str = "2023-01-01",
) -> DataFrame:
    """Store all readings in time order, and read back only those from ``start`` up to ``end``."""
    namespace = Namespace.scratch(spark, "ordered")
    namespace.create_time_ordered(
        "readings", read_table(spark, data_dir, "readings"), "date_time"
    )
    return namespace.read_time_range("readings", "date_time", start, end)


def export_files_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five standard reports from CSV exports, and summarise particulates per station name."""
    exports_path = table_path(data_dir, "export_files")
    network = NetworkFiles.in_data_folder(data_dir)
    return end_to_end.run_reporting_pipeline(
        spark,
        exports_path,
        network,
        new_scratch_path(spark, "reports"),
        DEFAULT_STATION,
    )


def upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new and corrected readings into a stored copy of the readings."""
    output = new_scratch_path(spark, "upsert")
    store = ReadingStore(spark, f"{output}/readings")
    store.load_if_absent(read_table(spark, data_dir, "readings"))
    return upsert_feed(
        store, read_table(spark, data_dir, "reading_feed"), f"{output}/quarantine"
    )


def reload_one_year(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Reload one year of a stored copy of the readings from the raw export, and summarise the copy."""
    archive = YearlyArchive(spark, new_scratch_path(spark, "archive"))
    archive.load_if_absent(read_table(spark, data_dir, "readings"))
    archive.reload_year(read_table(spark, data_dir, "raw_readings"), year)
    return summarise_site_years(archive.read())


def refresh_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly site means, then recompute the months affected by the feed."""
    readings, feed = read_tables(spark, data_dir, "readings", "reading_feed")
    rollup = MonthlyRollup(spark, new_scratch_path(spark, "rollup"))
    rollup.build_if_absent(readings)
    rollup.refresh(readings, feed)
    return rollup.read()


def upsert_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the station list and apply its change log."""
    table = PublishedTable(spark, new_scratch_path(spark, "stations"))
    table.replace(read_table(spark, data_dir, "stations"))
    return station_updates.apply_station_log(
        table, read_table(spark, data_dir, "station_versions")
    )


def reassign_stations_after_redraw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store station assignments for the original boundaries, reassign using the revised ones, and compare."""
    network = NetworkFiles.in_data_folder(data_dir)
    stations, constituencies, original_boundaries = network.read(spark)
    table = PublishedTable(spark, new_scratch_path(spark, "stations"))
    table.replace(
        station_updates.with_primary_constituency(
            stations, constituencies, original_boundaries
        )
    )
    revised_boundaries = read_boundary_edition(
        spark, network.boundaries, REVISED_BOUNDARY_EDITION
    )
    return station_updates.apply_redrawn_boundaries(
        table, constituencies, revised_boundaries
    )
