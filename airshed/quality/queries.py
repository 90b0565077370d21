"""Entry points that run the data quality profiles, checks and audits on a data directory with default settings."""

from pyspark.sql import DataFrame, SparkSession

from airshed.functions.values import all_not_null
from airshed.quality import audits, integrity, sensors
from airshed.schemas import MEASURES
from airshed.sources.network import NetworkFiles
from airshed.sources.parquet import read_table, read_tables


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the reading ids that would violate the primary key if the feed were appended to the store."""
    return integrity.find_key_collisions(
        *read_tables(spark, data_dir, "readings", "reading_feed")
    )


def check_column_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows that violate not-null and string length constraints."""
    return integrity.count_constraint_violations(
        {name: read_table(spark, data_dir, name) for name in integrity.SOURCE_RULES}
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys and count the rows that report joins would silently drop."""
    table_names = {
        name for child, _, parent in integrity.FOREIGN_KEYS for name in (child, parent)
    }
    return integrity.find_orphaned_keys(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def audit_dropped_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per site by cleaning outcome: kept, or the reason they are dropped."""
    return audits.audit_cleaning(read_table(spark, data_dir, "raw_readings"))


def audit_station_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stations the constituency assignment drops or duplicates, and how many readings are affected."""
    network = NetworkFiles.in_data_folder(data_dir).read(spark)
    return audits.audit_assignment(*network, read_table(spark, data_dir, "readings"))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays and counts of late, duplicate and out-of-order feed messages per site."""
    return audits.feed_lateness(read_table(spark, data_dir, "reading_feed"))


def check_measure_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count physically impossible readings per site, such as PM2.5 exceeding PM10."""
    return sensors.count_consistency_violations(read_table(spark, data_dir, "readings"))


def deduplicate_site_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by site and timestamp, flagging conflicting duplicates."""
    return sensors.deduplicate_site_times(read_table(spark, data_dir, "readings"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive identical NO2 values at each site."""
    return sensors.find_stuck_runs(read_table(spark, data_dir, "readings"))


def flag_no2_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find NO2 readings that are outliers for their site and hour of day."""
    return sensors.find_spikes(read_table(spark, data_dir, "readings"))


def _read_raw_rows_with_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_readings").filter(all_not_null("site_id"))
