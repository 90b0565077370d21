"""Readings partitioned by year, so that each year can be reloaded independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from airshed.operators.aggregates import finite_means
from airshed.operators.reshape import conform_to_schema
from airshed.plans.cleaning import clean_readings
from airshed.schemas import READINGS
from airshed.sources.published import PublishedTable

# Sentinel partition for readings with a null timestamp; this year is outside the timestamp range.
_NULL_YEAR_PARTITION = 999_999


class YearlyArchive:
    """A table of readings with one partition per UTC year."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = PublishedTable(spark, path, "year")

    def load_if_absent(self, readings: DataFrame) -> None:
        """Run the initial load. An existing archive is left unchanged."""
        if not self.table.exists():
            self.table.copy_from(_with_year(readings))

    def reload_year(self, raw_export: DataFrame, year: int) -> None:
        """Overwrite the ``year`` partition with the export's cleaned readings for that year, even if there are none.

        The study period filter is not applied, as it would leave any year outside that period empty.
        """
        cleaned = clean_readings(
            raw_export, f"{year:04d}-01-01 00:00:00", f"{year:04d}-12-31 23:59:59"
        )
        self.table.replace_partitions(_with_year(cleaned), [year])

    def read(self) -> DataFrame:
        """Return the current snapshot without the partition column."""
        return self.table.read().drop("year")


def summarise_site_years(readings: DataFrame) -> DataFrame:
    """Compute row counts, id ranges and mean NO2 per site and year, to check what a reload changed."""
    return readings.groupBy("site_id", F.year("date_time").alias("year")).agg(
        count("*").alias("reading_count"),
        F.min("reading_id").alias("min_reading_id"),
        F.max("reading_id").alias("max_reading_id"),
        *finite_means(["no2"], "mean_"),
    )


def _with_year(readings: DataFrame) -> DataFrame:
    return conform_to_schema(readings, READINGS).withColumn(
        "year", coalesce(F.year("date_time"), lit(_NULL_YEAR_PARTITION))
    )
