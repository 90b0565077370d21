"""Clean the archive export and filter it to the study period."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, date_add, lit

from airshed.defaults import CROP_END, CROP_START
from airshed.functions.times import parse_utc, utc_literal
from airshed.functions.values import prevent_inlining, nan_to_null, all_not_null
from airshed.schemas import MEASURES
from airshed.sources.delimited import write_csv
from airshed.sources.network import read_cleaned_readings, read_raw_export


def is_in_time_range(start: str = CROP_START, end: str = CROP_END) -> Column:
    """Return whether ``date_time`` is between ``start`` and ``end``, inclusive."""
    return col("date_time").between(utc_literal(start), utc_literal(end))


def clean_readings(
    raw_export: DataFrame, start: str = CROP_START, end: str = CROP_END
) -> DataFrame:
    """Return the export rows that have a site ID and a parseable timestamp within the time range.

    Renames ``objectid2`` to ``reading_id``, drops the empty ``objectid``, and replaces NaN with null.
    Outliers and duplicates are left for ``airshed.quality`` to handle.
    """
    # A parseable timestamp starts with a date within one day of its UTC date. Filtering on the string
    # first lets the scan skip most out-of-range rows without parsing them.
    min_date, max_date = (
        date_add(utc_literal(bound), days).cast("string")
        for bound, days in ((start, -1), (end, 1))
    )
    return (
        raw_export.filter(all_not_null("site_id"))
        .filter(col("date_time").between(min_date, concat(max_date, lit("~"))))
        .withColumn("date_time", prevent_inlining(parse_utc(col("date_time"))))
        .filter(is_in_time_range(start, end))
        .select(
            col("objectid2").alias("reading_id"),
            "site_id",
            "date_time",
            *nan_to_null(MEASURES)
        )
    )


def clean_export(
    spark: SparkSession,
    export: str,
    output: str,
    start: str = CROP_START,
    end: str = CROP_END,
) -> DataFrame:
    """Clean and filter the raw ``export``, write it to ``output`` as CSV with a header, and read it back."""
    write_csv(clean_readings(read_raw_export(spark, export), start, end), output)
    return read_cleaned_readings(spark, output)
