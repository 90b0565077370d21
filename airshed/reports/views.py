"""Derived views of the readings table: preview, long format, denormalized and last known values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    col,
    count,
    create_map,
    explode,
    lit,
    struct,
    when,
)

from airshed.functions.text import ascii_lower
from airshed.functions.times import format_time
from airshed.functions.values import finite, is_finite, nan_to_null, all_not_null
from airshed.operators.aggregates import get_top_n_per_key
from airshed.operators.joins import join_dimension
from airshed.operators.ordering import take_ordered_rows
from airshed.operators.reshape import unpivot_finite_values
from airshed.schemas import MEASURES
from airshed.workspace import materialize

_ID_COLUMNS = ["reading_id", "site_id", "date_time"]
_SMALL_ROW_LIMIT = 1_000


def earliest_readings(readings: DataFrame, limit: int = 15) -> DataFrame:
    """Return the first ``limit`` readings by timestamp, nulls last. A limit of -1 returns all readings."""
    sort_columns = [asc_nulls_last("date_time"), "reading_id"]
    if 0 <= limit <= _SMALL_ROW_LIMIT:
        # Collecting the ids reads only two columns, and lets the full-width scan skip most files.
        id_rows = readings.orderBy(*sort_columns).select("reading_id").take(limit)
        readings = readings.filter(col("reading_id").isin([row[0] for row in id_rows]))
    numbered = take_ordered_rows(readings, sort_columns, limit)
    return numbered.select(
        "row_no",
        *_ID_COLUMNS,
        format_time("date_time").alias("time_text"),
        *nan_to_null(MEASURES),
    )


def unpivot_with_units(readings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Unpivot readings to one row per finite value, adding the unit from the dictionary where available."""
    # Collects at most one row per measure; a literal map lookup costs half as much as a join.
    units = dict(_dictionary_entries(dictionary).select("measure", "unit").collect())
    unit_map = create_map(
        *[
            lit(item).cast("string")
            for name in MEASURES
            for item in (name, units.get(name))
        ]
    )
    unpivoted = unpivot_finite_values(readings, _ID_COLUMNS, MEASURES).withColumn(
        "unit", unit_map[col("measure")]
    )
    return unpivoted.select(
        "reading_id", "measure", "site_id", "date_time", "value", "unit"
    )


def measure_catalogue(readings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the description, unit, site count and value count of each measure that has finite values."""
    counts = (
        readings.groupBy("site_id")
        .agg(*[count(finite(name)).alias(name) for name in MEASURES])
        .unpivot("site_id", list(MEASURES), "measure", "values")
        .filter("values > 0")
        .groupBy("measure")
        .agg(count("*").alias("site_count"), F.sum("values").alias("value_count"))
    )
    enriched = counts.join(_dictionary_entries(dictionary), "measure", "left")
    return enriched.select(
        "measure", "description", "unit", "site_count", "value_count"
    )


def _dictionary_entries(dictionary: DataFrame) -> DataFrame:
    """Match entries to measure columns case-insensitively and deduplicate, keeping the first by name."""
    entries = dictionary.withColumns(
        {"spelling": col("measure"), "measure": ascii_lower(col("measure"))}
    )
    return get_top_n_per_key(
        entries.filter(col("measure").isin(*MEASURES)), ["measure"], ["spelling"], 1
    )


def denormalize(
    readings: DataFrame, stations: DataFrame, primary_constituencies: DataFrame
) -> DataFrame:
    """Left join each reading to its station and that station's ``assign_primary_constituencies`` row."""
    columns = [
        "station_name",
        "latitude",
        "longitude",
        "constituency_id",
        "constituency_name",
    ]
    sites = stations.join(primary_constituencies, "site_id", "left").select(
        "site_id", *columns
    )
    return join_dimension(readings, sites, ["site_id"], "left").select(
        *_ID_COLUMNS, *columns, *nan_to_null(MEASURES)
    )


def last_known_values(readings: DataFrame) -> DataFrame:
    """Return the latest finite value per site and measure, with its age as of the site's last reading.

    A hash aggregation first finds the latest timestamps, so only the matching readings need sorting.
    """
    timestamped = readings.filter(all_not_null("date_time"))
    last_times = array(
        F.max("date_time"),
        *[F.max(when(is_finite(name), col("date_time"))) for name in MEASURES],
    )
    latest_keys = timestamped.groupBy("site_id").agg(
        explode(array_distinct(last_times)).alias("date_time")
    )
    latest_value_aggs = [
        F.max(
            when(
                is_finite(name),
                struct("date_time", "reading_id", col(name).alias("value")),
            )
        ).alias(name)
        for name in MEASURES
    ]
    return (
        join_dimension(
            timestamped,
            materialize(latest_keys, "last_times"),
            ["site_id", "date_time"],
            "left_semi",
        )
        .groupBy("site_id")
        .agg(F.max("date_time").alias("last_time"), *latest_value_aggs)
        .unpivot(["site_id", "last_time"], list(MEASURES), "measure", "newest")
        .filter("newest IS NOT NULL")
        .selectExpr(
            "site_id",
            "measure",
            "newest.reading_id",
            "newest.date_time",
            "newest.value",
            "CAST(last_time - newest.date_time AS BIGINT) AS age_seconds",
        )
    )
