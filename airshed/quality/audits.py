"""Audits of dropped, duplicated and late records in cleaning, station assignment and the live feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from airshed.defaults import CROP_END, CROP_START, LATE_AFTER_SECONDS
from airshed.functions.times import parse_utc, seconds_between, utc_literal
from airshed.functions.values import is_finite, all_not_null
from airshed.operators.ordering import assign_range_slices, with_preceding_max
from airshed.operators.quantiles import compute_exact_quantiles
from airshed.plans.assignment import locate_stations


def audit_cleaning(
    raw: DataFrame, start: str = CROP_START, end: str = CROP_END
) -> DataFrame:
    """Count raw rows per site by their ``clean_readings`` outcome: kept, or the reason they are dropped."""
    outcome = (
        when(isnull("site_id"), "no_site")
        .when(expr("coalesce(date_time, '') = ''"), "no_time")
        .when(isnull("time"), "unreadable_time")
        .when(col("time") < utc_literal(start), "before_crop")
        .when(col("time") > utc_literal(end), "after_crop")
        .otherwise("kept")
    )
    parsed = raw.withColumn("time", parse_utc(col("date_time")))
    return parsed.groupBy("site_id", outcome.alias("outcome")).agg(
        count("*").alias("row_count")
    )


def audit_assignment(
    stations: DataFrame,
    constituencies: DataFrame,
    boundary_files: DataFrame,
    readings: DataFrame,
) -> DataFrame:
    """Report each station's assignment status, matching constituency count and number of affected readings."""
    constituency_counts = (
        locate_stations(
            stations.select("site_id", "latitude", "longitude"),
            constituencies,
            boundary_files,
        )
        .groupBy("site_id")
        .agg(
            expr(
                "count(DISTINCT if(inside, constituency_id, null)) AS constituency_count"
            )
        )
    )
    has_coordinates = coalesce(
        is_finite("latitude") & is_finite("longitude"), lit(False)
    )
    status = (
        when(~has_coordinates, "no_coordinates")
        .when(col("constituency_count") > 1, "several")
        .when(col("constituency_count") == 1, "assigned")
        .when(col("constituency_count") == 0, "on_border")
        .otherwise("outside")
    )
    return (
        stations.join(constituency_counts, "site_id", "left")
        .join(
            readings.groupBy("site_id").agg(count("*").alias("reading_count")),
            "site_id",
            "left",
        )
        .select(
            "site_id", status.alias("status"), "constituency_count", "reading_count"
        )
        .fillna(0, ["constituency_count", "reading_count"])
    )


def feed_lateness(
    feed: DataFrame, late_after_seconds: float = LATE_AFTER_SECONDS
) -> DataFrame:
    """Report arrival delays and counts of late, duplicate and out-of-order messages per site.

    A message is out of order if one with a lower ``message_id`` has a later event time.
    """
    delay = seconds_between(col("date_time"), col("received_at"))
    messages = assign_range_slices(
        feed.filter(all_not_null("site_id", "date_time"))
        .groupBy("site_id", "message_id", "date_time", delay.alias("delay"))
        .agg(count("*").alias("deliveries")),
        ["site_id", "message_id"],
    )
    medians = compute_exact_quantiles(
        messages, ["site_id"], ["delay"], {"median_delay_seconds": 0.5}
    )
    counts = (
        with_preceding_max(messages, ["site_id"], "message_id", ["date_time"])
        .groupBy("site_id")
        .agg(
            expr("sum(deliveries - 1) AS repeat_count"),
            F.max("delay").alias("max_delay_seconds"),
            count_if(col("delay") > late_after_seconds).alias("late_count"),
            expr("count_if(date_time < earlier_date_time) AS out_of_order_count"),
        )
    )
    return counts.join(medians, "site_id").selectExpr(
        "site_id",
        "value_count AS message_count",
        "repeat_count",
        "median_delay_seconds",
        "max_delay_seconds",
        "late_count",
        "out_of_order_count",
    )
