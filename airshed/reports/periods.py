"""Reports by calendar period: time buckets, yearly peaks and rankings, percentiles, chart downsampling."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    col,
    convert_timezone,
    count,
    desc,
    expr,
    hour,
    inline,
    lit,
    month,
    struct,
    trunc,
    year,
)

from airshed.defaults import LOCAL_TIMEZONE, NITROGEN_OXIDES
from airshed.functions.times import parse_bucket_size, truncate_to_day, time_bucket
from airshed.functions.values import finite, is_finite, all_not_null
from airshed.operators.aggregates import (
    finite_means,
    partial_mean_aggregates,
    merge_partial_means,
    get_top_n_per_key,
)
from airshed.operators.quantiles import compute_exact_quantiles
from airshed.operators.reshape import unpivot_finite_values
from airshed.reports.standard import with_station_names
from airshed.schemas import MEASURES, quoted

DASHBOARD_BUCKETS = ("6h", "1d", "1w", "1M", "3M", "1y")
REPORTED_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98, "p99_8": 0.998}


def sample_by(
    readings: DataFrame,
    sizes: Sequence[str] = DASHBOARD_BUCKETS,
    measures: Sequence[str] = NITROGEN_OXIDES,
) -> DataFrame:
    """Compute each site's reading count and ``avg_<measure>`` for the non-empty time buckets of every size.

    The readings are scanned once and pre-aggregated over the longest interval that divides all the sizes.
    """
    base_bucket_seconds = math.gcd(
        86_400, *(parse_bucket_size(size)[1] for size in sizes)
    )
    buckets = [
        struct(
            lit(size).alias("bucket_size"),
            time_bucket("start", size).alias("bucket_start"),
        )
        for size in sizes
    ]
    return (
        readings.filter(all_not_null("date_time"))
        .groupBy(
            "site_id",
            time_bucket("date_time", f"{base_bucket_seconds}s").alias("start"),
        )
        .agg(count("*").alias("rows"), *partial_mean_aggregates(measures))
        .select("*", inline(array(*buckets)))
        .groupBy("bucket_size", "site_id", "bucket_start")
        .agg(
            F.sum("rows").alias("reading_count"), *merge_partial_means(measures, "avg_")
        )
    )


def daily_cycle_profile(
    readings: DataFrame,
    timezone: str = LOCAL_TIMEZONE,
    measures: Sequence[str] = ("no2", "pm2_5", "vpm2_5"),
) -> DataFrame:
    """Compute each site's weekday and weekend means by local hour, since traffic follows local time."""
    return (
        readings.filter(all_not_null("date_time"))
        .withColumn("local", convert_timezone(lit("UTC"), lit(timezone), "date_time"))
        .groupBy(
            "site_id",
            expr("weekday(local) >= 5 AS is_weekend"),
            hour("local").alias("local_hour"),
        )
        .agg(count("*").alias("reading_count"), *finite_means(measures, "mean_"))
    )


def yearly_peaks(
    readings: DataFrame, stations: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return the readings with each measure's yearly maximum, including ties."""
    with_year = readings.filter(all_not_null("date_time")).withColumn(
        "year", year("date_time")
    )
    yearly_maxima = with_year.groupBy("year").agg(
        *[F.max(finite(name)).alias(f"{name}_record") for name in measures]
    )
    peak_conditions = {name: f"{quoted(name)} = {name}_record" for name in measures}
    id_cols = ["year", "reading_id", "site_id", "date_time"]
    # Safe to broadcast: one row per calendar year.
    peaks = (
        with_year.join(broadcast(yearly_maxima), "year")
        .filter(" OR ".join(peak_conditions.values()))
        .selectExpr(
            *id_cols,
            *[
                f"if({is_peak}, {quoted(name)}, null) AS {quoted(name)}"
                for name, is_peak in peak_conditions.items()
            ],
        )
    )
    peaks_with_names = with_station_names(
        unpivot_finite_values(peaks, id_cols, measures), stations, "left"
    )
    return peaks_with_names.selectExpr(
        "year",
        "measure",
        "reading_id",
        "site_id",
        "station_name",
        "date_time",
        "value AS peak_value",
    )


def worst_sites_by_year(
    readings: DataFrame,
    stations: DataFrame,
    measure: str = "no2",
    top_n: int = 10,
    min_values: int = 24,
) -> DataFrame:
    """Return each year's ``top_n`` known stations by mean, among those with at least ``min_values`` values."""
    mean_col = f"mean_{measure}"
    eligible_sites = (
        _filter_valid_readings(readings, measure)
        .groupBy("site_id", year("date_time").alias("year"))
        .agg(count("*").alias("value_count"), avg(measure).alias(mean_col))
        .filter(col("value_count") >= min_values)
        .join(stations, "site_id")
    )
    ranked = get_top_n_per_key(
        eligible_sites, ["year"], [desc(mean_col), "site_id"], top_n
    )
    return ranked.select(
        "year", "place", "site_id", "station_name", "value_count", mean_col
    )


def year_over_year_change(readings: DataFrame, measure: str = "no2") -> DataFrame:
    """Return each site's monthly mean, the mean for the same month of the previous year, and their ratio."""
    mean_col = f"mean_{measure}"
    previous_col = f"previous_{measure}"
    previous_year_window = (
        Window.partitionBy("site_id", "month").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        _filter_valid_readings(readings, measure)
        .groupBy(
            "site_id",
            year("date_time").alias("year"),
            month("date_time").alias("month"),
        )
        .agg(avg(measure).alias(mean_col))
        .withColumn(previous_col, F.max(mean_col).over(previous_year_window))
        .selectExpr(
            "*",
            f"if({previous_col} > 0, {mean_col} / {previous_col}, null) AS {measure}_ratio",
        )
    )


def annual_percentiles(
    readings: DataFrame, measures: Sequence[str] = ("no2", "pm10", "pm2_5")
) -> DataFrame:
    """Compute the exact median and upper percentiles of each measure per site and year."""
    with_year = readings.filter(all_not_null("date_time")).withColumn(
        "year", year("date_time")
    )
    return compute_exact_quantiles(
        with_year, ["site_id", "year"], measures, REPORTED_PERCENTILES
    )


def downsample_for_charts(readings: DataFrame, measure: str = "no2") -> DataFrame:
    """Downsample for line charts, keeping each site's first, last, lowest and highest reading per week (M4)."""
    point = struct("date_time", "reading_id", measure).alias("point")
    min_point, max_point = (
        F.min(struct(value, point))["point"] for value in (col(measure), -col(measure))
    )
    return (
        _filter_valid_readings(readings, measure)
        .groupBy(
            "site_id", trunc(truncate_to_day("date_time"), "week").alias("week_start")
        )
        .agg(array(F.min(point), F.max(point), min_point, max_point).alias("points"))
        .select("site_id", "week_start", inline(array_distinct("points")))
        .select("reading_id", "site_id", "week_start", "date_time", measure)
    )


def _filter_valid_readings(readings: DataFrame, measure: str) -> DataFrame:
    return readings.filter(all_not_null("date_time") & is_finite(measure))
