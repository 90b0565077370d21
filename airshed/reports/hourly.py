"""Reports on each site's hourly time series.

Readings are first aggregated to one row per site and clock hour, with map-side partial aggregation.
This bounds each site's window partition at 8,784 rows a year, regardless of reporting frequency.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lead,
    lit,
    months_between,
    pmod,
    row_number,
    struct,
    try_divide,
    when,
    year,
)

from airshed.defaults import MIN_VALID_DAY_HOURS
from airshed.functions.times import (
    truncate_to_day,
    epoch_hour_to_date,
    to_epoch_hour,
    hour_start,
    truncate_to_month,
)
from airshed.functions.values import non_finite_to_null, is_finite, all_not_null
from airshed.operators.sizing import size_based_task_count

_HOURS_PER_ROW = 8


class RollingWindow(NamedTuple):
    """A rolling mean over ``hours`` clock hours that requires at least ``min_hours`` non-null hourly values."""

    measure: str
    hours: int
    min_hours: int


STANDARD_WINDOWS = (
    RollingWindow("o3", 8, 6),
    RollingWindow("pm2_5", 24, MIN_VALID_DAY_HOURS),
)


def hourly_arrays(
    readings: DataFrame, measures: Sequence[str], bucket_hours: int
) -> DataFrame:
    """Return an array of hourly means for each measure, per ``site_id`` and time bucket (``stretch``).

    ``bucket_hours`` must be at most 64. ``reported`` is a bitmask of the hours that have a reading.
    Grouping by individual hours would keep a key for nearly every reading in task memory.
    """
    epoch_hour = to_epoch_hour("date_time")
    bucketed = readings.filter(all_not_null("date_time")).select(
        "site_id",
        floor(epoch_hour / bucket_hours).alias("stretch"),
        pmod(epoch_hour, lit(bucket_hours)).cast("int").alias("slot"),
        *non_finite_to_null(measures),
    )
    mean_arrays = [
        expr(
            f"array({', '.join(f'avg(if(slot = {slot}, `{name}`, NULL))' for slot in range(bucket_hours))})"
        ).alias(name)
        for name in measures
    ]
    return bucketed.groupBy("site_id", "stretch").agg(
        expr("bit_or(shiftleft(1L, slot)) AS reported"), *mean_arrays
    )


def hourly_means(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Average each measure's finite values for every ``site_id`` and epoch ``hour`` that has a reading.

    The result is partitioned by site, so downstream windows and aggregations by site need no further shuffle.
    """
    mean_exprs = [f"`{name}`[slot] AS `{name}`" for name in measures]
    return (
        hourly_arrays(readings, measures, _HOURS_PER_ROW)
        .repartition(size_based_task_count(readings), "site_id")
        .selectExpr("*", f"explode(sequence(0, {_HOURS_PER_ROW - 1})) AS slot")
        .filter("bit_get(reported, slot) = 1")
        .selectExpr(
            "site_id", f"stretch * {_HOURS_PER_ROW} + slot AS hour", *mean_exprs
        )
    )


def hourly_values(readings: DataFrame, measure: str) -> DataFrame:
    """Return ``hourly_means`` for one measure, omitting hours without a finite value."""
    return hourly_means(readings.filter(is_finite(measure)), [measure])


def site_hour_window() -> WindowSpec:
    """Return a window partitioned by site and ordered by hour."""
    return Window.partitionBy("site_id").orderBy("hour")


def rolling_means(
    readings: DataFrame, windows: Sequence[RollingWindow] = STANDARD_WINDOWS
) -> DataFrame:
    """Compute the mean and count of hourly values over trailing windows, framed by time range rather than rows."""
    metric_cols = []
    for measure, hours, min_hours in windows:
        trailing_window = site_hour_window().rangeBetween(1 - hours, 0)
        valid_hours = count(measure).over(trailing_window)
        mean = when(
            valid_hours >= min_hours, F.sum(measure).over(trailing_window) / valid_hours
        )
        metric_cols += [
            valid_hours.alias(f"{measure}_hours"),
            mean.alias(f"{measure}_{hours}h"),
        ]
    hourly = hourly_means(readings, [window.measure for window in windows])
    return hourly.select(
        "site_id", hour_start(col("hour")).alias("hour_start"), *metric_cols
    )


def fill_short_gaps(
    readings: DataFrame, measure: str = "no2", max_gap_hours: int = 3
) -> DataFrame:
    """Return the hourly series with gaps of up to ``max_gap_hours`` filled by linear interpolation."""
    segments = hourly_values(readings, measure).withColumns(
        {
            "hours_to_next": lead("hour").over(site_hour_window()) - col("hour"),
            "rise": lead(measure).over(site_hour_window()) - col(measure),
        }
    )
    steps_expr = (
        f"sequence(0L, if(hours_to_next - 1 <= {max_gap_hours}, hours_to_next - 1, 0L))"
    )
    return segments.withColumn("step", explode(expr(steps_expr))).select(
        "site_id",
        hour_start(expr("hour + step")).alias("hour_start"),
        (col(measure) + expr("if(step = 0, 0, rise * step / hours_to_next)")).alias(
            measure
        ),
        expr("step > 0 AS is_filled"),
    )


def pollution_episodes(
    readings: DataFrame,
    measure: str = "no2",
    threshold: float = 100.0,
    min_hours: int = 3,
) -> DataFrame:
    """Find episodes of at least ``min_hours`` consecutive hours above ``threshold``, with duration and peak."""
    # Gaps and islands: hour minus row number is constant across consecutive hours, so it identifies the episode.
    episode_id = col("hour") - row_number().over(site_hour_window())
    peak_sort_key = struct(-col(measure), "hour")
    return (
        hourly_values(readings, measure)
        .filter(col(measure) > threshold)
        .withColumn("spell", episode_id)
        .groupBy("site_id", "spell")
        .agg(
            hour_start(F.min("hour")).alias("first_hour"),
            hour_start(F.max("hour")).alias("last_hour"),
            count("*").alias("hour_count"),
            F.max(measure).alias(f"peak_{measure}"),
            hour_start(F.min(peak_sort_key)["hour"]).alias("peak_hour"),
            avg(measure).alias(f"mean_{measure}"),
        )
        .filter(col("hour_count") >= min_hours)
        .drop("spell")
    )


def limit_exceedances(
    readings: DataFrame, no2_limit: float = 200.0, pm10_limit: float = 50.0
) -> DataFrame:
    """Compute hours over the NO2 limit, valid days over the PM10 limit, and mean NO2 per site and year."""
    daily = (
        hourly_means(readings, ["no2", "pm10"])
        .groupBy("site_id", epoch_hour_to_date(col("hour")).alias("day"))
        .agg(
            count("no2").alias("no2_hours"),
            count_if(col("no2") > no2_limit).alias("no2_hours_over"),
            F.sum("no2").alias("no2_total"),
            when(count("pm10") >= MIN_VALID_DAY_HOURS, avg("pm10")).alias("pm10"),
        )
    )
    return daily.groupBy("site_id", year("day").alias("year")).agg(
        F.sum("no2_hours").alias("no2_hours"),
        F.sum("no2_hours_over").alias("no2_hours_over"),
        try_divide(F.sum("no2_total"), F.sum("no2_hours")).alias("annual_no2"),
        count("pm10").alias("pm10_days"),
        count_if(col("pm10") > pm10_limit).alias("pm10_days_over"),
    )


def reporting_gaps(readings: DataFrame) -> DataFrame:
    """Find runs of clock hours with no readings between each site's first and last reported hours."""
    reported_hours = (
        _hourly_coverage_bitmasks(readings)
        .repartition("site_id")
        .selectExpr("*", "explode(sequence(0, 23)) AS hour_of_day")
        .filter("bit_get(reported, hour_of_day) = 1")
        .selectExpr("site_id", "unix_date(day) * 24L + hour_of_day AS hour")
    )
    return (
        reported_hours.withColumn("next_hour", lead("hour").over(site_hour_window()))
        .filter("next_hour > hour + 1")
        .select(
            "site_id",
            hour_start(col("hour") + 1).alias("gap_start"),
            hour_start(col("next_hour")).alias("gap_end"),
            expr("next_hour - hour - 1 AS missing_hours"),
        )
    )


def monthly_data_capture(readings: DataFrame, measure: str = "no2") -> DataFrame:
    """Compute each site's hourly coverage for every month from its first reported month to its last."""
    next_month = lead("month").over(Window.partitionBy("site_id").orderBy("month"))
    missing_months = coalesce(
        months_between(next_month, "month").cast("int") - 1, lit(0)
    )
    monthly_coverage = (
        _hourly_coverage_bitmasks(readings, [measure])
        .groupBy("site_id", truncate_to_month("day").alias("month"))
        .agg(
            F.sum(bit_count("reported")).alias("reported"),
            F.sum(bit_count(measure)).alias("measured"),
        )
        .withColumn("silent_months", missing_months)
        .selectExpr("*", "explode(sequence(0, silent_months)) AS ahead")
        .selectExpr(
            "site_id",
            "add_months(month, ahead) AS month_start",
            "day(last_day(add_months(month, ahead))) * 24L AS expected_hours",
            "if(ahead = 0, reported, 0) AS reported_hours",
            f"if(ahead = 0, measured, 0) AS {measure}_hours",
        )
    )
    return monthly_coverage.selectExpr(
        "*", f"{measure}_hours / expected_hours AS {measure}_capture"
    )


def _hourly_coverage_bitmasks(
    readings: DataFrame, measures: Sequence[str] = ()
) -> DataFrame:
    """Build bitmasks per site and day: hours with any reading (``reported``) and with a finite value per measure."""
    hour_bit = expr("shiftleft(1, hour(date_time))")
    return (
        readings.filter(all_not_null("date_time"))
        .groupBy("site_id", truncate_to_day("date_time").alias("day"))
        .agg(
            bit_or(hour_bit).alias("reported"),
            *[
                bit_or(when(is_finite(name), hour_bit).otherwise(0)).alias(name)
                for name in measures
            ],
        )
    )
