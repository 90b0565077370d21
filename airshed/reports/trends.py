"""Long-term trends from monthly site means (at most twelve rows per site and year)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, count, expr, inline, struct

from airshed.functions.times import to_epoch_month, truncate_to_month
from airshed.functions.values import is_finite, all_not_null
from airshed.workspace import materialize


def monthly_values(readings: DataFrame, measure: str) -> DataFrame:
    """Average a measure's finite values per ``site_id`` and ``month_start``, as ``value``."""
    return (
        readings.filter(all_not_null("date_time") & is_finite(measure))
        .groupBy("site_id", truncate_to_month("date_time").alias("month_start"))
        .agg(avg(measure).alias("value"))
    )


def site_trends(
    readings: DataFrame, measure: str = "no2", min_months: int = 6
) -> DataFrame:
    """Estimate each site's change per year with the Theil-Sen estimator, which is robust to outlier months.

    The estimate is the median slope over all pairs of the site's months. It is computed on one array of
    monthly values per site, so the slopes are never exploded into rows or shuffled.
    """
    slopes_expr = """sort_array(flatten(transform(months, (later, index) ->
        transform(slice(months, 1, index),
                  earlier -> (later.value - earlier.value) / (later.number - earlier.number) * 12))))"""
    median_expr = "(slopes[(size(slopes) - 1) DIV 2] + slopes[size(slopes) DIV 2]) / 2"
    return (
        monthly_values(readings, measure)
        .groupBy("site_id")
        .agg(
            count("*").alias("month_count"),
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            collect_list(
                struct(to_epoch_month("month_start").alias("number"), "value")
            ).alias("months"),
        )
        .filter(col("month_count") >= max(min_months, 2))
        .withColumn("slopes", expr(slopes_expr))
        .selectExpr(
            "site_id",
            "month_count",
            "first_month",
            "last_month",
            f"{median_expr} AS slope_per_year",
        )
    )


def network_trend_index(
    readings: DataFrame, measure: str = "no2", iterations: int = 10
) -> DataFrame:
    """Estimate a network-wide monthly level, adjusted for sites joining and leaving.

    Each monthly site mean is modelled as the month's level plus the site's offset. Both are fitted by
    alternating least squares, starting from the unadjusted monthly means. A site's months are stored in
    one row and there is one level per calendar month, so an iteration shuffles only monthly sums.
    """
    month_struct = struct(
        "month_start", to_epoch_month("month_start").alias("number"), "value"
    )
    site_months = (
        monthly_values(readings, measure)
        .groupBy("site_id")
        .agg(collect_list(month_struct).alias("cells"))
    )
    site_months = materialize(site_months, "site_months")

    def aggregate_by_month(offset_expr: str) -> DataFrame:
        exploded = site_months.selectExpr(f"{offset_expr} AS offset", "cells").select(
            "offset", inline("cells")
        )
        return exploded.groupBy("month_start", "number").agg(
            count("*").alias("site_count"),
            avg("value").alias(f"plain_{measure}"),
            avg(col("value") - col("offset")).alias(f"adjusted_{measure}"),
        )

    offset_expr = "0D"
    for _ in range(iterations - 1):
        levels = dict(
            aggregate_by_month(offset_expr)
            .select("number", f"adjusted_{measure}")
            .collect()
        ) or {0: 0.0}
        levels_csv = ",".join(
            str(levels.get(epoch_month, 0))
            for epoch_month in range(min(levels), max(levels) + 1)
        )
        level_expr = f"CAST(split('{levels_csv}', ',') AS array<double>)[cell.number - ({min(levels)})]"
        offset_expr = f"aggregate(cells, 0D, (total, cell) -> total + cell.value - {level_expr}) / size(cells)"
    return aggregate_by_month(offset_expr).drop("number")
