"""Weather and seasonal normalisation of NO2, to show the underlying emissions trend."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    month,
)

from airshed.functions.times import truncate_to_day, truncate_to_month
from airshed.functions.values import clamp, all_not_null
from airshed.models.features import from_log_level, to_log_level, encode_seasonality
from airshed.operators.aggregates import finite_means
from airshed.operators.regression import fit_ridge, linear_effect
from airshed.workspace import materialize

# Typical daily deviation from the seasonal normal, in degrees Celsius, percent and hectopascals.
WEATHER_SCALES = {"temperature": 3.0, "rh": 10.0, "pressure": 10.0}

_MAX_DEPARTURE = 5.0
# Approximate number of days at which a site's own weather coefficients are shrunk by half.
_SHRINKAGE_PRIOR_DAYS = 30.0


def normalise_for_weather(readings: DataFrame) -> DataFrame:
    """Return mean daily NO2 per site and month, both observed and normalised for weather and season.

    A network-wide regression models the deviation of daily NO2 from its site mean using seasonal and
    weather features. A second regression on the residuals adjusts the weather coefficients per site.
    ``season_effect`` and ``weather_effect`` add up to ``observed_no2`` minus ``normalised_no2``.

    Missing weather is imputed with that day's mean across the sites that recorded it. Of ``day_count``,
    ``weather_days`` have some weather measured on site, ``borrowed_days`` have only imputed weather, and
    the rest have none and are assumed to have normal weather.
    """
    weather_cols = list(WEATHER_SCALES)
    season_cols = list(encode_seasonality(col("day")))
    feature_cols = [*weather_cols, *season_cols]
    site_days = _aggregate_site_days(readings)

    site_window = Window.partitionBy("site_id")
    demeaned = site_days.select(
        *[
            (col(name) - avg(name).over(site_window)).alias(name)
            for name in ["level", *feature_cols]
        ]
    )
    network_model = materialize(
        fit_ridge(demeaned, [], feature_cols, "level", penalty=1.0), "weather_model"
    )
    with_residuals = site_days.withColumn("network", network_model.scalar()).withColumn(
        "unexplained", col("level") - linear_effect(feature_cols, "network")
    )
    site_models = fit_ridge(
        with_residuals, ["site_id"], weather_cols, "unexplained", _SHRINKAGE_PRIOR_DAYS
    )
    weather_adjusted = (
        col("level")
        - linear_effect(weather_cols, "network")
        - linear_effect(weather_cols)
    )
    normalised = col("unexplained") - linear_effect(weather_cols)
    return (
        with_residuals.join(site_models, "site_id")
        .groupBy("site_id", truncate_to_month("day").alias("month_start"))
        .agg(
            count("*").alias("day_count"),
            count_if("has_weather").alias("weather_days"),
            count_if("borrows_weather").alias("borrowed_days"),
            avg("no2").alias("observed_no2"),
            avg(from_log_level(weather_adjusted) - from_log_level(normalised)).alias(
                "season_effect"
            ),
            avg(from_log_level(col("level")) - from_log_level(weather_adjusted)).alias(
                "weather_effect"
            ),
        )
        .selectExpr(
            "*", "observed_no2 - season_effect - weather_effect AS normalised_no2"
        )
    )


def _aggregate_site_days(readings: DataFrame) -> DataFrame:
    """Compute each site's daily NO2 and weather anomalies relative to the network's calendar-month normals.

    Uses a daily grain because an hourly model would confound afternoon warmth with afternoon traffic.
    """
    daily_means = (
        readings.filter(all_not_null("date_time"))
        .groupBy("site_id", truncate_to_day("date_time").alias("day"))
        .agg(*finite_means(["no2", *WEATHER_SCALES]))
    )
    site_days = materialize(daily_means, "site_days").withColumn("month", month("day"))
    # Both lookups are safe to broadcast: one row per calendar month and one row per day.
    monthly_normals = site_days.groupBy("month").agg(
        *[avg(name).alias(f"normal_{name}") for name in WEATHER_SCALES]
    )
    anomaly_cols = {
        name: clamp(
            (col(name) - col(f"normal_{name}")) / scale, -_MAX_DEPARTURE, _MAX_DEPARTURE
        )
        for name, scale in WEATHER_SCALES.items()
    }
    site_anomalies = site_days.join(broadcast(monthly_normals), "month").withColumns(
        anomaly_cols
    )
    network_anomalies = site_anomalies.groupBy("day").agg(
        *[avg(name).alias(f"shared_{name}") for name in WEATHER_SCALES]
    )
    has_weather = coalesce(*WEATHER_SCALES).isNotNull()
    derived_cols = {
        "level": to_log_level(col("no2")),
        "has_weather": has_weather,
        "borrows_weather": ~has_weather
        & coalesce(*network_anomalies.columns[1:]).isNotNull(),
        **{name: coalesce(name, f"shared_{name}", lit(0.0)) for name in WEATHER_SCALES},
        **encode_seasonality(col("day")),
    }
    with_no2 = site_anomalies.filter(all_not_null("no2")).join(
        broadcast(network_anomalies), "day"
    )
    return with_no2.withColumns(derived_cols).select(
        "site_id", "day", "no2", *derived_cols
    )
