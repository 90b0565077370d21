"""Hour-ahead and day-ahead NO2 forecasts. Features use only past readings to avoid data leakage."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    convert_timezone,
    count,
    expr,
    hour,
    lag,
    lit,
    unix_date,
    weekday,
    when,
)

from airshed.defaults import LOCAL_TIMEZONE, TRAINING_END, MIN_VALID_DAY_HOURS
from airshed.functions.times import epoch_hour_to_date, hour_start, utc_literal
from airshed.functions.values import clamp
from airshed.models.features import from_log_level, to_log_level, encode_seasonality
from airshed.operators.regression import fit_ridge, linear_prediction
from airshed.reports.hourly import hourly_values, site_hour_window
from airshed.workspace import materialize

# Largest plausible hourly change on the log scale. Larger jumps are usually sensor glitches.
_MAX_STEP = 0.8

_HOURLY_FEATURES = ("last_step", "above_usual", "own_step", "own_level")
_DAILY_FEATURES = (
    "yesterday",
    "last_evening",
    "last_week",
    "weekend",
    "weekend_before",
    "season_sin",
    "season_cos",
)


def forecast_next_hour(
    readings: DataFrame,
    training_end: str = TRAINING_END,
    timezone: str = LOCAL_TIMEZONE,
) -> DataFrame:
    """Forecast each site's NO2 one hour ahead, from ``training_end`` onwards.

    Fits one linear model per local hour, separately for weekdays and weekends. Each predicts the hourly
    change from the previous change, the deviation from the site's running mean, and the site's historical
    averages for that hour. Hours without a trained model fall back to the previous hour's value.
    """
    examples = materialize(
        _build_hourly_examples(readings, timezone), "hourly_examples"
    )
    is_training = col("hour_start") < utc_literal(training_end)
    # Safe to broadcast: at most 48 rows.
    models = fit_ridge(
        examples.filter(is_training), ["slot"], _HOURLY_FEATURES, "step", penalty=0.5
    )
    predicted_step = clamp(linear_prediction(_HOURLY_FEATURES), -_MAX_STEP, _MAX_STEP)
    predicted_no2 = coalesce(
        from_log_level(col("base") + predicted_step), "previous_no2"
    )
    return (
        examples.filter(~is_training)
        .join(broadcast(models), "slot", "left")
        .select(
            "site_id",
            "hour_start",
            "actual_no2",
            "previous_no2",
            predicted_no2.alias("predicted_no2"),
        )
    )


def _build_hourly_examples(readings: DataFrame, timezone: str) -> DataFrame:
    """Build the features and ``step`` target for each hour whose preceding hour has data.

    ``step`` is the change from ``base``: the lag-1 level, or the lag-2 level if lag 1 was a glitch.
    """

    def clamp_delta(delta: Column) -> Column:
        return clamp(coalesce(delta, lit(0.0)), -_MAX_STEP, _MAX_STEP)

    lag_1, lag_2, lag_3 = (col(f"level_{offset}") for offset in (1, 2, 3))
    was_glitch = (F.abs(lag_1 - lag_2) > _MAX_STEP) & (F.abs(lag_1 - lag_3) > _MAX_STEP)
    local_time = convert_timezone(lit("UTC"), lit(timezone), "hour_start")
    slot = hour(local_time) + when(weekday(local_time) >= 5, 24).otherwise(0)
    slot_history_window = (
        Window.partitionBy("site_id", "slot")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def smoothed_slot_mean(name: str) -> Column:
        return coalesce(
            F.sum(name).over(slot_history_window)
            / (count(name).over(slot_history_window) + 2),
            lit(0.0),
        )

    return (
        hourly_values(readings, "no2")
        .withColumns(
            {"level": to_log_level(col("no2")), "hour_start": hour_start(col("hour"))}
        )
        .withColumns(
            {
                "previous_hour": lag("hour").over(site_hour_window()),
                "previous_no2": lag("no2").over(site_hour_window()),
                "usual": avg("level").over(
                    site_hour_window().rowsBetween(Window.unboundedPreceding, -1)
                ),
                **{
                    f"level_{offset}": lag("level", offset).over(site_hour_window())
                    for offset in (1, 2, 3)
                },
            }
        )
        .filter("previous_hour = hour - 1")
        .withColumns({"base": when(was_glitch, lag_2).otherwise(lag_1), "slot": slot})
        .withColumns(
            {
                "step": clamp_delta(col("level") - col("base")),
                "last_step": clamp_delta(col("base") - lag_2),
                "above_usual": clamp_delta(col("base") - col("usual")),
            }
        )
        .withColumns(
            {
                "own_step": smoothed_slot_mean("step"),
                "own_level": smoothed_slot_mean("above_usual"),
                "actual_no2": col("no2"),
            }
        )
        .select(
            "site_id",
            "hour_start",
            "actual_no2",
            "previous_no2",
            "slot",
            "base",
            "step",
            *_HOURLY_FEATURES,
        )
    )


def predict_exceedance_days(
    readings: DataFrame, limit: float = 40.0, training_end: str = TRAINING_END
) -> DataFrame:
    """Predict, as of the start of each day, the probability that a site's mean NO2 exceeds ``limit``.

    Uses logistic regression on the previous day, its final hours, the previous week and calendar features.
    Scores valid days from ``training_end`` onwards that follow a valid day. If the training data doesn't
    contain both classes, every probability is 0.5.
    """
    examples = materialize(_build_daily_examples(readings, limit), "daily_examples")
    examples = examples.withColumn("features", array_to_vector(array(*_DAILY_FEATURES)))
    is_training = col("day") < lit(training_end).cast("date")
    training_df = examples.filter(is_training)
    scoring_df = examples.filter(~is_training)
    probability = lit(0.5)
    if training_df.select("is_high").distinct().count() == 2:
        estimator = LogisticRegression(regParam=1e-4, maxIter=30, tol=1e-4)
        scoring_df = estimator.fit(
            training_df.withColumn("label", col("is_high").cast("double"))
        ).transform(scoring_df)
        probability = vector_to_array(col("probability"))[1]
    return scoring_df.select(
        "site_id", "day", "is_high", probability.alias("high_probability")
    )


def _build_daily_examples(readings: DataFrame, limit: float) -> DataFrame:
    """Build the features and ``is_high`` label for each valid day that follows a valid day."""
    site_day_window = Window.partitionBy("site_id").orderBy(unix_date("day"))
    day = col("day")
    # Exponential weighting: each hour has twice the weight of the previous one.
    recency_weight = expr("pow(2, pmod(hour, 24))")
    return (
        hourly_values(readings, "no2")
        .withColumn("level", to_log_level(col("no2")))
        .groupBy("site_id", epoch_hour_to_date(col("hour")).alias("day"))
        .agg(
            count("*").alias("hours"),
            (avg("no2") > limit).alias("is_high"),
            avg("level").alias("level"),
            (F.sum(col("level") * recency_weight) / F.sum(recency_weight)).alias(
                "evening"
            ),
        )
        .filter(col("hours") >= MIN_VALID_DAY_HOURS)
        .withColumns(
            {
                "day_before": lag("day").over(site_day_window),
                "yesterday": lag("level").over(site_day_window),
                "last_evening": lag("evening").over(site_day_window),
                "last_week": avg("level").over(site_day_window.rangeBetween(-7, -1)),
                "weekend": (weekday(day) >= 5).cast("double"),
                "weekend_before": (weekday(day - 1) >= 5).cast("double"),
                **encode_seasonality(day),
            }
        )
        .filter("day_before = day - 1")
        .select("site_id", "day", "is_high", *_DAILY_FEATURES)
    )
