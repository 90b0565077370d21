"""PM2.5 imputation for readings where only PM10 was measured."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from airshed.defaults import TRAINING_END
from airshed.functions.times import truncate_to_day, utc_literal
from airshed.functions.values import clamp, finite, is_finite, all_not_null
from airshed.models.features import from_log_level, to_log_level, encode_seasonality
from airshed.operators.joins import join_dimension
from airshed.operators.regression import fit_ridge, linear_prediction
from airshed.workspace import materialize

# Number of readings at which a site's bias correction is shrunk by half.
_SHRINKAGE_PRIOR_READINGS = 50
# Keeps estimates finite for any input; no 32-bit float has a larger logarithm.
_MAX_LEVEL = 89.0


def impute_pm2_5_from_pm10(
    readings: DataFrame, training_end: str = TRAINING_END
) -> DataFrame:
    """Return ``estimated_pm2_5`` for each reading outside the training set that has a timestamp and PM10.

    Trains on readings before ``training_end`` that have both measures: a network-wide regression on PM10,
    humidity and season, plus a per-site bias correction. The estimate is null only without training data.
    """
    features = {
        "coarse": to_log_level(col("pm10")),
        "damp": coalesce(clamp(finite("rh"), 0.0, 100.0) / 25 - 3, lit(0.0)),
        **encode_seasonality(truncate_to_day("date_time")),
    }
    passthrough_cols = ["reading_id", "site_id", "date_time", "pm10"]
    examples = (
        readings.filter(all_not_null("date_time") & is_finite("pm10"))
        .withColumns({**features, "observed_pm2_5": finite("pm2_5")})
        .select(*passthrough_cols, "observed_pm2_5", *features)
    )
    is_training = (col("date_time") < utc_literal(training_end)) & isnotnull(
        "observed_pm2_5"
    )
    training_df = examples.filter(is_training).withColumn(
        "fine", to_log_level(col("observed_pm2_5"))
    )

    weights = materialize(
        fit_ridge(training_df, [], list(features), "fine", penalty=0.01), "dust_model"
    ).scalar()
    prediction = linear_prediction(list(features))
    corrections = (
        training_df.withColumn("weights", weights)
        .groupBy("site_id")
        .agg(
            (
                F.sum(col("fine") - prediction)
                / (count("*") + _SHRINKAGE_PRIOR_READINGS)
            ).alias("correction")
        )
    )
    estimate = from_log_level(
        clamp(prediction + coalesce("correction", lit(0.0)), 0.0, _MAX_LEVEL)
    )
    return (
        join_dimension(examples.filter(~is_training), corrections, ["site_id"], "left")
        .withColumn("weights", weights)
        .select(*passthrough_cols, "observed_pm2_5", estimate.alias("estimated_pm2_5"))
    )
