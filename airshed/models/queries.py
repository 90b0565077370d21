"""Entry points that train and apply each model with default settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from airshed.models import faults, forecasts, imputation, site_types, weather
from airshed.sources.parquet import read_table, read_tables


def forecast_next_hour_no2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's hour-ahead NO2 forecast alongside the observed value."""
    return forecasts.forecast_next_hour(read_table(spark, data_dir, "readings"))


def predict_high_no2_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a site's daily mean NO2 exceeds 40, for day-ahead warnings."""
    return forecasts.predict_exceedance_days(read_table(spark, data_dir, "readings"))


def impute_pm2_5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute PM2.5 from PM10 so that the particulate reports can cover more stations."""
    return imputation.impute_pm2_5_from_pm10(read_table(spark, data_dir, "readings"))


def cluster_daily_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites into four types by their daily NO2 profile."""
    return site_types.cluster_sites(read_table(spark, data_dir, "readings"))


def weather_normalised_no2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's monthly NO2, normalised for weather and season."""
    return weather.normalise_for_weather(read_table(spark, data_dir, "readings"))


def detect_sensor_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods when a sensor deviates from its site's other measures or from its neighbours."""
    return faults.find_sensor_faults(
        *read_tables(spark, data_dir, "readings", "stations")
    )
