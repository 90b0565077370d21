"""Airshed: Spark pipelines for cleaning, loading, validating and reporting on air-quality sensor data."""

__version__ = "0.1.0"
