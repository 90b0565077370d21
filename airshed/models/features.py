"""Log transforms and calendar features shared by the models."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, dayofyear, exp, log, sin, when

# Added before taking logarithms, so that noise around zero doesn't turn into huge ratios.
_LOG_OFFSET = 2.0


def to_log_level(value: Column) -> Column:
    """Log-transform a concentration, treating negative values as 0."""
    return log(when(value < 0, 0.0).otherwise(value) + _LOG_OFFSET)


def from_log_level(level: Column) -> Column:
    """Invert ``to_log_level``, clamping negative concentrations to 0."""
    value = exp(level) - _LOG_OFFSET
    return when(value < 0, 0.0).otherwise(value)


def encode_seasonality(day: Column) -> dict[str, Column]:
    """Encode the day of year as cyclical sine and cosine features."""
    angle = dayofyear(day) * (2 * math.pi / 365.25)
    return {"season_sin": sin(angle), "season_cos": cos(angle)}
