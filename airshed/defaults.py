"""Default settings for the study. Most can be overridden through job and report parameters."""

# Study period in UTC, inclusive at both ends. It ends at 00:00 on 22 October.
CROP_START = "2015-01-01 00:00:00"
CROP_END = "2023-10-22 00:00:00"

# Defaults for the standard reports. The hour is the morning traffic peak, in UTC.
REPORT_YEAR = 2022
RUSH_HOUR = 8
DEFAULT_STATION = "Orrowmere Gate"
PARTICULATE_MEASURES = ("pm2_5", "vpm2_5")
NITROGEN_OXIDES = ("nox", "no2", "no")

# Constituency boundary editions, and the effective date of the revised edition.
INITIAL_BOUNDARY_EDITION = 2010
REVISED_BOUNDARY_EDITION = 2024
REVISED_BOUNDARY_VALID_FROM = "2024-06-01"

# The sensor network's local time zone, which road traffic patterns follow.
LOCAL_TIMEZONE = "Europe/London"

# A daily mean is valid only if at least 75% of the day's hours have a value.
MIN_VALID_DAY_HOURS = 18

# A message is late if it arrives more than this long after its event time.
LATE_AFTER_SECONDS = 7_200

# Train/test cutoff: models are trained on readings before this date and evaluated on the rest.
TRAINING_END = "2023-01-01"
