"""Sensor fault detection: impossible values, duplicates, stuck values and spikes."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    hour,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from airshed.functions.values import is_finite, nan_to_null, all_not_null
from airshed.operators.constraints import repeated_keys
from airshed.operators.joins import join_dimension
from airshed.operators.quantiles import compute_median_deviations
from airshed.operators.runs import collapse_runs
from airshed.schemas import MEASURES
from airshed.workspace import materialize

# Physical consistency rules: name -> (required measures, violation predicate).
CONSISTENCY_RULES = {
    "no2_above_nox": (("no2", "nox"), "no2 > nox"),
    "pm2_5_above_pm10": (("pm2_5", "pm10"), "pm2_5 > pm10"),
    "negative_no2": (("no2",), "no2 < 0"),
    "rh_out_of_range": (("rh",), "rh < 0 OR rh > 100"),
}

_SITE_HOUR_KEY = ["site_id", "hour"]
_SPIKE_DEVIATIONS = 8.0
_SPIKE_MIN_VALUES = 10


def breaks_rule(rule: str) -> Column:
    """Return a predicate matching readings that have finite values for a consistency rule and violate it."""
    measures, violation = CONSISTENCY_RULES[rule]
    return reduce(and_, map(is_finite, measures), expr(violation))


def count_consistency_violations(readings: DataFrame) -> DataFrame:
    """Count the checked and violating readings per site and rule, with the latest violation timestamp."""
    rule_aggregates = []
    for rule, (measures, _) in CONSISTENCY_RULES.items():
        all_finite = reduce(and_, map(is_finite, measures))
        is_violation = breaks_rule(rule)
        rule_aggregates.append(
            struct(
                lit(rule).alias("rule"),
                count_if(all_finite).alias("checked_rows"),
                count_if(is_violation).alias("bad_rows"),
                F.max(when(is_violation, col("date_time"))).alias("last_bad_time"),
            )
        )
    per_site = readings.groupBy("site_id").agg(
        array(*rule_aggregates).alias("verdicts")
    )
    return per_site.select("site_id", inline("verdicts")).filter("checked_rows > 0")


def deduplicate_site_times(readings: DataFrame) -> DataFrame:
    """Deduplicate by site and timestamp, keeping the row with the highest id and flagging conflicting duplicates.

    Duplicates are detected on the two key columns alone, so only the few affected rows are sorted and compared.
    """
    key_columns = ["site_id", "date_time"]
    timestamped = readings.filter(all_not_null("date_time")).select(
        *key_columns, "reading_id", *nan_to_null(MEASURES)
    )
    duplicate_keys = materialize(
        repeated_keys(timestamped, key_columns).select(*key_columns), "repeated_times"
    )
    duplicate_rows, unique_rows = (
        join_dimension(timestamped, duplicate_keys, key_columns, how)
        for how in ("left_semi", "left_anti")
    )
    deduplicated = (
        duplicate_rows.withColumn("values", struct(*MEASURES))
        .groupBy(*key_columns)
        .agg(
            F.max("reading_id").alias("reading_id"),
            count("*").alias("copy_count"),
            (F.min("values") != F.max("values")).alias("conflicting"),
            max_by("values", "reading_id").alias("kept"),
        )
        .select(*key_columns, "reading_id", "copy_count", "conflicting", "kept.*")
    )
    return deduplicated.unionByName(
        unique_rows.selectExpr("*", "1L AS copy_count", "false AS conflicting")
    )


def find_stuck_runs(
    readings: DataFrame,
    measure: str = "no2",
    min_readings: int = 6,
    tasks: int | None = None,
) -> DataFrame:
    """Find runs of consecutive identical values at each site, with at most an hour between readings."""

    def continues_run(previous: Column, current: Column) -> Column:
        within_max_gap = current["date_time"] - previous["date_time"] <= expr(
            "INTERVAL 1 HOUR"
        )
        return (current[measure] == previous[measure]) & within_max_gap

    series = readings.filter(all_not_null("date_time") & is_finite(measure))
    runs = collapse_runs(
        series,
        ["site_id"],
        "date_time",
        [measure],
        continues_run,
        min_readings,
        tie_break="reading_id",
        tasks=tasks,
    )
    return runs.selectExpr(
        "site_id",
        "first.date_time AS run_start",
        "last.date_time AS run_end",
        "row_count AS reading_count",
        f"first.{measure}",
    )


def find_spikes(
    readings: DataFrame,
    measure: str = "no2",
    mad_threshold: float = _SPIKE_DEVIATIONS,
    min_values: int = _SPIKE_MIN_VALUES,
    usual: DataFrame | None = None,
) -> DataFrame:
    """Find readings that are outliers for their site and UTC hour of day.

    A spike differs from its group's median by more than ``mad_threshold`` times the median absolute
    deviation (MAD), which is robust to outliers. To check a subset of a larger table, pass the full table's
    baseline as ``usual``: the ``median`` and ``mad`` of each ``site_id`` and ``hour`` that has spikes.
    """
    values = _values_by_hour(readings, measure)
    if usual is None:
        usual = compute_median_deviations(values, _SITE_HOUR_KEY, measure).filter(
            _has_spikes(mad_threshold, min_values)
        )
    return (
        join_dimension(
            values,
            usual.select(*_SITE_HOUR_KEY, "median", "mad"),
            _SITE_HOUR_KEY,
            few_match=True,
        )
        .filter(F.abs(col(measure) - col("median")) > mad_threshold * col("mad"))
        .select("reading_id", "site_id", "date_time", measure, "median", "mad")
        .withColumnsRenamed({"median": f"median_{measure}", "mad": f"mad_{measure}"})
    )


def find_spike_values(
    readings: DataFrame,
    measure: str = "no2",
    mad_threshold: float = _SPIKE_DEVIATIONS,
    min_values: int = _SPIKE_MIN_VALUES,
) -> DataFrame:
    """Return the distinct spike values per ``site_id`` and ``hour``, with the group's ``median`` and ``mad``.

    These are computed in the same pass as the medians; ``find_spikes`` needs another pass to list the readings.
    """
    values = _values_by_hour(readings, measure)
    outliers = compute_median_deviations(
        values, _SITE_HOUR_KEY, measure, outliers_beyond=mad_threshold
    )
    value = col("outlier").cast(values.schema[measure].dataType).alias(measure)
    return outliers.filter(_has_spikes(mad_threshold, min_values)).select(
        *_SITE_HOUR_KEY, value, "median", "mad"
    )


def _values_by_hour(readings: DataFrame, measure: str) -> DataFrame:
    valid_readings = readings.filter(all_not_null("date_time") & is_finite(measure))
    return valid_readings.select(
        "reading_id", "site_id", "date_time", measure, hour("date_time").alias("hour")
    )


def _has_spikes(mad_threshold: float, min_values: int) -> Column:
    return expr(
        f"value_count >= {min_values} AND mad > 0 AND farthest > {mad_threshold}D * mad"
    )
