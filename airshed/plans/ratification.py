"""Publish validated readings with an audit trail of removed rows and values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    hour,
    inline,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from airshed.functions.times import to_epoch_day, truncate_to_day, to_epoch_month
from airshed.functions.values import finite, is_finite, all_not_null
from airshed.operators.joins import flag_by_keys, join_dimension, split_by_keys
from airshed.operators.reshape import union_by_name
from airshed.operators.sizing import size_based_task_count
from airshed.plans.reading_store import (
    get_rejected_messages,
    get_latest_messages,
    exclude_readings,
)
from airshed.quality.sensors import (
    CONSISTENCY_RULES,
    breaks_rule,
    find_spike_values,
    find_spikes,
    find_stuck_runs,
)
from airshed.schemas import MEASURES
from airshed.session import run_concurrently
from airshed.sources.parquet import write_parquet
from airshed.sources.published import PublishedTable
from airshed.workspace import materialize, materialize_revised

_SITE_TIME_KEY = ["site_id", "date_time"]
_ID_COLUMNS = ["reading_id", *_SITE_TIME_KEY]
# Join key for matching a reading to a stuck run or a spike.
_FAULT_KEY = ["site_id", "day", "no2"]
# Maps each quality rule to the measures set to null when it fails.
_NULLED_MEASURES_BY_RULE = {
    rule: measures for rule, (measures, _) in CONSISTENCY_RULES.items()
} | {"stuck": ["no2"], "spike": ["no2"]}
_FLAGS = {
    "is_impossible": " OR ".join(CONSISTENCY_RULES),
    "is_stuck": "stuck",
    "is_spike": "spike",
}


def ratify(readings: DataFrame, messages: DataFrame, output: str) -> DataFrame:
    """Apply corrections, deduplicate by site and timestamp, and null out values that fail a quality check.

    Atomically replaces the published table ``<output>/readings`` and reads it back. The sibling audit
    tables ``invalid_messages``, ``dropped`` and ``blanked`` record each removal with its ``reason``.
    """
    spark = readings.sparkSession
    latest_messages = materialize(
        get_latest_messages(messages).drop("message_id"), "winners"
    )
    tasks = size_based_task_count(readings) + size_based_task_count(latest_messages)
    corrected_ids = (
        readings.select("reading_id")
        .repartition(tasks, "reading_id")
        .join(latest_messages, "reading_id", "left_semi")
    )
    merged = exclude_readings(
        readings, materialize(corrected_ids, "corrected")
    ).unionByName(latest_messages)
    series = _extract_no2_series(merged, tasks)
    duplicate_keys = series.filter("repeated").select(*_SITE_TIME_KEY, "kept_id")
    runs, outliers = _detect_faults(series.filter("NOT repeated"), tasks)

    table = PublishedTable(spark, f"{output}/readings")
    staged_valid, suspect = table.write_ahead(
        _build_draft_edition(merged, duplicate_keys, runs, outliers),
        hold_back="in_doubt",
    )
    classified = materialize(
        _with_drop_reason(suspect.drop(*_FLAGS), duplicate_keys), "sifted"
    )
    dropped = classified.filter(all_not_null("reason"))
    remaining = classified.filter("reason IS NULL").select(*_ID_COLUMNS, *MEASURES)
    spikes = find_spikes(remaining, usual=outliers.drop("no2").distinct())
    spikes = materialize(_with_day(spikes).select("reading_id", *_FAULT_KEY), "spikes")
    flagged = materialize(_with_quality_flags(remaining, runs, spikes), "judged")

    audit_entries = [
        when(
            col(rule),
            expr(f"struct('{name}' AS measure, {name} AS value, '{rule}' AS reason)"),
        )
        for rule, measures in _NULLED_MEASURES_BY_RULE.items()
        for name in measures
    ]
    nulled_values = flagged.select(
        *_ID_COLUMNS, inline(array_compact(array(*audit_entries)))
    )
    run_concurrently(
        spark,
        lambda: write_parquet(
            get_rejected_messages(messages), f"{output}/invalid_messages"
        ),
        lambda: write_parquet(dropped, f"{output}/dropped"),
        lambda: write_parquet(nulled_values, f"{output}/blanked"),
    )

    flag_cols = [expr(condition).alias(flag) for flag, condition in _FLAGS.items()]
    failure_exprs = {
        name: " OR ".join(
            rule
            for rule in _NULLED_MEASURES_BY_RULE
            if name in _NULLED_MEASURES_BY_RULE[rule]
        )
        or "false"
        for name in MEASURES
    }
    measure_cols = [
        when(~expr(failure_exprs[name]), finite(name)).alias(name) for name in MEASURES
    ]
    table.replace(
        flagged.select(*_ID_COLUMNS, *flag_cols, *measure_cols),
        written_ahead=staged_valid,
    )
    return table.read()


def _extract_no2_series(readings: DataFrame, tasks: int) -> DataFrame:
    """Extract the deduplicated NO2 series for fault detection, and the duplicate keys, in one pass.

    Stored separately as ``repeated`` is one row per duplicated site and timestamp, with its ``kept_id``.
    Readings are partitioned by site, month and hour of day. This spreads a skewed site over many tasks
    while co-locating the values that contribute to the same median.
    """
    partition_exprs = [to_epoch_month("date_time"), hour("date_time")]
    partitioned = (
        readings.filter(all_not_null("date_time"))
        .select(*_ID_COLUMNS, "no2")
        .repartition(tasks, "site_id", *partition_exprs)
    )
    series = (
        partitioned.withColumn(
            "kept_id",
            F.max("reading_id").over(
                Window.partitionBy(*_SITE_TIME_KEY, *partition_exprs)
            ),
        )
        .withColumn(
            "kept_id",
            expr("if(site_id IS NOT NULL AND reading_id < kept_id, kept_id, NULL)"),
        )
        .withColumn("repeated", all_not_null("kept_id"))
        .filter(col("repeated") | is_finite("no2"))
    )
    return materialize_revised(
        series,
        "repeated",
        lambda duplicates: duplicates.dropDuplicates(_SITE_TIME_KEY),
        "no2_series",
    )


def _detect_faults(series: DataFrame, tasks: int) -> tuple[DataFrame, DataFrame]:
    """Return the stuck ``runs`` per ``_FAULT_KEY`` and the result of ``find_spike_values``."""
    # After deduplication the IDs aren't needed as tie-breakers, so only shuffle whether each one is null.
    runs = find_stuck_runs(
        series.withColumn("reading_id", when(all_not_null("reading_id"), 0)),
        tasks=tasks,
    )
    days = explode(
        sequence(truncate_to_day("run_start"), truncate_to_day("run_end"))
    ).alias("day")
    runs_by_day = runs.select(
        "site_id", "no2", days, struct("run_start", "run_end").alias("run")
    ).groupBy(*_FAULT_KEY)
    return (
        materialize(runs_by_day.agg(collect_list("run").alias("runs")), "stuck_runs"),
        materialize(find_spike_values(series), "spike_values"),
    )


def _fault_keys(runs: DataFrame, spikes: DataFrame) -> DataFrame:
    return runs.select(*_FAULT_KEY).union(spikes.select(*_FAULT_KEY))


def _with_day(readings: DataFrame) -> DataFrame:
    return readings.withColumn("day", truncate_to_day("date_time"))


def _build_draft_edition(
    readings: DataFrame, duplicate_keys: DataFrame, runs: DataFrame, outliers: DataFrame
) -> DataFrame:
    """Convert readings to final output rows, flagging suspect ones ``in_doubt`` with their values unchanged.

    A reading is suspect if it has a null timestamp, violates a rule, or may be a duplicate, stuck or a spike.
    """
    flagged = flag_by_keys(readings, duplicate_keys, *_SITE_TIME_KEY, flag="may_repeat")
    # Stuck values are keyed by day and spikes by hour of day. One filter covers both period types.
    faults = runs.select("site_id", "no2", to_epoch_day("day").alias("period"))
    faults = faults.union(outliers.select("site_id", "no2", "hour"))
    for flag, period in {
        "may_stick": to_epoch_day("date_time"),
        "may_spike": hour("date_time"),
    }.items():
        flagged = flag_by_keys(
            flagged.withColumn("period", period), faults, *faults.columns, flag=flag
        )
    is_impossible = greatest(*map(breaks_rule, CONSISTENCY_RULES)).eqNullSafe(True)
    is_suspect = (
        isnull("date_time")
        | is_impossible
        | expr("may_repeat OR may_stick OR may_spike")
    )
    default_flags = [lit(False).alias(flag) for flag in _FLAGS]
    measure_cols = [
        when(col("in_doubt") | is_finite(name), col(name)).alias(name)
        for name in MEASURES
    ]
    return flagged.withColumn("in_doubt", is_suspect).select(
        *_ID_COLUMNS, *default_flags, *measure_cols, "in_doubt"
    )


def _with_drop_reason(readings: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Add a ``reason`` to each reading to be dropped, and the ``kept_id`` for its site and timestamp."""
    reason = expr(
        "CASE WHEN date_time IS NULL THEN 'no_time' WHEN reading_id < kept_id THEN 'repeated' END"
    )
    return join_dimension(readings, duplicate_keys, _SITE_TIME_KEY, "left").withColumn(
        "reason", reason
    )


def _with_quality_flags(
    readings: DataFrame, runs: DataFrame, spikes: DataFrame
) -> DataFrame:
    """Add a non-null boolean flag for each rule in ``_NULLED_MEASURES_BY_RULE``.

    Only readings whose ``_FAULT_KEY`` may match a run or a spike are joined.
    """
    candidates, unmatched = split_by_keys(
        _with_day(readings), _fault_keys(runs, spikes), *_FAULT_KEY
    )
    with_runs = join_dimension(candidates, runs, _FAULT_KEY, "left")
    with_spikes = join_dimension(
        with_runs,
        spikes.selectExpr("reading_id", "true AS spike"),
        ["reading_id"],
        "left",
    )
    is_stuck = expr(
        "exists(runs, run -> date_time BETWEEN run.run_start AND run.run_end)"
    )
    flagged = union_by_name(
        [with_spikes.withColumn("stuck", is_stuck).drop("runs"), unmatched]
    )
    conditions = {
        rule: breaks_rule(rule) if rule in CONSISTENCY_RULES else col(rule)
        for rule in _NULLED_MEASURES_BY_RULE
    }
    return flagged.withColumns(
        {rule: condition.eqNullSafe(True) for rule, condition in conditions.items()}
    )
