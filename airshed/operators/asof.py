"""As-of (point-in-time) join: match each fact to the version of its key in effect at the fact's timestamp."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, last, lead, struct

from airshed.functions.times import time_bucket
from airshed.functions.values import all_not_null
from airshed.operators.aggregates import get_latest_per_key
from airshed.operators.joins import SALT_COLUMN, salt_skewed_keys
from airshed.operators.reshape import union_by_name
from airshed.operators.sizing import fits_broadcast
from airshed.workspace import materialize

# Up to this many versions per key, scanning them all is cheaper than sorting the facts.
SHORT_HISTORY_THRESHOLD = 256


@dataclass(frozen=True)
class _AsofJoinSpec:
    keys: Sequence[str]
    time: str
    inclusive: bool


def asof_join(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str = "date_time",
    valid_from_col: str = "created_at",
    tiebreaker_col: str = "version_id",
    inclusive: bool = False,
    chunk_duration: str = "1d",
    costly_facts: bool = False,
) -> DataFrame:
    """Join each fact to the latest version of its key from before the fact's ``time_col``.

    With ``inclusive``, a version with the same timestamp also matches. Ties are resolved by the highest
    ``tiebreaker_col``, and versions with a null timestamp or key are ignored. Every fact is returned
    exactly once, with nulls if no version matches.

    A small version log with few versions per key is broadcast, so the facts are not shuffled. Otherwise,
    facts and versions are unioned, partitioned by key and time chunk of ``chunk_duration``, and sorted,
    so the cost doesn't depend on the number of versions per key. That path reads the facts twice; set
    ``costly_facts`` to materialize them first if they are expensive to compute.
    """
    payload_cols = [
        name for name in versions.columns if name not in (*keys, valid_from_col)
    ]
    version_log = versions.filter(all_not_null(*keys, valid_from_col)).select(
        *keys,
        col(valid_from_col).alias("_from"),
        col(tiebreaker_col).alias("_rank"),
        struct(*payload_cols).alias("_version"),
    )
    spec = _AsofJoinSpec(keys, time_col, inclusive)
    if (
        fits_broadcast(version_log)
        and version_log.groupBy(*keys)
        .count()
        .filter(f"count > {SHORT_HISTORY_THRESHOLD}")
        .isEmpty()
    ):
        joined = _look_up(facts, version_log, spec)
    else:
        joined = _join_by_union_sort(
            materialize(facts, "facts") if costly_facts else facts,
            version_log,
            spec,
            chunk_duration,
        )
    return joined.select(*facts.columns, "_version.*")


def _look_up(
    facts: DataFrame, version_log: DataFrame, spec: _AsofJoinSpec
) -> DataFrame:
    history_window = Window.partitionBy(*spec.keys).orderBy("_from", "_rank")
    validity_intervals = version_log.select(
        *[col(key).alias(f"_key_{key}") for key in spec.keys],
        "_from",
        lead("_from").over(history_window).alias("_to"),
        "_version",
    )
    fact_time = col(spec.time)
    start = col("_from")
    end = col("_to")
    has_started, has_ended = (
        (fact_time >= start, fact_time >= end)
        if spec.inclusive
        else (fact_time > start, fact_time > end)
    )
    key_conditions = [col(key) == col(f"_key_{key}") for key in spec.keys]
    return facts.join(
        broadcast(validity_intervals),
        [*key_conditions, has_started, end.isNull() | ~has_ended],
        "left",
    )


def _join_by_union_sort(
    facts: DataFrame, version_log: DataFrame, spec: _AsofJoinSpec, chunk_duration: str
) -> DataFrame:
    partition_cols = [*spec.keys, "_chunk"]
    facts = facts.withColumn("_chunk", time_bucket(spec.time, chunk_duration))
    version_log = get_latest_per_key(
        version_log, [*spec.keys, "_from"], ["_rank"]
    ).drop("_rank")
    version_log = version_log.withColumn("_chunk", time_bucket("_from", chunk_duration))
    chunk_sizes = materialize(facts.groupBy(*partition_cols).count(), "chunk_sizes")
    facts, version_log = salt_skewed_keys(
        facts,
        version_log.unionByName(
            _get_carry_forward_versions(chunk_sizes, version_log, spec.keys)
        ),
        partition_cols,
        chunk_sizes,
    )

    is_fact = col("_version").isNull()
    forward_fill_window = (
        Window.partitionBy(*partition_cols, SALT_COLUMN)
        .orderBy(spec.time, is_fact if spec.inclusive else ~is_fact)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    effective_version = last("_version", ignorenulls=True).over(forward_fill_window)
    timeline = union_by_name([facts, version_log.withColumnRenamed("_from", spec.time)])
    return timeline.withColumns(
        {"_is_fact": is_fact, "_version": effective_version}
    ).filter("_is_fact")


def _get_carry_forward_versions(
    chunks: DataFrame, version_log: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the latest version from any earlier chunk for each key and chunk in ``chunks``.

    The window has at most two rows per chunk, so its size is bounded by the time range, not the data volume.
    """
    partition_cols = [*keys, "_chunk"]
    latest_per_chunk = version_log.groupBy(*partition_cols).agg(
        F.max(struct("_from", "_version")).alias("_closing")
    )
    forward_fill_window = (
        Window.partitionBy(*keys)
        .orderBy("_chunk", col("_closing").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_by_name([chunks.select(*partition_cols), latest_per_chunk])
        .withColumn(
            "_carried", last("_closing", ignorenulls=True).over(forward_fill_window)
        )
        .filter("_closing IS NULL AND _carried IS NOT NULL")
        .select(*partition_cols, "_carried.*")
    )
