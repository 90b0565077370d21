"""Bucketed storage for readings, with upserts of new and corrected records."""

import math
from collections.abc import Mapping
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when

from airshed.defaults import CROP_START
from airshed.functions.times import utc_literal
from airshed.functions.values import nan_to_null, all_not_null
from airshed.operators.aggregates import (
    key_slot,
    get_latest_per_key,
    deduplicate_in_bounded_partitions,
)
from airshed.operators.joins import split_by_keys
from airshed.operators.sizing import fits_broadcast, materialize_if_large
from airshed.schemas import MEASURES
from airshed.session import run_concurrently, small_splits
from airshed.sources.parquet import write_parquet
from airshed.sources.published import (
    PublishedTable,
    distinct_partitions,
    compute_spread,
)
from airshed.workspace import materialize

_SMALLEST_ID_BLOCK = 65_536
_MIN_BUCKETS = 64
_MOST_BUCKETS = 65_536
# A bucket is compacted once its delta row count exceeds this fraction of the block size.
_RECENT_FRACTION = 1 / 8
_MAX_ID_RANGES = 32
# The amount of Parquet an initial-load task can sort at once. A larger split would be re-read for each chunk.
_LOAD_SPLIT_BYTES = 8 * 2**20


def missing_id_reason() -> Column:
    """Return the rejection reason for a missing ``reading_id`` or ``site_id``, or null if both are present."""
    return when(isnull("reading_id"), "no_reading_id").when(
        isnull("site_id"), "no_site_id"
    )


def invalid_reason() -> Column:
    """Return the reason a message can't be appended: a missing id, or a null or pre-study timestamp."""
    timestamp_reason = when(isnull("date_time"), "no_time").when(
        col("date_time") < utc_literal(CROP_START), "before_crop"
    )
    return coalesce(missing_id_reason(), timestamp_reason)


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the distinct messages that lack an id required for merging, with the rejection ``reason``."""
    return (
        messages.withColumn("reason", missing_id_reason())
        .filter("reason IS NOT NULL")
        .distinct()
    )


def get_latest_messages(
    messages: DataFrame, slot_sizes: Mapping[int, int] | None = None
) -> DataFrame:
    """Return the valid message with the highest ``message_id`` for each reading, with NaN converted to null.

    Pass ``slot_sizes`` from ``MessageKeyStats`` to avoid an extra pass over the messages.
    """
    valid_messages = messages.filter(all_not_null("reading_id", "site_id"))
    normalized = valid_messages.select(
        "reading_id", "site_id", "date_time", *nan_to_null(MEASURES), "message_id"
    )
    return deduplicate_in_bounded_partitions(
        normalized, ["reading_id"], _latest_per_reading, slot_sizes
    )


class MessageKeyStats(NamedTuple):
    """Statistics for valid messages: the min and max ``reading_id`` per bucket and the count per ``key_slot``."""

    id_ranges: dict[int, tuple[int, int]]
    slot_sizes: dict[int, int]


class ReadingStore:
    """A merge-on-read table with one row per ``reading_id``, tracking the last applied ``message_id``.

    Rows from the initial load have ``was_stored`` set to true and a null ``message_id`` until corrected.
    Storing the message id on each row makes merges idempotent and order-independent.

    Blocks of consecutive ids are hashed into buckets, so a reading stays in the same bucket even if a
    correction changes its timestamp or site. Corrections span all years, and rewriting every affected
    bucket would amount to a full reload. Bucket b therefore keeps its base rows in ``part`` b and its
    recent changes in the small delta partition -b, and is compacted only when the delta grows too large.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = PublishedTable(spark, path, "part")

    def load_if_absent(self, readings: DataFrame) -> None:
        """Run the initial load. An existing store, including its corrections, is left unchanged."""
        if self.table.exists():
            return
        with small_splits(readings.sparkSession, _LOAD_SPLIT_BYTES):
            self._load(readings)

    def _load(self, readings: DataFrame) -> None:
        """Write the base rows. One id scan sizes the buckets and, unless the block size grows, gives the row distribution."""
        fine_distribution = compute_spread(
            readings, _bucket_id(_SMALLEST_ID_BLOCK, _MOST_BUCKETS)
        )
        block = max(
            _SMALLEST_ID_BLOCK, math.ceil(fine_distribution.rows / _MOST_BUCKETS)
        )
        buckets = max(_MIN_BUCKETS, math.ceil(fine_distribution.rows / block))
        distribution = (
            fine_distribution.merged_into(buckets)
            if block == _SMALLEST_ID_BLOCK
            else None
        )
        base = readings.select(
            "reading_id", "site_id", "date_time", *nan_to_null(MEASURES)
        ).withColumns(
            {
                "message_id": lit(None).cast("bigint"),
                "was_stored": lit(True),
                "hides_settled": lit(False),
                "part": _bucket_id(block, buckets),
            }
        )
        self.table.copy_from(base, distribution, block=block, buckets=buckets)

    def reach(self, messages: DataFrame) -> MessageKeyStats:
        """Collect the key statistics used to plan the lookup and deduplication, in one pass over the messages."""
        grouping_columns = {
            "part": _bucket_id(**self.table.notes()),
            "slot": key_slot(["reading_id"]),
        }
        groups = (
            _select_valid_ids(messages)
            .withColumns(grouping_columns)
            .groupingSets([["part"], ["slot"]], "part", "slot")
        )
        stats = groups.agg(
            F.min("reading_id"), F.max("reading_id"), F.count("*")
        ).collect()
        return MessageKeyStats(
            {part: (low, high) for part, _, low, high, _ in stats if part is not None},
            {slot: count for _, slot, _, _, count in stats if slot is not None},
        )

    def look_up(
        self, messages: DataFrame, reach: MessageKeyStats | None = None
    ) -> DataFrame:
        """Return the current rows for the reading ids in ``messages`` without a full table scan.

        The scan is pruned to the buckets of those ids and the row groups that overlap their ranges.
        Each task holds a bounded number of ids, and the shuffle hash join avoids sorting the stored rows.
        """
        ids, reach = _select_valid_ids(messages), reach or self.reach(messages)
        partitions = [sign * part for part in reach.id_ranges for sign in (1, -1)]
        rows_in_range = self.table.read(partitions).filter(
            _id_range_filter(list(reach.id_ranges.values()))
        )
        candidates, _ = split_by_keys(rows_in_range, ids, "reading_id")
        distinct_ids = deduplicate_in_bounded_partitions(
            ids, ["reading_id"], lambda rows: rows.distinct(), reach.slot_sizes
        )
        return _latest_per_reading(
            candidates.join(
                distinct_ids.hint("shuffle_hash"), "reading_id", "left_semi"
            )
        )

    def pending(self, messages: DataFrame) -> DataFrame:
        """Return each reading's latest message as a delta row, unless the store is already up to date."""
        key_stats = self.reach(messages)
        existing = self.look_up(messages, key_stats).selectExpr(
            "reading_id",
            "message_id AS applied_id",
            "was_stored",
            "hides_settled OR part > 0 AS hides_settled",
        )
        return (
            get_latest_messages(messages, key_stats.slot_sizes)
            .join(existing, "reading_id", "left")
            .filter("applied_id IS NULL OR message_id > applied_id")
            .drop("applied_id")
            .fillna(False, ["was_stored", "hides_settled"])
            .withColumn("part", -_bucket_id(**self.table.notes()))
        )

    def merge(self, messages: DataFrame) -> None:
        """Atomically upsert the latest message for each reading, replacing matched rows in full."""
        changes = materialize(self.pending(messages), "changes")
        affected_partitions = distinct_partitions(changes, "part")
        if not affected_partitions:
            return
        existing_delta = self.table.read(affected_partitions)
        delta = (
            exclude_readings(existing_delta, changes).unionByName(changes)
            if existing_delta.inputFiles()
            else changes
        )
        oversized_deltas = (
            delta.groupBy("part")
            .count()
            .filter(col("count") > self.table.notes()["block"] * _RECENT_FRACTION)
        )
        buckets_to_compact = distinct_partitions(oversized_deltas, -col("part"))
        should_compact = F.abs("part").isin(buckets_to_compact)
        rows = _merge_recent(self.table.read(buckets_to_compact), delta).withColumns(
            {
                "part": when(should_compact, F.abs("part")).otherwise(col("part")),
                "hides_settled": col("hides_settled") & ~should_compact,
            }
        )
        self.table.replace_partitions(rows, [*affected_partitions, *buckets_to_compact])

    def read(self) -> DataFrame:
        """Return the current snapshot, with delta rows applied over the base rows."""
        rows = self.table.read()
        return _merge_recent(rows.filter("part > 0"), rows.filter("part < 0")).drop(
            "hides_settled", "part"
        )


def upsert_feed(store: ReadingStore, messages: DataFrame, quarantine: str) -> DataFrame:
    """Upsert a batch of messages and write the rejected ones to ``quarantine``.

    Returns the whole store, with the ``action`` applied to each row since the initial load.
    """
    run_concurrently(
        messages.sparkSession,
        lambda: write_parquet(get_rejected_messages(messages), quarantine),
        lambda: store.merge(messages),
    )
    action = (
        when(isnull("message_id"), "kept")
        .when(col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return store.read().select(
        "reading_id", action.alias("action"), "site_id", "date_time", *MEASURES
    )


def _select_valid_ids(messages: DataFrame) -> DataFrame:
    return messages.filter(all_not_null("reading_id", "site_id")).select("reading_id")


def _latest_per_reading(rows: DataFrame) -> DataFrame:
    return get_latest_per_key(rows, ["reading_id"], ["message_id"])


def _bucket_id(block: int, buckets: int) -> Column:
    return expr(f"int(pmod(xxhash64(reading_id DIV {block}), {buckets})) + 1")


def _id_range_filter(ranges: list[tuple[int, int]]) -> Column:
    """Build a pushdown predicate that covers the id ranges, excluding only the largest gaps between them."""
    if not ranges:
        return lit(False)
    lows, highs = zip(*sorted(ranges))
    running_max = list(accumulate(highs, max))
    largest_gap_indices = sorted(
        range(1, len(lows)), key=lambda i: running_max[i - 1] - lows[i]
    )[: _MAX_ID_RANGES - 1]
    split_points = [0, *sorted(largest_gap_indices), len(lows)]
    return expr(
        " OR ".join(
            f"reading_id BETWEEN {lows[a]} AND {running_max[b - 1]}"
            for a, b in zip(split_points, split_points[1:])
        )
    )


def exclude_readings(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Anti-join ``rows`` against ``others`` on ``reading_id``.

    If there are too many ids to broadcast, rows that can't match bypass the join.
    """
    ids = materialize_if_large(others.select("reading_id"))
    if fits_broadcast(ids):
        return rows.join(ids, "reading_id", "left_anti")
    candidates, unmatched = split_by_keys(rows, ids, "reading_id")
    return candidates.join(ids, "reading_id", "left_anti").unionByName(unmatched)


def _merge_recent(base: DataFrame, delta: DataFrame) -> DataFrame:
    return exclude_readings(base, delta.filter("hides_settled")).unionByName(delta)
