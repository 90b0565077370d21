"""Test joins, run detection and row numbering on skewed data against plain Python implementations."""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from airshed.operators.asof import asof_join
from airshed.operators.joins import SALT_COLUMN, join_dimension, salt_skewed_keys
from airshed.operators.ordering import (
    ALL_ROWS,
    take_ordered_rows,
    assign_range_slices,
    with_preceding_max,
)
from airshed.operators.runs import build_change_intervals, collapse_runs
from tests.building import parse_timestamp, make_df
from tests.comparing import assert_rows_equal, assert_dataframes_equal

EVENT_SCHEMA = {
    "id": "bigint",
    "key": "bigint",
    "time": "timestamp_ntz",
    "value": "bigint",
}


def generate_events(count, seed, hours=200, keys=(1, 1, 1, 1, 2, 3, None)):
    rng = random.Random(seed)
    timestamps = [None] + [
        parse_timestamp("1969-12-29") + timedelta(hours=hour) for hour in range(hours)
    ]
    return [
        (
            row_id,
            rng.choice(keys),
            rng.choice(timestamps),
            rng.choice([5, 5, 5, 6, None]),
        )
        for row_id in range(count)
    ]


def get_deduplicated_series_by_key(rows):
    """Return each key's rows in time order, keeping the last row per timestamp."""
    deduplicated = {
        (key, time): (row_id, key, time, value)
        for row_id, key, time, value in rows
        if key and time
    }
    return [
        [deduplicated[key_time] for key_time in group]
        for _, group in groupby(sorted(deduplicated), lambda key_time: key_time[0])
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, without_broadcasts, how):
    facts = make_df(spark, EVENT_SCHEMA, generate_events(500, 1))
    labels = [(1, "a"), (1, "b"), (2, "c"), (9, "d"), (None, "e")]
    dimension = make_df(spark, {"key": "bigint", "label": "string"}, labels)
    assert_dataframes_equal(
        join_dimension(facts, dimension, ["key"], how),
        facts.join(dimension, "key", how),
    )


def test_salting_splits_skewed_keys_including_nulls(spark):
    facts = make_df(spark, EVENT_SCHEMA, generate_events(4000, 2))
    salted, _ = salt_skewed_keys(facts, facts.select("key").distinct(), ["key"])
    assert (
        salted.groupBy("key", SALT_COLUMN).count().agg(F.max("count")).first()[0]
        < 4000 / 20
    )


@pytest.mark.parametrize("inclusive", [False, True])
@pytest.mark.parametrize("method", ["look_up", "sort_together"])
def test_asof_join_matches_effective_version(spark, request, method, inclusive):
    if method == "sort_together":
        request.getfixturevalue("without_broadcasts")
    facts = generate_events(600, 3, keys=(1, 1, 1, 2, 3, 4, None))
    versions = generate_events(60, 4, hours=90) * 2

    def get_effective_version(key, time):
        candidates = [
            (valid_from, version_id)
            for version_id, version_key, valid_from, _ in versions
            if key
            and time
            and valid_from
            and version_key == key
            and (valid_from < time or (inclusive and valid_from == time))
        ]
        return max(candidates)[1] if candidates else None

    versions_df = make_df(
        spark,
        {"version": "bigint", "key": "bigint", "since": "timestamp_ntz"},
        versions,
    )
    joined = asof_join(
        make_df(spark, EVENT_SCHEMA, facts),
        versions_df,
        ["key"],
        "time",
        "since",
        "version",
        inclusive,
    )
    assert_rows_equal(
        joined, [(*fact, get_effective_version(fact[1], fact[2])) for fact in facts]
    )


@pytest.mark.parametrize(
    ("chunk", "min_rows"), [("1h", 1), ("5h", 3), ("1d", 1), ("1y", 2)]
)
def test_runs_are_independent_of_chunk_boundaries(spark, chunk, min_rows):
    all_series = get_deduplicated_series_by_key(generate_events(900, 5))
    runs = [
        list(run)
        for series in all_series
        for _, run in groupby(series, lambda row: row[3])
    ]
    actual = collapse_runs(
        make_df(spark, EVENT_SCHEMA, [row for series in all_series for row in series]),
        ["key"],
        "time",
        ["value"],
        lambda previous, current: previous["value"].eqNullSafe(current["value"]),
        min_rows,
        chunk,
    )
    assert_rows_equal(
        actual.selectExpr(
            "key", "first.time AS first", "last.time AS last", "row_count"
        ),
        [
            (run[0][1], run[0][2], run[-1][2], len(run))
            for run in runs
            if len(run) >= min_rows
        ],
    )


@pytest.mark.parametrize("chunk", ["1h", "5h", "1y"])
def test_change_intervals_are_independent_of_chunk_boundaries(spark, chunk):
    rows = generate_events(900, 6, keys=(1, 1, 2))
    expected = []
    for series in get_deduplicated_series_by_key(rows):
        starts = [next(run) for _, run in groupby(series, lambda row: row[3])]
        ends = [row[2] for row in starts[1:]] + [None]
        expected += [
            (key, time, end, row_id, value)
            for (row_id, key, time, value), end in zip(starts, ends)
        ]
    assert_rows_equal(
        build_change_intervals(
            make_df(spark, EVENT_SCHEMA, rows), ["key"], "time", "id", ["value"], chunk
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("limit", "kept"), [(0, 0), (7, 7), (ALL_ROWS, 400), (10**9, 400)]
)
def test_rows_are_numbered_in_order(spark, limit, kept):
    rows = generate_events(400, 7)
    numbered = take_ordered_rows(
        make_df(spark, EVENT_SCHEMA, rows).repartition(5), [desc("id")], limit
    )
    assert_rows_equal(
        numbered,
        [(row_number, *row) for row_number, row in enumerate(rows[::-1][:kept], 1)],
    )


def test_row_numbers_and_running_max_continue_across_slices(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (row_id, 1 + (row_id % 5 == 0), None, row_id * 37 % 101 + row_id)
        for row_id in range(300)
    ]
    sliced = assign_range_slices(make_df(spark, EVENT_SCHEMA, rows), ["key", "id"])
    assert len(sliced.inputFiles()) > 4
    assert_rows_equal(
        with_preceding_max(sliced, ["key"], "id", ["value"]).select(
            "id", "earlier_value"
        ),
        [
            (
                row[0],
                max(
                    (other[3] for other in rows[: row[0]] if other[1] == row[1]),
                    default=None,
                ),
            )
            for row in rows
        ],
    )
    assert (
        take_ordered_rows(make_df(spark, EVENT_SCHEMA, rows), ["id"], ALL_ROWS)
        .filter("row_no != id + 1")
        .isEmpty()
    )


def test_duplicate_rows_of_hot_key_get_multiple_salts(spark):
    facts = spark.range(50_000, numPartitions=16).selectExpr("1 AS key", "7.5 AS value")
    salted, _ = salt_skewed_keys(facts, facts.select("key").distinct(), ["key"])
    assert (
        max(row["count"] for row in salted.groupBy(SALT_COLUMN).count().collect())
        <= 50_000 / 4
    )
