"""Tests for how many rows the expensive jobs scan, shuffle, sort and hold in memory, using synthetic readings."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from airshed.models.faults import find_sensor_faults
from airshed.operators import aggregates
from airshed.operators.time_order import range_partition_by_time
from airshed.plans import reading_store
from airshed.plans.compaction import TimeOrderedStore
from airshed.plans.ratification import ratify
from airshed.plans.reading_store import ReadingStore, upsert_feed, get_latest_messages
from airshed.quality.integrity import find_key_collisions
from airshed.reports.hourly import rolling_means
from airshed.reports.neighbourhood import neighbour_correlation
from airshed.reports.standard import latest_readings
from airshed.schemas import MEASURES, READING_FEED, READINGS, STATIONS
from airshed.sources import published
from airshed.sources.published import PublishedTable
from airshed.workspace import materialize
from tests.building import parse_timestamp, make_df, make_readings_df, write_table
from tests.comparing import assert_rows_equal, assert_dataframes_equal
from tests.work_done import get_max_output_rows, count_rows_read, collect_plan_operators

SITES, HOURS = range(1, 6), range(240)
READING_COUNT = len(SITES) * len(HOURS)


def timestamp_at_hour(hour):
    return parse_timestamp("2021-12-27") + timedelta(hours=hour)


@pytest.fixture(scope="module")
def readings(spark):
    return make_readings_df(
        spark,
        [
            {
                "site_id": site_id,
                "date_time": timestamp_at_hour(hour),
                **dict.fromkeys(MEASURES, 20.0 + site_id + hour % 7),
            }
            for hour in HOURS
            for site_id in SITES
        ],
    )


@pytest.fixture(scope="module")
def stored_readings(readings):
    return materialize(readings, "readings")


@pytest.fixture(scope="module")
def stations(spark):
    return make_df(
        spark,
        STATIONS,
        [(site_id, None, 51.45, -2.55 + site_id / 1000) for site_id in SITES],
    )


def test_fault_detection_shuffles_one_row_per_block(spark, readings, stations):
    operators = collect_plan_operators(
        spark, lambda: find_sensor_faults(readings, stations)
    )
    assert (
        READING_COUNT
        <= sum(op.rows for op in operators if op.name == "Exchange")
        < 2 * READING_COUNT
    )


def test_ratify_shuffles_only_suspect_readings(
    spark, readings, without_broadcasts, tmp_path
):
    stuck_messages = [
        (n, timestamp_at_hour(0), 5000 + n, 1, timestamp_at_hour(21 + n), None, 24.0)
        for n in range(6)
    ]
    feed_df = make_df(
        spark,
        READING_FEED,
        [
            *stuck_messages,
            (9, timestamp_at_hour(0), 2, 2, timestamp_at_hour(0), None, 900.0),
        ],
    )
    operators = collect_plan_operators(
        spark, lambda: ratify(readings, feed_df, str(tmp_path))
    )
    assert 0 < get_max_output_rows(operators, "Exchange", "so2") < READING_COUNT / 20
    ratified_df = PublishedTable(spark, str(tmp_path / "readings")).read()
    assert ratified_df.count() == READING_COUNT
    assert_rows_equal(
        ratified_df.filter("no2 IS NULL").select("reading_id", "is_stuck", "is_spike"),
        [(2, False, True)] + [(5000 + n, True, False) for n in range(6)],
    )


@pytest.mark.parametrize("broadcast_limit, passes", [("10m", 6), ("-1", 8)])
def test_ratify_writes_audit_tables_without_extra_scans(
    spark, stored_readings, setting, tmp_path, broadcast_limit, passes
):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    feed_df = make_df(
        spark,
        READING_FEED,
        [
            (1, timestamp_at_hour(0), 5000, 1, timestamp_at_hour(3)),
            (2, timestamp_at_hour(0), 2, 2, timestamp_at_hour(0), 5.0, 900.0),
        ],
    )
    rows_read = count_rows_read(
        spark, lambda: ratify(stored_readings, feed_df, str(tmp_path)), tmp_path / "log"
    )
    assert READING_COUNT <= rows_read < (passes + 0.5) * READING_COUNT
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "dropped")).select("reading_id", "kept_id"),
        [(16, 5000)],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "blanked")).select(
            "reading_id", "measure", "reason"
        ),
        [(2, "no2", "no2_above_nox"), (2, "nox", "no2_above_nox"), (2, "no2", "spike")],
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_neighbour_correlation_groups_by_day_and_shuffles_each_side_once(
    spark, readings, stations, without_broadcasts
):
    operators = collect_plan_operators(
        spark, lambda: neighbour_correlation(readings, stations)
    )
    assert (
        0
        < get_max_output_rows(operators, "HashAggregate", "site_id")
        < READING_COUNT / 2
    )
    assert (
        len([op for op in operators if op.name == "Exchange" and "a_at" in op.columns])
        == 1
    )


def test_compaction_does_not_shuffle_or_sort_individual_readings(
    spark, readings, tmp_path
):
    store = TimeOrderedStore(spark, str(tmp_path))

    def load_and_compact():
        store.load_if_absent(readings)
        store.append(
            make_df(
                spark,
                READING_FEED,
                [(1, timestamp_at_hour(0), 5, 1, timestamp_at_hour(200))],
            )
        )
        assert store.compact() == [2022]
        return store.read()

    operators = collect_plan_operators(spark, load_and_compact)
    assert (
        get_max_output_rows(operators, "Exchange", "so2")
        == get_max_output_rows(operators, "Sort", "so2")
        == 0
    )
    assert store.read().count() == READING_COUNT + 1
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_compaction_does_not_scan_unchanged_year_partitions(spark, readings, tmp_path):
    store = TimeOrderedStore(spark, str(tmp_path / "store"))
    store.load_if_absent(readings)
    assert count_rows_read(spark, store.compact, tmp_path / "tidy") == 0

    edge_case_messages = [
        (1, timestamp_at_hour(0), 5, 1, parse_timestamp("2019-03-01"))
    ] * 2 + [(2, timestamp_at_hour(0), None, None, None)]
    for batch in (edge_case_messages, []):
        store.append(make_df(spark, READING_FEED, batch))
    before_df = store.read()
    assert count_rows_read(spark, store.compact, tmp_path / "late") <= 3 * len(
        edge_case_messages
    )
    assert store.table.partitions() == [2019, 2021, 2022, 999_999]
    assert_dataframes_equal(store.read(), before_df)


def test_range_partitioning_balances_duplicate_and_null_timestamps(spark):
    timestamps = (
        [None] * 300
        + [timestamp_at_hour(50)] * 600
        + [timestamp_at_hour(n * 7 % 298) for n in range(298)]
    )
    timestamps += [
        parse_timestamp("1900-01-01"),
        parse_timestamp("2300-01-01 00:00:00.000001"),
    ]
    input_df = make_readings_df(
        spark, [{"site_id": 1, "date_time": ts, "no2": 1.5} for ts in timestamps]
    )
    sorted_df = range_partition_by_time(
        input_df, "date_time", "reading_id", partitions=4, slices_each=5
    )
    assert_dataframes_equal(sorted_df, input_df)
    assert [row["date_time"] for row in sorted_df.collect()] == [None] * 300 + sorted(
        filter(None, timestamps)
    )
    assert (
        max(
            row["count"]
            for row in sorted_df.selectExpr("spark_partition_id()")
            .groupBy(1)
            .count()
            .collect()
        )
        < 450
    )


def test_rolling_means_avoid_per_hour_grouping_keys(spark, readings):
    operators = collect_plan_operators(spark, lambda: rolling_means(readings))
    assert 0 < get_max_output_rows(operators, "HashAggregate") < READING_COUNT / 2
    assert 0 < get_max_output_rows(operators, "Exchange") < READING_COUNT / 2


def test_latest_readings_sorts_only_latest_rows_per_site(spark, readings):
    null_site_df = make_readings_df(
        spark,
        [{"date_time": timestamp_at_hour(3)}, {"date_time": timestamp_at_hour(2)}],
    )
    operators = collect_plan_operators(spark, lambda: latest_readings(readings))
    assert get_max_output_rows(operators, "Sort", "so2") == len(SITES)
    assert_rows_equal(
        latest_readings(readings.union(null_site_df)).select("site_id", "date_time"),
        [(None, timestamp_at_hour(3))]
        + [(site_id, timestamp_at_hour(HOURS[-1])) for site_id in SITES],
    )


def test_full_rows_are_shuffled_only_for_colliding_ids(
    spark, readings, without_broadcasts
):
    feed_df = make_df(
        spark,
        READING_FEED,
        [(n, timestamp_at_hour(0), n, 1) for n in [7, 5000, *range(5000, 5300)]],
    )
    operators = collect_plan_operators(
        spark, lambda: find_key_collisions(readings, feed_df)
    )
    assert get_max_output_rows(operators, "Exchange", "so2") == 4
    assert_rows_equal(
        find_key_collisions(readings, feed_df), [(7, 1, 1, 2), (5000, 0, 2, 1)]
    )


def test_large_copy_is_written_in_chunks_and_published_atomically(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(published, "_ROWS_PER_SORT", 250)
    table = PublishedTable(spark, str(tmp_path), "part")
    input_df = spark.range(2000, numPartitions=2).selectExpr(
        "id", "int(id DIV 100) AS part"
    )
    table.copy_from(input_df, origin="test")
    assert len(list(tmp_path.glob("write=*"))) == 4
    assert [path.name for path in tmp_path.glob("_versions/[0-9]*.json")] == ["1.json"]
    assert len(table.read().inputFiles()) == 20 and table.notes() == {"origin": "test"}
    assert_dataframes_equal(table.read(), input_df)


def test_chunked_load_recovers_from_interruption_and_supports_upsert(
    spark, readings, tmp_path, monkeypatch, stopping
):
    monkeypatch.setattr(published, "_ROWS_PER_SORT", READING_COUNT // 2)
    sparse_ids_df = readings.withColumn(
        "reading_id", readings["reading_id"] * 500
    ).coalesce(1)
    store = ReadingStore(spark, str(tmp_path / "store"))
    with stopping(PublishedTable, "_publish"):
        store.load_if_absent(sparse_ids_df)
    assert not store.table.exists()
    store.load_if_absent(sparse_ids_df)
    assert len({file.split("/")[-3] for file in store.table.read().inputFiles()}) == 2
    feed_df = make_df(
        spark,
        READING_FEED,
        [(1, timestamp_at_hour(0), 500, 1), (2, timestamp_at_hour(0), 501, 1)],
    )
    action_counts_df = (
        upsert_feed(store, feed_df, str(tmp_path / "quarantine"))
        .groupBy("action")
        .count()
    )
    assert_rows_equal(
        action_counts_df, [("kept", READING_COUNT - 1), ("updated", 1), ("inserted", 1)]
    )


@pytest.mark.parametrize(
    "ids", [range(900), range(0, 900 * 10**6, 10**6), [None, 7, 7, -3] * 225]
)
def test_initial_load_scans_ids_once_and_rows_once(spark, tmp_path, ids):
    input_df = materialize(
        make_df(spark, READINGS, [(reading_id, 1) for reading_id in ids]), "readings"
    )
    store = ReadingStore(spark, str(tmp_path / "store"))
    assert count_rows_read(
        spark, lambda: store.load_if_absent(input_df), tmp_path / "log"
    ) == 2 * len(ids)
    assert_dataframes_equal(store.read().select(*READINGS), input_df)
    assert len(store.table.read().inputFiles()) <= 4 * (
        len(input_df.inputFiles()) + store.table.notes()["buckets"]
    )


def test_initial_load_uses_smaller_input_splits_to_avoid_rescans(
    spark, tmp_path, monkeypatch, setting
):
    for file_index in range(4):
        write_table(
            tmp_path / f"in/{file_index}.parquet",
            READINGS,
            [(file_index * 70_000 + n, 1) for n in range(100)],
        )
    monkeypatch.setattr(published, "_ROWS_PER_SORT", 200)
    setting("spark.sql.files.minPartitionNum", "1")
    setting("spark.sql.files.maxPartitionBytes", "128m")
    input_df = spark.read.parquet(str(tmp_path / "in"))
    store = ReadingStore(spark, str(tmp_path / "store"))
    assert (
        count_rows_read(spark, lambda: store.load_if_absent(input_df), tmp_path / "log")
        == 2 * 400
    )
    assert_dataframes_equal(store.read().select(*READINGS), input_df)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "128m"


def test_initial_load_increases_id_block_size_at_bucket_limit(
    spark, stored_readings, tmp_path, monkeypatch
):
    monkeypatch.setattr(reading_store, "_SMALLEST_ID_BLOCK", 2)
    monkeypatch.setattr(reading_store, "_MOST_BUCKETS", 75)
    store = ReadingStore(spark, str(tmp_path))
    store.load_if_absent(stored_readings)
    assert store.table.notes() == {"block": 16, "buckets": 75}
    assert_dataframes_equal(store.read().select(*READINGS), stored_readings)


def test_merge_counts_messages_once_and_avoids_redundant_id_copies(
    spark, tmp_path, without_broadcasts
):
    store = ReadingStore(spark, str(tmp_path / "store"))
    store.load_if_absent(make_df(spark, READINGS, [(1, 1), (-1, 1)]))
    feed_df = materialize(
        make_df(
            spark, READING_FEED, [(n, timestamp_at_hour(0), n, 2) for n in range(1000)]
        ),
        "feed",
    )
    assert (
        count_rows_read(spark, lambda: store.pending(feed_df), tmp_path / "planned")
        == 1000
    )
    assert (
        count_rows_read(spark, lambda: store.merge(feed_df), tmp_path / "merged")
        <= 8 * 1000 + 2
    )
    assert_rows_equal(
        store.read().groupBy("site_id", "was_stored").count(),
        [(1, True, 1), (2, True, 1), (2, False, 999)],
    )


def test_batch_key_stats_count_duplicates_and_ignore_null_keys(spark, tmp_path):
    store = ReadingStore(spark, str(tmp_path))
    store.load_if_absent(make_df(spark, READINGS, [(5, 1), (5, 1), (None, 1), (9, 1)]))
    invalid_messages = [
        (3, timestamp_at_hour(0), None, 2),
        (4, timestamp_at_hour(0), 9, None),
    ]
    feed_df = make_df(
        spark,
        READING_FEED,
        [(1, timestamp_at_hour(0), 5, 2)] * 2
        + [(2, timestamp_at_hour(0), 7, 2)]
        + invalid_messages,
    )
    id_ranges, slot_sizes = store.reach(feed_df)
    assert list(id_ranges.values()) == [(5, 7)] and sorted(slot_sizes.values()) == [
        1,
        2,
    ]
    assert (
        store.reach(make_df(spark, READING_FEED, invalid_messages))
        == store.reach(feed_df.limit(0))
        == ({}, {})
    )
    store.merge(feed_df)
    assert_rows_equal(
        store.read().select("reading_id", "site_id"),
        [(None, 1), (5, 2), (7, 2), (9, 1)],
    )


@pytest.fixture
def task_rows(monkeypatch):
    monkeypatch.setattr(aggregates, "_ROWS_PER_TASK", 50)
    return 50


@pytest.mark.parametrize("count", [600, 2400])
def test_merge_rows_per_task_stay_bounded_as_batch_grows(
    spark, readings, tmp_path, task_rows, count
):
    store = ReadingStore(spark, str(tmp_path))
    store.load_if_absent(readings)
    ids = range(1000, 1000 + count)
    changes_df = store.pending(
        make_df(spark, READING_FEED, [(n, timestamp_at_hour(0), n, 1) for n in ids])
    )
    assert (
        max(
            row["count"]
            for row in changes_df.groupBy(spark_partition_id()).count().collect()
        )
        < 2 * task_rows
    )
    assert_rows_equal(
        changes_df.select("reading_id", "was_stored"),
        [(n, n <= READING_COUNT) for n in ids],
    )


def test_only_hot_key_messages_are_sorted_before_shuffle(spark, task_rows):
    unique_key_messages = [(n, timestamp_at_hour(0), n, 1) for n in range(1, 401)]
    hot_key_messages = [(n, timestamp_at_hour(0), 0, n) for n in range(1000, 1500)] * 2
    feed_df = make_df(spark, READING_FEED, unique_key_messages + hot_key_messages)
    operators = collect_plan_operators(spark, lambda: get_latest_messages(feed_df))
    assert (
        get_max_output_rows(operators, "Exchange")
        <= len(unique_key_messages) + feed_df.rdd.getNumPartitions()
    )
    assert get_max_output_rows(operators, "Sort") < len(hot_key_messages) + task_rows
    latest_df = get_latest_messages(feed_df).select(
        "reading_id", "message_id", "site_id"
    )
    assert_rows_equal(latest_df, [(0, 1499, 1499)] + [(n, n, 1) for n in range(1, 401)])
