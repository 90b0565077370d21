"""Tests for reconciling, compacting and ratifying stored readings. The data faults are synthetic."""

from datetime import timedelta
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from airshed.plans.compaction import TimeOrderedStore
from airshed.plans.ratification import ratify
from airshed.schemas import MEASURES, READING_FEED, READINGS
from airshed.sources.published import PublishedTable
from tests.building import INF, NAN, parse_timestamp, make_df, write_table
from tests.comparing import assert_rows_equal, assert_dataframes_equal


def timestamp_at_hour(hour):
    return parse_timestamp("2021-12-01") + timedelta(hours=hour)


def test_compaction_restores_sort_order_and_skips_compacted_years(
    spark, tmp_path, stopping
):
    def list_files(year):
        return sorted(
            urlsplit(file).path for file in store.table.read([year]).inputFiles()
        )

    write_table(
        tmp_path / "first.parquet",
        READINGS,
        [(n, 1, timestamp_at_hour(n * 7 % 2000)) for n in range(2000)],
    )
    store = TimeOrderedStore(spark, str(tmp_path / "store"), file_megabytes=0.002)
    store.load_if_absent(spark.read.parquet(str(tmp_path / "first.parquet")))
    for message_id in (1, 2):
        store.append(
            make_df(
                spark,
                READING_FEED,
                [
                    (
                        message_id,
                        timestamp_at_hour(0),
                        5,
                        1,
                        timestamp_at_hour(1500 - message_id),
                    )
                ],
            )
        )
    before_df = store.read()
    files_2021 = list_files(2021)
    with stopping(PublishedTable, "_publish"):
        store.compact()
    assert_dataframes_equal(store.read(), before_df)

    assert store.compact() == [2022] and store.compact() == []
    assert list_files(2021) == files_2021 and len(files_2021) > 3
    timestamps = [
        ts
        for file in list_files(2022)
        for ts in pq.ParquetFile(file).read()["date_time"].to_pylist()
    ]
    assert timestamps == sorted(timestamps)
    assert TimeOrderedStore(spark, str(tmp_path / "store")).compact() == [2021, 2022]
    assert len(store.read().inputFiles()) == 2
    assert_dataframes_equal(store.read(), before_df)


def test_ratify_records_invalid_messages_dropped_rows_and_nulled_values(
    spark, tmp_path
):
    stuck_rows = [(n, 1, timestamp_at_hour(21 + n), None, 7.0) for n in range(6)]
    other_rows = [
        (10, 2, timestamp_at_hour(0), 5.0, 9.0),
        (11, 2, None),
        (12, 2, timestamp_at_hour(1), 8.0, 1.0),
        (13, 2, timestamp_at_hour(1), 8.0, 2.0),
    ]
    feed_df = make_df(
        spark,
        READING_FEED,
        [
            (1, timestamp_at_hour(9), 13, 2, timestamp_at_hour(1), 8.0, 3.0),
            (2, timestamp_at_hour(9), None, 2),
        ],
    )
    ratified_df = ratify(
        make_df(spark, READINGS, stuck_rows + other_rows), feed_df, str(tmp_path)
    )
    assert_rows_equal(
        ratified_df.select("reading_id", "is_impossible", "is_stuck", "nox", "no2"),
        [(n, False, True, None, None) for n in range(6)]
        + [(10, True, False, None, None), (13, False, False, 8, 3)],
    )

    def read_audit_table(table_name, *columns):
        return spark.read.parquet(str(tmp_path / table_name)).select(*columns, "reason")

    assert_rows_equal(
        read_audit_table("invalid_messages", "message_id"), [(2, "no_reading_id")]
    )
    assert_rows_equal(
        read_audit_table("dropped", "reading_id"), [(11, "no_time"), (12, "repeated")]
    )
    assert_rows_equal(
        read_audit_table("blanked", "reading_id", "measure", "value"),
        [(n, "no2", 7, "stuck") for n in range(6)]
        + [(10, "no2", 9, "no2_above_nox"), (10, "nox", 5, "no2_above_nox")],
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_deduplication_keeps_null_keys_and_tied_ids(
    spark, tmp_path, setting, broadcast_limit
):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    null_site_rows = [
        (1, None, timestamp_at_hour(0), None, 1.0),
        (2, None, timestamp_at_hour(0), None, -2.0),
        (3, None, None, None, -3.0),
    ]
    same_timestamp_rows = [
        (reading_id, 1, timestamp_at_hour(0), None, no2)
        for reading_id, no2 in [(None, 4.0), (5, -5.0), (6, 6.0), (6, -7.0)]
    ]
    duplicate_rows = [(8, 1, timestamp_at_hour(1), None, -8.0), (9, 1, None)] * 2
    readings_df = make_df(
        spark, READINGS, null_site_rows + same_timestamp_rows + duplicate_rows
    )
    ratified_df = ratify(readings_df, make_df(spark, READING_FEED, []), str(tmp_path))
    assert_rows_equal(
        ratified_df.select("reading_id", "is_impossible", "no2"),
        [(1, False, 1), (None, False, 4), (6, False, 6)]
        + [(reading_id, True, None) for reading_id in (2, 6, 8, 8)],
    )
    dropped_df, blanked_df = (
        spark.read.parquet(str(tmp_path / table_name))
        for table_name in ("dropped", "blanked")
    )
    assert dropped_df.columns == [
        "site_id",
        "date_time",
        "reading_id",
        *MEASURES,
        "kept_id",
        "reason",
    ]
    assert_rows_equal(
        dropped_df.select("reading_id", "kept_id", "reason"),
        [(5, 6, "repeated")]
        + [(reading_id, None, "no_time") for reading_id in (3, 9, 9)],
    )
    assert_rows_equal(
        blanked_df.select("reading_id", "value"), [(2, -2), (6, -7), (8, -8), (8, -8)]
    )


def test_stuck_runs_are_detected_after_deduplication(spark, tmp_path):
    def make_constant_run(site_id, reading_ids):
        return [
            (reading_id, site_id, timestamp_at_hour(hour), None, 7.0)
            for hour, reading_id in enumerate(reading_ids)
        ]

    stuck_after_dedup_rows = make_constant_run(1, range(11, 17)) * 2 + [
        (10, 1, timestamp_at_hour(2), INF, 9.0),
        (None, 1, timestamp_at_hour(3), None, 9.0),
    ]
    short_run_rows = make_constant_run(2, range(21, 27)) + [
        (27, 2, timestamp_at_hour(5))
    ]
    null_key_rows = make_constant_run(
        3, [31, 32, None, 34, 35, 36]
    ) + make_constant_run(None, range(41, 47))
    readings_df = make_df(
        spark, READINGS, stuck_after_dedup_rows + short_run_rows + null_key_rows
    )
    ratified_df = ratify(readings_df, make_df(spark, READING_FEED, []), str(tmp_path))
    assert ratified_df.count() == readings_df.count() - 2
    assert_rows_equal(
        ratified_df.filter("is_stuck").select("reading_id"),
        [(reading_id,) for reading_id in range(11, 17)] * 2,
    )
    dropped_df = spark.read.parquet(str(tmp_path / "dropped")).select(
        "reading_id", "kept_id", "nox"
    )
    assert sorted(dropped_df.collect()) == [(10, 13, INF), (26, 27, None)]


def test_spikes_are_detected_per_site_and_hour_after_deduplication(spark, tmp_path):
    def make_daily_readings(site_id, hour, first_id, values):
        return [
            (first_id + day, site_id, timestamp_at_hour(24 * day + hour), None, no2)
            for day, no2 in enumerate(values)
        ]

    low_values = [20.0 + day % 3 for day in range(15)]
    high_values = [90.1 + day % 3 for day in range(15)]
    baseline_rows = (
        make_daily_readings(1, 0, 100, [*low_values, None, NAN, INF])
        + make_daily_readings(1, 5, 200, high_values)
        + make_daily_readings(2, 0, 300, high_values)
    )
    ineligible_rows = (
        make_daily_readings(None, 0, 400, [*low_values, 90.1])
        + make_daily_readings(3, 0, 500, [*low_values[:8], 90.1])
        + [(9, 1, None, None, 90.1)]
    )
    spike_ids_and_days = [(1, 20), (2, 21), (2, 21), (None, 22), (3, 0)]
    spike_rows = [
        (reading_id, 1, timestamp_at_hour(24 * day), None, 90.1)
        for reading_id, day in spike_ids_and_days
    ]
    ratified_df = ratify(
        make_df(spark, READINGS, baseline_rows + ineligible_rows + spike_rows),
        make_df(spark, READING_FEED, []),
        str(tmp_path),
    )
    assert_rows_equal(
        ratified_df.filter("is_spike").select("reading_id", "no2").distinct(),
        [(1, None), (2, None)],
    )
    assert ratified_df.filter("NOT is_spike").count() == len(
        baseline_rows + ineligible_rows
    )
    dropped_df = spark.read.parquet(str(tmp_path / "dropped")).select(
        "reading_id", "reason"
    )
    assert_rows_equal(dropped_df, [(3, "repeated"), (9, "no_time")])


def test_interrupted_ratify_publishes_nothing_and_rerun_publishes_all_rows(
    spark, tmp_path, stopping
):
    ratified_table = PublishedTable(spark, str(tmp_path / "readings"))
    ratified_table.replace(make_df(spark, READINGS, [(9, 1, timestamp_at_hour(0))]))
    rows = [
        (1, 1, timestamp_at_hour(0), NAN, 2.0),
        (2, 1, timestamp_at_hour(1), INF, -1.0),
        (3, 1, timestamp_at_hour(2), 4.0, INF),
    ]
    readings_df = make_df(spark, READINGS, rows)
    with stopping(PublishedTable, "_publish"):
        ratify(readings_df, make_df(spark, READING_FEED, []), str(tmp_path))
    assert_rows_equal(ratified_table.read().select("reading_id"), [(9,)])

    ratify(readings_df, make_df(spark, READING_FEED, []), str(tmp_path))
    assert_rows_equal(
        ratified_table.read().select(
            "reading_id", "is_impossible", "is_stuck", "is_spike", "nox", "no2"
        ),
        [
            (1, False, False, False, None, 2),
            (2, True, False, False, None, None),
            (3, False, False, False, 4, None),
        ],
    )


@pytest.mark.parametrize("count, held", [(0, 0), (4, 0), (4, 1), (4, 4)])
def test_staged_rows_are_published_with_deferred_rows(spark, tmp_path, count, held):
    table = PublishedTable(spark, str(tmp_path))
    staged_write, deferred_df = table.write_ahead(
        spark.range(count).selectExpr("id", f"id < {held} AS open"), "open"
    )
    assert not table.exists()
    table.replace(deferred_df.selectExpr("id + 10 AS id"), written_ahead=staged_write)
    assert_rows_equal(
        table.read(), [(n + 10 if n < held else n,) for n in range(count)]
    )
    active_folders = {
        urlsplit(file).path.rpartition("/")[0] for file in table.read().inputFiles()
    }
    assert (
        set(table.superseded_folders())
        == set(map(str, tmp_path.glob("write=*"))) - active_folders
    )
