"""Tests that streaming jobs match their definitions regardless of arrival order, batch boundaries and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from airshed.defaults import REVISED_BOUNDARY_EDITION
from airshed.definitions import load_sql_definition
from airshed.plans.assignment import assign_primary_constituencies
from airshed.schemas import READING_FEED
from airshed.sources.files import list_names
from airshed.sources.network import NetworkFiles
from airshed.sources.parquet import read_table, stream_parquet
from airshed.streaming.alerts import ThresholdAlerts
from airshed.streaming.dashboards import DailyMeans, LatestBySite, SlidingAreaMeans
from airshed.streaming.ingest import (
    ApplyCorrections,
    IngestReadings,
    EnrichWithStations,
)
from airshed.streaming.landing import LoadExports
from airshed.streaming.sessions import SensorSessions
from airshed.workspace import get_checkpoint_folder
from tests.building import parse_timestamp, make_df, write_table, write_text_files
from tests.comparing import assert_matches_sql, assert_rows_equal


def redrawn_homes(spark, data_dir):
    return assign_primary_constituencies(
        *NetworkFiles.in_data_folder(data_dir, REVISED_BOUNDARY_EDITION).read(spark)
    )


def table(name):
    return lambda spark, data_dir: read_table(spark, data_dir, name)


# Maps each SQL definition to its job class and the loaders for the job's additional input tables.
JOBS = {
    "stream_ingest_readings": (IngestReadings,),
    "stream_apply_corrections": (ApplyCorrections, table("readings")),
    "stream_asof_stations": (EnrichWithStations, table("station_versions")),
    "stream_latest_by_site": (LatestBySite, table("stations")),
    "stream_daily_means": (DailyMeans,),
    "stream_sliding_area_means": (SlidingAreaMeans, redrawn_homes),
    "stream_threshold_alerts": (ThresholdAlerts,),
    "stream_sensor_sessions": (SensorSessions,),
}


def inject_failure_before_commit(job):
    """Make the job fail after writing a full batch but before Spark commits it, so the batch is replayed."""
    original_apply = job.apply

    def apply_and_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise InterruptedError

    job.apply = apply_and_fail
    return job


def make_messages_df(spark, *rows):
    """Build a DataFrame of on-time messages for one site from ``(message_id, event_time, no2)`` tuples."""
    messages = [
        {
            "message_id": message_id,
            "site_id": 1,
            "date_time": parse_timestamp(event_time),
            "received_at": parse_timestamp(event_time),
            "no2": no2,
        }
        for message_id, event_time, no2 in rows
    ]
    return make_df(spark, READING_FEED, messages)


def test_job_processes_new_files_and_requires_checkpoint_to_restart(spark, tmp_path):
    def write_feed_file(message_id):
        message = {
            "message_id": message_id,
            "received_at": parse_timestamp(f"2025-01-0{message_id}"),
            "site_id": 1,
        }
        write_table(tmp_path / "next.parquet", READING_FEED, [message])
        (tmp_path / "next.parquet").rename(tmp_path / "feed" / f"{message_id}.parquet")

    (tmp_path / "feed").mkdir()
    job = SensorSessions(spark, str(tmp_path / "job"))
    stream_df = stream_parquet(spark, str(tmp_path / "feed"), READING_FEED)
    query = job.start(stream_df, every="200 milliseconds")
    for message_id in (1, 2):
        write_feed_file(message_id)
        query.processAllAvailable()
        assert job.result().count() == message_id
    query.stop()

    (tmp_path / "job/checkpoint").rename(tmp_path / "mislaid")
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        job.run(stream_df)


def test_each_message_is_stored_or_quarantined_exactly_once(
    spark, awkward_data, tmp_path
):
    feed_df = read_table(spark, awkward_data, "reading_feed")
    ingest_job = IngestReadings(spark, str(tmp_path / "ingest"))
    daily_job = DailyMeans(spark, str(tmp_path / "daily"))
    for batch_id in range(2):
        ingest_job.apply(feed_df, batch_id)
        daily_job.apply(feed_df, batch_id)

    def read_message_ids(*logs):
        return (
            logs[0]
            .read()
            .select("message_id")
            .union(logs[1].read().select("message_id"))
        )

    all_ids_sql = "SELECT DISTINCT message_id FROM reading_feed"
    assert_matches_sql(
        read_message_ids(ingest_job.readings, ingest_job.quarantine),
        awkward_data,
        all_ids_sql,
    )
    ids_with_site_and_time_sql = (
        f"{all_ids_sql} WHERE site_id IS NOT NULL AND date_time IS NOT NULL"
    )
    assert_matches_sql(
        read_message_ids(daily_job.on_time, daily_job.untimely),
        awkward_data,
        ids_with_site_and_time_sql,
    )
    reasons = {
        row["reason"]
        for log in (ingest_job.quarantine, daily_job.untimely)
        for row in log.read().collect()
    }
    assert reasons == {
        "no_reading_id",
        "no_site_id",
        "no_time",
        "before_crop",
        "late",
        "future_dated",
    }


def test_late_data_extends_splits_and_retracts_alerts(spark, tmp_path):
    job = ThresholdAlerts(spark, str(tmp_path))
    job.apply(
        make_messages_df(
            spark,
            (1, "2025-01-01", 100.0),
            (2, "2025-01-02", 150.0),
            (3, "2025-01-04", 80.0),
        ),
        0,
    )
    assert_rows_equal(job.result(), [(1, parse_timestamp("2025-01-02"), None, 2, 150)])

    job.apply(
        make_messages_df(spark, (4, "2025-01-05", 120.0), (5, "2025-01-06", 79.0)), 1
    )
    assert_rows_equal(
        job.result(),
        [(1, parse_timestamp("2025-01-02"), parse_timestamp("2025-01-06"), 3, 150)],
    )

    second_alert = (
        1,
        parse_timestamp("2025-01-05"),
        parse_timestamp("2025-01-06"),
        1,
        120,
    )
    job.apply(make_messages_df(spark, (6, "2025-01-03", 10.0)), 2)
    assert_rows_equal(
        job.result(),
        [
            (1, parse_timestamp("2025-01-02"), parse_timestamp("2025-01-03"), 1, 150),
            second_alert,
        ],
    )

    job.apply(
        make_messages_df(spark, (7, "2025-01-02", 90.0), (0, "2025-01-05", 0.0)), 3
    )
    assert_rows_equal(job.result(), [second_alert])


def test_late_message_merges_two_sessions_without_rewriting_older_sessions(
    spark, tmp_path
):
    job = SensorSessions(spark, str(tmp_path))
    job.apply(
        make_messages_df(
            spark,
            (1, "2024-12-01", 1.0),
            (2, "2025-01-01 22:00", 1.0),
            (3, "2025-01-02 01:00", 1.0),
        ),
        0,
    )
    assert job.result().count() == 3
    oldest_file = min(job.result().inputFiles())

    job.apply(make_messages_df(spark, (4, "2025-01-02 00:30", 1.0)), 1)
    sessions_df = job.result().select("last_received", "message_count")
    assert_rows_equal(
        sessions_df,
        [(parse_timestamp("2024-12-01"), 1), (parse_timestamp("2025-01-02 01:00"), 3)],
    )
    assert oldest_file in job.result().inputFiles()


def test_landing_files_are_loaded_exactly_once(
    spark, awkward_data, awkward_rows, tmp_path
):
    def make_job():
        return LoadExports(spark, str(tmp_path / "job"), str(tmp_path / "landing"))

    write_text_files(tmp_path / "landing", dict(awkward_rows["export_files"][2:]))
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        inject_failure_before_commit(make_job()).follow()
    write_text_files(tmp_path / "landing", dict(awkward_rows["export_files"][:2]))
    make_job().follow(files_per_batch=1)

    job = make_job()
    ledger_sql = load_sql_definition("stream_export_files")
    assert_matches_sql(job.follow(), awkward_data, ledger_sql)
    for log, column in ((job.readings, "loaded_lines"), (job.quarantine, "bad_lines")):
        line_counts_sql = f"SELECT file_name, {column} AS count FROM ({ledger_sql}) WHERE {column} > 0"
        assert_matches_sql(
            log.read().groupBy("file_name").count(), awkward_data, line_counts_sql
        )


def test_batch_records_empty_files_and_cleans_up_intermediate_tables(
    spark, setting, tmp_path
):
    setting("spark.sql.streaming.fileSource.log.compactInterval", "2")
    files = {"a.csv": "Site_ID\n1\n", "b +%.csv": "", "c.csv": "Site_ID\n1\n2\n"}
    scratch_folder = f"{get_checkpoint_folder(spark)}/airshed"
    entries_before = list_names(spark, scratch_folder)
    job = LoadExports(
        spark, str(tmp_path / "job"), write_text_files(tmp_path / "landing", files)
    )
    assert_rows_equal(
        job.follow(files_per_batch=1).select("file_name", "data_lines"),
        zip(files, [1, 0, 2]),
    )
    assert [job.ledger.read_batch(batch_id).count() for batch_id in range(3)] == [
        1,
        1,
        1,
    ]
    assert list_names(spark, scratch_folder) == entries_before


def test_message_rewrites_only_day_partitions_of_affected_windows(spark, tmp_path):
    site_constituencies_df = make_df(
        spark, {"site_id": "bigint", "constituency_id": "bigint"}, [(1, 7)]
    )
    job = SlidingAreaMeans(spark, str(tmp_path), site_constituencies_df)
    job.apply(
        make_messages_df(
            spark, (1, "2025-01-05 12:00", 10.0), (2, "2025-01-06 12:00", 20.0)
        ),
        0,
    )
    files_before = set(job.result().inputFiles())
    job.apply(make_messages_df(spark, (3, "2025-01-06 12:30", 40.0)), 1)
    assert (
        len(files_before) == 2
        and len(files_before & set(job.result().inputFiles())) == 1
    )
    assert_rows_equal(job.result().groupBy("mean_no2").count(), [(10, 8), (30, 8)])
