"""Tests for table updates: incremental batches, out-of-order data, idempotency, and recovery after interruption."""

from airshed.plans.monthly_rollup import MonthlyRollup
from airshed.plans.reading_store import ReadingStore
from airshed.plans.station_updates import apply_station_log
from airshed.plans.yearly_archive import YearlyArchive
from airshed.schemas import RAW_READINGS, READINGS, READING_FEED
from airshed.sources.parquet import read_tables
from airshed.sources.published import PublishedTable
from tests.building import parse_timestamp, make_df, write_table
from tests.comparing import assert_rows_equal, assert_dataframes_equal


def test_bucket_is_compacted_only_after_changes_accumulate(spark, tmp_path):
    def merge_and_count(message_id, reading_ids):
        rows = [
            {"message_id": message_id, "reading_id": reading_id, "site_id": message_id}
            for reading_id in reading_ids
        ]
        store.merge(make_df(spark, READING_FEED, rows))
        return store.read().groupBy("site_id", "was_stored").count()

    store = ReadingStore(spark, str(tmp_path))
    store.load_if_absent(
        make_df(spark, READINGS, [(0, 0), (1, 0), (2, 0), (70_000, 0)])
    )
    initial_files = set(store.read().inputFiles())
    assert_rows_equal(
        merge_and_count(5, [1, 3]), [(0, True, 3), (5, True, 1), (5, False, 1)]
    )
    assert initial_files < set(store.read().inputFiles())

    stable_counts = [(0, True, 2), (5, True, 1), (4, True, 1), (4, False, 9_996)]
    assert_rows_equal(
        merge_and_count(4, range(1, 10_000)), [*stable_counts, (5, False, 1)]
    )
    assert len(initial_files & set(store.read().inputFiles())) == 1
    assert min(store.table.partitions()) > 0

    for message_id in (6, 7):
        assert_rows_equal(
            merge_and_count(message_id, [3]), [*stable_counts, (message_id, False, 1)]
        )


def test_reload_overwrites_only_target_year_partition(
    spark, awkward_data, tmp_path, stopping
):
    readings_df, export_df = read_tables(
        spark, awkward_data, "readings", "raw_readings"
    )
    archive = YearlyArchive(spark, str(tmp_path))
    archive.load_if_absent(readings_df)
    with stopping(PublishedTable, "_publish"):
        archive.reload_year(export_df, 2022)
    assert_dataframes_equal(archive.read(), readings_df)

    other_year_files = {
        file for file in archive.read().inputFiles() if "year=2022" not in file
    }
    archive.reload_year(export_df, 2022)
    first_reload_df = archive.read()
    archive.reload_year(export_df, 2022)
    assert_dataframes_equal(archive.read(), first_reload_df)
    assert other_year_files < set(archive.read().inputFiles())

    archive.reload_year(export_df.limit(0), 2022)
    assert set(archive.read().inputFiles()) == other_year_files


def test_reloads_year_outside_study_period(spark, tmp_path):
    archive = YearlyArchive(spark, str(tmp_path))
    archive.load_if_absent(
        make_df(
            spark,
            READINGS,
            [
                (1, 1, parse_timestamp("2024-05-01")),
                (2, 1, parse_timestamp("2023-05-01")),
            ],
        )
    )
    timestamps = [
        "2024-01-01 00:00:00",
        "2025-01-01 00:59:59+01:00",
        "2025-01-01 00:00:00",
        "2023-12-31 23:59:59",
    ]
    archive.reload_year(
        make_df(
            spark,
            RAW_READINGS,
            [(n, timestamp, 1) for n, timestamp in enumerate(timestamps, 10)],
        ),
        2024,
    )
    assert_rows_equal(archive.read().select("reading_id"), [(2,), (10,), (11,)])


def test_single_upsert_reads_and_writes_only_affected_partitions(
    spark, tmp_path, capsys
):
    rows = [
        (70_000 * month + n, 1, parse_timestamp(f"2022-0{month}-05"), 10.0 * n)
        for month in (1, 2, 3)
        for n in (1, 2)
    ]
    store = ReadingStore(spark, str(tmp_path / "store"))
    rollup = MonthlyRollup(spark, str(tmp_path / "monthly"))
    store.load_if_absent(make_df(spark, READINGS, rows))
    rollup.build_if_absent(store.read())
    update_df = make_df(
        spark,
        READING_FEED,
        [
            (
                1,
                parse_timestamp("2025-01-01"),
                70_002,
                1,
                parse_timestamp("2022-02-09"),
                60.0,
            )
        ],
    )
    store.look_up(update_df).explain("formatted")
    assert "GreaterThanOrEqual(reading_id,70002)" in capsys.readouterr().out

    # Corrupt the files for March and the other buckets so that any attempt to read them fails.
    target_bucket = store.look_up(update_df).first()["part"]
    candidate_files = [
        *tmp_path.glob("monthly/**/month_number=626/*.parquet"),
        *tmp_path.glob("store/*/*/*.parquet"),
    ]
    original_contents = {
        file: file.read_bytes()
        for file in candidate_files
        if file.parent.name != f"part={target_bucket}"
    }
    for file in original_contents:
        file.write_bytes(b"spoilt")
    rollup.refresh(store.look_up(update_df), store.pending(update_df))
    store.merge(update_df)
    for file, content in original_contents.items():
        file.write_bytes(content)

    monthly_df = rollup.read().selectExpr(
        "month(month_start)", "reading_count", "avg_nox", "max_nox", "refreshed"
    )
    assert_rows_equal(
        monthly_df, [(1, 1, 10, 10, True), (2, 3, 30, 60, True), (3, 2, 15, 20, False)]
    )
    active_files = " ".join(
        store.read().inputFiles()
        + rollup.read().inputFiles()
        + rollup.loaded.read().inputFiles()
    )
    assert len(original_contents) >= 4 and all(
        str(file) in active_files for file in original_contents
    )


def test_station_update_is_atomic_and_idempotent(
    spark, awkward_data, tmp_path, stopping
):
    stations_df, change_log_df = read_tables(
        spark, awkward_data, "stations", "station_versions"
    )
    table = PublishedTable(spark, str(tmp_path))
    table.replace(stations_df)
    with stopping(PublishedTable, "_publish"):
        apply_station_log(table, change_log_df)
    assert_dataframes_equal(table.read(), stations_df)

    first_run_df = apply_station_log(table, change_log_df)
    second_run_df = apply_station_log(table, change_log_df)
    assert_dataframes_equal(second_run_df.drop("action"), first_run_df.drop("action"))
    assert_rows_equal(second_run_df.select("action").distinct(), [("unchanged",)])
