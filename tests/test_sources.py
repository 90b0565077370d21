"""Test data source readers and writers."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from airshed import commands, schemas
from airshed.operators.reshape import union_by_name
from airshed.sources import network
from airshed.sources.boundaries import parse_polygons
from airshed.sources.catalog import Namespace, resolve_table_folder
from airshed.sources.delimited import read_csv_with_header, write_csv
from airshed.sources.exports import (
    bad_lines,
    select_valid_lines,
    parse_export_lines,
    read_exports,
)
from airshed.sources.parquet import read_table, write_parquet
from airshed.sources.published import PublishedTable
from airshed.workspace import unique_name
from tests.building import parse_timestamp, make_df, write_text_files
from tests.comparing import assert_rows_equal, assert_dataframes_equal

ITEM_SCHEMA = {"id": "bigint", "part": "int", "label": "string"}
SPARK_JOB_ERRORS = (PySparkException, Py4JJavaError)


def test_csv_columns_are_matched_by_header_name(spark, tmp_path):
    write_text_files(
        tmp_path,
        {
            "a.csv": 'NO2,Extra,Date_Time,Site_ID\n1.5,"x, y",2022-06-01 09:00:00+01:00,452.0\n"",,,\n'
        },
    )
    schema = {
        "site_id": "bigint",
        "date_time": "timestamp_ntz",
        "no2": "double",
        "o3": "double",
    }
    expected = [
        (452, parse_timestamp("2022-06-01 08:00"), 1.5, None),
        (None, None, None, None),
    ]
    assert_rows_equal(read_csv_with_header(spark, str(tmp_path), schema), expected)
    assert dict(read_csv_with_header(spark, str(tmp_path)).dtypes)["NO2"] == "double"


# Synthetic files, intentionally malformed.
@pytest.mark.parametrize(
    "files",
    [
        {"a.csv": "id,part\nunknown,1\n"},
        {"a.csv": "id,part\n1,ERR\n"},
        {"a.csv": "id,part\n1,2\n", "b.csv": "part,id\n1,2\n"},
    ],
)
def test_csv_schema_mismatch_fails_job(spark, tmp_path, files):
    with pytest.raises(SPARK_JOB_ERRORS):
        read_csv_with_header(
            spark, write_text_files(tmp_path, files), ITEM_SCHEMA
        ).collect()


def test_csv_without_header_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="names none of"):
        read_csv_with_header(
            spark, write_text_files(tmp_path, {"a.csv": "1,2\n"}), ITEM_SCHEMA
        )


def test_csv_round_trip_preserves_edge_case_names_and_overwrites_previous_output(
    spark, tmp_path, awkward_data
):
    stations = read_table(spark, awkward_data, "stations")
    path = str(tmp_path / "stations")
    write_csv(stations, path, header=False)
    write_csv(stations, path, header=False)
    assert_dataframes_equal(network.read_station_list(spark, path), stations)


def test_writers_refuse_to_overwrite_unrelated_files(spark, tmp_path):
    write_text_files(tmp_path, {"items/thesis.txt": "the only copy"})
    df = make_df(spark, ITEM_SCHEMA, [(1, 2, "a")])
    folder = tmp_path / "items"
    for write in (write_csv, write_parquet):
        for path in (folder, folder / "thesis.txt"):
            with pytest.raises(FileExistsError, match="thesis.txt"):
                write(df, str(path))
    with pytest.raises(FileExistsError, match="thesis.txt"):
        Namespace(spark, unique_name("test"), str(tmp_path)).create_table_as(
            "items", df
        )
    assert (folder / "thesis.txt").read_text() == "the only copy"


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_exports_split_across_partitions_match_archive(
    spark, setting, tmp_path, awkward_rows, broadcast_limit
):
    setting("spark.sql.files.maxPartitionBytes", "4k")
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    files = [
        *awkward_rows["export_files"],
        ("late header.csv", "\r\n" * 5000 + "Site_ID\r\n1\r\nSite_ID\r\n"),
    ]
    folder = write_text_files(tmp_path, dict(files) | {"notes.txt": "not\nan export"})
    archive = make_df(spark, schemas.EXPORT_FILES, files)
    assert_dataframes_equal(
        parse_export_lines(read_exports(spark, folder)), parse_export_lines(archive)
    )


def test_header_detection_is_unaffected_by_later_split_size_change(
    spark, setting, without_broadcasts, tmp_path
):
    files = {
        f"{i}.csv": "ObjectId2,Site_ID\n" + f"{i},1\n" * 300 + "bad\n"
        for i in range(12)
    }
    setting("spark.sql.files.minPartitionNum", "1")
    lines = parse_export_lines(read_exports(spark, write_text_files(tmp_path, files)))
    setting("spark.sql.files.maxPartitionBytes", "500")
    assert select_valid_lines(lines).count() == 12 * 300
    assert_rows_equal(
        bad_lines(lines), [(name, "wrong_field_count", "bad") for name in files]
    )


def test_boundary_folders_match_archive(spark, tmp_path, awkward_rows):
    write_text_files(
        tmp_path,
        {
            f"{edition}/{name}": text
            for name, edition, text in awkward_rows["boundary_files"]
        },
    )
    assert_rows_equal(
        network.read_all_boundaries(spark, str(tmp_path)),
        awkward_rows["boundary_files"],
    )


def test_boundary_edition_is_read_without_calling_input_files(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "mill_lane.geojson").write_text("{}")
    (tmp_path / "nothing.geojson").write_text("")
    monkeypatch.setattr(type(spark.range(0)), "inputFiles", None)
    assert_rows_equal(
        network.read_boundary_edition(spark, str(tmp_path), 2010),
        [("mill_lane.geojson", 2010, "{}")],
    )


def test_invalid_lines_are_quarantined_with_reason(spark):
    # Synthetic lines, each intentionally malformed.
    reasons_by_line = {
        "1,2": "wrong_field_count",
        "x,1,,,": "unreadable_reading_id",
        "1,1.5,,,": "unreadable_site_id",
        "1,1,yesterday,,": "unreadable_date_time",
        "1,1,,ERR,": "unreadable_measure",
    }
    text = "\r\n".join(
        [
            "ObjectId2,Site_ID,Date_Time,NO2,Note",
            '7,8.0,"2022-03-01T08:00:00Z",NaN,"a, ""b"""',
            *reasons_by_line,
        ]
    )
    lines = parse_export_lines(
        make_df(spark, schemas.EXPORT_FILES, [("day.csv", text)])
    )
    assert_rows_equal(
        bad_lines(lines),
        [("day.csv", reason, line) for line, reason in reasons_by_line.items()],
    )
    assert_rows_equal(
        select_valid_lines(lines),
        [
            (
                "day",
                7,
                8,
                parse_timestamp("2022-03-01 08:00"),
                *[None] * len(schemas.MEASURES),
            )
        ],
    )


def test_only_well_formed_polygons_are_read(spark):
    ring = [[0, 0, 7], [1, 0, 7], [0.1234567890123456, 1e-7, 7]]
    polygon = {"type": "Polygon", "coordinates": [ring]}
    # Synthetic files; all but the first are intentionally invalid.
    texts = [
        json.dumps(
            {
                "type": "FeatureCollection",
                "features": [5, {"geometry": "none"}, {"geometry": polygon}],
            }
        ),
        json.dumps(polygon) + "," + json.dumps(polygon),
        json.dumps(polygon).replace('"', "'"),
        json.dumps([polygon]),
        json.dumps({"type": "MultiPolygon", "coordinates": [ring]}),
        json.dumps({"type": "Polygon", "coordinates": [[ring]]}),
        json.dumps({"type": "Polygon", "coordinates": [[[0], [1], [2]]]}),
        json.dumps({"type": "Polygon", "coordinates": [[["0", "0"], *ring]]}),
        json.dumps({"type": "Polygon", "coordinates": json.dumps([ring])}),
        json.dumps({"type": "MultiLineString", "coordinates": [ring]}),
    ]
    files = make_df(
        spark,
        schemas.BOUNDARY_FILES,
        [(str(i), 1, text) for i, text in enumerate(texts)],
    )
    assert parse_polygons(files).select("file_name", "rings").collect() == [
        ("0", [[(x, y) for x, y, _ in ring]])
    ]


def test_polygon_parsing_ignores_properties_and_altitude_but_rejects_trailing_text(
    spark,
):
    polygon = '{"type":"Polygon","coordinates":[[[0,0],[1,0],[0,1],[0,0]]]}'
    # Synthetic files; those expected to yield no polygons are intentionally invalid.
    polygon_counts = {
        '{"type":"Feature","properties":{"name":"a","name":"b"},"geometry":'
        + polygon
        + "}": 1,
        polygon.replace("[0,0]", '[0,0,"n/a"]'): 1,
        polygon + '],"x":[1': 0,
        polygon + ',"seal"]': 0,
        polygon + "}": 0,
        json.dumps(polygon): 0,
        json.dumps({"type": "Feature", "geometry": polygon}): 0,
    }
    files = make_df(
        spark, schemas.BOUNDARY_FILES, [(text, 1, text) for text in polygon_counts]
    )
    assert_rows_equal(
        parse_polygons(files).select("file_name"),
        [(text,) for text, count in polygon_counts.items() if count],
    )


def test_union_matches_columns_by_name_and_keeps_duplicates(spark):
    first = make_df(spark, ITEM_SCHEMA, [(1, 2, None)])
    second = make_df(spark, {"part": "int", "id": "bigint"}, [(2, 1)])
    assert_rows_equal(union_by_name([first, second]), [(1, 2, None)] * 2)


@pytest.fixture
def store(spark, tmp_path):
    return Namespace(spark, unique_name("test"), str(tmp_path / "it's a store"))


def test_catalog_tables_support_append_by_name_and_self_overwrite(spark, store):
    store.recreate({"items": ITEM_SCHEMA})
    for item_id in (1, 2):
        store.append_rows(
            "items",
            make_df(spark, ITEM_SCHEMA, [(item_id, 7, "a")]).select(
                "label", "part", "id"
            ),
        )
    store.replace_rows("items", store.read("items").withColumn("part", col("id") * 10))
    assert_rows_equal(store.read("items"), [(1, 10, "a"), (2, 20, "a")])


@pytest.mark.parametrize("partition_columns", [(), ("label",)])
def test_failed_overwrite_preserves_existing_rows(spark, store, partition_columns):
    rows = [(1, 1, "a"), (2**40, 2, "b")]
    store.create_table_as(
        "items", make_df(spark, ITEM_SCHEMA, rows), *partition_columns
    )
    with pytest.raises(SPARK_JOB_ERRORS):
        store.replace_rows("items", store.read("items").withColumn("part", col("id")))
    assert_rows_equal(store.read("items"), rows)

    store.replace_rows("items", store.read("items").filter("id = 1"))
    assert_rows_equal(store.read("items"), rows[:1])
    assert_rows_equal(
        spark.read.parquet(resolve_table_folder(spark, store.location, "items")),
        rows[:1],
    )


def test_recreate_truncates_only_named_tables_even_from_new_namespace(spark, store):
    for table in ("items", "others"):
        store.create_table_as(table, make_df(spark, ITEM_SCHEMA, [(1, 2, "a")]))
    new_namespace = Namespace(spark, unique_name("test"), store.location)
    new_namespace.recreate({"items": ITEM_SCHEMA})
    assert new_namespace.read("items").isEmpty()
    assert dict(new_namespace.read("items").dtypes) == ITEM_SCHEMA
    assert store.read("others").count() == 1


def test_time_ordered_files_are_sorted_and_range_reads_prune_partitions(
    spark, store, awkward_data, capsys
):
    readings = read_table(spark, awkward_data, "readings")
    store.create_time_ordered("readings", readings, "date_time")
    assert store.read("readings").count() == readings.count()
    for file in Path(store.location).glob("readings/year=[12]*/*.parquet"):
        stored_times = pq.ParquetFile(file).read()["date_time"].to_pylist()
        assert stored_times == sorted(stored_times)

    actual = store.read_time_range(
        "readings", "date_time", "2021-12-31 12:00:00", "2022-01-01 03:00:00"
    )
    range_filter = "date_time >= TIMESTAMP_NTZ '2021-12-31 12:00:00' AND date_time < TIMESTAMP_NTZ '2022-01-01 03:00:00'"
    assert_dataframes_equal(actual, readings.filter(range_filter))
    actual.explain("formatted")
    plan = capsys.readouterr().out
    assert ">= 2021)" in plan.split("PartitionFilters")[1]
    assert "GreaterThanOrEqual(day,2021-12-31)" in plan


def test_partition_overwrite_preserves_other_partitions_and_earlier_snapshots(
    spark, tmp_path
):
    table = PublishedTable(spark, str(tmp_path), "part")
    original = [(1, -1, "kept"), (2, 2, "replaced"), (3, 3, "emptied")]
    table.replace(make_df(spark, ITEM_SCHEMA, original), origin="test")
    snapshot = table.read()
    unchanged_files = table.read([-1]).inputFiles()
    table.replace_partitions(
        make_df(spark, ITEM_SCHEMA, [(4, 2, "new"), (5, 5, "added")]),
        [2, 3],
        batch_id=1,
    )

    assert_rows_equal(table.read(), [(1, -1, "kept"), (4, 2, "new"), (5, 5, "added")])
    assert_rows_equal(snapshot, original)
    assert table.read([-1]).inputFiles() == unchanged_files
    assert table.notes() == {"origin": "test", "batch_id": 1}
    superseded = commands.superseded(spark, str(tmp_path)).collect()
    assert sorted(Path(row["folder"]).name for row in superseded) == [
        "part=2",
        "part=3",
    ]


def test_file_sizes_match_published_data_files(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path), "part", rebalances=False)
    table.replace(
        spark.range(60, numPartitions=3).selectExpr("id", "int(id % 2) AS part")
    )
    table.replace_partitions(
        spark.range(5, numPartitions=1).selectExpr("id", "1 AS part"), [1]
    )
    (next(tmp_path.glob("write=*/part=0")) / "_SUCCESS").touch()
    scanned = (
        table.read()
        .select("part", "_metadata.file_size", "_metadata.file_path")
        .distinct()
        .drop("file_path")
    )
    assert_rows_equal(
        scanned,
        [(part, size) for part, sizes in table.file_sizes().items() for size in sizes],
    )


@pytest.mark.parametrize("part", ["id DIV 100", "id % 20"])
def test_copy_limits_file_count_regardless_of_input_order(spark, tmp_path, part):
    table = PublishedTable(spark, str(tmp_path), "part")
    df = spark.range(2000, numPartitions=12)
    table.copy_from(df.selectExpr("id", f"{part} AS part"))
    assert_dataframes_equal(table.read().select("id"), df)
    assert len(table.read().inputFiles()) <= 12 + 20


def test_failed_write_preserves_latest_published_version(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    for version in range(6):
        table.replace(make_df(spark, ITEM_SCHEMA, [(version, 0, "a")]))
    with pytest.raises(SPARK_JOB_ERRORS):
        table.replace(
            table.read().withColumn("id", raise_error("label").cast("bigint"))
        )
    assert_rows_equal(table.read(), [(5, 0, "a")])
