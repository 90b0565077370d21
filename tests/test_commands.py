"""End-to-end CLI tests, from source files to reports, on a station network small enough to verify by hand."""

import json
import re

import pytest

from airshed.cli import main
from airshed.commands import COMMANDS
from airshed.reports import standard
from airshed.sources.network import read_cleaned_readings
from airshed.workspace import unique_name
from tests.building import parse_timestamp, write_text_files
from tests.comparing import assert_rows_equal

# All of these files contain synthetic test data.
EXPORT_CSV = """\
Date_Time,Site_ID,NOx,NO2,NO,ObjectId,ObjectId2,PM2_5,VPM2_5
2014-12-31 23:00:00+00:00,1,1,1,1,,1,1,1
2015-01-01 00:00:00+00:00,1,10,4,6,,2,2,
2021-12-01 08:00:00+00:00,1,500,100,400,,3,6,0
2022-01-10 08:00:00+00:00,1,500,200,300,,4,10,2
2022-01-11 08:00:00+00:00,1,100,40,60,,5,NaN,4
2022-01-11 07:00:00+00:00,1,30,30,,,6,26,
2022-06-01 08:00:00+00:00,2.0,20,8,12,,7,,
2022-06-01 09:00:00+01:00,3,40,16,24,,8,4,1
2022-06-01 08:00:00+00:00,4,60,24,36,,9,8,3
2022-06-01 08:00:00+00:00,4,70,28,42,,10,12,-1
2022-06-01 08:00:00+00:00,5,90,36,54,,11,9,9
2022-06-01 08:00:00+00:00,,999,9,9,,12,9,9
2023-10-22 00:00:00+00:00,2,5,,5,,13,3,
2023-10-22 01:00:00+00:00,2,7,7,7,,14,7,7
,1,8,8,8,,15,8,8
"""
STATIONS_CSV = """\
1,Mill Road,7,3
2,St Anne's,1,7
3,Quay Side,2,1
4,Quay Side,5,-3
5,Edge,4,2
6,Hole,5.5,1.5
7,Notch,5,7
8,Silent,2,5
"""
ZONE_COORDINATES = {
    "north": [
        [
            [[0, 4], [4, 4], [4, 8], [0, 8], [0, 4]],
            [[1, 5], [1, 6], [2, 6], [2, 5], [1, 5]],
        ]
    ],
    "east": [[[[4, 0], [8, 0], [8, 2], [6, 2], [6, 8], [4, 8], [4, 0]]]],
    "south": [[[[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]]]],
    "west": [
        [[[-4, 0], [-2, 0], [-2, 2], [-4, 2], [-4, 0]]],
        [[[-4, 4], [-2, 4], [-2, 6], [-4, 6], [-4, 4]]],
    ],
}
MEASURES_CSV = f'measure,desc,unit\nNOx,"Nitrogen oxides, total",µg/m³\nTemperature,Air temperature,°C\nSmoke,,{"u" * 46}\n'


def run(command, **options):
    main(
        [
            *command.split(),
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.fixture(scope="module")
def delivery(spark, tmp_path_factory):
    delivery_dir = tmp_path_factory.mktemp("delivery")
    boundary_files = {
        f"boundaries/2010/zone_{name}.geojson": json.dumps(
            {"type": "MultiPolygon", "coordinates": polygons}
        )
        for name, polygons in ZONE_COORDINATES.items()
    }
    constituencies_csv = "".join(
        f"zone {name},{constituency_id}\n"
        for constituency_id, name in enumerate(ZONE_COORDINATES, 1)
    )
    lookup_files = {
        "stations.csv": STATIONS_CSV,
        "constituencies.csv": constituencies_csv,
        "measures.csv": MEASURES_CSV,
    }
    write_text_files(
        delivery_dir,
        {
            "exports/a.csv": EXPORT_CSV,
            "exports/a again.csv": EXPORT_CSV,
            **lookup_files,
            **boundary_files,
        },
    )
    run("clean", export=delivery_dir / "exports/a.csv", output=delivery_dir / "cleaned")
    return delivery_dir


@pytest.fixture(scope="module")
def network(delivery):
    relative_paths = {
        "stations": "stations.csv",
        "constituencies": "constituencies.csv",
        "boundaries": "boundaries/2010",
    }
    return {option: delivery / path for option, path in relative_paths.items()}


def assert_standard_reports(read_report):
    assert_rows_equal(
        read_report("peak"),
        [
            (parse_timestamp(f"{day} 08:00"), "Mill Road", 500)
            for day in ("2021-12-01", "2022-01-10")
        ],
    )
    assert_rows_equal(
        read_report("rush_hour"),
        [("Mill Road", 10, 3), ("Quay Side", 8, 1), ("St Anne's", None, None)],
    )
    assert_rows_equal(
        read_report("all_time"),
        [("Mill Road", 11, 2), ("Quay Side", 8, 1), ("St Anne's", 3, None)],
    )
    assert read_report("monthly").collect() == [
        (12, 2021, 500, 100, 400),
        (1, 2022, 210, 90, 180),
        (1, 2015, 10, 4, 6),
    ]
    assert_rows_equal(
        read_report("latest"),
        [("Mill Road", 40), ("St Anne's", None), ("Quay Side", 16), ("Quay Side", 28)],
    )


def test_clean_date_range_is_inclusive(spark, delivery):
    cleaned_df = read_cleaned_readings(spark, str(delivery / "cleaned"))
    assert_rows_equal(
        cleaned_df.select("reading_id"),
        [(reading_id,) for reading_id in [*range(2, 12), 13]],
    )


def test_clean_date_range_is_configurable(spark, delivery, tmp_path):
    run(
        "clean",
        export=delivery / "exports/a.csv",
        output=tmp_path,
        start="2014-01-01",
        end="2015-01-01",
    )
    assert_rows_equal(
        read_cleaned_readings(spark, str(tmp_path)).select("reading_id"), [(1,), (2,)]
    )


def test_assign_excludes_stations_outside_polygon_interiors(spark, network, tmp_path):
    run("assign", **network, output=tmp_path)
    assigned_df = spark.read.parquet(str(tmp_path)).select("site_id", "constituency_id")
    assert_rows_equal(assigned_df, [(1, 1), (2, 2), (3, 3), (4, 4), (8, 2)])


def test_rows_accepted_by_relational_store_publish_over_jdbc(
    spark, delivery, network, tmp_path
):
    sources = {
        "cleaned": delivery / "cleaned",
        "measures": delivery / "measures.csv",
        **network,
    }
    run(
        "load",
        store="relational",
        **sources,
        namespace=unique_name("test"),
        location=tmp_path,
    )
    rejected_df = spark.read.parquet(str(tmp_path / "rejected/measures"))
    assert_rows_equal(
        rejected_df.select("measure", "reason"), [("Smoke", "max_length(unit)")]
    )

    run(
        "publish-store",
        location=tmp_path,
        url="jdbc:derby:memory:store;create=true",
        save_to=tmp_path / "counts",
    )
    counts_df = spark.read.parquet(str(tmp_path / "counts"))
    assert_rows_equal(
        counts_df,
        [("readings", 11), ("stations", 5), ("constituencies", 4), ("measures", 2)],
    )


def test_interrupted_run_resumes_at_first_incomplete_stage(
    spark, delivery, network, tmp_path, stopping
):
    options = {
        "exports": delivery / "exports",
        **network,
        "station_name": "Mill Road",
        "output": tmp_path,
    }
    with stopping(standard, "latest_by_site"):
        run("reports", **options)
    completed_files = set(tmp_path.rglob("*.parquet"))
    run("reports", **options)

    assert {
        file.parent.name for file in set(tmp_path.rglob("*.parquet")) ^ completed_files
    } == {"latest"}
    assert_standard_reports(
        lambda name: spark.read.parquet(str(tmp_path / "reports" / name))
    )


def test_parses_source_files_into_tables(spark, delivery, tmp_path):
    run("parse-exports", exports=delivery / "exports", output=tmp_path)
    run(
        "parse-boundaries",
        boundaries=delivery / "boundaries",
        output=tmp_path / "polygons",
    )
    counts = [
        spark.read.parquet(str(tmp_path / name)).count()
        for name in ("lines", "quarantine", "polygons")
    ]
    assert counts == [30, 0, 5]


def test_query_accepts_parameters_and_saves_csv(spark, awkward_data, tmp_path):
    run(
        "query preview_earliest_readings",
        data_dir=awkward_data,
        limit=3,
        save_to=tmp_path / "first.csv",
    )
    assert_rows_equal(
        spark.read.csv(str(tmp_path / "first.csv"), header=True).select("row_no"),
        [("1",), ("2",), ("3",)],
    )


@pytest.mark.parametrize("command", ["", "query", *COMMANDS])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([*command.split(), "--help"])
    assert "usage: airshed" in capsys.readouterr().out
