"""Tests for column expressions."""

import pytest
from pyspark.sql.functions import col, split

from airshed.functions import sphere, text, times, values
from tests.building import INF, NAN, parse_timestamp, make_df


def evaluate_expression(spark, sql_type, inputs, expression):
    """Evaluate the expression for each input, supplied as column ``x``, and return the results in order."""
    df = make_df(spark, {"number": "int", "x": sql_type}, list(enumerate(inputs)))
    return [row[0] for row in df.orderBy("number").select(expression).collect()]


def test_parse_utc_normalizes_equivalent_timestamps(spark):
    inputs = [
        "2022-03-13 02:30:00",
        "2022-03-13T02:30:00Z",
        "2022-03-13 02:30:00.999999999",
        "2022-03-13T03:30:00.5+01:00",
        "2022-03-12 23:00:00-03:30",
    ]
    assert set(
        evaluate_expression(spark, "string", inputs, times.parse_utc(col("x")))
    ) == {parse_timestamp("2022-03-13 02:30")}


def test_parse_utc_returns_null_for_invalid_timestamps(spark):
    invalid_inputs = [
        None,
        "",
        "2022-03-01",
        "2022-3-01 08:00:00",
        "2021-02-29 08:00:00",
        "2022-03-01 23:59:60",
        "2022-03-01 08:00:00\n",
        "2022-03-01 08:00:00.",
        "2022-03-01 08:00:00 UTC",
        "2022-03-01 08:00:00+01:60",
    ]
    assert set(
        evaluate_expression(spark, "string", invalid_inputs, times.parse_utc(col("x")))
    ) == {None}


@pytest.mark.parametrize(
    ("size", "in_a_daylight_saving_gap", "before_1970"),
    [
        ("20s", "2022-03-13 02:47:40", "1969-11-30 23:59:40"),
        ("15m", "2022-03-13 02:45", "1969-11-30 23:45"),
        ("2h", "2022-03-13 02:00", "1969-11-30 22:00"),
        ("1d", "2022-03-13", "1969-11-30"),
        ("1w", "2022-03-07", "1969-11-24"),
        ("1M", "2022-03-01", "1969-11-01"),
        ("3M", "2022-01-01", "1969-10-01"),
        ("10y", "2020-01-01", "1960-01-01"),
    ],
)
def test_time_buckets(spark, size, in_a_daylight_saving_gap, before_1970):
    inputs = [
        parse_timestamp("2022-03-13 02:47:51"),
        parse_timestamp("1969-11-30 23:59:59.5"),
        None,
    ]
    expected = [
        parse_timestamp(in_a_daylight_saving_gap),
        parse_timestamp(before_1970),
        None,
    ]
    assert (
        evaluate_expression(
            spark, "timestamp_ntz", inputs, times.time_bucket("x", size)
        )
        == expected
    )


@pytest.mark.parametrize("size", ["", "M", "0d", "1.5h", "1 day"])
def test_rejects_invalid_bucket_sizes(size):
    with pytest.raises(ValueError, match="bucket size"):
        times.parse_bucket_size(size)


def test_epoch_hours_and_formatting_ignore_session_time_zone(spark):
    inputs = [
        parse_timestamp("2022-03-13 02:30:00.75"),
        parse_timestamp("1969-12-31 23:59:59"),
    ]
    hours = evaluate_expression(
        spark, "timestamp_ntz", inputs, times.hour_start(times.to_epoch_hour("x"))
    )
    assert hours == [
        parse_timestamp("2022-03-13 02:00"),
        parse_timestamp("1969-12-31 23:00"),
    ]
    formatted = evaluate_expression(
        spark, "timestamp_ntz", inputs, times.format_time("x")
    )
    assert formatted == ["2022-03-13 02:30:00", "1969-12-31 23:59:59"]


def test_parse_whole_number_preserves_precision(spark):
    cases = {
        "452.0": 452,
        "-7": -7,
        "9007199254740993.00": 9007199254740993,
        "4.5": None,
        "4 ": None,
        "9" * 20: None,
    }
    assert evaluate_expression(
        spark, "string", cases, text.parse_whole_number(col("x"))
    ) == list(cases.values())


def test_are_decimals_accepts_only_decimal_literals_and_nan(spark):
    cases = {
        "1;-.5;2.;1e-3;NaN": True,
        "1;1d": False,
        "inf": False,
        " 1": False,
        ".": False,
        "1.2.3": False,
    }
    assert evaluate_expression(
        spark, "string", cases, text.are_decimals(split("x", ";"))
    ) == list(cases.values())


def test_parse_area_name_strips_only_final_extension(spark):
    cases = {
        "Mill_Lane.geojson": "Mill Lane",
        "a.geojson.geojson": "a.geojson",
        "côte__1.5.geojson": "côte  1.5",
    }
    assert evaluate_expression(
        spark, "string", cases, text.parse_area_name(col("x"))
    ) == list(cases.values())


def test_missing_values(spark):
    inputs = [1.5, NAN, INF, -INF, None]
    assert evaluate_expression(spark, "float", inputs, values.finite("x")) == [
        1.5,
        None,
        None,
        None,
        None,
    ]
    assert evaluate_expression(
        spark, "float", inputs, values.nan_to_null(["x"])[0]
    ) == [1.5, None, INF, -INF, None]


def test_great_circle_distance_across_antimeridian(spark):
    endpoints_df = spark.range(1).withColumns(
        {
            "a": sphere.to_cartesian("0", "179.5"),
            "b": sphere.to_cartesian("0", "-179.5"),
        }
    )
    assert endpoints_df.select(sphere.great_circle_km("a", "b")).first()[
        0
    ] == pytest.approx(111.19492664)
