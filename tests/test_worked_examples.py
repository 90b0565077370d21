"""Query tests on small synthetic networks, with hand-calculated results for each rule's edge cases."""

import math
import random
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest

from airshed.registry import discover_queries
from tests.building import INF, NAN, parse_timestamp, write_data_folder
from tests.comparing import assert_rows_equal

KM_PER_DEGREE = 6371 * math.pi / 180
SQUARE_WITH_HOLE_GEOJSON = '{"type":"Polygon","coordinates":[[[0,0],[4,0],[4,4],[0,4],[0,0]],[[2,2],[3,2],[3,3],[2,3],[2,2]]]}'


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables. Reading IDs are assigned in input order from 1."""

    def run_query(name, readings=(), **tables):
        readings_with_ids = [
            {"reading_id": reading_id, "site_id": 1, **row}
            for reading_id, row in enumerate(readings, 1)
        ]
        return discover_queries()[name](
            spark,
            write_data_folder(tmp_path, {"readings": readings_with_ids, **tables}),
        )

    return run_query


def timestamp_at_hour(hour):
    """Return the timestamp at the given hour offset, where hour 4 is the start of 2022."""
    return parse_timestamp("2021-12-31 20:00") + timedelta(hours=hour)


def make_hourly_readings(measure, values_by_hour, site=1):
    return [
        {"site_id": site, "date_time": timestamp_at_hour(hour), measure: value}
        for hour, value in values_by_hour.items()
    ]


def make_monthly_readings(site, no2_by_month):
    return [
        {
            "site_id": site,
            "date_time": parse_timestamp(f"2022-{month:02d}-15"),
            "no2": no2,
        }
        for month, no2 in no2_by_month.items()
    ]


def test_rolling_means_require_6_of_8_and_18_of_24_hours(run):
    o3_readings = make_hourly_readings(
        "o3", {0: 10, 0.5: 30, 1: 40, 2: 10, 3: 10, 4: 10, 5: NAN, 7: 30, 8: None}
    )
    pm2_5_readings = make_hourly_readings(
        "pm2_5", dict.fromkeys(range(17), 1) | {23: 19, 24: INF}, site=2
    )
    means_df = run("rolling_means", o3_readings + pm2_5_readings)
    assert_rows_equal(
        means_df.filter(
            "hour(hour_start) IN (1, 3, 4) AND site_id = 1 OR pm2_5_hours > 16"
        ),
        [
            (1, timestamp_at_hour(5), 5, None, 0, None),
            (1, timestamp_at_hour(7), 6, 20, 0, None),
            (1, timestamp_at_hour(8), 5, None, 0, None),
        ]
        + [
            (2, timestamp_at_hour(16), 0, None, 17, None),
            (2, timestamp_at_hour(23), 0, None, 18, 2),
            (2, timestamp_at_hour(24), 0, None, 17, None),
        ],
    )


def test_exceedances_exclude_values_at_limit_and_require_18_hours_per_day(run):
    no2_readings = make_hourly_readings("no2", {3: 300, 4: 200, 5: 100, 5.5: 302})
    pm10_by_hour = (
        dict.fromkeys(range(4, 22), 50)
        | dict.fromkeys(range(28, 46), 50.5)
        | dict.fromkeys(range(52, 69), 99)
    )
    expected = [(1, 2021, 1, 1, 300, 0, 0), (1, 2022, 2, 1, 200.5, 2, 1)]
    assert_rows_equal(
        run(
            "limit_exceedances",
            no2_readings + make_hourly_readings("pm10", pm10_by_hour),
        ),
        expected,
    )


def test_episode_spans_year_boundary_and_ends_at_limit_or_gap(run):
    no2_by_hour = {
        1: 100,
        2: 110,
        3: 140,
        4: 140,
        5: 100,
        6: 150,
        7: 150,
        9: 150,
        10: NAN,
        11: 150,
    }
    assert_rows_equal(
        run("pollution_episodes", make_hourly_readings("no2", no2_by_hour)),
        [
            (
                1,
                timestamp_at_hour(2),
                timestamp_at_hour(4),
                3,
                140,
                timestamp_at_hour(3),
                130,
            )
        ],
    )


def test_interpolates_3_hour_gap_but_not_4_hour_gap(run):
    filled_df = run(
        "fill_short_gaps",
        make_hourly_readings("no2", {0: 10, 2: NAN, 4: 30, 9: 5, 10: None}),
    )
    expected = [
        (0, 10, False),
        (1, 15, True),
        (2, 20, True),
        (3, 25, True),
        (4, 30, False),
        (9, 5, False),
    ]
    assert_rows_equal(
        filled_df,
        [
            (1, timestamp_at_hour(hour), no2, is_filled)
            for hour, no2, is_filled in expected
        ],
    )


def test_reading_with_null_measures_ends_reporting_gap(run):
    gaps_df = run(
        "reporting_gaps",
        [
            *make_hourly_readings("no2", {0: 1, 1.99: 1, 3: None, 8.5: 1}),
            {"date_time": None},
        ],
    )
    assert_rows_equal(
        gaps_df,
        [
            (1, timestamp_at_hour(2), timestamp_at_hour(3), 1),
            (1, timestamp_at_hour(4), timestamp_at_hour(8), 4),
        ],
    )


def test_data_capture_counts_distinct_hours_and_includes_empty_months(run):
    capture_df = run(
        "monthly_data_capture",
        make_hourly_readings("no2", {2: 1, 2.5: 1, 3: NAN})
        + make_monthly_readings(1, {2: 1}),
    )
    expected = [
        (date(2021, 12, 1), 744, 2, 1),
        (date(2022, 1, 1), 744, 0, 0),
        (date(2022, 2, 1), 672, 1, 1),
    ]
    assert_rows_equal(capture_df, [(1, *row, row[3] / row[1]) for row in expected])


def test_grid_uses_inverse_square_distance_weights_with_100_metre_floor(run):
    stations = [
        (1, "On the centre", 0.005, 0.005),
        (2, "One cell north", 0.015, 0.005),
        (3, "Too old", 0.005, 0.005),
    ]
    readings = (
        make_monthly_readings(1, {1: 5, 2: 15})
        + make_monthly_readings(2, {1: 50})
        + make_hourly_readings("no2", {3: 999}, site=3)
    )
    cells_df = run("pollution_grid", readings, stations=stations).filter(
        "cell_x = 0 AND cell_y IN (-3, -2, -1, 0, 3, 4)"
    )
    neighbour_weight = KM_PER_DEGREE**-2 * 1e4
    assert_rows_equal(
        cells_df,
        [
            (0, -2, 1, 10),
            (0, -1, 2, 18),
            (0, 0, 2, (1000 + 50 * neighbour_weight) / (100 + neighbour_weight)),
            (0, 3, 1, 50),
        ],
    )


def test_neighbour_correlation_matches_brute_force_on_dense_network(run):
    rng = random.Random(3)
    latitudes = {
        site: 51 + rng.random() * (0.03 if site % 4 == 0 else 0.002)
        for site in range(60)
    }
    no2_by_site = {
        site: {h: rng.randrange(50) if site else 7 for h in rng.sample(range(60), 39)}
        for site in latitudes
    }
    expected = []
    for site_a, site_b in combinations(latitudes, 2):
        distance_km, shared_hours = (
            abs(latitudes[site_a] - latitudes[site_b]) * KM_PER_DEGREE,
            no2_by_site[site_a].keys() & no2_by_site[site_b].keys(),
        )
        if distance_km <= 2 and len(shared_hours) >= 24:
            series_a, series_b = (
                np.array([no2_by_site[site][h] for h in shared_hours])
                for site in (site_a, site_b)
            )
            correlation = np.corrcoef(series_a, series_b)[0, 1] if site_a else None
            expected.append(
                (
                    site_a,
                    site_b,
                    distance_km,
                    len(shared_hours),
                    correlation,
                    np.abs(series_a - series_b).mean(),
                )
            )
    readings = [
        row
        for site in no2_by_site
        for row in make_hourly_readings("no2", no2_by_site[site], site)
    ]
    stations = [(site, None, latitude, -2.5) for site, latitude in latitudes.items()]
    assert 500 < len(expected) < 1500
    assert_rows_equal(
        run("neighbour_correlation", readings, stations=stations), expected
    )


def test_trend_requires_6_months_and_is_robust_to_outlier(run):
    readings = make_monthly_readings(
        1, {1: 2, 2: 4, 3: 6, 5: 500, 8: 16, 12: 24}
    ) + make_monthly_readings(2, dict.fromkeys(range(1, 6), 1))
    assert_rows_equal(
        run("site_no2_trends", readings),
        [(1, 6, date(2022, 1, 1), date(2022, 12, 1), 24)],
    )


def test_new_high_no2_site_does_not_inflate_network_index(run):
    index_df = run(
        "network_trend_index",
        make_monthly_readings(1, {1: 10, 2: 10}) + make_monthly_readings(2, {2: 50}),
    )
    assert_rows_equal(
        index_df.drop("adjusted_no2"),
        [(date(2022, 1, 1), 1, 10), (date(2022, 2, 1), 2, 30)],
    )
    site_effects = [0, 0]
    for _ in range(10):
        month_effects = [10 - site_effects[0], (60 - sum(site_effects)) / 2]
        site_effects = [10 - sum(month_effects) / 2, 50 - month_effects[1]]
    assert month_effects[0] == pytest.approx(month_effects[1], abs=0.001)
    assert_rows_equal(
        index_df.selectExpr("month(month_start)", "adjusted_no2"),
        enumerate(month_effects, 1),
    )


def make_network_with_edge_and_hole():
    return {
        "stations": [
            (1, "In", 1, 1),
            (2, "East", 1, 3),
            (3, "Edge", 0, 1),
            (4, "Hole", 2.5, 2.5),
            (5, "Mute", 3.5, 1),
        ],
        "boundary_files": [
            ("old_town.geojson", 2010, SQUARE_WITH_HOLE_GEOJSON),
            ("moor.geojson", 2024, "{"),
        ],
        "constituencies": [(9, "old town"), (8, "old town")],
        "readings": [
            {"site_id": site, "no2": no2}
            for site, no2 in [(1, 1), (1, 2), (2, 9), (2, NAN), (3, 5), (7, 5)]
        ],
    }


def test_area_means_weight_by_reading_count_and_include_empty_areas(run):
    expected = [
        ("old_town.geojson", 2010, "old town", 3, 4, 4),
        ("moor.geojson", 2024, "moor", 0, 0, None),
    ]
    assert_rows_equal(
        run("area_means", **make_network_with_edge_and_hole()),
        [(*area, None, None) for area in expected],
    )


def test_denormalize_returns_one_row_per_reading_with_lowest_constituency_id(run):
    denormalized_df = run("denormalize_readings", **make_network_with_edge_and_hole())
    assert_rows_equal(
        denormalized_df.select("reading_id", "station_name", "constituency_id", "no2"),
        [(1, "In", 8, 1), (2, "In", 8, 2), (3, "East", 8, 9), (4, "East", 8, None)]
        + [(5, "Edge", None, 5), (6, None, None, 5)],
    )


def test_last_known_values_skip_non_finite_values_and_break_ties_by_id(run):
    readings = (
        make_hourly_readings("no2", {1: 5})
        + make_hourly_readings("no2", {1: 4, 0: 9, 3: INF})
        + make_hourly_readings("o3", {2: 7})
        + [{"co": 1}]
    )
    assert_rows_equal(
        run("last_known_values", readings),
        [
            (1, "no2", 2, timestamp_at_hour(1), 4, 7200),
            (1, "o3", 5, timestamp_at_hour(2), 7, 3600),
        ],
    )


def test_downsampling_keeps_first_last_and_earliest_min_max_per_week(run):
    points_df = run(
        "downsample_for_charts",
        make_hourly_readings(
            "no2", {0: 5, 1: 9, 2: 1, 3: 9, 4: 1, 50: 5, 51: NAN, 52: 3}
        ),
    )
    expected = [(reading_id, date(2021, 12, 27)) for reading_id in (1, 2, 3, 6)] + [
        (8, date(2022, 1, 3))
    ]
    assert_rows_equal(points_df.select("reading_id", "week_start"), expected)


def test_yearly_peaks_keep_ties_within_each_year(run):
    readings = (
        make_hourly_readings("nox", {3: 9, 4: 9, 5: 12, 6: INF})
        + make_hourly_readings("nox", {7: 12}, site=2)
        + [{"nox": 99}]
    )
    assert_rows_equal(
        run("yearly_peaks_by_measure", readings, stations=[(1, "Mill")]),
        [
            (2021, "nox", 1, 1, "Mill", timestamp_at_hour(3), 9),
            (2022, "nox", 3, 1, "Mill", timestamp_at_hour(5), 12),
        ]
        + [(2022, "nox", 5, 2, None, timestamp_at_hour(7), 12)],
    )


def test_two_hour_delay_is_not_late_and_equal_timestamp_is_not_out_of_order(run):
    hours_by_message_id = {1: (5, 3), 2: (6, 3), 3: (6, 7), 4: (7, 6)}
    feed = [
        (
            message_id,
            timestamp_at_hour(received_hour),
            None,
            1,
            timestamp_at_hour(event_hour),
        )
        for message_id, (received_hour, event_hour) in hours_by_message_id.items()
    ]
    assert_rows_equal(
        run("feed_lateness", reading_feed=[*feed, feed[1], (5, timestamp_at_hour(9))]),
        [(1, 4, 1, 5400, 10_800, 1, 1)],
    )


def test_primary_key_check_counts_null_and_nan_as_one_variant(run):
    feed = [
        (10, timestamp_at_hour(0), 1, 1, None, NAN),
        *[(11, timestamp_at_hour(0), 2, 1, None, 6.0)] * 2,
    ]
    feed += [(12, timestamp_at_hour(0), 3), *[(13, timestamp_at_hour(0))] * 2]
    assert_rows_equal(
        run("check_primary_keys", [{}, {"nox": 5}], reading_feed=feed),
        [(1, 1, 1, 1), (2, 1, 2, 2)],
    )


def test_max_length_check_accepts_text_at_code_point_limit(run):
    stations = [(1, "😀" * 45), (2, "a" * 45 + " "), (3, None)]
    checks_df = run(
        "check_column_constraints",
        stations=stations,
        raw_readings=[(1, "", None), (2, "", 1)],
    )
    assert checks_df.count() == 9
    expected = [
        ("stations", "station_name", "max_length", 3, 1),
        ("raw_readings", "site_id", "not_null", 2, 1),
    ]
    assert_rows_equal(checks_df.filter("checked_rows > 0"), expected)


def test_null_foreign_keys_are_not_orphans(run):
    versions = [(1, 1, None, None, 5), (2, 2, None, None, None)]
    orphans_df = run(
        "check_foreign_keys",
        [{}, *[{"site_id": 2}] * 2],
        stations=[(1,), (3,)],
        station_versions=versions,
    )
    expected = [("readings", "site_id", 2, 2), ("station_versions", "site_id", 2, 1)]
    assert_rows_equal(
        orphans_df, [*expected, ("station_versions", "constituency_id", 5, 1)]
    )


def test_measure_consistency_check_accepts_boundary_values(run):
    readings = [
        {"no2": 5, "nox": 5, "rh": 100},
        {"date_time": timestamp_at_hour(1), "no2": 6, "nox": 5, "rh": 0},
    ]
    readings += [{"no2": -1, "nox": INF, "rh": 100.5}]
    expected = [
        (1, "no2_above_nox", 2, 1, timestamp_at_hour(1)),
        (1, "negative_no2", 3, 1, None),
    ]
    assert_rows_equal(
        run("check_measure_consistency", readings),
        [*expected, (1, "rh_out_of_range", 3, 1, None)],
    )
