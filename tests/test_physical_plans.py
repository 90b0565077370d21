"""Test the physical plan properties that queries need in order to scale to a much larger monitoring network."""

import re

import pytest

from airshed.registry import discover_queries

QUERIES = discover_queries()
STANDARD_QUERY_NAMES = [
    "peak_nox_reading",
    "rush_hour_means",
    "station_means",
    "monthly_station_means",
    "latest_no2_by_site",
]


@pytest.fixture
def plan_of(spark, sample_data, capsys):
    def explain(name, mode="simple"):
        QUERIES[name](spark, sample_data).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", STANDARD_QUERY_NAMES)
def test_standard_reports_prune_unused_measure_columns(plan_of, name):
    assert "so2" not in plan_of(name, "formatted")


@pytest.mark.parametrize("name", STANDARD_QUERY_NAMES)
def test_stations_are_not_broadcast_above_threshold(plan_of, without_broadcasts, name):
    broadcast_joins = re.findall(r"BroadcastHashJoin.*", plan_of(name))
    assert all("_hot_" in join for join in broadcast_joins)


@pytest.mark.parametrize(
    "name",
    [
        *STANDARD_QUERY_NAMES,
        "area_means_over_time",
        "neighbour_correlation",
        "pollution_grid",
        "stuck_sensor_runs",
    ],
)
def test_plans_use_equi_joins_and_no_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoop|Python", plan)
    single_partition_inputs = re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    assert all(
        "keys=[], functions=[partial_" in node for node in single_partition_inputs
    )


@pytest.mark.parametrize(
    "name",
    ["station_means", "latest_no2_by_site", "rolling_means", "deduplicate_site_times"],
)
def test_readings_are_partially_aggregated_before_first_shuffle(plan_of, name):
    plan_above_scan = plan_of(name).split("readings.parquet")[0]
    assert re.search("partial_|Partial", plan_above_scan.rsplit("Exchange", 1)[1])


@pytest.mark.parametrize("name", ["last_known_values", "deduplicate_site_times"])
def test_semi_join_filters_readings_before_sort(plan_of, name):
    plan_below_last_sort = plan_of(name).rsplit("Sort", 1)[1]
    assert "LeftSemi" in plan_below_last_sort.split("readings.parquet")[0]
