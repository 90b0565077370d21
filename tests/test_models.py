"""Test models for holdout accuracy, absence of data leakage and recovery of synthetic effects."""

import math
from datetime import date, timedelta
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from airshed.definitions import load_sql_definition
from airshed.models import queries
from airshed.models.faults import find_sensor_faults
from airshed.models.forecasts import forecast_next_hour, predict_exceedance_days
from airshed.models.imputation import impute_pm2_5_from_pm10
from airshed.models.site_types import cluster_sites, compute_daily_profiles
from airshed.models.weather import normalise_for_weather
from airshed.registry import discover_queries
from airshed.schemas import MEASURES, STATIONS
from airshed.sources.parquet import read_table
from tests.building import INF, NAN, parse_timestamp, make_df, make_readings_df
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    assert_dataframes_equal,
)

MODEL_QUERIES = [
    query
    for query in discover_queries().values()
    if query.__module__ == queries.__name__
]
HOURLY_NO2_SUBQUERY = (
    f"(SELECT * FROM ({load_sql_definition('hourly_means')}) WHERE no2 IS NOT NULL)"
)


@pytest.fixture(scope="module")
def readings(spark, sample_data):
    return read_table(spark, sample_data, "readings")


@pytest.fixture(scope="module")
def planted_readings(spark):
    """Synthetic readings with a daily cycle, autocorrelated noise, per-site PM2.5/PM10 ratios and edge-case rows.

    The last site has no readings in the training period.
    """
    rng, rows = np.random.default_rng(8), []
    for site in range(1, 6):
        ar_noise = 0.0
        for hour in range(0 if site == 5 else -24 * 60, 24 * 30):
            ar_noise = 0.99 * ar_noise + rng.normal(0, 0.06)
            no2 = 36 * math.exp(ar_noise + 0.4 * math.sin(hour * math.pi / 6))
            pm10 = rng.lognormal(3, 0.5)
            values = {
                "no2": no2,
                "pm10": pm10,
                "pm2_5": pm10 * (0.5 + site % 4 / 20) * rng.lognormal(0, 0.05),
            }
            rows.append(
                {
                    "site_id": site,
                    "date_time": parse_timestamp("2023-01-01") + timedelta(hours=hour),
                    **values,
                }
            )
    edge_cases = [
        {},
        {"date_time": None},
        {"no2": NAN, "rh": INF},
        {"no2": -4.0, "pm10": -1.0},
        {"pm2_5": INF},
    ]
    return make_readings_df(
        spark,
        rows
        + [row | overrides for row, overrides in zip(rows[::151], cycle(edge_cases))],
    )


def compute_relative_mae(results, estimate, baseline, actual):
    """Return the ratio of the estimate's mean absolute error to the baseline's."""
    return results.selectExpr(
        f"avg(abs({estimate} - {actual})) / avg(abs({baseline} - {actual}))"
    ).first()[0]


def compute_auc(predictions):
    """Return the ROC AUC as the fraction of positive/negative pairs in which the positive day scores higher."""
    days = predictions.toPandas()
    assert days.high_probability.between(0, 1).all()
    positives, negatives = (
        days.high_probability[days.is_high == label].to_numpy()
        for label in (True, False)
    )
    return (positives[:, None] > negatives).mean()


def triple_no2_from(readings, start):
    return readings.withColumn(
        "no2", expr(f"if(date_time >= TIMESTAMP_NTZ '{start}', float(no2 * 3), no2)")
    )


@pytest.mark.parametrize("query", MODEL_QUERIES, ids=lambda query: query.__name__)
def test_output_is_finite_for_edge_cases_and_empty_for_empty_input(
    spark, awkward_data, empty_data, query
):
    assert query(spark, empty_data).isEmpty()
    assert np.isfinite(
        query(spark, awkward_data).toArrow().to_pandas().select_dtypes("float64")
    ).all(axis=None)


def test_models_learn_synthetic_patterns_despite_edge_case_rows(planted_readings):
    forecast = forecast_next_hour(planted_readings)
    assert (
        compute_relative_mae(forecast, "predicted_no2", "previous_no2", "actual_no2")
        < 0.6
    )
    assert (
        compute_relative_mae(
            forecast.where("site_id = 5"), "predicted_no2", "previous_no2", "actual_no2"
        )
        < 0.8
    )
    assert (
        compute_relative_mae(
            impute_pm2_5_from_pm10(planted_readings),
            "estimated_pm2_5",
            13,
            "observed_pm2_5",
        )
        < 0.2
    )
    assert compute_auc(predict_exceedance_days(planted_readings)) > 0.85


def test_hourly_forecast_beats_persistence_baseline(readings, sample_data):
    forecast = forecast_next_hour(readings)
    assert_matches_sql(
        forecast.drop("predicted_no2"),
        sample_data,
        f"""SELECT site_id, b.hour_start, b.no2 AS actual_no2, a.no2 AS previous_no2
            FROM {HOURLY_NO2_SUBQUERY} AS a JOIN {HOURLY_NO2_SUBQUERY} AS b USING (site_id)
            WHERE a.hour_start + INTERVAL 1 HOUR = b.hour_start AND year(b.hour_start) >= 2023""",
    )
    assert (
        compute_relative_mae(forecast, "predicted_no2", "previous_no2", "actual_no2")
        < 0.85
    )


def test_hourly_forecast_does_not_leak_future_readings(readings):
    original = forecast_next_hour(readings)
    cutoff = (
        original.where("year(hour_start) = 2024").agg(F.min("hour_start")).first()[0]
    )
    until_cutoff = f"hour_start <= TIMESTAMP_NTZ '{cutoff}'"
    perturbed = forecast_next_hour(triple_no2_from(readings, cutoff))
    assert_dataframes_equal(
        perturbed.where(until_cutoff).drop("actual_no2"),
        original.where(until_cutoff).drop("actual_no2"),
    )


def test_exceedance_days_score_higher_than_other_days(readings, sample_data):
    predictions = predict_exceedance_days(readings)
    assert_matches_sql(
        predictions.drop("high_probability"),
        sample_data,
        f"""WITH days AS (SELECT site_id, hour_start::DATE AS day, avg(no2) > 40 AS is_high
                          FROM {HOURLY_NO2_SUBQUERY} GROUP BY ALL HAVING count(*) >= 18)
            SELECT b.* FROM days AS a JOIN days AS b USING (site_id) WHERE a.day + 1 = b.day AND year(b.day) >= 2023""",
    )
    assert compute_auc(predictions) > 0.9


def test_exceedance_prediction_does_not_leak_future_readings(readings):
    original = predict_exceedance_days(readings)
    cutoff = original.where("year(day) = 2024").agg(F.min("day")).first()[0]
    probabilities = [
        [
            row["high_probability"]
            for row in predictions.where(col("day") <= cutoff)
            .orderBy("site_id", "day")
            .collect()
        ]
        for predictions in (
            original,
            predict_exceedance_days(triple_no2_from(readings, cutoff)),
        )
    ]
    assert probabilities[1] == pytest.approx(probabilities[0], abs=1e-9)


def test_models_fall_back_without_usable_training_data(readings):
    holdout = readings.where("year(date_time) >= 2023")
    assert_rows_equal(
        forecast_next_hour(holdout)
        .selectExpr("predicted_no2 = previous_no2")
        .distinct(),
        [(True,)],
    )
    assert_rows_equal(
        impute_pm2_5_from_pm10(holdout).select("estimated_pm2_5").distinct(), [(None,)]
    )
    assert_rows_equal(
        predict_exceedance_days(readings, limit=1e6)
        .select("high_probability")
        .distinct(),
        [(0.5,)],
    )


def test_pm2_5_imputation_beats_training_mean_baseline(readings, sample_data):
    imputed = impute_pm2_5_from_pm10(readings)
    assert_matches_sql(
        imputed.drop("estimated_pm2_5"),
        sample_data,
        f"""SELECT reading_id, site_id, date_time, pm10, pm2_5 AS observed_pm2_5
            FROM ({load_sql_definition("finite_readings")})
            WHERE date_time IS NOT NULL AND pm10 IS NOT NULL AND (year(date_time) >= 2023 OR pm2_5 IS NULL)""",
    )
    training_mean = (
        readings.where("year(date_time) < 2023 AND NOT isnan(pm2_5)")
        .agg(avg("pm2_5"))
        .first()[0]
    )
    assert (
        compute_relative_mae(
            imputed, "estimated_pm2_5", training_mean, "observed_pm2_5"
        )
        < 0.3
    )
    assert imputed.where("(estimated_pm2_5 >= 0) IS NOT TRUE").isEmpty()


def test_pm2_5_imputation_has_no_target_leakage(readings):
    masked_columns = {
        name: expr(f"if(year(date_time) < 2023, {name}, null)")
        for name in ("pm2_5", "vpm2_5", "nvpm2_5")
    }
    masked = impute_pm2_5_from_pm10(readings.withColumns(masked_columns))
    unmasked = impute_pm2_5_from_pm10(readings)
    assert_dataframes_equal(
        masked.drop("observed_pm2_5"), unmasked.drop("observed_pm2_5")
    )


def test_four_site_clusters_explain_most_variance(readings):
    sites = (
        cluster_sites(readings)
        .join(compute_daily_profiles(readings), "site_id")
        .orderBy("site_id")
        .toPandas()
    )
    profiles = np.stack(sites.profile)
    labels = sites.cluster_id.to_numpy()
    centroids = np.stack([profiles[labels == label].mean(axis=0) for label in labels])
    assert sites.cluster_id.unique().tolist() == [0, 1, 2, 3]
    assert sites.centre_distance.to_numpy() == pytest.approx(
        np.linalg.norm(profiles - centroids, axis=1)
    )
    assert (sites.centre_distance**2).sum() < 0.4 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_sites_cluster_by_profile_shape_not_magnitude(spark):
    start = parse_timestamp("2022-01-01")
    rows = [
        {
            "site_id": site,
            "date_time": start + timedelta(hours=hour),
            "no2": level * (1 + (hour % 24 == peak_hour)),
        }
        for site, level, peak_hour in [
            (1, 10, 8),
            (2, 10, 17),
            (3, 70, 8),
            (4, 3, 17),
            (5, -4, 8),
        ]
        for hour in range(120)
    ]
    actual = cluster_sites(make_readings_df(spark, rows)).select(
        "site_id", "cluster_id", "centre_distance"
    )
    assert_rows_equal(actual, [(1, 0, 0), (2, 1, 0), (3, 0, 0), (4, 1, 0)])


def test_weather_normalisation_recovers_synthetic_trend(spark):
    rng, rows = np.random.default_rng(2), []

    def compute_trend(site, day):
        return 20 * site * (1 - 0.03 * (day - date(2018, 1, 1)).days / 365)

    for site in (1, 2, 3):
        cold_anomaly = pressure_anomaly = 0.0
        for day_offset in range(4 * 365):
            time = parse_timestamp("2018-01-01 12:00") + timedelta(days=day_offset)
            seasonality = math.cos(2 * math.pi * day_offset / 365.25)
            cold_anomaly = 0.9 * cold_anomaly + rng.normal(0, 1.3)
            pressure_anomaly = 0.9 * pressure_anomaly + rng.normal(0, 4)
            factor = math.exp(
                0.3 * seasonality
                + 0.02 * site * cold_anomaly
                + 0.015 * pressure_anomaly
                + rng.normal(0, 0.03)
            )
            weather = {
                "temperature": 10 - 7 * seasonality - cold_anomaly,
                "pressure": 1013 + pressure_anomaly,
            }
            rows.append(
                {
                    "site_id": site,
                    "date_time": time,
                    "no2": compute_trend(site, time.date()) * factor,
                    **weather,
                }
            )

    months = normalise_for_weather(make_readings_df(spark, rows)).toPandas()
    expected = [
        compute_trend(site, start + timedelta(days=15))
        for site, start in zip(months.site_id, months.month_start)
    ]
    assert (months.observed_no2 / expected - 1).abs().mean() > 0.2
    assert (months.normalised_no2 / expected - 1).abs().mean() < 0.04


def test_detects_sensor_faults_without_flagging_pollution_episode(spark):
    rng = np.random.default_rng(4)
    start = parse_timestamp("2022-01-01")
    rows = []
    for hour in range(1440):
        ambient = (
            30 * math.exp(0.5 * math.sin(hour / 9)) * (5 if 900 <= hour < 960 else 1)
        )
        for site in range(1, 7):
            nox, no2 = (
                ambient * ratio * rng.lognormal(0, 0.08) for ratio in (1.6, 1.0)
            )
            if site == 1 and 120 <= hour < 240:
                no2 *= 0.55
            if site == 2 and 600 <= hour < 648:
                nox, no2 = nox * 0.2, no2 * 0.2
            rows.append(
                {
                    "site_id": site,
                    "date_time": start + timedelta(hours=hour),
                    "nox": nox,
                    "no2": no2,
                }
            )

    stations = make_df(
        spark,
        STATIONS,
        [(site, None, 51.45, -2.55 + site / 1000) for site in range(1, 7)],
    )
    faults = find_sensor_faults(make_readings_df(spark, rows), stations)
    first, second = [
        (start + timedelta(hours=a), start + timedelta(hours=b))
        for a, b in [(120, 240), (600, 648)]
    ]
    assert_rows_equal(
        faults.select(
            "site_id", "measure", "compared_with", "period_start", "period_end"
        ),
        [(1, "no2", "nox", *first), (1, "no2", "neighbours", *first)]
        + [(2, measure, "neighbours", *second) for measure in ("no2", "nox")],
    )


def test_missing_weather_is_imputed_from_site_without_no2(spark):
    rng = np.random.default_rng(3)
    rows = []
    cold_anomaly = 0.0
    for day_offset in range(3 * 365):
        time = parse_timestamp("2018-01-01 12:00") + timedelta(days=day_offset)
        cold_anomaly = 0.95 * cold_anomaly + rng.normal(0, 1.3)
        rows.append(
            {
                "site_id": 1,
                "date_time": time,
                "no2": (40 - day_offset / 100) * math.exp(0.06 * cold_anomaly),
            }
        )
        if day_offset % 100:
            rows.append(
                {"site_id": 2, "date_time": time, "temperature": 10 - cold_anomaly}
            )

    months = normalise_for_weather(make_readings_df(spark, rows)).toPandas()
    expected = [
        40 - ((start - date(2018, 1, 1)).days + 15) / 100
        for start in months.month_start
    ]
    assert (months.normalised_no2 / expected).std() < 0.55 * (
        months.observed_no2 / expected
    ).std()
    assert months[["day_count", "weather_days", "borrowed_days"]].sum().tolist() == [
        1095,
        0,
        1084,
    ]


def hour_of_2022(hour):
    return parse_timestamp("2022-01-01") + timedelta(hours=hour)


def detect_injected_faults(spark, hours_by_site, longitudes, faults):
    """Inject ``(site, measure, hours, factor)`` faults into a shared signal with one pollution episode and run detection."""
    rng, rows = np.random.default_rng(6), []
    for site, hours in hours_by_site.items():
        for hour in hours:
            ambient = (
                30
                * math.exp(0.5 * math.sin(hour / 9))
                * (5 if 600 <= hour < 660 else 1)
            )
            values = {measure: ambient * rng.lognormal(0, 0.08) for measure in MEASURES}
            values |= {
                "temperature": 8 + math.sin(hour / 30),
                "rh": 60.0,
                "pressure": 1000.0,
            }
            for faulty_site, measure, faulty_hours, factor in faults:
                values[measure] *= (
                    factor if site == faulty_site and hour in faulty_hours else 1
                )
            rows.append({"site_id": site, "date_time": hour_of_2022(hour), **values})
    stations = make_df(
        spark,
        STATIONS,
        [(site, None, 51.45, longitude) for site, longitude in longitudes.items()],
    )
    detected = find_sensor_faults(make_readings_df(spark, rows), stations)
    return detected.select(
        "site_id", "measure", "compared_with", "period_start", "period_end"
    )


def test_faults_are_attributed_correctly_for_any_measure_and_short_history(spark):
    hours = dict.fromkeys(range(1, 7), range(720)) | {7: range(48, 120)}
    faults = [
        (1, "o3", range(120, 240), 10),
        (1, "so2", range(120, 240), 10),
        (2, "nox", range(300, 360), 5),
        (3, "pressure", range(420, 444), 0.97),
        (7, "no2", range(72, 96), 10),
    ]
    paired_measures = {"nox": ["no2"], "no2": ["nox"]}
    assert_rows_equal(
        detect_injected_faults(
            spark, hours, {site: -2.55 + site / 1000 for site in hours}, faults
        ),
        [
            (
                site,
                measure,
                reference,
                hour_of_2022(span.start),
                hour_of_2022(span.stop),
            )
            for site, measure, span, _ in faults
            for reference in ["neighbours", *paired_measures.get(measure, [])]
        ],
    )


def test_neighbours_match_across_grid_cells_and_isolated_sites_use_fallback_references(
    spark,
):
    hours = dict.fromkeys(range(1, 5), range(480)) | {5: range(1200, 1800)}
    longitudes = {1: -2.501, 2: -2.499, 3: -2.498, 4: 1.0}
    faults = [
        (1, "o3", range(120, 240), 10),
        (4, "co", range(300, 360), 10),
        (5, "so2", range(1500, 1560), 100),
    ]
    assert_rows_equal(
        detect_injected_faults(spark, hours, longitudes, faults),
        [
            (
                site,
                measure,
                reference,
                hour_of_2022(span.start),
                hour_of_2022(span.stop),
            )
            for (site, measure, span, _), reference in zip(
                faults, ["neighbours", "network", "history"]
            )
        ],
    )


def test_flags_sensor_stuck_at_normal_value_but_not_its_paired_measure(spark):
    rows = []
    for hour in range(720):
        ambient = 30 * math.exp(math.sin(hour / 30))
        rows.append(
            {
                "site_id": 1,
                "date_time": hour_of_2022(hour),
                "nox": ambient,
                "no2": 30 if 36 <= hour < 60 else ambient,
            }
        )
    faults = find_sensor_faults(
        make_readings_df(spark, rows), make_df(spark, STATIONS, [])
    )
    assert_rows_equal(
        faults.select("measure", "compared_with", "period_start"),
        [("no2", "nox", hour_of_2022(36))],
    )
