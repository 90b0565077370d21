"""Test quantiles, sigma clipping and regression against NumPy, covering the small-group and large-group code paths."""

import numpy as np
import pytest

from airshed.operators.clipping import sigma_clip
from airshed.operators.quantiles import (
    compute_exact_quantiles,
    compute_median_deviations,
)
from airshed.operators.regression import fit_ridge
from tests.building import INF, NAN, make_df
from tests.comparing import assert_rows_equal

RNG = np.random.default_rng(11)
VALUES_BY_GROUP = {
    "one value": np.array([3.0]),
    "four values": np.array([1.0, 2.0, 3.0, 4.0]),
    "one at exactly three deviations": np.array([1.1] * 9 + [2.3]),
    "all equal": np.full(300, 0.1),
    "mostly equal": np.append(np.zeros(400), RNG.normal(size=150)),
    "long tail": RNG.lognormal(0, 3, 2000),
    "close ids": 3e9 + np.arange(700.0),
    "far outliers": np.append(RNG.normal(size=500), [1e30, -1e15]),
    "shrinking for ever": 4.0 ** -np.arange(60),
}
QUANTILES = {"low": 0.0, "p25": 0.25, "p50": 0.5, "p99_8": 0.998, "high": 1.0}
PARAMETRIZE_LIST_LIMITS = pytest.mark.parametrize("list_values", [100_000, 5])


@pytest.fixture(scope="module")
def values(spark):
    rows = [
        (name, value)
        for name, group in VALUES_BY_GROUP.items()
        for value in [*group, NAN, INF, None]
    ]
    return make_df(
        spark,
        {"name": "string", "x": "double", "unused": "double"},
        rows + [("nothing finite", NAN)] * 9,
    )


@PARAMETRIZE_LIST_LIMITS
def test_quantiles_are_exact(values, list_values):
    assert_rows_equal(
        compute_exact_quantiles(
            values, ["name"], ["x", "unused"], QUANTILES, list_values
        ),
        [
            (name, "x", len(group), *np.quantile(group, list(QUANTILES.values())))
            for name, group in VALUES_BY_GROUP.items()
        ],
    )


@PARAMETRIZE_LIST_LIMITS
def test_quantiles_without_grouping_keys(values, list_values):
    all_values = np.concatenate(list(VALUES_BY_GROUP.values()))
    expected = (
        "x",
        len(all_values),
        *np.quantile(all_values, list(QUANTILES.values())),
    )
    assert_rows_equal(
        compute_exact_quantiles(values, [], ["x"], QUANTILES, list_values), [expected]
    )


def test_quantile_search_handles_full_double_range(spark):
    extremes = [-1.7e308, 0.0, 0.0, 0.0, 5e-324, 5e-324, 5e-324, 5e-324, 1.7e308]
    df = make_df(spark, {"x": "double"}, [(value,) for value in extremes])
    assert (
        compute_exact_quantiles(df, [], ["x"], {"median": 0.5}, list_values=2).first()[
            "median"
        ]
        == 5e-324
    )


@PARAMETRIZE_LIST_LIMITS
def test_median_deviations_are_exact(values, list_values):
    def compute_expected(group):
        deviations = np.abs(group - np.median(group))
        return len(group), np.median(group), np.median(deviations), deviations.max()

    actual = compute_median_deviations(values, ["name"], "x", list_values)
    assert_rows_equal(
        actual,
        [(name, *compute_expected(group)) for name, group in VALUES_BY_GROUP.items()],
    )


@pytest.mark.parametrize("list_values", [100_000, 5])
def test_outliers_are_deduplicated_for_any_group_size(spark, list_values):
    groups = {
        "large": [-40, 8, 9, 9, 10, 10, 10, 11, 13, 50, 50],
        "small": [1, 2, 3, 9, None],
        "calm": [1, 2, 3],
    }
    df = make_df(
        spark,
        {"name": "string", "x": "float"},
        [(name, x) for name in groups for x in groups[name]],
    )
    actual = compute_median_deviations(
        df, ["name"], "x", list_values, outliers_beyond=3.0
    )
    assert_rows_equal(
        actual.select("name", "outlier", "median", "mad"),
        [("large", -40, 10, 1), ("large", 50, 10, 1), ("small", 9, 2.5, 1)],
    )


@pytest.mark.parametrize("list_values", [100_000, 20, 0])
def test_sigma_clip_stops_at_convergence_or_max_iterations(values, list_values):
    def compute_expected(name, group):
        inliers = group
        for _ in range(4 if name != "one at exactly three deviations" else 0):
            inliers = inliers[np.abs(inliers - inliers.mean()) <= 3 * inliers.std()]
        return name, len(group), len(inliers), inliers.mean(), inliers.std()

    actual = sigma_clip(
        values.filter("name != 'close ids'"), ["name"], "x", 3.0, 4, list_values
    )
    assert_rows_equal(
        actual,
        [
            compute_expected(name, group)
            for name, group in VALUES_BY_GROUP.items()
            if name != "close ids"
        ],
    )


def test_ridge_regression_fits_one_model_per_group(spark):
    features = RNG.normal(size=(200, 2))
    rows = [
        (key, a, b, key + 2 * a - key * b) for key in (1, 5) for a, b in features
    ] + [(9, 1.0, 1.0, 4.0)]
    training_df = make_df(
        spark, {"key": "int", "a": "double", "b": "double", "y": "double"}, rows
    )
    weights = dict(
        fit_ridge(training_df, ["key"], ["a", "b"], "y", penalty=1e-6).collect()
    )
    assert weights == {
        1: pytest.approx([1, 2, -1]),
        5: pytest.approx([5, 2, -5]),
        9: pytest.approx([4, 0, 0], abs=1e-6),
    }
    assert fit_ridge(
        training_df.filter("key = 0"), [], ["a"], "y", penalty=1.0
    ).isEmpty()
