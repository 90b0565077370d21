"""Per-group ridge regression, fitted from aggregated sums so that no group's rows are ever collected."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, pandas_udf


def fit_ridge(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    penalty: float,
) -> DataFrame:
    """Fit a ridge regression per group and return its ``weights``: the intercept, then one per feature.

    Features should have roughly unit scale, and features and target must be non-null. The L2 ``penalty``
    then shrinks the feature weights towards 0 as strongly as that many rows would, which stabilizes
    small groups. Without keys there is one group, or none if the DataFrame is empty.
    """
    terms = ["1D", *features, target]
    num_terms = len(terms)

    @pandas_udf("array<double>")
    def solve_normal_equations(sums: pd.Series) -> pd.Series:
        gram = np.zeros((len(sums), num_terms, num_terms))
        rows, columns = np.triu_indices(num_terms)
        gram[:, rows, columns] = gram[:, columns, rows] = np.stack(sums)
        normal_matrix = gram[:, :-1, :-1] + np.diag([0.0] + [penalty] * (num_terms - 2))
        return pd.Series(
            list(np.linalg.solve(normal_matrix, gram[:, :-1, -1:])[:, :, 0])
        )

    sums = ", ".join(
        f"sum({left} * {right})"
        for left, right in combinations_with_replacement(terms, 2)
    )
    aggregated = (
        df.groupBy(*keys).agg(expr(f"array({sums}) AS sums")).where("sums[0] > 0")
    )
    return aggregated.select(*keys, solve_normal_equations("sums").alias("weights"))


def linear_effect(features: Sequence[str], weights: str = "weights") -> Column:
    """Return the dot product of the features and their ``fit_ridge`` weights, excluding the intercept."""
    return expr(
        " + ".join(
            f"{weights}[{index}] * {name}" for index, name in enumerate(features, 1)
        )
    )


def linear_prediction(features: Sequence[str], weights: str = "weights") -> Column:
    """Return the prediction from the ``fit_ridge`` weights, or null if the weights are null."""
    return col(weights)[0] + linear_effect(features, weights)
