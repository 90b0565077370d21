"""Expressions for handling null and non-finite values.

A single NaN or infinity would propagate through a mean or maximum, so only finite values are aggregated.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr, when

from airshed.schemas import quoted


def all_not_null(*names: str) -> Column:
    """Check that all the columns are non-null. Unlike ``dropna``, this is pushed down to the scan."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))


def _is_finite_sql(name: str) -> str:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"abs({quoted(name)}) < double('infinity')"


def is_finite(name: str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return expr(_is_finite_sql(name))


def finite(name: str) -> Column:
    """Return the column's value if it is finite, otherwise null."""
    return expr(f"if({_is_finite_sql(name)}, {quoted(name)}, null)")


def non_finite_to_null(names: Iterable[str]) -> list[Column]:
    """Replace NaN and infinities with null in the named columns."""
    return [finite(name).alias(name) for name in names]


def nan_to_null(names: Iterable[str]) -> list[Column]:
    """Replace NaN with null in the named columns. Infinities are preserved."""
    return [
        expr(f"if(isnan({name}), null, {name}) AS {name}")
        for name in map(quoted, names)
    ]


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range [``low``, ``high``]. Nulls are preserved."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` so that downstream filters reuse the result instead of recomputing it.

    Spark inlines a column's expression into every filter on it, which is costly for parsing. A
    generator acts as an optimisation barrier.
    """
    return explode(array(value))
