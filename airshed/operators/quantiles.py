"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds a whole group in one task's memory. Here groups are counted first, and
only small ones are collected into sorted lists. Large groups are narrowed by iterative histograms to
the few small spans (value ranges) that contain the target ranks; their other values are never shuffled.
"""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr

from airshed.functions.values import prevent_inlining, non_finite_to_null
from airshed.operators.joins import join_dimension
from airshed.operators.reshape import unpivot_finite_values
from airshed.schemas import quoted
from airshed.workspace import materialize

# Maximum number of a group's values to collect into one list.
MAX_LIST_VALUES = 100_000

_HISTOGRAM_CELLS = 4096


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    list_values: int = MAX_LIST_VALUES,
) -> DataFrame:
    """Return the keys, ``measure``, ``value_count`` and quantiles for each group and column with a finite value.

    Quantile q lies at position ``q * (n - 1)`` of the sorted values and is interpolated linearly,
    so the lower quartile of 1, 2, 3, 4 is 1.75. Keys must not be null.
    """

    def aggregate_small_groups(rows: DataFrame) -> DataFrame:
        quantile_exprs = [
            f"{_list_quantile_sql('_sorted', probability)} AS {name}"
            for name, probability in quantiles.items()
        ]
        return _collect_sorted_lists(rows, keys, columns).selectExpr(
            *keys, "measure", "value_count", *quantile_exprs
        )

    rows = df.select(*keys, *non_finite_to_null(columns))
    spans = _find_large_groups(rows, keys, columns, list_values)
    if spans.isEmpty():
        return aggregate_small_groups(rows)
    if not keys:
        return _quantiles_by_spans(
            unpivot_finite_values(rows, keys, columns), spans, quantiles, list_values
        )
    large_groups, small_groups = (
        join_dimension(rows, spans, keys, how) for how in ("left_semi", "left_anti")
    )
    large_group_quantiles = _quantiles_by_spans(
        unpivot_finite_values(large_groups, keys, columns),
        spans,
        quantiles,
        list_values,
    )
    return aggregate_small_groups(small_groups).unionByName(large_group_quantiles)


def compute_median_deviations(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    list_values: int = MAX_LIST_VALUES,
    outliers_beyond: float | None = None,
) -> DataFrame:
    """Compute each group's ``value_count``, exact ``median`` and absolute deviations from the median.

    ``mad`` is the median absolute deviation and ``farthest`` the maximum. With ``outliers_beyond``, returns
    one row per group and distinct ``outlier``: a value more than ``outliers_beyond * mad`` from the median.
    """
    deviation_quantiles = {"mad": 0.5, "farthest": 1.0}
    output_columns = [*keys, "value_count", "median", *deviation_quantiles]
    is_outlier = f"abs(value - median) > {outliers_beyond}D * mad"

    def aggregate_small_groups(rows: DataFrame) -> DataFrame:
        groups = (
            _collect_sorted_lists(rows, keys, [column])
            .selectExpr("*", f"{_list_quantile_sql('_sorted', 0.5)} AS median")
            .withColumn(
                "_far",
                prevent_inlining(
                    expr("sort_array(transform(_sorted, each -> abs(each - median)))")
                ),
            )
            .withColumns(
                {
                    name: expr(_list_quantile_sql("_far", probability))
                    for name, probability in deviation_quantiles.items()
                }
            )
        )
        if outliers_beyond is None:
            return groups.select(*output_columns)
        return groups.selectExpr(
            *output_columns,
            f"explode(array_distinct(filter(_sorted, value -> {is_outlier}))) AS outlier",
        )

    rows = df.select(*keys, *non_finite_to_null([column]))
    spans = _find_large_groups(rows, keys, [column], list_values)
    if spans.isEmpty():
        return aggregate_small_groups(rows)
    values = materialize(
        unpivot_finite_values(
            join_dimension(rows, spans, keys, "left_semi"), keys, [column]
        ),
        "large_groups",
    )
    medians = _quantiles_by_spans(values, spans, {"median": 0.5}, list_values)
    medians = materialize(medians.select(*keys, "median"), "medians")
    deviations = join_dimension(values, medians, keys).selectExpr(
        *keys, "abs(value - median) AS distance"
    )
    large_group_stats = compute_exact_quantiles(
        deviations, keys, ["distance"], deviation_quantiles, list_values
    ).join(medians, list(keys))
    large_group_stats = large_group_stats.select(*output_columns)
    if outliers_beyond is not None:
        outliers = join_dimension(values, large_group_stats, keys).filter(is_outlier)
        large_group_stats = outliers.selectExpr(
            *output_columns, "double(value) AS outlier"
        ).distinct()
    return aggregate_small_groups(
        join_dimension(rows, spans, keys, "left_anti")
    ).unionByName(large_group_stats)


def _collect_sorted_lists(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return (
        rows.groupBy(*keys)
        .agg(
            *[
                expr(f"collect_list(double({name})) AS {name}")
                for name in map(quoted, columns)
            ]
        )
        .unpivot(list(keys), list(columns), "measure", "_values")
        .filter("size(_values) > 0")
        .selectExpr(
            *keys,
            "measure",
            "bigint(size(_values)) AS value_count",
            "sort_array(_values) AS _sorted",
        )
    )


def _aggregate_span(name: str) -> Column:
    value = f"double({quoted(name)})"
    return expr(
        f"struct(min({value}) AS _low, max({value}) AS _high, count({value}) AS _size) AS {quoted(name)}"
    )


def _find_large_groups(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], list_values: int
) -> DataFrame:
    """Return one initial span per column for each group with more than ``list_values`` rows.

    A span has ``_size`` values from ``_low`` to ``_high``; ``_below`` of the group's ``_total`` values precede it.
    """
    spans = (
        rows.groupBy(*keys)
        .agg(count("*").alias("_rows"), *map(_aggregate_span, columns))
        .filter(col("_rows") > list_values)
        .unpivot(list(keys), list(columns), "measure", "_span")
        .selectExpr(
            *keys, "measure", "_span.*", "0L AS _below", "_span._size AS _total"
        )
    )
    return materialize(spans, "spans")


def _quantiles_by_spans(
    values: DataFrame,
    spans: DataFrame,
    quantiles: Mapping[str, float],
    list_values: int,
) -> DataFrame:
    """Compute quantiles for the groups in ``spans``. A constant span is stored as a single-element list."""

    def value_at_rank(rank: str) -> str:
        index = f"int(least({rank} - _below, size(_sorted) - 1))"
        return (
            f"max(if({rank} - _below BETWEEN 0 AND _size - 1, _sorted[{index}], null))"
        )

    keys = [name for name in values.columns if name != "value"]
    spans = _narrow_spans(values, spans, keys, quantiles.values(), list_values)
    non_constant_spans = (
        join_dimension(values, spans.filter("_low < _high"), keys)
        .filter("value BETWEEN _low AND _high")
        .groupBy(*keys, "_below", "_size", "_total")
        .agg(expr("sort_array(collect_list(double(value))) AS _sorted"))
    )
    constant_spans = spans.filter("_low = _high").withColumn("_sorted", array("_low"))
    return (
        non_constant_spans.unionByName(
            constant_spans.select(*non_constant_spans.columns)
        )
        .groupBy(*keys, "_total")
        .agg(
            *[
                expr(f"{_interpolate(value_at_rank, '_total', probability)} AS {name}")
                for name, probability in quantiles.items()
            ]
        )
        .withColumnRenamed("_total", "value_count")
    )


def _narrow_spans(
    values: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    probabilities: Collection[float],
    list_values: int,
) -> DataFrame:
    """Split spans into histogram bins, keeping those with a target rank, until each fits in a list or is constant."""
    # Halve only on overflow: it keeps the difference of two huge doubles finite, but could make two tiny ones equal.
    normalized_value = """if(_high - _low < double('infinity'), try_divide(value - _low, _high - _low),
                  (value / 2 - _low / 2) / (_high / 2 - _low / 2))"""
    preceding_count = F.sum("_size").over(
        Window.partitionBy(*keys, "_below").orderBy("_low")
    ) - col("_size")
    positions = [f"{probability}D * (_total - 1)" for probability in probabilities]
    contains_target_rank = " OR ".join(
        f"(ceil({position}) >= _below AND floor({position}) < _below + _size)"
        for position in positions
    )
    while not spans.filter(f"_size > {list_values} AND _low < _high").isEmpty():
        bins = (
            join_dimension(values, spans, keys)
            .filter("value BETWEEN _low AND _high")
            .groupBy(
                *keys,
                "_below",
                "_total",
                expr(f"floor({normalized_value} * {_HISTOGRAM_CELLS}) AS _cell"),
            )
            .agg(_aggregate_span("value"))
            .select(*keys, "_below", "_total", "value.*")
            .withColumn("_below", col("_below") + preceding_count)
        )
        spans = materialize(bins.filter(contains_target_rank), "spans")
    return spans


def _list_quantile_sql(sorted_list: str, probability: float) -> str:
    return _interpolate(
        lambda rank: f"{sorted_list}[int({rank})]", f"size({sorted_list})", probability
    )


def _interpolate(
    value_at_rank: Callable[[str], str], total: str, probability: float
) -> str:
    """Build SQL for a linearly interpolated quantile of ``total`` values, given SQL for the value at a 0-based rank."""
    position = f"{probability}D * ({total} - 1)"
    lower = value_at_rank(f"floor({position})")
    upper = value_at_rank(f"ceil({position})")
    return f"least({lower} + ({upper} - {lower}) * ({position} - floor({position})), {upper})"
