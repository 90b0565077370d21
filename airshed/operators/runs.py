"""Skew-resistant detection of runs of consecutive rows (gaps and islands)."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnull,
    lag,
    lead,
    max_by,
    struct,
    when,
)

from airshed.functions.times import time_bucket
from airshed.functions.values import all_not_null
from airshed.operators.aggregates import get_latest_per_key
from airshed.operators.sizing import size_based_task_count


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    compare_cols: Sequence[str],
    continues_run: Callable[[Column, Column], Column],
    min_rows: int = 1,
    chunk_duration: str = "1d",
    tie_break: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Collapse each key's time-ordered rows into one row per maximal run of at least ``min_rows``.

    ``continues_run(previous, current)`` returns whether a row extends the previous row's run. Both
    arguments are structs of ``time_col`` and ``compare_cols``. A key may have duplicate timestamps only if
    a ``tie_break`` column is given; the row with the highest value is then kept. The result has the keys,
    ``row_count``, and the structs of the run's ``first`` and ``last`` rows.

    Runs are first detected within chunks of ``chunk_duration``. Only a chunk's first and last runs can
    cross its boundaries, so merging needs at most two rows per chunk, however skewed the key is.
    Tie-breaking uses ``tasks`` tasks, by default derived from the stored size of ``df``.
    """
    chunk_keys = [*keys, "_chunk"]
    row = col("_row")
    prev_row = col("_before")
    next_row = col("_after")
    bucket = time_bucket(time_col, chunk_duration)
    partitioned = (
        df.repartition(tasks or size_based_task_count(df), *keys, bucket)
        if tie_break
        else df
    )
    rows = partitioned.withColumn("_chunk", bucket)
    if tie_break:
        rows = rows.groupBy(*chunk_keys, time_col).agg(
            *[max_by(name, tie_break).alias(name) for name in compare_cols]
        )
    rows = rows.withColumns(
        {"_time": col(time_col), "_row": struct(time_col, *compare_cols)}
    )
    chunk_window = _in_order(chunk_keys)
    rows = rows.withColumns(
        {"_before": lag(row).over(chunk_window), "_after": lead(row).over(chunk_window)}
    )
    if min_rows > 1:
        rows = rows.filter(
            prev_row.isNull()
            | next_row.isNull()
            | continues_run(prev_row, row)
            | continues_run(row, next_row)
        )
    segments = (
        rows.withColumn(
            "_piece",
            _run_number(
                chunk_window, prev_row.isNotNull() & continues_run(prev_row, row)
            ),
        )
        .groupBy(*chunk_keys, "_piece")
        .agg(
            F.min(row).alias("first"),
            F.max(row).alias("last"),
            count("*").alias("row_count"),
            F.min("_time").alias("_time"),
            bool_or(next_row.isNull()).alias("_ends_chunk"),
        )
    )

    starts_chunk = col("_piece") == 1
    at_chunk_boundary = starts_chunk | col("_ends_chunk")
    has_min_rows = col("row_count") >= min_rows
    # A key's boundary segments share one window partition (null _lane); complete runs stay partitioned by chunk.
    merge_keys = [*keys, "_lane"]
    extends_previous = starts_chunk & continues_run(
        lag("last").over(_in_order(merge_keys)), col("first")
    )
    return (
        segments.filter(at_chunk_boundary | has_min_rows)
        .withColumn("_lane", when(~at_chunk_boundary, col("_chunk")))
        .withColumn("_run", _run_number(_in_order(merge_keys), extends_previous))
        .groupBy(*merge_keys, "_run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("row_count").alias("row_count"),
        )
        .filter(has_min_rows)
        .drop("_lane", "_run")
    )


def _in_order(partition_cols: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy("_time")


def _run_number(window: WindowSpec, is_continuation: Column) -> Column:
    """Return the cumulative count of runs started up to and including the current row."""
    return F.sum(when(is_continuation, 0).otherwise(1)).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def build_change_intervals(
    log: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_break: str,
    value_cols: Sequence[str],
    chunk_duration: str = "1d",
) -> DataFrame:
    """Return the log entries that change a key's ``value_cols``, with ``valid_from`` and ``valid_to`` (SCD type 2).

    Entries with a null timestamp are ignored; for equal timestamps, the highest ``tie_break`` is kept.
    As in ``collapse_runs``, only each chunk's first and last changes are compared across chunks.
    """
    entries = get_latest_per_key(
        log.filter(all_not_null(time_col)), [*keys, time_col], [tie_break]
    ).withColumns(
        {
            "valid_from": col(time_col),
            "_chunk": time_bucket(time_col, chunk_duration),
            "_values": struct(*value_cols),
        }
    )
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy("valid_from")
    changes = (
        entries.withColumn("_before", lag("_values").over(chunk_window))
        .filter("NOT _before <=> _values")
        .withColumn("valid_to", lead("valid_from").over(chunk_window))
        .withColumn(
            "_lane", expr("if(_before IS NULL OR valid_to IS NULL, null, _chunk)")
        )
    )
    desc_window = Window.partitionBy(*keys, "_lane").orderBy(desc("valid_from"))
    is_unchanged = isnull("_before") & lead("_values").over(desc_window).eqNullSafe(
        col("_values")
    )
    later_rows_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    next_change = F.min(expr("if(_repeats, valid_to, valid_from)")).over(
        later_rows_window
    )
    return (
        changes.withColumn("_repeats", is_unchanged)
        .withColumn("valid_to", coalesce("valid_to", next_change))
        .filter("NOT _repeats")
        .select(*keys, "valid_from", "valid_to", tie_break, *value_cols)
    )
