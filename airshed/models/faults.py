"""Sensor fault detection: find periods in which a measure deviates from its reference series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    floor,
    map_from_entries,
    row_number,
    struct,
    when,
)

from airshed.functions.sphere import has_valid_coordinates
from airshed.functions.times import to_epoch_hour, hour_start
from airshed.functions.values import finite, all_not_null
from airshed.models.features import from_log_level, to_log_level
from airshed.operators.joins import split_by_keys
from airshed.operators.sizing import size_based_task_count
from airshed.schemas import MEASURES
from airshed.workspace import materialize

# Maps a measure to the measure it normally correlates with at the same site.
COMPANION_MEASURES = {
    "nox": "no2",
    "no2": "nox",
    "no": "nox",
    "pm10": "pm2_5",
    "nvpm10": "pm10",
    "vpm10": "pm10",
    "pm2_5": "pm10",
    "nvpm2_5": "pm2_5",
    "vpm2_5": "pm2_5",
}
# Weather is compared on a linear scale, not a log scale. These divisors convert raw units to levels.
_WEATHER_SCALES = {"temperature": 20.0, "rh": 100.0, "pressure": 40.0}

_COMPARISON_KEYS = ["measure", "compared_with"]
_SITE_COMPARISON_KEYS = ["site_id", *_COMPARISON_KEYS]
_GRID_CELLS_PER_DEGREE = 10
_MAD_TO_STDDEV = 1.4826
# Even healthy sensors only agree to within about 5%.
_MIN_STDDEV = 0.05

_EXCESS_AGGREGATES = {"sites": "count", "total": "sum", "low": "min", "high": "max"}
# Trimmed mean of an area's excess, excluding the site itself and the highest and lowest sites, so that one
# faulty sensor doesn't get its peers flagged. If no sites remain, use the peer with the closest excess.
_PEER_EXCESS_SQL = """CASE
    WHEN {excess} IS NULL OR {sites} < 3 THEN NULL
    WHEN {excess} IN ({low}, {high}) THEN ({total} - {low} - {high}) / ({sites} - 2)
    WHEN {sites} > 3 THEN ({total} - {low} - {high} - {excess}) / ({sites} - 3)
    WHEN {high} - {excess} < {excess} - {low} THEN {high} ELSE {low} END"""
# Maps each reference column to SQL for its output label and for whether it is the preferred baseline.
_REFERENCES = {
    "partner": ("companion", "false"),
    "neighbours": ("'neighbours'", "true"),
    "network": ("'network'", "neighbours IS NULL"),
    "history": ("'history'", "network IS NULL"),
}
_MOMENTS = {
    "normal_blocks": "count({normal})",
    "mean_level": "avg({normal})",
    "mean_guide": "regr_avgx({normal}, {guide})",
    "sxx": "regr_sxx({normal}, {guide})",
    "sxy": "regr_sxy({normal}, {guide})",
    "syy": "regr_syy({normal}, {guide})",
}


def find_sensor_faults(
    readings: DataFrame,
    stations: DataFrame,
    z_threshold: float = 4.0,
    block_hours: int = 6,
    min_blocks: int = 2,
    prior_blocks: int = 20,
) -> DataFrame:
    """Return the periods in which a site's measure stays far above or below its expected value.

    Each measure is ``compared_with`` its ``neighbours``: the other stations in its 0.1-degree grid cell
    and the eight adjacent cells. A real rise in pollution affects those too, so it is not flagged.
    When fewer than two of them report, the baseline falls back to the rest of the ``network``, then to
    the site's own ``history``. A measure in ``COMPANION_MEASURES`` is also compared with its companion.
    When the two diverge, the fault is attributed to the one that has flatlined, or otherwise to the one
    that is farther from its baseline.

    Readings are bucketed into blocks of ``block_hours``, and a linear regression is fitted to the inlier
    blocks of each site and comparison. The pooled network fit acts as a prior worth ``prior_blocks``
    blocks, so a short history is enough. A period is at least ``min_blocks`` consecutive blocks whose
    residuals exceed ``z_threshold`` standard deviations in the same direction. Its ``score`` is their
    mean z-score, negative if the sensor reads low; ``period_end`` is exclusive. A fault that covers
    half or more of a site's history is treated as its normal state.
    """
    num_partitions = size_based_task_count(readings)
    blocks = _with_references(
        _aggregate_site_blocks(readings, stations, block_hours, num_partitions),
        num_partitions,
    )
    comparisons = materialize(
        _build_comparisons(blocks, z_threshold, num_partitions), "comparisons", "zstd"
    )
    anomalies = _filter_anomalies(
        _score_comparisons(comparisons, prior_blocks), z_threshold
    ).withColumn("too_high", col("score") > 0)
    period_id = col("block") - row_number().over(
        Window.partitionBy(*_SITE_COMPARISON_KEYS, "too_high").orderBy("block")
    )
    return (
        anomalies.withColumn("period", period_id)
        .groupBy(*_SITE_COMPARISON_KEYS, "too_high", "period")
        .agg(
            hour_start(F.min("block") * block_hours).alias("period_start"),
            hour_start((F.max("block") + 1) * block_hours).alias("period_end"),
            _from_level(avg("level")).alias("observed_value"),
            _from_level(avg("expected")).alias("expected_value"),
            avg("score").alias("score"),
            count("*").alias("blocks"),
            expr(
                "sum(errors[measure]) >= nvl(sum(errors[compared_with]), 0) AS is_to_blame"
            ),
        )
        .filter((col("blocks") >= min_blocks) & col("is_to_blame"))
        .drop("too_high", "period", "blocks", "is_to_blame")
    )


def _to_level(measure: str) -> Column:
    return (
        finite(measure) / _WEATHER_SCALES[measure]
        if measure in _WEATHER_SCALES
        else to_log_level(finite(measure))
    )


def _from_level(level: Column) -> Column:
    weather_cases = [
        when(col("measure") == name, level * scale)
        for name, scale in _WEATHER_SCALES.items()
    ]
    return coalesce(*weather_cases, from_log_level(level))


def _aggregate_site_blocks(
    readings: DataFrame, stations: DataFrame, block_hours: int, num_partitions: int
) -> DataFrame:
    """Aggregate to one row per site and block, with each measure's ``level``, ``lead`` and ``excess``.

    The lead is the mean difference from the companion measure. The excess is the level minus the site's
    median, which makes sites comparable. ``flat`` is a bitmask with one bit per measure, set when the
    block has values from at least three hours and they are all identical.
    The measures stay in wide format through every shuffle, which is far smaller than one row per measure.
    """
    levels = [f"avg({name}) AS level_{name}" for name in MEASURES]
    companion_diffs = [
        f"avg({name} - {companion}) AS lead_{name}"
        for name, companion in COMPANION_MEASURES.items()
    ]
    flatline_mask = " + ".join(
        f"if(min({name}) = max({name}) AND bit_count(bit_or(nvl2({name}, hour_bit, 0))) >= 3, {1 << bit}, 0)"
        for bit, name in enumerate(MEASURES)
    )
    excesses = [
        f"level_{name} - median(level_{name}) OVER (PARTITION BY site_id) excess_{name}"
        for name in MEASURES
    ]
    grid_cell = [
        floor(col(name) * _GRID_CELLS_PER_DEGREE).alias(name)
        for name in ("latitude", "longitude")
    ]
    block = floor(to_epoch_hour("date_time") / block_hours).alias("block")
    hour_bit = expr("shiftleft(1, hour(date_time)) AS hour_bit")
    return (
        readings.filter(all_not_null("date_time"))
        .select("site_id", block, hour_bit, *MEASURES)
        .repartition(num_partitions, "site_id", "block")
        .withColumns({name: _to_level(name) for name in MEASURES})
        .groupBy("site_id", "block")
        .agg(*map(expr, [*levels, *companion_diffs, f"{flatline_mask} AS flat"]))
        .repartition(num_partitions, "site_id")
        .join(
            stations.filter(has_valid_coordinates()).select("site_id", *grid_cell),
            "site_id",
            "left",
        )
        .selectExpr("*", *excesses)
    )


def _with_references(blocks: DataFrame, num_partitions: int) -> DataFrame:
    """Add each measure's peer excess for the ``neighbours`` and for the rest of the ``network``.

    To avoid a self-join of stations, each row is replicated to its own latitude band and the two
    adjacent bands, and a sliding window three grid cells wide aggregates along each band.
    """
    bands = explode_outer(expr("sequence(latitude - 1, latitude + 1)"))
    replicated = blocks.repartition(num_partitions, "block").withColumn("band", bands)
    neighbour_window = "PARTITION BY block, band ORDER BY longitude RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING"
    with_neighbours = _with_peer_excess(
        replicated, "neighbours", neighbour_window, "band IS NOT NULL"
    ).filter("band <=> latitude")
    return _with_peer_excess(with_neighbours, "network", "PARTITION BY block")


def _with_peer_excess(
    blocks: DataFrame, reference: str, window_spec: str, condition: str = "true"
) -> DataFrame:
    """Add ``<reference>_<measure>``: the trimmed mean excess of the other sites in ``window_spec``."""
    window_aggs, reference_exprs = [], []
    for name in MEASURES:
        window_aggs += [
            f"{agg_func}(excess_{name}) OVER ({window_spec}) AS {stat}_{name}"
            for stat, agg_func in _EXCESS_AGGREGATES.items()
        ]
        peer_excess = _PEER_EXCESS_SQL.format(
            **{stat: f"{stat}_{name}" for stat in ("excess", *_EXCESS_AGGREGATES)}
        )
        reference_exprs.append(
            f"if({condition}, {peer_excess}, NULL) AS {reference}_{name}"
        )
    return blocks.selectExpr("*", *window_aggs).selectExpr(
        *blocks.columns, *reference_exprs
    )


def _build_comparisons(
    blocks: DataFrame, z_threshold: float, num_partitions: int
) -> DataFrame:
    """Unpivot blocks to pair each ``level`` with a reference value (``guide``) and the site's ``_MOMENTS``.

    A median absolute deviation (MAD) filter excludes faulty blocks from the moments. ``is_nearest`` marks
    the best available baseline, and ``is_judged`` marks the rows to score: that baseline and the companion.
    ``is_first`` marks one row per site and comparison.
    """
    measure_stack_args = ", ".join(
        f"'{name}', level_{name}, neighbours_{name}, network_{name}, flat & {1 << bit} != 0, "
        + (
            f"'{COMPANION_MEASURES[name]}', level_{name} - lead_{name}"
            if name in COMPANION_MEASURES
            else "NULL, NULL"
        )
        for bit, name in enumerate(MEASURES)
    )
    over_series = "OVER (PARTITION BY site_id, measure)"
    deviations = []
    inliers = []
    moments = []
    comparison_stack_args = []
    for reference, metadata in _REFERENCES.items():
        deviation_col = f"distance_{reference}"
        inlier_col = f"normal_{reference}"
        robust_stddev = f"greatest(median({deviation_col}) {over_series} * {_MAD_TO_STDDEV}D, {_MIN_STDDEV}D)"
        deviations.append(
            f"abs(level - {reference} - median(level - {reference}) {over_series}) AS {deviation_col}"
        )
        inliers.append(
            f"if({deviation_col} <= double('{max(z_threshold, 1)}') * {robust_stddev}, level, NULL) AS {inlier_col}"
        )
        for name, moment in _MOMENTS.items():
            moments.append(
                f"{moment.format(normal=inlier_col, guide=reference)} {over_series} AS {name}_{reference}"
            )
        comparison_stack_args += [
            reference,
            *metadata,
            *[f"{name}_{reference}" for name in _MOMENTS],
        ]
    measure_cols = "measure, level, neighbours, network, is_flat, companion, partner"
    comparison_cols = ", ".join(["guide", "compared_with", "is_nearest", *_MOMENTS])
    block_cols = ["site_id", "measure", "block", "level", "is_flat", "is_first"]
    return (
        blocks.repartition(num_partitions, "site_id")
        .selectExpr(
            "site_id",
            "block",
            f"stack({len(MEASURES)}, {measure_stack_args}) AS ({measure_cols})",
            "0D AS history",
        )
        .filter(all_not_null("level"))
        .selectExpr("*", *deviations)
        .selectExpr("*", *inliers)
        .selectExpr("*", *moments, f"block = min(block) {over_series} AS is_first")
        .selectExpr(
            *block_cols,
            f"stack({len(_REFERENCES)}, {', '.join(comparison_stack_args)}) AS ({comparison_cols})",
        )
        .withColumn(
            "is_judged",
            all_not_null("guide")
            & (col("is_nearest") | col("compared_with").isin(*MEASURES)),
        )
        .filter("normal_blocks > 0 AND (is_judged OR is_first)")
    )


def _score_comparisons(comparisons: DataFrame, prior_blocks: int) -> DataFrame:
    """Return the ``is_judged`` comparisons with their ``expected`` level and z-score (``score``)."""
    site_comparisons = comparisons.withColumn("own_blocks", col("normal_blocks") - 1)
    # Safe to broadcast: at most four rows per measure.
    pooled_moments = (
        site_comparisons.filter("is_first")
        .groupBy(*_COMPARISON_KEYS)
        .agg(
            *[
                expr(f"sum({name}) / greatest(sum(own_blocks), 1) AS pooled_{name}")
                for name in ("sxx", "sxy", "syy")
            ]
        )
    )
    variance = f"greatest((syy - slope * sxy) / greatest(own_blocks + {prior_blocks}, 1), {_MIN_STDDEV**2}D)"
    return (
        site_comparisons.filter(col("is_judged") & all_not_null("site_id"))
        .join(broadcast(materialize(pooled_moments, "pooled")), _COMPARISON_KEYS)
        .withColumns(
            {
                name: expr(f"{name} + {prior_blocks} * pooled_{name}")
                for name in ("sxx", "sxy", "syy")
            }
        )
        .withColumn("slope", expr("nvl(try_divide(sxy, sxx), 0)"))
        .withColumn("expected", expr("mean_level + slope * (guide - mean_guide)"))
        .withColumn("score", expr(f"(level - expected) / sqrt({variance})"))
    )


def _filter_anomalies(scored: DataFrame, z_threshold: float) -> DataFrame:
    """Return comparisons beyond ``z_threshold``, with their ``errors``. Blocks without anomalies aren't shuffled."""
    is_anomaly = F.abs("score") > z_threshold
    anomalous_blocks = materialize(
        scored.filter(is_anomaly).select("site_id", "block"), "suspect_blocks"
    )
    candidates, _ = split_by_keys(scored, anomalous_blocks, "site_id", "block")
    return _with_errors(candidates).filter(is_anomaly)


def _with_errors(scored: DataFrame) -> DataFrame:
    """Add ``errors``: a map of each measure's absolute error against its baseline, per site and block."""
    error = expr("if(is_flat, double('infinity'), abs(level - expected))")
    baseline_entry = when(col("is_nearest"), struct("measure", error))
    entries = collect_list(baseline_entry).over(Window.partitionBy("site_id", "block"))
    return scored.withColumn("errors", map_from_entries(entries))
