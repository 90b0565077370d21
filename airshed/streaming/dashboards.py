"""Streaming jobs that maintain the tables behind live dashboards."""

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, sequence

from airshed.defaults import NITROGEN_OXIDES
from airshed.functions.times import (
    to_epoch_day,
    truncate_to_day,
    to_epoch_hour,
    hour_start,
)
from airshed.functions.values import finite, is_finite, nan_to_null, all_not_null
from airshed.operators.aggregates import get_latest_per_key, partial_mean_aggregates
from airshed.operators.sizing import shuffle_partitions
from airshed.schemas import MEASURES, READING_FEED
from airshed.session import run_concurrently
from airshed.sources.parquet import write_parquet
from airshed.sources.published import PublishedTable, distinct_partitions
from airshed.streaming.job import (
    MessageLog,
    StreamJob,
    project_feed_schema,
    is_batch_applied,
    is_on_time,
)


class LatestBySite(StreamJob):
    """Maintains the latest message per known station. A late message never overwrites a newer one."""

    def __init__(self, spark: SparkSession, folder: str, stations: DataFrame):
        super().__init__(spark, folder)
        self.stations = stations.select("site_id", "station_name")
        self.dashboard = PublishedTable(spark, f"{folder}/dashboard")
        self.dashboard.create_if_absent(
            dict(self.stations.dtypes)
            | project_feed_schema("message_id", "date_time", *MEASURES)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        existing = self.dashboard.read()
        messages = batch_df.select(
            "site_id", "message_id", "date_time", *nan_to_null(MEASURES)
        )
        candidates = messages.filter(all_not_null("date_time")).unionByName(
            existing.drop("station_name")
        )
        latest = get_latest_per_key(
            candidates, ["site_id"], ["date_time", "message_id"]
        )
        self.dashboard.replace(
            latest.join(self.stations, "site_id").select(*existing.columns)
        )

    def result(self) -> DataFrame:
        return self.dashboard.read()


class DailyMeans(StreamJob):
    """Maintains daily means per site from on-time messages. Late and future-dated messages go to ``untimely``."""

    _TOTALS = {
        "message_count": F.sum,
        **{
            f"{name}_{stat}": F.sum
            for name in NITROGEN_OXIDES
            for stat in ("sum", "count")
        },
        "max_no2": F.max,
    }

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.on_time = MessageLog(
            spark,
            f"{folder}/on_time",
            project_feed_schema("site_id", "date_time", *NITROGEN_OXIDES),
        )
        self.untimely = MessageLog(
            spark, f"{folder}/untimely", READING_FEED | {"reason": "string"}
        )
        self.days = PublishedTable(spark, f"{folder}/days", "day_number")
        self.days.create_if_absent(
            dict(self._daily_totals(self.on_time.read([])).dtypes)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        messages = batch_df.filter(all_not_null("site_id", "date_time"))
        reason = expr("if(received_at < date_time, 'future_dated', 'late')")
        run_concurrently(
            self.spark,
            lambda: self.on_time.admit(messages.filter(is_on_time()), batch_id),
            lambda: self.untimely.admit(
                messages.filter(~is_on_time()).withColumn("reason", reason), batch_id
            ),
        )
        increments = self._daily_totals(self.on_time.read_batch(batch_id))
        _add_to_totals(
            self.days, increments, ["site_id", "day"], self._TOTALS, batch_id
        )

    def result(self) -> DataFrame:
        means = [
            f"try_divide({name}_sum, {name}_count) AS avg_{name}"
            for name in NITROGEN_OXIDES
        ]
        return self.days.read().selectExpr(
            "site_id", "day", "message_count", *means, "max_no2"
        )

    @staticmethod
    def _daily_totals(messages: DataFrame) -> DataFrame:
        return (
            messages.groupBy("site_id", truncate_to_day("date_time").alias("day"))
            .agg(
                count("*").alias("message_count"),
                *partial_mean_aggregates(NITROGEN_OXIDES),
                F.max(finite("no2")).alias("max_no2"),
            )
            .withColumn("day_number", to_epoch_day("day"))
        )


class SlidingAreaMeans(StreamJob):
    """Maintains NO2 means per constituency over windows that slide hourly, accepting arbitrarily late data.

    ``assignments`` is the output of ``assign_primary_constituencies`` for a single boundary edition.
    """

    _TOTALS = {"message_count": F.sum, "no2_sum": F.sum, "max_no2": F.max}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        assignments: DataFrame,
        window_hours: int = 8,
    ):
        super().__init__(spark, folder)
        self.homes = assignments.select("site_id", "constituency_id")
        self.window_hours = window_hours
        self.values = MessageLog(
            spark,
            f"{folder}/values",
            project_feed_schema("site_id", "date_time", "no2"),
        )
        self.windows = PublishedTable(
            spark, f"{folder}/windows", "day_number", rebalances=False
        )
        self.windows.create_if_absent(
            dict(self._window_shares(self.values.read([]), self.homes).dtypes)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.values.admit(
            batch_df.filter(all_not_null("site_id", "date_time") & is_finite("no2")),
            batch_id,
        )
        increments = self._window_shares(
            self.values.read_batch(batch_id), self._stored_homes
        )
        _add_to_totals(
            self.windows,
            increments,
            ["constituency_id", "window_start"],
            self._TOTALS,
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.windows.read().selectExpr(
            "constituency_id",
            "window_start",
            "message_count",
            "no2_sum / message_count AS mean_no2",
            "max_no2",
        )

    @cached_property
    def _stored_homes(self) -> DataFrame:
        """Materialize the assignments once per run, on the first batch, so that just reading the result writes nothing."""
        return write_parquet(self.homes, f"{self.folder}/homes")

    def _window_shares(self, messages: DataFrame, assignments: DataFrame) -> DataFrame:
        """Compute each site-hour's contribution to each window. Pre-aggregating limits the fan-out."""
        start_hours = sequence(col("hour") - (self.window_hours - 1), col("hour"))
        return (
            messages.groupBy("site_id", to_epoch_hour("date_time").alias("hour"))
            .agg(
                count("*").alias("message_count"),
                F.sum("no2").alias("no2_sum"),
                F.max("no2").alias("max_no2"),
            )
            .join(assignments, "site_id")
            .withColumn("first_hour", explode(start_hours))
            .select(
                "constituency_id",
                hour_start(col("first_hour")).alias("window_start"),
                *self._TOTALS,
            )
            .withColumn("day_number", to_epoch_day("window_start"))
        )


def _add_to_totals(
    table: PublishedTable,
    increments: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, Callable[[str], Column]],
    batch_id: int,
) -> None:
    """Idempotently merge a batch's partial aggregates into the affected partitions."""
    if is_batch_applied(table, batch_id):
        return
    affected_partitions = (
        distinct_partitions(increments, table.partition_column)
        if table.partitions()
        else []
    )
    merged = (
        increments.unionByName(table.read(affected_partitions))
        .groupBy(*keys, table.partition_column)
        .agg(*[agg_func(name).alias(name) for name, agg_func in aggregations.items()])
    )
    if not table.rebalances:
        # Late corrections touch many days with few rows each. Rebalancing by size would give one task all those files.
        merged = merged.repartition(shuffle_partitions(merged), table.partition_column)
    table.replace_partitions(merged, affected_partitions, batch_id=batch_id)
