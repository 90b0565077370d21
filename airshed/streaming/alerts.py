"""Per-site NO2 alerts that open above an upper threshold and close below a lower one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit, max_by, when

from airshed.functions.times import to_epoch_day
from airshed.functions.values import is_finite, all_not_null
from airshed.operators.joins import join_dimension
from airshed.operators.ordering import assign_range_slices, with_preceding_max
from airshed.sources.published import PublishedTable
from airshed.streaming.job import BatchLog, StreamJob, project_feed_schema, is_on_time
from airshed.workspace import materialize

_VALUES_SCHEMA = project_feed_schema("message_id", "site_id", "date_time", "no2")
_ALERTS_SCHEMA = {
    "site_id": "bigint",
    "opened_at": "timestamp_ntz",
    "closed_at": "timestamp_ntz",
    "value_count": "bigint",
    "peak_no2": "float",
}
# Partition value for open alerts; sorts after every real epoch day.
_OPEN_ALERT_SENTINEL = 2**31 - 1


def detect_alerts(
    readings: DataFrame, raise_above: float, clear_below: float
) -> DataFrame:
    """Detect alerts in each site's ``no2`` time series. ``date_time`` must be unique per site.

    A reading above ``raise_above`` opens an alert, and the next reading below ``clear_below`` closes
    it. Readings between the thresholds leave the alert state unchanged.
    """
    flagged = readings.withColumns(
        {
            "high_at": when(col("no2") > raise_above, col("date_time")),
            "low_at": when(col("no2") < clear_below, col("date_time")),
        }
    )
    sliced = assign_range_slices(flagged, ["site_id", "date_time"])
    last_high = greatest("high_at", "earlier_high_at")
    last_low = greatest("low_at", "earlier_low_at")
    in_alert = last_high.isNotNull() & (last_low.isNull() | (last_high > last_low))
    # Each interval (previous low reading, next low reading] contains at most one alert.
    return (
        with_preceding_max(sliced, ["site_id"], "date_time", ["high_at", "low_at"])
        .groupBy("site_id", "earlier_low_at")
        .agg(
            F.min("high_at").alias("opened_at"),
            F.max("low_at").alias("closed_at"),
            count_if(in_alert).alias("value_count"),
            F.max("no2").alias("peak_no2"),
        )
        .filter(all_not_null("opened_at"))
        .select(*_ALERTS_SCHEMA)
    )


class ThresholdAlerts(StreamJob):
    """Maintains the ``detect_alerts`` output for on-time readings, regardless of arrival order.

    An out-of-order reading may open, split or retract an alert, so each batch recomputes its sites
    from the site's earliest new reading, or from the start of the alert that spans that reading.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        raise_above: float = 100.0,
        clear_below: float = 80.0,
    ):
        if clear_below > raise_above:
            raise ValueError(
                "An alert must clear at or below the level that raises it."
            )
        super().__init__(spark, folder)
        self.levels = (raise_above, clear_below)
        self.values = BatchLog(
            spark, f"{folder}/values", _VALUES_SCHEMA, dated_by="date_time"
        )
        self.alerts = PublishedTable(spark, f"{folder}/alerts", "closed_day")
        self.alerts.create_if_absent(_ALERTS_SCHEMA | {"closed_day": "int"})

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_readings = batch_df.filter(
            all_not_null("site_id") & is_finite("no2") & is_on_time()
        )
        self.values.write(new_readings, batch_id)

        days = self.alerts.partitions_from(new_readings, to_epoch_day("date_time"))
        existing_alerts = self.alerts.read(days).select(*_ALERTS_SCHEMA)
        restarts = materialize(
            self._restart_times(new_readings, existing_alerts), "restarts"
        )
        unaffected = existing_alerts.join(restarts, "site_id", "left").filter(
            "restart IS NULL OR opened_at < restart"
        )
        alerts = detect_alerts(self._values_from(restarts), *self.levels).unionByName(
            unaffected.drop("restart")
        )
        closed_day = coalesce(to_epoch_day("closed_at"), lit(_OPEN_ALERT_SENTINEL))
        self.alerts.replace_partitions(
            alerts.withColumn("closed_day", closed_day), days
        )

    def result(self) -> DataFrame:
        return self.alerts.read().select(*_ALERTS_SCHEMA)

    @staticmethod
    def _restart_times(new_readings: DataFrame, alerts: DataFrame) -> DataFrame:
        """Return each site's ``restart`` time: its earliest new reading, or the start of an alert open at that time."""
        earliest = new_readings.groupBy("site_id").agg(
            F.min("date_time").alias("restart")
        )
        overlapping = (
            alerts.join(earliest, "site_id")
            .filter(
                "opened_at < restart AND (closed_at IS NULL OR closed_at >= restart)"
            )
            .selectExpr("site_id", "opened_at AS restart")
        )
        return (
            earliest.unionByName(overlapping)
            .groupBy("site_id")
            .agg(F.min("restart").alias("restart"))
        )

    def _values_from(self, restarts: DataFrame) -> DataFrame:
        """Return each site's readings from its restart time on, keeping the highest ``message_id`` per timestamp."""
        first_day = restarts.agg(F.min(to_epoch_day("restart"))).first()[0]
        days = [
            day
            for day in self.values.days()
            if first_day is not None and day >= first_day
        ]
        return (
            join_dimension(self.values.read(days), restarts, ["site_id"])
            .filter("date_time >= restart")
            .groupBy("site_id", "date_time")
            .agg(max_by("no2", "message_id").alias("no2"))
        )
