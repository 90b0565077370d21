"""Sessionization of messages by arrival time, to track when each sensor is online."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from airshed.functions.times import to_epoch_day, to_epoch_hour
from airshed.functions.values import all_not_null
from airshed.sources.published import PublishedTable
from airshed.streaming.job import (
    MessageLog,
    StreamJob,
    project_feed_schema,
    is_batch_applied,
)

_SESSIONS_SCHEMA = {
    "site_id": "bigint",
    "first_received": "timestamp_ntz",
    "last_received": "timestamp_ntz",
    "message_count": "bigint",
}


class SensorSessions(StreamJob):
    """Maintains per-site sessions, separated by inactivity gaps of at least ``gap_hours``.

    Sessions are partitioned by end day. A message can only extend or merge sessions that end after
    its arrival time minus the gap, so a batch leaves all earlier partitions untouched.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_hours: int = 3):
        if gap_hours < 1:
            raise ValueError(f"A silence lasts at least an hour; got {gap_hours}.")
        super().__init__(spark, folder)
        self.silence = expr(f"INTERVAL {gap_hours} HOUR")
        self.arrivals = MessageLog(
            spark, f"{folder}/arrivals", project_feed_schema("site_id")
        )
        self.sessions = PublishedTable(spark, f"{folder}/sessions", "last_day")
        self.sessions.create_if_absent(_SESSIONS_SCHEMA | {"last_day": "int"})

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(self.sessions, batch_id):
            return
        self.arrivals.admit(batch_df.filter(all_not_null("site_id")), batch_id)
        new_messages = self.arrivals.read_batch(batch_id)
        # The gap is at least an hour, so each clock hour can be pre-aggregated into a single interval.
        intervals = new_messages.groupBy("site_id", to_epoch_hour("received_at")).agg(
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            count("*").alias("message_count"),
        )
        with_lookback = new_messages.withColumn(
            "reach", col("received_at") - self.silence
        )
        days = self.sessions.partitions_from(with_lookback, to_epoch_day("reach"))
        merged = self._join_up(
            intervals.select(*_SESSIONS_SCHEMA).unionByName(
                self.sessions.read(days).select(*_SESSIONS_SCHEMA)
            )
        )
        self.sessions.replace_partitions(merged, days, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.sessions.read().select(*_SESSIONS_SCHEMA)

    def _join_up(self, intervals: DataFrame) -> DataFrame:
        site_window = Window.partitionBy("site_id").orderBy(
            "first_received", "last_received"
        )
        prev_max_end = F.max("last_received").over(
            site_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = when(
            col("first_received") < prev_max_end + self.silence, 0
        ).otherwise(1)
        return (
            intervals.withColumn("session", F.sum(is_new_session).over(site_window))
            .groupBy("site_id", "session")
            .agg(
                F.min("first_received").alias("first_received"),
                F.max("last_received").alias("last_received"),
                F.sum("message_count").alias("message_count"),
            )
            .withColumn("last_day", to_epoch_day("last_received"))
        )
