"""Streaming jobs that ingest new readings, apply corrections and enrich messages with station details."""

from pyspark.sql import DataFrame, SparkSession

from airshed.functions.values import nan_to_null, all_not_null
from airshed.operators.asof import asof_join
from airshed.plans.reading_store import (
    ReadingStore,
    invalid_reason,
    get_rejected_messages,
)
from airshed.schemas import MEASURES, READING_FEED
from airshed.session import run_concurrently
from airshed.streaming.job import MessageLog, StreamJob, project_feed_schema

_QUARANTINE_SCHEMA = READING_FEED | {"reason": "string"}


class IngestReadings(StreamJob):
    """Appends valid messages to ``readings`` and invalid ones to ``quarantine``, exactly once.

    A message is valid if it has both IDs and a timestamp at or after the start of the study period.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.readings = MessageLog(spark, f"{folder}/readings", READING_FEED)
        self.quarantine = MessageLog(spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        validated = batch_df.withColumns(
            {**dict(zip(MEASURES, nan_to_null(MEASURES))), "reason": invalid_reason()}
        )
        run_concurrently(
            self.spark,
            lambda: self.readings.admit(validated.filter("reason IS NULL"), batch_id),
            lambda: self.quarantine.admit(
                validated.filter("reason IS NOT NULL"), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.readings.read()


class ApplyCorrections(StreamJob):
    """Upserts new and corrected readings into ``store`` and quarantines invalid messages.

    The store is initialized from ``readings`` on the job's first run.
    """

    def __init__(self, spark: SparkSession, folder: str, readings: DataFrame):
        super().__init__(spark, folder)
        self.store = ReadingStore(spark, f"{folder}/readings")
        self.store.load_if_absent(readings)
        self.quarantine = MessageLog(spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.store.merge(batch_df),
            lambda: self.quarantine.admit(get_rejected_messages(batch_df), batch_id),
        )

    def result(self) -> DataFrame:
        """Return the stored rows that were inserted or updated by a message."""
        merged = self.store.read().filter("message_id IS NOT NULL")
        return merged.select(
            "reading_id", "message_id", "was_stored", "site_id", "date_time", *MEASURES
        )


class EnrichWithStations(StreamJob):
    """Appends each message exactly once, enriched with the station details as of its event time."""

    _LABELS = {
        "version_id": "bigint",
        "station_name": "string",
        "constituency_id": "bigint",
    }

    def __init__(self, spark: SparkSession, folder: str, station_versions: DataFrame):
        super().__init__(spark, folder)
        self.versions = station_versions.select("site_id", "created_at", *self._LABELS)
        schema = project_feed_schema("site_id", "date_time", "no2") | self._LABELS
        self.labelled = MessageLog(spark, f"{folder}/labelled", schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        messages = batch_df.filter(all_not_null("site_id", "date_time")).select(
            "message_id", "received_at", "site_id", "date_time", *nan_to_null(["no2"])
        )
        new_messages = self.labelled.unseen(messages, batch_id)
        self.labelled.write(
            asof_join(new_messages, self.versions, ["site_id"], costly_facts=True),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.labelled.read().drop("received_at")
