"""Shared streaming infrastructure: a checkpointed micro-batch loop and logs with idempotent writes.

Corrections arrive years after their readings, and a message may be redelivered at any time. A
watermark would drop such messages, and without one Spark's state store would grow unbounded. Jobs
therefore keep their state in partitioned tables, and each batch reads only the partitions it affects.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit
from pyspark.sql.streaming import StreamingQuery

from airshed.defaults import LATE_AFTER_SECONDS
from airshed.functions.times import to_epoch_day
from airshed.operators.reshape import empty_frame
from airshed.schemas import READING_FEED, Schema, to_ddl
from airshed.sources import files
from airshed.sources.published import PublishedTable
from airshed.workspace import short_lived_tables

_DAY = "day_number"
_STARTED_MARKER = "_STARTED"


class StreamJob(ABC):
    """Base class for streaming jobs. The tables and checkpoint are stored in ``folder`` and must stay together."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, because Spark can replay the last batch on restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, stream_df: DataFrame, every: str = "") -> StreamingQuery:
        """Start the query in the background, with ``every`` as the trigger interval (e.g. ``"1 minute"``).

        Without an interval, the job processes the data that arrived since its last run and then stops.
        """
        checkpoint = self._checkpoint()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = stream_df.writeStream.option("checkpointLocation", checkpoint)
        return writer.foreachBatch(self._apply_and_tidy).trigger(**trigger).start()

    def run(self, stream_df: DataFrame, every: str = "") -> DataFrame:
        """Start the job, wait for it to terminate, and return ``result``."""
        self.start(stream_df, every).awaitTermination()
        return self.result()

    def _apply_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_tables(self.spark):
            self.apply(batch_df, batch_id)

    def _checkpoint(self) -> str:
        """Create or verify the checkpoint and return its path. If lost, batch IDs would reset to 0 and overwrite data."""
        checkpoint = f"{self.folder}/checkpoint"
        if not files.exists(self.spark, f"{self.folder}/{_STARTED_MARKER}"):
            files.make_folder(self.spark, checkpoint)
            files.write_text_atomically(self.spark, self.folder, _STARTED_MARKER, "")
        elif not files.exists(self.spark, checkpoint):
            raise FileNotFoundError(
                f"{checkpoint} is gone. Restore it, or start the job in a new folder."
            )
        return checkpoint


@dataclass(frozen=True)
class BatchLog:
    """An append-only Parquet table partitioned by batch ID, so a replayed batch overwrites its own output.

    If ``dated_by`` names a timestamp column, which must be non-null, its day is the top-level partition.
    """

    spark: SparkSession
    path: str
    schema: Schema
    dated_by: str | None = None

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the given batch, using dynamic partition overwrite."""
        df = df.select(*self.schema, lit(batch_id).alias("batch_id"))
        if self.dated_by:
            df = df.withColumn(_DAY, to_epoch_day(self.dated_by)).hint(
                "rebalance", col(_DAY)
            )
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*self._partition_columns()).parquet(self.path)

    def days(self) -> list[int]:
        """Return the ``day_number`` of every non-empty day partition."""
        return files.partition_values(self.spark, self.path, _DAY)

    def read(
        self, days: Collection[int] | None = None, before_batch: int | None = None
    ) -> DataFrame:
        """Read the log, optionally filtered to the given ``days`` and to batches before ``before_batch``."""
        paths = (
            [self.path]
            if days is None
            else [f"{self.path}/{_DAY}={day}" for day in days]
        )
        df = self._read_folders(paths)
        return (
            df if before_batch is None else df.filter(col("batch_id") < before_batch)
        ).select(*self.schema)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch without listing the files of other batches."""
        folders = (
            [f"{self.path}/{_DAY}={day}" for day in self.days()]
            if self.dated_by
            else [self.path]
        )
        return self._read_folders(
            [f"{folder}/batch_id={batch_id}" for folder in folders]
        ).select(*self.schema)

    def _read_folders(self, paths: Collection[str]) -> DataFrame:
        read_schema = self.schema | self._partition_columns()
        paths = [path for path in paths if files.exists(self.spark, path)]
        if not paths:
            return empty_frame(self.spark, read_schema)
        return (
            self.spark.read.schema(to_ddl(read_schema))
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def _partition_columns(self) -> Schema:
        return (
            {_DAY: "int", "batch_id": "bigint"}
            if self.dated_by
            else {"batch_id": "bigint"}
        )


class MessageLog(BatchLog):
    """A batch log deduplicated by ``message_id``.

    A redelivered message keeps its ``received_at``, so the original can only be in the same day partition.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        super().__init__(
            spark,
            path,
            project_feed_schema("message_id", "received_at") | schema,
            "received_at",
        )

    def unseen(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Return the distinct messages that don't appear in any earlier batch."""
        if not self.days():
            return messages.distinct()
        pruning_aggs = (
            collect_set(to_epoch_day(self.dated_by)),
            F.min("message_id"),
            F.max("message_id"),
        )
        days, min_id, max_id = messages.agg(*pruning_aggs).first()
        existing = self.read(days, before_batch=batch_id).filter(
            col("message_id").between(min_id, max_id)
        )
        # A day's log is much larger than a batch. Finding duplicates with a semi join first avoids shuffling it.
        duplicates = existing.join(
            messages.select("message_id").distinct(), "message_id", "left_semi"
        )
        return messages.distinct().join(
            duplicates.select("message_id"), "message_id", "left_anti"
        )

    def admit(self, messages: DataFrame, batch_id: int) -> None:
        """Deduplicate ``messages`` with ``unseen`` and write them as the given batch."""
        self.write(self.unseen(messages.select(*self.schema), batch_id), batch_id)


def project_feed_schema(*columns: str) -> Schema:
    """Return the feed schema restricted to the given columns."""
    return {column: READING_FEED[column] for column in columns}


def is_on_time() -> Column:
    """Return whether a message arrived between its event time and ``LATE_AFTER_SECONDS`` later."""
    return expr(
        f"received_at BETWEEN date_time AND date_time + INTERVAL {LATE_AFTER_SECONDS} SECOND"
    )


def is_batch_applied(table: PublishedTable, batch_id: int) -> bool:
    """Return whether an aggregate table already includes this batch, based on the ``batch_id`` in its metadata."""
    return table.notes().get("batch_id", -1) >= batch_id
