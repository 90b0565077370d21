"""A time-ordered store of readings with cheap appends and periodic compaction."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, year

from airshed.functions.times import truncate_to_day
from airshed.functions.values import nan_to_null
from airshed.operators.sizing import estimate_size_bytes
from airshed.operators.time_order import range_partition_by_time
from airshed.schemas import MEASURES
from airshed.sources.published import PublishedTable, distinct_partitions

FILE_MEGABYTES = 128

# Partition for readings with a null timestamp. Lower values are years; higher values are appended batches.
_NULL_YEAR_PARTITION = 999_999
# Number of bytes of a file to sort at a time.
_SLICE_BYTES = 4 * 2**20


class TimeOrderedStore:
    """Readings partitioned by year and sorted by time, plus one partition per uncompacted batch."""

    def __init__(
        self, spark: SparkSession, path: str, file_megabytes: float = FILE_MEGABYTES
    ):
        self.table = PublishedTable(
            spark, path, "part", rebalances=False, keeps_order=True
        )
        self._file_bytes = file_megabytes * 2**20

    def load_if_absent(self, readings: DataFrame) -> None:
        """Initialize the store from a stored table of readings. Does nothing if the store exists."""
        if not self.table.exists():
            df = _select_stored_columns(
                readings.withColumn("message_id", lit(None).cast("bigint"))
            )
            self.table.replace(self._in_order(df, estimate_size_bytes(readings)))

    def append(self, messages: DataFrame) -> None:
        """Append a batch as a new, unsorted partition without rewriting existing rows."""
        next_partition = max([_NULL_YEAR_PARTITION, *self.table.partitions()]) + 1
        self.table.replace_partitions(
            _select_stored_columns(messages).withColumn("part", lit(next_partition)), []
        )

    def compact(self) -> list[int]:
        """Atomically merge appended batches into their year partitions and compact small files.

        Row contents are unchanged. Only years that gain rows or have more than twice the files they need
        are rewritten. Returns the rewritten years.
        """
        if not self.table.partitions():
            return []
        batch_partitions = [
            partition
            for partition in self.table.partitions()
            if partition > _NULL_YEAR_PARTITION
        ]
        sizes, fragmented = {}, set()
        for partition, file_sizes in self.table.file_sizes().items():
            sizes[partition] = sum(file_sizes)
            if (
                partition <= _NULL_YEAR_PARTITION
                and len(file_sizes)
                > 2 * math.ceil(sizes[partition] / self._file_bytes) + 1
            ):
                fragmented.add(partition)

        years = sorted(
            fragmented.union(
                distinct_partitions(
                    self.table.read(batch_partitions), _year_partition()
                )
            )
        )
        if years:
            partitions = [*years, *batch_partitions]
            sorted_df = self._in_order(
                self.table.read(partitions),
                sum(sizes.get(partition, 0) for partition in partitions),
            )
            self.table.replace_partitions(sorted_df, partitions)
        return years

    def read(self) -> DataFrame:
        """Read all stored rows; ``message_id`` is null for rows from the initial load."""
        return self.table.read().drop("day", "part")

    def _in_order(self, df: DataFrame, size_bytes: int) -> DataFrame:
        num_files = max(1, math.ceil(size_bytes / self._file_bytes))
        slices_per_file = max(1, math.ceil(size_bytes / num_files / _SLICE_BYTES))
        sorted_df = range_partition_by_time(
            df.drop("day", "part"),
            "date_time",
            "reading_id",
            num_files,
            slices_per_file,
        )
        return sorted_df.withColumns(
            {"day": truncate_to_day("date_time"), "part": _year_partition()}
        )


def _year_partition() -> Column:
    return coalesce(year("date_time"), lit(_NULL_YEAR_PARTITION))


def _select_stored_columns(df: DataFrame) -> DataFrame:
    """Select the stored columns, adding ``day`` because Spark prunes Parquet row groups by DATE but not TIMESTAMP_NTZ."""
    day = truncate_to_day("date_time").alias("day")
    return df.select(
        "reading_id", "message_id", "site_id", "date_time", *nan_to_null(MEASURES), day
    )
