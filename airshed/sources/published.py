"""Versioned Parquet tables that can be read while a job updates them.

Overwriting a directory loses rows if the job fails partway. Instead, a job writes new partitions
alongside the old ones, then atomically publishes a small manifest of the table's current directories.
A failure at any point leaves the previous version intact, and unchanged partitions are never rewritten.
"""

import json
import math
import uuid
from collections.abc import Collection, Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    pmod,
    spark_partition_id,
    when,
)

from airshed.operators.reshape import empty_frame
from airshed.schemas import Schema, to_ddl
from airshed.session import unsorted_writes
from airshed.sources import files

_WHOLE_TABLE = "all"
_PREWRITTEN = "ahead"
# To avoid a shuffle, a copy may write up to this multiple of the minimum file count.
_FILE_SLACK = 4
# Approximate maximum number of rows a task sorts at once during a copy.
_ROWS_PER_SORT = 1_000_000


def distinct_partitions(df: DataFrame, partition_col: Column | str) -> list[int]:
    """Collect the sorted distinct partition values of ``df``. The table's layout bounds the result size."""
    return sorted(row[0] for row in df.select(partition_col).distinct().collect())


class Spread(NamedTuple):
    """Row distribution of a scan across tasks and partitions. ``files`` is the output file count without a shuffle."""

    rows: int
    most_task_rows: int
    tasks: int
    partitions: int
    files: int

    def merged_into(self, num_partitions: int) -> "Spread":
        """Return upper bounds on the statistics after merging into ``num_partitions`` larger partitions."""
        return self._replace(
            partitions=min(self.partitions, num_partitions),
            files=min(self.files, self.tasks * num_partitions),
        )


def compute_spread(scan_df: DataFrame, partition_col: Column) -> Spread:
    """Compute a scan's ``Spread`` in one pass over the columns that ``partition_col`` is derived from."""
    file_stats = scan_df.groupBy(
        spark_partition_id().alias("task"), partition_col.alias("partition")
    ).count()
    file_stats = file_stats.withColumn(
        "task_rows", F.sum("count").over(Window.partitionBy("task"))
    )
    stats = file_stats.agg(
        F.sum("count"),
        F.max("task_rows"),
        count_distinct("task"),
        count_distinct("partition"),
        count("*"),
    )
    return Spread(*[stat or 0 for stat in stats.first()])


def _new_write_id() -> str:
    return f"w{uuid.uuid4().hex}"


@dataclass(frozen=True)
class PublishedTable:
    """A single-writer table at ``path``, optionally partitioned by a non-null integer column.

    Rows are rebalanced by partition before writing, unless the caller handles repartitioning itself.
    With ``keeps_order``, tasks write rows without sorting, which suits tasks that write few partitions.
    """

    spark: SparkSession
    path: str
    partition_column: str | None = None
    rebalances: bool = True
    keeps_order: bool = False

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PublishedTable":
        """Open an existing table, using the partition column recorded in its manifest."""
        return cls(spark, path, cls(spark, path)._listing()["partition_column"])

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self._latest_version() > 0

    def create_if_absent(self, schema: Schema) -> None:
        """Publish an empty table if none exists."""
        if not self.exists():
            self._publish(1, schema, {}, {})

    def notes(self) -> dict[str, Any]:
        """Return the metadata committed with the data, such as the last applied batch ID."""
        return self._listing()["notes"]

    def partitions(self) -> list[int]:
        """Return the sorted values of all non-empty partitions."""
        return sorted(int(partition) for partition in self._listing()["folders"])

    def file_sizes(self) -> dict[int, list[int]]:
        """Return each partition's file sizes in bytes, without opening the files."""
        folders = self._listing()["folders"].items()
        return {
            int(key): files.data_file_sizes(self.spark, f"{self.path}/{folder}")
            for key, folder in folders
        }

    def partitions_from(self, df: DataFrame, partition_col: Column) -> list[int]:
        """Return the non-empty partitions at or above the minimum ``partition_col`` value in ``df``."""
        partitions = self.partitions()
        min_partition = df.agg(F.min(partition_col)).first()[0] if partitions else None
        return (
            []
            if min_partition is None
            else [value for value in partitions if value >= min_partition]
        )

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later commits don't affect the result."""
        manifest = self._listing()
        selected = (
            manifest["folders"].keys()
            if partitions is None
            else set(map(str, partitions))
        )
        return self._read(
            [folder for key, folder in manifest["folders"].items() if key in selected],
            manifest["schema"],
        )

    def replace(
        self,
        df: DataFrame,
        written_ahead: Mapping[str, str] | None = None,
        **notes: Any,
    ) -> None:
        """Overwrite the table with ``df`` and any rows staged in ``written_ahead``. ``df`` may read from this table."""
        self._replace(self._balanced(df), written_ahead or {}, notes)

    def write_ahead(
        self, df: DataFrame, hold_back: str
    ) -> tuple[dict[str, str], DataFrame]:
        """Stage the finalized rows of an unpartitioned table's next version and defer the rest, in one pass.

        Returns the ``written_ahead`` mapping to pass to ``replace``, and the deferred rows (``hold_back``
        is true) without that flag column. Nothing is published, and the deferred rows' directory never is.
        """
        staged_id = _new_write_id()
        deferred_id = _new_write_id()
        routed_df = df.withColumn(
            "write", when(col(hold_back), deferred_id).otherwise(staged_id)
        ).drop(hold_back)
        with unsorted_writes(df.sparkSession):
            routed_df.write.parquet(self.path, mode="append", partitionBy="write")

        def find_folders(write_id: str) -> list[str]:
            return (
                [f"write={write_id}"]
                if files.exists(self.spark, f"{self.path}/write={write_id}")
                else []
            )

        deferred_df = self._read(
            find_folders(deferred_id), dict(df.drop(hold_back).dtypes)
        )
        return {_PREWRITTEN: folder for folder in find_folders(staged_id)}, deferred_df

    def copy_from(
        self, scan_df: DataFrame, spread: Spread | None = None, **notes: Any
    ) -> None:
        """Overwrite the table from a plain scan, skipping the shuffle if rows are already clustered by partition.

        Checking this costs an extra pass over the scan unless ``spread`` is provided. Spark still
        sorts each task's rows before writing, so large tasks write a subset of the partitions per
        pass. All passes are published in a single commit.
        """
        spread = spread or compute_spread(scan_df, col(self.partition_column))
        if spread.files > _FILE_SLACK * (spread.tasks + spread.partitions):
            self.replace(scan_df, **notes)
            return
        version, folders = self._latest_version(), {}
        num_passes = math.ceil((spread.most_task_rows or 1) / _ROWS_PER_SORT)
        for pass_index in range(num_passes):
            folders |= self._write(
                scan_df.filter(
                    pmod(F.hash(self.partition_column), lit(num_passes)) == pass_index
                )
            )
        self._publish(version + 1, dict(scan_df.dtypes), folders, notes)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[int], **notes: Any
    ) -> None:
        """Atomically overwrite the given partitions and any others present in ``df``.

        A listed partition with no rows in ``df`` becomes empty.
        """
        version = self._latest_version()
        manifest = self._listing(version)
        replaced = set(map(str, partitions))
        retained = {
            key: folder
            for key, folder in manifest["folders"].items()
            if key not in replaced
        }
        written = self._write(self._balanced(df.select(*manifest["schema"])))
        self._publish(
            version + 1,
            manifest["schema"],
            retained | written,
            manifest["notes"] | notes,
        )

    def superseded_folders(self) -> list[str]:
        """List directories not in the current manifest, for a retention job to delete between writes."""
        current = set(self._listing()["folders"].values())
        folders = [
            name
            for name in files.list_names(self.spark, self.path)
            if name.startswith("write=")
        ]
        if self.partition_column:
            folders = [
                folder
                for write_dir in folders
                for folder in self._partition_folders(write_dir).values()
            ]
        return [f"{self.path}/{folder}" for folder in folders if folder not in current]

    def _read(self, folders: Collection[str], schema: Schema) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{folder}" for folder in folders]).select(
            *schema
        )

    def _replace(
        self, df: DataFrame, written_ahead: Mapping[str, str], notes: Mapping[str, Any]
    ) -> None:
        version = self._latest_version()
        self._publish(
            version + 1, dict(df.dtypes), {**written_ahead, **self._write(df)}, notes
        )

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance, if enabled, to limit files per partition while still splitting large partitions across tasks."""
        if self.partition_column and self.rebalances:
            return df.hint("rebalance", col(self.partition_column))
        return df

    def _write(self, df: DataFrame) -> dict[str, str]:
        write_dir = f"write={_new_write_id()}"
        if not self.partition_column:
            df.write.parquet(f"{self.path}/{write_dir}")
            return {_WHOLE_TABLE: write_dir}
        with unsorted_writes(df.sparkSession) if self.keeps_order else nullcontext():
            df.write.partitionBy(self.partition_column).parquet(
                f"{self.path}/{write_dir}"
            )
        return self._partition_folders(write_dir)

    def _partition_folders(self, write_dir: str) -> dict[str, str]:
        values = files.partition_values(
            self.spark, f"{self.path}/{write_dir}", self.partition_column
        )
        return {
            str(value): f"{write_dir}/{self.partition_column}={value}"
            for value in values
        }

    def _publish(
        self,
        version: int,
        schema: Mapping[str, str],
        folders: Mapping[str, str],
        notes: Mapping[str, Any],
    ) -> None:
        manifest = {
            "schema": schema,
            "partition_column": self.partition_column,
            "folders": folders,
            "notes": notes,
        }
        files.write_text_atomically(
            self.spark,
            f"{self.path}/_versions",
            f"{version}.json",
            json.dumps(manifest, indent=1),
        )

    def _listing(self, version: int | None = None) -> dict[str, Any]:
        version = self._latest_version() if version is None else version
        if not version:
            raise FileNotFoundError(f"No table has been published at {self.path}.")
        return json.loads(
            files.read_text(self.spark, f"{self.path}/_versions/{version}.json")
        )

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous from 1, so no listing is needed."""
        version, stride = 0, 1
        while stride:
            if files.exists(
                self.spark, f"{self.path}/_versions/{version + stride}.json"
            ):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version
