"""Manage tables in the session catalog so loaded data can be queried with plain SQL."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64, year

from airshed.functions.times import truncate_to_day, utc_literal
from airshed.operators.reshape import conform_to_schema, empty_frame
from airshed.schemas import Schema, to_ddl, quoted
from airshed.sources import files
from airshed.workspace import new_scratch_path, unique_name

_MOVES_FOLDER = "_moves"


def resolve_table_folder(spark: SparkSession, location: str, table: str) -> str:
    """Return a table's current path: ``location/table``, unless ``replace_rows`` has relocated it."""
    move_log_dir = f"{location}/{_MOVES_FOLDER}/{table}"
    move_count = _count_moves(spark, move_log_dir)
    return f"{location}/{files.read_text(spark, f'{move_log_dir}/{move_count}') if move_count else table}"


def _count_moves(spark: SparkSession, move_log_dir: str) -> int:
    return sum(name.isdigit() for name in files.list_names(spark, move_log_dir))


@dataclass(frozen=True)
class Namespace:
    """A catalog database of Parquet tables, each in its own folder under ``location``.

    The tables are external, so the same location can be reloaded from a session whose catalog
    doesn't have them registered.
    """

    spark: SparkSession
    name: str
    location: str

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Namespace":
        """Return a uniquely named namespace in the shared scratch folder."""
        return cls(spark, unique_name(label), new_scratch_path(spark, label))

    def create(self) -> None:
        """Create the database if it doesn't exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)} LOCATION {self._literal()}"
        )

    def recreate(self, tables: Mapping[str, Schema]) -> None:
        """Drop the given tables and recreate them empty from their schemas. Other tables are unaffected."""
        self.create()
        for table, schema in tables.items():
            self._drop(table)
            files.make_folder(self.spark, self._folder(table))
            self._register(table, schema)
            if files.list_names(self.spark, self._folder(table)):
                empty_frame(self.spark, schema).write.insertInto(
                    self._qualified(table), overwrite=True
                )

    def create_table_as(
        self, table: str, df: DataFrame, *partition_columns: str
    ) -> None:
        """Drop the table if it exists and create it from the schema and rows of ``df``."""
        self.create()
        self._drop(table)
        writer = df.write.mode("overwrite").options(
            path=self._folder(table), partitionOverwriteMode="static"
        )
        writer.saveAsTable(
            self._qualified(table),
            format="parquet",
            partitionBy=list(partition_columns) or None,
        )

    def create_time_ordered(self, table: str, df: DataFrame, time_column: str) -> None:
        """Like ``create_table_as``, but with files range-partitioned and sorted by ``time_column``.

        Adds two columns for ``read_time_range``: ``year``, the partition column, and ``day``,
        because Spark can skip Parquet row groups by date but not by ``TIMESTAMP_NTZ``.
        """
        # Salt with a row hash so a single skewed timestamp can be split across tasks.
        sorted_df = (
            df.repartitionByRange(time_column, xxhash64(*df.columns))
            .withColumns(
                {"day": truncate_to_day(time_column), "year": year(time_column)}
            )
            .sortWithinPartitions("year", time_column)
        )
        self.create_table_as(table, sorted_df, "year")

    def read(self, table: str) -> DataFrame:
        """Read the current contents of a table."""
        return self.spark.table(self._qualified(table))

    def read_time_range(
        self, table: str, time_column: str, start: str, end: str
    ) -> DataFrame:
        """Read a time-ordered table from ``start`` (inclusive) to ``end`` (exclusive)."""
        start_time = utc_literal(start)
        end_time = utc_literal(end)
        return (
            self.read(table)
            .filter(col("year").between(year(start_time), year(end_time)))
            .filter(col("day").between(start_time.cast("date"), end_time.cast("date")))
            .filter((col(time_column) >= start_time) & (col(time_column) < end_time))
            .drop("day", "year")
        )

    def append_rows(self, table: str, df: DataFrame) -> None:
        """Append rows to a table, matching columns by name."""
        self._by_name(table, df).write.insertInto(
            self._qualified(table), overwrite=False
        )

    def replace_rows(self, table: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        The rows are written to a new folder before the table location is switched, so a failure at any
        point leaves the old rows readable. The old folder is left for a retention job to delete.
        """
        columns = self.spark.catalog.listColumns(self._qualified(table))
        partition_columns = [column.name for column in columns if column.isPartition]
        conformed_df = self._by_name(table, df)
        dir_name = unique_name(table)
        conformed_df.write.parquet(
            f"{self.location}/{dir_name}", partitionBy=partition_columns or None
        )
        move_log_dir = f"{self.location}/{_MOVES_FOLDER}/{table}"
        files.write_text_atomically(
            self.spark,
            move_log_dir,
            str(_count_moves(self.spark, move_log_dir) + 1),
            dir_name,
        )
        if partition_columns:
            self._drop(table)
            self._register(table, dict(conformed_df.dtypes), partition_columns)
        else:
            self.spark.sql(
                f"ALTER TABLE {self._qualified(table)} SET LOCATION {self._literal(table)}"
            )

    def _register(
        self, table: str, schema: Schema, partition_columns: Sequence[str] = ()
    ) -> None:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(quoted, partition_columns))})"
            if partition_columns
            else ""
        )
        name = self._qualified(table)
        location = self._literal(table)
        self.spark.sql(
            f"CREATE TABLE {name} ({to_ddl(schema)}) USING parquet {partition_clause} LOCATION {location}"
        )
        if partition_columns:
            self.spark.catalog.recoverPartitions(name)

    def _by_name(self, table: str, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, dict(self.read(table).dtypes))

    def _drop(self, table: str) -> None:
        files.check_replaceable(self.spark, self._folder(table))
        self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(table)}")

    def _qualified(self, table: str) -> str:
        return f"{quoted(self.name)}.{quoted(table)}"

    def _folder(self, table: str = "") -> str:
        return files.qualify_path(
            self.spark,
            (
                resolve_table_folder(self.spark, self.location, table)
                if table
                else self.location
            ),
        )

    def _literal(self, table: str = "") -> str:
        return "'" + self._folder(table).replace("\\", "\\\\").replace("'", "\\'") + "'"
