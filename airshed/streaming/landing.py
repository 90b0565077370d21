"""Incremental ingestion of CSV exports from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from airshed.defaults import CROP_START
from airshed.functions.times import utc_literal
from airshed.schemas import CLEANED_READINGS
from airshed.session import run_concurrently
from airshed.sources.exports import bad_lines, parse_export_lines, stream_exports
from airshed.sources.parquet import is_parquet
from airshed.sources.texts import list_batch_files
from airshed.streaming.job import BatchLog, StreamJob
from airshed.workspace import materialize

_FILE_SCHEMA = {"file_name": "string"}
_LINE_COUNTS = {
    "data_lines": "count(*)",
    "bad_lines": "count(reason)",
    "dropped_lines": "count_if(reason IS NULL AND NOT loaded)",
    "loaded_lines": "count_if(loaded)",
}
_LOADED_TIME_RANGE = {
    "first_time": "min(if(loaded, date_time, null))",
    "last_time": "max(if(loaded, date_time, null))",
}
_LEDGER_SCHEMA = (
    _FILE_SCHEMA
    | dict.fromkeys(_LINE_COUNTS, "bigint")
    | dict.fromkeys(_LOADED_TIME_RANGE, "timestamp_ntz")
)


class LoadExports(StreamJob):
    """Loads each file at ``exports`` exactly once into ``readings`` and ``quarantine``, with an audit row in ``ledger``.

    A well-formed line is loaded if it has both IDs and a timestamp at or after the start of the study
    period; otherwise it is counted as dropped. Files must be complete when they appear in the directory.
    """

    def __init__(self, spark: SparkSession, folder: str, exports: str):
        super().__init__(spark, folder)
        self.exports = exports
        self.readings = BatchLog(
            spark, f"{folder}/readings", _FILE_SCHEMA | CLEANED_READINGS
        )
        self.quarantine = BatchLog(
            spark,
            f"{folder}/quarantine",
            _FILE_SCHEMA | {"reason": "string", "line": "string"},
        )
        self.ledger = BatchLog(spark, f"{folder}/ledger", _LEDGER_SCHEMA)

    def follow(self, every: str = "", files_per_batch: int = 0) -> DataFrame:
        """Run the job on the files that haven't been loaded yet."""
        return self.run(
            stream_exports(self.spark, self.exports, files_per_batch), every
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_complete = F.expr(
            "reason IS NULL AND reading_id IS NOT NULL AND site_id IS NOT NULL"
        )
        is_loadable = coalesce(
            is_complete & (col("date_time") >= utc_literal(CROP_START)), lit(False)
        )
        lines = materialize(
            parse_export_lines(batch_df).withColumn("loaded", is_loadable),
            "export_lines",
        )
        run_concurrently(
            self.spark,
            lambda: self.readings.write(lines.filter("loaded"), batch_id),
            lambda: self.quarantine.write(bad_lines(lines), batch_id),
        )
        # Write the ledger last, so it never lists a file whose lines aren't stored yet.
        metrics = [
            F.expr(expr).alias(name)
            for name, expr in (_LINE_COUNTS | _LOADED_TIME_RANGE).items()
        ]
        entries = self._file_names(batch_df, batch_id).join(
            lines.groupBy("file_name").agg(*metrics), "file_name", "left"
        )
        self.ledger.write(entries.fillna(0, list(_LINE_COUNTS)), batch_id)

    def result(self) -> DataFrame:
        return self.ledger.read()

    def _file_names(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's file names. A landing directory may include zero-byte files, which produce no rows."""
        if is_parquet(self.exports):
            return batch_df.select("file_name").distinct()
        return list_batch_files(self.spark, self._checkpoint(), batch_id)
