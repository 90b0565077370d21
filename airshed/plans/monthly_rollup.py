"""A table of monthly site means, refreshed incrementally for late-arriving and corrected readings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, count, expr, lit

from airshed.defaults import NITROGEN_OXIDES
from airshed.functions.times import to_epoch_month
from airshed.functions.values import finite, all_not_null
from airshed.operators.aggregates import finite_means, get_latest_per_key
from airshed.operators.joins import join_dimension, split_by_keys
from airshed.operators.reshape import union_by_name
from airshed.operators.sizing import materialize_if_large
from airshed.plans.reading_store import get_latest_messages
from airshed.session import run_concurrently
from airshed.sources.published import PublishedTable, distinct_partitions
from airshed.workspace import materialize

_MONTH = "month_number"
_ROLLUP_KEY = ["site_id", _MONTH]


class MonthlyRollup:
    """A rollup with one row per site and month; ``refreshed`` marks rows recomputed for a batch of messages.

    A maximum can't be updated by subtraction, so affected months are recomputed from their readings. To
    avoid a full scan, the rollup stores its input columns partitioned by month: ``loaded`` holds the
    initial snapshot, and ``changes`` holds each reading since upserted into or deleted from a month.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = PublishedTable(spark, path, _MONTH)
        self.loaded = PublishedTable(spark, f"{path}/loaded", _MONTH)
        self.changes = PublishedTable(spark, f"{path}/changes", _MONTH)

    def build_if_absent(self, readings: DataFrame) -> None:
        """Build the rollup from all readings unless it already exists."""
        inputs = _select_rollup_inputs(readings).filter(all_not_null(_MONTH))
        self.changes.create_if_absent(
            dict(inputs.dtypes) | {"message_id": "bigint", "is_here": "boolean"}
        )
        initial_data = {
            self.loaded: inputs,
            self.table: _summarise(inputs, refreshed=False),
        }
        pending_writes = [
            partial(table.replace, df)
            for table, df in initial_data.items()
            if not table.exists()
        ]
        run_concurrently(readings.sparkSession, *pending_writes)

    def refresh(self, readings: DataFrame, messages: DataFrame) -> None:
        """Recompute the site-months that the messages move a reading into or out of. No other month is read or written.

        ``readings`` supplies the site and month of each corrected reading before these messages are merged.
        It only needs to contain those readings, as returned by ``ReadingStore.look_up``.
        """
        upserts = _select_rollup_inputs(
            get_latest_messages(messages), "message_id"
        ).withColumn("is_here", lit(True))
        corrected, _ = split_by_keys(
            _select_rollup_inputs(readings).drop(*NITROGEN_OXIDES),
            messages,
            "reading_id",
        )
        tombstones = corrected.join(
            upserts.selectExpr("reading_id", "message_id", "false AS is_here"),
            "reading_id",
        )
        new_changes = materialize(
            union_by_name([upserts, tombstones]).filter(all_not_null(_MONTH)), "moves"
        )
        months = distinct_partitions(new_changes, _MONTH)
        affected_keys = materialize_if_large(
            new_changes.select(*_ROLLUP_KEY).distinct()
        )
        if not months:
            return

        all_changes = self.changes.read(months).unionByName(new_changes)
        latest_changes = get_latest_per_key(
            all_changes, ["reading_id", _MONTH], ["message_id", "is_here"]
        )
        affected_readings = join_dimension(
            self.loaded.read(months), affected_keys, _ROLLUP_KEY, "left_semi"
        )
        unchanged = affected_readings.join(
            all_changes, ["reading_id", _MONTH], "left_anti"
        )
        changed = join_dimension(
            latest_changes.filter("is_here"), affected_keys, _ROLLUP_KEY, "left_semi"
        )
        recomputed = _summarise(union_by_name([unchanged, changed]), refreshed=True)
        summary = (
            self.table.read(months)
            .join(affected_keys, _ROLLUP_KEY, "left_anti")
            .unionByName(recomputed)
        )
        # The refresh is idempotent: if only one write commits, a rerun produces the same rows for both tables.
        run_concurrently(
            readings.sparkSession,
            lambda: self.changes.replace_partitions(latest_changes, months),
            lambda: self.table.replace_partitions(summary, months),
        )

    def read(self) -> DataFrame:
        """Read the current rollup."""
        return self.table.read().drop(_MONTH)


def _select_rollup_inputs(readings: DataFrame, *extra_cols: str) -> DataFrame:
    return readings.select(
        "reading_id",
        "site_id",
        to_epoch_month("date_time").alias(_MONTH),
        *NITROGEN_OXIDES,
        *extra_cols,
    )


def _summarise(df: DataFrame, refreshed: bool) -> DataFrame:
    return df.groupBy(*_ROLLUP_KEY).agg(
        add_months(expr("DATE '1970-01-01'"), _MONTH).alias("month_start"),
        count("*").alias("reading_count"),
        *finite_means(NITROGEN_OXIDES, "avg_"),
        F.max(finite("nox")).alias("max_nox"),
        lit(refreshed).alias("refreshed"),
    )
