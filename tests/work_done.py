"""Helpers for collecting row count metrics from a job's scans, shuffles, sorts and hash aggregations."""

import json
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


class PlanOperator(NamedTuple):
    """An operator in an executed physical plan, with its output columns and row count."""

    name: str
    columns: list[str]
    rows: int


def collect_plan_operators(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> list[PlanOperator]:
    """Run the job and return the shuffle, sort and hash aggregate operators for its result and Parquet writes."""
    operators = []
    original_write = DataFrameWriter.parquet

    def execute_and_record(df: DataFrame) -> None:
        query_execution = df._jdf.queryExecution()
        query_execution.toRdd().count()
        operators.extend(_walk_plan(query_execution.executedPlan()))

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        execute_and_record(writer._df)
        original_write(writer, *args, **kwargs)

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        with patch.object(DataFrameWriter, "parquet", record_and_write):
            execute_and_record(job())
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    return operators


def get_max_output_rows(
    operators: list[PlanOperator], name: str, column: str | None = None
) -> int:
    """Return the maximum row count among operators called ``name``, optionally only those that output ``column``."""
    matching_operators = [op for op in operators if op.name == name]
    return max(
        (
            op.rows
            for op in matching_operators
            if column is None or column in op.columns
        ),
        default=0,
    )


def count_rows_read(
    spark: SparkSession, job: Callable[[], object], log_folder: Path
) -> int:
    """Run the job and sum its tasks' input records from an event log. ``log_folder`` must not already exist."""
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_folder.mkdir()
    log_uri = jvm.java.net.URI(log_folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "job", jvm.scala.Option.empty(), log_uri, conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        job()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_folder / "job").read_text().splitlines())
    return sum(
        event["Task Metrics"]["Input Metrics"]["Records Read"]
        for event in events
        if "Task Metrics" in event
    )


def _scala_seq_to_list(sequence) -> list:
    return [sequence.apply(index) for index in range(sequence.size())]


def _count_output_rows(node) -> int:
    if node.metrics().contains("numOutputRows"):
        return node.metrics().apply("numOutputRows").value()
    return sum(map(_count_output_rows, _scala_seq_to_list(node.children())))


def _walk_plan(node) -> Iterator[PlanOperator]:
    if node.nodeName() in ("Exchange", "Sort", "HashAggregate"):
        yield PlanOperator(
            node.nodeName(), list(node.schema().fieldNames()), _count_output_rows(node)
        )
    for child in _scala_seq_to_list(node.children()):
        yield from _walk_plan(child)
