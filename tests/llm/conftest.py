"""Shared fixtures for the corpus tests."""

import pytest

from airshed.llm.corpus import DOCUMENTS_SCHEMA, LABELS_SCHEMA
from tests.building import write_table


@pytest.fixture
def folder_of(tmp_path_factory):
    """Return a function that writes documents and labels to a new data directory."""

    def write_corpus(rows, labels=()):
        folder = tmp_path_factory.mktemp("corpus")
        write_table(folder / "documents.parquet", DOCUMENTS_SCHEMA, rows)
        write_table(folder / "labels.parquet", LABELS_SCHEMA, labels)
        return str(folder)

    return write_corpus


@pytest.fixture
def stays_in_the_jvm(spark):
    """Fail the test if any executed plan sends rows to Python or uses a Cartesian or nested loop join."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return [
            executions.apply(index)
            for index in range(max(0, executions.size() - 100), executions.size())
        ]

    baseline_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    yield
    plans = [
        execution.physicalPlanDescription()
        for execution in get_recent_executions()
        if execution.executionId() > baseline_id
    ]
    assert plans
    for operator in (
        "EvalPython",
        "InPandas",
        "InArrow",
        "ExistingRDD",
        "CartesianProduct",
        "NestedLoop",
    ):
        assert not any(operator in plan for plan in plans), operator
