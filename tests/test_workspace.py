"""Tests for intermediate table locations and the configuration required to run on a cluster."""

from types import SimpleNamespace

import pytest

from airshed.sources.jdbc import DatabaseTable
from airshed.workspace import materialize, get_checkpoint_folder


def make_fake_cluster_session(conf):
    """Return a stub SparkSession with a YARN master and the given configuration."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_intermediate_tables_are_written_to_checkpoint_folder(spark):
    materialized_df = materialize(spark.range(10), "numbers")
    assert materialized_df.count() == 10
    assert all(
        get_checkpoint_folder(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_cluster_session_requires_configured_checkpoint_folder():
    assert (
        get_checkpoint_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_fake_cluster_session({}))


def test_cluster_session_does_not_fall_back_to_embedded_database():
    with pytest.raises(RuntimeError, match="spark.airshed.jdbc.url"):
        DatabaseTable.from_session(make_fake_cluster_session({}), "readings")
