"""Audit replicas of a WARC archive using Merkle trees.

Each file has its own tree. A leaf is the SHA-256 of a record's byte range and content; an internal node
is the SHA-256 of its range and its children's digests in order. Replicas are hashed in place. The audit
compares their roots and descends only where digests differ, so intact files cost one row each.
"""

import hashlib
import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from airshed.llm.workers import to_record_batches, open_file, ship_library
from airshed.operators.sizing import shuffle_partitions
from airshed.sources.files import qualify_path, partition_values
from airshed.workspace import materialize

FAN_OUT = 32

_RANGE_STRUCT = struct.Struct("<Bqq")
_NODES_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        **dict.fromkeys(["position", "offset", "length", "found_length"], pa.int64()),
        "digest": pa.binary(),
        "is_leaf": pa.bool_(),
        "depth": pa.int32(),
    }
)


class _MerkleNode(NamedTuple):
    offset: int
    length: int
    found_length: int
    digest: bytes


def hash_replica(index: DataFrame, replica_dir: str, tree_dir: str) -> str:
    """Hash the indexed files in ``replica_dir`` and write their Merkle trees to the new directory ``tree_dir``.

    The output is partitioned by ``depth``, with the roots at 0. Each task processes one file at a time,
    and the archive writer limits file size. Index rows are deduplicated. Missing files and records are
    hashed as empty, and trailing bytes in a file are attributed to its last record.
    """
    ship_library(index.sparkSession)
    replica_dir = qualify_path(index.sparkSession, replica_dir)

    def build_tree(records: pa.Table) -> pa.Table:
        file_name = records["file"][0].as_py()
        ranges = sorted(
            set(zip(records["offset"].to_pylist(), records["length"].to_pylist()))
        )
        return pa.Table.from_batches(
            to_record_batches(
                _build_tree_rows(
                    file_name, _hash_leaves(f"{replica_dir}/{file_name}", ranges)
                ),
                _NODES_SCHEMA,
            ),
            _NODES_SCHEMA,
        )

    # The index is tiny compared with the data it points to, so Spark must not coalesce these partitions.
    ranges = (
        index.select("file", "offset", "length")
        .dropna()
        .repartition(shuffle_partitions(index), "file")
    )
    nodes = ranges.groupBy("file").applyInArrow(
        build_tree, from_arrow_schema(_NODES_SCHEMA)
    )
    nodes.write.partitionBy("depth").parquet(tree_dir)
    return tree_dir


def read_trees(spark: SparkSession, tree_dir: str) -> DataFrame:
    """Read a replica's Merkle tree nodes. A leaf's ``position`` is its record number."""
    return spark.read.schema(from_arrow_schema(_NODES_SCHEMA)).parquet(tree_dir)


def compare_trees(spark: SparkSession, trusted_dir: str, audited_dir: str) -> DataFrame:
    """Compare two tree directories top-down. Both must have been built from the same index.

    Returns every visited node: all roots, plus the children of mismatched nodes. Each row has the
    audited replica's columns and a ``differs`` flag.
    """
    expected = read_trees(spark, trusted_dir).select(
        "file", "depth", "position", col("digest").alias("expected")
    )
    actual = read_trees(spark, audited_dir)

    def compare_level(depth: int, mismatched_parents: DataFrame | None) -> DataFrame:
        sides = [tree.where(col("depth") == depth) for tree in (actual, expected)]
        if mismatched_parents is not None:
            is_child = (col("file") == col("suspect")) & expr(
                f"position DIV {FAN_OUT} = parent"
            )
            sides = [
                side.join(mismatched_parents, is_child, "left_semi") for side in sides
            ]
        nodes = sides[0].join(sides[1], ["file", "depth", "position"])
        return materialize(
            nodes.withColumn("differs", expr("digest != expected")).drop("expected"),
            "compared",
        )

    visited = level = compare_level(0, None)
    for depth in sorted(partition_values(spark, trusted_dir, "depth"))[1:]:
        mismatched_parents = level.where("differs AND NOT is_leaf").selectExpr(
            "file AS suspect", "position AS parent"
        )
        if mismatched_parents.isEmpty():
            break
        level = compare_level(depth, mismatched_parents)
        visited = visited.unionByName(level)
    return visited


def audit_records(index: DataFrame, trusted_dir: str, audited_dir: str) -> DataFrame:
    """Return each index row with its ``status`` in the audited replica, given two ``hash_replica`` outputs.

    The status is ``intact``, ``altered``, ``truncated``, ``missing``, or ``overlong`` (a last record with
    trailing bytes). Inserting or deleting bytes shifts the rest of the file, which is then reported as
    altered because the indexed offsets no longer match. An empty index returns no rows.
    """
    status = expr("""
        CASE WHEN found_length = 0 THEN 'missing' WHEN found_length < length THEN 'truncated'
             WHEN found_length > length THEN 'overlong' ELSE 'altered' END""")
    mismatched_leaves = compare_trees(
        index.sparkSession, trusted_dir, audited_dir
    ).where("differs AND is_leaf")
    records = index.select("page_id", "url", "file", "record", "offset", "length")
    audit = records.join(
        mismatched_leaves.select("file", "offset", status.alias("status")),
        ["file", "offset"],
        "left",
    )
    return audit.select(
        *records.columns, coalesce("status", lit("intact")).alias("status")
    )


def _hash_leaves(path: str, ranges: list[tuple[int, int]]) -> list[_MerkleNode]:
    try:
        file = open_file(path)
    except FileNotFoundError:
        file = pa.BufferReader(b"")
    with file:
        file_size, leaves = file.size(), []
        for offset, length in ranges:
            content = file.read_at(length, offset) if offset < file_size else b""
            found_length = (
                max(file_size - offset, 0) if offset == ranges[-1][0] else len(content)
            )
            digest = hashlib.sha256(
                _RANGE_STRUCT.pack(0, offset, found_length) + content
            ).digest()
            leaves.append(_MerkleNode(offset, length, found_length, digest))
    return leaves


def _build_parent_node(children: list[_MerkleNode]) -> _MerkleNode:
    offset = children[0].offset
    length = sum(child.length for child in children)
    digest = hashlib.sha256(
        _RANGE_STRUCT.pack(1, offset, length)
        + b"".join(child.digest for child in children)
    ).digest()
    return _MerkleNode(
        offset, length, sum(child.found_length for child in children), digest
    )


def _build_tree_rows(file_name: str, leaves: list[_MerkleNode]) -> Iterator[tuple]:
    levels = [leaves]
    while len(children := levels[0]) > 1:
        levels.insert(
            0,
            [
                _build_parent_node(children[start : start + FAN_OUT])
                for start in range(0, len(children), FAN_OUT)
            ],
        )
    for depth, level in enumerate(levels):
        for position, node in enumerate(level):
            yield file_name, position, *node, level is leaves, depth
