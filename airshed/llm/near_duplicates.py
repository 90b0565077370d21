"""Near-duplicate detection using bottom-k MinHash sketches (Broder, 1997).

1. Sketch every document and collapse documents with identical shingle sets into one node.
2. Apply prefix filtering: a matching pair shares many sketch values, so it must share one of its
   rarest few. Indexing only those values keeps common passages out of the posting lists.
3. Assign each indexed node a leader, the most typical node in its posting lists. Split each leader's
   followers into blocks of bounded size and compare within each block, including the leader in all.
4. This resolves nearly every posting list. For the rest, compare the nodes outside the list's largest
   component against each block containing a member of the list, so no candidate pair is missed.

Each comparison estimates similarity from the sketch of the union, then verifies the exact Jaccard
similarity (see ``bottom_k``). Pairs are never materialized as rows; tasks return only the edges of a
spanning forest. Many similar documents below the threshold still cost quadratic work, distributed
across many tasks.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from airshed.llm.bottom_k import Similarity, find_cell_edges, compute_shingle_sets
from airshed.llm.corpus import drop_duplicate_rows, document_join_key
from airshed.llm.workers import ship_library
from airshed.operators.components import connected_components_from_stars
from airshed.operators.joins import (
    SALT_COLUMN,
    join_dimension,
    salt_skewed_keys,
    split_by_keys,
)
from airshed.operators.reshape import unique_column_name
from airshed.operators.sizing import shuffle_partitions
from airshed.workspace import materialize, materialize_with_cleanup

BLOCK_SHINGLES = 1 << 20

# Fixed overhead added to each node's shingle count. This bounds the nodes, and so the pairs, per block.
_NODE_WEIGHT = 1024


def find_duplicate_groups(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept``.

    Null texts and texts without words have no shingles and match nothing. Every input row produces
    an output row: duplicate rows get the same result, and rows sharing an id are matched by their own
    text. ``component_id`` is null only if the group has no non-null id. Other columns are ignored, and
    empty input yields empty output. ``block_shingles`` bounds task memory and never affects the result.
    """
    groups = materialize_with_cleanup(
        documents.sparkSession,
        lambda: _assign_duplicate_groups(documents, similarity, block_shingles),
        "groups",
    )
    return groups.select("key.doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows kept by ``find_duplicate_groups``, with all columns, deduplicated by id and text."""
    documents, key_col = drop_duplicate_rows(documents), unique_column_name(
        documents, "key"
    )
    groups = materialize_with_cleanup(
        documents.sparkSession,
        lambda: _assign_duplicate_groups(documents, similarity, BLOCK_SHINGLES),
        "groups",
    )
    duplicate_keys = groups.filter("NOT kept").select("key")
    candidates, unaffected = split_by_keys(
        documents, duplicate_keys.select("key.doc_id"), "doc_id"
    )
    return (
        candidates.withColumn(key_col, document_join_key())
        .join(duplicate_keys.toDF(key_col), key_col, "left_anti")
        .drop(key_col)
        .union(unaffected)
    )


def _assign_duplicate_groups(
    documents: DataFrame, similarity: Similarity, block_shingles: int
) -> DataFrame:
    ship_library(documents.sparkSession)
    documents = documents.select("doc_id", "text")
    sketches = _sketches(documents, similarity)
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    nodes = by_digest.agg(
        F.min("node").alias("node"),
        F.min("key.doc_id").alias("least_id"),
        count("*").alias("rows"),
    )
    nodes = materialize(nodes, "nodes")

    postings = _build_postings(sketches, nodes, similarity)
    home_blocks = _assign_home_blocks(postings, block_shingles)
    shingle_sets = _recompute_shingle_sets(
        documents,
        sketches.join(home_blocks, "node").select("key", "node", "block"),
        similarity,
    )
    intra_block_edges = _compare_cells(
        _build_intra_block_cells(home_blocks, shingle_sets), similarity
    )
    cross_block_edges = _compare_cells(
        _join_shingle_sets(
            _build_cross_block_cells(
                postings, home_blocks, intra_block_edges, block_shingles
            ),
            shingle_sets,
        ),
        similarity,
    )

    components = connected_components_from_stars(
        intra_block_edges.union(cross_block_edges)
    )
    grouped = nodes.join(components, "node", "left").filter(
        "rows > 1 OR component IS NOT NULL"
    )
    grouped = materialize(
        grouped.selectExpr("digest", "least_id", "nvl(component, node) AS component"),
        "grouped",
    )
    component_ids = grouped.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    digest_components = join_dimension(grouped, component_ids, ["component"]).select(
        "digest", "component_id"
    )
    assignments = join_dimension(
        sketches.select("key", "n_shingles", "digest"),
        digest_components,
        ["digest"],
        "left",
    )
    assignments = assignments.withColumn(
        "component_id", coalesce("component_id", "key.doc_id")
    )
    return assignments.withColumn(
        "kept", col("component_id").eqNullSafe(col("key.doc_id"))
    )


def _sketches(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, shingle set ``digest``, ``sketch`` and unique ``node`` id."""
    sketch_type = pa.struct(
        {
            "n_shingles": pa.int64(),
            "digest": pa.binary(),
            "sketch": pa.list_(pa.int64()),
        }
    )

    @arrow_udf("n_shingles bigint, digest binary, sketch array<bigint>")
    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
        rows = [
            (
                len(shingles),
                xxhash.xxh3_128_digest(shingles),
                shingles[: similarity.sketch_size].copy(),
            )
            for shingles in shingle_sets
        ]
        return pa.array(rows, sketch_type)

    sketched = documents.select(
        document_join_key().alias("key"), compute_sketches("text").alias("set")
    ).select("key", "set.*")
    return materialize(
        sketched.withColumn("node", monotonically_increasing_id()), "sketches"
    )


def _build_postings(
    sketches: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Build the inverted index, with one row per ``node`` for each of its rarest shared sketch values.

    ``typical`` is the total frequency of all the node's shared sketch values.
    """
    value = explode("sketch").alias("value")
    counts = materialize(
        sketches.select(value).groupBy("value").count().filter("count > 1"),
        "value_counts",
    )
    duplicate_candidates, unique = split_by_keys(
        sketches, nodes.filter("rows > 1"), "digest"
    )
    node_values = unique.unionByName(
        duplicate_candidates.join(nodes, "node", "left_semi")
    ).select("node", "n_shingles", value)
    node_values, salted_counts = salt_skewed_keys(
        node_values, counts, ["value"], sizes=counts
    )
    rarest_first = sort_array(collect_list(struct("count", "value"))).alias("shared")
    shared_values = (
        node_values.join(salted_counts, ["value", SALT_COLUMN])
        .groupBy("node", "n_shingles")
        .agg(rarest_first)
    )

    min_overlap = f"least({similarity.least_overlap}, ({similarity.percent} * n_shingles + 99) DIV 100)"
    postings = shared_values.filter(f"size(shared) >= {min_overlap}").selectExpr(
        "node",
        f"n_shingles + {_NODE_WEIGHT} AS weight",
        "aggregate(shared.count, 0L, (total, more) -> total + more) AS typical",
        f"slice(shared.value, 1, int(size(shared) - {min_overlap} + 1)) AS rarest",
    )
    return materialize(postings, "postings").selectExpr(
        "node", "weight", "typical", "explode(rarest) AS value"
    )


def _assign_home_blocks(postings: DataFrame, block_shingles: int) -> DataFrame:
    """Assign a ``block`` (``leader`` and ``part``) to every ``node`` that shares a posting list."""
    posting_lists = postings.groupBy("value").agg(
        F.max(struct("typical", "node")).alias("best"), count("*").alias("nodes")
    )
    shared_postings = join_dimension(
        postings, posting_lists.filter("nodes > 1").drop("nodes"), ["value"]
    )
    followers = materialize(
        shared_postings.groupBy("node", "weight").agg(
            F.max("best")["node"].alias("leader")
        ),
        "followers",
    )
    with_partition_counts = join_dimension(
        followers,
        _compute_partition_counts(followers, "leader", block_shingles),
        ["leader"],
    )
    return materialize(
        with_partition_counts.select(
            "node", "weight", struct("leader", _hash_partition_id()).alias("block")
        ),
        "homes",
    )


def _compute_partition_counts(
    members: DataFrame, key: str, block_shingles: int
) -> DataFrame:
    return members.groupBy(key).agg(
        ceil(F.sum("weight") / block_shingles).alias("parts")
    )


def _hash_partition_id() -> Column:
    return pmod(xxhash64("node"), col("parts")).alias("part")


def _recompute_shingle_sets(
    documents: DataFrame, target_nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Recompute ``shingles`` for the target nodes. Rehashing these texts is cheaper than storing every set."""

    @arrow_udf("binary")
    def encode_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(
                np.ndarray.tobytes,
                compute_shingle_sets(texts, similarity.shingle_words),
            ),
            pa.binary(),
        )

    target_nodes = materialize(target_nodes, "wanted")
    candidates, _ = split_by_keys(
        documents, target_nodes.select("key.doc_id"), "doc_id"
    )
    texts = (
        candidates.groupBy(document_join_key().alias("key"))
        .agg(first("text").alias("text"))
        .join(target_nodes, "key")
    )
    return materialize(
        texts.select("node", "block", encode_shingles("text").alias("shingles")), "sets"
    )


def _build_intra_block_cells(
    home_blocks: DataFrame, shingle_sets: DataFrame
) -> DataFrame:
    """Build one cell per block for an all-pairs comparison of its nodes and its leader."""
    blocks = home_blocks.groupBy("block").agg(
        expr("bool_or(node = block.leader) AS has_leader")
    )
    replicated_leaders = _join_shingle_sets(
        blocks.filter("NOT has_leader").selectExpr("block", "block.leader AS node"),
        shingle_sets,
    )
    roles = [
        "true AS is_visitor",
        "true AS is_host",
        "node = block.leader AS is_leader",
    ]
    return shingle_sets.unionByName(replicated_leaders).selectExpr(
        "block", "0L AS part", "node AS label", "shingles", *roles
    )


def _build_cross_block_cells(
    postings: DataFrame, home_blocks: DataFrame, edges: DataFrame, block_shingles: int
) -> DataFrame:
    """Build comparison cells for posting lists that span multiple components and blocks.

    Nodes outside a list's largest component (visitors) are compared with that list's members in other
    blocks (hosts). Each block's visitors are partitioned to bound the cell size.
    """
    labelled = home_blocks.join(edges, expr("node = a"), "left").selectExpr(
        "node", "block", "nvl(b, node) AS label"
    )
    entries = materialize(postings.drop("typical").join(labelled, "node"), "entries")
    groups = entries.groupBy("value", "label").agg(
        count("*").alias("nodes"),
        F.min("block").alias("low"),
        F.max("block").alias("high"),
    )
    posting_lists = groups.groupBy("value").agg(
        F.max(struct("nodes", "label"))["label"].alias("main"),
        expr("count(*) > 1 AND min(low) != max(high) AS is_open"),
    )
    unresolved = materialize(
        join_dimension(
            entries, posting_lists.filter("is_open").drop("is_open"), ["value"]
        ),
        "unsettled",
    )

    sole_label = expr("if(min(label) = max(label), min(label), NULL) AS sole_label")
    blocks = unresolved.groupBy("value", "block").agg(sole_label)
    minority_entries = unresolved.filter("label != main").withColumnRenamed(
        "block", "home"
    )
    probes = join_dimension(minority_entries, blocks, ["value"]).filter(
        "block != home AND NOT label <=> sole_label"
    )
    probes = materialize(
        probes.select("block", "node", "label", "weight").distinct(), "visits"
    )

    partition_counts = materialize(
        _compute_partition_counts(probes, "block", block_shingles), "parts"
    )
    probe_nodes = join_dimension(probes, partition_counts, ["block"]).select(
        "block", _hash_partition_id(), "node", "label"
    )
    block_nodes = (
        unresolved.select("block", "node", "label")
        .distinct()
        .join(partition_counts, "block")
    )
    block_nodes = block_nodes.selectExpr(
        "block", "explode(sequence(0L, parts - 1)) AS part", "node", "label"
    )
    cells = probe_nodes.withColumn("is_visitor", lit(True)).union(
        block_nodes.withColumn("is_visitor", lit(False))
    )
    return materialize(cells, "cells").selectExpr(
        "*", "NOT is_visitor AS is_host", "false AS is_leader"
    )


def _join_shingle_sets(members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Add each node's ``shingles``, without shuffling the sets of other nodes."""
    candidates, _ = split_by_keys(shingle_sets.drop("block"), members, "node")
    return members.join(candidates, "node")


def _compare_cells(cells: DataFrame, similarity: Similarity) -> DataFrame:
    """Run ``find_cell_edges`` on every cell. Repartition explicitly so Spark doesn't coalesce the small partitions."""
    repartitioned = cells.repartition(shuffle_partitions(cells), "block", "part")
    edges = repartitioned.groupBy("block", "part").applyInArrow(
        lambda cell: find_cell_edges(cell, similarity), "a bigint, b bigint"
    )
    return materialize(edges, "links")
