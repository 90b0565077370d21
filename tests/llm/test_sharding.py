"""Tests for virtual slots, the versioned shard map, and rebalancing."""

from zlib import crc32

import pytest
from pyspark.sql.functions import collect_list, sort_array

from airshed.llm.queries import document_shards
from airshed.llm.sharding import (
    ShardMapStore,
    compute_slot_loads,
    find_moved_documents,
    assign_shards,
    write_shards,
)
from tests.comparing import assert_rows_equal, assert_dataframes_equal
from tests.llm.corpora import EDGE_CASE_ROWS, documents


def make_skewed_df(spark, row_count):
    """Build documents of varying sizes, a third of which have identical text."""
    return spark.range(row_count).selectExpr(
        "id AS doc_id", "repeat('é', if(id % 3 = 0, 500, int(id % 97))) AS text"
    )


def compute_skew_ratio(shard_map, loads):
    shard_sizes = [0] * shard_map.shards
    for shard, size in zip(shard_map.owners, loads.sizes):
        shard_sizes[shard] += size
    return max(shard_sizes) / min(shard_sizes)


def test_edge_case_rows_get_unique_shard_slots(spark, folder_of, stays_in_the_jvm):
    rows = [*EDGE_CASE_ROWS, *((doc_id, "same") for doc_id in range(100, 400))]
    assigned_df = document_shards(spark, folder_of(rows))
    encoded_rows = [(row[0], (row[1] or "").encode()) for row in rows]
    assert_rows_equal(
        assigned_df.select("doc_id", "size", "text_crc32"),
        [(doc_id, len(text) + 1, crc32(text)) for doc_id, text in encoded_rows],
    )
    slots_by_shard = dict(
        assigned_df.groupBy("shard").agg(sort_array(collect_list("slot"))).collect()
    )
    assert sorted(slots_by_shard) == list(range(8))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_rebalance_adds_version_and_limits_data_movement(spark, tmp_path):
    corpus_df = make_skewed_df(spark, 30_000)
    store = ShardMapStore(spark, str(tmp_path))
    loads = compute_slot_loads(corpus_df)
    eight_shard_map = store.rebalance(loads, 8)
    assert store.rebalance(loads, 8) == eight_shard_map
    nine_shard_map = store.rebalance(loads, 9)
    seven_shard_map = store.rebalance(loads, 7)
    assert all(
        compute_skew_ratio(shard_map, loads) < 1.01
        for shard_map in (eight_shard_map, nine_shard_map, seven_shard_map)
    )
    assert (store.versions(), store.read(1), store.read()) == (
        [1, 2, 3],
        eight_shard_map,
        seven_shard_map,
    )

    move_counts = dict(
        find_moved_documents(corpus_df, eight_shard_map, nine_shard_map)
        .groupBy("to_shard")
        .count()
        .collect()
    )
    assert list(move_counts) == [8] and move_counts[8] < 30_000 / 8
    assert_rows_equal(
        find_moved_documents(corpus_df, nine_shard_map, seven_shard_map)
        .select("from_shard")
        .distinct(),
        [(7,), (8,)],
    )

    skewed_loads = compute_slot_loads(
        corpus_df.union(corpus_df.filter(seven_shard_map.shard() == 0))
    )
    assert (
        compute_skew_ratio(store.rebalance(skewed_loads, 7), skewed_loads)
        < 1.02
        < 1.9
        < compute_skew_ratio(seven_shard_map, skewed_loads)
    )
    with pytest.raises(ValueError, match="fixed"):
        store.rebalance(compute_slot_loads(corpus_df, 100), 7)


def test_writes_full_rows_to_assigned_shards(spark, tmp_path):
    corpus_df = documents(spark, EDGE_CASE_ROWS, clashing=True)
    loads = compute_slot_loads(corpus_df)
    shard_map = ShardMapStore(spark, str(tmp_path / "maps")).rebalance(loads, 3)
    write_shards(corpus_df, shard_map, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_dataframes_equal(stored_df.drop("shard_"), corpus_df)
    assigned_df = assign_shards(corpus_df, shard_map, loads).select("doc_id", "shard")
    assert_dataframes_equal(
        stored_df.selectExpr("doc_id", "shard_ AS shard"), assigned_df
    )


def test_empty_corpus_returns_no_rows(spark, folder_of):
    assert document_shards(spark, folder_of([])).isEmpty()
