"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from airshed.definitions import load_sql_definition
from airshed.llm.bottom_k import Similarity, find_cell_edges, compute_shingle_sets
from airshed.llm.near_duplicates import drop_near_duplicates, find_duplicate_groups
from airshed.llm.queries import near_duplicate_groups
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    assert_dataframes_equal,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_words,
    split_words,
)


def get_shingles(text):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def cluster_by_brute_force(rows, threshold_percent):
    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        overlap = (
            len(shingle_sets[a] & shingle_sets[b]) if groups[a] is not groups[b] else 0
        )
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return [
        (doc_id, len(shingles), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, shingles in shingle_sets.items()
    ]


def make_edge_case_corpus():
    """Build clusters near the similarity threshold, a long chain, a shared passage, and pairs at and just below the threshold."""
    rng = random.Random(5)

    def replace_random_words(words, count):
        positions = rng.sample(range(len(words)), count)
        return [
            f"x{rng.random()}" if position in positions else word
            for position, word in enumerate(words)
        ]

    texts = [
        replace_random_words(generate_words(1, 150), rng.randrange(5))
        for _ in range(120)
    ]
    texts += [
        replace_random_words(variant, 1)
        for variant in [
            replace_random_words(generate_words(2, 400), 7) for _ in range(25)
        ]
        for _ in range(2)
    ]
    texts += [
        generate_words(3, 1000)[start : start + 200] for start in range(0, 800, 14)
    ]
    texts += [
        generate_words(4, 200) + generate_words(100 + i, rng.randrange(10, 80))
        for i in range(60)
    ]
    texts += [
        generate_words(5, 24),
        generate_words(5, 21),
        generate_words(6, 24),
        generate_words(6, 20),
        generate_words(7, 1004),
        generate_words(7, 854),
    ]
    texts += [
        generate_words(8, 1004),
        generate_words(8, 853),
        ["Few", "words"],
        ["few", "WORDS"],
        ["few"],
        ["É"],
        ["é"],
        [],
        [],
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


def test_groups_match_brute_force_clustering(spark, folder_of):
    rows = make_edge_case_corpus()
    assert_rows_equal(
        near_duplicate_groups(spark, folder_of(rows)), cluster_by_brute_force(rows, 85)
    )


def test_groups_match_sql_definition_on_sample_data(spark, sample_data):
    assert_matches_sql(
        near_duplicate_groups(spark, sample_data),
        sample_data,
        load_sql_definition("near_duplicate_groups"),
    )


def test_small_blocks_do_not_miss_duplicates(spark, without_broadcasts):
    rows = make_edge_case_corpus()
    groups_df = find_duplicate_groups(
        documents(spark, rows), Similarity(80), block_shingles=3000
    )
    assert_rows_equal(groups_df, cluster_by_brute_force(rows, 80))


def test_dense_cluster_emits_one_edge_per_duplicate():
    texts = [" ".join([*generate_words(1, 200), f"x{i}"]) for i in range(500)]
    shingle_sets = [
        shingles.tobytes() for shingles in compute_shingle_sets(pa.array(texts), 5)
    ]
    all_true = np.ones(500, bool)
    labels = np.arange(500)
    role_flags = {"is_visitor": all_true, "is_host": all_true, "is_leader": labels == 7}
    edges = find_cell_edges(
        pa.table({"label": labels, "shingles": shingle_sets, **role_flags}),
        Similarity(),
    )
    assert edges["b"].to_pylist() == [7] * 499


@pytest.mark.parametrize("percent", [80, 85])
def test_sketch_overlap_at_threshold_exceeds_minimum(percent):
    config = Similarity(percent)
    overlaps = np.random.default_rng(0).binomial(
        config.sketch_size, percent / 100, 1_000_000
    )
    assert config.sketch_size * 0.4 < config.least_overlap < overlaps.min()


def test_deduplication_keeps_one_full_row_per_group_and_all_empty_texts(spark):
    rows = [*EDGE_CASE_ROWS, (None, EDGE_CASE_ROWS[3][1])]
    expected = [row for row in set(EDGE_CASE_ROWS) if row[0] != 2**62]
    deduplicated_df = drop_near_duplicates(documents(spark, rows, clashing=True))
    assert_dataframes_equal(deduplicated_df, documents(spark, expected, clashing=True))


def test_empty_corpus_returns_no_rows(spark, folder_of):
    assert near_duplicate_groups(spark, folder_of([])).isEmpty()
