"""Tests for mixing sources according to target weights."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, collect_list, lit

from airshed.llm.mixing import Recipe, assign_cyclic_weights, permute_index, plan_mix
from airshed.llm.queries import source_mix
from tests.building import make_df
from tests.comparing import assert_rows_equal, assert_dataframes_equal
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, split_words

SMALL_BLOCK_RECIPE = Recipe(block_words=16, blocks_per_shard=200)


def make_corpus_rows():
    sources = ["hot"] * 6 + ["B", "a", "é", None]
    return [
        (doc_id, generate_text(doc_id, 20 + doc_id % 47), "en", sources[doc_id % 10])
        for doc_id in range(600)
    ]


def test_redistributes_shortfall_from_capped_sources(
    spark, folder_of, stays_in_the_jvm
):
    # Sorted by code point, nulls last, the sources get weights 5, 2, 1, 5. B is capped at 200 of the 6,000 words.
    # The null source's 3,625 of the remaining 5,800 is capped at 2,000; a and é split the last 3,800 in a 2:1 ratio.
    sizes = {"B": 100, "a": 1500, "é": 1400, None: 1000}
    targets = {"B": 200, "a": 3800 * 2 / 3, "é": 3800 / 3, None: 2000}
    texts = [
        (source, generate_text(seed, size // 10))
        for source, size in sizes.items()
        for seed in range(10)
    ]
    usage_df = source_mix(
        spark,
        folder_of(
            [
                (doc_id, text, "en", source)
                for doc_id, (source, text) in enumerate(texts)
            ]
        ),
    )
    totals_df = usage_df.groupBy("source", "source_size", "target").sum("size", "taken")
    assert_rows_equal(
        totals_df,
        [
            (source, size, targets[source], size, round(targets[source]))
            for source, size in sizes.items()
        ],
    )
    assert usage_df.filter("taken > 2 * size").isEmpty()


def test_permute_index_is_a_permutation_for_any_size(spark):
    indexes_df = spark.range(1, 70).selectExpr(
        "id AS count", "explode(sequence(0L, id - 1)) AS index"
    )
    permuted_cols = [
        permute_index(col("index"), col("count"), lit(seed)) for seed in (1, 2)
    ]
    for count, first, second in (
        indexes_df.groupBy("count").agg(*map(collect_list, permuted_cols)).collect()
    ):
        assert sorted(first) == sorted(second) == list(range(count))
        assert count < 10 or sorted(first) != first != second


def test_shards_contain_planned_blocks_in_target_proportions(spark, without_broadcasts):
    rows = make_corpus_rows()
    corpus_df = documents(spark, rows)
    weights_df = assign_cyclic_weights(corpus_df, [1])
    mix = plan_mix(corpus_df, weights_df, SMALL_BLOCK_RECIPE)
    passages = sorted(mix.passages().collect())
    assert_rows_equal(
        plan_mix(corpus_df.repartition(5), weights_df, SMALL_BLOCK_RECIPE).passages(),
        passages,
    )

    expected_blocks = defaultdict(list)
    sources_by_shard = defaultdict(dict)
    for passage in passages:
        words = split_words(rows[passage.doc_id][1])
        expected_blocks[passage.shard, passage.slot] += words[passage.first_word :][
            : passage.n_words
        ]
        sources_by_shard[passage.shard][passage.slot] = passage.source
    assert_rows_equal(
        mix.blocks(),
        [(*key, " ".join(block)) for key, block in expected_blocks.items()],
    )
    assert sum(len(block) != 16 for block in expected_blocks.values()) <= 2 * 5

    hot_fraction = sum(p.n_words for p in passages if p.source == "hot") / sum(
        p.n_words for p in passages
    )
    assert len(sources_by_shard) > 5
    for source_by_slot in sources_by_shard.values():
        assert sorted(source_by_slot) == list(range(len(source_by_slot)))
        assert Counter(source_by_slot.values())["hot"] / len(
            source_by_slot
        ) == pytest.approx(hot_fraction, abs=0.15)


def test_document_level_mix_approximates_targets_and_preserves_columns(spark):
    rows = make_corpus_rows()
    corpus_df = documents(spark, rows, clashing=True)
    weights_df = make_df(
        spark,
        {"source": "string", "weight": "double"},
        [("hot", 1.0), (None, 9.0), ("B", 0.0)],
    )
    mixed_df = plan_mix(
        corpus_df, weights_df, Recipe(budget=0.5, block_words=16)
    ).documents()
    assert mixed_df.columns == corpus_df.columns
    assert_dataframes_equal(
        mixed_df.filter("source IS NULL"),
        corpus_df.union(corpus_df).filter("source IS NULL"),
    )
    sampled_rows = mixed_df.collect()
    assert {row.source for row in sampled_rows} == {"hot", None}
    budget = sum(len(split_words(row[1])) for row in rows) / 2
    assert sum(len(split_words(row.text)) for row in sampled_rows) == pytest.approx(
        budget, rel=0.1
    )


def test_edge_case_rows_are_counted_once(spark):
    corpus_df = documents(spark, EDGE_CASE_ROWS, clashing=True)
    usage_df = plan_mix(
        corpus_df, assign_cyclic_weights(corpus_df, [5, 2, 1]), Recipe(budget=3)
    ).usage()
    sizes = [(row[0], len(split_words(row[1]))) for row in set(EDGE_CASE_ROWS)]
    assert_rows_equal(
        usage_df.select("doc_id", "size", "taken"),
        [(doc_id, size, 2 * size) for doc_id, size in sizes],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_words_returns_empty_mix(spark, folder_of, rows):
    assert_rows_equal(
        source_mix(spark, folder_of(rows)), [(1, 0, 0, 0.0, 0, None)] * len(rows)
    )
