"""Tests for threshold-scaled (FracMinHash) sketches."""

import pytest
from pyspark.sql.functions import size

from airshed.llm.fingerprints import (
    compare_texts,
    estimate_containment_in_merged,
    merge_sketches,
    build_sketch,
    sketch_documents,
)
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, split_words

TEXT_PAIR_SCHEMA = {"doc_id": "bigint", "text": "string", "other": "string"}


def get_shingles(text):
    words = split_words((text or "").lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def test_sketch_contains_all_shingle_hashes_below_threshold(spark, stays_in_the_jvm):
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    sizes_df = sketch_documents(docs, fraction=1).select("doc_id", size("sketch"))
    assert_rows_equal(
        sizes_df, [(row[0], len(get_shingles(row[1]))) for row in EDGE_CASE_ROWS]
    )
    for full_sketch, sampled_sketch in docs.select(
        build_sketch("text", 1), build_sketch("text", 1 / 8)
    ).collect():
        assert sampled_sketch == [value for value in full_sketch if value <= 2**60]


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    short_text = generate_text(1, 400)
    other_text = generate_text(2, 400)
    rows = [
        (
            1,
            short_text,
            f"{generate_text(3, 30_000)} {short_text} {generate_text(4, 30_000)}",
        ),
        (2, f"{short_text} {other_text}", f"{short_text} {generate_text(5, 400)}"),
        (3, short_text, other_text),
        (4, None, ""),
        (5, "one", "one"),
        (6, "one", "two"),
    ]
    results = (
        compare_texts(make_df(spark, TEXT_PAIR_SCHEMA, rows), ["other"])
        .orderBy("doc_id")
        .collect()
    )
    assert [row.other.contained for row in results] == pytest.approx(
        [1, 0.5, 0, 1, 1, 0], abs=0.1
    )
    assert [row.other.likeness for row in results] == pytest.approx(
        [0, 1 / 3, 0, 1, 1, 0], abs=0.08
    )
    assert [row.fingerprint == row.other.fingerprint for row in results] == [
        False
    ] * 3 + [True, True, False]


def test_merged_sketches_equal_sketch_of_union(spark):
    first, second, third = (generate_text(seed, 500) for seed in range(3))
    reference_df = sketch_documents(
        documents(spark, [(1, first), (2, second), (2, second), (3, None)]), fraction=1
    )
    merged_df = merge_sketches(reference_df)
    assert merged_df.count() == len(get_shingles(first) | get_shingles(second))

    rows = [(1, second), (2, f"{first} {third}"), (3, ""), (None, third)]
    result_df = estimate_containment_in_merged(
        sketch_documents(documents(spark, rows), fraction=1), merged_df
    )
    assert_rows_equal(
        result_df, [(1, 496, 1.0), (2, 996, 496 / 996), (3, 0, 0.0), (None, 496, 0.0)]
    )


def test_empty_input_returns_no_rows(spark):
    assert compare_texts(make_df(spark, TEXT_PAIR_SCHEMA, []), ["other"]).isEmpty()
