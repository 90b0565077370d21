"""Tests for document quality rules. The low-quality texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, xxhash64

from airshed.llm.corpus import LABELS_SCHEMA, read_documents, read_labels
from airshed.llm.isolation_forest import IsolationForest
from airshed.llm.quality import (
    _sample_by_hash,
    assess_quality,
    fit_quality_model,
    filter_by_quality,
)
from airshed.llm.queries import document_quality
from airshed.llm.rule_statistics import compute_rule_counts
from tests.building import make_df
from tests.comparing import assert_rows_equal, assert_dataframes_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    generate_words,
    split_words,
)

BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def compute_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab é😀#\n\r\t ", max_size=40), max_size=6))
def test_rule_counts_match_python_reference(texts):
    counts = compute_rule_counts(pa.array(["skipped", *texts], pa.string())[1:])
    assert list(zip(*(counts[name] for name in BASE_COUNT_COLUMNS))) == [
        compute_base_counts(text) for text in texts
    ]


def test_only_fixed_rules_apply_without_labels(spark, folder_of):
    half_repeated, over_half_repeated = (
        " ".join(generate_words(1, 50) + generate_words(2, word_count) * 2)
        for word_count in (25, 26)
    )
    rows = [
        *EDGE_CASE_ROWS,
        (10, generate_text(1, 49)),
        (11, generate_text(1, 50)),
        (12, half_repeated),
        (13, over_half_repeated),
    ]
    expected = []
    for doc_id, text, *_ in rows:
        counts = compute_base_counts(text)
        failed = counts[0] < 50 or 2 * counts[4] > counts[0]
        expected.append((doc_id, *counts, failed, not failed, 0.0))
    assert [row[6] for row in expected[-4:]] == [True, False, False, True]
    assert_rows_equal(document_quality(spark, folder_of(rows)), expected)


def test_isolation_forest_scores_outliers_higher():
    points = np.random.default_rng(0).normal(size=(500, 3))
    forest = IsolationForest.grow(points)
    assert (
        np.median(forest.score(points))
        < 0.5
        < 0.65
        < forest.score(np.array([[6.0, 6.0, -6.0]]))[0]
    )
    assert np.allclose(
        IsolationForest.grow(np.ones((9, 2))).score(np.ones((1, 2))), 0.5
    )


def test_drops_low_quality_documents_despite_extra_columns_and_noisy_labels(spark):
    rng = random.Random(0)
    high_quality_rows = [
        (i, generate_text(i, rng.randrange(150, 400))) for i in range(200)
    ]
    low_quality_rows = [
        (200 + i, "!! ".join(generate_words(i, 100)).upper()) for i in range(8)
    ]
    low_quality_rows += [
        (210 + i, " | ".join(generate_words(i, 100))) for i in range(8)
    ]
    labels = [
        (doc_id, int(doc_id < 200))
        for doc_id, _ in (high_quality_rows + low_quality_rows)[::2]
    ]
    labels += [(None, 0), (1, None), (200, 1), (0, 1)]
    corpus_df = documents(
        spark, high_quality_rows + low_quality_rows + [(300, None)], clashing=True
    )
    model = fit_quality_model(corpus_df, make_df(spark, LABELS_SCHEMA, labels))
    assert_dataframes_equal(
        filter_by_quality(corpus_df, model),
        documents(spark, high_quality_rows, clashing=True),
    )


def test_hash_sample_matches_full_sort(spark):
    labelled_df = spark.range(50_000, numPartitions=16).selectExpr(
        "id AS doc_id", "id % 7 AS counts"
    )
    sorted_rows = labelled_df.orderBy(xxhash64("doc_id", lit(3))).collect()
    for sample_size in (1, 500, 60_000):
        assert (
            _sample_by_hash(labelled_df, sample_size, 3).collect()
            == sorted_rows[:sample_size]
        )


def test_model_predicts_held_out_labels(spark, sample_data):
    corpus_df = read_documents(spark, sample_data)
    labels_df = read_labels(spark, sample_data)
    model = fit_quality_model(corpus_df, labels_df.filter("doc_id % 2 = 0"))
    held_out_df = (
        assess_quality(corpus_df, model)
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .filter("n_words >= 50")
    )
    keep_rate_by_label = dict(
        held_out_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rate_by_label[1] > 0.98 and keep_rate_by_label[0] < 0.1


def test_empty_corpus_returns_no_rows(spark, folder_of):
    assert document_quality(spark, folder_of([])).isEmpty()
