"""Tests for each stage of the corpus pipeline. The junk texts and the email address are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from airshed.llm.corpus import DOCUMENTS_SCHEMA
from airshed.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    token_ids,
    generate_words,
)


def test_each_stage_processes_previous_stage_output(spark, folder_of):
    clean_rows = [
        (doc_id, generate_text(doc_id, 200), "en", "abc"[doc_id % 3])
        for doc_id in range(100, 200)
    ]
    junk_rows = [
        (doc_id, "!! ".join(generate_words(doc_id, 100)).upper())
        for doc_id in range(200, 206)
    ]
    near_duplicate_row = (300, clean_rows[0][1] + " more")
    pii_row = (301, generate_text(1, 200) + " ann@example.com", "en", "b")
    rows = [*EDGE_CASE_ROWS, *clean_rows, *junk_rows, near_duplicate_row, pii_row]
    folder = folder_of(
        rows, [(row[0], int(row in clean_rows)) for row in clean_rows + junk_rows[:4]]
    )

    docs = documents(spark, rows, clashing=True)
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert name == "quality_rules" or dict(docs.dtypes) == DOCUMENTS_SCHEMA
        docs = materialize(stage(spark, docs, folder), name)
        outputs.append(docs.collect())
    filtered_ids, deduplicated_ids, redacted_ids, mixed_ids, packed_ids = (
        [row.doc_id for row in output] for output in outputs
    )

    assert Counter(row[0] for row in rows) - Counter(filtered_ids) == Counter(
        [1, 2, 3, 4, 5, *range(200, 206)]
    )
    assert Counter(filtered_ids) - Counter(deduplicated_ids) == Counter([6, 2**62, 300])
    assert Counter(redacted_ids) == Counter(deduplicated_ids)
    assert {row.text for row in outputs[2]} - {row.text for row in outputs[1]} == {
        generate_text(1, 200) + " [EMAIL]"
    }
    assert all(row.n_chars == len(row.text) for row in outputs[2])
    assert set(outputs[3]) <= set(outputs[2]) and max(Counter(outputs[3]).values()) == 2
    assert set(packed_ids) == set(mixed_ids)
    assert sum(piece.length for piece in outputs[4]) == sum(
        len(token_ids(row.text)) + 1 for row in outputs[3]
    )


def test_empty_input_returns_no_rows(spark, folder_of):
    assert corpus_pipeline.run(spark, folder_of([])).isEmpty()


@pytest.fixture
def on_odd_rows(spark, folder_of):
    """Return a function that runs one stage on edge-case rows and conflicting columns that earlier stages would drop."""
    return lambda stage: stage(
        spark, documents(spark, EDGE_CASE_ROWS, clashing=True), folder_of([])
    ).collect()


def test_quality_stage_without_labels_drops_only_short_texts(on_odd_rows):
    assert Counter(on_odd_rows(corpus_pipeline.keep_good_documents)) == Counter(
        EDGE_CASE_ROWS[5:]
    )


def test_near_duplicate_stage_removes_duplicates_and_keeps_blank_texts(on_odd_rows):
    assert Counter(on_odd_rows(corpus_pipeline.drop_near_duplicates)) == Counter(
        set(EDGE_CASE_ROWS[:-1])
    )


def test_redaction_stage_keeps_all_rows_and_recomputes_n_chars(on_odd_rows):
    expected = [
        (*row[:4], row[4] if row[1] is None else len(row[1])) for row in EDGE_CASE_ROWS
    ]
    assert Counter(on_odd_rows(corpus_pipeline.redact_personal_data)) == Counter(
        expected
    )


def test_mixing_stage_samples_whole_non_blank_rows_at_most_twice(on_odd_rows):
    row_counts = Counter(on_odd_rows(corpus_pipeline.mix_sources))
    assert (
        row_counts
        and set(row_counts) <= set(EDGE_CASE_ROWS[3:])
        and max(row_counts.values()) <= 2
    )


def test_packing_stage_preserves_token_counts(on_odd_rows):
    expected, actual = Counter(), Counter()
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        expected[doc_id] += len(token_ids(text)) + 1
    for piece in on_odd_rows(corpus_pipeline.pack_sequences):
        actual[piece.doc_id] += piece.length
    assert actual == expected
