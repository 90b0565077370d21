"""Tests for the licence scanner and its suffix automaton."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.llm.licence_templates import (
    BASE_PHRASES,
    NOTICE_TEMPLATES,
    LicenceTemplate,
)
from airshed.llm.licences import scan_licences
from airshed.llm.queries import document_licences
from airshed.llm.suffix_automaton import SuffixAutomaton
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_text,
    generate_words,
)


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abc", min_size=1, max_size=8), min_size=1, max_size=4),
    st.text("abcd", max_size=20),
)
def test_matching_statistics_agree_with_brute_force_search(templates, text):
    automaton = SuffixAutomaton([template.encode() for template in templates])
    for end, (state, length) in enumerate(
        automaton.matching_statistics(text.encode()), 1
    ):
        match_lengths = [
            size
            for size in range(end + 1)
            if any(text[end - size : end] in candidate for candidate in templates)
        ]
        assert length == max(match_lengths)
        end_positions = [
            (template_index, stop)
            for template_index, template in enumerate(templates)
            for stop in range(1, len(template) + 1)
            if template[:stop].endswith(text[end - length : end])
        ]
        assert sorted(automaton.endings[state]) == end_positions


def compute_expected_summary(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for label, phrase_words in (
            (phrase.label, phrase.text.split()) for phrase in BASE_PHRASES
        )
        for start in range(len(words))
        if words[start : start + len(phrase_words)] == phrase_words
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_finds_base_phrases_in_consecutive_words(spark, folder_of):
    fragments = [
        "CC",
        "by",
        "general public",
        "GNU General",
        "License",
        "all rights",
        "reserved",
        "lesser",
        "é",
        "the",
    ]
    rng = random.Random(2)
    texts = [
        "".join(rng.choice(fragments) + rng.choice(" -\n_é") for _ in range(n % 12))
        for n in range(800)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [
                *texts,
                "cc",
                "by",
                generate_text(1, 300_000) + " cc by",
                *(n.text for n in NOTICE_TEMPLATES),
            ],
            100,
        ),
    ]
    result_df = document_licences(spark, folder_of(rows))
    assert_rows_equal(
        result_df.drop("labels", "score"),
        [compute_expected_summary(*row[:2]) for row in rows],
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in result_df.collect()
    )


def test_long_matches_are_chained_across_edits_but_not_out_of_order(spark):
    notice = [f"term{index}" for index in range(40)]
    filler = generate_words(0, 30)
    texts = [
        filler + notice + filler,
        notice[:10] + ["Example", "Ltd"] + notice[10:20] + notice[25:],
        notice[30:] + notice[20:30] + notice[10:20] + notice[:10],
        notice[:15] + filler + notice[15:30],
        notice + notice,
    ]
    docs = documents(
        spark,
        [(index, " ".join(text)) for index, text in enumerate(texts)],
        clashing=True,
    )
    spans_df = scan_licences(
        docs, [LicenceTemplate("own", " ".join(notice), "notice")]
    ).selectExpr("doc_id", "inline(spans)")
    expected = [
        (0, 30, 70, 1.0),
        (1, 0, 37, 35 / 40),
        (4, 0, 40, 1.0),
        (4, 40, 80, 1.0),
    ]
    assert_rows_equal(spans_df.drop("template", "label"), expected)


def test_labels_modified_notice_without_licence_name(spark, folder_of):
    modified_notice = next(
        notice.text for notice in NOTICE_TEMPLATES if notice.label == "mit"
    ).replace("any person", "anybody")
    results = document_licences(
        spark,
        folder_of(
            [
                (1, modified_notice),
                (2, "Under CC BY-NC 4.0."),
                (3, generate_text(1, 99)),
            ]
        ),
    ).collect()
    assert [(row.labels, round(row.score, 2)) for row in results] == [
        ("mit", 0.97),
        ("cc-by,cc-by-nc", 1),
        ("", 0),
    ]


def test_empty_input_returns_no_rows(spark, folder_of):
    assert document_licences(spark, folder_of([])).isEmpty()
