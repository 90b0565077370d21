"""Tests for sequence packing and its underlying linear program."""

import math
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.llm.configuration_lp import pack_best_fit_decreasing, plan_sequences
from airshed.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from airshed.llm.queries import packed_pieces
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, token_ids


def assert_filled_without_gaps(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, database=None, max_examples=40)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**10]), min_size=1, max_size=24)
)
def test_plan_satisfies_demand_exactly(counts):
    planned_counts = Counter()
    for configuration, copies in plan_sequences(np.array([0, *counts])).items():
        assert 0 < sum(length * count for length, count in configuration) <= len(counts)
        planned_counts.update(
            {length: count * copies for length, count in configuration}
        )
    assert [planned_counts[length] for length in range(1, len(counts) + 1)] == counts


def test_linear_program_outperforms_best_fit_decreasing():
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = [600, 600, 600, 1200]
    assert pack_best_fit_decreasing(demand, Counter()).total() == 1100
    assert plan_sequences(demand).total() <= 902


def test_packing_preserves_pieces_and_is_near_optimal(spark, folder_of):
    boundary_rows = [(50 + extra, "a " * (2046 + extra)) for extra in range(3)]
    rows = [
        *EDGE_CASE_ROWS,
        *boundary_rows,
        *(
            (100 + n, generate_text(n, 5 * n) if n % 3 else "a copy")
            for n in range(150)
        ),
    ]
    expected = []
    for doc_id, text, *_ in rows:
        ids = np.array([*token_ids(text), 0], "<u4")
        pieces = [
            (start, ids[start : start + 2048]) for start in range(0, len(ids), 2048)
        ]
        expected += [
            (doc_id, start // 2048, start, len(piece), crc32(piece))
            for start, piece in pieces
        ]

    packed_df = packed_pieces(spark, folder_of(rows))
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    min_sequences = math.ceil(sum(piece[3] for piece in expected) / 2048)
    assert assert_filled_without_gaps(packed_df.collect(), 2048) <= min_sequences + 1


def test_skewed_piece_lengths_are_packed_without_gaps(spark, without_broadcasts):
    columns = [
        "id DIV 2 AS doc_id",
        "0 AS piece",
        "0L AS start",
        "if(id % 4 = 0, id % 13 + 1, 5) AS length",
    ]
    packed_rows = pack_pieces(
        spark.range(20_000).selectExpr(*columns), 16, carried=[]
    ).collect()
    assert len(packed_rows) == 20_000
    assert_filled_without_gaps(packed_rows, 16)
    with pytest.raises(ValueError, match="1 to 12"):
        pack_pieces(spark.range(100).selectExpr(*columns), 12, carried=[])


def test_assembled_sequences_contain_each_document_at_its_offset(spark):
    rows = [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(20)]
    pieces_df = tokenize_and_split(
        documents(spark, rows, clashing=True), end_id=9, capacity=128
    )
    tokens_by_doc = {}
    for sequence in assemble_sequences(pack_pieces(pieces_df, 128)).collect():
        pieces = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        tokens_by_doc.update(
            zip(sequence.doc_ids, (piece.tolist() for piece in pieces))
        )
    assert tokens_by_doc == {doc_id: [*token_ids(text), 9] for doc_id, text in rows}


def test_empty_corpus_returns_no_rows(spark, folder_of):
    assert packed_pieces(spark, folder_of([])).isEmpty()
