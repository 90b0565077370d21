"""Tests for token stores. File corruption is simulated."""

import io
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException

from airshed.llm.queries import stored_token_ids
from airshed.llm.token_files import read_token_files, write_token_files
from airshed.llm.token_format import (
    CorruptTokenFileError,
    compress,
    read_frames,
    build_trailer,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    token_ids,
    get_tokenizer_path,
)


def compute_expected_rows(rows, tokenizer_file="word_bpe_49k.json"):
    start = 0
    for doc_id, text, *_ in sorted(
        rows,
        key=lambda row: (row[0] is not None, row[0], crc32((row[1] or "").encode())),
    ):
        ids = np.array([*token_ids(text, tokenizer_file), 2], "<u4")
        yield doc_id, start, len(ids), ids.tobytes()
        start += len(ids)


def test_edge_case_rows_round_trip_in_order_with_all_token_ids(spark, folder_of):
    expected = [
        (*row[:3], crc32(row[3])) for row in compute_expected_rows(EDGE_CASE_ROWS)
    ]
    assert_rows_equal(stored_token_ids(spark, folder_of(EDGE_CASE_ROWS)), expected)


def test_whitespace_preserving_tokenizer_receives_unsplit_texts(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id, 40) + "  \n") for doc_id in range(300)]
    corpus_df = documents(spark, rows, clashing=True)
    tokenizer_file = "byte_bpe_50k.json"
    manifest_df = write_token_files(
        corpus_df,
        str(tmp_path),
        2,
        get_tokenizer_path(tokenizer_file),
        file_bytes=10_000,
    )
    assert manifest_df.count() > 5
    assert_rows_equal(
        read_token_files(spark, str(tmp_path)),
        compute_expected_rows(rows, tokenizer_file),
    )
    with pytest.raises(FileExistsError):
        write_token_files(corpus_df, str(tmp_path), 2)


def test_reads_only_requested_frames(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id, 50)) for doc_id in range(40)]
    first_file = (
        write_token_files(documents(spark, rows), str(tmp_path), 2)
        .orderBy("start")
        .first()
    )
    content = bytearray((tmp_path / first_file.file).read_bytes())
    content[40] ^= 1
    (tmp_path / first_file.file).write_bytes(content)
    expected = [row for row in compute_expected_rows(rows) if row[0] in (1, 33)]
    assert_rows_equal(read_token_files(spark, str(tmp_path), [1, 33, 99]), expected)
    with pytest.raises(PythonException, match="document 0"):
        read_token_files(spark, str(tmp_path)).collect()


def make_small_token_file():
    tokens_by_doc = {5: [1, 2, 3], None: [70_000, 2]}
    frames = [
        compress(doc_id, np.array(ids), zstandard.ZstdCompressor())
        for doc_id, ids in tokens_by_doc.items()
    ]
    return tokens_by_doc, b"".join(frame.stored for frame in frames) + build_trailer(
        frames
    )


def test_generic_zstandard_reader_returns_only_token_ids():
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(io.BytesIO(make_small_token_file()[1]), read_across_frames=True)
        .read()
    )
    assert (
        decompressed
        == np.array([1, 2, 3], "<u2").tobytes() + np.array([70_000, 2], "<u4").tobytes()
    )


def test_bit_flips_and_truncation_never_return_wrong_ids():
    expected, content = make_small_token_file()
    bit_flipped = [
        content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]
        for offset in range(len(content))
    ]
    for corrupted in bit_flipped + [content[:offset] for offset in range(len(content))]:
        try:
            actual = {
                doc_id: ids.tolist()
                for doc_id, _, ids in read_frames(pa.BufferReader(corrupted))
            }
        except CorruptTokenFileError:
            continue
        assert actual == expected


def test_empty_corpus_returns_no_rows(spark, folder_of):
    assert stored_token_ids(spark, folder_of([])).isEmpty()
