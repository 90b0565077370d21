"""Tests for WARC archives and fixity audits. All pages and corruption are synthetic."""

import gzip
import re
import shutil
from datetime import datetime

import pytest

from airshed.llm.corpus import PAGES_SCHEMA
from airshed.llm.fixity import FAN_OUT, audit_records, compare_trees, hash_replica
from airshed.llm.warc import read_records, write_archive
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpora import generate_text

CAPTURE_TIME = datetime(2024, 5, 6)
EDGE_CASE_PAGES = [
    (1, "https://example.org/é a\r\nX: 1", "<p>é😀</p>\r\n\r\nWARC/1.1\r\n\r\n"),
    (2, None, None),
    (3, "", ""),
    (None, "https://example.org/", generate_text(1, 200_000)),
    (4, "https://example.org/", "twice"),
    (4, "https://example.org/", "twice"),
]


def test_pages_round_trip_through_valid_warc_records(spark, tmp_path):
    folder = tmp_path / "an archive"
    pages = make_df(spark, PAGES_SCHEMA, EDGE_CASE_PAGES).selectExpr(
        "*", "1 AS offset", "2 AS file"
    )
    index = write_archive(pages, str(folder), CAPTURE_TIME)
    assert_rows_equal(read_records(index, str(folder)), EDGE_CASE_PAGES)

    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in folder.glob("*.warc.gz")
    )
    record_ids = set()
    while content:
        header, _, content = content.partition(b"\r\n\r\n")
        fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and fields["WARC-Date"] == "2024-05-06T00:00:00Z"
        )
        record_ids.add(fields["WARC-Record-ID"])
        content = content[int(fields["Content-Length"]) + 4 :]
    assert len(record_ids) == len(EDGE_CASE_PAGES)


@pytest.fixture
def archive(spark, tmp_path):
    def create_archive(page_count, file_bytes):
        pages = make_df(
            spark,
            PAGES_SCHEMA,
            [
                (page_id, f"https://example.org/{page_id}", "page")
                for page_id in range(page_count)
            ],
        )
        index = write_archive(
            pages.coalesce(1), str(tmp_path / "a"), CAPTURE_TIME, file_bytes
        )
        return index, hash_replica(
            index, str(tmp_path / "a"), str(tmp_path / "a_trees")
        )

    return create_archive


def test_tree_comparison_visits_only_branch_with_bit_flip(spark, archive, tmp_path):
    index, trusted_trees = archive(2000, 1 << 30)
    shutil.copytree(tmp_path / "a", tmp_path / "b")
    identical_trees = hash_replica(
        index.union(index), str(tmp_path / "b"), str(tmp_path / "same_trees")
    )
    assert_rows_equal(
        compare_trees(spark, trusted_trees, identical_trees).select("depth", "differs"),
        [(0, False)],
    )

    record = index.filter("page_id = 77").first()
    content = bytearray((tmp_path / "b" / record.file).read_bytes())
    content[record.offset] ^= 4
    (tmp_path / "b" / record.file).write_bytes(content)
    visited_df = compare_trees(
        spark,
        trusted_trees,
        hash_replica(index, str(tmp_path / "b"), str(tmp_path / "b_trees")),
    )
    assert_rows_equal(
        visited_df.groupBy("depth").count(),
        [(0, 1), (1, 2), (2, FAN_OUT), (3, FAN_OUT)],
    )
    assert_rows_equal(
        visited_df.filter("differs AND is_leaf").select("offset", "length"),
        [(record.offset, record.length)],
    )


def test_audit_classifies_each_corruption_type(archive, tmp_path, without_broadcasts):
    index, trusted_trees = archive(200, 12_000)
    records = sorted(index.collect())
    file_names = sorted({record.file for record in records})
    missing, truncated, overlong, altered = (
        [record for record in records if record.file == name] for name in file_names[:4]
    )
    contents = {name: (tmp_path / "a" / name).read_bytes() for name in file_names[1:]}
    contents[file_names[1]] = contents[file_names[1]][: truncated[-2].offset + 5]
    contents[file_names[2]] += b"stray"
    contents[file_names[3]] = b"\0" + contents[file_names[3]][1:]
    (tmp_path / "b").mkdir()
    for name, content in contents.items():
        (tmp_path / "b" / name).write_bytes(content)

    expected_statuses = dict.fromkeys([*missing, truncated[-1]], "missing") | {
        truncated[-2]: "truncated",
        overlong[-1]: "overlong",
    }
    expected_statuses[altered[0]] = "altered"
    audit_df = audit_records(
        index,
        trusted_trees,
        hash_replica(index, str(tmp_path / "b"), str(tmp_path / "b_trees")),
    )
    assert_rows_equal(
        audit_df.select("page_id", "status"),
        [(row.page_id, expected_statuses.get(row, "intact")) for row in records],
    )


def test_empty_input_returns_no_rows(archive):
    index, trees = archive(0, 1000)
    assert audit_records(index, trees, trees).isEmpty()
