"""Tests for indexing WARC files that have no index. The records are synthetic and corruption is simulated."""

import gzip
import random
from datetime import datetime
from itertools import accumulate

from airshed.llm.commands import audit
from airshed.llm.corpus import PAGES_SCHEMA
from airshed.llm.warc import index_files, read_records, write_archive
from tests.building import make_df
from tests.comparing import assert_rows_equal, assert_dataframes_equal
from tests.llm.corpora import generate_text


def make_warc_member(*header_fields, block=b""):
    header = "\r\n".join(["WARC/1.0", *header_fields, f"Content-Length: {len(block)}"])
    return gzip.compress(header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


WARC_MEMBERS_BY_URL = {
    None: make_warc_member(
        "WARC-Type: warcinfo", block=b"WARC-Target-URI: http://example.com/only-quoted"
    ),
    "http://example.com/a": make_warc_member(
        "warc-target-uri: <http://example.com/a>", block=b"caf\xe9"
    ),
    "http://example.com/b": make_warc_member(
        "WARC-Target-URI: http://example.com/b",
        block=random.Random(0).randbytes(5 << 20),
    ),
    "http://example.com/c": make_warc_member(
        "WARC-Target-URI: http://example.com/c", block=bytes(30 << 20)
    ),
    "http://example.com/d": make_warc_member(
        "WARC-Target-URI: http://example.com/d",
        "WARC-Truncated: unspecified",
        block=b"x",
    ),
}


def write_files(path, files):
    path.mkdir()
    for name, members in files.items():
        (path / name).write_bytes(b"".join(members))
    return str(path)


def test_index_covers_every_byte_of_every_file(spark, tmp_path):
    first, second, *_ = members = list(WARC_MEMBERS_BY_URL.values())
    files = {
        "a crawl+1%.warc.gz": members,
        "cut.warc.gz": [first, second[:-3]],
        "junk.warc.gz": [second, b"junk", first],
        "empty.warc.gz": [],
        "notes.txt": [b"no archive"],
    }
    index_df = index_files(spark, write_files(tmp_path / "crawl", files))

    offsets = accumulate(map(len, members), initial=0)
    intact_file_rows = [
        (
            "a crawl+1%.warc.gz",
            n,
            next(offsets),
            len(WARC_MEMBERS_BY_URL[url]),
            None,
            url,
        )
        for n, url in enumerate(WARC_MEMBERS_BY_URL)
    ]
    corrupt_file_rows = [
        ("cut.warc.gz", 0, 0, len(first), None, None),
        ("cut.warc.gz", 1, len(first), len(second) - 3, None, None),
        ("junk.warc.gz", 0, 0, len(second), None, "http://example.com/a"),
        ("junk.warc.gz", 1, len(second), 4 + len(first), None, None),
    ]
    assert_rows_equal(index_df, intact_file_rows + corrupt_file_rows)
    records_df = read_records(
        index_df.filter("file LIKE 'a %' AND record IN (1, 4)"), str(tmp_path / "crawl")
    )
    assert_rows_equal(
        records_df,
        [
            (None, "http://example.com/a", "caf\ufffd"),
            (None, "http://example.com/d", "x"),
        ],
    )


def test_scanned_byte_ranges_match_writer_index(spark, tmp_path):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, f"http://example.com/{page_id}", generate_text(page_id, 90))
            for page_id in range(300)
        ],
    )
    writer_index_df = write_archive(
        pages_df, str(tmp_path / "archive"), datetime(2025, 1, 1), file_bytes=40_000
    )
    assert_dataframes_equal(
        index_files(spark, str(tmp_path / "archive")).drop("page_id"),
        writer_index_df.drop("page_id"),
    )


def test_unindexed_files_can_be_audited(spark, tmp_path):
    members = list(WARC_MEMBERS_BY_URL.values())
    corrupt_member = bytearray(members[2])
    corrupt_member[70_000] ^= 1
    trusted_dir = write_files(
        tmp_path / "trusted", {"a.warc.gz": members, "b.warc.gz": members[:1]}
    )
    replica_dir = write_files(
        tmp_path / "replica",
        {"a.warc.gz": [*members[:2], corrupt_member, members[3], members[4][:9]]},
    )
    expected = [
        ("a.warc.gz", 2, "altered"),
        ("a.warc.gz", 4, "truncated"),
        ("b.warc.gz", 0, "missing"),
    ]
    assert_rows_equal(
        audit(spark, trusted_dir, replica_dir).select("file", "record", "status"),
        expected,
    )


def test_empty_directory_returns_empty_index(spark, tmp_path):
    assert index_files(spark, str(tmp_path)).isEmpty()
