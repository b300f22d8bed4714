"""Tests for lossless WARC round trips, and for reading third-party and deliberately corrupted archives."""

import base64
import gzip
import hashlib
import io
import random
from datetime import UTC, datetime

import pytest

from marketbars.llm.corpus import PAGES
from marketbars.llm.warc import (
    list_archives,
    read_archives,
    read_manifest,
    resolve_revisits,
    write_archives,
)
from marketbars.llm.warc_records import encode_record, read_records
from tests.building import make_df, collect_sorted_tuples
from tests.llm.building import generate_text, with_conflicting_columns

NESTED_RECORD = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 3


def member(block, **fields):
    return encode_record({"WARC-Type": "resource", **fields}, block, level=6)


def read(content):
    return list(read_records(io.BufferedReader(io.BytesIO(content))))


def test_pages_round_trip_and_large_duplicates_become_revisits_of_min_id(
    spark, tmp_path, either_join
):
    pages = [
        *[(page_id, "http://a.example/", "é" * 50) for page_id in (7, 3, 3, 9, None)],
        *[(page_id, None, "x" * 99) for page_id in (1, 2)],
        (4, "http://a.example/\r\nPage-ID: 0", None),
        (5, "", ""),
        (6, "é", NESTED_RECORD),
        (8, "", generate_text(1, 900_000)),
    ]
    output_dir = str(tmp_path / "crawl [1] 50%")
    pages_df = with_conflicting_columns(make_df(spark, pages, PAGES))
    write_archives(
        pages_df, output_dir, datetime(2024, 1, 2, tzinfo=UTC), archive_bytes=700
    )
    (tmp_path / "crawl [1] 50%" / "pages-of-a-lost-attempt.warc.gz").write_bytes(
        member(b"partial")[:20]
    )
    manifest_df = read_manifest(spark, output_dir)
    records_df = resolve_revisits(read_archives(manifest_df), "payload")

    expected = [
        (page_id, (html or "").encode(), 3 if page_id in (7, 9) else None)
        for page_id, _, html in pages
    ]
    assert collect_sorted_tuples(
        records_df, "page_id", "payload", "refers_to"
    ) == sorted(expected, key=repr)
    assert set(collect_sorted_tuples(records_df, "error", "date")) == {
        (None, "2024-01-02T00:00:00Z")
    }
    assert collect_sorted_tuples(records_df.filter("page_id = 4"), "url") == [
        ("http://a.example/%0D%0APage-ID: 0",)
    ]
    assert manifest_df.count() > 3
    for row in records_df.filter("record_type = 'revisit'").collect():
        with open(row.path, "rb") as archive:
            raw_record = gzip.decompress(
                archive.read()[row.offset : row.offset + row.length]
            )
        assert (
            raw_record.startswith(b"WARC/1.1\r\nWARC-Type: revisit\r\n")
            and "é".encode() not in raw_record
        )


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert (
        read_archives(
            write_archives(make_df(spark, [], PAGES), f"file://{tmp_path}/empty")
        ).collect()
        == []
    )


def test_reads_third_party_archives_and_reports_missing_revisit_target(spark, tmp_path):
    digest = base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    header = "WARC/1.0\r\nwarc-type:response\r\nContent-Type: application/http\r\n"
    header += f"WARC-Payload-Digest: sha1:{digest}\r\n"
    response = gzip.compress(
        f"{header}Content-Length: 23\r\n\r\nHTTP/1.1 200 OK\r\n\r\nbody\r\n\r\n".encode()
    )
    revisit = member(b"", **{"WARC-Type": "revisit", "WARC-Refers-To": "<urn:gone>"})
    (tmp_path / "other crawl.warc.gz").write_bytes(response + revisit)
    records_df = resolve_revisits(
        read_archives(list_archives(spark, str(tmp_path))), "payload"
    )
    assert collect_sorted_tuples(records_df, "payload", "error") == [
        (None, "the revisited response is missing"),
        (b"body", None),
    ]


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (
            gzip.compress(
                gzip.decompress(member(b"block")).replace(b"block", b"b1ock")
            ),
            "warc-block-digest",
        ),
        (
            member(b"block", **{"WARC-Payload-Digest": "sha256:00"}),
            "warc-payload-digest",
        ),
        (
            gzip.compress(b"WARC/1.1\r\nContent-Length: 2\r\n\r\nabc\r\n\r\n"),
            "content-length says",
        ),
        (
            gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc\r\n\r\n"),
            "content-length says",
        ),
        (gzip.compress(NESTED_RECORD.encode()), "content-length says"),
        (
            gzip.compress(b"WARC/1.1\r\nContent-Length: -3\r\n\r\n"),
            "usable content-length",
        ),
        (gzip.compress(b"no header"), "does not end"),
        (member(b"block")[:-8] + bytes(8), "incorrect data check"),
        (b"not gzip" * 3_000, "incorrect header check"),
    ],
    ids=range(9),
)
def test_reports_corrupt_gzip_member_and_reads_adjacent_records(damaged, error):
    before, corrupt, after = read(member(b"before") + damaged + member(b"after"))
    assert error in corrupt.error and corrupt.length == len(damaged)
    assert [(record.payload, record.error) for record in (before, after)] == [
        (b"before", None),
        (b"after", None),
    ]


def test_reads_gzip_members_of_any_size_and_reports_truncated_file():
    blocks = [
        random.Random(size).randbytes(size)
        for size in (0, 1, *range(7_950, 8_200, 7), 70_000)
    ] + [bytes(10**6)]
    content = b"".join(map(member, blocks))
    assert [record.payload for record in read(content)] == blocks
    assert [record.error for record in read(content[:-3])][-2:] == [
        None,
        "the file ends inside a member",
    ]
    assert read(b"") == []
