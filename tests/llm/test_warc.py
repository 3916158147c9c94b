"""Tests that archives round-trip in chunks and conform to the WARC format."""

import gzip
import hashlib
import shutil
from base64 import b32encode
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.errors import PythonException

from innledger.llm.warc import (
    header,
    build_page_records,
    read_archives,
    build_record_index,
    write_archives,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_tuples

PAGE_SCHEMA = "page_id bigint, url string, html string"
# Synthetic pages, including a URL and a body that mimic WARC record framing.
PAGES = [
    (1, "http://example.com/a b\r\nWARC-Type: forged", "<p>é😀</p>" * 30_000),
    (2, None, "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (3, "http://example.com/", None),
    (4, "", ""),
    (5, "http://example.com/exact", "x" * 2000),
    (None, "http://example.com/unnumbered", "hot"),
    *((n, f"http://example.com/{n}", "hot") for n in range(10, 40)),
]
RESPONSES = {3: 4, None: 39} | dict.fromkeys(range(10, 39), 39)


def digest(data):
    return b32encode(hashlib.sha1(data).digest()).decode()


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "the archive"
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES + PAGES[-3:], PAGE_SCHEMA)
    )
    chunks_df = build_page_records(pages_df, datetime(2026, 1, 2), chunk_bytes=4096)
    write_archives(chunks_df, str(archive_dir), segment_bytes=500, file_bytes=2000)
    return archive_dir


def test_record_index_identifies_responses_and_revisits(spark, archive):
    payloads = {n: (html or "").encode() for n, _, html in PAGES}
    record_types = {n: "revisit" if n in RESPONSES else "response" for n in payloads}
    expected = [
        (n, len(data), digest(data), record_types[n], RESPONSES.get(n), True)
        for n, data in payloads.items()
    ]
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "intact",
    ]
    assert_same_rows(
        build_record_index(read_archives(spark, str(archive))).select(columns), expected
    )


def test_chunks_respect_size_limit_and_have_cumulative_digests(spark, archive):
    chunks_df = read_archives(spark, str(archive), chunk_bytes=1000)
    chunks_df = chunks_df.filter(header("WARC-Type") == "response")
    columns = [
        header("Page-ID").cast("int"),
        "chunk_no",
        "data",
        "bytes_so_far",
        "digest_so_far",
    ]
    payloads = defaultdict(bytes)
    for page_id, chunk_no, data, size, running_digest in sorted(
        collect_tuples(chunks_df.select(columns))
    ):
        assert len(payloads[page_id]) == 1000 * chunk_no and len(data) <= 1000
        payloads[page_id] += data
        assert (size, running_digest) == (
            len(payloads[page_id]),
            digest(payloads[page_id]),
        )
    assert payloads == {
        n: (html or "").encode() for n, _, html in PAGES if n not in RESPONSES
    }


def test_files_contain_well_formed_warc_records(archive):
    remaining = b"".join(
        gzip.decompress(p.read_bytes()) for p in archive.glob("*.warc.gz")
    )
    ids = []
    while remaining:
        header_block, remaining = remaining.split(b"\r\n\r\n", 1)
        version, *lines = header_block.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        assert version == "WARC/1.1" and fields["WARC-Date"] == "2026-01-02T00:00:00Z"
        assert (
            remaining.startswith(b"HTTP/1.1 200")
            and remaining[size : size + 4] == b"\r\n\r\n"
        )
        assert len(fields) == len(lines)
        remaining = remaining[size + 4 :]
        ids.append(fields["WARC-Record-ID"])
    assert len(ids) == len(set(ids)) == len(PAGES)


def test_chunks_round_trip_and_failed_attempt_files_are_ignored(
    spark, archive, tmp_path
):
    write_archives(read_archives(spark, str(archive), chunk_bytes=777), str(tmp_path))
    shutil.copy(next(tmp_path.glob("*.warc.gz")), tmp_path / "lost-attempt.warc.gz")
    assert_same_rows(
        read_archives(spark, str(tmp_path)), read_archives(spark, str(archive))
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark):
    pages_df = create_df(
        spark,
        [(1, "", "ab"), (2, "", "ab"), (3, "", "abc"), (4, "", "abc")],
        PAGE_SCHEMA,
    )
    types_df = build_page_records(pages_df, min_revisit_bytes=3).select(
        header("Page-ID"), header("WARC-Type")
    )
    assert_same_rows(
        types_df, zip("1234", ["response", "response", "revisit", "response"])
    )


def test_reads_third_party_warc_and_rejects_truncated_file(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x>\r\n"
    record += b"content-length: 5\r\n\r\nhello"
    (tmp_path / "plain.warc").write_bytes(record + b"\r\n\r\n")
    chunks_df = read_archives(spark, str(tmp_path))
    assert collect_tuples(chunks_df.select("record_id", "data")) == [
        ("<urn:x>", b"hello")
    ]
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(record[:-1]))
    with pytest.raises(PythonException, match="cut off"):
        read_archives(spark, str(tmp_path)).collect()


def test_write_fails_on_missing_chunk(spark, archive, tmp_path):
    chunks_df = read_archives(spark, str(archive), chunk_bytes=1000)
    with pytest.raises(PythonException, match="out of order"):
        write_archives(chunks_df.filter("chunk_no <> 7"), str(tmp_path))


def test_empty_input_produces_empty_index(spark, tmp_path):
    write_archives(build_page_records(create_df(spark, [], PAGE_SCHEMA)), str(tmp_path))
    assert build_record_index(read_archives(spark, str(tmp_path))).isEmpty()
