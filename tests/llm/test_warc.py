"""Tests for chunked WARC reads and writes. All URLs, pages and corrupt files are synthetic."""

import gzip
import hashlib
import tracemalloc
from collections import Counter
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from airshed.llm import queries, queries_sql, warc
from airshed.llm.page_archive import chunks_to_pages, pages_to_chunks
from tests.llm.corpora import count_rows, run_corpus_sql, documents, generate_text
from tests.support import START, assert_same_rows, records

PAGES_SCHEMA = "page_id long, url string, html string"
URL = "http://example.org/"


def build_warc_record(record_id: int, block: bytes, extra_headers: str = "") -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:{record_id}>\r\n{extra_headers}Content-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_page_round_trip_resolves_revisit_records(spark, tmp_path):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    long_text = generate_text(1, 40_000)
    embedded_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    cases = [
        (5, URL, at_threshold, "revisit", 3),
        (3, URL, at_threshold, "response", None),
        (3, URL, at_threshold, "revisit", 3),
        (None, URL, at_threshold, "revisit", 3),
        (None, URL, "no id", "response", None),
        (6, URL, below_threshold, "response", None),
        (7, None, below_threshold, "response", None),
        (8, f"{URL}\r\nWARC-Type: forged", embedded_header, "response", None),
        (9, "", None, "response", None),
        (10, URL, "", "response", None),
        (11, URL, long_text, "response", None),
        (12, URL, long_text, "revisit", 11),
        *((page_id, URL, at_threshold, "revisit", 3) for page_id in range(100, 700)),
    ]
    chunks_df = pages_to_chunks(
        documents(spark, [case[:3] for case in cases], PAGES_SCHEMA),
        START,
        chunk_bytes=50,
    )
    manifest_df = warc.write_archives(chunks_df, str(tmp_path), archive_bytes=20_000)
    assert manifest_df.count() > 5
    (tmp_path / "archives" / "lost-attempt.warc.gz").write_bytes(b"half written")

    expected = Counter()
    for page_id, _, html, record_type, refers_to in cases:
        payload = (html or "").encode()
        expected[
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            refers_to,
            True,
        ] += 1
    round_trip_df = warc.read_chunks(manifest_df, chunk_bytes=4_096)
    assert count_rows(chunks_to_pages(round_trip_df).drop("url"), "*") == expected
    assert set(count_rows(round_trip_df, "record_id", "chunk_no").values()) == {1}


def test_written_record_conforms_to_warc_spec(spark, tmp_path):
    manifest_df = warc.write_archives(
        pages_to_chunks(documents(spark, [(1, URL, "<p>é</p>")], PAGES_SCHEMA), START),
        str(tmp_path),
    )
    raw_header, _, body = gzip.decompress(
        Path(manifest_df.first()["path"]).read_bytes()
    ).partition(b"\r\n\r\n")
    version, *fields = raw_header.decode().split("\r\n")
    headers = dict(field.split(": ") for field in fields)
    assert (version, headers["WARC-Type"], headers["WARC-Date"]) == (
        "WARC/1.1",
        "response",
        "2025-01-06T00:00:00Z",
    )
    assert int(headers["Content-Length"]) == len(body) - 4
    assert body.startswith(b"HTTP/1.1 200 OK\r\n")
    assert body.endswith("\r\n\r\n<p>é</p>\r\n\r\n".encode())


def test_external_archives_yield_chunks_with_running_digests_and_round_trip(
    spark, tmp_path
):
    payloads = [bytes(range(256)) * 3, b"", b"a" * 200]
    (tmp_path / "in").mkdir()
    folded_header = "Note: one\r\n two\r\n"
    (tmp_path / "in" / "plain.warc").write_bytes(
        build_warc_record(0, payloads[0], folded_header)
        + build_warc_record(1, payloads[1])
    )
    (tmp_path / "in" / "packed.warc.gz").write_bytes(
        gzip.compress(build_warc_record(2, payloads[2]))
    )
    chunks_df = warc.read_chunks(
        warc.list_archives(spark, str(tmp_path / "in")), chunk_bytes=100
    )
    rows = records(chunks_df, "record_id", "chunk_no")
    assert dict(rows[0]["headers"])["note"] == "one two"
    for payload, (_, record_chunks) in zip(
        payloads, groupby(rows, lambda row: row["record_id"]), strict=True
    ):
        buffer = b""
        for row in record_chunks:
            buffer += row["data"]
            assert len(row["data"]) <= 100
            assert (row["bytes_so_far"], row["digest_so_far"]) == (
                len(buffer),
                hashlib.sha256(buffer).hexdigest(),
            )
            assert row["last"] == (buffer == payload)
        assert buffer == payload

    round_trip_df = warc.read_chunks(
        warc.write_archives(chunks_df, str(tmp_path / "out")), chunk_bytes=100
    )
    assert records(round_trip_df, "record_id", "chunk_no") == rows
    with pytest.raises(PythonException, match="incomplete or out of order"):
        warc.write_archives(chunks_df.filter("chunk_no != 1"), str(tmp_path / "gappy"))


def test_oversized_record_is_streamed_with_bounded_memory(tmp_path):
    path = tmp_path / "large.warc.gz"
    path.write_bytes(
        gzip.compress(build_warc_record(1, bytes(64 << 20)), compresslevel=1)
    )
    tracemalloc.start()
    n_bytes = sum(
        len(row["data"])
        for row in warc.iter_archive_chunks(str(path), warc.CHUNK_BYTES)
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (n_bytes, peak < 4 << 20) == (64 << 20, True)


@pytest.mark.parametrize(
    "content",
    [
        build_warc_record(1, b"abcdefgh")[:-8],
        b"<html>",
        b"WARC/1.1\r\nNo-Length: 1\r\n\r\n",
    ],
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, content):
    (tmp_path / "bad.warc").write_bytes(content)
    with pytest.raises(PythonException, match="bad.warc is damaged"):
        warc.read_chunks(warc.list_archives(spark, str(tmp_path))).count()


def test_empty_input_round_trips_to_no_pages(spark, tmp_path):
    manifest_df = warc.write_archives(
        pages_to_chunks(documents(spark, [], PAGES_SCHEMA), START), str(tmp_path)
    )
    assert chunks_to_pages(warc.read_chunks(manifest_df)).isEmpty()


def test_query_matches_reference_sql(spark, medium_tables):
    expected = run_corpus_sql(queries_sql.WARC_ROUND_TRIP, medium_tables)
    assert_same_rows(queries.warc_round_trip(spark, medium_tables), expected)
