"""Tests for chunked WARC round trips and compatibility with other readers and writers."""

import base64
import gzip
import hashlib
import random
import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sondera.llm import page_archive, queries, warc
from tests.llm.support import EDGE_CASE_TEXTS, rows
from tests.support import load, to_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string, payload string, original string"
NOON = datetime(2026, 1, 2, 12)


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected_index(pages, min_revisit_bytes=0):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            pid for pid, _, other_html in pages if (other_html or "") == (html or "")
        ]
        original_id = max(
            (pid for pid in matching_ids if pid is not None), default=None
        )
        is_revisit = original_id != page_id and len(payload) >= min_revisit_bytes
        record = ("revisit", original_id) if is_revisit else ("response", None)
        yield page_id, len(payload), digest(payload), *record


def archive(spark, pages, folder, min_revisit_bytes=0, **size_options):
    pages_df = spark.createDataFrame(
        [(*page, "clash", "clash") for page in pages], PAGES_SCHEMA
    )
    records = page_archive.page_records(pages_df, "test", NOON, min_revisit_bytes)
    return warc.write_archives(
        warc.to_chunks(records, 50_000), str(folder), **size_options
    )


def read_file(spark, path, content, chunk_bytes=10):
    path.write_bytes(content)
    return warc.read_archives(
        spark.createDataFrame([(str(path),)], "archive string"), chunk_bytes
    )


def record(block, *headers):
    header = "\r\n".join(
        ["WARC/1.0", *headers, f"content-length: {len(block)}", "", ""]
    )
    return header.encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_round_trips_edge_case_duplicate_and_large_pages(
    spark, as_if_large, tmp_path, min_revisit_bytes
):
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    htmls = [
        *EDGE_CASE_TEXTS,
        fake_header,
        *["é" * 1_500_000] * 2,
        *["hot!"] * 30,
        "abc",
        "abc",
    ]
    pages = [(n, f"http://example.com/{n}", html) for n, html in enumerate(htmls)]
    pages += [(-1, None, "x"), (None, "a b\r\nEvil: 1", "hot!"), (None, "", "lone")]
    pages += [(99, "u", "twice")] * 2
    index_df = page_archive.page_index(
        warc.read_archives(archive(spark, pages, tmp_path, min_revisit_bytes))
    )
    assert to_sorted_tuples(index_df.drop("url")) == to_sorted_tuples(
        expected_index(pages, min_revisit_bytes)
    )
    assert {"about:blank", "a%20b%0D%0AEvil:%201"} < {
        row["url"] for row in rows(index_df)
    }


def test_chunks_carry_running_digests_across_segments_and_archives(spark, tmp_path):
    htmls = [random.Random(n).randbytes(n * 7_500).hex() for n in range(16)]
    pages = [(n, "http://example.com/", html) for n, html in enumerate(htmls)]
    segments = archive(
        spark, pages, tmp_path / "a", segment_bytes=50_000, archive_bytes=150_000
    )
    files = sorted((tmp_path / "a").iterdir())
    assert segments.count() > len(files) > 4
    assert segments.agg(F.sum("n_records")).first()[0] == len(pages)

    chunks = warc.read_archives(segments, 30_000)
    payloads = {}
    for chunk in rows(chunks.orderBy("chunk_no")):
        payloads[chunk["record_id"]] = prefix = (
            payloads.get(chunk["record_id"], b"") + chunk["data"]
        )
        assert len(chunk["data"]) <= 30_000 and chunk["running_digest"] == digest(
            prefix
        )
        assert chunk["is_last"] == (len(prefix) == chunk["payload_length"])
        assert chunk["digest_matches"] == (chunk["is_last"] or None)
    assert payloads == {
        f"<urn:test:page:{n}>": html.encode() for n, html in enumerate(htmls)
    }

    def read_raw_records(folder):
        content = b"".join(
            gzip.decompress(path.read_bytes()) for path in Path(folder).iterdir()
        )
        return sorted(content.split(b"WARC/1.1\r\n")[1:])

    for raw_record in read_raw_records(tmp_path / "a"):
        header, block = raw_record.split(b"\r\n\r\n", 1)
        assert int(re.search(rb"Content-Length: (\d+)", header)[1]) == len(block) - 4
        assert b"WARC-Date: 2026-01-02T12:00:00Z" in header and block.startswith(
            b"HTTP/1.1 200"
        )
    shuffled_chunks = chunks.repartition(3)
    warc.write_archives(warc.restore_record_order(shuffled_chunks), str(tmp_path / "b"))
    assert read_raw_records(tmp_path / "b") == read_raw_records(tmp_path / "a")
    with pytest.raises(Exception, match="incomplete or out of order"):
        warc.write_archives(chunks.filter("chunk_no != 1"), str(tmp_path / "c"))


@pytest.mark.parametrize("encode", [bytes, gzip.compress])
def test_reads_manually_built_archive(spark, tmp_path, encode):
    headers = (
        "Content-Type: application/http",
        f"WARC-Payload-Digest: sha1:{digest(b'hello, world')}",
    )
    content = record(b"", "WARC-Record-ID: <a>", "Note: one", "\ttwo", "Note: three")
    content += record(
        b"HTTP/1.0 200 OK\n\nhello, world", "WARC-Record-ID: <b>", *headers
    )
    content += record(b"HTTP/1.0 200 OK\n\nchanged", "WARC-Record-ID: <c>", *headers)
    chunks = read_file(spark, tmp_path / "hand.warc", encode(content))
    assert to_sorted_tuples(
        chunks.select("record_id", "chunk_no", "data", "digest_matches")
    ) == [
        ("<a>", 0, b"", None),
        ("<b>", 0, b"hello, wor", None),
        ("<b>", 1, b"ld", True),
        ("<c>", 0, b"changed", False),
    ]
    assert chunks.first().headers["Note"] == "one two, three"
    with pytest.raises(Exception, match="Wrong payload digest in <c>"):
        page_archive.page_index(chunks).collect()


# These archives are intentionally corrupt.
@pytest.mark.parametrize(
    "content",
    [
        record(b"x" * 50)[:-20],
        gzip.compress(record(b"x"))[:-12],
        b"<html>",
        b"WARC/1.1\r\nA: b",
    ],
)
def test_corrupt_archive_raises(spark, tmp_path, content):
    with pytest.raises(Exception, match="Cannot read .*damaged.warc"):
        read_file(spark, tmp_path / "damaged.warc", content).collect()


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert page_archive.page_index(
        warc.read_archives(archive(spark, [], tmp_path))
    ).isEmpty()
    assert not list(tmp_path.iterdir())


def test_sample_pages_match_expected_index(spark, sample_dir):
    pages = [tuple(page.values()) for page in load(sample_dir, "pages")]
    index_df = queries.archived_pages(spark, sample_dir)
    assert to_sorted_tuples(index_df.drop("url")) == to_sorted_tuples(
        expected_index(pages)
    )
