"""Web archives: what is written comes back, and copies refer to the page that is stored."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfspark.llm import warc

DATE = "2026-01-31T00:00:00Z"
# Made-up pages: empty, NULL, copies, records inside a page, and line ends like the archive's own.
QUOTED = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nxyz\r\nWARC/1.1\r\n"
PAGES = [(1, "http://a.org/x?y#z", "<p>été 語</p>"), (2, "http://a.org", "<p>été 語</p>"), (3, None, None), (4, "no scheme\r\nX: 1", ""),
         (5, "http://b.org/\n", QUOTED), (6, "http://b.org/6", "\r\n\r\nends with\r\n\r\n"), (7, "http://b.org/7", QUOTED + "!"),
         (None, "http://c.org", "no id"), (8, "http://c.org", "no id"), (9, "u", "long " * 90_000), (10, "u", "WARC/1.1\r\n"),
         (11, "u", "same row"), (11, "u", "same row")]


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    frame = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("print", F.lit(1)).repartition(3).cache()
    path = str(tmp_path_factory.mktemp("warc") / "archive")
    warc.write_archives(frame, path, DATE)
    return path


def test_pages_come_back(spark, archived):
    rows = warc.captured_pages(warc.read_records(spark, archived)).collect()
    groups = defaultdict(list)
    for page, _, html in PAGES:
        groups[html or ""].append(page)
    assert len(rows) == len(PAGES)
    got = defaultdict(list)
    for r in rows:
        got[r.payload_digest].append(r)
    for text, pages in groups.items():
        data = text.encode()
        found = got.pop(base64.b32encode(hashlib.sha1(data).digest()).decode())
        stored = max(p or 0 for p in pages)
        assert sorted(r.page_id or 0 for r in found) == sorted(p or 0 for p in pages)
        assert {r.payload_bytes for r in found} == {len(data)}
        assert [(r.page_id, r.refers_to) for r in found if r.record_type == "response"] == [(stored, None)]
        assert all(r.refers_to == stored for r in found if r.record_type == "revisit")
    assert not got


def test_captures_are_whole(spark, archived):
    captures = warc.assemble_captures(warc.read_records(spark, archived))
    rows = warc.with_payload(captures.select("request", "response.*", F.col("metadata.url").alias("other"))).collect()
    assert len(rows) == len(PAGES) and all(r.request.type == "request" and r.other == r.url for r in rows)
    payloads = {bytes(r.payload).decode() for r in rows if r.type == "response"}
    assert payloads == {html or "" for _, _, html in PAGES}
    assert all(r.content_length == len(r.block) for r in rows)
    assert any(bytes(r.request.block) == b"GET /x?y HTTP/1.1\r\nHost: a.org\r\n\r\n" for r in rows)


def test_short_payloads_are_all_stored(spark, tmp_path):
    frame = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    warc.write_archives(frame, str(tmp_path / "out"), DATE, shortest_revisit=3)
    found = warc.captured_pages(warc.read_records(spark, str(tmp_path / "out"))).collect()
    assert sorted((r.page_id, r.refers_to) for r in found if r.refers_to) == [(3, 4)]
    warc.write_archives(frame.limit(0), str(tmp_path / "none"), DATE)
    assert warc.captured_pages(warc.read_records(spark, str(tmp_path / "none"))).isEmpty()


def test_other_archives(spark, tmp_path):
    """Records in compressed members, with the response naming its request, and chunks as a server sent them."""
    def record(kind, name, block, *more):
        lines = ["WARC/1.1", f"WARC-Type: {kind}", f"warc-record-id: <{name}>", *more, f"Content-Length: {len(block)}"]
        return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    chunks = b"HTTP/1.1 200 OK\r\ntransfer-encoding: chunked\r\n\r\n4;x=1\r\nab\r\n\r\nA\r\n0123456789\r\n0\r\n\r\n"
    members = [record("warcinfo", "i", b"made up"), record("request", "q", b"GET / HTTP/1.1\r\n\r\n"),
               record("response", "r", chunks, "WARC-Concurrent-To: <q>"), record("metadata", "m", b"x: 1", "WARC-Concurrent-To: <q>"),
               record("request", "alone", b"GET /lost HTTP/1.1\r\n\r\n")]
    (tmp_path / "one.warc.gz").write_bytes(b"".join(members))
    captures = warc.assemble_captures(warc.read_records(spark, str(tmp_path)))
    rows = {r.capture_id: r for r in captures.collect()}
    assert set(rows) == {"<q>", "<alone>"} and rows["<alone>"].response is None and rows["<q>"].metadata.id == "<m>"
    payload = warc.with_payload(captures.filter("response is not null").select("response.*")).first().payload
    assert bytes(payload) == b"ab\r\n0123456789"
