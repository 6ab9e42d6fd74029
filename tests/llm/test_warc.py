from __future__ import annotations

import base64
import gzip
import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortlens.llm import warc


def test_round_trip(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 20_000)
    monkeypatch.setattr(warc, "BLOCK_ENTRIES", 3)
    monkeypatch.setattr(warc, "RANGE_ENTRIES", 15)
    # Invented pages, among them payloads that look like record borders.
    texts = ["", None, "<p>é</p>", "a\r\n\r\nWARC/1.1\r\n\r\n", "\r\n\r\n", "x" * 70_000, "퟿\x00\n"]
    rng = random.Random(2)
    rows = [(i, rng.choice([f"http://h{i % 7}.example.org/{i % 5}", None, "http://a.b/\r\nX: 1"]), rng.choice(texts + [f"page {i}"] * 9))
            for i in range(120)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn(
        "captured", F.format_string("2024-01-01T00:00:%02dZ", F.col("page_id") % 60)).withColumn("record", F.lit(1))
    folder = f"{scratch_dir}/archives"
    warc.write_archives(pages, folder)
    got = warc.capture_history(spark, folder).collect()
    assert [tuple(r)[1:4] for r in got] == sorted(tuple(r)[1:4] for r in got)
    assert len({r["key_range"] for r in got}) > 3 and len({r["archive"] for r in got}) > 3

    payload = {i: (t or "").encode() for i, _, t in rows}
    last = {p: i for i, p in sorted(payload.items())}
    found = {r["page_id"]: r for r in got}
    assert found.keys() == payload.keys() and len(got) == len(rows)
    for i, p in payload.items():
        r = found[i]
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(p).digest()).decode()
        if last[p] == i:
            assert (r["record_type"], r["refers_to"], r["payload_bytes"]) == ("response", None, len(p))
        else:
            assert (r["record_type"], r["refers_to"]) == ("revisit", last[p])


def test_nulls_lose_no_page(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_ENTRIES", 3)
    monkeypatch.setattr(warc, "RANGE_ENTRIES", 15)
    # Invented pages; a third have no id, a fifth no time, some neither.
    rows = [(None if i % 3 == 0 else i, None if i % 4 == 0 else "http://a.b/", f"page {i % 50}", None if i % 5 == 0 else "2024-02-02T00:00:00Z")
            for i in range(90)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, captured string")
    warc.write_archives(pages, f"{scratch_dir}/archives")
    got = warc.capture_history(spark, f"{scratch_dir}/archives").collect()

    def digest(text):
        return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()

    want = Counter((i, digest(html), captured or warc.CRAWL_START) for i, _, html, captured in rows)
    assert Counter((r["page_id"], r["payload_digest"], r["captured"]) for r in got) == want
    assert {r["record_type"] for r in got if r["page_id"] is None} == {"response"}
    keys = [(r["url_key"], r["captured"], r["page_id"] or -1) for r in got]
    assert keys == sorted(keys)


def test_pages_without_an_id_are_counted(spark, scratch_dir):
    spark.createDataFrame([(None, "http://a.b/", "one"), (2, None, "two"), (3, "http://a.b/", "one")],
                          "page_id long, url string, html string").coalesce(1).write.parquet(f"{scratch_dir}/pages.parquet")
    got = {(r["page_id"], r["payload_bytes"]) for r in warc.archived_pages(spark, scratch_dir).collect()}
    assert got == {(None, 3), (2, 3), (3, 3)}


def test_a_record_without_a_header_is_an_error():
    with pytest.raises(ValueError, match="without a header"):
        list(warc.read_archive("made-up", gzip.compress(b"\r\n\r\n")))


def test_no_pages(spark, scratch_dir):
    pages = spark.createDataFrame([], "page_id long, url string, html string, captured string")
    warc.write_archives(pages, f"{scratch_dir}/archives")
    assert warc.capture_history(spark, f"{scratch_dir}/archives").collect() == []


def test_merge_of_blocks():
    rng = random.Random(4)
    runs = {f"r{k}": sorted((rng.choice("abc"), "t", rng.randrange(50)) for _ in range(rng.randrange(40))) for k in range(9)}
    blocks = [(name, run[i:i + 4]) for name, run in runs.items() for i in range(0, len(run), 4)]
    merged = list(warc.merge_blocks(iter(sorted(blocks, key=lambda b: b[1][0])), len(runs)))
    assert merged == sorted(e for run in runs.values() for e in run)
