"""Archived pages: records rebuilt byte for byte, equal payloads stored once, damage noticed."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from creditlake.llm import groups, web_archive
from creditlake.llm.scratch import new_folder

BIG, COMMON = "x" * 999 + "é", "<p>\r\n\r\n</p>" * 100
# Made up for the test: pages with missing parts, equal and repeated ones.
PAGES = [(1, "http://a/ b", BIG), (2, None, BIG), (9, "http://c\r\nX: y", BIG), (3, "http://d", None), (4, "http://e", ""), (5, "http://f", "x" * 999), (6, "http://g", "x" * 999), (7, "h", "x" * 1000), (None, "i", BIG)]
PAGES += [(i, "http://z", COMMON) for i in range(100, 160)] + [(159, "http://z", COMMON)]


def archived(spark, pages):
    folder = new_folder(spark, "archive")
    web_archive.write_archive(pages, folder, "2024-05-01T00:00:00Z")
    return folder


def expected():
    for page, _, html in PAGES:
        payload = (html or "").encode()
        newest = max(p for p, _, other in PAGES if (other or "") == (html or "") and p is not None)
        revisit = len(payload) >= 1000 and page != newest
        yield page, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", newest if revisit else None


@pytest.mark.parametrize("parts", [1000, 7])
def test_archive_round_trip(spark, monkeypatch, parts):
    monkeypatch.setattr(groups, "PARTS", parts)
    pages = spark.createDataFrame([(*p, "kept out") for p in PAGES], "page_id long, url string, html string, payload string")
    folder = archived(spark, pages)
    assert sorted(map(tuple, web_archive.read_pages(spark, folder).collect()), key=str) == sorted(expected(), key=str)
    assert spark.read.parquet(f"{folder}/payloads").count() == len({p[2] or "" for p in PAGES})
    found = sorted((r.page or 0, bytes(r.payload).decode()) for r in web_archive.records(spark, folder).collect())
    assert found == sorted((p or 0, html or "") for p, _, html in PAGES)


def test_files_hold_the_lengths_that_headers_state(spark):
    folder = archived(spark, spark.createDataFrame(PAGES, "page_id long, url string, html string"))
    web_archive.write_warc_files(spark, folder, f"{folder}/files")
    seen = 0
    for file in spark.read.format("binaryFile").load(f"{folder}/files/*.txt").collect():
        rest = bytes(file.content)
        while rest:
            head, _, rest = rest.partition(b"\r\n\r\n")
            fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
            length = int(fields[b"Content-Length"])
            assert rest[:15] == b"HTTP/1.1 200 OK" and rest[length : length + 4] == b"\r\n\r\n"
            rest, seen = rest[length + 4 :], seen + 1
    assert seen == len(PAGES)


def test_damaged_payload_stops_the_read(spark):
    folder = archived(spark, spark.createDataFrame(PAGES, "page_id long, url string, html string"))
    damaged = new_folder(spark, "damaged")
    spark.read.parquet(f"{folder}/headers").write.parquet(f"{damaged}/headers")
    spark.read.parquet(f"{folder}/payloads").withColumn("payload", F.lit("other").cast("binary")).write.parquet(f"{damaged}/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        web_archive.read_pages(spark, damaged)


def test_no_pages(spark):
    folder = archived(spark, spark.createDataFrame([], "page_id long, url string, html string"))
    assert web_archive.read_pages(spark, folder).count() == 0
