"""Archives against records put together and taken apart in plain Python."""

import base64
import re
from hashlib import sha1

import pytest
from pyspark.errors import PySparkException

from stormcart.llm.warc import archived_pages, read_archive, warc_records, write_archive

#: Invented pages: copies, empty and missing payloads, odd urls, and repeated and missing ids.
PAGES = [
    (5, "http://a.example/x", "<p>one</p>"),
    (3, "http://b.example/\r\nWARC-Type: revisit", "<p>one</p>"),
    (9, None, "<p>one</p>"),
    (7, "http://c.example/ü", "<p>zwei ü \r\n\r\n</p>\nWARC-Type: revisit"),
    (8, "http://d.example/", None),
    (2, "http://e.example/", ""),
    (-4, "http://f.example/", "x" * 300_000),
    (3, "http://b.example/again", "<p>one</p>"),
    (None, "http://g.example/", "<p>one</p>"),
    (None, "http://g.example/", "only here"),
]
SCHEMA = "page_id long, url string, html string"


def expected(pages, least_bytes=0):
    found = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        ids = [p for p, _, h in pages if (h or "").encode() == payload and p is not None]
        first = min(ids, default=None)
        kind = ("response", None) if page_id == first or len(payload) < least_bytes else ("revisit", first)
        found.append((page_id, len(payload), base64.b32encode(sha1(payload).digest()).decode(), *kind))
    return sorted(found, key=repr)


def test_equals_plain_comparison(spark, tmp_path):
    spark.createDataFrame(PAGES, SCHEMA).repartition(4).write.parquet(str(tmp_path / "pages.parquet"))
    got = archived_pages(spark, str(tmp_path))
    assert got.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted(map(tuple, got.collect()), key=repr) == expected(PAGES)


def parsed(record):
    """Fields of one record and its payload, by the lengths that its headers state."""
    head, block = record.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    http, payload = block[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    return fields, int(re.search(rb"Content-Length: (\d+)", http)[1]), payload


def test_records_give_the_pages_back(spark, tmp_path):
    pages = [p for p in PAGES if p[0] is not None]
    archive = write_archive(spark.createDataFrame(pages, SCHEMA), str(tmp_path / "archive"))
    assert spark.read.parquet(archive.payloads).count() == 4
    records = [parsed(bytes(r.record)) for r in warc_records(spark, archive).collect()]
    payloads = {fields["WARC-Record-ID"]: payload for fields, _, payload in records if fields["WARC-Type"] == "response"}
    found = []
    for fields, size, payload in records:
        whole = payloads[fields.get("WARC-Refers-To", fields["WARC-Record-ID"])]
        assert len(whole) == size
        assert payload in (whole, b"")
        assert fields["WARC-Payload-Digest"] == "sha1:" + base64.b32encode(sha1(whole).digest()).decode()
        found.append((int(fields["WARC-Record-ID"][10:-1]), fields.get("WARC-Target-URI"), whole.decode()))
    encoded = lambda url: url and url.replace("\r", "%0D").replace("\n", "%0A")
    assert sorted(found, key=repr) == sorted(((p, encoded(url), html or "") for p, url, html in pages), key=repr)


def test_short_payloads_are_never_revisits(spark, tmp_path):
    archive = write_archive(spark.createDataFrame(PAGES, SCHEMA), str(tmp_path / "archive"), least_bytes=11)
    assert read_archive(spark, archive).where("header like '%WARC-Type: revisit\r\nWARC-Record%'").count() == 0


def test_damaged_payload_is_noticed(spark, tmp_path):
    archive = write_archive(spark.createDataFrame(PAGES, SCHEMA), str(tmp_path / "archive"))
    other = write_archive(spark.createDataFrame(PAGES, SCHEMA), str(tmp_path / "other"))
    damaged = spark.read.parquet(archive.payloads).selectExpr("sha256", "first_page", "concat(payload, X'00') as payload")
    damaged.write.mode("overwrite").parquet(other.payloads)
    with pytest.raises(PySparkException, match="damaged payload"):
        read_archive(spark, other).collect()


def test_empty_table(spark, tmp_path):
    archive = write_archive(spark.createDataFrame([], SCHEMA), str(tmp_path / "archive"))
    assert read_archive(spark, archive).count() == 0
