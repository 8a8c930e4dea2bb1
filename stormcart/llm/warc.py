"""WARC archives of crawled pages that store every payload once.

An archive is two tables. ``payloads`` holds each distinct payload under its SHA-256.
``headers`` holds, for every record, all bytes before the payload exactly as they stand in a
WARC file. The first capture of a payload is a response; later ones are revisits that refer to
it and carry no payload. A join of both tables gives the original records back.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcart.llm.rows import read_table
from stormcart.session import fresh_work_dir

#: Payloads of fewer bytes are never revisits.
LEAST_BYTES = 0

#: WARC-Date of pages whose crawl time is not known.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

END = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class Archive:
    """The folder of one archive."""

    folder: str

    @property
    def payloads(self) -> str:
        return os.path.join(self.folder, "payloads")

    @property
    def headers(self) -> str:
        return os.path.join(self.folder, "headers")


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary column as 32 upper-case base32 characters, as WARC files give it."""
    digits = F.sha1(payload)
    # Ten hexadecimal digits are eight of base 32.
    parts = [F.lpad(F.conv(F.substring(digits, k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """One header line, or nothing for a null. Line breaks in the value are percent-encoded."""
    value = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(END)), F.lit(""))


def _header(revisit: Column, size: Column) -> Column:
    """WARC and HTTP header lines of a record; columns page_id, url, first_page and sha1."""
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), size.cast("string"), F.lit(END + END))
    block = F.octet_length(http) + F.when(revisit, 0).otherwise(size)
    return F.concat(
        F.lit(f"WARC/1.1{END}"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _record_id(F.col("page_id"))),
        _field("WARC-Date", F.lit(UNKNOWN_DATE)),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _field("WARC-Refers-To", F.when(revisit, _record_id(F.col("first_page")))),
        _field("WARC-Profile", F.when(revisit, F.lit(PROFILE))),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("Content-Length", block.cast("string")),
        F.lit(END),
        http,
    )


def write_archive(pages: DataFrame, folder: str, least_bytes: int = LEAST_BYTES) -> Archive:
    """Archive pages (page_id, url, html) in a new folder; other columns are ignored.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the smallest
    page_id is the response. Rows that repeat its page_id are responses too; pages without a
    page_id revisit, unless no page with that payload has one. A null html is an empty payload,
    and a null url gives a record without a target.
    """
    archive = Archive(folder)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha256", F.sha2("payload", 256))
    # Copies are combined before the shuffle, so a very common payload moves once a task.
    stored = rows.groupBy("sha256").agg(F.min("page_id").alias("first_page"), F.first("payload").alias("payload"))
    stored.write.parquet(archive.payloads)
    spark = pages.sparkSession
    known = spark.read.parquet(archive.payloads).select("sha256", "first_page")
    records = rows.select("page_id", "url", "sha256", base32_sha1(F.col("payload")).alias("sha1"), F.octet_length("payload").alias("size"))
    revisit = (F.col("size") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_page"))
    records.join(known, "sha256").select("sha256", _header(revisit, F.col("size")).alias("header")).write.parquet(archive.headers)
    return archive


def header_field(name: str) -> Column:
    """A field of the column ``header``; null if the record lacks it."""
    found = F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)", 1)
    return F.when(found != "", found)


def read_archive(spark: SparkSession, archive: Archive) -> DataFrame:
    """The records of an archive, with the payload that each one has or refers to.

    Returns sha256, header, payload, payload_bytes and payload_digest (base32 SHA-1), the last
    two taken from the stored payload. A payload that does not have its digest is an error.
    """
    payload = F.col("payload")
    sound = F.assert_true(F.sha2(payload, 256) == F.col("sha256"), F.concat(F.lit("damaged payload "), "sha256")).isNull()
    payloads = spark.read.parquet(archive.payloads).where(sound)
    payloads = payloads.select("sha256", "payload", F.octet_length(payload).cast("long").alias("payload_bytes"), base32_sha1(payload).alias("payload_digest"))
    return spark.read.parquet(archive.headers).join(payloads, "sha256")


def warc_records(spark: SparkSession, archive: Archive) -> DataFrame:
    """The original records, byte for byte: column ``record``, to be written one after another."""
    revisit = header_field("WARC-Type") == "revisit"
    body = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    return read_archive(spark, archive).select(F.concat(F.encode("header", "UTF-8"), body, F.lit((END + END).encode())).alias("record"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archive back and tell how each page was stored."""
    archive = write_archive(read_table(spark, folder, "pages"), fresh_work_dir(spark, "warc"))
    page = lambda name: F.regexp_extract(header_field(name), r"^<urn:page:(-?\d+)>$", 1)
    number = lambda text: F.when(text != "", text.cast("long"))
    return read_archive(spark, archive).select(
        number(page("WARC-Record-ID")).alias("page_id"), "payload_bytes", "payload_digest",
        header_field("WARC-Type").alias("record_type"), number(page("WARC-Refers-To")).alias("refers_to"),
    )
