"""Content-addressed web archive (WARC 1.1 records kept in Parquet).

``records`` holds every record's exact header bytes, ``payloads`` every
different payload once under its SHA-1. Joining the two gives the original
records back byte for byte, and the digest is checked again on that way. Of the
records with equal payloads the one with the smallest page id is a response,
the others revisit it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from .staging import staged, table


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32: five hex digits are four base-32 digits."""
    def spell(digest: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: F.lpad(F.conv(F.substring(digest, 5 * i + 1, F.lit(5)), 16, 32), 4, "0"))
        return F.translate(F.upper(F.array_join(parts, "")), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")

    # Inside a one-element array the digest is computed once.
    return F.transform(F.array(F.sha1(data)), spell)[0]


def _lines(*lines: Column) -> Column:
    """Header lines; a null one is left out."""
    return F.concat_ws("\r\n", *lines, F.lit(""), F.lit(""))


def _field(name: str, value: Column) -> Column:
    return F.concat(F.lit(name + ": "), F.regexp_replace(value.cast("string"), "[\r\n]+", " "))


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to a new archive at ``path``.

    The payload is the html in UTF-8; null is empty. A null page id comes after
    all others; of repeated rows exactly one can be the response. A null url
    leaves its header line out. Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    entries = staged(pages.select("page_id", "url", F.monotonically_increasing_id().alias("no"), base32_sha1(payload).alias("digest"),
                                  F.octet_length(payload).cast("long").alias("bytes")))
    order = F.struct(F.col("page_id").isNull(), F.col("page_id"), F.col("no"))
    first = entries.groupBy("digest").agg(F.min(order).alias("first"))
    uri = lambda page, no: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(":"), no.cast("string"), F.lit(">"))
    revisit = F.col("no") != F.col("first.no")
    http = _lines(F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"), _field("Content-Length", F.col("bytes")))
    warc = _lines(
        F.lit("WARC/1.1"), F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        _field("WARC-Record-ID", uri(F.col("page_id"), F.col("no"))), F.lit(f"WARC-Date: {date}"), _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisit, _field("WARC-Refers-To", uri(F.col("first.page_id"), F.col("first.no")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        _field("Content-Length", F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))))
    (entries.join(first, "digest").select("digest", F.concat(warc, http).cast("binary").alias("header"))
     .write.parquet(f"{path}/records"))
    # A second, independent digest shows that equal SHA-1 values mean equal bytes.
    check = F.sha2("payload", 256)
    stored = (pages.select(payload.alias("payload")).withColumn("digest", base32_sha1(F.col("payload"))).groupBy("digest")
              .agg(F.first("payload").alias("payload"), F.min(check).alias("a"), F.max(check).alias("b")))
    (stored.select("digest", F.when(F.col("a") == F.col("b"), F.col("payload"))
                   .otherwise(F.raise_error(F.lit("different payloads with one SHA-1")).cast("binary")).alias("payload"))
     .write.parquet(f"{path}/payloads"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read records back: the fields of each header, ``header`` and ``payload`` as bytes.

    A missing payload or one whose digest differs from the header's fails the read.
    """
    records = spark.read.parquet(f"{path}/records")
    payloads = spark.read.parquet(f"{path}/payloads").select("digest", "payload", base32_sha1(F.col("payload")).alias("payload_digest"))
    text = F.col("header").cast("string")
    field = lambda name, value: F.regexp_extract(text, rf"\r\n{name}: {value}\r\n", 1)
    wrong = F.col("payload_digest").isNull() | (F.col("payload_digest") != field("WARC-Payload-Digest", "sha1:([A-Z2-7]+)"))
    # Only at the start of a line: an address may hold the same words.
    page = lambda name: F.regexp_extract(text, rf"\r\n{name}: <urn:page:([^:]*):", 1).try_cast("long")
    return (records.join(payloads, "digest", "left")
            .select(page("WARC-Record-ID").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
                    F.when(wrong, F.raise_error(F.lit("payload missing or damaged"))).otherwise(F.col("payload_digest")).alias("payload_digest"),
                    field("WARC-Type", "(.*?)").alias("record_type"), page("WARC-Refers-To").alias("refers_to"),
                    field("WARC-Target-URI", "(.*?)").alias("url"), "header", "payload"))


def record_bytes(records: DataFrame) -> DataFrame:
    """Add ``record``: the record as a WARC file holds it; a revisit has no payload of its own."""
    end = F.lit("\r\n\r\n").cast("binary")
    return records.withColumn("record", F.when(F.col("record_type") == "revisit", F.concat("header", end))
                              .otherwise(F.concat("header", "payload", end)))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every row of ``pages`` and describe the records read back."""
    path = new_run_dir(spark, "archive")
    write_archive(table(spark, root, "pages"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
