"""Web archives whose repeated payloads are stored once.

The headers of all pages are grouped by payload digest to find the page that
keeps each payload; every other page with that payload becomes a revisit record,
which has headers but no payload. Archives are gzipped WARC 1.1 files written
by Spark, so they may lie in any store that Spark can write to.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.sources.store import checkpoint_dir

RECORDS_PER_FILE = 2_000
FILE_BYTES = 128 << 20  # payload in one archive, on average
BATCH_BYTES = 16 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload string"
)


def resolve_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """``page_id``, ``url``, ``html``, ``payload_bytes``, ``payload_digest`` and ``refers_to`` of every page.

    Among pages with equal payloads of at least ``min_bytes`` the largest
    ``page_id`` keeps the payload and the others refer to it; ``refers_to`` is
    null for pages that keep theirs. A null ``html`` is an empty payload. Rows
    that repeat the keeper's ``page_id`` keep their payload, and so do rows
    without a ``page_id``.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(
        "page_id", "url", payload.alias("html"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.sha1(payload.cast("binary")).alias("payload_digest"),
    )
    keepers = (
        pages.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("keeper"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    return pages.join(keepers, "payload_digest", "left").select(
        "page_id", "url", "html", "payload_bytes", "payload_digest",
        F.when(F.col("page_id") < F.col("keeper"), F.col("keeper")).alias("refers_to"),
    )


def write_archives(resolved: DataFrame, path: str, captured_at: str = "2025-12-31T18:00:00Z") -> None:
    """Write the rows of :func:`resolve_revisits` as WARC files under ``path``, which must not exist.

    Each record has fresh headers; ``captured_at`` is its WARC-Date. The blank
    lines that end a record are the line separator of Spark's text writer.
    """
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"),
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    uri = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <"), uri("page_id"),
        F.lit(f">\r\nWARC-Date: {captured_at}\r\nWARC-Target-URI: "),
        F.regexp_replace(F.coalesce("url", F.lit("")), "[\r\n]", ""),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("payload_digest"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: <"), uri("refers_to"),
                                 F.lit(f">\r\nWARC-Profile: {PROFILE}"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block,
    )
    size = resolved.agg(F.avg(F.when(revisit, 0).otherwise(F.col("payload_bytes")))).first()[0] or 0
    resolved.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option(
        "maxRecordsPerFile", max(1, min(RECORDS_PER_FILE, int(FILE_BYTES / (size + 1))))
    ).option("compression", "gzip").text(path)


def parse_archive(file: BinaryIO) -> Iterator[dict]:
    """The records of one unpacked WARC file, read one after the other by the length that their headers state."""
    while file.readline():
        headers = {}
        while line := file.readline().rstrip(b"\r\n"):
            name, value = line.decode("utf-8").split(": ", 1)
            headers[name] = value
        http, _, payload = file.read(int(headers["Content-Length"])).partition(b"\r\n\r\n")
        file.read(4)
        number = lambda name: (m := re.search(r"urn:page:(-?\d+)", headers.get(name, ""))) and int(m[1])
        revisit = headers["WARC-Type"] == "revisit"
        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
        if not revisit and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"payload of {headers['WARC-Record-ID']} does not match its digest")
        yield {
            "page_id": number("WARC-Record-ID"),
            "url": headers["WARC-Target-URI"],
            "record_type": headers["WARC-Type"],
            "refers_to": number("WARC-Refers-To") if revisit else None,
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": digest,
            "payload": None if revisit else payload.decode("utf-8"),
        }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``; ``payload`` is null for revisits."""

    def records(batches):
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("payload", pa.string())])
        for batch in batches:
            for content in batch.column(0):
                held, size = [], 0
                for record in parse_archive(gzip.open(io.BytesIO(content.as_py()))):
                    held.append(record)
                    size += len(record["payload"] or "") + 1000
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    return files.mapInArrow(records, RECORD_SCHEMA)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages with repeated payloads stored once, and list the records read back."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/lendlake-warc/{uuid.uuid4().hex}"
    write_archives(resolve_revisits(spark.read.parquet(f"{folder}/pages.parquet")), path)
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
