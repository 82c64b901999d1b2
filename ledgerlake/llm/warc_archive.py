"""Content-addressed WARC archive.

A capture becomes a WARC/1.1 record.  The archive keeps two tables: ``payloads``
holds every distinct payload once, compressed, under its SHA-256 digest;
``records`` holds the exact headers of every record with the digest of its
payload.  Joining them gives the original records back, and reading checks every
payload against its digest.

Of captures with equal payloads, the one with the largest id is the response and
the others are revisits that refer to it; payloads below a size limit are always
responses.  Headers and payloads travel apart, so a payload shared by very many
records is stored, compressed and checked once.

Defined results: null html is an empty payload; a record without a URL has no
target header; line ends in a URL are written as %0D and %0A; captures are told
apart by id, so a repeated row repeats its record; captures without an id come
before all others and have an empty record name.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.shingles import text_slices
from ledgerlake.llm.staging import staged

RESPONSE, REVISIT = "response", "revisit"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Stands for a missing id while captures are compared.
_NO_ID = -(1 << 63)


def _captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "html"):
        payloads = [(html or "").encode() for html in part["html"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [part["id"], part["url"], pa.array([hashlib.sha256(p).digest() for p in payloads]),
             pa.array([base64.b32encode(hashlib.sha1(p).digest()).decode() for p in payloads]),
             pa.array([len(p) for p in payloads], pa.int64()), pa.array([zlib.compress(p) for p in payloads])],
            ["id", "url", "digest", "sha1", "n_bytes", "payload"])


def _record_id(column: str):
    return F.concat(F.lit("<urn:capture:"), F.when(F.col(column) != _NO_ID, F.col(column).cast("string")).otherwise(""), F.lit(">"))


def write_archive(pages: DataFrame, path: str, captured_at: str, revisit_from_bytes: int = 0, id_column: str = "page_id",
                  url_column: str = "url", html_column: str = "html") -> None:
    """Write a record for every row of ``pages`` under ``path``; ``captured_at`` is the WARC date of this crawl."""
    captures = staged(pages.select(F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID)).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
                      .mapInArrow(_captures, "id long, url string, digest binary, sha1 string, n_bytes long, payload binary"), "captures")
    origins = staged(captures.groupBy("digest").agg(F.max("id").alias("origin")), "capture-origins")
    stored = origins.select("digest", F.col("origin").alias("id"))
    (captures.select("digest", "id", "payload").join(stored, ["digest", "id"], "left_semi").dropDuplicates(["digest", "id"])
     .select("digest", "payload").write.parquet(f"{path}/payloads"))

    revisits = (F.col("n_bytes") >= revisit_from_bytes) & (F.col("id") != F.col("origin"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    target = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisits, REVISIT).otherwise(RESPONSE)), line("WARC-Record-ID", _record_id("id")),
        line("WARC-Date", F.lit(captured_at)), F.coalesce(line("WARC-Target-URI", target), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(revisits, F.concat(line("WARC-Refers-To", _record_id("origin")), line("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", (F.when(revisits, 0).otherwise(F.col("n_bytes")) + len(HTTP_HEADER)).cast("string")), F.lit("\r\n"), F.lit(HTTP_HEADER))
    (captures.select("id", "url", "digest", "sha1", "n_bytes").join(origins, "digest")
     .select(F.nullif("id", F.lit(_NO_ID)).alias("id"), header.alias("header"), "digest").write.parquet(f"{path}/records"))


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads = [zlib.decompress(p) for p in batch["payload"].to_pylist()]
        for digest, payload in zip(batch["digest"].to_pylist(), payloads):
            if hashlib.sha256(payload).digest() != digest:
                raise ValueError(f"payload does not match its digest {digest.hex()}")
        yield pa.RecordBatch.from_arrays(
            [batch["digest"], pa.array([len(p) for p in payloads], pa.int64()),
             pa.array([base64.b32encode(hashlib.sha1(p).digest()).decode() for p in payloads]), pa.array(payloads, pa.binary())],
            ["digest", "payload_bytes", "payload_digest", "payload"])


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Every stored payload, checked against its digest, with its size and base32 SHA-1."""
    return spark.read.parquet(f"{path}/payloads").mapInArrow(_verified, "digest binary, payload_bytes long, payload_digest string, payload binary")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Original records: ``id``, ``record`` (exact bytes), ``record_type``, ``refers_to`` and the full payload with its size and digest."""
    field = lambda name, value: F.regexp_extract("header", rf"\r\n{name}: {value}\r\n", 1)
    body = F.when(F.col("record_type") == RESPONSE, F.col("payload")).otherwise(F.lit(b""))
    return (spark.read.parquet(f"{path}/records").join(read_payloads(spark, path), "digest")
            .withColumn("record_type", field("WARC-Type", "(.*)"))
            .select("id", "record_type", F.nullif(field("WARC-Refers-To", "<urn:capture:(-?[0-9]+)>"), F.lit("")).cast("long").alias("refers_to"),
                    F.concat(F.encode("header", "UTF-8"), body, F.lit(b"\r\n\r\n")).alias("record"), "payload", "payload_bytes", "payload_digest"))
