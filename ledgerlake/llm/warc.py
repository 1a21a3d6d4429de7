"""Web archives (WARC 1.1) in which a repeated payload is stored once.

A page whose payload an earlier record already holds is written as a
``revisit`` record: headers only, pointing at the ``response`` record with
the payload. Reading resolves revisits by joining them to the responses on
the payload digest.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.storage import saved

CRLF = "\r\n"
RECORD_ID = "urn:page:"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
           "payload_bytes long, payload binary")


def mark_revisits(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Decide for each page whether its payload is stored or refers to another page's.

    Adds ``payload_digest``, ``payload_bytes``, ``record_type`` and
    ``refers_to`` to (page_id, url, payload). Of pages with equal payloads of
    at least ``min_bytes``, the one with the smallest id is the response and
    the others are revisits; smaller payloads are always stored. Null html is
    an empty payload. Rows that repeat the smallest id are all responses.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("payload_digest"),
                        F.octet_length(payload).cast("long").alias("payload_bytes"))
    firsts = saved(rows.filter(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
                   .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1").drop("n"),
                   "first-payloads")
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    return rows.join(firsts, "payload_digest", "left").select(
        "page_id", "url", "payload", "payload_digest", "payload_bytes",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("first_id")).alias("refers_to"))


def _header(name: str, value: Column) -> Column:
    """One header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(CRLF)), F.lit(""))


def write_archives(pages: DataFrame, path: str, min_bytes: int = 100) -> None:
    """Write one record per page into gzip-compressed archive files under ``path``.

    A record ends in two line breaks, which is what the text writer puts
    after each row. Blanks and control characters in an address are
    percent-encoded or dropped, as a header line cannot hold them.
    """
    stored = F.col("record_type") == "response"
    address = F.regexp_replace(F.regexp_replace("url", r"[\x00-\x1F\x7F]", ""), " ", "%20")
    body = F.when(stored, F.col("payload")).otherwise(F.lit(""))
    record = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _header("WARC-Type", F.col("record_type")),
        _header("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", address),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        _header("WARC-Refers-To", F.concat(F.lit(f"<{RECORD_ID}"), F.col("refers_to").cast("string"), F.lit(">"))),
        F.when(~stored, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" + CRLF)).otherwise(""),
        _header("Content-Type", F.when(stored, F.lit("text/html; charset=utf-8"))),
        _header("Content-Length", F.octet_length(body)),
        F.lit(CRLF), body)
    (mark_revisits(pages, min_bytes).select(record.alias("value"))
     .write.option("lineSep", CRLF * 2).option("compression", "gzip").text(path))


def _id(value: str | None) -> int | None:
    digits = (value or "").strip("<>").removeprefix(RECORD_ID)
    return int(digits) if digits else None


def parse_archive(content: bytes) -> Iterator[tuple]:
    """The records of one archive file, each as a tuple of the ``RECORDS`` columns.

    Payloads are taken by their Content-Length, whatever they contain; length
    and digest of a stored payload are measured, those of a revisit come from
    its headers.
    """
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as file:
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                raise ValueError(f"expected the start of a record, found {line[:40]!r}")
            headers = {}
            while (line := file.readline().rstrip(b"\r\n")):
                name, _, value = line.decode("utf-8").partition(": ")
                headers[name] = value
            payload = file.read(int(headers["Content-Length"]))
            if file.read(4) != b"\r\n\r\n":
                raise ValueError("a record does not end where its Content-Length says")
            stored = headers["WARC-Type"] == "response"
            digest = hashlib.sha256(payload).hexdigest() if stored else headers["WARC-Payload-Digest"].removeprefix("sha256:")
            if stored and headers["WARC-Payload-Digest"] != f"sha256:{digest}":
                raise ValueError(f"payload of {headers['WARC-Record-ID']} does not match its digest")
            yield (_id(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), headers["WARC-Type"],
                   _id(headers.get("WARC-Refers-To")), digest, len(payload) if stored else None, payload if stored else None)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records under ``path``; without ``payloads`` that column is null, which saves moving them."""
    names = [x.split()[0] for x in RECORDS.split(", ")]

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for content in files["content"]:
                rows, held = [], 0
                for row in parse_archive(content):
                    rows.append(row if payloads else (*row[:-1], None))
                    held += row[5] or 0
                    if len(rows) >= 5000 or payloads and held > 16_000_000:
                        yield _frame(rows, names)
                        rows, held = [], 0
                yield _frame(rows, names)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(records, RECORDS)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=names)
    return frame.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give each revisit the size and page of the response that holds its payload.

    Only headers are shuffled, by payload digest. A revisit without any
    response in ``records`` keeps its header's ``refers_to`` and a null size.
    """
    headers = records.drop("payload")
    originals = saved(headers.filter("record_type = 'response'").join(
        headers.filter("record_type = 'revisit'").select("payload_digest").distinct(), "payload_digest", "left_semi")
        .groupBy("payload_digest").agg(F.min("page_id").alias("original_id"), F.first("payload_bytes").alias("original_bytes")),
        "original-responses")
    revisit = F.col("record_type") == "revisit"
    return headers.join(originals, "payload_digest", "left").select(
        "page_id", "url", F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"), "payload_digest", "record_type",
        F.when(revisit, F.coalesce("original_id", "refers_to")).alias("refers_to"))
