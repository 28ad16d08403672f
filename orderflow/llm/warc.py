"""WARC archives with repeated payloads stored once.

``capture_pages`` writes pages as response records. ``deduplicate_archives``
reads such archives, shuffles their headers by payload digest, keeps one
response of every payload and writes new archives in which the others are
revisit records that refer to it. ``resolve_revisits`` joins revisits to their
responses when archives are read.

A record is one row of Spark's text writer, whose line separator is the record
terminator of the format; a file is one gzip member and holds whole records.
Payloads are UTF-8 text.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

END = "\r\n\r\n"
# Records in a file, at most, so that a file fits a task's memory.
FILE_RECORDS = 5_000
HEADERS = ("record_id string, key string, record_type string, uri string, date string, digest string, "
           "payload_bytes long, refers_to string")


@F.pandas_udf(T.StringType())
def base32(digests: pd.Series) -> pd.Series:
    """Hexadecimal digests in base 32."""
    return digests.map(lambda digest: base64.b32encode(bytes.fromhex(digest)).decode())


def write_archives(records: DataFrame, path: str) -> None:
    """Write records with the columns of ``HEADERS`` and ``payload`` under fresh headers."""
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(END))
    block = F.concat(http, F.when(F.col("record_type") == "response", F.col("payload")).otherwise(""))

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), F.regexp_replace(value, "[\r\n]", " ")), F.lit(""))

    text = F.concat(
        F.lit("WARC/1.1"), header("WARC-Type", F.col("record_type")), header("WARC-Record-ID", F.col("record_id")),
        header("WARC-Date", F.col("date")), header("WARC-Target-URI", F.col("uri")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        header("WARC-Refers-To", F.col("refers_to")),
        header("WARC-Profile", F.when(F.col("record_type") == "revisit", F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        header("X-Source-Key", F.col("key")),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(END), block)
    (records.select(text.alias("value")).write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", FILE_RECORDS).text(path))


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and payload of each record of a file, compressed or not."""
    stream = io.BytesIO(content)
    source = io.BufferedReader(gzip.GzipFile(fileobj=stream)) if content[:2] == b"\x1f\x8b" else stream
    while line := source.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := source.readline().strip()):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        yield headers, source.read(int(headers["content-length"])).partition(END.encode())[2]


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """Read the records below ``path``: ``HEADERS``, and ``payload`` if asked for.

    Length and digest of responses are those of the payload read; of revisits,
    which have none, the length is null and the digest is the stated one.
    """
    schema = HEADERS + (", payload string" if payloads else "")
    names = [column.split()[0] for column in schema.split(", ")]

    def record(headers: dict[str, str], payload: bytes) -> tuple:
        response = headers["warc-type"] == "response"
        digest = (base64.b32encode(hashlib.sha1(payload).digest()).decode() if response
                  else headers.get("warc-payload-digest", "").removeprefix("sha1:"))
        row = (headers.get("warc-record-id"), headers.get("x-source-key"), headers["warc-type"],
               headers.get("warc-target-uri"), headers.get("warc-date"), digest,
               len(payload) if response else None, headers.get("warc-refers-to"))
        return (*row, payload) if payloads else row

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64() if name == "payload_bytes" else pa.string() for name in names]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for headers, payload in parse_archive(content.as_py()):
                    rows.append(record(headers, payload))
                    held += len(payload)
                    if held > 8 << 20 or len(rows) == 10_000:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, schema)


def capture_pages(pages: DataFrame, path: str, key_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html") -> None:
    """Write every row as a response record; a null payload is an empty one.

    Rows may repeat and any column may be null: each row is a record with an id
    of its own. A null key or URL leaves that header out.
    """
    payload = F.coalesce(F.col(f"`{payload_col}`"), F.lit(""))
    write_archives(pages.select(
        F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")).alias("record_id"),
        F.col(f"`{key_col}`").cast("string").alias("key"), F.lit("response").alias("record_type"),
        F.col(f"`{url_col}`").alias("uri"), F.lit(datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")).alias("date"),
        base32(F.sha1(payload.cast("binary"))).alias("digest"), F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.lit(None).cast("string").alias("refers_to"), payload.alias("payload")), path)


def deduplicate_archives(spark: SparkSession, source: str, target: str, least_bytes: int = 0) -> None:
    """Rewrite archives so that equal payloads of ``least_bytes`` or more are stored once.

    The response with the largest key (as a number) keeps the payload.
    """
    headers = read_archives(spark, source)
    order = F.struct(F.expr("try_cast(key AS BIGINT)"), F.col("record_id"))
    large = headers.filter((F.col("record_type") == "response") & (F.col("payload_bytes") >= least_bytes))
    kept = large.groupBy("digest", "payload_bytes").agg(F.max_by("record_id", order).alias("refers_to"))
    revisits = (large.select("record_id", "digest", "payload_bytes").join(kept, ["digest", "payload_bytes"])
                .filter("record_id <> refers_to").select("record_id", F.col("refers_to").alias("found")))
    records = read_archives(spark, source, payloads=True).join(revisits, "record_id", "left")
    again = F.col("found").isNotNull()
    write_archives(records.withColumns({
        "record_type": F.when(again, F.lit("revisit")).otherwise(F.col("record_type")),
        "refers_to": F.coalesce("found", "refers_to")}), target)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give revisit records the length of their response's payload, and its key as ``refers_to_key``."""
    responses = records.filter("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("key").alias("refers_to_key"), F.col("payload_bytes").alias("_bytes"))
    return (records.join(responses, "refers_to", "left")
            .withColumn("payload_bytes", F.coalesce("payload_bytes", "_bytes")).drop("_bytes"))
