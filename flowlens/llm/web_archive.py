"""Web archives (WARC 1.1): writing crawled pages, and reading archives back as one row per capture.

A capture is a transaction of three records: the request, the response, and metadata. The first and last
name the response in WARC-Concurrent-To. A page whose payload equals that of another is written as a
revisit record, without the payload.

Archives are written and read by Spark's text source with the WARC version line as separator, so they may
lie in any store that Spark reaches, and a task holds one record at a time, not a whole archive.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.storage import stored
from flowlens.functions.workers import ship_module

ship_module(__name__)

VERSION = "WARC/1.1\r\n"
END = "\r\n\r\n"
RECORD = ("type string, record_id string, concurrent_to string, uri string, date string, page_id long, "
          "refers_to long, payload_bytes long, payload_digest string, payload binary")


def base32(digest: Column) -> Column:
    """A hexadecimal SHA-1 digest in upper-case base32: five hexadecimal digits make four of base32."""
    digits = [F.lpad(F.conv(F.substring(digest, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write each row of ``pages`` (page_id, url, html) as a capture into gzipped archives under ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest page_id is a
    response and the others revisit it. A null html is an empty payload and a null url an empty one.
    Rows that repeat a page are captures of their own; rows without a page_id are responses.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "").alias("url"),
                         payload.alias("payload"), F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    known = stored(pages.where((F.col("size") >= least_bytes) & F.col("page_id").isNotNull()).select("page_id", "digest"),
                   "page-digests")
    first = known.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("low")).where("low < refers_to")
    revisits = known.join(first, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()
    captures = pages.join(revisits, ["page_id", "digest"], "left").withColumn("capture", F.uuid())

    def record(kind: str, record_id: Column, fields: dict[str, Column | str], block: Column) -> Column:
        head = [F.concat(F.lit(f"\r\n{k}: "), v if isinstance(v, Column) else F.lit(v)) for k, v in fields.items()]
        return F.concat(F.lit(f"{VERSION}WARC-Type: "), F.lit(kind) if kind else F.when(
            F.col("refers_to").isNull(), "response").otherwise("revisit"), F.lit("\r\nWARC-Record-ID: "), record_id, *head,
            F.lit("\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit(END), block)

    def name(role: str) -> Column:
        return F.concat(F.lit(f"<urn:uuid:{role}"), F.substring("capture", 2, 35), F.lit(">"))

    shared = {"WARC-Target-URI": F.col("url"), "WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")}
    host = F.regexp_extract("url", "^[a-z]+://([^/?#]*)", 1)
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                      F.col("size").cast("string"), F.lit(END), F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(""))
    about = F.concat_ws("\r\n", F.concat(F.lit("page-id: "), F.col("page_id").cast("string")),
                        F.concat(F.lit("revisit-of: "), F.col("refers_to").cast("string")))
    records = F.array(
        record("request", name("a"), {**shared, "WARC-Concurrent-To": name("b"), "Content-Type": "application/http;msgtype=request"},
               F.concat(F.lit("GET "), F.col("url"), F.lit(" HTTP/1.1\r\nHost: "), host, F.lit(END))),
        record("", name("b"), {**shared, "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32(F.col("digest"))),
                               "Content-Type": "application/http;msgtype=response"}, answer),
        record("metadata", name("c"), {**shared, "WARC-Concurrent-To": name("b"), "Content-Type": "application/warc-fields"}, about))
    captures.select(F.explode(records)).write.option("lineSep", END).option("compression", "gzip").text(path)


def parse_record(raw: bytes) -> dict:
    """A record, without its version line, as a row of RECORD."""
    head, _, block = raw.partition(END.encode())
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n") if ": " in line)
    block = block[:int(fields["Content-Length"])]
    row = {"type": fields["WARC-Type"], "record_id": fields["WARC-Record-ID"], "uri": fields.get("WARC-Target-URI"),
           "concurrent_to": fields.get("WARC-Concurrent-To"), "date": fields.get("WARC-Date")}
    if row["type"] == "metadata":
        own = dict(line.split(": ", 1) for line in block.decode().split("\r\n") if ": " in line)
        row |= {k: int(own[f]) if f in own else None for k, f in (("page_id", "page-id"), ("refers_to", "revisit-of"))}
    elif row["type"] in ("response", "revisit"):
        http, _, payload = block.partition(END.encode())
        row["payload_digest"] = fields.get("WARC-Payload-Digest", "").removeprefix("sha1:")
        if row["type"] == "response":
            row |= {"payload": payload, "payload_bytes": len(payload)}
            if row["payload_digest"] != base64.b32encode(hashlib.sha1(payload).digest()).decode():
                raise ValueError(f"the payload of {row['record_id']} does not match its digest")
        else:
            row["payload_bytes"] = next(int(x.split(b": ")[1]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length: "))
    return row


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzipped archives under ``path``; the columns are those of RECORD.

    A payload may itself hold the version line: pieces are joined until a record has its full length.
    """
    def complete(raw: bytes) -> bool:
        head, found, block = raw.partition(END.encode())
        size = next((int(x[16:]) for x in head.split(b"\r\n") if x.startswith(b"Content-Length: ")), None)
        return bool(found) and size is not None and len(block) >= size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORD.split(", ")]
        types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
        schema = pa.schema([(c.split()[0], types[c.split()[1]]) for c in RECORD.split(", ")])
        parts: list[bytes] = []
        for batch in batches:
            rows, size = [], 0
            for piece in batch.column(0).to_pylist():
                if not parts and not piece:
                    continue
                parts.append(piece)
                raw = VERSION.encode().join(parts)
                if complete(raw):
                    rows.append(parse_record(raw))
                    parts, size = [], size + len(raw)
                if size > 8 << 20:
                    yield pa.RecordBatch.from_pylist([{n: r.get(n) for n in names} for r in rows], schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist([{n: r.get(n) for n in names} for r in rows], schema)
        if parts:
            raise ValueError("an archive ends within a record")

    lines = spark.read.option("lineSep", VERSION).text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(run, RECORD)


def captures(records: DataFrame, with_payload: bool = True) -> DataFrame:
    """Join the records of each transaction: one row per capture, with structs response, request and metadata.

    The response, or revisit, is the record that the others are concurrent to. A struct is null if its
    record is missing; records that name no other and are named by none are captures of their own.
    """
    columns = [c for c in records.columns if with_payload or c != "payload"]
    whole = F.struct(*columns)

    def only(*kinds: str) -> Column:
        return F.any_value(F.when(F.col("type").isin(*kinds), whole), ignoreNulls=True)

    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        only("response", "revisit").alias("response"), only("request").alias("request"), only("metadata").alias("metadata"))
