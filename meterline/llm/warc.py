"""WARC archives without repeated payloads.

Payloads are compared by digest: record headers are shuffled by it, the first
record with a payload keeps it, and the others become revisit records that
refer to it. Archives are written by Spark's own text writer, whose record
separator is the one that WARC asks for, so a lost task leaves no partial file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.session import run_dir

# Keeps files well below the 2 GB that Spark can read back as one value.
RECORDS_PER_FILE = 10_000
_END = "\r\n\r\n"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, as WARC headers state it: every 5 of the 40
    hexadecimal digits are 4 digits in base 32."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32_DIGITS)


def deduplicate(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Decide which record of every payload keeps it.

    ``pages`` has page_id, url and html. Of pages with equal payloads of at
    least ``least_bytes`` bytes the smallest id is the response and the others
    refer to it; every smaller payload is a response. Adds (digest, refers_to).
    Null html is an empty payload. Rows without an id are left out. Rows that
    repeat an id are records of their own; equal ones are alike.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit("").cast("binary"))
    rows = pages.where("page_id is not null").select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"),
        sha1_base32(payload).alias("digest"))
    headers = rows.where(F.octet_length("html") >= least_bytes).select("page_id", "digest")
    originals = headers.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    revisits = (headers.join(originals.where("refers_to <> last").drop("last"), "digest")
                .where("page_id <> refers_to").distinct())
    return rows.join(revisits, ["page_id", "digest"], "left")


def write_archives(records: DataFrame, path: str, date: str = "2026-07-01T00:00:00Z") -> None:
    """Write deduplicated pages as gzipped WARC 1.0 files with fresh headers."""
    def header(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n"))

    revisit = F.col("refers_to").isNotNull()
    size = F.octet_length("html")
    head = F.concat(F.lit(_HTTP_HEAD), size.cast("string"), F.lit(_END))
    block = F.when(revisit, head).otherwise(F.concat(head, F.col("html")))
    url = F.regexp_replace("url", r"[\r\n]", "%0A")
    record = F.concat(
        F.lit("WARC/1.0\r\n"), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.format_string("<urn:page:%d>", "page_id")), header("WARC-Date", date),
        F.coalesce(header("WARC-Target-URI", url), F.lit("")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(header("WARC-Refers-To", F.format_string("<urn:page:%d>", "refers_to")),
                                 header("WARC-Profile", _REVISIT_PROFILE))).otherwise(""),
        header("Content-Type", "application/http; msgtype=response"),
        header("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)
    (records.select(record.alias("value")).write.option("lineSep", _END)
     .option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(path))


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Headers (names in lower case) and block of every record of a file."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at, view = 0, memoryview(data)
    while data.startswith(b"WARC/", at):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")[1:]
        headers = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
        begin = end + 4
        at = begin + int(headers["content-length"])
        yield headers, view[begin:at]
        at += 4


def _page_number(record_id: str | None) -> int | None:
    return int(record_id.rpartition(":")[2].rstrip(">")) if record_id else None


def _read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(0):
            rows = []
            for headers, block in parse_records(content.as_buffer().to_pybytes()):
                kind, digest, size = headers["warc-type"], headers["warc-payload-digest"].partition(":")[2], None
                if kind == "response":
                    payload = block[bytes(block[:4096]).index(b"\r\n\r\n") + 4:]
                    size, found = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    if found != digest:
                        raise ValueError(f"payload of {headers['warc-record-id']} does not match its digest")
                rows.append((_page_number(headers["warc-record-id"]), size, digest, kind,
                             _page_number(headers.get("warc-refers-to"))))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archives below ``path``, their payloads checked against
    their digests and revisits joined to the responses that hold theirs."""
    files = spark.read.format("binaryFile").load(path).select("content")
    records = files.mapInArrow(_read_headers, "page_id long, payload_bytes long, payload_digest string, "
                                              "record_type string, refers_to long")
    key = ["page_id", "payload_digest"]
    wanted = records.where("refers_to is not null").select(F.col("refers_to").alias("page_id"), key[1]).distinct()
    sizes = records.where("record_type = 'response'").join(wanted, key, "left_semi").groupBy(
        F.col("page_id").alias("refers_to"), key[1]).agg(F.max("payload_bytes").alias("original_bytes"))
    return records.join(sizes, ["refers_to", key[1]], "left").select(
        "page_id", F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"), "payload_digest",
        "record_type", "refers_to")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write ``pages`` to deduplicated archives and read them back."""
    path = run_dir(spark, "warc")
    write_archives(deduplicate(spark.read.parquet(f"{root}/pages.parquet")), path)
    return read_archives(spark, path)
