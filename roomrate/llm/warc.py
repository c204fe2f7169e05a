"""Web pages in WARC archives, and captures put together from their records.

Each page gives a request, a response and a metadata record; the others name the response
in WARC-Concurrent-To. A payload that another page has too is stored once, and the
other pages get a revisit record without it. Reading joins the records of a capture again.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrate.llm.tables import narrow_join, read_table, saved
from roomrate.session import work_path

#: Payloads from this size on are stored once.
REVISIT_BYTES = 1000
RECORDS_PER_FILE = 6000
#: Payload bytes that a reader hands on at once.
BATCH_BYTES = 16 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, concurrent_to string, record_type string, target_uri string, date string, "
          "payload_digest string, payload_bytes long, payload binary, fields map<string,string>")


def _record(kind: Column, record_id: Column, fields: dict[str, Column], block: Column) -> Column:
    """A record without the two line ends after it; fields with a null value are left out."""
    fields = {"WARC-Record-ID": record_id, **fields,
              "Content-Length": F.octet_length(block).cast("string")}
    lines = [F.coalesce(F.concat(F.lit(f"{k}: "), v, F.lit("\r\n")), F.lit("")) for k, v in fields.items()]
    return F.concat(F.lit("WARC/1.1\r\nWARC-Type: "), kind, F.lit("\r\n"), *lines, F.lit("\r\n"), block)


def _new_id() -> Column:
    return F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Archive every row of pages (page_id, url, html) in gzip files under path.

    Of equal payloads of at least REVISIT_BYTES the one with the largest page_id is the
    response; rows that repeat this page_id are, too. A null html is an empty payload.
    """
    rows = pages.select("page_id", F.regexp_replace("url", r"\s", "%20").alias("url"),
                        F.coalesce("html", F.lit("")).alias("payload"))
    digest = F.sha1(F.col("payload").cast("binary"))
    size = F.octet_length("payload")
    known = saved(rows.filter(size >= REVISIT_BYTES).groupBy(digest.alias("digest")).agg(
        F.max("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    rows = narrow_join(rows.withColumn("digest", digest), known, "digest", "left").select(
        "page_id", "url", "payload", "digest", size.cast("string").alias("size"),
        F.expr("if(original <=> page_id, null, original)").alias("original"),
        _new_id().alias("request"), _new_id().alias("response"), _new_id().alias("metadata"))

    page, crlf = F.coalesce("url", F.lit("")), F.lit("\r\n")
    common = {"WARC-Target-URI": F.col("url"),
              "WARC-Date": F.lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))}
    linked = {**common, "WARC-Concurrent-To": F.col("response")}
    http = {"Content-Type": F.lit("application/http; msgtype=response"),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest")}
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    "size", crlf, crlf)
    records = F.array(
        _record(F.lit("request"), F.col("request"),
                {**linked, "Content-Type": F.lit("application/http; msgtype=request")},
                F.concat(F.lit("GET "), page, F.lit(" HTTP/1.1\r\n\r\n"))),
        F.when(F.col("original").isNull(), _record(
            F.lit("response"), F.col("response"), {**common, **http}, F.concat(head, "payload"))).otherwise(
                _record(F.lit("revisit"), F.col("response"),
                        {**common, **http, "WARC-Profile": F.lit(PROFILE)}, head)),
        _record(F.lit("metadata"), F.col("metadata"),
                {**linked, "Content-Type": F.lit("application/warc-fields")},
                F.concat(F.coalesce(F.concat(F.lit("page: "), "page_id", crlf), F.lit("")),
                         F.coalesce(F.concat(F.lit("same-payload-as: "), "original", crlf), F.lit("")))))
    rows.select(F.explode(records)).write.options(
        lineSep="\r\n\r\n", compression="gzip", maxRecordsPerFile=RECORDS_PER_FILE).text(path)


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record of a gzip archive."""
    with gzip.open(io.BytesIO(data)) as archive:
        while line := archive.readline():
            if line.strip():
                header = {}
                while line := archive.readline().strip():
                    name, _, value = line.decode().partition(":")
                    header[name.lower()] = value.strip()
                yield header, archive.read(int(header["content-length"]))


def _fields(lines: bytes) -> list[tuple[str, str]]:
    pairs = (x.partition(": ") for x in lines.decode().split("\r\n") if x)
    return [(name, value) for name, _, value in pairs]


def _parse(with_payload: bool) -> Callable:
    schema = pa.schema([*((c, pa.string()) for c in ("record_id", "concurrent_to", "record_type", "target_uri",
                                                      "date", "payload_digest")),
                        ("payload_bytes", pa.int64()), ("payload", pa.binary()),
                        ("fields", pa.map_(pa.string(), pa.string()))])

    def row(header: dict[str, str], block: bytes) -> tuple:
        kind, payload, fields = header["warc-type"], None, None
        digest, size = header.get("warc-payload-digest", "").removeprefix("sha1:") or None, None
        if kind == "metadata":
            fields = _fields(block)
        else:
            head, _, payload = block.partition(b"\r\n\r\n")
            fields = _fields(head.partition(b"\r\n")[2])
            size = len(payload)
        if kind == "response":
            digest = hashlib.sha1(payload).hexdigest()
        elif kind == "revisit":
            size = int(dict(fields)["Content-Length"])
        return (header["warc-record-id"], header.get("warc-concurrent-to"), kind, header.get("warc-target-uri"),
                header["warc-date"], digest, size, payload if with_payload else None, fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for data in batch.column(0):
                for header, block in parse_archive(data.as_py()):
                    rows.append(row(header, block))
                    held += len(block) if with_payload else 1000
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(x, t) for x, t in zip(zip(*rows), schema.types, strict=True)], schema=schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), schema.types, strict=True)], schema=schema)
    return run


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives under path.

    payload_digest of a response is taken from its payload, that of a revisit from its header.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_parse(with_payload), RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: capture_id, request, response and metadata.

    A record belongs to the capture that its concurrent-to identifier names, and a response
    or revisit record to its own. Parts that an archive lacks are null.
    """
    def part(*kinds: str) -> Column:
        return F.first(F.when(F.col("record_type").isin(*kinds), F.struct(*records.columns)), ignorenulls=True)

    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        part("request").alias("request"), part("response", "revisit").alias("response"),
        part("metadata").alias("metadata"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages in the work folder, and tell from the archives what each page's capture holds."""
    path = work_path(spark, "llm", "warc-" + uuid.uuid4().hex)
    write_archives(read_table(spark, root, "pages"), path)
    return captures(read_records(spark, path, with_payload=False)).select(
        F.col("metadata.fields")["page"].cast("bigint").alias("page_id"), "response.payload_bytes",
        "response.payload_digest", "response.record_type",
        F.col("metadata.fields")["same-payload-as"].cast("bigint").alias("refers_to"))
