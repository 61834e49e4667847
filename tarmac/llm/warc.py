"""Write web pages as WARC archives and read them back.

Spark's text writer lays down the records, so retried tasks leave no partial
files.  Payloads travel in chunked transfer framing, and records over a size
are split into segments; the reader groups the continuation records of a
response by its identifier, orders them by segment number, checks the total
length and takes the framing off.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = b"\r\n"
CHUNK = 8 << 10
#: Bytes of a record's block before it continues in another record.
SEGMENT = 32 << 10
RECORDS_PER_FILE = 5000
#: Smaller payloads are stored even if another page has the same.
LEAST_SHARED = 100
PARSED = (
    "page_id string, record_type string, refers_to string, digest string, payload_bytes long, "
    "origin string, segment int, total long, block binary"
)


def _header(fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode()


def _chunked(payload: bytes) -> bytes:
    parts = [payload[k : k + CHUNK] for k in range(0, len(payload), CHUNK)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def _unchunked(body: bytes) -> bytes:
    parts, at = [], 0
    while True:
        end = body.index(CRLF, at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def _records(
    page: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, record: str, date: str
) -> list[bytes]:
    """The record of a page, in as many segments as it needs."""
    target = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url or "") or "about:blank"
    common = {"WARC-Date": date, "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha256:{digest}"}
    common |= {"Content-Type": "application/http;msgtype=response", "Page-ID": page}
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        block = http + b"Content-Length: %d\r\n\r\n" % len(payload)
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        own = {"WARC-Type": "revisit", "WARC-Record-ID": f"<urn:uuid:{record}>", "WARC-Profile": profile}
        return [_header({**own, **common, "Refers-To-Page-ID": refers_to, "Content-Length": len(block)}) + block]
    block = http + b"Transfer-Encoding: chunked\r\n\r\n" + _chunked(payload)
    parts = [block[k : k + SEGMENT] for k in range(0, len(block), SEGMENT)]
    done = []
    for number, part in enumerate(parts, 1):
        own: dict[str, object] = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:uuid:{record}>"}
        if number > 1:
            own = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{record[:-4]}{number % 65536:04x}>"}
            own["WARC-Segment-Origin-ID"] = f"<urn:uuid:{record}>"
        if len(parts) > 1:
            own["WARC-Segment-Number"] = number
        if len(parts) > 1 and number == len(parts):
            own["WARC-Segment-Total-Length"] = len(block)
        done.append(_header({**own, **common, "Content-Length": len(part)}) + part)
    return done


def write_archives(
    pages: DataFrame,
    path: str,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    date: str = "2024-01-01T00:00:00Z",
) -> None:
    """Write one response or revisit per page, as gzip-compressed WARC files.

    Of pages with equal payloads of at least ``LEAST_SHARED`` bytes, the one
    with the smallest id holds the payload and the others refer to it.  Null
    html is an empty payload.  A row without an id holds its own payload.
    """
    rows = pages.select(
        F.col(page_id).alias("page"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html")
    ).withColumn("digest", F.sha2("html", 256))
    shared = (
        rows.where((F.octet_length("html") >= LEAST_SHARED) & F.col("page").isNotNull())
        .groupBy("digest")
        .agg(F.min("page").alias("kept"), F.max("page").alias("last"))
        .where("kept < last")
        .select("digest", "kept")
    )

    def archive(*columns: pa.Array) -> pa.Array:
        pages, urls, payloads, digests, refers, ids = columns
        rows = zip(
            pages.to_pylist(),
            urls.to_pylist(),
            payloads.cast(pa.binary()).to_pylist(),
            digests.to_pylist(),
            refers.to_pylist(),
            ids.to_pylist(),
            strict=True,
        )
        return pa.array([_records(*row, date) for row in rows], pa.list_(pa.binary()))

    name = F.md5(F.concat_ws(" ", F.col("page").cast("string"), "digest", F.xxhash64("url").cast("string")))
    record = F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    refers = F.when(F.col("page") != F.col("kept"), F.col("kept").cast("string"))
    build = F.arrow_udf(archive, "array<binary>").asNondeterministic()
    records = rows.join(shared, "digest", "left").select(
        F.explode(build(F.col("page").cast("string"), "url", "html", "digest", refers, record)).alias("record")
    )
    # Two line ends close a record, which makes them the separator of the text writer.
    records.select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n").option(
        "compression", "gzip"
    ).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _read_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record."""
    while line := file.readline():
        if line == CRLF:
            continue
        fields = {}
        while (line := file.readline()) not in (CRLF, b""):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = file.read(int(fields["content-length"]))
        if len(block) != int(fields["content-length"]):
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        yield fields, block


def _payload(block: bytes) -> bytes:
    head, _, body = block.partition(b"\r\n\r\n")
    return _unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def _parse(file: io.BufferedIOBase) -> Iterator[tuple]:
    for fields, block in _read_records(file):
        kind, page = fields["warc-type"], fields.get("page-id")
        digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
        segment, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
        origin = fields.get("warc-segment-origin-id", fields["warc-record-id"])
        if segment is not None:
            yield page, "response", None, digest, None, origin, int(segment), total and int(total), block
        elif kind == "revisit":
            size = next(int(x[15:]) for x in block.lower().split(CRLF) if x.startswith(b"content-length:"))
            yield page, kind, fields["refers-to-page-id"], digest, size, None, None, None, None
        else:
            payload = _payload(block)
            yield page, kind, None, hashlib.sha256(payload).hexdigest(), len(payload), None, None, None, None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``page_id`` (string), ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` of each page.

    A response in segments must have all of them, or the read fails.
    """
    names = [c.split()[0] for c in PARSED.split(", ")]
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.binary()]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

        for files in batches:
            for content in files["content"]:
                rows = []
                with gzip.open(io.BytesIO(content.as_buffer())) as file:
                    for row in _parse(file):
                        rows.append(row)
                        if len(rows) == 500:
                            yield batch(rows)
                            rows = []
                yield batch(rows)

    def join(segments: pa.Array, totals: pa.Array) -> pa.Array:
        joined = []
        for parts, total in zip(segments.to_pylist(), totals.to_pylist(), strict=True):
            by_number = {p["segment"]: p["block"] for p in parts}
            block = b"".join(by_number[k] for k in sorted(by_number))
            if len(block) != total:
                raise ValueError(f"segments have {len(block)} bytes of {total}")
            payload = _payload(block)
            joined.append({"payload_bytes": len(payload), "digest": hashlib.sha256(payload).hexdigest()})
        return pa.array(joined, pa.struct([("payload_bytes", pa.int64()), ("digest", pa.string())]))

    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, PARSED).checkpoint()
    whole = records.where("segment is null").select("page_id", "payload_bytes", "digest", "record_type", "refers_to")
    joined = F.arrow_udf(join, "struct<payload_bytes:long,digest:string>").asNondeterministic()
    segmented = (
        records.where("segment is not null")
        .groupBy("origin", "page_id")
        .agg(
            F.collect_list(F.struct("segment", "block")).alias("segments"),
            F.max("total").alias("total"),
            F.count_if(F.col("segment") == 1).alias("copies"),
        )
        .select("page_id", joined("segments", "total").alias("p"), F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("page_id", "p.*", F.lit("response").alias("record_type"), F.lit(None).cast("string").alias("refers_to"))
    )
    return whole.union(segmented).withColumnRenamed("digest", "payload_digest")
