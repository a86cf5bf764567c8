"""Convert legacy ARC web archives to WARC, and read both.

An ARC file begins with a version block that names the fields of its record lines. Each record is such a line, whose
last field is the declared length, and as many bytes. The converter synthesises what ARC lacks: record identifiers,
ISO timestamps, record types and payload digests. Archives are written with Spark's text writer, so they can be on any
storage that Spark reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_ARC_COLUMNS = ["url", "ip", "date", "content_type", "head", "payload", "payload_digest", "record_id"]
_WARC_COLUMNS = ["record_type", "record_id", "url", "date", "payload_digest", "refers_to", "head", "payload"]
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_END = "\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _opened(content: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _split_head(block: bytes) -> tuple[str, bytes]:
    """HTTP headers and body; a block that isn't an HTTP response is all body."""
    if not block.startswith(b"HTTP/"):
        return "", block
    head, _, body = block.partition(b"\r\n\r\n")
    return head.decode("utf-8", "replace"), body


def parse_arc(content: bytes) -> Iterator[tuple]:
    """Records of one ARC file of version 1 or 2, plain or gzipped."""
    file = _opened(content)
    fields: list[str] = []
    while line := file.readline():
        if not line.strip():
            continue
        values = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        block = file.read(int(values[-1]))
        if values[0].startswith("filedesc:"):
            # The second line of the version block names the fields.
            fields = block.decode("utf-8", "replace").split("\n")[1].strip().lower().split(" ")
            continue
        if len(values) != len(fields):
            raise ValueError(f"an ARC record line has {len(values)} fields; its version has {len(fields)}")
        record = dict(zip(fields, values))
        head, payload = _split_head(block)
        digest = payload_digest(payload)
        name = uuid.uuid5(uuid.NAMESPACE_URL, f"{record['url']} {record['archive-date']} {digest} {hashlib.sha1(head.encode()).hexdigest()}")
        yield record["url"], record["ip-address"], record["archive-date"], record["content-type"], head, payload, digest, f"urn:uuid:{name}"


def parse_warc(content: bytes) -> Iterator[tuple]:
    """Response and revisit records of one WARC file, plain or gzipped."""
    file = _opened(content)
    while line := file.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := file.readline().decode("utf-8", "replace").rstrip("\r\n")):
            key, _, value = line.partition(":")
            headers[key.lower()] = value.strip()
        head, payload = _split_head(file.read(int(headers["content-length"])))
        if headers["warc-type"] in ("response", "revisit"):
            bare = lambda name: headers[name].strip("<>") if name in headers else None
            yield (headers["warc-type"], bare("warc-record-id"), headers.get("warc-target-uri"), headers["warc-date"],
                   headers.get("warc-payload-digest", "").removeprefix("sha1:"), bare("warc-refers-to"), head, payload)


def _read(spark: SparkSession, path: str, parse: Callable[[bytes], Iterator[tuple]], columns: list[str]) -> DataFrame:
    """One row per record. Each file is read by one task, record by record."""
    kinds = [pa.binary() if c == "payload" else pa.string() for c in columns]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, type=k) for c, k in zip(zip(*rows), kinds)], names=columns)

        for part in batches:
            for content in part.column(0):
                rows, size = [], 0
                for record in parse(content.as_py()):
                    rows.append(record)
                    size += len(record[columns.index("payload")])
                    if size > 4_000_000:
                        yield batch(rows)
                        rows, size = [], 0
                if rows:
                    yield batch(rows)

    schema = ", ".join(f"{c} {'binary' if c == 'payload' else 'string'}" for c in columns)
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the ARC files in a folder, with the digest and identifier that their WARC records get."""
    return _read(spark, path, parse_arc, _ARC_COLUMNS)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Response and revisit records of the WARC files in a folder."""
    return _read(spark, path, parse_warc, _WARC_COLUMNS)


def to_warc(records: DataFrame, order: Column, min_bytes: int = 0) -> DataFrame:
    """WARC records of ARC records.

    Of records with equal payloads of at least ``min_bytes``, the first by ``order`` (then by identifier) is the
    response; the others become revisits that refer to it and carry only the HTTP headers. Smaller ones are all
    responses. Adds ``record_type`` and ``refers_to``.
    """
    # Only digests and identifiers are shuffled; payloads stay where they are unless very many repeat.
    first = (records.filter(F.length("payload") >= min_bytes)
             .groupBy(F.col("payload_digest").alias("digest"))
             .agg(F.min(F.struct(order.alias("order"), "record_id")).alias("first"), F.count("*").alias("n")).filter("n > 1"))
    joined = records.join(first, (records.payload_digest == first.digest) & (F.length("payload") >= min_bytes), "left")
    revisit = F.col("first").isNotNull() & (F.col("first.record_id") != F.col("record_id"))
    return joined.select(*records.columns, F.when(revisit, "revisit").otherwise("response").alias("record_type"),
                         F.when(revisit, F.col("first.record_id")).alias("refers_to"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write the result of ``to_warc`` as gzipped WARC files into a new folder."""
    revisit = F.col("record_type") == "revisit"
    http = F.when(F.col("head") == "", F.lit("")).otherwise(F.concat("head", F.lit(_END)))
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string"))
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.length("payload"))
    iso = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.0"), F.concat(F.lit("WARC-Type: "), "record_type"), F.concat(F.lit("WARC-Record-ID: <"), "record_id", F.lit(">")),
        F.concat(F.lit("WARC-Date: "), iso), F.concat(F.lit("WARC-Target-URI: "), "url"), F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <"), "refers_to", F.lit(f">\r\nWARC-Profile: {REVISIT_PROFILE}"))),
        F.when(F.col("head") == "", F.concat(F.lit("Content-Type: "), "content_type")).otherwise("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), length))
    lines = records.select(F.concat(head, F.lit(_END), http, body).alias("value"))
    lines.write.option("lineSep", _END).option("compression", "gzip").text(path)
