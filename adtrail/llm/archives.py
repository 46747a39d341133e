"""Conversion of legacy ARC archives to WARC, with repeated payloads as revisits."""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.llm.staging import stage

#: Header fields of a record by format version; version 1 has only five.
ARC_FIELDS = {
    b"1": ["url", "ip", "date", "content_type", "length"],
    b"2": ["url", "ip", "date", "content_type", "status", "checksum", "location", "offset", "filename", "length"],
}
#: Smaller payloads are stored again rather than referred to.
MIN_REVISIT_BYTES = 100
#: Mean size of an archive file before compression.
FILE_BYTES = 128 * 2**20
#: Bytes of captures that a task hands on together.
BATCH_BYTES = 16 * 2**20
#: Parts into which the captures of one payload are dealt.
SALTS = 32

_CAPTURE = pa.schema([
    ("record_id", pa.string()), ("number", pa.int64()), ("url", pa.string()), ("ip", pa.string()), ("date", pa.string()),
    ("content_type", pa.string()), ("http", pa.binary()), ("payload", pa.binary()),
])
_RECORD = pa.schema([
    ("record_id", pa.string()), ("number", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.string()), ("refers_to_number", pa.int64()),
])


def _opened(content: bytes) -> BinaryIO:
    """An archive for reading bit by bit, compressed or not."""
    return gzip.open(io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _batches(rows: Iterator[tuple[int, tuple]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Batches of rows that come with their sizes."""
    held, size = [], 0
    for n, row in rows:
        held.append(row)
        size += n + 500
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)


def arc_records(archive: BinaryIO) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Byte offset, header fields and block of each capture in an ARC file.

    The first record describes the file and names the version, which decides
    how the other header lines are read. Blocks are as long as declared.
    """
    at, names = 0, None
    while line := archive.readline():
        start, at = at, at + len(line)
        if not line.strip():
            continue
        length = int(line.rsplit(b" ", 1)[1])
        block = archive.read(length)
        at += length
        if len(block) < length:
            raise ValueError(f"ARC record at byte {start} is shorter than its declared {length} bytes")
        if names is None:
            names = ARC_FIELDS[block.split(b" ", 1)[0]]
        else:  # only an address can hold spaces
            values = line.decode("utf-8", "replace").strip().rsplit(" ", len(names) - 1)
            yield start, dict(zip(names, values, strict=True)), block


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Header, with the empty line that ends it, and payload of an HTTP response; other blocks are all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    ends = [(at, at + len(mark)) for mark in (b"\r\n\r\n", b"\n\n") if (at := block.find(mark)) >= 0]
    end = min(ends)[1] if ends else len(block)
    return block[:end], block[end:]


def arc_captures(archives: DataFrame, number_header: str | None = None) -> DataFrame:
    """The captures of ARC files, given as rows with their ``path`` and ``content``.

    A capture's ``record_id`` comes from the file's path and its place there.
    ``number`` is what the response header ``number_header`` holds, or NULL.
    Captures that aren't HTTP responses, such as name lookups, have an empty
    ``http``. Files may be compressed; NULL or empty ones hold nothing.
    """
    wanted = number_header.lower().encode() + b":" if number_header else None

    def number(http: bytes) -> int | None:
        values = (x[len(wanted) :].strip() for x in http.splitlines() if x.lower().startswith(wanted)) if wanted else ()
        return next((int(v) for v in values if v.isdigit()), None)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, tuple]]:
        for batch in batches:
            for path, archive in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                for at, fields, block in arc_records(_opened(archive.as_py() or b"")):
                    http, payload = split_http(block)
                    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{at}')}>"
                    about = (fields[name] for name in ("url", "ip", "date", "content_type"))
                    yield len(block), (record_id, number(http), *about, http, payload)

    return archives.select("path", "content").mapInArrow(
        lambda batches: _batches(rows(batches), _CAPTURE),
        "record_id string, number long, url string, ip string, date string, content_type string, http binary, payload binary",
    )


def write_warc(captures: DataFrame, path: str) -> None:
    """Write one WARC record for each capture to gzipped files in ``path``.

    Of responses with equal payloads of at least ``MIN_REVISIT_BYTES``, the one
    with the smallest number (then record id; those without a number come last)
    is stored whole, and the others refer to it. What isn't an HTTP response
    becomes a resource. No captures give no records.
    """
    captures = (
        captures.withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload").cast("long"))
        .withColumn("is_http", F.octet_length("http") > 0)
    )
    by_number = F.struct(F.col("number").isNull().alias("none"), "number", "record_id")
    sizes = stage(
        captures.groupBy("digest", "is_http").agg(
            F.min(by_number).alias("first"), F.count("*").alias("n"), F.max("size").alias("size"),
            F.sum(F.col("size") + F.octet_length("http")).alias("total"),
        ),
        "payloads",
    )
    n, total = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    firsts = sizes.where(F.col("is_http") & (F.col("n") > 1) & (F.col("size") >= MIN_REVISIT_BYTES)).select(
        "digest", "is_http", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    )
    dealt = captures.withColumn("salt", F.pmod(F.xxhash64("record_id"), F.lit(SALTS)).cast("int"))

    again = F.coalesce(F.col("first.record_id") != F.col("record_id"), F.lit(False))
    block = F.when(again, F.col("http")).otherwise(F.concat("http", "payload"))
    date = F.regexp_replace(F.rpad("date", 14, "0"), r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")

    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def number(name: str, value: str) -> Column:
        return F.coalesce(line(name, F.col(value).cast("string")), F.lit(""))

    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(again, "revisit").when(F.col("is_http"), "response").otherwise("resource")),
        line("WARC-Record-ID", "record_id"),
        line("WARC-Date", date),
        line("WARC-Target-URI", "url"),
        line("WARC-IP-Address", "ip"),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        line("X-Payload-Length", F.col("size").cast("string")),
        number("X-Capture-Number", "number"),
        F.when(again, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", "first.record_id"),
            number("X-Refers-To-Number", "first.number"),
        )).otherwise(""),
        line("Content-Type", F.when(F.col("is_http"), "application/http; msgtype=response").otherwise(F.col("content_type"))),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block.cast("string"),
    )
    (
        dealt.join(firsts, ["digest", "is_http", "salt"], "left").select(record.alias("value"))
        .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
        .option("maxRecordsPerFile", max(1, FILE_BYTES * n // max(1, total))).text(path)
    )


def warc_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and block of each record of a WARC file."""
    while archive.readline():
        fields = {}
        while line := archive.readline().rstrip(b"\r\n"):
            name, _, value = line.decode("utf-8").partition(":")
            fields[name.lower()] = value.strip()
        block = archive.read(int(fields["content-length"]))
        if archive.read(4) != b"\r\n\r\n":
            raise ValueError(f"WARC record {fields['warc-record-id']} doesn't end where it declares")
        yield fields, block


def _read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, tuple]]:
    for batch in batches:
        for archive in batch.column("content"):
            for fields, block in warc_records(_opened(archive.as_py())):
                size, digest = int(fields["x-payload-length"]), fields["warc-payload-digest"].removeprefix("sha256:")
                if fields["warc-type"] != "revisit":
                    payload = split_http(block)[1] if fields["warc-type"] == "response" else block
                    if (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
                        raise ValueError(f"WARC record {fields['warc-record-id']} doesn't match its digest")
                numbers = (int(n) if (n := fields.get(name)) else None for name in ("x-capture-number", "x-refers-to-number"))
                own, other = numbers
                yield 0, (fields["warc-record-id"], own, fields["warc-target-uri"], fields["warc-type"], size, digest, fields.get("warc-refers-to"), other)


def read_warc(spark, path: str) -> DataFrame:
    """One row for each record that ``write_warc`` wrote to ``path``; payloads are checked against their digests."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(
        lambda batches: _batches(_read_rows(batches), _RECORD),
        "record_id string, number long, url string, record_type string, payload_bytes long, payload_digest string, "
        "refers_to string, refers_to_number long",
    )
