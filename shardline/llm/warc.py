"""Web archives: writing records, and reading them back from damaged files.

``write_archives`` stores one record per row with Spark's text writer, so the
files can lie in any file system that Spark reaches and a retried task leaves
no half-written archive behind. Every record is a gzip member of its own.
``read_archives`` checks each member or plain record. Where a check fails, it
searches for the next valid member or version line, goes on from there and
reports the bytes between as a gap.

Defined results: a null payload is stored as an empty one; a record whose
``refers_to`` is set is a revisit and stores no payload, only its length and
digest; null ids and addresses are left out of the record and read back as null;
control characters in an address are percent-encoded; an empty table writes no records.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.llm.tables import written

#: An empty gzip member. It ends every record that the text writer puts down; gzip readers skip it.
EMPTY_MEMBER = bytes.fromhex("1f8b08000000000000ff03000000000000000000")
MEMBER_START = b"\x1f\x8b\x08"
#: Characters that no header line may hold.
CONTROL = re.compile(rb"[\x00-\x08\x0a-\x1f\x7f]")
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
#: Compressed bytes unpacked at once.
PIECE_BYTES = 64 << 10
#: Bytes of payload returned to Spark at once.
OUTPUT_BYTES = 8 << 20

READ_SCHEMA = (
    "archive string, offset long, length long, kind string, record_type string, record_id long, target_uri string, "
    "refers_to long, payload binary, payload_bytes long, payload_digest string, problem string"
)


def record_bytes(record_id: int | None, uri: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One response or revisit record, without compression."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", None if record_id is None else f"<urn:page:{record_id}>"),
        ("WARC-Target-URI", uri and CONTROL.sub(lambda found: b"%%%02X" % found[0][0], uri.encode()).decode()),
        ("WARC-Refers-To", None if refers_to is None else f"<urn:page:{refers_to}>"),
        ("WARC-Payload-Digest", f"sha256:{hashlib.sha256(payload).hexdigest()}"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(data) + pack.flush()


def write_archives(records: DataFrame, path: str) -> None:
    """Write rows of (record_id, target_uri, payload, refers_to), an archive per task."""

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = (gzip_member(record_bytes(i.as_py(), u.as_py(), p.as_py() or b"", r.as_py())) for i, u, p, r in zip(*batch.columns, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["member"])

    packed = records.select("record_id", "target_uri", "payload", "refers_to").mapInArrow(members, "member binary")
    lines = packed.select(F.col("member").cast("string").alias("value"))
    lines.write.option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1")).text(path)


def parse_record(data: bytes, start: int = 0) -> tuple[dict, int]:
    """The record whose version line is at ``start``, and where it ends. Raises ValueError if a check fails."""
    version = VERSION_LINE.match(data, start)
    head_end = data.find(b"\r\n\r\n", start) if version else -1
    if head_end < 0:
        raise ValueError("no record header")
    fields = {}
    for line in data[version.end() : head_end].split(b"\r\n"):
        name, colon, value = line.partition(b":")
        if not colon or CONTROL.search(line):
            raise ValueError("damaged header line")
        fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    if not fields.get("content-length", "").isdigit():
        raise ValueError("no content length")
    block_end = head_end + 4 + int(fields["content-length"])
    if data[block_end : block_end + 4] != b"\r\n\r\n":
        raise ValueError("wrong content length")
    http, _, payload = data[head_end + 4 : block_end].partition(b"\r\n\r\n")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    if fields.get("warc-type") != "revisit":
        digest, told = hashlib.sha256(payload).hexdigest(), digest
        if len(told) == len(digest) and told != digest:
            raise ValueError("payload differs from its digest")
    size = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    number = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    return {
        "record_type": fields.get("warc-type"),
        "record_id": number("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": number("warc-refers-to"),
        "payload": payload,
        "payload_bytes": int(size[1]) if size and fields.get("warc-type") == "revisit" else len(payload),
        "payload_digest": digest,
    }, block_end + 4


def read_member(data: bytes, start: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``start``, and where it ends. Raises ValueError if it is damaged."""
    view, at, parts = memoryview(data), start, []
    try:
        opening = zlib.decompressobj(31).decompress(view[start : start + 512], 7)
        if not b"WARC/1.".startswith(opening):
            raise ValueError("member holds no record")
        unpack = zlib.decompressobj(31)
        while not unpack.eof and at < len(data):
            parts.append(unpack.decompress(view[at : at + PIECE_BYTES]))
            at += PIECE_BYTES
    except zlib.error as error:
        raise ValueError(f"damaged member: {error}") from error
    if not unpack.eof:
        raise ValueError("member is cut short")
    return b"".join(parts), min(at, len(data)) - len(unpack.unused_data)


def next_start(data: bytes, start: int) -> int:
    """Where the next member or version line may begin, at ``start`` or later; the end of the data if nowhere."""
    member = data.find(MEMBER_START, start)
    line = VERSION_LINE.search(data, start, member if member >= 0 else len(data))
    return line.start() if line else member if member >= 0 else len(data)


def salvage(data: bytes) -> Iterator[dict]:
    """Every valid record of an archive in order, and a row for each stretch of bytes that holds none."""
    at = gap = 0
    problem = None
    while at < len(data):
        try:
            if data.startswith(MEMBER_START, at):
                content, end = read_member(data, at)
                found, inner = [], 0
                while inner < len(content):
                    record, inner = parse_record(content, inner)
                    found.append(record)
            else:
                record, end = parse_record(data, at)
                found = [record]
        except ValueError as error:
            problem = problem or str(error)
            at = next_start(data, at + 1)
            continue
        if gap < at:
            yield {"kind": "gap", "offset": gap, "length": at - gap, "problem": problem}
        for record in found:
            yield {"kind": "record", "offset": at, "length": end - at, **record}
        at = gap = end
        problem = None
    if gap < len(data):
        yield {"kind": "gap", "offset": gap, "length": len(data) - gap, "problem": problem}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the archives under ``path`` (kind ``record``), and the byte gaps between them (kind ``gap``).

    Sizes and digests are those of the payloads read. Without ``payloads``, the
    payloads themselves stay behind.

    A task holds one archive at a time, so archives should be well below a
    task's memory; ``write_archives`` makes them as large as its input tasks.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    schema = pa.schema(
        [(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in READ_SCHEMA.split(", "))]
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns, strict=True):
                held, size = [], 0
                for row in salvage(content.as_py()):
                    held.append(row | {"archive": path.as_py()} | ({} if payloads else {"payload": None}))
                    size += len(row.get("payload", b"")) if payloads else 0
                    if size > OUTPUT_BYTES or len(held) > 10_000:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    return files.mapInArrow(rows, READ_SCHEMA)


def first_copies(records: DataFrame, least_bytes: int) -> DataFrame:
    """Add ``refers_to``: the smallest id with the same payload, for other rows with at least ``least_bytes`` of payload.

    Payloads are told apart by two 64-bit hashes. Only those that repeat are
    joined back, from a written table, so Spark moves the payloads only where that
    table is too large for a broadcast.
    """
    keyed = records.withColumn(
        "_same", F.when(F.octet_length("payload") >= least_bytes, F.struct(F.xxhash64("payload").alias("a"), F.xxhash64(F.lit(1), "payload").alias("b")))
    )
    firsts = keyed.filter("_same is not null").groupBy("_same").agg(F.min("record_id").alias("_first"), F.count("*").alias("_n"))
    firsts = written(firsts.filter("_n > 1").select(F.col("_same").alias("_known"), "_first"))
    return (
        keyed.join(firsts, F.col("_same") == F.col("_known"), "left")
        .withColumn("refers_to", F.when(~F.col("record_id").eqNullSafe(F.col("_first")), F.col("_first")))
        .drop("_same", "_known", "_first")
    )
