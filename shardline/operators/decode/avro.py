"""Bare Avro binary datums (format ``avro``).

Each payload is one datum with no container header, written with the
declared record schema, which is also the reader schema.  A payload is
well-formed when decoding consumes exactly all of its bytes with valid union
and enum indexes, non-negative lengths and valid UTF-8 strings.

Spark's Avro connector is an optional package, so decoding runs on the
executors with ``mapInArrow``: all payloads of an Arrow batch are decoded
together (``datums``) by a reader built once per task from the record JSON (the
record JSON, not a ``StructType``, because enum symbols and union order matter).
Only datums with unusually long arrays are read one by one, by the reader here.
"""

from __future__ import annotations

import json
import struct
from decimal import Context, Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shardline.operators.decode.base import DEFAULT_KEEP, FAILURE_TYPE
from shardline.operators.decode.datums import PUT_OFF, REASONS, arrow_type, batch_reader, free_items, read_batch
from shardline.operators.schema import SchemaError, avro_to_spark, parse_schema
from shardline.functions.shipping import ship_by_value


class Malformed(Exception):
    pass


def _read_long(buf: bytes, pos: int, max_bytes: int = 10) -> tuple[int, int]:
    shift = result = 0
    for i in range(max_bytes):
        if pos >= len(buf):
            raise Malformed("truncated")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return (result >> 1) ^ -(result & 1), pos
        shift += 7
    raise Malformed("varint too long")


def _take(buf: bytes, pos: int, n: int) -> tuple[bytes, int]:
    if n < 0:
        raise Malformed("negative length")
    if pos + n > len(buf):
        raise Malformed("truncated")
    return buf[pos:pos + n], pos + n


def _logical_reader(t: dict):
    """A reader for a type whose stored value stands for another, or None."""
    logical, kind = t.get("logicalType"), t.get("type")
    if logical == "timestamp-millis" and kind == "long":
        read = compile_reader("long")

        def read_millis(buf, pos):
            v, pos = read(buf, pos)
            if abs(v) >= 2**63 // 1000:
                raise Malformed("timestamp range")
            return v * 1000, pos
        return read_millis
    if logical == "decimal" and kind in ("bytes", "fixed"):
        read = compile_reader({k: v for k, v in t.items() if k != "logicalType"})
        precision, scale = int(t["precision"]), int(t.get("scale", 0))
        exact = Context(prec=precision)

        def read_decimal(buf, pos):
            raw, pos = read(buf, pos)
            unscaled = int.from_bytes(raw, "big", signed=True)
            if abs(unscaled) >= 10**precision:
                raise Malformed("decimal precision")
            return Decimal(unscaled).scaleb(-scale, exact), pos
        return read_decimal
    return None


def compile_reader(t):
    """A function (buf, pos) -> (value, pos) for an Avro type without references to named types."""
    if isinstance(t, list):
        readers = [compile_reader(m) for m in t]
        nullable_pair = len(t) == 2 and any(m == "null" for m in t)
        spark_type, _ = avro_to_spark(t)

        def read_union(buf, pos):
            idx, pos = _read_long(buf, pos)
            if idx < 0 or idx >= len(readers):
                raise Malformed("union index")
            value, pos = readers[idx](buf, pos)
            if nullable_pair or len([m for m in t if m != "null"]) == 1:
                return value, pos
            members = [None] * len([m for m in t if m != "null"])
            non_null = [i for i, m in enumerate(t) if m != "null"]
            if idx in non_null:
                members[non_null.index(idx)] = value
                return dict(zip(spark_type.names, members)), pos
            return None, pos
        return read_union
    if isinstance(t, dict):
        kind = t.get("type")
        if logical := _logical_reader(t):
            return logical
        if kind == "record":
            readers = [(f["name"], compile_reader(f["type"])) for f in t["fields"]]

            def read_record(buf, pos):
                out = {}
                for name, r in readers:
                    out[name], pos = r(buf, pos)
                return out, pos
            return read_record
        if kind == "enum":
            symbols = list(t["symbols"])

            def read_enum(buf, pos):
                idx, pos = _read_long(buf, pos)
                if idx < 0 or idx >= len(symbols):
                    raise Malformed("enum index")
                return symbols[idx], pos
            return read_enum
        if kind == "array":
            item, free = compile_reader(t["items"]), free_items(t["items"])

            def read_array(buf, pos):
                out = []
                while True:
                    count, pos = _read_long(buf, pos)
                    if count == 0:
                        return out, pos
                    if count < 0:
                        count = -count
                        _, pos = _read_long(buf, pos)
                    if count > len(buf) - pos + free:
                        raise Malformed("block count beyond payload")
                    for _ in range(count):
                        v, pos = item(buf, pos)
                        out.append(v)
            return read_array
        if kind == "map":
            value = compile_reader(t["values"])

            def read_map(buf, pos):
                out = {}
                while True:
                    count, pos = _read_long(buf, pos)
                    if count == 0:
                        return list(out.items()), pos
                    if count < 0:
                        count = -count
                        _, pos = _read_long(buf, pos)
                    if count > len(buf) - pos:
                        raise Malformed("block count beyond payload")
                    for _ in range(count):
                        k, pos = read_string(buf, pos)
                        out[k], pos = value(buf, pos)
            return read_map
        if kind == "fixed":
            size = int(t["size"])
            return lambda buf, pos: _take(buf, pos, size)
        if isinstance(kind, str):
            return compile_reader(kind)
    if t == "null":
        return lambda buf, pos: (None, pos)
    if t == "boolean":
        def read_boolean(buf, pos):
            b, pos = _take(buf, pos, 1)
            if b[0] > 1:
                raise Malformed("boolean")
            return b[0] == 1, pos
        return read_boolean
    if t == "int":
        def read_int(buf, pos):
            v, pos = _read_long(buf, pos, 5)
            if not -2**31 <= v < 2**31:
                raise Malformed("int range")
            return v, pos
        return read_int
    if t == "long":
        def read_long(buf, pos):
            v, pos = _read_long(buf, pos)
            if not -2**63 <= v < 2**63:
                raise Malformed("long range")
            return v, pos
        return read_long
    if t == "float":
        return lambda buf, pos: (struct.unpack("<f", _take(buf, pos, 4)[0])[0], pos + 4)
    if t == "double":
        return lambda buf, pos: (struct.unpack("<d", _take(buf, pos, 8)[0])[0], pos + 8)
    if t == "bytes":
        def read_bytes(buf, pos):
            n, pos = _read_long(buf, pos)
            return _take(buf, pos, n)
        return read_bytes
    if t == "string":
        return read_string
    raise SchemaError([(f"unsupported Avro type {t!r}", None)])


def read_string(buf, pos):
    n, pos = _read_long(buf, pos)
    raw, pos = _take(buf, pos, n)
    try:
        return raw.decode("utf-8"), pos
    except UnicodeDecodeError as exc:
        raise Malformed("utf8") from exc


def decode_datum(reader, payload: bytes):
    """(record, None) for a well-formed datum, else (None, reason)."""
    try:
        value, pos = reader(payload, 0)
    except Malformed as exc:
        return None, str(exc)
    except (struct.error, IndexError):
        return None, "truncated"
    if pos != len(payload):
        return None, "trailing bytes"
    return value, None


def read_one_by_one(t, records: pa.Array, failed: np.ndarray, payloads: pa.Array) -> tuple[pa.Array, list[str | None]]:
    """Reads the datums that the batch reader put off, and puts them in their places; returns all reasons too."""
    reasons = [REASONS[i] for i in failed.tolist()]
    at = np.flatnonzero(failed == REASONS.index(PUT_OFF))
    if not len(at):
        return records, reasons
    read = compile_reader(t)
    found = [decode_datum(read, payloads[i].as_py()) for i in at.tolist()]
    order = np.arange(len(records))
    order[at] = len(records) + np.arange(len(at))
    for i, (_, reason) in zip(at.tolist(), found, strict=True):
        reasons[i] = reason
    kind = arrow_type(avro_to_spark(t)[0])
    own = pa.array([value for value, _ in found], kind)
    return pa.concat_arrays([records.cast(kind), own]).take(pa.array(order)), reasons


def parse_avro(df: DataFrame, schema, *, keep: list[str] | None = None) -> DataFrame:
    """Decode Avro datums; returns kept columns, fields and ``_failures``."""
    s = parse_schema(schema)
    if s.record is None:
        raise SchemaError([("the avro format needs the record JSON schema", "schema")])
    keep = list(DEFAULT_KEEP if keep is None else keep)
    record_json = json.dumps(s.record)
    in_cols = keep + (["data"] if "data" not in keep else [])
    src = df.select(*in_cols)
    out_schema = T.StructType(
        [src.schema[k] for k in keep]
        + [T.StructField(f.name, f.dataType, True) for f in s.struct.fields]
        + [T.StructField("_failures", FAILURE_TYPE, False)])
    field_names = s.struct.names

    def decode_batches(batches):
        record = json.loads(record_json)
        read = batch_reader(record)
        types = {f.name: arrow_type(f.dataType) for f in out_schema.fields[len(keep):]}
        for batch in batches:
            payloads = batch.column("data")
            records, reasons = read_one_by_one(record, *read_batch(read, payloads), payloads)
            # A malformed datum has no fields at all.
            good = pa.array(np.arange(len(batch)), mask=np.array([r is not None for r in reasons], bool))
            columns = [records.field(n).take(good).cast(types[n]) for n in field_names]
            failures = pa.array([[] if r is None else [{"field": None, "reason": r}] for r in reasons], types["_failures"])
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), *columns, failures], out_schema.names)

    return src.mapInArrow(decode_batches, out_schema)


# Executors run this module's functions; send them by value.
ship_by_value(__name__)
