"""Datums read side by side give what reading them one by one gives, on random datums made up for the test."""

import json
import random
import struct

import numpy as np
import pyarrow as pa
import pytest

from shardline.operators.decode.avro import compile_reader, decode_datum, read_one_by_one
from shardline.operators.decode.datums import arrow_type, batch_reader, read_batch
from shardline.operators.schema import avro_to_spark
from shardline.plans.streams import READING_SCHEMA

MIXED = {"type": "record", "name": "mixed", "fields": [
    {"name": "flag", "type": "boolean"},
    {"name": "small", "type": {"type": "int", "logicalType": "date"}},
    {"name": "part", "type": ["null", {"type": "record", "name": "p", "fields": [{"name": "x", "type": "float"}, {"name": "y", "type": ["bytes", "null"]}]}]},
    {"name": "either", "type": ["null", "string", "long", {"type": "array", "items": "int"}]},
    {"name": "lists", "type": {"type": "array", "items": {"type": "array", "items": ["null", "string"]}}},
    {"name": "counts", "type": {"type": "map", "values": {"type": "map", "values": "double"}}},
    {"name": "at", "type": {"type": "long", "logicalType": "timestamp-millis"}},
    {"name": "price", "type": {"type": "bytes", "logicalType": "decimal", "precision": 6, "scale": 2}},
    {"name": "code", "type": {"type": "fixed", "name": "f", "size": 3}},
    {"name": "state", "type": {"type": "enum", "name": "e", "symbols": ["A", "B"]}},
]}


def number(n):
    n = n << 1 if n >= 0 else (-n << 1) - 1
    out = b""
    while n > 0x7F:
        out, n = out + bytes([n & 0x7F | 0x80]), n >> 7
    return out + bytes([n])


def datum(t, rng):
    """Random bytes of a type."""
    if isinstance(t, list):
        i = rng.randrange(len(t))
        return number(i) + datum(t[i], rng)
    kind = t["type"] if isinstance(t, dict) else t
    if kind == "record":
        return b"".join(datum(f["type"], rng) for f in t["fields"])
    if kind in ("array", "map"):
        out = b""
        for _ in range(rng.choice([0, 0, 1, 2])):
            n = rng.choice([1, 2, 3, 3, 70]) if rng.random() < 0.1 else rng.randint(1, 3)
            items = b"".join((text(rng) if kind == "map" else b"") + datum(t.get("items", t.get("values")), rng) for _ in range(n))
            out += (number(n) if rng.random() < 0.7 else number(-n) + number(len(items))) + items
        return out + number(0)
    if kind == "bytes" and isinstance(t, dict):
        return number(2) + rng.randint(-9999, 9999).to_bytes(2, "big", signed=True)
    return {"null": b"", "boolean": bytes([rng.randrange(2)]), "int": number(rng.randint(-40000, 40000)), "enum": number(rng.randrange(2)),
            "long": number(rng.choice([0, 5, -3, rng.randint(-(10**12), 10**12)])), "float": struct.pack("<f", rng.random()),
            "double": struct.pack("<d", rng.random()), "fixed": b"abc", "string": text(rng), "bytes": text(rng)}[kind]


def text(rng):
    raw = rng.choice(["", "a", "b", "naïve", "中" * 30]).encode()
    return number(len(raw)) + raw


def damaged(raw, rng):
    at = rng.randrange(len(raw) + 1)
    return rng.choice([raw[:at], raw + b"\0", raw[:at] + bytes(rng.choices(range(256), k=rng.randint(1, 12))) + raw[at + 1 :], raw[:at] + b"\xff" * 11 + raw[at:]])


@pytest.mark.parametrize("schema", [MIXED, json.loads(READING_SCHEMA)], ids=["mixed", "reading"])
@pytest.mark.parametrize("seed", range(5))
def test_batches_equal_single_datums(schema, seed):
    rng = random.Random(seed)
    payloads = [datum(schema, rng) for _ in range(600)]
    payloads += [damaged(p, rng) for p in payloads] + [None, b"", b"\0"]
    rng.shuffle(payloads)
    one, kind = compile_reader(schema), arrow_type(avro_to_spark(schema)[0])
    want = [(None, "null") if p is None else (None, "empty") if not p else decode_datum(one, p) for p in payloads]
    column = pa.array([b"before", *payloads], pa.binary())[1:]
    records, reasons = read_one_by_one(schema, *read_batch(batch_reader(schema), column), column)
    assert reasons == [reason for _, reason in want] and len(set(reasons)) > 4
    good = np.flatnonzero([r is None for r in reasons])
    assert records.cast(kind).take(pa.array(good)).equals(pa.array([want[i][0] for i in good.tolist()], kind))
