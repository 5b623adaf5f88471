"""Avro datums of a whole batch, read side by side.

Every datum has a cursor into the bytes of the batch. A reader for a type takes
the numbers of some datums, moves all their cursors past one value and
returns these values as one Arrow array. A record is read field by field, a union branch by
branch, and an array item by item, each for all datums that have one: the
steps depend on the schema and on the longest array, not on the number of datums.

A malformed datum keeps the first reason it failed for, and its cursor goes to its
end, where every further value is missing. A datum whose arrays outlast those
of nearly all others is ``put_off``, to be read on its own.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Context, Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T

from shardline.functions.shipping import ship_by_value
from shardline.operators.schema import SchemaError, avro_to_spark, is_null_type

PUT_OFF = "put off"
REASONS = [None, "null", "empty", "truncated", "varint too long", "negative length", "int range", "long range", "timestamp range",
           "decimal precision", "boolean", "utf8", "union index", "enum index", "block count beyond payload", "trailing bytes", PUT_OFF]
#: Items read for all datums together before the few longer arrays are put off.
SHARED_ITEMS, FEW_DATUMS = 50, 20


#: Items that a block may count without a byte for each, where their type takes none. A damaged count could be any number.
MOST_FREE_ITEMS = 1 << 20


def free_items(t) -> int:
    """How many items of a type a block may count beyond the bytes left: none, unless such items take no bytes."""
    def takes_none(t) -> bool:
        kind = t.get("type") if isinstance(t, dict) else t
        if isinstance(kind, dict):
            return takes_none(kind)
        return kind == "record" and all(takes_none(f["type"]) for f in t["fields"]) or kind == "fixed" and int(t["size"]) == 0
    return MOST_FREE_ITEMS if takes_none(t) else 0


class Datums:
    """Cursors over the datums of a binary column."""

    def __init__(self, payloads: pa.Array):
        column = payloads.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        self.data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        self.at, self.end = bounds[:-1].copy(), bounds[1:]
        self.failed = np.zeros(len(column), np.int8)
        every = np.arange(len(column))
        self.fail(every[column.is_null().to_numpy(zero_copy_only=False)], "null")
        self.fail(every[self.at == self.end], "empty")

    def fail(self, rows: np.ndarray, reason: str) -> None:
        rows = rows[self.failed[rows] == 0]
        self.failed[rows] = REASONS.index(reason)
        self.at[rows] = self.end[rows]

    def numbers(self, rows: np.ndarray, most_bytes: int = 10) -> tuple[np.ndarray, np.ndarray]:
        """A variable-length number of each datum, and whether it needs more than 64 bits; such a one keeps its sign only."""
        value, wide, left = np.zeros(len(rows), np.uint64), np.zeros(len(rows), bool), np.arange(len(rows))
        for i in range(most_bytes):
            own = rows[left]
            short = self.at[own] >= self.end[own]
            if short.any():
                self.fail(own[short], "truncated")
                value[left[short]] = 0
                left, own = left[~short], own[~short]
            byte = self.data[self.at[own]]
            self.at[own] += 1
            value[left] |= (byte & np.uint8(0x7F)).astype(np.uint64) << np.uint64(7 * i)
            if i == 9:
                wide[left] = byte & 0x7F > 1
            left = left[byte >= 0x80]
            if not len(left):
                break
        else:
            self.fail(rows[left], "varint too long")
            value[left], wide[left] = 0, False
        signed = (value >> np.uint64(1)).view(np.int64) ^ -(value & np.uint64(1)).view(np.int64)
        return np.where(wide, np.where(value & np.uint64(1), -(1 << 62), 1 << 62), signed), wide

    def taken(self, rows: np.ndarray, size: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """The next bytes of each datum in one array, and where each part starts."""
        size = np.broadcast_to(size, len(rows))
        self.fail(rows[size < 0], "negative length")
        self.fail(rows[size > self.end[rows] - self.at[rows]], "truncated")
        size = np.where(self.failed[rows] == 0, size, 0)
        bounds = np.r_[0, np.cumsum(size)]
        places = np.arange(bounds[-1]) + np.repeat(self.at[rows] - bounds[:-1], size)
        self.at[rows] += size
        return self.data[places], bounds

    def binary(self, rows: np.ndarray, size: np.ndarray | int) -> pa.Array:
        data, bounds = self.taken(rows, size)
        return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])

    def text(self, rows: np.ndarray) -> pa.Array:
        raw = self.binary(rows, self.numbers(rows)[0])
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            good = np.array([_is_text(v) for v in raw.to_pylist()])
            self.fail(rows[~good], "utf8")
            return spread(raw.filter(pa.array(good)), np.flatnonzero(good), len(rows)).fill_null(b"").cast(pa.string())

    def fixed(self, rows: np.ndarray, kind: str) -> np.ndarray:
        """A number of fixed size of each datum; 0 where it is cut off."""
        out = np.zeros(len(rows), kind)
        data, bounds = self.taken(rows, out.itemsize)
        out[np.diff(bounds) > 0] = data.view(kind)
        return out


def _is_text(value: bytes) -> bool:
    try:
        value.decode()
        return True
    except UnicodeDecodeError:
        return False


def spread(values: pa.Array, at: np.ndarray, n: int) -> pa.Array:
    """``n`` values: those given at their places, nulls elsewhere."""
    if len(at) == n:
        return values
    index, missing = np.zeros(n, np.int64), np.ones(n, bool)
    index[at], missing[at] = np.arange(len(at)), False
    return values.take(pa.array(index, mask=missing))


Reader = Callable[[Datums, np.ndarray], pa.Array]


def arrow_type(t: T.DataType) -> pa.DataType:
    """The Arrow type of a Spark type that Avro values can have."""
    if isinstance(t, T.ArrayType):
        return pa.list_(arrow_type(t.elementType))
    if isinstance(t, T.MapType):
        return pa.map_(arrow_type(t.keyType), arrow_type(t.valueType))
    if isinstance(t, T.StructType):
        return pa.struct([pa.field(f.name, arrow_type(f.dataType)) for f in t.fields])
    if isinstance(t, T.DecimalType):
        return pa.decimal128(t.precision, t.scale)
    plain = {T.StringType: pa.string(), T.BinaryType: pa.binary(), T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.DoubleType: pa.float64(),
             T.FloatType: pa.float32(), T.BooleanType: pa.bool_(), T.TimestampType: pa.timestamp("us", tz="UTC"), T.DateType: pa.date32()}
    if type(t) not in plain:
        raise SchemaError([(f"no Arrow type for {t.simpleString()}", None)])
    return plain[type(t)]


def batch_reader(t) -> Reader:
    """A reader for an Avro type without references to named types."""
    if isinstance(t, list):
        return _union_reader(t)
    kind = t.get("type") if isinstance(t, dict) else t
    if isinstance(kind, (dict, list)):
        return batch_reader(kind)
    if kind == "null":
        return lambda d, rows: pa.nulls(len(rows))
    if kind == "record":
        names, readers = [f["name"] for f in t["fields"]], [batch_reader(f["type"]) for f in t["fields"]]
        if not names:
            return lambda d, rows: pa.array([{}] * len(rows), pa.struct([]))
        return lambda d, rows: pa.StructArray.from_arrays([read(d, rows) for read in readers], names)
    if kind in ("array", "map"):
        return _list_reader(t)
    logical, out = (t.get("logicalType") if isinstance(t, dict) else None), arrow_type(avro_to_spark(t)[0])
    if logical == "decimal" and kind in ("bytes", "fixed"):
        return _decimal_reader(t, out)

    def whole(d: Datums, rows: np.ndarray) -> pa.Array:
        value, wide = d.numbers(rows, 5 if kind == "int" else 10)
        if kind == "int":
            wide = (value >= 1 << 31) | (value < -(1 << 31))
        d.fail(rows[wide], f"{kind} range")
        value = np.where(wide, 0, value)
        if kind == "long" and logical == "timestamp-millis":
            most = 2**63 // 1000
            far = (value >= most) | (value <= -most)
            d.fail(rows[far], "timestamp range")
            value = np.where(far, 0, value) * 1000
        return pa.array(value.astype(np.int32 if kind == "int" else np.int64)).view(out)

    def boolean(d: Datums, rows: np.ndarray) -> pa.Array:
        value = d.fixed(rows, "u1")
        d.fail(rows[value > 1], "boolean")
        return pa.array(value == 1)

    def symbol(d: Datums, rows: np.ndarray) -> pa.Array:
        value, _ = d.numbers(rows)
        odd = (value < 0) | (value >= len(t["symbols"]))
        d.fail(rows[odd], "enum index")
        return pa.array(t["symbols"], pa.string()).take(pa.array(np.where(odd, 0, value)))

    readers: dict[str, Reader] = {
        "int": whole,
        "long": whole,
        "boolean": boolean,
        "enum": symbol,
        "float": lambda d, rows: pa.array(d.fixed(rows, "<f4")),
        "double": lambda d, rows: pa.array(d.fixed(rows, "<f8")),
        "bytes": lambda d, rows: d.binary(rows, d.numbers(rows)[0]),
        "fixed": lambda d, rows: d.binary(rows, int(t["size"])),
        "string": Datums.text,
    }
    if kind not in readers:
        raise SchemaError([(f"unsupported Avro type {t!r}", None)])
    return readers[kind]


def _decimal_reader(t: dict, out: pa.DataType) -> Reader:
    read, exact = batch_reader({k: v for k, v in t.items() if k != "logicalType"}), Context(prec=out.precision)

    def decimals(d: Datums, rows: np.ndarray) -> pa.Array:
        unscaled = [int.from_bytes(v, "big", signed=True) for v in read(d, rows).to_pylist()]
        long = np.array([abs(v) >= 10**out.precision for v in unscaled], bool)
        d.fail(rows[long], "decimal precision")
        return pa.array([Decimal(0 if far else v).scaleb(-out.scale, exact) for v, far in zip(unscaled, long, strict=True)], out)

    return decimals


def _union_reader(members: list) -> Reader:
    readers, real = [batch_reader(m) for m in members], [i for i, m in enumerate(members) if not is_null_type(m)]
    spark_type, _ = avro_to_spark(members)
    names = spark_type.names if len(real) > 1 else None

    def union(d: Datums, rows: np.ndarray) -> pa.Array:
        which, _ = d.numbers(rows)
        odd = (which < 0) | (which >= len(members))
        d.fail(rows[odd], "union index")
        parts = {}
        for i, read in enumerate(readers):
            own = np.flatnonzero(which == i)
            parts[i] = spread(read(d, rows[own]), own, len(rows))
        if names is None:
            return parts[real[0]]
        return pa.StructArray.from_arrays([parts[i] for i in real], names, mask=pa.array(~np.isin(which, real)))

    return union


def _list_reader(t: dict) -> Reader:
    """Arrays and maps, which come in blocks of counted items."""
    is_map = t["type"] == "map"
    value = batch_reader(t["values"] if is_map else t["items"])
    free = 0 if is_map else free_items(t["items"])
    item = (lambda d, rows: pa.StructArray.from_arrays([d.text(rows), value(d, rows)], ["key", "value"])) if is_map else value

    def items(d: Datums, rows: np.ndarray) -> pa.Array:
        left, more = np.zeros(len(rows), np.int64), np.ones(len(rows), bool)
        parts, owners = [item(d, rows[:0])], [np.zeros(0, np.int64)]
        while True:
            at = np.flatnonzero(more & (left == 0))
            if len(at):
                left[at] = _block_sizes(d, rows[at], free)
                more[at[left[at] == 0]] = False
            now = np.flatnonzero(left)
            if not len(now):
                break
            if len(parts) > SHARED_ITEMS and len(now) <= FEW_DATUMS:
                d.fail(rows[now], PUT_OFF)
                break
            parts.append(item(d, rows[now]))
            owners.append(now)
            left[now] = np.where(d.failed[rows[now]] == 0, left[now] - 1, 0)
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        values = pa.concat_arrays(parts).take(pa.array(order))
        if is_map:
            values, owner = _last_of_each_key(values, owner[order])
        bounds = pa.array(np.r_[0, np.cumsum(np.bincount(owner, minlength=len(rows)))].astype(np.int32))
        return pa.MapArray.from_arrays(bounds, *values.flatten()) if is_map else pa.ListArray.from_arrays(bounds, values)

    return items


def _block_sizes(d: Datums, rows: np.ndarray, free: int) -> np.ndarray:
    """How many items the next block of each datum has; 0 ends the list."""
    size, _ = d.numbers(rows)
    d.numbers(rows[size < 0])
    size = np.abs(size)
    d.fail(rows[size > d.end[rows] - d.at[rows] + free], "block count beyond payload")
    return np.where(d.failed[rows] == 0, size, 0)


def _last_of_each_key(entries: pa.Array, owner: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """A key that a map repeats stays at its first place, with its last value."""
    if not len(owner):
        return entries, owner
    keys, values = entries.flatten()
    pair = owner << 32 | keys.dictionary_encode().indices.to_numpy()
    _, first = np.unique(pair, return_index=True)
    if len(first) == len(pair):
        return entries, owner
    _, last = np.unique(pair[::-1], return_index=True)
    order = np.argsort(first)
    first, last = first[order], (len(pair) - 1 - last)[order]
    return pa.StructArray.from_arrays([keys.take(pa.array(first)), values.take(pa.array(last))], ["key", "value"]), owner[first]


def read_batch(read: Reader, payloads: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The records of all payloads, and for each the number in REASONS that it failed for, or 0."""
    d = Datums(payloads)
    every = np.arange(len(payloads))
    records = read(d, every)
    d.fail(every[d.at < d.end], "trailing bytes")
    return records, d.failed


# Executors run this module's functions; send them by value.
ship_by_value(__name__)
