"""Whole-payload formats: raw bytes (no format), ``binary`` and ``text``.

raw: with no format the schema must have exactly one field, of bytes or
nullable bytes with no logical type; the untouched payload goes into it
under its declared name.  Nothing is malformed, unless the field is
required and the payload is null.

binary: the named format with one bytes field; byte for byte the payload.

text: one string field; the payload must be valid UTF-8.  Newlines, a
leading byte order mark and a final line ending are all kept, so the UTF-8
encoding of the text equals the payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardline.functions.columns import payload_text, valid_utf8
from shardline.operators.decode.base import (
    failure, finish, keep_columns, whole_failure,
)
from shardline.operators.schema import SchemaError, parse_schema


def raw_schema_failures(schema) -> list[tuple[str, str]]:
    """The rules for a schema used with no format, as (reason, field) pairs:
    one failure for each field after the first, then one for a first field
    that is not bytes or nullable bytes without a logical type."""
    s = parse_schema(schema)
    fields = s.struct.fields
    failures = [(f"raw mode takes one field; {f.name!r} is extra", f.name) for f in fields[1:]]
    first = fields[0] if fields else None
    if first is None:
        failures.append(("the schema has no field", None))
    else:
        logical = False
        if s.record is not None:
            t = s.record["fields"][0]["type"]
            members = t if isinstance(t, list) else [t]
            logical = any(isinstance(m, dict) and "logicalType" in m for m in members)
            if isinstance(t, list) and len(t) != 2:
                logical = True
        if not isinstance(first.dataType, T.BinaryType) or logical:
            failures.append((f"raw mode needs a bytes field; {first.name!r} is not", first.name))
    return failures


def _single_field(schema, kind: str, dtype: type) -> T.StructField:
    s = parse_schema(schema)
    fields = s.struct.fields
    if len(fields) != 1 or not isinstance(fields[0].dataType, dtype):
        raise SchemaError([(f"format {kind} takes one {dtype.typeName()} field", None)])
    return fields[0]


def parse_raw(df: DataFrame, schema, *, keep: list[str] | None = None) -> DataFrame:
    failures = raw_schema_failures(schema)
    if failures:
        raise SchemaError(failures)
    keep = keep_columns(df, keep)
    f = parse_schema(schema).struct.fields[0]
    bad = whole_failure([(F.col("data").isNull(), "null")]) if not f.nullable else None
    fails = bad.otherwise(F.array()) if bad is not None else F.array()
    return finish(df, keep, [(f.name, F.col("data"))], fails)


def parse_binary(df: DataFrame, schema, *, keep: list[str] | None = None) -> DataFrame:
    f = _single_field(schema, "binary", T.BinaryType)
    keep = keep_columns(df, keep)
    fails = (whole_failure([(F.col("data").isNull(), "null")]) if not f.nullable else None)
    fails = fails.otherwise(F.array()) if fails is not None else F.array()
    return finish(df, keep, [(f.name, F.col("data"))], fails)


def parse_text(df: DataFrame, schema, *, keep: list[str] | None = None) -> DataFrame:
    f = _single_field(schema, "text", T.StringType)
    keep = keep_columns(df, keep)
    checks = [(~valid_utf8("data"), "utf8")]
    if not f.nullable:
        checks.insert(0, (F.col("data").isNull(), "null"))
    body = F.when(valid_utf8("data"), payload_text("data"))
    fails = whole_failure(checks).otherwise(F.array())
    return finish(df, keep, [(f.name, body)], fails)
