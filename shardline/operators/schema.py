"""Declared schemas: parsing, field-name normalization and projection.

A stream's schema is always declared, never inferred.  It may be given as a
``StructType``, a DDL string, or the record JSON of the stage settings (an
Avro-style ``{"type": "record", "fields": [...]}``).  ``project_to_schema``
copies decoded fields by name into a target schema, casting and widening,
and reports rows that break it instead of silently nulling them.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardline.functions.shipping import ship_by_value

# Avro primitive names and the Spark type each maps to.
AVRO_PRIMITIVES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "long": T.LongType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "boolean": T.BooleanType(),
    "bytes": T.BinaryType(),
}


class SchemaError(ValueError):
    """A declared schema that cannot be used; lists every problem found."""

    def __init__(self, failures: list[tuple[str, str | None]]):
        self.failures = failures
        super().__init__("; ".join(f"{s or '<schema>'}: {r}" for r, s in failures))


@dataclass(frozen=True)
class Field:
    name: str
    spark_type: T.DataType
    nullable: bool
    avro_type: object  # the field's type as written in the record JSON


def is_null_type(t) -> bool:
    return t == "null" or (isinstance(t, dict) and t.get("type") == "null")


def avro_to_spark(t) -> tuple[T.DataType, bool]:
    """Spark type and nullability of an Avro type as written in record JSON."""
    if isinstance(t, list):
        members = [m for m in t if not is_null_type(m)]
        has_null = len(members) < len(t)
        if len(members) == 1:
            inner, _ = avro_to_spark(members[0])
            return inner, has_null
        if not members:
            raise SchemaError([("a union of only null", None)])
        fields = [T.StructField(f"member{i}", avro_to_spark(m)[0], True)
                  for i, m in enumerate(members)]
        return T.StructType(fields), has_null
    if isinstance(t, str):
        if t in AVRO_PRIMITIVES:
            return AVRO_PRIMITIVES[t], False
        raise SchemaError([(f"unknown type {t!r}", None)])
    if isinstance(t, dict):
        kind = t.get("type")
        logical = t.get("logicalType")
        if logical in ("timestamp-micros", "timestamp-millis") and kind == "long":
            return T.TimestampType(), False
        if logical == "date" and kind == "int":
            return T.DateType(), False
        if logical == "decimal" and kind in ("bytes", "fixed"):
            return T.DecimalType(int(t["precision"]), int(t.get("scale", 0))), False
        if kind == "enum":
            return T.StringType(), False
        if kind == "fixed":
            return T.BinaryType(), False
        if kind == "array":
            inner, _ = avro_to_spark(t["items"])
            return T.ArrayType(inner, True), False
        if kind == "map":
            inner, _ = avro_to_spark(t["values"])
            return T.MapType(T.StringType(), inner, True), False
        if kind == "record":
            fields = [T.StructField(f["name"], *avro_to_spark(f["type"])) for f in t["fields"]]
            return T.StructType(fields), False
        if isinstance(kind, (str, list, dict)):
            return avro_to_spark(kind)
    raise SchemaError([(f"unsupported type {t!r}", None)])


def type_sql(t: T.DataType) -> str:
    """Upper-case SQL name of a Spark type, e.g. ``STRUCT<lat: DOUBLE>``."""
    if isinstance(t, T.ArrayType):
        return f"ARRAY<{type_sql(t.elementType)}>"
    if isinstance(t, T.MapType):
        return f"MAP<{type_sql(t.keyType)},{type_sql(t.valueType)}>"
    if isinstance(t, T.StructType):
        return "STRUCT<" + ", ".join(f"{f.name}: {type_sql(f.dataType)}" for f in t.fields) + ">"
    return t.simpleString().upper()


def spelled_out(t, known: dict | None = None):
    """An Avro type with every later use of a named type replaced by its definition.

    A type that contains itself keeps the reference, which has no Spark type.
    """
    known = {} if known is None else known
    if isinstance(t, str):
        return known.get(t, t)
    if isinstance(t, list):
        return [spelled_out(m, known) for m in t]
    if not isinstance(t, dict):
        return t
    out = {k: spelled_out(v, known) if k in ("type", "items", "values") else v for k, v in t.items()}
    if isinstance(t.get("fields"), list):
        out["fields"] = [{**f, "type": spelled_out(f["type"], known)} for f in t["fields"]]
    if t.get("type") in ("record", "enum", "fixed") and isinstance(t.get("name"), str):
        known[t["name"]] = out
        if t.get("namespace"):
            known[f"{t['namespace']}.{t['name']}"] = out
    return out


def record_fields(record: dict) -> list[Field]:
    return [Field(f["name"], *avro_to_spark(f["type"]), f["type"]) for f in spelled_out(record)["fields"]]


def check_record_json(text: str | None) -> dict | None:
    """The parsed record JSON, or None unless it is an object of type record
    with a non-empty ``fields`` array of objects that have a name and a type."""
    if text is None or not text.strip():
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict) or obj.get("type") != "record":
        return None
    fields = obj.get("fields")
    if not isinstance(fields, list) or not fields:
        return None
    for f in fields:
        if not isinstance(f, dict) or "name" not in f or "type" not in f:
            return None
    return obj


@dataclass(frozen=True)
class Schema:
    """A declared schema: Spark struct plus the record JSON when given."""

    struct: T.StructType
    record: dict | None = None

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.struct.fields]


def parse_schema(schema) -> Schema:
    """Accept a ``Schema``, ``StructType``, DDL string or record JSON."""
    if isinstance(schema, Schema):
        return schema
    if isinstance(schema, T.StructType):
        return Schema(schema)
    if isinstance(schema, dict):
        schema = json.dumps(schema)
    if not isinstance(schema, str) or not schema.strip():
        raise SchemaError([("the schema is empty", "schema")])
    text = schema.strip()
    if text.startswith("{"):
        record = check_record_json(text)
        if record is None:
            raise SchemaError([("the schema does not parse as a record", "schema")])
        fields = record_fields(record)
        struct = T.StructType([T.StructField(f.name, f.spark_type, f.nullable) for f in fields])
        return Schema(struct, spelled_out(record))
    return Schema(T.StructType.fromDDL(text))


# ------------------------------------------------------------ field names

def normalized_name(name: str) -> str:
    return name.replace("-", "_")


def _normalize_type(t: T.DataType) -> T.DataType:
    if isinstance(t, T.StructType):
        fields = [T.StructField(normalized_name(f.name), _normalize_type(f.dataType), f.nullable)
                  for f in t.fields]
        _refuse_collisions([f.name for f in t.fields])
        return T.StructType(fields)
    if isinstance(t, T.ArrayType):
        return T.ArrayType(_normalize_type(t.elementType), t.containsNull)
    if isinstance(t, T.MapType):
        return T.MapType(t.keyType, _normalize_type(t.valueType), t.valueContainsNull)
    return t


def _refuse_collisions(names: list[str]) -> None:
    seen: dict[str, str] = {}
    failures = []
    for n in names:
        key = normalized_name(n).lower()
        if key in seen:
            failures.append((f"{n!r} collides with {seen[key]!r} after normalization", n))
        else:
            seen[key] = n
    if failures:
        raise SchemaError(failures)


def normalize_schema(schema) -> Schema:
    """Turn every ``-`` in field names (nested too) into ``_``.

    Refused when two names of one struct then become equal, or equal ignoring
    case, since Spark resolves columns case-insensitively.
    """
    s = parse_schema(schema)
    return Schema(_normalize_type(s.struct), _normalize_record(s.record))


def _normalize_record(t):
    """Record JSON with every field renamed, so payloads decode under the new names."""
    if isinstance(t, list):
        return [_normalize_record(m) for m in t]
    if not isinstance(t, dict):
        return t
    out = {k: _normalize_record(v) if k in ("type", "items", "values") else v for k, v in t.items()}
    if "fields" in t:
        out["fields"] = [{**f, "name": normalized_name(f["name"]), "type": _normalize_record(f["type"])} for f in t["fields"]]
    return out


def normalize_field_names(df: DataFrame) -> DataFrame:
    """Rename the columns of a decoded DataFrame as ``normalize_schema`` does.

    Nested fields are renamed by a cast to the renamed type, which keeps the
    values untouched.
    """
    _refuse_collisions(df.columns)
    cols = []
    for f in df.schema.fields:
        new_type = _normalize_type(f.dataType)
        c = F.col(f"`{f.name}`")
        if new_type != f.dataType:
            c = c.cast(new_type)
        cols.append(c.alias(normalized_name(f.name)))
    return df.select(*cols)


# ------------------------------------------------------------ projection

DECIMAL_TEXT = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def copied_by_name(value: Column, source: T.DataType, target: T.DataType) -> Column:
    """``value`` as the target type; at every depth, fields are matched by name, never by position.

    Fields that the source lacks are null, extra ones are dropped, and null
    structs, arrays and maps stay null. A map whose keys do not fit becomes null.
    """
    if source == target:
        return value
    if isinstance(source, T.StructType) and isinstance(target, T.StructType):
        have = {f.name: f.dataType for f in source.fields}
        fields = [copied_by_name(value.getField(f.name), have[f.name], f.dataType) if f.name in have else F.lit(None).cast(f.dataType)
                  for f in target.fields]
        return F.when(value.isNotNull(), F.struct(*[c.alias(f.name) for c, f in zip(fields, target.fields, strict=True)]))
    if isinstance(source, T.ArrayType) and isinstance(target, T.ArrayType):
        return F.transform(value, lambda item: copied_by_name(item, source.elementType, target.elementType))
    if isinstance(source, T.MapType) and isinstance(target, T.MapType):
        out = F.transform_values(value, lambda _, item: copied_by_name(item, source.valueType, target.valueType))
        if source.keyType == target.keyType:
            return out
        fits = F.forall(F.map_keys(value), lambda key: key.try_cast(target.keyType).isNotNull())
        return F.when(fits, F.transform_keys(out, lambda key, _: key.try_cast(target.keyType)))
    return value.try_cast(target)


def breaks(source: T.DataType, target: T.DataType, path: str) -> list[tuple[str, Callable[[Column], Column]]]:
    """What can go wrong in ``copied_by_name``: a reason that names the nested field, and a test of the value for it."""
    if source == target:
        return []
    found = []
    if isinstance(source, T.StructType) and isinstance(target, T.StructType):
        have = {f.name: f.dataType for f in source.fields}
        for f in target.fields:
            name = f"{path}.{f.name}"
            if f.name in have:
                found += [(reason, lambda v, f=f, test=test: test(v.getField(f.name))) for reason, test in breaks(have[f.name], f.dataType, name)]
            if not f.nullable:
                missing = (lambda v, f=f: v.getField(f.name).isNull()) if f.name in have else (lambda v: F.lit(True))
                found.append((f"{name}: required", lambda v, missing=missing: v.isNotNull() & missing(v)))
        return found
    if isinstance(source, T.ArrayType) and isinstance(target, T.ArrayType):
        inner = breaks(source.elementType, target.elementType, f"{path}[]")
        return [(reason, lambda v, test=test: F.exists(v, lambda item: F.coalesce(test(item), F.lit(False)))) for reason, test in inner]
    if isinstance(source, T.MapType) and isinstance(target, T.MapType):
        inner = breaks(source.valueType, target.valueType, f"{path}[]")
        found = [(reason, lambda v, test=test: F.exists(F.map_values(v), lambda item: F.coalesce(test(item), F.lit(False)))) for reason, test in inner]
        if source.keyType == target.keyType:
            return found
    return [*found, (f"{path}: type", lambda v: v.isNotNull() & copied_by_name(v, source, target).isNull())]


def project_to_schema(df: DataFrame, target, *, keep: list[str] | None = None,
                      text: str | None = None) -> DataFrame:
    """Copy fields by exact name into ``target``, nested ones too; adds ``_reason``.

    Fields are cast to the target type (``try_cast``, so a failed cast is a
    reported failure, not an error); fields missing from the source are null;
    extra source fields are dropped.  Reasons name nested fields by their path,
    as in ``location.lat: type``, and array items and map values as ``path[]``.  ``text`` names a struct column holding
    the payload text of each field; when present, decimals are cast from that
    text so rounding follows the written digits, not a binary double.
    A row fails when a cast fails or a required target field is null.
    """
    tgt = parse_schema(target).struct
    keep = keep or []
    src = {f.name: f for f in df.schema.fields}
    values: list[tuple[str, Column]] = []
    reasons: list[Column] = []
    for f in tgt.fields:
        if f.name in src:
            raw = F.col(f"`{f.name}`")
            source = raw
            if text and isinstance(f.dataType, T.DecimalType):
                source = F.col(text).getField(f.name)
            if source is raw:
                val = copied_by_name(raw, src[f.name].dataType, f.dataType)
                problems = [(reason, test(raw)) for reason, test in breaks(src[f.name].dataType, f.dataType, f.name)]
            else:
                val = source.try_cast(f.dataType)
                problems = [(f"{f.name}: type", source.isNotNull() & val.isNull())]
        else:
            val, problems = F.lit(None).cast(f.dataType), []
        if not f.nullable:
            broken = reduce(lambda a, b: a | b, [test for _, test in problems], F.lit(False))
            problems.append((f"{f.name}: required", val.isNull() & ~broken))
        values.append((f.name, val))
        reasons += [F.when(test, F.lit(reason)) for reason, test in problems]
    reason = F.array_join(F.array_compact(F.array(*reasons)), "; ")
    out = [F.col(f"`{k}`") for k in keep]
    out += [val.alias(name) for name, val in values]
    out.append(F.nullif(reason, F.lit("")).alias("_reason"))
    return df.select(*out)


# Executors run this module's functions; send them by value.
ship_by_value(__name__)
