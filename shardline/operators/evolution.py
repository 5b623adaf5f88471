"""Reading records written under one Avro schema as if written under a newer one.

The two schemas are matched once, when the job is planned: fields by name or
alias at every depth, missing ones by their default, numbers by widening. What is
left to do per row is plain column arithmetic. Schemas that do not go together are refused
before any row is read.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardline.operators.schema import SchemaError, avro_to_spark, is_null_type, parse_schema

#: What each type may be read as.
WIDENS_TO = {
    "int": {"long", "float", "double"},
    "long": {"float", "double"},
    "float": {"double"},
    "string": {"bytes"},
    "bytes": {"string"},
}


def upgrade_schema(df: DataFrame, writer, reader, keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns and the fields of the reader's schema, from rows decoded under the writer's.

    Both schemas are record JSON. An enum symbol that the reader lacks becomes the enum's default.
    """
    old, new = parse_schema(writer).record, parse_schema(reader).record
    fields = [c.alias(name) for name, c in _fields(old, new, lambda name: F.col(f"`{name}`"), "")]
    return df.select(*(F.col(f"`{k}`") for k in keep or []), *fields)


def _fields(old: dict, new: dict, value_of, path: str) -> list[tuple[str, Column]]:
    have, out = {f["name"]: f for f in old["fields"]}, []
    for f in new["fields"]:
        name = next((n for n in [f["name"], *f.get("aliases", [])] if n in have), None)
        at = f"{path}{f['name']}"
        if name is not None:
            out.append((f["name"], _resolved(value_of(name), have[name]["type"], f["type"], at)))
        elif "default" in f:
            out.append((f["name"], _default(f["default"], f["type"])))
        else:
            raise SchemaError([("neither written nor given a default", at)])
    return out


def _one_type(t, path: str) -> tuple[dict, bool]:
    """The type inside a union with null, as an object, and whether null is allowed."""
    members = [m for m in t if not is_null_type(m)] if isinstance(t, list) else [t]
    if len(members) != 1:
        raise SchemaError([("unions of several types cannot be matched", path)])
    inner = members[0]
    while isinstance(inner, dict) and isinstance(inner.get("type"), dict):
        inner = inner["type"]
    return inner if isinstance(inner, dict) else {"type": inner}, isinstance(t, list) and len(t) > 1


def _resolved(value: Column, old, new, path: str) -> Column:
    (old, may_be_null), (new, takes_null) = _one_type(old, path), _one_type(new, path)
    if may_be_null and not takes_null:
        raise SchemaError([("may be null, which the new schema does not allow", path)])
    kind = new["type"]
    if old["type"] != kind:
        if kind not in WIDENS_TO.get(old["type"], ()):
            raise SchemaError([(f"{old['type']} cannot be read as {kind}", path)])
        return value.cast(avro_to_spark(new)[0])
    if kind == "record":
        fields = _fields(old, new, value.getField, f"{path}.")
        return F.when(value.isNotNull(), F.struct(*(c.alias(name) for name, c in fields)))
    if kind == "array":
        return F.transform(value, lambda item: _resolved(item, old["items"], new["items"], f"{path}[]"))
    if kind == "map":
        return F.transform_values(value, lambda _, item: _resolved(item, old["values"], new["values"], f"{path}[]"))
    if kind == "enum" and (lost := set(old["symbols"]) - set(new["symbols"])):
        if "default" not in new:
            raise SchemaError([(f"no default for the symbols {sorted(lost)}", path)])
        return F.when(value.isin(*lost), F.lit(new["default"])).otherwise(value)
    if kind == "fixed" and old["size"] != new["size"]:
        raise SchemaError([("differs in size", path)])
    return value.cast(avro_to_spark(new)[0])


def _default(value, t) -> Column:
    """A default as written in record JSON; that of a union belongs to one of its types."""
    kind = avro_to_spark(t)[0]
    if value is None:
        return F.lit(None).cast(kind)
    if isinstance(value, (dict, list)):
        return F.from_json(F.lit(json.dumps(value)), kind)
    return F.lit(value).cast(kind)
