"""Nested fields copied by name, and records read under a newer schema, on rows made up for the test."""

import json

import pytest

from shardline.operators.evolution import upgrade_schema
from shardline.operators.schema import SchemaError, project_to_schema
from shardline.plans import operations
from shardline.plans.streams import ingested


def test_nested_fields_are_matched_by_name(spark):
    source = "id int, at struct<lat: double, lon: double, old: int>, parts array<struct<a: int, b: string>>, m map<string, struct<x: string, y: int>>"
    rows = [(1, (1.0, 2.0, 7), [(1, "5"), None], {"k": ("3", 4)}), (2, None, None, None), (3, (1.0, None, 0), [(2, "x"), (3, "7")], {"k": ("z", 1), "l": None})]
    target = "m map<string, struct<y: bigint, x: int>>, parts array<struct<b: int, a: bigint, c: string>>, at struct<lon: double not null, lat: string, alt: double>"
    found = project_to_schema(spark.createDataFrame(rows, source), target, keep=["id"]).orderBy("id").collect()
    first, second, third = (r.asDict(recursive=True) for r in found)
    assert first == {"id": 1, "m": {"k": {"y": 4, "x": 3}}, "parts": [{"b": 5, "a": 1, "c": None}, None], "at": {"lon": 2.0, "lat": "1.0", "alt": None}, "_reason": None}
    assert second == {"id": 2, "m": None, "parts": None, "at": None, "_reason": None}
    assert third["_reason"] == "m[].x: type; parts[].b: type; at.lon: required"


def test_maps_with_other_keys(spark):
    df = spark.createDataFrame([({"1": 5},), ({"x": 5},), (None,)], "m map<string, int>")
    found = project_to_schema(df, "m map<int, int>").collect()
    assert [(r.m, r._reason) for r in found] == [({1: 5}, None), (None, "m: type"), (None, None)]


def test_upgraded_readings(spark, sf001):
    """Against plain Python over the decoded readings."""
    def upgraded(r):
        place = r["location"] and {"lon": r["location"]["lon"], "lat": r["location"]["lat"], "altitude": None}
        counters = {k: float(v) for k, v in r["counters"].items()}
        status = "UNKNOWN" if r["status"] == "WARN" else r["status"]
        return (r["shard_id"], r["sequence_number"], place, counters, r["device_id"], status, r["temperature"], "none", r["reading_ts"])

    old = [r.asDict(recursive=True) for r in ingested(spark, sf001, "device-telemetry").collect()]
    new = operations.telemetry_schema_upgrade(spark, sf001)
    assert dict(new.dtypes)["location"] == "struct<lon:double,lat:double,altitude:double>"
    found = [tuple(r.asDict(recursive=True).values()) for r in new.collect()]
    assert sorted(found, key=lambda r: r[:2]) == sorted(map(upgraded, old), key=lambda r: r[:2]) and len(found) > 100


def record(*fields):
    return json.dumps({"type": "record", "name": "r", "fields": [dict(zip(["name", "type", "default"], f, strict=False)) for f in fields]})


def test_defaults_and_refused_schemas(spark):
    df = spark.createDataFrame([(1, ["a"])], "n int, names array<string>")
    old = record(("n", "int"), ("names", {"type": "array", "items": "string"}))
    new = record(("names", {"type": "array", "items": "bytes"}), ("n", ["null", "double"]), ("tags", {"type": "map", "values": "long"}, {"x": 1}), ("flag", "boolean", True))
    assert upgrade_schema(df, old, new).first().asDict() == {"names": [bytearray(b"a")], "n": 1.0, "tags": {"x": 1}, "flag": True}
    symbols = lambda *names: {"type": "enum", "name": "e", "symbols": list(names)}
    refused = [(("n", "long"), ("n", "int")), (("n", ["null", "int"]), ("n", "int")), (("n", "int"), ("m", "int")), (("n", symbols("A", "B")), ("n", symbols("A")))]
    for before, after in refused:
        with pytest.raises(SchemaError):
            upgrade_schema(df, record(before), record(after))
