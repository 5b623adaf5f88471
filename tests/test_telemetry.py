"""Avro readings: an exact round trip, and the telemetry reports by brute force."""

import datetime as dt
import json
import math
import os
import random
import struct

from pyspark.sql import functions as F

from shardline.operators import reports
from shardline.operators.decode import parse_payload
from shardline.operators.schema import normalize_schema
from shardline.plans.streams import READING_SCHEMA, ingested
from shardline.sources.landed import ENVELOPE

EPOCH = dt.datetime(1970, 1, 1)


def zigzag(n):
    n = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def text(s):
    raw = s.encode()
    return zigzag(len(raw)) + raw


def encode_reading(r):
    """A reading written by the Avro binary rules, independently of the reader."""
    out = zigzag(r["device_id"]) + zigzag(r["reading_ts"])
    out += zigzag(["OK", "WARN", "FAIL"].index(r["status"]))
    out += zigzag(0) if r["temperature"] is None else zigzag(1) + struct.pack("<d", r["temperature"])
    if r["tags"]:
        out += zigzag(len(r["tags"])) + b"".join(text(t) for t in r["tags"])
    out += zigzag(0)
    if r["counters"]:
        out += zigzag(len(r["counters"])) + b"".join(text(k) + zigzag(v) for k, v in r["counters"])
    out += zigzag(0)
    if r["location"] is None:
        out += zigzag(0)
    else:
        out += zigzag(1) + struct.pack("<dd", r["location"]["lat"], r["location"]["lon"])
    return out


def random_reading(rng):
    return {
        "device_id": rng.choice([0, 1, -7, 500006, 2 ** 62]),
        "reading_ts": rng.randrange(1_700_000_000_000_000, 1_720_000_000_000_000),
        "status": rng.choice(["OK", "WARN", "FAIL"]),
        "temperature": rng.choice([None, 21.5, -3.25, 1e-9]),
        "tags": rng.sample(["lab", "fw-2.4", "ü-zone", ""], rng.randrange(0, 4)),
        "counters": [(k, rng.randrange(-5, 10 ** 12)) for k in rng.sample(["resets", "tx", "rx"], rng.randrange(0, 3))],
        "location": rng.choice([None, {"lat": 1.5, "lon": -2.25}]),
    }


def test_avro_round_trip_is_exact(spark):
    rng = random.Random(9)
    readings = [random_reading(rng) for _ in range(200)]
    payloads = [encode_reading(r) for r in readings]
    # Malformed on purpose: truncated, trailing bytes, a bad enum index.
    bad = [payloads[0][:-1], payloads[1] + b"\x00", zigzag(1) + zigzag(2) + zigzag(7)]
    rows = [(str(i), "k", EPOCH, p, "s0") for i, p in enumerate(payloads + bad)]
    parsed = parse_payload(spark.createDataFrame(rows, ENVELOPE), "avro", READING_SCHEMA)
    got = {int(r.sequence_number): r for r in parsed.collect()}
    for i, want in enumerate(readings):
        r = got[i]
        assert r["_failures"] == []
        assert r.device_id == want["device_id"] and r.status == want["status"]
        assert r.reading_ts == EPOCH + dt.timedelta(microseconds=want["reading_ts"])
        assert r.temperature == want["temperature"]
        assert r.tags == want["tags"]
        assert r.counters == dict(want["counters"])
        assert (r.location.asDict() if r.location else None) == want["location"]
    for j in range(len(bad)):
        assert got[len(readings) + j]["_failures"], j


def test_repeated_map_key_keeps_the_last_value(spark):
    r = {"device_id": 1, "reading_ts": 0, "status": "OK", "temperature": None, "tags": [],
         "counters": [("a", 1), ("a", 5)], "location": None}
    rows = [("1", "k", EPOCH, encode_reading(r), "s0")]
    [row] = parse_payload(spark.createDataFrame(rows, ENVELOPE), "avro", READING_SCHEMA).collect()
    assert row.counters == {"a": 5} and row.tags == []


def readings_at_sf001(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = ingested(spark, folder, "device-telemetry").collect()
    return rows, [r.asDict(recursive=True) for r in rows]


def hour(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


def test_telemetry_reports_equal_brute_force(spark):
    rows, recs = readings_at_sf001(spark)
    df = spark.createDataFrame(rows)

    want = {}
    for r in recs:
        k = (r["device_id"], hour(r["reading_ts"]))
        want.setdefault(k, []).append(r)
    got = {(x.device_id, x.hour_start): x for x in reports.telemetry_hourly_rollup(df).collect()}
    assert set(got) == set(want)
    for k, rs in want.items():
        temps = [r["temperature"] for r in rs if r["temperature"] is not None]
        g = got[k]
        assert (g.readings, g.temp_readings, g.failures) == (
            len(rs), len(temps), sum(r["status"] == "FAIL" for r in rs))
        assert g.temp_min == (min(temps) if temps else None)
        assert (g.temp_avg is None) == (not temps)
        if temps:
            assert math.isclose(g.temp_avg, sum(temps) / len(temps), rel_tol=1e-9)

    tags = {}
    for r in recs:
        for t in set(r["tags"]):
            tags.setdefault(t, []).append(r["device_id"])
    got = {x.tag: (x.readings, x.devices) for x in reports.telemetry_tag_counts(df).collect()}
    assert got == {t: (len(d), len(set(d))) for t, d in tags.items()}

    by_device = {}
    for r in recs:
        by_device.setdefault(r["device_id"], set()).add(r["reading_ts"])
    want_gaps = set()
    for dev, times in by_device.items():
        ts = sorted(times)
        for a, b in zip(ts, ts[1:]):
            if (b - a).total_seconds() > 3600:
                want_gaps.add((dev, a, b, int((b - a).total_seconds())))
    got = {(x.device_id, x.gap_start, x.gap_end, x.gap_seconds)
           for x in reports.telemetry_offline_gaps(df).collect()}
    assert got == want_gaps

    latest = {}
    for r in recs:
        key = (r["reading_ts"], r["arrival_ts"], r["shard_id"], len(r["sequence_number"]), r["sequence_number"])
        if r["device_id"] not in latest or key > latest[r["device_id"]][0]:
            latest[r["device_id"]] = (key, r["sequence_number"])
    got = {x.device_id: x.sequence_number for x in reports.telemetry_latest_state(df).collect()}
    assert got == {d: v[1] for d, v in latest.items()}

    temps = {}
    for r in recs:
        if r["temperature"] is not None:
            temps.setdefault(r["device_id"], []).append(r)
    want_anom = set()
    for dev, rs in temps.items():
        if len(rs) < 10:
            continue
        vals = [r["temperature"] for r in rs]
        m = sum(vals) / len(vals)
        s = math.sqrt(sum((v - m) ** 2 for v in vals) / len(vals))
        for r in rs:
            if s > 0 and abs(r["temperature"] - m) > 4 * s:
                want_anom.add(r["sequence_number"])
    got = {x.sequence_number for x in reports.telemetry_anomalies(df).collect()}
    assert got == want_anom


def test_avro_logical_types_and_reused_names(spark):
    millis = {"type": "long", "logicalType": "timestamp-millis"}
    schema = {"type": "record", "name": "r", "fields": [
        {"name": "sent-at", "type": ["null", millis]},
        {"name": "price", "type": {"type": "bytes", "logicalType": "decimal", "precision": 6, "scale": 2}},
        {"name": "first", "type": {"type": "record", "name": "point", "fields": [{"name": "at", "type": millis}]}},
        {"name": "last", "type": "point"},
        {"name": "gaps", "type": {"type": "array", "items": {"type": "record", "name": "gap", "fields": []}}}]}
    at = dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
    stamp = zigzag(int(at.timestamp() * 1000))
    payload = zigzag(1) + stamp + zigzag(2) + (-1234).to_bytes(2, "big", signed=True) + stamp + stamp
    payload += zigzag(3) + zigzag(0)
    too_large = zigzag(0) + zigzag(3) + (1_000_000).to_bytes(3, "big") + stamp + stamp + zigzag(0)
    rows = [("1", "k", at, payload, "s"), ("2", "k", at, too_large, "s")]
    parsed = parse_payload(spark.createDataFrame(rows, ENVELOPE), "avro", normalize_schema(json.dumps(schema)))
    micros = F.unix_micros
    good, bad = parsed.orderBy("sequence_number").select(
        micros("sent_at").alias("sent"), "price", micros("first.at").alias("first"), micros("last.at").alias("last"),
        F.size("gaps").alias("gaps"), F.col("_failures.reason").alias("reasons")).collect()
    expected = int(at.timestamp()) * 1_000_000
    assert (good.sent, str(good.price), good.first, good.last, good.gaps) == (expected, "-12.34", expected, expected, 3)
    assert good.reasons == [] and bad.reasons == ["decimal precision"]
