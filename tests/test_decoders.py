"""Decoders on literal payloads, including malformed ones."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from shardline.operators.decode import (
    FORMATS, decode_payload, parse_payload, split_decoded,
)
from shardline.operators.decode.avro import compile_reader, decode_datum
from shardline.operators.decode.base import failure, field_failures
from shardline.operators.schema import SchemaError
from shardline.plans.streams import (
    APP_EVENT_PATTERN, APP_EVENT_SCHEMA, PURCHASE_SCHEMA, READING_SCHEMA, TEXT_SCHEMA,
)
from shardline.sources.landed import ENVELOPE
from shardline.streaming.ingest import without_decoded_payloads

import json


def envelope(spark, payloads):
    rows = [(str(i + 1), "k", dt.datetime(2024, 3, 1, 0, 0, i), p, "shardId-000000000000")
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE)


def decoded_rows(spark, payloads, fmt, schema, **options):
    df = envelope(spark, payloads)
    parsed = parse_payload(df, fmt, schema, **options)
    out = {}
    for r in parsed.collect():
        d = r.asDict(recursive=True)
        out[int(d.pop("sequence_number"))] = d
    return [out[i + 1] for i in range(len(payloads))]


F7 = PURCHASE_SCHEMA

CSV_CASES = [
    (b"a,b,1,2.5", ("a", "b", 1, 2.5)),
    (b"a,b,1,2.5\n", ("a", "b", 1, 2.5)),
    (b"a,b,1,2.5\r\n", ("a", "b", 1, 2.5)),
    (b'"a,x",b,1,2.5', ("a,x", "b", 1, 2.5)),
    (b'"a""x",b,1,2.5', ('a"x', "b", 1, 2.5)),
    (b'"a\nx",b,1,2.5', ("a\nx", "b", 1, 2.5)),
    (b"#a,b,1,2.5", ("#a", "b", 1, 2.5)),
    (b"a, b,1,-2.5e1", ("a", " b", 1, -25.0)),
    ("ü,pen ,3,.5".encode(), ("ü", "pen ", 3, 0.5)),
    (b"a,,1,2.5", "item: required"),
    (b'a,"",1,2.5', "item: required"),
    (b"", "empty"),
    (b"\n", "empty"),
    (b"a,b,1", "fields"),
    (b"a,b,1,2.5,z", "fields"),
    (b"a,b,x,2.5", "count: type"),
    (b"a,b, 1,2.5", "count: type"),
    (b"a,b,+1,2.5", "count: type"),
    (b"a,b,2147483648,2.5", "count: type"),
    (b"a,b,1,n/a", "price: type"),
    (b"a,b,1,2.5\nc,d,2,3.5", "fields"),
    (b"a,b,1,2.5\n\n", "fields"),
    (b'a"b,c,1,2.5', "fields"),
    (b"a\xffb,c,1,2.5", "utf8"),
    (None, "null"),
]


def test_csv_literal_payloads(spark):
    payloads = [p for p, _ in CSV_CASES]
    rows = decoded_rows(spark, payloads, "csv", F7)
    for (payload, expected), row in zip(CSV_CASES, rows):
        failures = row["_failures"]
        if isinstance(expected, tuple):
            assert failures == [], (payload, failures)
            assert (row["user"], row["item"], row["count"], row["price"]) == expected, payload
        else:
            text = "; ".join((f"{f['field']}: " if f["field"] else "") + f["reason"] for f in failures)
            assert text == expected, (payload, text)


def test_csv_lists_every_field_failure_in_order(spark):
    [row] = decoded_rows(spark, [b",,x,y"], "csv", F7)
    assert [(f["field"], f["reason"]) for f in row["_failures"]] == [
        ("user", "required"), ("item", "required"), ("count", "type"), ("price", "type")]


def test_tsv_quotes_are_ordinary(spark):
    schema = "op STRING NOT NULL, id BIGINT NOT NULL, who STRING"
    rows = decoded_rows(spark, [b'I\t7\t"c1"', b"I\t7\t", b"I\t\tc", b"I\t7\tc\td", b"I\t7\tc\r\n",
                                b"I\t7\tc\rx"], "tsv", schema)
    assert rows[0]["who"] == '"c1"' and rows[0]["_failures"] == []
    assert rows[1]["who"] is None and rows[1]["_failures"] == []
    assert rows[2]["_failures"][0]["field"] == "id"
    assert rows[3]["_failures"][0]["reason"] == "fields"
    assert rows[4]["_failures"] == [] and rows[4]["who"] == "c"
    assert rows[5]["_failures"][0]["reason"] == "fields"


def test_text_binary_and_raw(spark):
    payloads = [b"", bytes.fromhex("c3a9"), bytes.fromhex("61ff62"), b"\xef\xbb\xbfx\r\n", None]
    text = decoded_rows(spark, payloads, "text", TEXT_SCHEMA)
    assert [r["body"] for r in text[:2]] == ["", "é"]
    assert text[2]["_failures"][0]["reason"] == "utf8"
    assert text[3]["body"] == "\ufeffx\r\n"
    assert text[4]["_failures"][0]["reason"] == "null"
    blob = decoded_rows(spark, payloads, "binary", "body BINARY NOT NULL")
    assert [r["body"] for r in blob[:4]] == [bytearray(p) for p in payloads[:4]]
    assert blob[4]["_failures"][0]["reason"] == "null"
    raw = decoded_rows(spark, payloads, None,
                       '{"type": "record", "name": "x", "fields": [{"name": "payload", "type": ["null", "bytes"]}]}')
    assert [r["payload"] for r in raw] == [bytearray(p) if p is not None else None for p in payloads]
    assert all(r["_failures"] == [] for r in raw)


def test_raw_mode_refuses_bad_schemas(spark):
    df = envelope(spark, [b"x"])
    with pytest.raises(SchemaError):
        parse_payload(df, None, "body STRING NOT NULL")
    with pytest.raises(SchemaError):
        parse_payload(df, "", "body BINARY, body2 STRING")
    with pytest.raises(SchemaError):
        parse_payload(df, "badFormat", "body BINARY")


def test_format_names_match_exactly(spark):
    df = envelope(spark, [b"x"])
    assert set(FORMATS) == {"avro", "binary", "clf", "csv", "grok", "syslog", "text", "tsv"}
    with pytest.raises(SchemaError):
        decode_payload(df, "CSV", F7)


CLF_CASES = [
    b'192.0.2.8 - ann [01/Jan/2024:00:00:07 -0700] "GET /a HTTP/1.1" 200 655',
    b'192.0.2.9 - - [01/Jan/2024:00:03:52 +0000] "GET /b HTTP/1.1" 304 - "-" "agent \\"x\\""',
    b"not a log line",
    b'192.0.2.9 - - [01/Jan/2024:00:03:52 +0000] "GET /b HTTP/1.1" 2OO 5',
    b'192.0.2.9 - - [31/Feb/2024:00:03:52 +0000] "GET /b HTTP/1.1" 200 5',
    b'2001:db8::1 - - [01/jan/2024:00:03:52 +0000] "GET /b HTTP/1.1" 200 5',
    b'192.0.2.9 - - [01/Jan/2024:00:03:52 +0000] "-" 400 0\r\n',
]


def test_clf_literal_payloads(spark):
    rows = decoded_rows(spark, CLF_CASES, "clf", None)
    first, second = rows[0], rows[1]
    assert first["_failures"] == []
    assert first["request_ts"] == dt.datetime(2024, 1, 1, 7, 0, 7)
    assert (first["identity"], first["auth_user"], first["referrer"], first["user_agent"]) == (
        None, "ann", None, None)
    assert second["_failures"] == []
    assert second["bytes_sent"] is None and second["referrer"] is None
    assert second["user_agent"] == 'agent \\"x\\"'
    assert [bool(r["_failures"]) for r in rows[2:6]] == [True, True, True, True]
    assert rows[6]["_failures"] == [] and rows[6]["request"] is None and rows[6]["status"] == 400


SYSLOG_CASES = [
    b"<34>Jan  1 00:00:07 host8 sshd[42]: login failed",
    b"Jan 12 10:15:00 host9 cron: tick",
    b"Jan 12 host9",
    b"<192>Jan 12 10:15:00 host9 cron: tick",
    b"Jan 12 10:15:00 host9 cron[x42]: tick",
    b"Jan 12 10:15:00 host9 cron: \n",
]


def test_syslog_literal_payloads(spark):
    rows = decoded_rows(spark, SYSLOG_CASES, "syslog", None)
    a, b = rows[0], rows[1]
    assert (a["priority"], a["log_time"], a["host"], a["program"], a["pid"], a["message"]) == (
        34, "Jan  1 00:00:07", "host8", "sshd", 42, "login failed")
    assert (b["priority"], b["pid"], b["program"], b["message"]) == (None, None, "cron", "tick")
    assert [bool(r["_failures"]) for r in rows[2:5]] == [True, True, True]
    assert rows[5]["_failures"] == [] and rows[5]["message"] == ""


def test_grok_named_pattern(spark):
    payloads = [b"click user=46 value=12.31", b"click user=x value=1",
                b"click user=99999999999999999999 value=1", b"view user=+7 value=.5\n",
                b"view  user=7 value=1", b"view user=7 value=1e3", b"view user=7 value=13."]
    rows = decoded_rows(spark, payloads, "grok", APP_EVENT_SCHEMA, pattern=APP_EVENT_PATTERN)
    assert (rows[0]["event_type"], rows[0]["user_id"], rows[0]["value"]) == ("click", 46, 12.31)
    assert rows[1]["_failures"][0]["reason"] == "no match"
    assert rows[2]["_failures"] == [{"field": "user_id", "reason": "type"}]
    assert (rows[3]["user_id"], rows[3]["value"]) == (7, 0.5)
    assert all(r["_failures"] for r in rows[4:])


AVRO_F7 = json.dumps({"type": "record", "name": "purchase", "fields": [
    {"name": "user", "type": "string"}, {"name": "item", "type": "string"},
    {"name": "count", "type": "int"}, {"name": "price", "type": "double"}]})
AVRO_F8 = json.dumps({"type": "record", "name": "etlSchemaBody",
                      "fields": [{"name": "body", "type": ["bytes", "null"]}]})
AVRO_NESTED = json.dumps({"type": "record", "name": "r", "fields": [
    {"name": "id", "type": "long"}, {"name": "tags", "type": {"type": "array", "items": "string"}},
    {"name": "props", "type": {"type": "map", "values": "int"}},
    {"name": "kind", "type": {"type": "enum", "name": "k", "symbols": ["A", "B"]}},
    {"name": "geo", "type": {"type": "record", "name": "g", "fields": [{"name": "ok", "type": "boolean"}]}}]})


def test_avro_literal_datums():
    reader = compile_reader(json.loads(AVRO_F7))
    value, err = decode_datum(reader, bytes.fromhex("06616e6e0670656e040000000000 00f83f".replace(" ", "")))
    assert err is None and value == {"user": "ann", "item": "pen", "count": 2, "price": 1.5}
    f8 = compile_reader(json.loads(AVRO_F8))
    assert decode_datum(f8, bytes.fromhex("00046869")) == ({"body": b"hi"}, None)
    assert decode_datum(f8, bytes.fromhex("02")) == ({"body": None}, None)
    nested = compile_reader(json.loads(AVRO_NESTED))
    value, err = decode_datum(nested, bytes.fromhex("8101040261026200020 26b8a01000201".replace(" ", "")))
    assert err is None
    assert value == {"id": -65, "tags": ["a", "b"], "props": [("k", 69)], "kind": "B", "geo": {"ok": True}}
    assert decode_datum(f8, bytes.fromhex("0004686969"))[1] == "trailing bytes"
    assert decode_datum(f8, bytes.fromhex("000468"))[1] == "truncated"
    assert decode_datum(f8, bytes.fromhex("04"))[1] == "union index"


def test_avro_on_spark(spark):
    payloads = [bytes.fromhex("06616e6e0670656e04000000000000f83f"), b"\x06an", b"", None]
    rows = decoded_rows(spark, payloads, "avro", AVRO_F7)
    assert (rows[0]["user"], rows[0]["count"], rows[0]["price"]) == ("ann", 2, 1.5)
    assert [r["_failures"][0]["reason"] for r in rows[1:]] == ["truncated", "empty", "null"]


def test_split_decoded_keeps_every_row(spark):
    df = envelope(spark, [p for p, _ in CSV_CASES])
    good, bad = split_decoded(parse_payload(df, "csv", F7))
    assert good.count() + bad.count() == len(CSV_CASES)
    assert bad.where(F.col("reason").isNull()).count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fmt,schema,options", [
    ("csv", PURCHASE_SCHEMA, {}), ("tsv", "a STRING, b BIGINT", {}), ("text", TEXT_SCHEMA, {}),
    ("binary", "body BINARY", {}), ("clf", None, {}), ("syslog", None, {}),
    ("grok", APP_EVENT_SCHEMA, {"pattern": APP_EVENT_PATTERN}),
])
def test_decode_plans_stay_in_the_jvm_without_shuffles(spark, fmt, schema, options):
    plan = _plan(decode_payload(envelope(spark, [b"x"]), fmt, schema, **options))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_avro_decodes_in_python_tasks_without_shuffle(spark):
    plan = _plan(decode_payload(envelope(spark, [b"x"]), "avro", READING_SCHEMA))
    assert "Exchange" not in plan and "MapInArrow" in plan.replace(" ", "")


def test_payloads_holding_the_group_separator_decode_exactly(spark):
    # The decoders join capture groups with U+0000; payloads holding it take
    # the per-group path and must decode the same.
    rows = decoded_rows(spark, [b"a\x00b,c,1,2.5", b"a\x00b,c,1"], "csv", F7)
    assert rows[0]["_failures"] == [] and rows[0]["user"] == "a\x00b"
    assert rows[1]["_failures"][0]["reason"] == "fields"
    grok = decoded_rows(spark, [b"c\x00 user=1 value=2", b"click user=1 value=2 \x00"], "grok",
                        APP_EVENT_SCHEMA, pattern=APP_EVENT_PATTERN)
    assert [bool(r["_failures"]) for r in grok] == [True, True]


def test_validate_payloads_and_lineage_operators(spark):
    from shardline.operators.decode import validate_payloads
    from shardline.streaming.ingest import ingest_lineage
    checked = validate_payloads(envelope(spark, [b"a,b,1,2.5", b"a,,x,2.5", None]), "csv", F7)
    assert [len(r.failures) for r in checked.orderBy("sequence_number").collect()] == [0, 2, 1]
    good = decode_payload(envelope(spark, [b"a,b,1,2.5", b"c,d,2,3.5"]), "csv", F7)
    rows = {r.field: (r.position, r.field_type, r.rows_read, r.non_null)
            for r in ingest_lineage(good, "purchases_ref", "purchases").collect()}
    assert rows == {"user": (1, "string", 2, 2), "item": (2, "string", 2, 2),
                    "count": (3, "int", 2, 2), "price": (4, "double", 2, 2)}


def test_one_parse_writes_good_rows_and_the_quarantine(spark):
    from shardline.plans.queries import write_with_quarantine
    parsed = parse_payload(envelope(spark, [p for p, _ in CSV_CASES]), "csv", F7)
    good = write_with_quarantine(spark, parsed, "split-test")
    assert good.columns == ["shard_id", "sequence_number", "user", "item", "count", "price"]
    assert good.count() == sum(isinstance(e, tuple) for _, e in CSV_CASES)


def test_normalized_names_refuse_collisions(spark):
    from shardline.operators.schema import normalize_field_names, normalize_schema
    assert normalize_schema("`user-name` STRING, `a-b` STRUCT<`c-d`: INT>").struct.simpleString() == \
        "struct<user_name:string,a_b:struct<c_d:int>>"
    for ddl in ["`user-name` STRING, user_name INT", "`User-Name` STRING, user_name INT"]:
        with pytest.raises(SchemaError):
            normalize_schema(ddl)
    df = spark.createDataFrame([(1, (2,))], "`a-b` INT, `s-t` STRUCT<`x-y`: INT>")
    out = normalize_field_names(df)
    assert out.columns == ["a_b", "s_t"] and out.schema["s_t"].dataType.names == ["x_y"]
    assert out.first().s_t.x_y == 2


def test_projection_rounds_the_written_digits_and_reports_breaking_rows(spark):
    from pyspark.sql import types as T
    from shardline.operators.decode.delimited import parse_csv
    from shardline.operators.schema import project_to_schema
    target = T.StructType([
        T.StructField("item", T.StringType(), False), T.StructField("user", T.StringType(), False),
        T.StructField("price", T.DecimalType(18, 2), False), T.StructField("count", T.LongType(), False),
        T.StructField("coupon", T.StringType(), True)])
    payloads = [b"u,a,1,2.675", b"u,a,2,2.665", b"u,a,3,1e20", b"u,a,4,-0.005"]
    parsed = parse_csv(envelope(spark, payloads), F7, keep_text=True)
    good = parsed.where(F.size("_failures") == 0).drop("_failures")
    rows = {r.sequence_number: r for r in
            project_to_schema(good, target, keep=["sequence_number"], text="_text").collect()}
    assert str(rows["1"].price) == "2.68" and str(rows["2"].price) == "2.67"
    assert rows["1"]["count"] == 1 and rows["1"]["coupon"] is None and rows["1"]["_reason"] is None
    assert rows["3"]._reason == "price: type"
    assert str(rows["4"].price) == "-0.01"


def test_csv_quotes_are_undone_once_per_field(spark):
    parsed = parse_payload(envelope(spark, [b'"a ""b""",c,1,2.5']), "csv", PURCHASE_SCHEMA)
    assert len(re.findall(r"(?<!_)replace\(", _plan(parsed))) == len(PURCHASE_SCHEMA)
    assert parsed.first().user == 'a "b"'


def test_only_rows_with_failures_are_filtered_by_an_interpreted_expression(spark):
    found = spark.range(4).select("id", field_failures([F.when(F.col("id") > 2, failure("id", "type"))]).alias("failures"))
    assert re.search(r"ELSE \S*filter\(", _plan(found))
    assert {r.id: len(r.failures) for r in found.collect()} == {0: 0, 1: 0, 2: 0, 3: 1}


def test_payloads_are_kept_for_malformed_records_only(spark):
    records = envelope(spark, [b"a,b,1,2.5", b"a,b,x1,2.5", None])
    parsed = parse_payload(records, "csv", PURCHASE_SCHEMA, keep=["sequence_number", "data"])
    kept = {r.sequence_number: r.data for r in without_decoded_payloads(parsed).collect()}
    assert kept == {"1": None, "2": b"a,b,x1,2.5", "3": None}
