"""The landed streams this library ingests, and how each is decoded.

Each stream has a declared format and schema and, for some, extra checks
and derived columns applied after decoding (order events need a known op
and a UTC update time; system log lines get a full event time).  The same
decoder serves the streaming ingest (per micro-batch) and batch reports, so
a report over "the ingested rows" and the written table cannot disagree.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardline.functions.columns import utc_day
from shardline.operators.decode import parse_payload
from shardline.operators.decode.base import failure, field_failures, strict
from shardline.sources.landed import RECORD_KEY, read_landed

PURCHASE_SCHEMA = T.StructType([
    T.StructField("user", T.StringType(), False),
    T.StructField("item", T.StringType(), False),
    T.StructField("count", T.IntegerType(), False),
    T.StructField("price", T.DoubleType(), False),
])
ORDER_EVENT_SCHEMA = T.StructType([
    T.StructField("op", T.StringType(), False),
    T.StructField("order_id", T.LongType(), False),
    T.StructField("customer", T.StringType(), True),
    T.StructField("status", T.StringType(), False),
    T.StructField("total", T.DoubleType(), True),
    T.StructField("updated_at", T.StringType(), False),
    T.StructField("priority", T.StringType(), True),
])
APP_EVENT_SCHEMA = T.StructType([
    T.StructField("event_type", T.StringType(), False),
    T.StructField("user_id", T.LongType(), False),
    T.StructField("value", T.DoubleType(), False),
])
APP_EVENT_PATTERN = "%{WORD:event_type} user=%{INT:user_id} value=%{NUMBER:value}"

# Record JSON of a telemetry reading, as the device producers write it.
READING_SCHEMA = (
    '{"type": "record", "name": "reading", "fields": ['
    '{"name": "device_id", "type": "long"}, '
    '{"name": "reading_ts", "type": {"type": "long", "logicalType": "timestamp-micros"}}, '
    '{"name": "status", "type": {"type": "enum", "name": "state", "symbols": ["OK", "WARN", "FAIL"]}}, '
    '{"name": "temperature", "type": ["null", "double"]}, '
    '{"name": "tags", "type": {"type": "array", "items": "string"}}, '
    '{"name": "counters", "type": {"type": "map", "values": "long"}}, '
    '{"name": "location", "type": ["null", {"type": "record", "name": "geo", "fields": '
    '[{"name": "lat", "type": "double"}, {"name": "lon", "type": "double"}]}]}]}'
)
# The reading as newer consumers want it.
UPGRADED_READING_SCHEMA = """{"type": "record", "name": "reading", "fields": [
    {"name": "location", "type": ["null", {"type": "record", "name": "geo", "fields": [
        {"name": "lon", "type": "double"},
        {"name": "lat", "type": "double"},
        {"name": "altitude", "type": ["null", "double"], "default": null}]}]},
    {"name": "counters", "type": {"type": "map", "values": "double"}},
    {"name": "device", "aliases": ["device_id"], "type": "long"},
    {"name": "status", "type": {"type": "enum", "name": "state", "symbols": ["UNKNOWN", "OK", "FAIL"], "default": "UNKNOWN"}},
    {"name": "temperature", "type": ["null", "double"]},
    {"name": "site", "type": "string", "default": "none"},
    {"name": "reading_ts", "type": {"type": "long", "logicalType": "timestamp-micros"}}]}"""
TEXT_SCHEMA = T.StructType([T.StructField("body", T.StringType(), False)])
UPLOAD_RAW_SCHEMA = ('{"type": "record", "name": "etlSchemaBody", '
                     '"fields": [{"name": "body", "type": ["bytes", "null"]}]}')

ORDER_OPS = ("I", "U", "D")
UPDATED_AT_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"


def _add_failures(parsed: DataFrame, extra: list[Column]) -> Column:
    """Append checks that apply only to rows that decoded cleanly."""
    return F.when(F.size("_failures") > 0, F.col("_failures")).otherwise(field_failures(extra))


def utc_text_timestamp(text: Column, pattern: str) -> Column:
    """Parse a UTC wall-clock text, whatever the session time zone."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))


def decode_order_events(df: DataFrame, keep: list[str]) -> DataFrame:
    """Tab-separated order events with a known op and a UTC update time."""
    parsed = parse_payload(df, "tsv", ORDER_EVENT_SCHEMA, keep=keep)
    ts = F.when(F.col("updated_at").rlike(UPDATED_AT_TEXT),
                utc_text_timestamp(F.col("updated_at"), "yyyy-MM-dd HH:mm:ss.SSS"))
    checked = parsed.withColumn("_ts", ts).withColumn("_failures", _add_failures(parsed, [
        F.when(~F.col("op").isin(*ORDER_OPS), failure("op", "value")),
        F.when(F.col("_ts").isNull(), failure("updated_at", "type")),
    ]))
    return checked.withColumn("updated_at", F.col("_ts")).drop("_ts")


def syslog_event_time(log_time: Column, arrival: Column) -> Column:
    """The log time read as UTC in the arrival's year, or the year before
    when that would put it more than a day after arrival (lines written
    just before a new year).  Null for a date that does not exist."""
    text = F.regexp_replace(log_time, " +", " ")
    year = F.year(utc_day(arrival))

    def at(y):
        return utc_text_timestamp(F.concat(y.cast("string"), F.lit(" "), text), "yyyy MMM d HH:mm:ss")
    this_year = at(year)
    too_late = this_year > arrival + F.expr("INTERVAL 1 DAY")
    return F.when(this_year.isNull(), F.lit(None)).when(too_late, at(year - 1)).otherwise(this_year)


def decode_syslog_events(df: DataFrame, keep: list[str]) -> DataFrame:
    """System log lines with event time, facility and severity."""
    if "arrival_ts" not in keep:
        keep = keep + ["arrival_ts"]
    parsed = parse_payload(df, "syslog", None, keep=keep)
    ts = syslog_event_time(F.col("log_time"), F.col("arrival_ts"))
    checked = parsed.withColumn("event_ts", ts)
    checked = checked.withColumn("_failures", _add_failures(checked, [
        F.when(F.col("event_ts").isNull(), failure("log_time", "no such date"))]))
    return checked.select(
        *keep, "event_ts",
        F.floor(F.col("priority") / 8).cast("int").alias("facility"),
        (F.col("priority") % 8).cast("int").alias("severity"),
        "host", "program", "pid", "message", "log_time", "priority", "_failures")


@dataclass(frozen=True)
class Stream:
    """A landed stream: its name, table, format and decoders.

    ``parse`` judges payloads by the format alone; ``decode`` is what the
    stream's ingest applies (the format plus any stream-specific checks and
    derived columns).
    """

    name: str
    table: str
    format: str | None
    parse: Callable[[DataFrame, list], DataFrame]
    decode: Callable[[DataFrame, list], DataFrame]


def _fmt(fmt, schema, **options):
    return lambda df, keep: parse_payload(df, fmt, schema, keep=keep, **options)


_CSV = _fmt("csv", PURCHASE_SCHEMA)
_CLF = _fmt("clf", None)
_GROK = _fmt("grok", APP_EVENT_SCHEMA, pattern=APP_EVENT_PATTERN)
_AVRO = _fmt("avro", READING_SCHEMA)
_TEXT = _fmt("text", TEXT_SCHEMA)

STREAMS = {
    "purchases": Stream("purchases", "purchase_records", "csv", _CSV, _CSV),
    "orders": Stream("orders", "order_records", "tsv", _fmt("tsv", ORDER_EVENT_SCHEMA),
                     decode_order_events),
    "web-access": Stream("web-access", "access_records", "clf", _CLF, _CLF),
    "host-logs": Stream("host-logs", "syslog_records", "syslog", _fmt("syslog", None),
                        decode_syslog_events),
    "app-events": Stream("app-events", "applog_records", "grok", _GROK, _GROK),
    "device-telemetry": Stream("device-telemetry", "telemetry_records", "avro", _AVRO, _AVRO),
    "raw-uploads": Stream("raw-uploads", "upload_records", "text", _TEXT, _TEXT),
}


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def landed(spark: SparkSession, folder: str, stream: str) -> DataFrame:
    """All landed records of a stream, by stream name."""
    return read_landed(spark, table_path(folder, STREAMS[stream].table))


def distinct_records(spark: SparkSession, folder: str, stream: str) -> DataFrame:
    return landed(spark, folder, stream).dropDuplicates(RECORD_KEY)


# Envelope columns the reports use besides the decoded fields (not the payload).
REPORT_KEEP = ["sequence_number", "partition_key", "arrival_ts", "shard_id"]


def ingested(spark: SparkSession, folder: str, stream: str,
             keep: list[str] | None = None) -> DataFrame:
    """The rows an ingest of the stream writes: distinct, well-formed records.

    Copies are dropped after decoding, so only the fields that a report uses
    are shuffled, not the payloads.
    """
    keep = list(keep or REPORT_KEEP)
    return strict(STREAMS[stream].decode(landed(spark, folder, stream), keep)).dropDuplicates(RECORD_KEY)
