"""Jobs for running streams in production: limits, lag, completeness, replay and history.

Like all jobs, each takes a ``SparkSession`` and the folder holding the tables.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardline.functions.columns import utc_day
from shardline.operators import logins, meters, order_history, shopping, stream_health
from shardline.operators import streams_audit as audit
from shardline.operators.decode import parse_payload
from shardline.operators.decode.base import reason_text
from shardline.operators.decode.line_breaks import CLF_FIELDS, SYSLOG_FIELDS, broken_lines, grok_fields
from shardline.operators.evolution import upgrade_schema
from shardline.plans.queries import KEY, ingest_columns, ingest_stream, run_ingests, stream_spec, write_with_quarantine
from shardline.plans.streams import (
    APP_EVENT_PATTERN, APP_EVENT_SCHEMA, READING_SCHEMA, STREAMS, UPGRADED_READING_SCHEMA, distinct_records, ingested, landed, table_path,
)
from shardline.session import new_run_dir
from shardline.sources.landed import RECORD_KEY, read_landed
from shardline.streaming.ingest import BATCH, written_table
from shardline.streaming.maintenance import quarantined, replay_quarantine

#: Purchases as producers may also write them: without an item, and with any whole count.
RELAXED_PURCHASE_SCHEMA = T.StructType([
    T.StructField("user", T.StringType(), False),
    T.StructField("item", T.StringType(), True),
    T.StructField("count", T.LongType(), False),
    T.StructField("price", T.DoubleType(), False),
])


def app_conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Users who viewed, then added to the cart, then bought, by the day of their first view."""
    return shopping.app_conversion_funnel(ingested(spark, folder, "app-events"))


def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of items that a user buys on one day, with their lift."""
    out = new_run_dir(spark, "baskets")
    shopping.daily_baskets(ingested(spark, folder, "purchases")).write.parquet(out)
    return shopping.items_bought_together(spark.read.parquet(out))


def order_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the order events, write the history table and read it back."""
    tables = ingest_stream(spark, folder, "orders")
    target = f"{tables.root}/history"
    events = written_table(spark, tables, stream_spec("orders"))
    order_history.update_order_history(spark, events, target)
    return order_history.read_order_history(spark, target)


def _measured_streams(spark: SparkSession, folder: str, extra: dict[str, str] | None = None) -> DataFrame:
    """Distinct records of every stream and of ``extra`` ones (name to table), with the size of their payloads."""
    tables = {name: s.table for name, s in STREAMS.items()} | (extra or {})
    read = lambda table: audit.measured(read_landed(spark, table_path(folder, table))).distinct()
    return audit.tag_streams({name: read(table) for name, table in tables.items()})


def shard_throughput_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic of every shard and minute against what a shard takes per second."""
    return stream_health.shard_throughput_limits(_measured_streams(spark, folder, {"meter-readings": "meter_records"}))


def consumer_lag_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Records left unread at each checkpoint save of every consumer."""
    saves = spark.read.parquet(table_path(folder, "app_checkpoints"))
    return stream_health.consumer_lag_trend(_measured_streams(spark, folder), saves)


def ingest_completeness_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every stream, then look for records that were lost or written twice."""
    key = [*KEY, "arrival_ts"]
    tables = run_ingests(spark, folder, list(STREAMS))
    written = {name: written_table(spark, t, stream_spec(name)).select(*key) for name, t in tables.items()}
    aside = {name: quarantined(spark, t).select(*key) for name, t in tables.items()}
    received = {name: landed(spark, folder, name).select(*key) for name in STREAMS}
    return stream_health.ingest_completeness_audit(*map(audit.tag_streams, (received, written, aside)))


def ingest_replay_from_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the purchases, then replay the quarantine under the relaxed schema."""
    tables = ingest_stream(spark, folder, "purchases")

    def decoder(df: DataFrame, keep: list) -> DataFrame:
        return parse_payload(df, "csv", RELAXED_PURCHASE_SCHEMA, keep=keep)

    replay_quarantine(spark, tables, decoder)
    rows = written_table(spark, tables, replace(stream_spec("purchases"), decoder=decoder), widened=True)
    return rows.select(*KEY, *ingest_columns("purchases"), (F.col(BATCH) < 0).alias("replayed"))


def telemetry_schema_upgrade(spark: SparkSession, folder: str) -> DataFrame:
    """Device readings in the newer schema, whatever schema their producers still use; malformed ones are set aside."""
    parsed = STREAMS["device-telemetry"].parse(distinct_records(spark, folder, "device-telemetry"), KEY)
    parsed = parsed.withColumn("_reason", reason_text(F.col("_failures")))
    upgraded = upgrade_schema(parsed, READING_SCHEMA, UPGRADED_READING_SCHEMA, keep=[*KEY, "_reason"])
    return write_with_quarantine(spark, upgraded, "telemetry-upgrade", reason=F.col("_reason"))


def log_failure_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The field at which each malformed web, host or application log line breaks."""
    formats = {"web-access": CLF_FIELDS, "host-logs": SYSLOG_FIELDS, "app-events": grok_fields(APP_EVENT_PATTERN, APP_EVENT_SCHEMA)}
    broken = {name: broken_lines(landed(spark, folder, name), fields).distinct() for name, fields in formats.items()}
    return audit.tag_streams(broken).select("stream_name", *KEY, "reason", "field")


def ssh_logins_after_failures(spark: SparkSession, folder: str) -> DataFrame:
    """SSH logins that follow failed attempts from the same address."""
    return logins.logins_after_failures(ingested(spark, folder, "host-logs"))


def meter_daily_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Energy per meter and day; malformed lines and payloads are set aside, producer retries left out."""
    records = read_landed(spark, table_path(folder, "meter_records")).dropDuplicates(RECORD_KEY)
    once = records.join(audit.producer_retry_duplicates(records).select(*KEY), KEY, "left_anti")
    readings = write_with_quarantine(spark, meters.meter_readings(once), "meter-readings", reason=F.col("_reason"))
    return meters.daily_consumption(readings.withColumn("day", utc_day("arrival_ts")))


def shard_split_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Where to split each open shard so that both halves take about the same traffic."""
    return stream_health.shard_split_plan(_measured_streams(spark, folder), spark.read.parquet(table_path(folder, "stream_shards")))
