"""Jobs over a folder of landed streams and control tables.

Every function takes a ``SparkSession`` and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that ingest
run real streaming queries into fresh folders under the session's shared
working folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardline.operators import configs, orders, reports
from shardline.operators import streams_audit as audit
from shardline.functions.columns import utc_day
from shardline.operators.decode import DEFAULT_SCHEMA, parse_payload
from shardline.operators.decode.base import reason_text, rejected, strict
from shardline.operators.decode.delimited import parse_csv
from shardline.operators.schema import normalize_schema
from shardline.operators.schema import project_to_schema as project_fields
from shardline.plans.streams import (
    PURCHASE_SCHEMA, STREAMS, TEXT_SCHEMA, UPLOAD_RAW_SCHEMA, distinct_records, ingested,
    landed, table_path,
)
from shardline.session import new_run_dir
from shardline.sources.file_spans import read_files_of, saved_file_spans
from shardline.sources.landed import (
    ENVELOPE_COLUMNS, TRIM_HORIZON, read_landed, redelivery_dedup, shard_parallel_scan,
    stream_scan,
)
from shardline.streaming.ingest import (
    IngestSpec, IngestTables, lineage_table, read_table, run_ingest, start_ingest, written_table,
)
from shardline.streaming.upsert import run_upsert, state_table

KEY = ["shard_id", "sequence_number"]

# Output columns of each stream's ingested table, beyond the record key.
INGEST_COLUMNS = {
    "purchases": ["arrival_ts", "user", "item", "count", "price"],
    "orders": ["arrival_ts", "op", "order_id", "customer", "status", "total", "updated_at",
               "priority"],
    "web-access": ["arrival_ts", ("partition_key", "server"), "remote_host", "identity",
                   "auth_user", "request_ts", "request", "status", "bytes_sent", "referrer",
                   "user_agent"],
    "host-logs": ["arrival_ts", "event_ts", "facility", "severity", "host", "program", "pid",
                  "message"],
    "app-events": ["arrival_ts", "event_type", "user_id", "value"],
    "device-telemetry": ["arrival_ts", "device_id", "reading_ts", "status", "temperature", "tags",
                         "counters", "location"],
    "raw-uploads": ["arrival_ts", ("partition_key", "uploader"), "body"],
}
LINEAGE_FIELDS = {
    "purchases": ["user", "item", "count", "price"],
    "orders": ["op", "order_id", "customer", "status", "total", "updated_at", "priority"],
    "web-access": ["remote_host", "identity", "auth_user", "request_ts", "request", "status",
                   "bytes_sent", "referrer", "user_agent"],
    "host-logs": ["event_ts", "facility", "severity", "host", "program", "pid", "message"],
    "app-events": ["event_type", "user_id", "value"],
    "device-telemetry": ["device_id", "reading_ts", "status", "temperature", "tags", "counters",
                         "location"],
    "raw-uploads": ["body"],
}


def ingest_columns(stream: str) -> list:
    """Columns of the stream's ingested table, with renames applied."""
    return [F.col(c[0]).alias(c[1]) if isinstance(c, tuple) else F.col(c)
            for c in INGEST_COLUMNS[stream]]


def _path(folder: str, stream: str) -> str:
    return table_path(folder, STREAMS[stream].table)


# ------------------------------------------------------------------ ingests


def stream_spec(stream: str, reference_name: str | None = None) -> IngestSpec:
    return IngestSpec(decoder=STREAMS[stream].decode, dedup=True, stream_name=stream,
                      reference_name=reference_name or stream.replace("-", "_"),
                      lineage_fields=LINEAGE_FIELDS[stream])


def ingest_stream(spark: SparkSession, folder: str, stream: str, *,
                  reference_name: str | None = None) -> IngestTables:
    """Stream every landed record of ``stream`` from the oldest one, drop
    redelivered copies, decode, quarantine malformed payloads with a reason,
    write the table exactly once and record lineage beside it."""
    tables = IngestTables(new_run_dir(spark, f"ingest-{stream}"))
    source = stream_scan(spark, _path(folder, stream), start=TRIM_HORIZON)
    return run_ingest(source, stream_spec(stream, reference_name), tables)


def run_ingests(spark: SparkSession, folder: str, streams: list[str]) -> dict[str, IngestTables]:
    """Ingest several streams side by side, one streaming query each."""
    running = {}
    for stream in streams:
        tables = IngestTables(new_run_dir(spark, f"ingest-{stream}"))
        source = stream_scan(spark, _path(folder, stream), start=TRIM_HORIZON)
        running[stream] = (tables, start_ingest(source, stream_spec(stream), tables))
    for _, query in running.values():
        query.awaitTermination()
    return {stream: tables for stream, (tables, _) in running.items()}


def ingest_streams(spark: SparkSession, folder: str, streams: list[str]) -> dict[str, DataFrame]:
    """The tables that ingests of several streams write."""
    return {stream: written_table(spark, tables, stream_spec(stream)).select(*KEY, *ingest_columns(stream))
            for stream, tables in run_ingests(spark, folder, streams).items()}


def _ingested_table(spark: SparkSession, folder: str, stream: str, **kwargs) -> DataFrame:
    tables = ingest_stream(spark, folder, stream, **kwargs)
    return written_table(spark, tables, stream_spec(stream)).select(*KEY, *ingest_columns(stream))


def purchase_stream_ingest(spark, folder):
    return _ingested_table(spark, folder, "purchases")


def order_stream_ingest(spark, folder):
    return _ingested_table(spark, folder, "orders")


def access_log_ingest(spark, folder):
    return _ingested_table(spark, folder, "web-access")


def syslog_ingest(spark, folder):
    return _ingested_table(spark, folder, "host-logs")


def applog_ingest(spark, folder):
    return _ingested_table(spark, folder, "app-events")


def telemetry_ingest(spark, folder):
    return _ingested_table(spark, folder, "device-telemetry")


def upload_text_ingest(spark, folder):
    return _ingested_table(spark, folder, "raw-uploads")


def upload_raw_ingest(spark, folder):
    """Every distinct upload as raw bytes under the default one-field schema."""
    tables = IngestTables(new_run_dir(spark, "ingest-raw-uploads"))
    source = stream_scan(spark, _path(folder, "raw-uploads"), start=TRIM_HORIZON)
    spec = IngestSpec(decoder=lambda df, keep: parse_payload(df, "", UPLOAD_RAW_SCHEMA, keep=keep),
                      stream_name="raw-uploads", reference_name="raw_uploads",
                      lineage_fields=["body"])
    run_ingest(source, spec, tables)
    return written_table(spark, tables, spec).select(*KEY, "arrival_ts", "body")


def ingest_lineage(spark, folder):
    """Lineage of the order event ingest: one row per declared field."""
    tables = ingest_stream(spark, folder, "orders", reference_name="orders_events")
    return lineage_table(spark, tables).select(
        "reference_name", "operation", "stream", "field", "position", "field_type",
        "rows_read", "non_null")


def ingest_to_table(spark, folder):
    """Read, decode, transform (purchases of ten units or more) and write as
    one restartable job; a second run on the same checkpoint adds nothing.
    Redelivered copies are kept, each written once."""
    tables = IngestTables(new_run_dir(spark, "ingest-to-table"))
    spec = IngestSpec(decoder=STREAMS["purchases"].decode, dedup=False,
                      transform=lambda df: df.where(F.col("count") >= 10),
                      stream_name="purchases")
    for _ in range(2):
        run_ingest(stream_scan(spark, _path(folder, "purchases"), start=TRIM_HORIZON), spec, tables)
    return written_table(spark, tables, spec).select(*KEY, "user", "item", "count", "price")


def stream_scan_query(spark, folder):
    """All landed purchase records, streamed from the oldest to a table."""
    out = new_run_dir(spark, "stream-scan")
    q = (stream_scan(spark, _path(folder, "purchases"), start=TRIM_HORIZON)
         .writeStream.format("parquet").option("checkpointLocation", f"{out}/checkpoint")
         .trigger(availableNow=True).start(f"{out}/table"))
    q.awaitTermination()
    return read_landed(spark, f"{out}/table")


def quarantine_bad_payloads(spark, folder):
    """Every malformed distinct record of the seven streams, in one table."""
    out = new_run_dir(spark, "quarantine")
    parts = []
    for name, s in STREAMS.items():
        bad = rejected(s.parse(landed(spark, folder, name), ENVELOPE_COLUMNS)).dropDuplicates(KEY)
        parts.append(bad.select(F.lit(name).alias("stream_name"), *KEY, "arrival_ts", "data", "reason"))
    table = parts[0]
    for p in parts[1:]:
        table = table.unionByName(p)
    table.write.partitionBy("stream_name").parquet(out)
    return spark.read.parquet(out).select("stream_name", *KEY, "arrival_ts", "data")


def watermarked_window_counts(spark, folder):
    """Requests per five-minute window and status, as a stream with a
    ten-minute watermark; redelivered copies count once and windows are
    final when written."""
    out = new_run_dir(spark, "watermarked-windows")
    stream = stream_scan(spark, _path(folder, "web-access"), start=TRIM_HORIZON)
    requests = strict(STREAMS["web-access"].decode(stream, ["shard_id", "sequence_number"]))
    counts = reports.watermarked_window_counts(requests, dedup_keys=KEY)
    q = (counts.writeStream.outputMode("append").format("parquet")
         .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True)
         .start(f"{out}/table"))
    q.awaitTermination()
    schema = T.StructType([T.StructField("window_start", T.TimestampType()),
                           T.StructField("window_end", T.TimestampType()),
                           T.StructField("status", T.IntegerType()),
                           T.StructField("requests", T.LongType()),
                           T.StructField("bytes", T.LongType())])
    return read_table(spark, f"{out}/table", schema)


def resume_from_saved_positions(spark, folder):
    """What one application has yet to read; files that it is done with are not opened."""
    path, app = _path(folder, "purchases"), ("fraud-scorer", "purchases")
    saves = spark.read.parquet(table_path(folder, "app_checkpoints"))
    spans = saved_file_spans(spark, path, new_run_dir(spark, "file-spans"))
    records = read_files_of(spark, path, audit.spans_beyond(spans, saves, *app))
    return audit.resume_from_saved_positions(records, saves, *app)


# ------------------------------------------------------------------ decode


def write_with_quarantine(spark: SparkSession, parsed: DataFrame, name: str,
                          reason: Column | None = None) -> DataFrame:
    """Write one parse to a table partitioned by outcome, in a single pass:
    well-formed rows under ``outcome=good`` and the rest, with a reason,
    under ``outcome=quarantined``.  Returns the good rows read back (the
    quarantine is the other partition of the same folder)."""
    out = new_run_dir(spark, name)
    if reason is None:
        reason = reason_text(F.col("_failures"))
    data = parsed.withColumn("reason", reason).drop("_failures", "_reason")
    columns = [c for c in data.columns if c != "reason"]
    (data.withColumn("outcome", F.when(F.col("reason").isNull(), "good").otherwise("quarantined"))
     .write.partitionBy("outcome").parquet(out))
    schema = T.StructType(data.schema.fields + [T.StructField("outcome", T.StringType())])
    return (spark.read.schema(schema).parquet(out).where(F.col("outcome") == "good")
            .select(*columns))


def _decode_query(spark, folder, stream: str, name: str, parse=None) -> DataFrame:
    parse = parse or STREAMS[stream].parse
    return write_with_quarantine(spark, parse(landed(spark, folder, stream), KEY), name)


def decode_csv(spark, folder):
    return _decode_query(spark, folder, "purchases", "decode-csv",
                         lambda df, keep: parse_payload(df, "csv", PURCHASE_SCHEMA, keep=keep))


def decode_tsv(spark, folder):
    return _decode_query(spark, folder, "orders", "decode-tsv")


def decode_clf(spark, folder):
    return _decode_query(spark, folder, "web-access", "decode-clf")


def decode_syslog(spark, folder):
    return _decode_query(spark, folder, "host-logs", "decode-syslog")


def decode_grok(spark, folder):
    return _decode_query(spark, folder, "app-events", "decode-grok")


def decode_avro(spark, folder):
    return _decode_query(spark, folder, "device-telemetry", "decode-avro")


def decode_text(spark, folder):
    return _decode_query(spark, folder, "raw-uploads", "decode-text",
                         lambda df, keep: parse_payload(df, "text", TEXT_SCHEMA, keep=keep))


BLOB_JSON = '{"type": "record", "name": "blob", "fields": [{"name": "body", "type": "bytes"}]}'
PAYLOAD_JSON = ('{"type": "record", "name": "x", '
                '"fields": [{"name": "payload", "type": ["null", "bytes"]}]}')


def decode_binary(spark, folder):
    return _decode_query(spark, folder, "raw-uploads", "decode-binary",
                         lambda df, keep: parse_payload(df, "binary", BLOB_JSON, keep=keep))


def decode_raw(spark, folder):
    return strict(parse_payload(landed(spark, folder, "raw-uploads"), None, PAYLOAD_JSON))


def decode_payload(spark, folder):
    """Format given as an empty string: raw bytes under the default schema."""
    return strict(parse_payload(landed(spark, folder, "raw-uploads"), "", DEFAULT_SCHEMA))


def validate_payloads(spark, folder):
    parsed = parse_csv(landed(spark, folder, "purchases"), PURCHASE_SCHEMA)
    return parsed.select(*KEY, F.col("_failures").alias("failures"))


def failure_reason_summary(spark, folder):
    """Daily purchase payload failures by field and reason."""
    parsed = parse_csv(landed(spark, folder, "purchases"), PURCHASE_SCHEMA,
                       keep=KEY + ["arrival_ts"])
    entries = F.transform(F.array_distinct("_failures"), lambda e: F.struct(
        e.alias("e"), F.size(F.filter("_failures", lambda x: x == e)).alias("n")))
    rows = parsed.where(F.size("_failures") > 0).select(
        utc_day("arrival_ts").alias("day"), F.explode(entries).alias("x"))
    return rows.groupBy("day", F.col("x.e.field").alias("field"), F.col("x.e.reason").alias("reason")).agg(
        F.sum("x.n").cast("bigint").alias("failures"), F.count(F.lit(1)).alias("rows_affected"))


PROJECT_TARGET = T.StructType([
    T.StructField("item", T.StringType(), False),
    T.StructField("user", T.StringType(), False),
    T.StructField("price", T.DecimalType(18, 2), False),
    T.StructField("count", T.LongType(), False),
    T.StructField("coupon", T.StringType(), True),
])


def project_to_schema(spark, folder):
    """Decoded purchases copied by name into the target schema; rows that
    break it go to the quarantine partition of the written table."""
    good = strict(parse_csv(landed(spark, folder, "purchases"), PURCHASE_SCHEMA, keep_text=True))
    projected = project_fields(good, PROJECT_TARGET, keep=KEY, text="_text")
    return write_with_quarantine(spark, projected, "project-to-schema", reason=F.col("_reason"))


HYPHENATED_PURCHASE = (
    '{"type": "record", "name": "purchase", "fields": ['
    '{"name": "user-name", "type": "string"}, {"name": "item", "type": "string"}, '
    '{"name": "count", "type": "int"}, {"name": "unit-price", "type": "double"}]}')


def normalize_field_names(spark, folder):
    schema = normalize_schema(HYPHENATED_PURCHASE)
    return strict(parse_csv(landed(spark, folder, "purchases"), schema))


# ------------------------------------------------------------------ scans


def shard_parallel_scan_query(spark, folder):
    return shard_parallel_scan(landed(spark, folder, "purchases"))


def redelivery_dedup_query(spark, folder):
    return redelivery_dedup(landed(spark, folder, "purchases"))


# ------------------------------------------------------------------ reports


def purchase_revenue_by_item(spark, folder):
    return reports.purchase_revenue_by_item(purchase_stream_ingest(spark, folder))


def purchase_units_by_user_day(spark, folder):
    return reports.purchase_units_by_user_day(ingested(spark, folder, "purchases"))


def purchase_distinct_users_per_item_approx(spark, folder):
    return reports.distinct_users_per_item_approx(ingested(spark, folder, "purchases"))


def click_to_purchase_attribution(spark, folder):
    """Both streams are ingested as streams; the join runs on what they wrote."""
    tables = ingest_streams(spark, folder, ["purchases", "app-events"])
    purchases = tables["purchases"]
    clicks = tables["app-events"].where(F.col("event_type") == "click")
    return reports.click_to_purchase_attribution(purchases, clicks)


def _order_events(spark, folder):
    return ingested(spark, folder, "orders")


def order_state_upsert(spark, folder):
    """Stream the order events into a current-state table keyed by order_id
    (inserts and updates upsert, deletes are kept as tombstones), then read
    the live orders back."""
    tables = IngestTables(new_run_dir(spark, "order-state"))
    source = stream_scan(spark, _path(folder, "orders"), start=TRIM_HORIZON)
    run_upsert(source, STREAMS["orders"].decode, tables, key="order_id",
               order=orders.event_order, columns=orders.EVENT_COLUMNS, stream_name="orders")
    return orders.live_orders(state_table(spark, tables, STREAMS["orders"].decode, orders.EVENT_COLUMNS,
                                          key="order_id", order=orders.event_order))


def order_event_compaction(spark, folder):
    out = new_run_dir(spark, "order-changelog")
    orders.order_event_compaction(_order_events(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def order_late_updates(spark, folder):
    return orders.order_late_updates(_order_events(spark, folder))


def order_status_daily_counts(spark, folder):
    return orders.order_status_daily_counts(_order_events(spark, folder), "2024-03-01", "2024-03-30")


def customer_order_totals(spark, folder):
    return orders.customer_order_totals(orders.order_state_upsert(_order_events(spark, folder)))


def _access(spark, folder):
    return ingested(spark, folder, "web-access")


def access_status_by_window(spark, folder):
    return reports.access_status_by_window(_access(spark, folder))


def access_sessions(spark, folder):
    return reports.access_sessions(_access(spark, folder))


def access_top_paths_daily(spark, folder):
    return reports.access_top_paths_daily(_access(spark, folder))


def access_error_rate_hourly(spark, folder):
    return reports.access_error_rate_hourly(_access(spark, folder))


def access_bytes_percentiles_approx(spark, folder):
    return reports.access_bytes_percentiles_approx(_access(spark, folder))


def _syslog(spark, folder):
    return ingested(spark, folder, "host-logs")


def ssh_failed_logins_by_source(spark, folder):
    return reports.ssh_failed_logins_by_source(_syslog(spark, folder))


def syslog_severity_daily(spark, folder):
    return reports.syslog_severity_daily(_syslog(spark, folder))


def log_template_mining(spark, folder):
    return reports.log_template_mining(_syslog(spark, folder))


def applog_value_stats_by_type(spark, folder):
    return reports.applog_value_stats_by_type(ingested(spark, folder, "app-events"))


def _telemetry(spark, folder):
    return ingested(spark, folder, "device-telemetry")


DEVICE_STATE_COLUMNS = ["device_id", "reading_ts", "arrival_ts", "shard_id", "sequence_number",
                        "status", "temperature", "tags", "location"]


def telemetry_latest_state(spark, folder):
    """Stream the readings into a device state table keyed by device_id; a
    late reading never replaces a newer one."""
    tables = IngestTables(new_run_dir(spark, "device-state"))
    source = stream_scan(spark, _path(folder, "device-telemetry"), start=TRIM_HORIZON)
    run_upsert(source, STREAMS["device-telemetry"].decode, tables, key="device_id",
               order=reports.reading_order, columns=DEVICE_STATE_COLUMNS,
               stream_name="device-telemetry")
    state = state_table(spark, tables, STREAMS["device-telemetry"].decode, DEVICE_STATE_COLUMNS,
                        key="device_id", order=reports.reading_order)
    return state.select(
        "device_id", "reading_ts", "status", "temperature", "tags", "location", "sequence_number")


def telemetry_hourly_rollup(spark, folder):
    return reports.telemetry_hourly_rollup(_telemetry(spark, folder))


def telemetry_anomalies(spark, folder):
    return reports.telemetry_anomalies(_telemetry(spark, folder))


def telemetry_offline_gaps(spark, folder):
    return reports.telemetry_offline_gaps(_telemetry(spark, folder))


def telemetry_tag_counts(spark, folder):
    return reports.telemetry_tag_counts(_telemetry(spark, folder))


def payload_format_sniffing(spark, folder):
    return reports.payload_format_sniffing(landed(spark, folder, "raw-uploads")).distinct()


def duplicate_upload_groups(spark, folder):
    return reports.duplicate_upload_groups(reports.payload_digests(landed(spark, folder, "raw-uploads")).distinct())


def upload_text_profile(spark, folder):
    uploads = STREAMS["raw-uploads"].decode(landed(spark, folder, "raw-uploads"), KEY)
    return reports.upload_text_profile(strict(uploads)).distinct()


# ------------------------------------------------------------------ stream audits


def _all_streams(spark, folder, distinct: bool) -> DataFrame:
    """The records of every stream, with the size of their payloads."""
    read = lambda name: audit.measured(landed(spark, folder, name))
    return audit.tag_streams({name: read(name).distinct() if distinct else read(name) for name in STREAMS})


def payload_size_profile(spark, folder):
    return audit.payload_size_profile(_all_streams(spark, folder, distinct=False))


def late_arrival_profile(spark, folder):
    parts = {
        "orders": ingested(spark, folder, "orders").select("arrival_ts", F.col("updated_at").alias("event_ts")),
        "web-access": _access(spark, folder).select("arrival_ts", F.col("request_ts").alias("event_ts")),
        "host-logs": _syslog(spark, folder).select("arrival_ts", "event_ts"),
        "device-telemetry": _telemetry(spark, folder).select(
            "arrival_ts", F.col("reading_ts").alias("event_ts")),
    }
    return audit.late_arrival_profile(audit.tag_streams(parts))


def hot_partition_keys(spark, folder):
    return audit.hot_partition_keys(_all_streams(spark, folder, distinct=True))


def shard_minute_traffic(spark, folder):
    return audit.shard_minute_traffic(audit.measured(landed(spark, folder, "purchases")).distinct())


def shard_peak_second(spark, folder):
    return audit.shard_peak_second(_all_streams(spark, folder, distinct=True))


def distinct_partition_keys_approx(spark, folder):
    return audit.distinct_partition_keys_approx(_all_streams(spark, folder, distinct=False))


def heavy_hitter_keys_approx(spark, folder):
    return audit.heavy_hitter_keys(distinct_records(spark, folder, "purchases"))


def producer_retry_duplicates(spark, folder):
    return audit.producer_retry_duplicates(audit.digested(landed(spark, folder, "purchases")).distinct())


def _shards(spark, folder):
    return spark.read.parquet(table_path(folder, "stream_shards"))


def shard_ancestry_closure(spark, folder):
    return audit.shard_ancestry_closure(_shards(spark, folder))


def shard_routing_audit(spark, folder):
    return audit.shard_routing_audit(_all_streams(spark, folder, distinct=True), _shards(spark, folder))


def _saves(spark, folder):
    return spark.read.parquet(table_path(folder, "app_checkpoints"))


def latest_checkpoint_per_lease(spark, folder):
    return audit.latest_checkpoint_per_lease(_saves(spark, folder))


def checkpoint_regressions(spark, folder):
    return audit.checkpoint_regressions(_saves(spark, folder))


def consumer_lag_by_app(spark, folder):
    return audit.consumer_lag_by_app(_all_streams(spark, folder, distinct=True), _saves(spark, folder))


# ------------------------------------------------------------------ settings


def _configs(spark, folder):
    return spark.read.parquet(table_path(folder, "source_configs"))


def validate_source_configs(spark, folder):
    return configs.validate_source_configs(_configs(spark, folder))


def validate_run_settings(spark, folder):
    return configs.validate_run_settings(_configs(spark, folder))


def parse_source_schemas(spark, folder):
    return configs.parse_source_schemas(_configs(spark, folder))


def inline_credential_configs(spark, folder):
    return configs.inline_credential_configs(_configs(spark, folder))


def config_driven_ingest(spark, folder):
    """Run the ingest each stored configuration describes; one summary row
    per configuration."""
    from shardline.plans.config_ingest import config_driven_ingest as run
    return run(spark, folder, _configs(spark, folder))


def telemetry_anomaly_model(spark, folder):
    """Train the device behaviour model on the ingested readings, write it,
    and score every reading against it."""
    from shardline.operators.telemetry_model import score_readings, train_anomaly_model
    readings = _telemetry(spark, folder)
    out = new_run_dir(spark, "telemetry-model")
    train_anomaly_model(readings).write.parquet(out)
    return score_readings(readings, spark.read.parquet(out))
