"""Run the ingests that stored source configurations describe.

Each configuration names a stream, a start position, a format and a
schema.  Configurations are first checked as data (``validate_source_configs``
and ``validate_run_settings``); the valid ones become ingest definitions.
Configurations with the same stream, start, format and schema describe the
same ingest, so each distinct definition runs once, as a streaming query with
its own checkpoint (a few of them side by side in the session), and every
configuration points at its definition's table.  The configuration table is
small and does not grow with the streams; only this list of definitions is read
on the driver.

The result has one row per configuration: what was run (or why not), the
table and its row counts.
"""

from __future__ import annotations

import hashlib
from collections import deque

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shardline.operators.configs import validate_run_settings, validate_source_configs
from shardline.operators.decode import parse_payload
from shardline.operators.schema import SchemaError, normalize_schema
from shardline.plans.streams import APP_EVENT_PATTERN, STREAMS, table_path
from shardline.session import new_run_dir
from shardline.sources.landed import ENVELOPE, stream_scan
from shardline.streaming.ingest import (
    INGEST_KEEP, IngestSpec, IngestTables, read_table, start_ingest,
)

#: Streaming queries that share the session at one time; the others wait for their turn.
AT_ONCE = 8

SUMMARY = T.StructType([
    T.StructField("config_id", T.LongType()),
    T.StructField("stream_name", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("start_position", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("rows_quarantined", T.LongType()),
])


def ingest_definitions(configs: DataFrame) -> DataFrame:
    """Configurations with no settings failure, a resolved start position
    and interval, and a stream that this folder lands."""
    failed = validate_source_configs(configs).select("config_id").distinct()
    run = validate_run_settings(configs).where("valid")
    known = F.col("stream_name").isin(*STREAMS)
    return (configs.join(failed, "config_id", "left_anti").join(run, "config_id")
            .where(known)
            .select("config_id", "stream_name", F.coalesce("format", F.lit("")).alias("format"),
                    "schema", "start_position", "interval_ms"))


def _definition_key(stream: str, start: str, fmt: str, schema: str) -> str:
    return hashlib.sha1("\x1f".join([stream, start, fmt, schema]).encode()).hexdigest()[:16]


def _distinct_ingests(definitions: DataFrame, root: str) -> list[tuple[list, IngestTables]]:
    """The configurations of each distinct definition, with the tables they share."""
    groups: dict[str, list] = {}
    for r in definitions.collect():
        groups.setdefault(_definition_key(r.stream_name, r.start_position, r.format, r.schema),
                          []).append(r)
    return [(members, IngestTables(f"{root}/{key}")) for key, members in sorted(groups.items())]


def _start(spark: SparkSession, folder: str, config, tables: IngestTables,
           interval_ms: int | None = None) -> StreamingQuery:
    """Start one configured ingest; a format and schema that do not fit are refused before any row is read."""
    schema = normalize_schema(config.schema)
    # A configuration does not say its named pattern; the stream has one.
    options = {"pattern": APP_EVENT_PATTERN} if config.format == "grok" else {}

    def decoder(df, keep):
        return parse_payload(df, config.format, schema, keep=keep, **options)
    decoder(spark.createDataFrame([], ENVELOPE).withColumn(INGEST_KEEP[-1], F.current_date()),
            INGEST_KEEP)
    source = stream_scan(spark, table_path(folder, STREAMS[config.stream_name].table),
                         start=config.start_position, checkpoint=f"{tables.root}/start")
    return start_ingest(source, IngestSpec(decoder=decoder, stream_name=config.stream_name),
                        tables, interval_ms=interval_ms)


def follow_configs(spark: SparkSession, folder: str, configs: DataFrame,
                   root: str) -> dict[int, StreamingQuery]:
    """Keep the configured ingests running, each saving its progress at its stored interval.

    Returns the query of each configuration that can run.  Configurations that
    share an ingest get the shortest of their intervals.  ``root`` holds the
    tables and checkpoints; the same folder carries on where an earlier run stopped.
    """
    running = {}
    for members, tables in _distinct_ingests(ingest_definitions(configs), root):
        try:
            query = _start(spark, folder, members[0], tables, min(r.interval_ms for r in members))
        except SchemaError:
            continue
        running |= {r.config_id: query for r in members}
    return running


def config_driven_ingest(spark: SparkSession, folder: str, configs: DataFrame,
                         at_once: int = AT_ONCE) -> DataFrame:
    """Ingest what has landed, as each configuration says, with at most ``at_once`` queries at a time."""
    definitions = ingest_definitions(configs)
    summary, running = [], deque()

    def finish(members, tables, query):
        try:
            query.awaitTermination()
        except StreamingQueryException as exc:  # one failed ingest leaves the others running
            report(members, f"failed: {exc}")
        else:
            counts = [read_table(spark, path, T.StructType([])).count()
                      for path in (tables.table, tables.quarantine)]
            report(members, "ingested", tables.table, *counts)

    def report(members, status, table=None, written=None, quarantined=None):
        summary.extend((r.config_id, r.stream_name, r.format, r.start_position, status,
                        table, written, quarantined) for r in members)

    for members, tables in _distinct_ingests(definitions, new_run_dir(spark, "config-ingest")):
        if len(running) >= at_once:
            finish(*running.popleft())
        try:
            running.append((members, tables, _start(spark, folder, members[0], tables)))
        except SchemaError as exc:
            report(members, f"refused: {exc}")
    for ingest in running:
        finish(*ingest)
    ran = spark.createDataFrame(summary, SUMMARY)
    skipped = (configs.join(definitions.select("config_id"), "config_id", "left_anti")
               .select("config_id", "stream_name", "format",
                       F.lit(None).cast("string").alias("start_position"),
                       F.lit("not run: invalid settings or unknown stream").alias("status"),
                       F.lit(None).cast("string").alias("table"),
                       F.lit(None).cast("bigint").alias("rows_written"),
                       F.lit(None).cast("bigint").alias("rows_quarantined")))
    return ran.unionByName(skipped)
