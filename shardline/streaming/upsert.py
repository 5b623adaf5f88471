"""Merge a stream into a keyed state: the latest row per key wins.

The state is never changed in place.  Each micro-batch adds the latest row of
each of its keys under its own ``batch_id``, so the work grows with the batch,
and a crash can spoil only the batch that is replayed next.  Reading resolves
the latest row per key.  Every ``MERGE_EVERY`` batches the rows so far are
merged into a new version, which counts only once it is complete; older
versions and batches stay until an operator removes them.

Latest-wins by a total order is idempotent and order-insensitive: a batch
replayed after a failure, or added twice, leaves the same state, and a
late row never overwrites a newer one.  Deletes are kept as rows (the
caller filters them when reading), so an older event cannot resurrect a
deleted key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shardline.functions.columns import utc_day
from shardline.operators.decode.base import rejected, strict
from shardline.sources.landed import ENVELOPE, RECORD_KEY
from shardline.streaming.ingest import (
    BATCH, DAY, INGEST_KEEP, IngestTables, balanced, read_table, write_batch_partitions,
)

MERGE_EVERY = 64
VERSION = T.StructType([T.StructField("upto", T.LongType())])


def latest_rows(rows: DataFrame, key: str, order: Callable[[], Column]) -> DataFrame:
    """Per ``key``, the row with the greatest ``order()``."""
    others = [c for c in rows.columns if c != key]
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*others), order()).alias("_r"))
    return latest.select(key, "_r.*").select(*rows.columns)


def _newest_version(spark: SparkSession, target: str) -> int:
    """Last batch of the newest complete version; -1 before the first one."""
    newest = read_table(spark, f"{target}/versions", VERSION).agg(F.max("upto")).first()[0]
    return -1 if newest is None else newest


def read_state(spark: SparkSession, target: str, schema: T.StructType, key: str,
               order: Callable[[], Column]) -> DataFrame:
    """The latest row per key of the state at ``target``; empty before any merge."""
    upto = _newest_version(spark, target)
    batches = read_table(spark, f"{target}/batches", T.StructType([*schema, T.StructField(BATCH, T.LongType())]))
    rows = batches.where(F.col(BATCH) > upto).select(*schema.names)
    if upto >= 0:
        rows = rows.unionByName(spark.read.schema(schema).parquet(f"{target}/merged/upto={upto}"))
    return latest_rows(rows, key, order)


def merge_latest(target: str, rows: DataFrame, key: str, order: Callable[[], Column],
                 batch_id: int, merge_every: int = MERGE_EVERY) -> None:
    """Add the rows of one batch to the state at ``target``."""
    spark = rows.sparkSession
    latest_rows(rows, key, order).write.mode("overwrite").parquet(f"{target}/batches/{BATCH}={batch_id}")
    if (batch_id + 1) % merge_every or _newest_version(spark, target) >= batch_id:
        return
    state = read_state(spark, target, rows.schema, key, order)
    state.write.mode("overwrite").parquet(f"{target}/merged/upto={batch_id}")
    spark.createDataFrame([(batch_id,)], VERSION).write.mode("append").parquet(f"{target}/versions")


def start_upsert(stream: DataFrame, decoder, tables: IngestTables, *, key: str,
                 order: Callable[[], Column], columns: list[str],
                 stream_name: str | None = None,
                 interval_ms: int | None = None) -> StreamingQuery:
    """Decode a stream and merge its well-formed rows into ``tables.table``;
    malformed rows go to ``tables.quarantine`` as in an ingest."""

    def write(batch: DataFrame, batch_id: int) -> None:
        records = batch.dropDuplicates(RECORD_KEY).withColumn(DAY, utc_day("arrival_ts"))
        parsed = decoder(records, INGEST_KEEP).persist()
        try:
            merge_latest(tables.table, strict(parsed).select(*columns), key, order, batch_id)
            bad = rejected(parsed).select(*INGEST_KEEP, "reason")
            if stream_name is not None:
                bad = bad.withColumn("stream_name", F.lit(stream_name))
            write_batch_partitions(balanced(bad).withColumn(BATCH, F.lit(batch_id)), tables.quarantine)
        finally:
            parsed.unpersist()

    writer = (stream.writeStream.foreachBatch(write)
              .option("checkpointLocation", tables.checkpoint))
    if interval_ms is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{int(interval_ms)} milliseconds")
    return writer.start()


def run_upsert(stream: DataFrame, decoder, tables: IngestTables, **kwargs) -> IngestTables:
    query = start_upsert(stream, decoder, tables, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return tables


def state_table(spark: SparkSession, tables: IngestTables, decoder, columns: list[str], *, key: str,
                order: Callable[[], Column]) -> DataFrame:
    """The merged state; empty, with the state's columns, before any merge."""
    empty = spark.createDataFrame([], ENVELOPE).withColumn(DAY, F.current_date())
    schema = strict(decoder(empty, INGEST_KEEP)).select(*columns).schema
    return read_state(spark, tables.table, schema, key, order)
