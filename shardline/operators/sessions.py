"""Gap-based sessions per key, built to survive a key with a huge share of rows.

A session is a run of events of one key whose consecutive gaps are at most
``gap_seconds``.  A plain window per key would sort every event of a hot key
in one task.  Instead:

1. events are grouped by (key, bucket of ``bucket_seconds``) and split into
   local sessions with Spark's ``session_window``; a hot key spreads over
   many buckets, so this stage is balanced;
2. the local sessions (at most a few per key and bucket) are merged across
   bucket edges with a window per key, over summaries rather than events.

The result equals the single-pass definition exactly: sessions inside a
bucket are already separated by more than the gap, so only sessions that
meet at a bucket edge can merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardline.functions.columns import MICROS_PER_SECOND


def gap_sessions(df: DataFrame, key: str, ts: str, gap_seconds: int, *,
                 aggs: dict[str, tuple[str, Column]] | None = None,
                 bucket_seconds: int = 3600) -> DataFrame:
    """One row per session: key, session_start, session_end, events and
    the extra aggregates.

    ``aggs`` maps an output name to (merge function, per-event expression)
    where the merge function is ``sum``, ``min`` or ``max``, so partial
    values combine across buckets.  Exactly ``gap_seconds`` apart continues a
    session.
    """
    aggs = aggs or {}
    bucket_seconds = max(bucket_seconds, gap_seconds)
    # Spark merges session windows that touch, so events exactly gap_seconds
    # apart share a session, as required.
    gap = f"{gap_seconds} seconds"
    micros = F.unix_micros(F.col(ts))
    bucket = F.floor(micros / (bucket_seconds * MICROS_PER_SECOND))
    events = df.where(F.col(ts).isNotNull()).select(
        F.col(key).alias("_key"), F.col(ts).alias("_ts"), bucket.alias("_bucket"),
        *[expr.alias(name) for name, (_, expr) in aggs.items()])
    merge = {"sum": F.sum, "min": F.min, "max": F.max}
    local = (events.groupBy("_key", "_bucket", F.session_window("_ts", gap).alias("_w"))
             .agg(F.min("_ts").alias("_start"), F.max("_ts").alias("_end"),
                  F.count(F.lit(1)).alias("_events"),
                  *[merge[fn](name).alias(name) for name, (fn, _) in aggs.items()]))
    w = Window.partitionBy("_key").orderBy("_start", "_end")
    gap_micros = gap_seconds * MICROS_PER_SECOND
    prev_end = F.lag("_end").over(w)
    starts = (prev_end.isNull()
              | ((F.unix_micros(F.col("_start")) - F.unix_micros(prev_end)) > gap_micros))
    numbered = local.withColumn("_sid", F.sum(starts.cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    out = (numbered.groupBy("_key", "_sid")
           .agg(F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
                F.sum("_events").cast("bigint").alias("events"),
                *[merge[fn](name).alias(name) for name, (fn, _) in aggs.items()]))
    return out.withColumnRenamed("_key", key).drop("_sid")


def gaps_between_sessions(df: DataFrame, key: str, ts: str, gap_seconds: int, *,
                          bucket_seconds: int = 6 * 3600) -> DataFrame:
    """Silences longer than ``gap_seconds`` between consecutive events of a key.

    They are exactly the spaces between consecutive gap sessions, so the
    work is that of ``gap_sessions`` plus a window over session summaries.
    """
    sessions = gap_sessions(df, key, ts, gap_seconds, bucket_seconds=bucket_seconds)
    w = Window.partitionBy(key).orderBy("session_start")
    nxt = F.lead("session_start").over(w)
    return (sessions.select(key, F.col("session_end").alias("gap_start"), nxt.alias("gap_end"))
            .where(F.col("gap_end").isNotNull()))
