"""Audits of landed streams and their shards, and of consumer positions.

These read the record envelope (no payload decoding), the shard listing
and the checkpoint table.  Sequence numbers are unbounded decimal integers
and always compare numerically.  Joins against the small control tables
broadcast them only after checking their row count; past that bound Spark
shuffles instead.
"""

from __future__ import annotations

from itertools import count

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardline.functions.columns import (
    is_decimal_integer, seconds_between, seq_gt, seq_lt, seq_order, utc_day,
    utc_floor,
)
from shardline.sources.landed import ENVELOPE_COLUMNS, RECORD_KEY

# Control tables (shard listings, leases) are broadcast up to this many rows.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint for a side proven small by counting it first."""
    return F.broadcast(df) if df.count() <= limit else df


def tag_streams(tables: dict[str, DataFrame]) -> DataFrame:
    """Union of several streams' records with a stream_name column."""
    parts = [df.withColumn("stream_name", F.lit(name)) for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


# ------------------------------------------------------------------ payloads


def measured(records: DataFrame) -> DataFrame:
    """Records with the length of their payload (null for a null one) in place of it."""
    return records.select(*RECORD_KEY, "partition_key", "arrival_ts", F.octet_length("data").alias("payload_bytes"))


def digested(records: DataFrame) -> DataFrame:
    """Records with a digest in place of their payload, to compare payloads without moving them."""
    return records.select(*RECORD_KEY, "partition_key", "arrival_ts", F.sha2("data", 256).alias("data"))


def payload_size_profile(records: DataFrame) -> DataFrame:
    """Rows, distinct records, null and empty payloads and byte lengths per
    stream.  Copies are collapsed by one aggregation per record key that
    also counts them, so the profile needs a single further aggregation."""
    per_record = records.groupBy("stream_name", *RECORD_KEY).agg(
        F.count(F.lit(1)).alias("_copies"), F.max("payload_bytes").alias("payload_bytes"))
    size = F.col("payload_bytes")
    return per_record.groupBy("stream_name").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(size.isNull(), 1)).alias("null_payloads"),
        F.count(F.when(size == 0, 1)).alias("empty_payloads"),
        F.min(size).cast("bigint").alias("min_bytes"),
        F.max(size).cast("bigint").alias("max_bytes"),
        F.avg(size).alias("avg_bytes"))


LATENESS_BANDS = [  # (band, lower bound in seconds, inclusive)
    ("under_1s", 0), ("1s_1m", 1), ("1m_1h", 60), ("1h_1d", 3600), ("over_1d", 86400)]


def late_arrival_profile(rows: DataFrame) -> DataFrame:
    """Records per stream and lateness band (arrival minus event time) and
    each stream's greatest lateness in whole seconds."""
    micros = F.unix_micros("arrival_ts") - F.unix_micros("event_ts")
    band = F.when(micros < 0, F.lit("negative"))
    for name, lower in reversed(LATENESS_BANDS):
        band = band.when(micros >= lower * 1_000_000, F.lit(name))
    per_band = rows.where(F.col("event_ts").isNotNull()).groupBy(
        "stream_name", band.alias("band")).agg(
        F.count(F.lit(1)).alias("records"),
        F.max(seconds_between("arrival_ts", "event_ts")).alias("_max"))
    w = Window.partitionBy("stream_name")
    return per_band.select("stream_name", "band", "records",
                           F.max("_max").over(w).alias("max_lateness_s"))


def hot_partition_keys(records: DataFrame, share: float = 0.05, min_records: int = 100) -> DataFrame:
    """Keys holding more than ``share`` of their shard's records."""
    per_key = records.groupBy("stream_name", "shard_id", "partition_key").agg(
        F.count(F.lit(1)).alias("records"))
    # Shard totals are one row per shard, summed from the key counts and
    # joined back (adaptive execution broadcasts them once their size is
    # known) instead of a window over every key of a shard.
    totals = per_key.groupBy("stream_name", "shard_id").agg(F.sum("records").alias("_total"))
    return (per_key.join(totals, ["stream_name", "shard_id"])
            .where((F.col("_total") >= min_records) & (F.col("records") > share * F.col("_total")))
            .select("stream_name", "shard_id", "partition_key", "records",
                    (F.col("records") / F.col("_total")).alias("share")))


def shard_minute_traffic(records: DataFrame) -> DataFrame:
    bytes_ = F.coalesce("payload_bytes", F.lit(0)) + F.coalesce(F.octet_length("partition_key"), F.lit(0))
    return records.groupBy("shard_id", utc_floor("arrival_ts", 60).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("records"), F.sum(bytes_).cast("bigint").alias("bytes"))


def shard_peak_second(records: DataFrame) -> DataFrame:
    """Busiest second of each shard; ties go to the earliest second."""
    per_second = records.groupBy("stream_name", "shard_id",
                                 utc_floor("arrival_ts", 1).alias("second")).agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.coalesce("payload_bytes", F.lit(0))).alias("bytes"))
    rank = F.struct("records", (-F.unix_micros("second")).alias("earlier"))
    peak = per_second.groupBy("stream_name", "shard_id").agg(
        F.max_by(F.struct("second", "records", "bytes"), rank).alias("p"))
    return peak.select("stream_name", "shard_id", F.col("p.second").alias("peak_second"),
                       F.col("p.records").alias("records"), F.col("p.bytes").cast("bigint").alias("bytes"))


def distinct_partition_keys_approx(records: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct partition keys per stream and UTC day
    (HyperLogLog++ sketches merged across partitions; rsd 0.005 keeps the
    error inside 2% with about 52 KB of registers per group; tighter
    settings grow the per-group buffer fourfold for each halving)."""
    return records.groupBy("stream_name", utc_day("arrival_ts").alias("day")).agg(
        F.approx_count_distinct("partition_key", rsd).cast("double").alias("est_keys"))


def heavy_hitter_keys(records: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` partition keys by records.

    Counting is a partial-then-final aggregation and the top is taken per
    partition before the final merge, so memory per task stays bounded by
    the distinct keys it holds, however skewed the keys are.
    """
    counts = records.groupBy("partition_key").agg(F.count(F.lit(1)).cast("double").alias("est_records"))
    return counts.orderBy(F.desc("est_records"), F.asc("partition_key")).limit(top)


def producer_retry_duplicates(records: DataFrame, within_seconds: int = 10,
                              bucket_seconds: int = 3600) -> DataFrame:
    """Records repeating the key and payload of the previous record of the
    same pair at most ``within_seconds`` earlier, with the first record of
    that unbroken chain as the original.

    Chains are gap sessions of each (key, payload) pair.  A storm of copies
    of one payload would put the whole pair in one task, so chains are first
    found within (pair, hour) and then joined across hours from one summary
    row per local chain, as in ``gap_sessions``.
    """
    pair = ["partition_key", "data"]
    order = ["arrival_ts", "shard_id", seq_order("sequence_number")]
    limit = within_seconds * 1_000_000
    recs = (records.where(F.col("data").isNotNull())
            .select(*pair, "shard_id", "sequence_number", "arrival_ts",
                    F.floor(F.unix_micros("arrival_ts") / (bucket_seconds * 1_000_000)).alias("_bucket")))
    w = Window.partitionBy(*pair, "_bucket").orderBy(*order)
    prev_ts = F.lag("arrival_ts").over(w)
    gap = F.unix_micros("arrival_ts") - F.unix_micros(prev_ts)
    local = recs.withColumn("_gap", gap).withColumn(
        "_starts", (F.col("_gap").isNull() | (F.col("_gap") > limit)).cast("int"))
    local = local.withColumn("_local", F.sum("_starts").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    first = F.struct(F.col("arrival_ts").alias("ts"), "shard_id", seq_order("sequence_number").alias("s"),
                     F.col("sequence_number").alias("seq"))
    chains = local.groupBy(*pair, "_bucket", "_local").agg(
        F.min(first).alias("_first"), F.max("arrival_ts").alias("_end"))
    wc = Window.partitionBy(*pair).orderBy("_bucket", "_local")
    prev_end = F.lag("_end").over(wc)
    joined_gap = F.unix_micros(F.col("_first.ts")) - F.unix_micros(prev_end)
    chains = (chains.withColumn("_join_gap", joined_gap)
              .withColumn("_continues", F.col("_join_gap").isNotNull() & (F.col("_join_gap") <= limit)))
    chains = chains.withColumn("_chain", F.sum((~F.col("_continues")).cast("int")).over(
        wc.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    chains = chains.withColumn("_origin", F.first("_first").over(
        Window.partitionBy(*pair, "_chain").orderBy("_bucket", "_local")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    out = local.join(chains.select(*pair, "_bucket", "_local", "_continues", "_join_gap", "_origin"),
                     pair + ["_bucket", "_local"])
    first_of_local = F.col("_starts") == 1
    is_retry = ~first_of_local | F.col("_continues")
    gap_ms = F.when(first_of_local, F.col("_join_gap")).otherwise(F.col("_gap"))
    return out.where(is_retry).select(
        "shard_id", "sequence_number", "arrival_ts",
        F.col("_origin.shard_id").alias("original_shard_id"),
        F.col("_origin.seq").alias("original_sequence_number"),
        F.floor(gap_ms / 1000).cast("bigint").alias("gap_ms"))


# ------------------------------------------------------------------ shards


def shard_ancestry_closure(shards: DataFrame) -> DataFrame:
    """Every (shard, ancestor) pair through parent and adjacent-parent links
    with the fewest links between them.

    Breadth-first: each round joins the newest ancestors with the link
    table, until a round finds no pair not seen before.  Links to shards not
    listed are kept but lead nowhere.
    """
    links = (shards.select("stream_name", "shard_id", F.col("parent_shard_id").alias("ancestor_shard_id"))
             .unionByName(shards.select("stream_name", "shard_id",
                                        F.col("adjacent_parent_shard_id").alias("ancestor_shard_id")))
             .where(F.col("ancestor_shard_id").isNotNull()).distinct())
    links = bounded_broadcast(links.cache())
    found = links.withColumn("depth", F.lit(1))
    frontier = found
    for depth in count(2):
        step = (frontier.alias("f").join(
            links.alias("l"),
            (F.col("f.stream_name") == F.col("l.stream_name"))
            & (F.col("f.ancestor_shard_id") == F.col("l.shard_id")))
            .select(F.col("f.stream_name"), F.col("f.shard_id"),
                    F.col("l.ancestor_shard_id"), F.lit(depth).alias("depth")))
        new = step.join(found, ["stream_name", "shard_id", "ancestor_shard_id"], "left_anti").distinct()
        new = new.checkpoint()
        if new.isEmpty():
            break
        found = found.unionByName(new).checkpoint()
        frontier = new
    return found.groupBy("stream_name", "shard_id", "ancestor_shard_id").agg(
        F.min("depth").cast("int").alias("depth"))


def hex128(decimal_text: Column | str) -> Column:
    """Lower-case 32-digit hex of a decimal integer below 2**128.

    Used on the small shard listing only; the record side uses md5's hex.
    """
    @F.udf(T.StringType())
    def to_hex(s):
        if s is None:
            return None
        v = int(s)
        return format(v, "032x") if 0 <= v < 2 ** 128 else None
    return to_hex(decimal_text)


def decimal128(hex_text: Column | str) -> Column:
    """The decimal integer of a hexadecimal text of any length; for small tables."""
    return F.udf(lambda s: None if s is None else str(int(s, 16)), T.StringType())(hex_text)


def shard_routing_audit(records: DataFrame, shards: DataFrame) -> DataFrame:
    """Records per stream and shard, and how many sit on a shard whose hash
    range or lifetime does not cover them (or that is not listed)."""
    ranges = shards.select(
        "stream_name", "shard_id", hex128("hash_key_start").alias("_lo"),
        hex128("hash_key_end").alias("_hi"), "opened_ts", "closed_ts",
        F.lit(True).alias("_listed"))
    h = F.md5(F.encode("partition_key", "UTF-8"))
    joined = records.join(bounded_broadcast(ranges), ["stream_name", "shard_id"], "left")
    ok = (F.col("_listed").isNotNull() & (h >= F.col("_lo")) & (h <= F.col("_hi"))
          & (F.col("arrival_ts") >= F.col("opened_ts"))
          & (F.col("closed_ts").isNull() | (F.col("arrival_ts") < F.col("closed_ts"))))
    return joined.groupBy("stream_name", "shard_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(~F.coalesce(ok, F.lit(False)), 1)).alias("misrouted"))


# ------------------------------------------------------------------ checkpoints

LEASE = ["app_name", "stream_name", "shard_id"]


def latest_checkpoint_per_lease(saves: DataFrame) -> DataFrame:
    """The latest save of each lease (saved_ts, then lease_counter) and the
    number of distinct saves."""
    distinct = saves.distinct()
    order = F.struct("saved_ts", "lease_counter", seq_order("checkpoint").alias("s"), "lease_owner")
    latest = distinct.groupBy(*LEASE).agg(
        F.max_by(F.struct("checkpoint", "lease_counter", "lease_owner", "saved_ts"), order).alias("l"),
        F.count(F.lit(1)).alias("saves"))
    return latest.select(*LEASE, "l.*", "saves")


def checkpoint_regressions(saves: DataFrame) -> DataFrame:
    """Saves whose numeric position is below the greatest numeric position
    saved earlier on the same lease."""
    numeric = is_decimal_integer("checkpoint")
    w = (Window.partitionBy(*LEASE).orderBy("saved_ts", "lease_counter", seq_order("checkpoint"))
         .rowsBetween(Window.unboundedPreceding, -1))
    prev = F.max(F.when(numeric, seq_order("checkpoint"))).over(w)
    flagged = saves.distinct().withColumn("_prev", prev)
    return (flagged.where(numeric & F.col("_prev").isNotNull() & seq_lt("checkpoint", "_prev.digits"))
            .select(*LEASE, "saved_ts", "lease_counter", "checkpoint",
                    F.col("_prev.digits").alias("previous_max"), "lease_owner"))


def _after_position(position: Column, saved_ts: Column) -> Column:
    """Rows of a shard that lie beyond a saved position."""
    return (F.when(position == "TRIM_HORIZON", True)
            .when(position == "LATEST", F.col("arrival_ts") > saved_ts)
            .when(position == "SHARD_END", False)
            .when(is_decimal_integer(position), seq_gt("sequence_number", position))
            .otherwise(False))


def consumer_lag_by_app(records: DataFrame, saves: DataFrame) -> DataFrame:
    """Records of each lease's shard beyond its latest saved position, and
    the oldest of them.  Every lease appears, with zero when caught up."""
    leases = latest_checkpoint_per_lease(saves).select(
        *LEASE, F.col("checkpoint").alias("_pos"), F.col("saved_ts").alias("_saved"))
    hit = records.join(bounded_broadcast(leases), ["stream_name", "shard_id"]).where(
        _after_position(F.col("_pos"), F.col("_saved")))
    pending = hit.groupBy(*LEASE).agg(F.count(F.lit(1)).alias("pending"),
                                      F.min("arrival_ts").alias("oldest_pending_arrival"))
    return (leases.join(pending, LEASE, "left")
            .select(*LEASE, F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending"),
                    "oldest_pending_arrival"))


def spans_beyond(spans: DataFrame, saves: DataFrame, app_name: str, stream_name: str) -> DataFrame:
    """The file spans with records that an application has yet to read, going by its saves.

    A span goes by its greatest position and its latest arrival, which lie beyond a save if any of its records does.
    """
    greatest = spans.select("file", "shard_id", F.col("last_sequence_number").alias("sequence_number"), F.col("last_arrival").alias("arrival_ts"))
    return _beyond_saves(greatest, saves, app_name, stream_name)


def _beyond_saves(rows: DataFrame, saves: DataFrame, app_name: str, stream_name: str) -> DataFrame:
    own = saves.where((F.col("app_name") == app_name) & (F.col("stream_name") == stream_name))
    latest = latest_checkpoint_per_lease(own).select(
        "shard_id", F.col("checkpoint").alias("_pos"), F.col("saved_ts").alias("_saved"))
    joined = rows.join(bounded_broadcast(latest), "shard_id", "left")
    return joined.where(F.col("_pos").isNull() | _after_position(F.col("_pos"), F.col("_saved"))).select(*rows.columns)


def resume_from_saved_positions(records: DataFrame, saves: DataFrame, app_name: str,
                                stream_name: str) -> DataFrame:
    """The records an application reads when it resumes from its saves.

    A shard's latest save wins (saved_ts, then lease_counter), even one that
    moved backwards; a shard the application never saved is read from its
    first record.  Other applications' saves are ignored.
    """
    return _beyond_saves(records.select(*ENVELOPE_COLUMNS), saves, app_name, stream_name)
