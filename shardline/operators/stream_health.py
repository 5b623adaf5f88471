"""Health of streams over time: throttled shards, consumers that fall behind, and records an ingest lost or repeated."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardline.functions.columns import is_decimal_integer, utc_day, utc_floor
from shardline.operators.streams_audit import LEASE, decimal128, hex128
from shardline.sources.landed import RECORD_KEY

#: What one shard takes in a second.
SHARD_RECORDS, SHARD_BYTES = 1000, 1_048_576


def shard_throughput_limits(records: DataFrame) -> DataFrame:
    """Traffic per shard and minute against the write limits of a shard, which hold for every second."""
    size = F.coalesce("payload_bytes", F.lit(0)) + F.coalesce(F.octet_length("partition_key"), F.lit(0))
    shard = ["stream_name", "shard_id"]
    seconds = records.groupBy(*shard, utc_floor("arrival_ts", 1).alias("_second")).agg(
        F.count(F.lit(1)).alias("records"), F.sum(size).alias("bytes"))
    load = F.greatest(F.col("records") / SHARD_RECORDS, F.col("bytes") / SHARD_BYTES)
    return (seconds.withColumn("_load", load)
            .groupBy(*shard, utc_floor("_second", 60).alias("minute_start")).agg(
                F.sum("records").cast("bigint").alias("records"), F.sum("bytes").cast("bigint").alias("bytes"),
                F.max("_load").alias("peak_load"), F.count(F.when(F.col("_load") >= 1, 1)).alias("saturated_seconds")))


def _position(digits: Column) -> Column:
    """Sort key of a sequence number; a missing one comes before all numbers."""
    return F.struct(F.coalesce(F.length(digits), F.lit(0)).alias("len"), F.coalesce(digits, F.lit("")).alias("digits"))


def consumer_lag_trend(records: DataFrame, saves: DataFrame) -> DataFrame:
    """Records that each checkpoint save left unread, and the change since the save before it.

    A save is first compared with one summary per shard and hour. Hours that
    lie wholly beyond the saved position count at once; the few that lie
    partly beyond it are looked up by minute, and only within such a minute
    are single records read.
    """
    save = [*LEASE, "saved_ts", "lease_counter", "checkpoint"]
    saves = saves.select(*save).distinct()
    checkpoint = F.col("checkpoint")
    start = F.struct(F.lit(-1).alias("len"), F.lit("").alias("digits"))
    saved = F.when(checkpoint == "TRIM_HORIZON", start).when(is_decimal_integer(checkpoint), _position(checkpoint))
    records = records.select("stream_name", "shard_id", "arrival_ts", _position(F.col("sequence_number")).alias("at"),
                             utc_floor("arrival_ts", 3600).alias("hour"), utc_floor("arrival_ts", 60).alias("minute"))
    parts = [saves.select(*save, F.lit(0).cast("bigint").alias("n"), F.lit(None).cast("timestamp").alias("first"))]
    open_saves, within = saves.withColumn("saved", saved).where(F.col("saved").isNotNull()), ["stream_name", "shard_id"]
    for finer in (["hour"], ["minute"], ["arrival_ts", "at"]):
        blocks = records.groupBy(*within, *finer).agg(
            F.count(F.lit(1)).alias("n"), F.min("at").alias("low"), F.max("at").alias("high"),
            F.min("arrival_ts").alias("first"), F.max("arrival_ts").alias("last"))
        met = open_saves.join(blocks, within).where(
            (F.col("high") > F.col("saved")) & (F.col("first") <= F.col("saved_ts")))
        whole = (F.col("low") > F.col("saved")) & (F.col("last") <= F.col("saved_ts"))
        parts.append(met.where(whole).select(*save, "n", "first"))
        within = within + finer
        open_saves = met.where(~whole).select(*save, "saved", *finer, *[c for c in within[2:] if c not in finer])
    pending = reduce(DataFrame.unionByName, parts).groupBy(*save).agg(
        F.sum("n").cast("bigint").alias("pending"), F.min("first").alias("oldest_pending_arrival"))
    before = F.lag("pending").over(Window.partitionBy(*LEASE).orderBy("saved_ts", "lease_counter", "checkpoint"))
    return pending.select(*save, "pending", (F.col("pending") - before).alias("change"), "oldest_pending_arrival")


def ingest_completeness_audit(landed: DataFrame, written: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Per stream and day: records landed, found in the table and in quarantine, missing from both, or held twice.

    All three inputs have ``stream_name``, the record key and ``arrival_ts``.
    """
    key = ["stream_name", "day", *RECORD_KEY]
    places = {"received": landed, "written": written, "quarantined": quarantined}
    tagged = [df.select("stream_name", utc_day("arrival_ts").alias("day"), *RECORD_KEY, F.lit(place).alias("place"))
              for place, df in places.items()]
    count = lambda place: F.count(F.when(F.col("place") == place, 1)).alias(place)
    per_record = reduce(DataFrame.unionByName, tagged).groupBy(*key).agg(*map(count, places)).where("received > 0")
    held = F.col("written") + F.col("quarantined")
    number = lambda condition, name: F.count(F.when(condition, 1)).alias(name)
    return per_record.groupBy("stream_name", "day").agg(
        F.sum("received").cast("bigint").alias("received"), F.count(F.lit(1)).alias("records"),
        number(F.col("written") > 0, "written"), number(F.col("quarantined") > 0, "quarantined"),
        number(held == 0, "missing"), number(held > 1, "repeated"))


#: Leading hexadecimal digits of a hash by which shards are looked up, and by which their traffic is dealt to tasks.
LOOKUP_DIGITS, PART_DIGITS = 2, 4


def shard_split_plan(records: DataFrame, shards: DataFrame) -> DataFrame:
    """Per open shard, the hash key at which a split divides its traffic most evenly.

    The traffic is every record of the stream whose key hashes into the shard's
    range, whichever shard took it. Bytes are first added up per hash, so a hot key
    is one row. Running totals are taken within small ranges of hashes, then over the
    ranges, so no task sees all of a shard.
    """
    shard = ["stream_name", "shard_id"]
    ranges = shards.where("closed_ts is null").select(*shard, hex128("hash_key_start").alias("_lo"), hex128("hash_key_end").alias("_hi")).distinct()
    digit = lambda c: F.conv(F.substring(c, 1, LOOKUP_DIGITS), 16, 10).cast("int")
    covered = ranges.withColumn("_digits", F.explode(F.sequence(digit("_lo"), digit("_hi"))))
    hashes = records.groupBy("stream_name", F.md5(F.encode("partition_key", "UTF-8")).alias("_hash")).agg(
        F.sum(F.coalesce("payload_bytes", F.lit(0)) + F.octet_length("partition_key")).alias("_bytes"))
    traffic = hashes.withColumn("_digits", digit("_hash")).join(covered, ["stream_name", "_digits"]).where("_hash between _lo and _hi")
    traffic = traffic.select(*shard, "_hash", "_bytes", F.substring("_hash", 1, PART_DIGITS).alias("_part"))
    whole = Window.partitionBy(*shard)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = traffic.groupBy(*shard, "_part").agg(F.sum("_bytes").alias("_sum"), F.min("_hash").alias("_least")).select(
        *shard, "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"),
        F.sum("_sum").over(whole).alias("_total"), F.min("_least").over(whole).alias("_least"))
    within = Window.partitionBy(*shard, "_part").orderBy("_hash").rowsBetween(Window.unboundedPreceding, -1)
    lower = F.coalesce(F.sum("_bytes").over(within), F.lit(0))
    cuts = traffic.withColumn("_within", lower).join(parts, [*shard, "_part"]).withColumn("_lower", F.col("_before") + F.col("_within"))
    larger = F.greatest(F.col("_lower"), F.col("_total") - F.col("_lower"))
    best = cuts.groupBy(*shard).agg(F.max("_total").alias("_total"), F.min(F.when(
        F.col("_hash") > F.col("_least"), F.struct(larger.alias("larger"), F.col("_hash").alias("hash"), F.col("_lower").alias("lower")))).alias("_cut"))
    return ranges.join(best, shard, "left").select(
        *shard, F.coalesce("_total", F.lit(0)).cast("bigint").alias("bytes"), decimal128("_cut.hash").alias("split_hash"),
        F.col("_cut.lower").cast("bigint").alias("lower_bytes"), (F.col("_total") - F.col("_cut.lower")).cast("bigint").alias("upper_bytes"))
