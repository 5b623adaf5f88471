"""Reports over ingested streams: purchases, access logs, system logs,
application events, telemetry and uploads.

Each function takes the rows an ingest writes (or any DataFrame of the same
columns, batch or streaming where the operation allows) and returns a plain
DataFrame.  Time buckets are UTC whatever the session time zone.  Grouped
reports rely on Spark's partial aggregation, so a hot key is combined on the
map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardline.functions.columns import (
    millis_between, seconds_between, seq_order, utc_day, utc_floor,
)
from shardline.operators.sessions import gap_sessions, gaps_between_sessions

# ------------------------------------------------------------------ purchases


def purchase_revenue_by_item(rows: DataFrame) -> DataFrame:
    """Units and revenue per item; items compare exactly (case, spaces)."""
    return rows.groupBy("item").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("count").cast("bigint")).alias("units"),
        F.sum(F.col("count") * F.col("price")).alias("revenue"))


def purchase_units_by_user_day(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user", utc_day("arrival_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum(F.col("count").cast("bigint")).alias("units"),
        F.sum(F.col("count") * F.col("price")).alias("revenue"))


def distinct_users_per_item_approx(rows: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct buyers per item (HyperLogLog++, mergeable)."""
    return rows.groupBy("item").agg(
        F.approx_count_distinct("user", rsd).cast("double").alias("est_users"))


def click_to_purchase_attribution(purchases: DataFrame, clicks: DataFrame,
                                  window_seconds: int = 1800,
                                  bucket_seconds: int = 3600) -> DataFrame:
    """Each purchase joined to its user's latest click at most
    ``window_seconds`` before it (both ends included).

    An as-of join without pairs: purchases and clicks of a user are ordered
    together by time within (user, hour) and each purchase carries the last
    click at or before it.  Because the window is shorter than the bucket,
    a purchase with no earlier click in its own bucket can only match the
    last click of the previous bucket, which is one aggregated row per user
    and bucket.  A hot user is thus spread over all of its hours.  Ties go
    to the latest arrival, then the greatest shard, then the greatest
    sequence number.
    """
    if bucket_seconds < window_seconds:
        raise ValueError("the bucket must be at least as long as the window")
    step = bucket_seconds * 1_000_000
    bucket = F.floor(F.unix_micros("ts") / step)
    click_rows = clicks.where(F.col("user_id") >= 0).select(
        F.concat(F.lit("u"), F.col("user_id").cast("string")).alias("_user"),
        F.col("arrival_ts").alias("ts"), F.lit(0).alias("_purchase"),
        F.struct(F.col("arrival_ts").alias("c_ts"), F.col("shard_id").alias("c_shard"),
                 seq_order("sequence_number").alias("c_seq"), F.col("user_id").alias("user_id"),
                 F.col("sequence_number").alias("click_sequence_number")).alias("_click"),
        F.lit(None).cast("string").alias("purchase_shard_id"),
        F.lit(None).cast("string").alias("purchase_sequence_number"))
    purchase_rows = purchases.select(
        F.col("user").alias("_user"), F.col("arrival_ts").alias("ts"), F.lit(1).alias("_purchase"),
        F.lit(None).cast(click_rows.schema["_click"].dataType).alias("_click"),
        F.col("shard_id").alias("purchase_shard_id"),
        F.col("sequence_number").alias("purchase_sequence_number"))
    events = click_rows.unionByName(purchase_rows).withColumn("_bucket", bucket)
    # Clicks sort before a purchase at the same instant, and among clicks the
    # greatest (shard, sequence number) comes last.
    w = (Window.partitionBy("_user", "_bucket")
         .orderBy("ts", "_purchase", F.col("_click.c_shard"), F.col("_click.c_seq"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = events.withColumn("_last", F.last("_click", ignorenulls=True).over(w))
    own = carried.where(F.col("_purchase") == 1)
    order = F.struct("_click.c_ts", "_click.c_shard", "_click.c_seq")
    previous = (click_rows.withColumn("_bucket", bucket + 1)
                .groupBy("_user", "_bucket").agg(F.max_by("_click", order).alias("_prev")))
    cand = (own.join(previous, ["_user", "_bucket"], "left")
            .withColumn("_best", F.coalesce("_last", "_prev"))
            .where(F.col("_best").isNotNull()
                   & (F.col("_best.c_ts") >= F.col("ts") - F.make_dt_interval(secs=F.lit(window_seconds)))))
    return cand.select(
        "purchase_shard_id", "purchase_sequence_number", F.col("_best.user_id").alias("user_id"),
        F.col("_best.c_shard").alias("click_shard_id"),
        F.col("_best.click_sequence_number").alias("click_sequence_number"),
        millis_between(F.col("ts"), F.col("_best.c_ts")).alias("gap_ms"))


# ------------------------------------------------------------------ access log


def access_status_by_window(rows: DataFrame, seconds: int = 300) -> DataFrame:
    return rows.groupBy(utc_floor("request_ts", seconds).alias("window_start"), "status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("bytes_sent"), F.lit(0)).cast("bigint").alias("bytes"))


def access_sessions(rows: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions per client address; exactly ``gap_seconds`` apart continues."""
    s = gap_sessions(rows, "remote_host", "request_ts", gap_seconds,
                     aggs={"bytes": ("sum", F.coalesce(F.col("bytes_sent"), F.lit(0)))})
    return s.select("remote_host", "session_start", "session_end",
                    F.col("events").alias("requests"), F.col("bytes").cast("bigint").alias("bytes"))


def request_path(request) -> F.Column:
    """Path of a request line ``METHOD PATH PROTOCOL``, query string removed;
    null unless the line splits on single spaces into exactly three parts."""
    parts = F.split(request, " ", -1)
    return F.when(F.size(parts) == 3, F.substring_index(F.get(parts, 1), "?", 1))


def access_top_paths_daily(rows: DataFrame, top: int = 10) -> DataFrame:
    counts = (rows.select(utc_day("request_ts").alias("day"), request_path(F.col("request")).alias("path"))
              .where(F.col("path").isNotNull())
              .groupBy("day", "path").agg(F.count(F.lit(1)).alias("requests")))
    # Distributed top-k: the day's top paths are among the top paths of
    # each hash bucket of paths, so one busy day is ranked over bounded
    # candidate lists instead of all of its paths in one task.
    ranking = [F.desc("requests"), F.asc("path")]
    bucket = F.pmod(F.xxhash64("path"), F.lit(64))
    local = Window.partitionBy("day", "_bucket").orderBy(*ranking)
    candidates = (counts.withColumn("_bucket", bucket)
                  .withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= top))
    w = Window.partitionBy("day").orderBy(*ranking)
    return (candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("day", F.col("rank").cast("int"), "path", "requests"))


def access_error_rate_hourly(rows: DataFrame) -> DataFrame:
    status = F.col("status")
    return (rows.groupBy(utc_floor("request_ts", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(status.between(400, 499), 1)).alias("client_errors"),
        F.count(F.when(status.between(500, 599), 1)).alias("server_errors"))
        .withColumn("server_error_rate", F.col("server_errors") / F.col("requests")))


def access_bytes_percentiles_approx(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 of response size per status; each is a
    value of the data whose rank is within n / accuracy of the exact rank."""
    q = F.percentile_approx("bytes_sent", [0.5, 0.95, 0.99], accuracy)
    return (rows.where(F.col("bytes_sent").isNotNull()).groupBy("status")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("status", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


def watermarked_window_counts(requests: DataFrame, *, window: str = "5 minutes",
                              watermark: str = "10 minutes",
                              dedup_keys: list[str] | None = None) -> DataFrame:
    """Requests and bytes per event-time window and status, for a stream.

    Requests later than the watermark are dropped and each window is emitted
    once, when the watermark passes its end (append mode).  With
    ``dedup_keys`` redelivered copies are dropped first, under the same
    watermark: a copy has the same request time as its original, so the
    deduplication state is bounded by the watermark too.
    """
    marked = requests.withWatermark("request_ts", watermark)
    if dedup_keys:
        marked = marked.dropDuplicatesWithinWatermark(dedup_keys)
    return (marked
            .groupBy(F.window("request_ts", window).alias("w"), "status")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.coalesce(F.sum("bytes_sent"), F.lit(0)).cast("bigint").alias("bytes"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "status", "requests", "bytes"))


# ------------------------------------------------------------------ system log

FAILED_PASSWORD = r"\AFailed password for ([^ ]+) from ([^ ]+) port ([0-9]+) ssh2\z"


def ssh_failed_logins_by_source(rows: DataFrame) -> DataFrame:
    m = F.col("message")
    hits = rows.where((F.col("program") == "sshd") & m.rlike(FAILED_PASSWORD)).select(
        F.regexp_extract(m, FAILED_PASSWORD, 2).alias("source_ip"),
        F.regexp_extract(m, FAILED_PASSWORD, 1).alias("user"),
        utc_day("event_ts").alias("day"), "host")
    return hits.groupBy("source_ip", "day").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("user").alias("users"),
        F.count_distinct("host").alias("hosts"))


def syslog_severity_daily(rows: DataFrame) -> DataFrame:
    return rows.groupBy("host", "program", "severity", utc_day("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"))


# Variable parts of a log message, most specific first, and their wildcard.
TEMPLATE_MASKS = [
    (r"\b[0-9]{1,3}(?:\.[0-9]{1,3}){3}\b", "<ip>"),
    (r"\b(?:[0-9a-fA-F]{1,4}:){2,7}[0-9a-fA-F]{0,4}\b", "<ip>"),
    (r"\b0x[0-9a-fA-F]+\b", "<hex>"),
    (r"«[^»]*»", "<*>"),
    (r"\([^()]*\)", "(<*>)"),
    # A token holding a digit; anchored at token starts so that a long token
    # without digits is scanned once, not once per position.
    (r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", "<*>"),
]


def log_template(message) -> F.Column:
    """The message with variable parts replaced by wildcards."""
    out = message
    for pattern, token in TEMPLATE_MASKS:
        out = F.regexp_replace(out, pattern, token)
    return out


def log_template_mining(rows: DataFrame, min_support: int = 1, min_variants: int = 3) -> DataFrame:
    """Message templates per program with line counts and an example.

    Tokens holding digits, addresses and bracketed values are variable; the
    rest of a line is its template.  Then, within a program, templates with
    the same number of tokens that differ in one position only, in at least
    ``min_variants`` variants, merge into one with a wildcard there; this
    catches variable words (user names, service names) that hold no digits.
    One pass: each template carries its counts through its one-position
    generalisations, and the best generalisation is chosen by a window over
    them, with no join back.
    """
    t = rows.select("program", "message", log_template(F.col("message")).alias("template"))
    base = t.groupBy("program", "template").agg(
        F.count(F.lit(1)).alias("lines"), F.min("message").alias("example"))
    tokens = F.split("template", " ", -1)
    exploded = base.select("*", F.posexplode(tokens).alias("pos", "tok"))
    generalized = F.concat_ws(" ", F.transform(
        tokens, lambda x, i: F.when(i == F.col("pos"), F.lit("<*>")).otherwise(x)))
    masked = exploded.withColumn("generalized", generalized)
    w = Window.partitionBy("program", "generalized")
    masked = (masked.withColumn("variants", F.count(F.lit(1)).over(w))
              .withColumn("support", F.sum("lines").over(w)))
    pick = F.when(F.col("variants") >= min_variants,
                  F.struct("variants", "support", "generalized"))
    chosen = masked.groupBy("program", "template").agg(
        F.max(pick).alias("best"), F.first("lines").alias("lines"), F.first("example").alias("example"))
    merged = chosen.withColumn("template", F.coalesce(F.col("best.generalized"), F.col("template")))
    return (merged.groupBy("program", "template").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("variants"),
        F.min("example").alias("example"))
        .where(F.col("lines") >= min_support))


# ------------------------------------------------------------------ app events


def applog_value_stats_by_type(rows: DataFrame) -> DataFrame:
    return rows.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"),
        F.sum("value").alias("value_sum"), F.min("value").alias("value_min"),
        F.max("value").alias("value_max"), F.avg("value").alias("value_avg"))


# ------------------------------------------------------------------ telemetry


def reading_order():
    """Which of two readings of a device is newer: reading time, then
    arrival, shard and sequence number."""
    return F.struct("reading_ts", "arrival_ts", "shard_id", seq_order("sequence_number").alias("s"))


def telemetry_latest_state(rows: DataFrame) -> DataFrame:
    """Latest reading per device: reading time, then arrival, shard and
    sequence number; a late reading never replaces a newer one."""
    order = reading_order()
    latest = rows.groupBy("device_id").agg(F.max_by(
        F.struct("reading_ts", "status", "temperature", "tags", "location", "sequence_number"),
        order).alias("r"))
    return latest.select("device_id", "r.*")


def telemetry_hourly_rollup(rows: DataFrame) -> DataFrame:
    t = F.col("temperature")
    return rows.groupBy("device_id", utc_floor("reading_ts", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.count(t).alias("temp_readings"),
        F.avg(t).alias("temp_avg"), F.min(t).alias("temp_min"), F.max(t).alias("temp_max"),
        F.count(F.when(F.col("status") == "FAIL", 1)).alias("failures"))


def telemetry_anomalies(rows: DataFrame, threshold: float = 4.0, min_readings: int = 10) -> DataFrame:
    """Readings more than ``threshold`` population standard deviations from
    their device's mean temperature (devices with enough readings).

    Device statistics are one aggregation, joined back on device_id; Spark
    broadcasts them when small and shuffles otherwise.
    """
    temps = rows.where(F.col("temperature").isNotNull())
    stats = temps.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("temperature").alias("_m"),
        F.stddev_pop("temperature").alias("_s")).where(
        (F.col("_n") >= min_readings) & (F.col("_s") > 0))
    z = (F.col("temperature") - F.col("_m")) / F.col("_s")
    return (temps.join(stats, "device_id")
            .where(F.abs(F.col("temperature") - F.col("_m")) > threshold * F.col("_s"))
            .select("shard_id", "sequence_number", "device_id", "reading_ts", "temperature", z.alias("z")))


def telemetry_offline_gaps(rows: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    gaps = gaps_between_sessions(rows, "device_id", "reading_ts", gap_seconds)
    return gaps.select("device_id", "gap_start", "gap_end",
                       seconds_between("gap_end", "gap_start").alias("gap_seconds"))


def telemetry_tag_counts(rows: DataFrame) -> DataFrame:
    tagged = rows.select("device_id", F.explode(F.array_distinct("tags")).alias("tag"))
    return tagged.groupBy("tag").agg(F.count(F.lit(1)).alias("readings"),
                                     F.count_distinct("device_id").alias("devices"))


# ------------------------------------------------------------------ uploads

GZIP_MAGIC = bytes.fromhex("1f8b")
PNG_MAGIC = bytes.fromhex("89504e470d0a1a0a")


def payload_kind(data) -> F.Column:
    """empty, gzip, png, json, text or binary by content; null for null."""
    text = data.cast("string")
    first = F.regexp_extract(text, r"\A[\x{FEFF}\s]*+([\s\S])", 1)
    return (F.when(data.isNull(), F.lit(None))
            .when(F.octet_length(data) == 0, "empty")
            .when(F.substring(data, 1, 2) == F.lit(GZIP_MAGIC), "gzip")
            .when(F.substring(data, 1, 8) == F.lit(PNG_MAGIC), "png")
            .when(F.is_valid_utf8(text) & first.isin("[", "{"), "json")
            .when(F.is_valid_utf8(text), "text")
            .otherwise("binary"))


def payload_format_sniffing(records: DataFrame) -> DataFrame:
    return records.select("shard_id", "sequence_number", payload_kind(F.col("data")).alias("kind"),
                          F.coalesce(F.octet_length("data"), F.lit(0)).cast("bigint").alias("bytes"))


def payload_digests(records: DataFrame) -> DataFrame:
    """Records with the digests and length of their payload in place of it; empty and null payloads left out."""
    d = F.col("data")
    return records.where(F.octet_length(d) > 0).select(
        "shard_id", "sequence_number", "partition_key", "arrival_ts", F.md5(d).alias("content_md5"),
        F.sha2(d, 256).alias("content_sha256"), F.octet_length(d).cast("bigint").alias("bytes"))


def duplicate_upload_groups(digests: DataFrame) -> DataFrame:
    """Groups of byte-identical payloads sent more than once, from their digests."""
    return (digests.groupBy("content_md5", "content_sha256", "bytes")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("partition_key").alias("uploaders"),
                 F.min("arrival_ts").alias("first_arrival"))
            .where(F.col("copies") >= 2).drop("content_sha256"))


def upload_text_profile(rows: DataFrame) -> DataFrame:
    body = F.col("body")
    return rows.select(
        "shard_id", "sequence_number",
        F.char_length(body).cast("bigint").alias("chars"),
        (F.char_length(body) - F.char_length(F.replace(body, F.lit("\n"), F.lit("")))).cast("bigint")
        .alias("line_breaks"),
        body.startswith("\ufeff").alias("has_bom"),
        body.rlike(r"[^\x00-\x7F]").alias("non_ascii"),
        F.octet_length(body).cast("bigint").alias("bytes"))
