"""SSH logins that follow failed attempts from the same address.

A failed attempt counts for the next login from its address. That login is
sought within the hour first, and only where an hour has none in a later one,
over one row per address and hour. So an address with a large share of all
lines is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardline.functions.columns import seq_order, utc_floor
from shardline.operators.reports import FAILED_PASSWORD

ACCEPTED = r"\AAccepted [^ ]+ for ([^ ]+) from ([^ ]+) port [0-9]+ ssh2\z"


def logins_after_failures(rows: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """One row per login with failed attempts since the address's last login, from ingested system log lines."""
    message = F.col("message")
    accepted, failed = (F.regexp_extract(message, p, 2) for p in (ACCEPTED, FAILED_PASSWORD))
    attempts = rows.where((F.col("program") == "sshd") & message.rlike(f"{ACCEPTED}|{FAILED_PASSWORD}")).select(
        F.when(accepted != "", accepted).otherwise(failed).alias("source_ip"),
        F.when(accepted != "", F.regexp_extract(message, ACCEPTED, 1)).otherwise(F.regexp_extract(message, FAILED_PASSWORD, 1)).alias("user"),
        (accepted != "").alias("accepted"), "host", "event_ts", utc_floor("event_ts", bucket_seconds).alias("_bucket"),
        F.struct("event_ts", "arrival_ts", "shard_id", seq_order("sequence_number").alias("position")).alias("_order"))
    login = F.when(F.col("accepted"), F.struct("_order", "host", "user"))
    later_first = Window.partitionBy("source_ip", "_bucket").orderBy(F.col("_order").desc())
    attempts = attempts.withColumn("_login", F.last(login, ignorenulls=True).over(later_first.rowsBetween(Window.unboundedPreceding, 0)))
    # The first login of each address's next hours, for the failures after an hour's last login.
    hours = attempts.groupBy("source_ip", "_bucket").agg(F.min(login).alias("_first"))
    after = Window.partitionBy("source_ip").orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("source_ip", "_bucket", F.last("_first", ignorenulls=True).over(after).alias("_next"))
    failures = attempts.where(~F.col("accepted"))
    found = failures.where("_login is not null").drop("_bucket").unionByName(
        failures.where("_login is null").join(hours.where("_next is not null"), ["source_ip", "_bucket"])
        .withColumn("_login", F.col("_next")).drop("_next", "_bucket"))
    return found.groupBy("source_ip", "_login").agg(
        F.count("*").alias("failures"), F.count_distinct("user").alias("users_tried"),
        F.count_distinct("host").alias("hosts_tried"), F.min("event_ts").alias("first_failure_ts"),
    ).select(
        F.col("_login._order.shard_id").alias("shard_id"), F.col("_login._order.position.digits").alias("sequence_number"),
        "source_ip", "_login.host", "_login.user", F.col("_login._order.event_ts").alias("event_ts"),
        "failures", "users_tried", "hosts_tried", "first_failure_ts")
