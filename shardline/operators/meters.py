"""Meter readings that arrive many to a payload, one ``METER,KWH`` line each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardline.functions.columns import payload_text, strip_line_ending, valid_utf8

READING_LINE = r"\A([^,\r\n]+),([0-9]{1,9}(?:\.[0-9]{1,3})?)\z"
KWH = "decimal(12,3)"


def meter_readings(records: DataFrame) -> DataFrame:
    """(shard_id, sequence_number, arrival_ts, meter, kwh, _reason): a row for each line of each payload.

    A malformed line has a reason and no reading, and leaves the payload's other
    lines as they are. A null, empty or unreadable payload gives one such row.
    """
    text = payload_text("data")
    whole = F.when(F.col("data").isNull(), "null").when(~valid_utf8("data"), "utf8").when(F.length("data") == 0, "empty")
    entry = lambda whole, line: F.struct(whole.cast("string").alias("_whole"), line.cast("string").alias("line"))
    lines = F.transform(F.split(strip_line_ending(text), "\r?\n", -1), lambda line: entry(F.lit(None), line))
    # The payload's own verdict travels with its lines; as a column beside them, Spark would judge the payload again for each line.
    entries = F.when(whole.isNull(), lines).otherwise(F.array(entry(whole, F.lit(None))))
    rows = records.select("shard_id", "sequence_number", "arrival_ts", F.inline(entries))
    meter, kwh = (F.nullif(F.regexp_extract("line", READING_LINE, i), F.lit("")) for i in (1, 2))
    return rows.select(
        "shard_id", "sequence_number", "arrival_ts", meter.alias("meter"), kwh.cast(KWH).alias("kwh"),
        F.coalesce("_whole", F.when(kwh.isNull(), F.concat(F.lit("no reading: "), "line"))).alias("_reason"))


def daily_consumption(readings: DataFrame) -> DataFrame:
    """Readings and exact energy per meter and ``day``."""
    return readings.groupBy("meter", "day").agg(
        F.count("*").alias("readings"), F.sum("kwh").cast("decimal(28,3)").alias("kwh"))
