"""A model of normal device behaviour and an anomaly score per reading.

Each reading becomes a set of named features: its temperature, whether its
status is WARN or FAIL, and the logarithm of every counter it reports.  The
model is the mean and population standard deviation of every feature per
device, with the same statistics over all devices as the fallback for a
device that has too few readings of a feature.  Training is one grouped
aggregation; scoring is a join of the readings' features with the model
(the fallback rows are one per feature; they are broadcast after their count
is checked, since counter names are an open vocabulary).

A reading's score is its largest absolute z-score over its features, and the
feature that gave it is reported, so an operator sees why a reading was
flagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardline.operators.streams_audit import bounded_broadcast

MIN_DEVICE_READINGS = 10
MIN_STD = 1e-6


def reading_features(readings: DataFrame) -> DataFrame:
    """Long form: one row per (reading, feature, value)."""
    counters = F.transform(
        F.map_entries(F.coalesce("counters", F.create_map().cast("map<string,bigint>"))),
        lambda e: F.struct(F.concat(F.lit("counter:"), e["key"]).alias("feature"),
                           F.log1p(F.greatest(e["value"].cast("double"), F.lit(0.0))).alias("value")))
    fixed = F.array(
        F.struct(F.lit("temperature").alias("feature"), F.col("temperature").cast("double").alias("value")),
        F.struct(F.lit("status:WARN").alias("feature"),
                 (F.col("status") == "WARN").cast("double").alias("value")),
        F.struct(F.lit("status:FAIL").alias("feature"),
                 (F.col("status") == "FAIL").cast("double").alias("value")))
    return (readings.select("shard_id", "sequence_number", "device_id", "reading_ts",
                            F.inline(F.concat(fixed, counters)))
            .where(F.col("value").isNotNull()))


def train_anomaly_model(readings: DataFrame) -> DataFrame:
    """Per device and feature (and per feature over all devices, with a null
    device_id): readings, mean and population standard deviation."""
    feats = reading_features(readings)
    stats = [F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
             F.stddev_pop("value").alias("raw_std")]
    per_device = feats.groupBy("device_id", "feature").agg(*stats)
    overall = feats.groupBy("feature").agg(*stats).withColumn("device_id", F.lit(None).cast("bigint"))
    return per_device.unionByName(overall).withColumn("std", _effective_std())


def _effective_std():
    """Spread used for z-scores.  Status indicators use a Laplace-smoothed
    Bernoulli spread, so a status never seen in training still scores high;
    a constant measurement gets a small floor relative to its level."""
    n, mean = F.col("n"), F.col("mean")
    p = (n * mean + 1) / (n + 2)
    indicator = F.sqrt(p * (1 - p))
    floor = F.abs(mean) * 1e-3 + F.lit(MIN_STD)
    return (F.when(F.col("feature").startswith("status:"), indicator)
            .otherwise(F.greatest(F.col("raw_std"), floor)))


def score_readings(readings: DataFrame, model: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Score every reading against the model: largest |z| and its feature."""
    feats = reading_features(readings)
    device = model.where(F.col("device_id").isNotNull() & (F.col("n") >= MIN_DEVICE_READINGS))
    overall = bounded_broadcast(model.where(F.col("device_id").isNull()).select(
        "feature", F.col("mean").alias("g_mean"), F.col("std").alias("g_std")))
    joined = (feats.join(device.select("device_id", "feature", "mean", "std"),
                         ["device_id", "feature"], "left")
              .join(overall, "feature", "left")
              .withColumn("std", F.when(F.col("mean").isNotNull(), F.col("std")).otherwise(F.col("g_std")))
              .withColumn("mean", F.coalesce("mean", "g_mean")))
    z = F.abs(F.col("value") - F.col("mean")) / F.col("std")
    scored = joined.select("shard_id", "sequence_number", "device_id", "reading_ts", "feature", z.alias("z"))
    best = scored.groupBy("shard_id", "sequence_number", "device_id", "reading_ts").agg(
        F.max_by(F.struct("z", "feature"), "z").alias("b"))
    return best.select("shard_id", "sequence_number", "device_id", "reading_ts",
                       F.col("b.z").alias("score"), F.col("b.feature").alias("top_feature"),
                       (F.col("b.z") > threshold).alias("anomaly"))
