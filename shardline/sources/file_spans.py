"""Which positions each file of a landed stream holds, so that readers open only the files they need.

A record's position is a decimal integer of any length, stored as text. The statistics
in the files compare text, so they cannot tell where a position lies. The
spans can: one row for each file and shard, with the least and greatest position
as numbers. Building them reads three narrow columns and no payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardline.functions.columns import seq_order
from shardline.sources.envelope import ENVELOPE, ENVELOPE_COLUMNS, saved_table

SPANS = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("shard_id", T.StringType()),
    T.StructField("first_sequence_number", T.StringType()), T.StructField("last_sequence_number", T.StringType()),
    T.StructField("last_arrival", T.TimestampType())])

#: Most files that a read names one by one. With more of them, all are opened, and rows are told apart by position alone.
MOST_NAMED_FILES = 100_000


def file_spans(spark: SparkSession, path: str, known: list[str] | None = None) -> DataFrame:
    """Positions per file and shard of a landed stream, without the ``known`` files."""
    files = spark.read.schema(ENVELOPE).parquet(path).withColumn("file", F.col("_metadata.file_path"))
    if known:
        files = files.where(~F.col("_metadata.file_path").isin(known))
    spans = files.groupBy("file", "shard_id").agg(
        F.min(seq_order("sequence_number")).alias("_first"), F.max(seq_order("sequence_number")).alias("_last"),
        F.max("arrival_ts").alias("last_arrival"))
    return spans.select("file", "shard_id", F.col("_first.digits").alias("first_sequence_number"),
                        F.col("_last.digits").alias("last_sequence_number"), "last_arrival")


def file_names(spans: DataFrame) -> list[str] | None:
    """The files of the spans, or None if there are too many to name."""
    names = [r.file for r in spans.select("file").distinct().limit(MOST_NAMED_FILES + 1).collect()]
    return names if len(names) <= MOST_NAMED_FILES else None


def saved_file_spans(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """The spans kept in ``folder``, after adding those of files that landed since; older files are not opened again."""
    saved = saved_table(spark, folder)
    known = file_names(saved) if saved is not None else []
    if known is None:  # too many to name: look at all files, add what is new
        new = file_spans(spark, path).join(saved.select("file").distinct(), "file", "left_anti")
    else:
        new = file_spans(spark, path, known)
    new.write.mode("append").parquet(folder)
    return spark.read.schema(SPANS).parquet(folder)


def read_files_of(spark: SparkSession, path: str, spans: DataFrame) -> DataFrame:
    """Batch read of a landed stream that opens only the files of the given spans."""
    records, names = spark.read.schema(ENVELOPE).parquet(path), file_names(spans)
    if names is not None:
        records = records.where(F.col("_metadata.file_path").isin(names))
    return records.select(*ENVELOPE_COLUMNS)
