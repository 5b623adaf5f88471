"""Landed streams: records of a stream written as Parquet files of the envelope.

Every source returns the record envelope::

    sequence_number STRING, partition_key STRING, arrival_ts TIMESTAMP,
    data BINARY, shard_id STRING

The schema is declared, never inferred, so a stream that starts on an empty
folder still has the right columns.  A landed stream is a folder of files
(optionally with ``shard_id=`` subfolders) or one Parquet file; both can be
read as a batch or as an unbounded stream.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.functions.columns import seq_gt, seq_order
from shardline.sources.envelope import ENVELOPE, ENVELOPE_COLUMNS, saved_table
from shardline.sources.file_spans import file_names, file_spans

RECORD_KEY = ["shard_id", "sequence_number"]

TRIM_HORIZON = "TRIM_HORIZON"
LATEST = "LATEST"
START_POSITIONS = (TRIM_HORIZON, LATEST)

# Shard tips are broadcast to the stream only below this many shards; a
# stream with more shards is joined by a shuffle instead.
BROADCAST_SHARD_LIMIT = 100_000

# A backlog is read in micro-batches of about this many bytes of files.
BATCH_BYTES = 64 << 30


def resolve_start(start: str | None) -> str:
    """Start position by name, ignoring case; missing means LATEST.

    An unknown name is refused: silently reading from the tip would skip the
    whole backlog.
    """
    if start is None:
        return LATEST
    name = start.strip().upper()
    if name not in START_POSITIONS:
        raise ValueError(f"unknown start position {start!r}; use TRIM_HORIZON or LATEST")
    return name


def _split_file(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """(folder, file name filter) for a single file, (path, None) for a folder.

    The file system tells which it is: folders are often named like files.
    """
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(place) and files.getFileStatus(place).isFile():
        return place.getParent().toString(), place.getName()
    return path, None


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a landed stream in the envelope, all records."""
    return spark.read.schema(ENVELOPE).parquet(path).select(*ENVELOPE_COLUMNS)


def _stream_reader(spark: SparkSession, path: str, max_files_per_trigger: int | None):
    folder, name = _split_file(spark, path)
    reader = spark.readStream.schema(ENVELOPE)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(folder)


def _spans_at_start(spark: SparkSession, path: str, checkpoint: str) -> DataFrame:
    """The files present when the stream first started, with the tip of each shard in them; computed and saved once.

    Computing them anew after a restart would skip whatever arrived while the
    job was down, so they live beside the checkpoint.
    """
    folder = f"{checkpoint.rstrip('/')}/start_spans"
    if (saved := saved_table(spark, folder)) is not None:
        return saved
    file_spans(spark, path).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def stream_scan(spark: SparkSession, path: str, *, start: str | None = TRIM_HORIZON,
                checkpoint: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed stream as an unbounded DataFrame of envelope records.

    ``start`` applies only when the checkpoint holds no saved position (a
    restarted query resumes from its checkpoint's offsets, whatever the
    start).  TRIM_HORIZON reads from the oldest retained record.  LATEST
    reads only records after each shard's tip at the first start, and all
    records of shards first seen later; it needs ``checkpoint`` to keep those
    tips.  The files present at that start are never opened by the stream.
    """
    position = resolve_start(start)
    stream = _stream_reader(spark, path, max_files_per_trigger)
    if position == TRIM_HORIZON:
        return stream
    if checkpoint is None:
        raise ValueError("start position LATEST needs a checkpoint folder to keep the tips")
    backlog = _spans_at_start(spark, path, checkpoint)
    if names := file_names(backlog):
        stream = stream.where(~F.col("_metadata.file_path").isin(names))
    tips = (backlog.groupBy("shard_id").agg(F.max(seq_order("last_sequence_number")).alias("_tip"))
            .select("shard_id", F.col("_tip.digits").alias("tip_sequence_number")))
    if tips.count() <= BROADCAST_SHARD_LIMIT:
        tips = F.broadcast(tips)
    joined = stream.join(tips, "shard_id", "left")
    keep = F.col("tip_sequence_number").isNull() | seq_gt("sequence_number", "tip_sequence_number")
    return joined.where(keep).select(*ENVELOPE_COLUMNS)


def start_trim_horizon(spark: SparkSession, path: str, **kwargs) -> DataFrame:
    """Stream from the oldest retained record."""
    return stream_scan(spark, path, start=TRIM_HORIZON, **kwargs)


def start_latest(spark: SparkSession, path: str, checkpoint: str, **kwargs) -> DataFrame:
    """Stream only what arrives after the first start."""
    return stream_scan(spark, path, start=LATEST, checkpoint=checkpoint, **kwargs)


def shard_stream(spark: SparkSession, path: str, shard_id: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """One shard of a stream landed in ``shard_id=`` folders, from its oldest record.

    Only the shard's own folder is listed and read, so reading N shards as N
    streams opens every file once.
    """
    stream = _stream_reader(spark, f"{path.rstrip('/')}/shard_id={shard_id}", max_files_per_trigger)
    return stream.withColumn("shard_id", F.lit(shard_id)).select(*ENVELOPE_COLUMNS)


def shard_union(*streams: DataFrame) -> DataFrame:
    """UNION ALL of separately read shard streams: duplicates kept, no order."""
    if not streams:
        raise ValueError("shard_union needs at least one stream")
    return reduce(lambda a, b: a.unionByName(b), streams)


def shard_parallel_scan(records: DataFrame) -> DataFrame:
    """Rows and position range of every shard present in a landed stream.

    Partial aggregates are computed per input partition before the shuffle by
    shard, so a hot shard costs no more than a cold one after the map side.
    """
    agg = records.groupBy("shard_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("sequence_number").alias("records"),
        F.min(seq_order("sequence_number")).alias("_first"),
        F.max(seq_order("sequence_number")).alias("_last"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )
    return agg.select(
        "shard_id", "rows", "records",
        F.col("_first.digits").alias("first_sequence_number"),
        F.col("_last.digits").alias("last_sequence_number"),
        "first_arrival", "last_arrival")


def redelivery_dedup(records: DataFrame) -> DataFrame:
    """One row per (shard_id, sequence_number).

    Redelivered copies are identical in every column, so any copy will do;
    producer retries carry new sequence numbers and all stay.
    """
    return records.dropDuplicates(RECORD_KEY).select(*ENVELOPE_COLUMNS)
