"""Upkeep of ingested tables: replay the quarantine after a schema fix, and merge small files.

Neither job changes or removes what the ingest wrote, so a stop at any moment
leaves every record readable. Each writes its result beside the table and then
adds one row to a log; only results in the log count. The ingest's own files
also serve its search for redelivered copies. An operator may remove merged
files once the stream can no longer deliver their records again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardline.operators.decode.base import rejected, strict
from shardline.sources.landed import ENVELOPE, RECORD_KEY
from shardline.streaming.ingest import (
    BATCH, DAY, INGEST_KEEP, Decoder, IngestTables, balanced, read_table, write_batch_partitions,
)

#: Size that merged files should have.
FILE_BYTES = 512 << 20

#: Columns of a quarantine, for ingests that had no malformed record.
QUARANTINE = T.StructType([*ENVELOPE, T.StructField("reason", T.StringType()), T.StructField("stream_name", T.StringType()),
                           T.StructField(BATCH, T.IntegerType()), T.StructField(DAY, T.DateType())])

LOG = "number int, upto int, downto int, folder string"


def _last_entry(spark: SparkSession, log: str) -> Row | None:
    """The newest entry of a job's log."""
    entries = read_table(spark, log, T.StructType.fromDDL(LOG))
    return entries.orderBy(F.desc("number")).first()


def _add_entry(spark: SparkSession, log: str, *entry) -> None:
    spark.createDataFrame([entry], LOG).coalesce(1).write.mode("append").parquet(log)


# ------------------------------------------------------------------ quarantine


def quarantined(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """The records now in quarantine: what the last replay left there, and what later batches added."""
    rows = read_table(spark, tables.quarantine, QUARANTINE)
    last = _last_entry(spark, f"{tables.root}/replays")
    if last is None:
        return rows
    return rows.where(F.col(BATCH) > last.upto).unionByName(spark.read.schema(rows.schema).parquet(last.folder))


def replay_quarantine(spark: SparkSession, tables: IngestTables, decoder: Decoder) -> None:
    """Judge the quarantined records again and move those that now pass to the table.

    They join the table as a batch of their own with a negative number, which
    a replay that was stopped writes again in the same place. The others stay
    in quarantine with their new reason.
    """
    log = f"{tables.root}/replays"
    last = _last_entry(spark, log)
    number = last.number + 1 if last else 1
    rows = quarantined(spark, tables)
    upto = rows.agg(F.max(BATCH)).first()[0]
    if upto is None:
        return
    keep = [*INGEST_KEEP, *(c for c in rows.columns if c not in (*INGEST_KEEP, "reason"))]
    parsed = decoder(rows.select(*keep), keep)
    others = [c for c in keep if c not in INGEST_KEEP]
    good = balanced(strict(parsed).drop("data", *others))
    write_batch_partitions(good.withColumn(BATCH, F.lit(-number)), tables.table)
    folder = f"{tables.root}/kept/{uuid.uuid4().hex}"
    rejected(parsed).select(*keep, "reason").write.parquet(folder)
    _add_entry(spark, log, number, max(upto, last.upto if last else upto), None, folder)


# ------------------------------------------------------------------ small files


def _current_parts(spark: SparkSession, tables: IngestTables, schema: T.StructType | None) -> list[DataFrame]:
    """The batches written since the last merge, and the merged files if there are any."""
    read = spark.read.schema(schema) if schema is not None else spark.read
    rows = read.parquet(tables.table)
    last = _last_entry(spark, f"{tables.root}/compactions")
    if last is None:
        return [rows]
    later = rows.where((F.col(BATCH) > last.upto) | (F.col(BATCH) < last.downto))
    return [later, spark.read.schema(rows.schema).parquet(last.folder)]


def current_table(spark: SparkSession, tables: IngestTables, schema: T.StructType | None = None) -> DataFrame:
    """All rows of an ingested table: the merged files, and the batches written since.

    ``schema`` is needed where a replay widened a column.
    """
    return reduce(DataFrame.unionByName, _current_parts(spark, tables, schema))


def files_per_day(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """Data files that hold current rows of each arrival day, and their bytes."""
    files = [part.select(DAY, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("bytes"))
             for part in _current_parts(spark, tables, None)]
    return reduce(DataFrame.unionByName, files).distinct().groupBy(DAY).agg(F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))


def compact_table(spark: SparkSession, tables: IngestTables, schema: T.StructType | None = None,
                  file_bytes: int = FILE_BYTES) -> None:
    """Write the table's rows again in files of about ``file_bytes``, never more of them than before."""
    log = f"{tables.root}/compactions"
    last = _last_entry(spark, log)
    rows = current_table(spark, tables, schema)
    span = rows.agg(F.max(BATCH).alias("upto"), F.min(BATCH).alias("downto")).first()
    if span.upto is None:
        return
    parts = F.least("files", F.ceil(F.col("bytes") / file_bytes)).cast("int")
    days = files_per_day(spark, tables).select(DAY, F.greatest(parts, F.lit(1)).alias("_parts"))
    total = days.agg(F.sum("_parts")).first()[0]
    part = F.pmod(F.xxhash64(*RECORD_KEY), F.col("_parts"))
    folder = f"{tables.root}/compacted/{uuid.uuid4().hex}"
    (rows.join(days, DAY).repartition(total, DAY, part).drop("_parts")
     .write.partitionBy(DAY).parquet(folder))
    _add_entry(spark, log, last.number + 1 if last else 1, span.upto, min(span.downto, 0), folder)
