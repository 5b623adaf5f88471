"""Read, decode, transform and write a stream as one restartable job.

The sink is ``foreachBatch`` over Parquet tables, made exactly-once by two
rules:

* every micro-batch writes its rows into its own ``batch_id`` partitions
  with dynamic partition overwrite.  Spark's offset log replays a failed
  batch with the same offsets, and the replay *replaces* that batch's
  partitions, so a crash mid-write can never leave a batch twice.  The
  commit moves whole partition folders, so readers do not see partial rows.
* when records are deduplicated, a batch first drops copies within itself
  and then anti-joins the keys already written by *earlier* batches.  Copies
  are identical in every column, arrival time included, so only the
  ``arrival_day`` partitions the batch touches are consulted, and partition
  pruning keeps that lookup proportional to the batch, not the table.

Malformed rows go to a quarantine table with a reason, and each batch adds
per-field lineage counts beside the table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shardline.functions.columns import utc_day
from shardline.operators.decode.base import rejected, strict
from shardline.operators.schema import type_sql
from shardline.sources.landed import ENVELOPE as ENVELOPE_SCHEMA
from shardline.sources.landed import ENVELOPE_COLUMNS, RECORD_KEY

DAY = "arrival_day"
BATCH = "batch_id"
INGEST_KEEP = ENVELOPE_COLUMNS + [DAY]

Decoder = Callable[[DataFrame, list], DataFrame]


@dataclass
class IngestTables:
    """Folders of one ingest: the table, its quarantine, lineage, checkpoint."""

    root: str
    table: str = field(init=False)
    quarantine: str = field(init=False)
    lineage: str = field(init=False)
    checkpoint: str = field(init=False)

    def __post_init__(self):
        root = self.root.rstrip("/")
        self.table = f"{root}/table"
        self.quarantine = f"{root}/quarantine"
        self.lineage = f"{root}/lineage"
        self.checkpoint = f"{root}/checkpoint"


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException as exc:  # no table written yet
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A table written by an ingest, or an empty one if nothing was written."""
    if _exists(spark, path):
        return spark.read.parquet(path)
    if schema is None:
        raise FileNotFoundError(path)
    return spark.createDataFrame([], schema)


def write_batch_partitions(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(DAY, BATCH)
       .parquet(path))


def read_partitions(spark: SparkSession, path: str, column: str, values: list) -> DataFrame | None:
    """Only the ``column=value`` partition folders of a table, or None when
    none of them has been written.

    One glob over the wanted folders lists just those, so the listing grows
    with the values asked for, not with the table, and costs one call
    however many values there are."""
    names = sorted({v.isoformat() if hasattr(v, "isoformat") else str(v) for v in values})
    if not names:
        return None
    pick = names[0] if len(names) == 1 else "{" + ",".join(names) + "}"
    try:
        return spark.read.option("basePath", path).parquet(f"{path.rstrip('/')}/{column}={pick}")
    except AnalysisException as exc:  # none of these folders written yet
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def _not_written_before(df: DataFrame, path: str, batch_id: int, days: list,
                        arrivals: tuple | None = None) -> DataFrame:
    """Rows whose key no earlier batch wrote.

    Only the folders of the batch's arrival days are opened, so listing and
    reading grow with the batch, not the table; within them only row groups
    whose arrival times overlap the batch's are read (Parquet statistics),
    since a copy has the same arrival time as its original.
    """
    spark = df.sparkSession
    earlier = read_partitions(spark, path, DAY, days)
    if earlier is None:
        return df
    earlier = earlier.where(F.col(BATCH) != batch_id)
    if arrivals is not None and arrivals[0] is not None:
        earlier = earlier.where(F.col("arrival_ts").between(F.lit(arrivals[0]), F.lit(arrivals[1])))
    earlier = earlier.select(*RECORD_KEY, DAY)
    return df.join(earlier, RECORD_KEY + [DAY], "left_anti")


def balanced(df: DataFrame) -> DataFrame:
    """Rows of an arrival day together, in as many files as their size asks for.

    Adaptive execution measures the shuffled rows, merges small partitions and
    splits large ones (``spark.sql.adaptive.advisoryPartitionSizeInBytes``): a
    small batch writes one file per day, a backfill many files at once.
    """
    return df.hint("rebalance", F.col(DAY))


def lineage_counts(fields: list[str]) -> list[Column]:
    """Rows, and non-null values of each field."""
    return [F.count(F.lit(1)).alias("rows_read"), *(F.count(F.col(f"`{name}`")).alias(f"nn{i}") for i, name in enumerate(fields))]


def lineage_rows(good: DataFrame, fields: list[tuple[str, str]], *, reference_name: str,
                 stream: str) -> DataFrame:
    """One row per declared field: dataset, operation Read, stream, field,
    position, type, rows read and non-null values.  One aggregation pass."""
    return named_lineage(good.agg(*lineage_counts([name for name, _ in fields])), fields, reference_name, stream)


def named_lineage(counts: DataFrame, fields: list[tuple[str, str]], reference_name: str, stream: str) -> DataFrame:
    """The lineage rows for one row of ``lineage_counts``."""
    entries = F.array(*[
        F.struct(F.lit(name).alias("field"), F.lit(i + 1).alias("position"),
                 F.lit(ftype).alias("field_type"), F.col("rows_read"),
                 F.col(f"nn{i}").alias("non_null"))
        for i, (name, ftype) in enumerate(fields)])
    return counts.select(
        F.lit(reference_name).alias("reference_name"), F.lit("Read").alias("operation"),
        F.lit(stream).alias("stream"), F.inline(entries))


@dataclass
class IngestSpec:
    """What an ingest does with each batch of landed records."""

    decoder: Decoder
    dedup: bool = True
    transform: Callable[[DataFrame], DataFrame] | None = None
    stream_name: str | None = None
    reference_name: str | None = None
    lineage_fields: list[str] | None = None


def without_decoded_payloads(parsed: DataFrame) -> DataFrame:
    """Parsed records with the payloads of malformed ones only: the quarantine keeps those, the table keeps none."""
    return parsed.withColumn("data", F.when(F.size("_failures") > 0, F.col("data")))


def _batch_writer(spec: IngestSpec, tables: IngestTables):
    def write(batch: DataFrame, batch_id: int) -> None:
        records = batch.dropDuplicates(RECORD_KEY) if spec.dedup else batch
        records = records.withColumn(DAY, utc_day("arrival_ts"))
        parsed = without_decoded_payloads(spec.decoder(records, INGEST_KEEP)).persist()
        try:
            span = parsed.agg(F.collect_set(DAY).alias("days"), F.min("arrival_ts").alias("lo"),
                              F.max("arrival_ts").alias("hi")).first()
            days, arrivals = list(span["days"]), (span["lo"], span["hi"])
            good = strict(parsed).drop("data")
            bad = rejected(parsed).select(*INGEST_KEEP, "reason")
            if spec.stream_name is not None:
                bad = bad.withColumn("stream_name", F.lit(spec.stream_name))
            if spec.transform is not None:
                good = spec.transform(good)
            if spec.dedup:
                good = _not_written_before(good, tables.table, batch_id, days, arrivals)
                bad = _not_written_before(bad, tables.quarantine, batch_id, days, arrivals)
            good = balanced(good).withColumn(BATCH, F.lit(batch_id))
            counted = Observation()
            if spec.lineage_fields:
                # Counted while the rows are written, so they are neither kept nor read again.
                good = good.observe(counted, *lineage_counts(spec.lineage_fields))
            write_batch_partitions(good, tables.table)
            write_batch_partitions(balanced(bad).withColumn(BATCH, F.lit(batch_id)), tables.quarantine)
            if spec.lineage_fields:
                types = {f.name: type_sql(f.dataType).lower() for f in good.schema.fields}
                fields = [(name, types[name]) for name in spec.lineage_fields]
                counts = {"rows_read": 0, **{f"nn{i}": 0 for i in range(len(fields))}, **counted.get}
                counts = batch.sparkSession.createDataFrame([tuple(counts.values())], ", ".join(f"{c} long" for c in counts))
                rows = named_lineage(counts, fields, spec.reference_name or "", spec.stream_name or "")
                (rows.coalesce(1).write.mode("overwrite")
                 .parquet(f"{tables.lineage}/{BATCH}={batch_id}"))
        finally:
            parsed.unpersist()
    return write


def start_ingest(stream: DataFrame, spec: IngestSpec, tables: IngestTables, *,
                 interval_ms: int | None = None) -> StreamingQuery:
    """Start the ingest; ``interval_ms`` is the time between progress saves.

    Spark saves progress once per micro-batch, so the save interval becomes
    the trigger interval.  Without one the query drains what has landed
    (``availableNow``) and stops.
    """
    if interval_ms is not None and int(interval_ms) <= 0:
        raise ValueError("the save interval must be a positive number of milliseconds")
    writer = (stream.writeStream.foreachBatch(_batch_writer(spec, tables))
              .option("checkpointLocation", tables.checkpoint))
    if interval_ms is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{int(interval_ms)} milliseconds")
    return writer.start()


def run_ingest(stream: DataFrame, spec: IngestSpec, tables: IngestTables) -> IngestTables:
    """Drain what has landed and wait for it; raises if the query failed."""
    query = start_ingest(stream, spec, tables)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return tables


def lineage_table(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """The lineage of all batches of an ingest, one row per field."""
    schema = T.StructType([
        T.StructField("reference_name", T.StringType()), T.StructField("operation", T.StringType()),
        T.StructField("stream", T.StringType()), T.StructField("field", T.StringType()),
        T.StructField("position", T.IntegerType()), T.StructField("field_type", T.StringType()),
        T.StructField("rows_read", T.LongType()), T.StructField("non_null", T.LongType())])
    rows = read_table(spark, tables.lineage, schema)
    return (rows.groupBy("reference_name", "operation", "stream", "field", "position", "field_type")
            .agg(F.sum("rows_read").cast("bigint").alias("rows_read"),
                 F.sum("non_null").cast("bigint").alias("non_null")))


def ingest_to_table(df: DataFrame, path: str, *, checkpoint: str | None = None,
                    decoder: Decoder, transform: Callable[[DataFrame], DataFrame] | None = None,
                    dedup: bool = True, interval_ms: int | None = None) -> StreamingQuery:
    """Read, decode, transform and write a stream as one restartable job.

    ``path`` is the job's folder (table, quarantine, lineage); the checkpoint
    defaults to a folder inside it.  Returns the running query.
    """
    tables = IngestTables(path)
    if checkpoint is not None:
        tables.checkpoint = checkpoint
    spec = IngestSpec(decoder=decoder, dedup=dedup, transform=transform)
    return start_ingest(df, spec, tables, interval_ms=interval_ms)


def ingest_lineage(df: DataFrame, reference_name: str, stream: str,
                   fields: list[str] | None = None) -> DataFrame:
    """Audit rows of a read: one row per field with dataset, operation Read,
    stream, position, type, rows read and non-null values (one pass)."""
    names = fields or [c for c in df.columns if c not in ENVELOPE_COLUMNS + [DAY, BATCH]]
    types = {f.name: type_sql(f.dataType).lower() for f in df.schema.fields}
    return lineage_rows(df, [(n, types[n]) for n in names], reference_name=reference_name,
                        stream=stream)


def written_table(spark: SparkSession, tables: IngestTables, spec: IngestSpec, *,
                  widened: bool = False) -> DataFrame:
    """The table an ingest wrote; empty, with the decoded columns, when no
    batch had a well-formed row.  With ``widened``, older files are read in the
    wider types that ``spec`` now decodes to."""
    empty = spark.createDataFrame([], ENVELOPE_SCHEMA).withColumn(DAY, F.current_date())
    good = strict(spec.decoder(empty, INGEST_KEEP)).drop("data")
    if spec.transform is not None:
        good = spec.transform(good)
    schema = good.withColumn(BATCH, F.lit(0)).schema
    if widened and _exists(spark, tables.table):
        return spark.read.schema(schema).parquet(tables.table)
    return read_table(spark, tables.table, schema)
