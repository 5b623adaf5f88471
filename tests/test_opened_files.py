"""Which files readers open and writers leave behind, on small landings made up for the test.

Files that must stay closed are overwritten with text that no reader accepts.
"""

import datetime as dt
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from shardline.operators.streams_audit import resume_from_saved_positions, spans_beyond
from shardline.sources.file_spans import read_files_of, saved_file_spans
from shardline.sources.landed import ENVELOPE, read_landed, shard_stream, shard_union, stream_scan
from shardline.streaming.ingest import DAY, IngestSpec, IngestTables, balanced, lineage_table, run_ingest
from shardline.plans.streams import STREAMS

T0 = dt.datetime(2024, 3, 1)


def land(spark, folder, *records, by_shard=False):
    """One file of (sequence number, shard) records; returns its path."""
    before = set(Path(folder).glob("**/*.parquet"))
    rows = [(seq, "u", T0 + dt.timedelta(seconds=len(seq)), b"x", shard) for seq, shard in records]
    writer = spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append")
    (writer.partitionBy("shard_id") if by_shard else writer).parquet(folder)
    return sorted(set(Path(folder).glob("**/*.parquet")) - before)


def spoil(*files):
    for file in files:
        file.write_bytes(b"not a table")
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)


def drained(stream, root):
    query = stream.writeStream.format("parquet").option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start(f"{root}/out")
    query.awaitTermination()
    return sorted((r.shard_id, r.sequence_number) for r in read_landed(stream.sparkSession, f"{root}/out").collect())


def test_latest_never_opens_the_backlog(spark, tmp_path):
    landing, root = f"{tmp_path}/in coming", str(tmp_path)
    backlog = land(spark, landing, ("9", "a"), ("10", "a")) + land(spark, landing, ("5", "b"))
    start = lambda: stream_scan(spark, landing, start="LATEST", checkpoint=f"{root}/checkpoint")
    start()
    spoil(*backlog)
    assert drained(start(), root) == []
    land(spark, landing, ("10", "a"), ("11", "a"), ("1", "c"))
    assert drained(start(), root) == [("a", "11"), ("c", "1")]


def test_resuming_opens_only_files_beyond_the_saves(spark, tmp_path):
    landing, spans = f"{tmp_path}/landing", f"{tmp_path}/spans"
    old = land(spark, landing, ("8", "a"), ("9", "a"), ("3", "done"))
    saved_file_spans(spark, landing, spans)
    spoil(*old)
    land(spark, landing, ("9", "a"), ("10", "a"), ("2", "new"))
    found = saved_file_spans(spark, landing, spans)
    assert found.count() == 4
    saves = spark.createDataFrame(
        [("app", "s", "a", "9", 1, "w", T0), ("app", "s", "done", "SHARD_END", 1, "w", T0), ("other", "s", "a", "1", 1, "w", T0)],
        "app_name string, stream_name string, shard_id string, checkpoint string, lease_counter long, lease_owner string, saved_ts timestamp")
    beyond = spans_beyond(found, saves, "app", "s")
    assert {Path(unquote(urlparse(r.file).path)).name for r in beyond.collect()} == {p.name for p in Path(landing).glob("*.parquet")} - {p.name for p in old}
    rest = resume_from_saved_positions(read_files_of(spark, landing, beyond), saves, "app", "s")
    assert sorted((r.shard_id, r.sequence_number) for r in rest.collect()) == [("a", "10"), ("new", "2")]


def test_a_shard_is_read_from_its_own_folder(spark, tmp_path):
    landing = f"{tmp_path}/landing"
    files = land(spark, landing, ("1", "a"), ("2", "b"), ("3", "c"), ("3", "c"), by_shard=True)
    spoil(*(f for f in files if f.parent.name == "shard_id=b"))
    assert drained(shard_union(*(shard_stream(spark, landing, s) for s in "aca")), str(tmp_path)) == [("a", "1")] * 2 + [("c", "3")] * 2


@pytest.fixture
def small_files(spark):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100kb")
    yield
    spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")


def test_files_follow_the_size_of_a_batch(spark, tmp_path, small_files):
    def files(rows):
        days = spark.range(rows).repartition(8).selectExpr(f"date_add(date'2024-03-01', cast(id % 3 as int)) as {DAY}", "sha2(cast(id as string), 256) as text")
        balanced(days).write.partitionBy(DAY).parquet(f"{tmp_path}/{rows}")
        return [len(list(day.glob("*.parquet"))) for day in Path(f"{tmp_path}/{rows}").glob(f"{DAY}=*")]

    assert files(300) == [1, 1, 1]
    assert len(files(60_000)) == 3 and min(files(60_001)) > 3


def test_lineage_counts_what_was_written(spark, tmp_path):
    landing = f"{tmp_path}/landing"
    payloads = [b"ann,pen,1,2.5", b"ann,pen,1,2.5", b"broken", b"bob,cup,2,1"]
    for batch in (payloads, payloads[2:3]):  # the second batch has no good row
        rows = [(str(i), "u", T0, p, "a") for i, p in enumerate(batch, start=10 * len(batch))]
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(landing)
    tables = IngestTables(f"{tmp_path}/ingest")
    spec = IngestSpec(decoder=STREAMS["purchases"].decode, stream_name="purchases", reference_name="r", lineage_fields=["user", "price"])
    run_ingest(stream_scan(spark, landing, max_files_per_trigger=1), spec, tables)
    found = {(r.field, r.field_type, r.rows_read, r.non_null) for r in lineage_table(spark, tables).collect()}
    assert found == {("user", "string", 3, 3), ("price", "double", 3, 3)}
