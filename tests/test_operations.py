"""Jobs for running streams in production, against SQL and against their own laws."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from compare import compare
from shardline.operators import meters, order_history
from shardline.plans import operations as ops
from shardline.plans import queries as q
from shardline.plans.operations_sql import BY_NAME
from shardline.plans.streams import STREAMS, table_path
from shardline.sources.landed import read_landed, stream_scan
from shardline.streaming import maintenance
from shardline.streaming.ingest import BATCH, DAY, IngestTables, run_ingest

KEY = ["shard_id", "sequence_number"]


@pytest.mark.parametrize("name", sorted(BY_NAME))
def test_job_matches_reference_sql(spark, sf001, name):
    ok, message = compare(getattr(ops, name)(spark, sf001), sf001, BY_NAME[name])
    assert ok, message


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def purchase_ingest(spark, sf001, root, files=4):
    """The purchases ingested in several batches from a landing of several files."""
    landing = f"{root}/landing"
    read_landed(spark, table_path(sf001, "purchase_records")).repartition(files).write.parquet(landing)
    tables = IngestTables(f"{root}/ingest")
    source = stream_scan(spark, landing, max_files_per_trigger=1)
    return run_ingest(source, q.stream_spec("purchases"), tables)


def test_a_sound_ingest_is_complete(spark, sf001):
    days = ops.ingest_completeness_audit(spark, sf001).collect()
    assert {d.stream_name for d in days} == set(STREAMS)
    assert all((d.missing, d.repeated) == (0, 0) and d.written + d.quarantined == d.records <= d.received for d in days)


def test_replay_equals_one_ingest_under_the_relaxed_schema(spark, sf001):
    got = ops.ingest_replay_from_quarantine(spark, sf001)
    relaxed = q.strict(q.parse_payload(q.landed(spark, sf001, "purchases"), "csv", ops.RELAXED_PURCHASE_SCHEMA,
                                       keep=[*KEY, "arrival_ts"])).distinct()
    assert rows(got.drop("replayed")) == rows(relaxed.select(*got.columns[:-1]))
    first = q.purchase_stream_ingest(spark, sf001)
    assert rows(got.where("not replayed").select(*KEY)) == rows(first.select(*KEY))
    assert got.where("replayed").count() > 0


def test_a_stopped_replay_loses_and_repeats_nothing(spark, sf001, tmp_path, monkeypatch):
    tables = purchase_ingest(spark, sf001, tmp_path, files=2)
    before = maintenance.quarantined(spark, tables).count() + spark.read.parquet(tables.table).count()

    def decoder(df, keep):
        return q.parse_payload(df, "csv", ops.RELAXED_PURCHASE_SCHEMA, keep=keep)

    with monkeypatch.context() as stopped:
        stopped.setattr(maintenance, "rejected", lambda parsed: 1 / 0)
        with pytest.raises(ZeroDivisionError):  # the table is written by then, the quarantine is not
            maintenance.replay_quarantine(spark, tables, decoder)
    assert spark.read.parquet(tables.table).select(BATCH).where(F.col(BATCH) < 0).count() > 0
    for _ in range(2):
        maintenance.replay_quarantine(spark, tables, decoder)
        keys = spark.read.parquet(tables.table).select(*KEY).unionByName(maintenance.quarantined(spark, tables).select(*KEY))
        assert keys.count() == keys.distinct().count() == before


def test_compaction_keeps_every_row_in_fewer_files(spark, sf001, tmp_path):
    tables = purchase_ingest(spark, sf001, tmp_path)
    files = lambda: maintenance.files_per_day(spark, tables).agg(F.sum("files")).first()[0]
    want, before = rows(spark.read.parquet(tables.table).drop(BATCH, DAY)), files()
    for _ in range(2):
        maintenance.compact_table(spark, tables)
        current = maintenance.current_table(spark, tables)
        assert rows(current.drop(BATCH, DAY)) == want
        assert files() == current.select(DAY).distinct().count() < before
    # The ingest goes on from its checkpoint: a copy of old records adds nothing.
    copies = read_landed(spark, f"{tmp_path}/landing")
    copies.coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
    run_ingest(stream_scan(spark, f"{tmp_path}/landing"), q.stream_spec("purchases"), tables)
    assert rows(maintenance.current_table(spark, tables).drop(BATCH, DAY)) == want


def test_late_events_correct_written_history(spark, tmp_path):
    """The order events are made up: the second batch brings older ones."""
    at = lambda minute: dt.datetime(2024, 3, 1, 23, minute)
    event = lambda batch, order, minute, op, status, seq: (order, at(minute), op, None, status, 1.0, None, at(59), "s", str(seq), batch)
    schema = ("order_id long, updated_at timestamp, op string, customer string, status string, total double, priority string, "
              "arrival_ts timestamp, shard_id string, sequence_number string, batch_id int")
    events = [event(0, 1, 10, "I", "NEW", 1), event(0, 1, 30, "U", "SENT", 2), event(0, 2, 5, "I", "NEW", 3), event(0, 3, 5, "I", "NEW", 9),
              event(1, 1, 20, "U", "PAID", 4), event(1, 2, 5, "D", "NEW", 5), event(1, 1, 40, "U", "SENT", 10)]
    target = f"{tmp_path}/history"
    for batch in (0, 1, 1):
        landed = spark.createDataFrame([e for e in events if e[-1] <= batch], schema)
        order_history.update_order_history(spark, landed, target)
        found = order_history.read_order_history(spark, target)
        assert rows(found) == rows(order_history.order_version_history(landed))
    assert [(r.order_id, r.status, r.valid_from, r.valid_to) for r in found.orderBy("order_id", "valid_from").collect()] == [
        (1, "NEW", at(10), at(20)), (1, "PAID", at(20), at(30)), (1, "SENT", at(30), None), (3, "NEW", at(5), None)]


def test_a_payload_of_many_readings_is_judged_once(spark):
    records = spark.createDataFrame([("s", "1", None, bytearray(b"m,1.5\nbad\n")), ("s", "2", None, bytearray(b"\xff"))],
                                    "shard_id string, sequence_number string, arrival_ts timestamp, data binary")
    readings = meters.meter_readings(records)
    # Were the payload carried along with each of its lines, it would be read again for each.
    plan = readings._jdf.queryExecution().executedPlan().toString()
    carried = re.search(r"Generate .*?\), \[([^\]]*)\], (?:true|false), \[", plan, re.DOTALL).group(1)
    assert "shard_id" in carried and "data" not in carried
    assert sorted((r.meter or "", str(r.kwh), r._reason or "") for r in readings.collect()) == [
        ("", "None", "no reading: bad"), ("", "None", "utf8"), ("m", "1.500", "")]
