"""Streaming reads, exactly-once ingest, settings rules and session logic."""

import datetime as dt
import json
import random
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardline.operators import reports
from shardline.operators.configs import validate_source_configs
from shardline.operators.schema import parse_schema
from shardline.operators.sessions import gap_sessions
from shardline.plans.streams import STREAMS
from shardline.sources.landed import ENVELOPE, read_landed, stream_scan
from shardline.streaming.applications import checkpoint_resume
from shardline.streaming.ingest import IngestSpec, IngestTables, read_partitions, read_table, run_ingest

T0 = dt.datetime(2024, 3, 1)


def rows(specs):
    """Envelope rows from (sequence_number, shard, seconds after T0, payload)."""
    return [(seq, "u1", T0 + dt.timedelta(seconds=s), p, shard) for seq, shard, s, p in specs]


def land(spark, folder, specs):
    spark.createDataFrame(rows(specs), ENVELOPE).coalesce(1).write.mode("append").parquet(folder)


def drain(stream, out):
    q = (stream.writeStream.format("parquet").option("checkpointLocation", f"{out}/checkpoint")
         .trigger(availableNow=True).start(f"{out}/table"))
    q.awaitTermination()
    return read_landed(stream.sparkSession, f"{out}/table")


def seqs(df):
    return sorted(r.sequence_number for r in df.select("sequence_number").collect())


def test_latest_reads_only_later_records_and_late_shards(spark):
    root = tempfile.mkdtemp(prefix="latest-")
    landing = f"{root}/landing"
    # Sequence numbers of different lengths: string order would be wrong.
    land(spark, landing, [("9", "s0", 1, b"a"), ("10", "s0", 2, b"b"), ("5", "s1", 3, b"c")])
    drain(stream_scan(spark, landing, start="latest", checkpoint=f"{root}/checkpoint"), root)
    land(spark, landing, [("11", "s0", 4, b"d"), ("100", "s0", 5, b"e"), ("6", "s1", 6, b"f"),
                          ("1", "s2", 7, b"g")])
    out = drain(stream_scan(spark, landing, start="LATEST", checkpoint=f"{root}/checkpoint"), root)
    assert seqs(out) == ["1", "100", "11", "6"]


def test_trim_horizon_reads_backlog_and_refuses_unknown_starts(spark):
    root = tempfile.mkdtemp(prefix="trim-")
    landing = f"{root}/landing"
    land(spark, landing, [("1", "s0", 1, b"a"), ("1", "s0", 1, b"a")])
    out = drain(stream_scan(spark, landing, start="Trim_Horizon"), root)
    assert seqs(out) == ["1", "1"]
    try:
        stream_scan(spark, landing, start="TRIM-HORIZON")
        raise AssertionError("an unknown start position was accepted")
    except ValueError:
        pass


def test_stream_that_starts_empty_keeps_the_envelope(spark):
    root = tempfile.mkdtemp(prefix="empty-")
    landing = f"{root}/landing"
    spark.createDataFrame([], ENVELOPE).write.parquet(landing)
    stream = stream_scan(spark, landing)
    assert stream.schema == ENVELOPE
    land(spark, landing, [("2", "s0", 1, b"x")])
    assert seqs(drain(stream, root)) == ["2"]


def test_ingest_writes_each_record_once_across_batches_and_restarts(spark):
    root = tempfile.mkdtemp(prefix="ingest-")
    landing = f"{root}/landing"
    tables = IngestTables(f"{root}/ingest")
    spec = IngestSpec(decoder=STREAMS["purchases"].decode, stream_name="purchases",
                      lineage_fields=["user", "item", "count", "price"])

    def source():
        return stream_scan(spark, landing, max_files_per_trigger=1)

    land(spark, landing, [("1", "s0", 1, b"u1,pen,1,2.5"), ("2", "s0", 2, b"u1,pen,x,2.5")])
    run_ingest(source(), spec, tables)
    # A redelivered copy in a later file, and a new record.
    land(spark, landing, [("1", "s0", 1, b"u1,pen,1,2.5"), ("3", "s0", 3, b"u2,cup,2,1")])
    run_ingest(source(), spec, tables)
    run_ingest(source(), spec, tables)
    table = read_table(spark, tables.table)
    assert seqs(table) == ["1", "3"]
    assert seqs(read_table(spark, tables.quarantine)) == ["2"]
    lineage = {r.field: (r.rows_read, r.non_null) for r in
               spark.read.parquet(tables.lineage).groupBy("field").agg(
                   F.sum("rows_read").alias("rows_read"), F.sum("non_null").alias("non_null")).collect()}
    assert lineage["item"] == (2, 2)


def test_applications_resume_independently(spark):
    root = tempfile.mkdtemp(prefix="apps-")
    landing = f"{root}/landing"
    land(spark, landing, [("1", "s0", 1, b"a")])
    checkpoint_resume(stream_scan(spark, landing), f"{root}/apps", "a1", interval_ms=2000, run=1)
    land(spark, landing, [("2", "s0", 2, b"b")])
    checkpoint_resume(stream_scan(spark, landing), f"{root}/apps", "a1", interval_ms=2000, run=2)
    checkpoint_resume(stream_scan(spark, landing), f"{root}/apps", "a2", run=1)
    a1 = spark.read.parquet(f"{root}/apps/a1/output")
    a2 = spark.read.parquet(f"{root}/apps/a2/output")
    assert sorted((r.run, r.sequence_number) for r in a1.collect()) == [(1, "1"), (2, "2")]
    assert seqs(a2) == ["1", "2"]


# ---------------------------------------------------------------- settings rules

def config_row(config_id, schema, fmt):
    return (config_id, "ref", "app", "stream", "https://endpoint", "us-east-1", "2000",
            "TRIM_HORIZON", fmt, schema, "key", "secret")


CONFIG_SCHEMA = T.StructType([T.StructField(n, T.LongType() if n == "config_id" else T.StringType())
                              for n in ["config_id", "reference_name", "app_name", "stream_name",
                                        "endpoint_url", "region", "duration", "initial_position",
                                        "format", "schema", "access_key_id", "access_secret"]])


def record(fields):
    return json.dumps({"type": "record", "name": "etlSchemaBody",
                       "fields": [{"name": n, "type": t} for n, t in fields]})


def test_settings_rules_match_the_stage_cases(spark):
    cases = [
        config_row(1, record([("body", "bytes")]), ""),
        config_row(2, record([("user", "string"), ("item", "int"), ("price", "double")]), "csv"),
        config_row(3, None, ""),
        config_row(4, record([("body", "string")]), ""),
        config_row(5, record([("body", "string"), ("body2", "string")]), ""),
        config_row(6, record([("body", "bytes"), ("body2", "string")]), "badFormat"),
        config_row(7, record([("body", ["bytes", "null"])]), ""),
        config_row(8, record([("body", ["null", "bytes"])]), None),
    ]
    out = validate_source_configs(spark.createDataFrame(cases, CONFIG_SCHEMA))
    got = sorted((r.config_id, r.rule, r.setting) for r in out.collect())
    assert got == [(3, "V3", "schema"), (3, "V4", "schema"), (4, "V6", "body"),
                   (5, "V5", "body2"), (5, "V6", "body"), (6, "V7", None)]


def test_schema_survives_a_json_round_trip():
    text = record([("user", "string"), ("item", "int"), ("price", "double")])
    schema = parse_schema(text)
    assert json.loads(json.dumps(schema.record)) == json.loads(text)
    assert schema.names == ["user", "item", "price"]
    assert [f.nullable for f in schema.struct.fields] == [False, False, False]


# ---------------------------------------------------------------- sessions

def brute_sessions(events, gap):
    out = []
    for key in sorted({k for k, _ in events}):
        times = sorted(t for k, t in events if k == key)
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if (t - prev).total_seconds() > gap:
                out.append((key, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((key, start, prev, n))
    return sorted(out)


def test_two_phase_sessions_equal_the_single_pass_definition(spark):
    rng = random.Random(7)
    events = []
    for _ in range(400):  # a hot key with a third of the rows
        events.append(("hot", T0 + dt.timedelta(seconds=rng.randrange(0, 6 * 86400))))
    for i in range(800):
        events.append((f"k{i % 20}", T0 + dt.timedelta(seconds=rng.randrange(0, 6 * 86400, 600))))
    # Exactly the gap apart continues a session, across a bucket edge too.
    events += [("edge", T0 + dt.timedelta(minutes=50)), ("edge", T0 + dt.timedelta(minutes=80)),
               ("edge", T0 + dt.timedelta(minutes=110, microseconds=1))]
    df = spark.createDataFrame(events, "k STRING, ts TIMESTAMP")
    got = sorted((r.k, r.session_start, r.session_end, r.events)
                 for r in gap_sessions(df, "k", "ts", 1800).collect())
    assert got == brute_sessions(events, 1800)


def test_click_attribution_equals_brute_force(spark):
    rng = random.Random(3)
    purchases, clicks = [], []
    for i in range(300):
        purchases.append((f"p{i}", "s0", T0 + dt.timedelta(seconds=rng.randrange(0, 20000)),
                          f"u{rng.randrange(0, 5)}"))
    for i in range(600):
        clicks.append((f"{i}", rng.choice(["s0", "s1"]), T0 + dt.timedelta(seconds=rng.randrange(0, 20000)),
                       rng.randrange(0, 5)))
    pdf = spark.createDataFrame(purchases, "sequence_number STRING, shard_id STRING, arrival_ts TIMESTAMP, user STRING")
    cdf = spark.createDataFrame(clicks, "sequence_number STRING, shard_id STRING, arrival_ts TIMESTAMP, user_id BIGINT")
    got = {r.purchase_sequence_number: (r.click_shard_id, r.click_sequence_number, r.gap_ms)
           for r in reports.click_to_purchase_attribution(pdf, cdf).collect()}
    want = {}
    for seq, _, pts, user in purchases:
        cands = [c for c in clicks if f"u{c[3]}" == user and pts - dt.timedelta(minutes=30) <= c[2] <= pts]
        if cands:
            best = max(cands, key=lambda c: (c[2], c[1], len(c[0]), c[0]))
            want[seq] = (best[1], best[0], int((pts - best[2]).total_seconds() * 1000))
    assert got == want


def test_anomaly_model_finds_held_out_spikes(spark):
    from shardline.operators.telemetry_model import score_readings, train_anomaly_model
    rng = random.Random(11)
    schema = ("shard_id STRING, sequence_number STRING, device_id BIGINT, reading_ts TIMESTAMP, "
              "status STRING, temperature DOUBLE, counters MAP<STRING,BIGINT>")
    train, held_out, spikes = [], [], set()
    for d in range(5):
        base = 20 + 5 * d
        for i in range(300):
            row = ("s0", f"{d}-{i}", d, T0 + dt.timedelta(minutes=i), "OK",
                   base + rng.gauss(0, 0.5), {"resets": rng.randrange(1, 4)})
            (train if i < 200 else held_out).append(row)
    for j in range(10):  # made-up faults: a temperature spike or a failure burst
        seq = f"spike-{j}"
        spikes.add(seq)
        held_out.append(("s0", seq, j % 5, T0, "OK" if j % 2 else "FAIL",
                         20.0 + 5 * (j % 5) + (15 if j % 2 else 0), {"resets": 2}))
    model = train_anomaly_model(spark.createDataFrame(train, schema))
    scores = score_readings(spark.createDataFrame(held_out, schema), model).collect()
    flagged = {r.sequence_number for r in scores if r.anomaly}
    assert spikes <= flagged
    normal = len(held_out) - len(spikes)
    assert len(flagged - spikes) <= 0.01 * normal


def test_merge_latest_is_idempotent_and_keeps_the_newest(spark):
    from shardline.operators.orders import EVENT_COLUMNS, event_order, live_orders
    from shardline.streaming.upsert import merge_latest, read_state
    target = tempfile.mkdtemp(prefix="state-") + "/orders"
    schema = ("order_id BIGINT, op STRING, customer STRING, status STRING, total DOUBLE, "
              "priority STRING, updated_at TIMESTAMP, arrival_ts TIMESTAMP, shard_id STRING, "
              "sequence_number STRING")

    def ev(order_id, op, status, minute, arrive, seq):
        return (order_id, op, "c1", status, 1.0, "low", T0 + dt.timedelta(minutes=minute),
                T0 + dt.timedelta(minutes=arrive), "s0", seq)

    first = [ev(1, "I", "NEW", 0, 0, "1"), ev(2, "I", "NEW", 0, 0, "2"), ev(3, "I", "NEW", 0, 0, "3")]
    second = [ev(1, "U", "PAID", 5, 6, "4"), ev(2, "D", "CANCELLED", 5, 6, "5"),
              ev(1, "U", "LATE", 3, 9, "6"),  # arrives after a newer event
              ev(3, "U", "PAID", 5, 6, "9"), ev(3, "U", "PACKED", 5, 6, "10")]
    frames = [spark.createDataFrame(batch, schema).select(*EVENT_COLUMNS) for batch in (first, second)]

    def live():
        state = read_state(spark, target, frames[0].schema, "order_id", event_order)
        return {r.order_id: r.status for r in live_orders(state).collect()}

    for batch_id, rows in enumerate([*frames, frames[1], frames[0]]):  # rows sent again change nothing
        merge_latest(target, rows, "order_id", event_order, batch_id, merge_every=2)
    merge_latest(target, frames[0], "order_id", event_order, 3, merge_every=2)  # nor does a replayed batch
    assert live() == {1: "PAID", 3: "PACKED"}
    # A merge that stopped half-way: files of a new version, which is not yet marked as complete.
    frames[0].limit(0).write.parquet(f"{target}/merged/upto=5")
    assert live() == {1: "PAID", 3: "PACKED"}


def test_declared_field_types_map_to_table_types():
    from shardline.operators.configs import schema_fields
    text = record([
        ("s", "string"), ("e", {"type": "enum", "name": "k", "symbols": ["A"]}), ("i", "int"),
        ("l", "long"), ("ts", {"type": "long", "logicalType": "timestamp-micros"}),
        ("d", ["null", "double"]), ("f", "float"), ("b", "boolean"), ("y", "bytes"),
        ("x", {"type": "fixed", "name": "x", "size": 4}),
        ("a", {"type": "array", "items": "string"}), ("m", {"type": "map", "values": "long"}),
        ("r", ["null", {"type": "record", "name": "g", "fields": [
            {"name": "lat", "type": "double"}, {"name": "lon", "type": "double"}]}]),
        ("u", ["null", "string", "int"])])
    got = [(n, t, nullable) for n, t, nullable, _ in schema_fields(text)]
    assert got == [
        ("s", "STRING", False), ("e", "STRING", False), ("i", "INT", False), ("l", "BIGINT", False),
        ("ts", "TIMESTAMP", False), ("d", "DOUBLE", True), ("f", "FLOAT", False),
        ("b", "BOOLEAN", False), ("y", "BINARY", False), ("x", "BINARY", False),
        ("a", "ARRAY<STRING>", False), ("m", "MAP<STRING,BIGINT>", False),
        ("r", "STRUCT<lat: DOUBLE, lon: DOUBLE>", True),
        ("u", "STRUCT<member0: STRING, member1: INT>", False)]
    assert schema_fields('{"type": "record", "fields": [{"name": "a", "type": "str') is None


def brute_retries(recs, within):
    out = {}
    groups = {}
    for r in recs:
        groups.setdefault((r[1], r[3]), []).append(r)
    for rows_ in groups.values():
        rows_.sort(key=lambda r: (r[2], r[4], len(r[0]), r[0]))
        origin = None
        for prev, cur in zip([None] + rows_[:-1], rows_):
            if prev is not None and (cur[2] - prev[2]).total_seconds() <= within:
                out[cur[0]] = (origin[4], origin[0], int((cur[2] - prev[2]).total_seconds() * 1000))
            else:
                origin = cur
    return out


def test_retry_chains_across_buckets_equal_brute_force(spark):
    from shardline.operators.streams_audit import producer_retry_duplicates
    rng = random.Random(5)
    recs = []
    t = T0
    for i in range(400):  # a storm of copies of one payload, often 1 to 12 s apart
        t += dt.timedelta(seconds=rng.choice([1, 3, 9, 10, 11, 12]), microseconds=rng.randrange(0, 3))
        recs.append((str(1000 + i), "u1", t, b"u1,pen,1,2.5", rng.choice(["s0", "s1"])))
    for i in range(200):
        recs.append((str(5000 + i), f"u{i % 7}", T0 + dt.timedelta(seconds=rng.randrange(0, 600)),
                     b"p%d" % (i % 3), "s0"))
    df = spark.createDataFrame([(seq, key, ts, data, shard) for seq, key, ts, data, shard in recs],
                               ENVELOPE)
    got = {r.sequence_number: (r.original_shard_id, r.original_sequence_number, r.gap_ms)
           for r in producer_retry_duplicates(df, bucket_seconds=30).collect()}
    assert got == brute_retries(recs, 10)


def test_landed_shard_folders_read_with_the_declared_envelope(spark):
    root = tempfile.mkdtemp(prefix="shards-")
    rows_ = rows([("1", "shardId-000000000000", 1, b"a"), ("2", "shardId-000000000001", 2, b"b")])
    spark.createDataFrame(rows_, ENVELOPE).write.partitionBy("shard_id").parquet(f"{root}/landed")
    batch = read_landed(spark, f"{root}/landed")
    assert batch.columns == ["sequence_number", "partition_key", "arrival_ts", "data", "shard_id"]
    assert sorted((r.sequence_number, r.shard_id) for r in batch.collect()) == [
        ("1", "shardId-000000000000"), ("2", "shardId-000000000001")]
    streamed = drain(stream_scan(spark, f"{root}/landed"), root)
    assert sorted((r.sequence_number, r.shard_id) for r in streamed.collect()) == [
        ("1", "shardId-000000000000"), ("2", "shardId-000000000001")]


def test_an_ingest_with_no_good_rows_returns_an_empty_table(spark):
    from shardline.streaming.ingest import written_table
    root = tempfile.mkdtemp(prefix="nogood-")
    land(spark, f"{root}/landing", [("1", "s0", 1, b"not,a,purchase"), ("2", "s0", 2, None)])
    tables = IngestTables(f"{root}/ingest")
    spec = IngestSpec(decoder=STREAMS["purchases"].decode, stream_name="purchases")
    run_ingest(stream_scan(spark, f"{root}/landing"), spec, tables)
    table = written_table(spark, tables, spec)
    assert table.count() == 0
    assert {"shard_id", "sequence_number", "user", "item", "count", "price"} <= set(table.columns)
    assert seqs(read_table(spark, tables.quarantine)) == ["1", "2"]


def test_read_partitions_opens_only_written_folders(spark):
    out = tempfile.mkdtemp(prefix="parts-") + "/table"
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 3)]
    (spark.createDataFrame([(1, days[0]), (2, days[0]), (3, days[1])], "n int, d date")
     .write.partitionBy("d").parquet(out))
    both = read_partitions(spark, out, "d", [days[1], dt.date(2024, 1, 2), days[0]])
    assert sorted((r.n, r.d) for r in both.collect()) == [(1, days[0]), (2, days[0]), (3, days[1])]
    one = read_partitions(spark, out, "d", [days[1]])
    assert [(r.n, r.d) for r in one.collect()] == [(3, days[1])]
    assert read_partitions(spark, out, "d", [dt.date(2024, 2, 1), dt.date(2024, 2, 2)]) is None
    assert read_partitions(spark, out, "d", []) is None
