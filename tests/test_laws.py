"""Laws the jobs must keep, checked on the sf0.01 tables and on small streams."""

import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from shardline.operators import orders, reports
from shardline.operators.decode.base import strict
from shardline.plans import queries as q
from shardline.plans.streams import STREAMS, distinct_records, ingested
from shardline.sources.landed import ENVELOPE, ENVELOPE_COLUMNS, stream_scan
from shardline.streaming.ingest import read_table


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def keys(df):
    return {(r.shard_id, r.sequence_number) for r in df.select("shard_id", "sequence_number").collect()}


def test_written_plus_quarantined_equals_distinct_read(spark, folder):
    tables = q.ingest_stream(spark, folder, "purchases")
    written = keys(read_table(spark, tables.table))
    quarantined = keys(read_table(spark, tables.quarantine))
    assert not written & quarantined
    assert written | quarantined == keys(distinct_records(spark, folder, "purchases"))


def test_quarantine_is_the_complement_of_every_decoder(spark, folder):
    quarantine = q.quarantine_bad_payloads(spark, folder)
    for name, stream in STREAMS.items():
        good = keys(strict(stream.parse(distinct_records(spark, folder, name), ENVELOPE_COLUMNS)))
        bad = keys(quarantine.where(F.col("stream_name") == name))
        assert not good & bad, name
        assert good | bad == keys(distinct_records(spark, folder, name)), name


def test_replaying_the_compacted_changelog_gives_the_same_state(spark, folder):
    events = ingested(spark, folder, "orders")
    full = orders.order_state_upsert(events)
    compacted = orders.order_event_compaction(events).select("order_id", "day", "shard_id", "sequence_number")
    replay = events.join(compacted.drop("day"), ["order_id", "shard_id", "sequence_number"])
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, orders.order_state_upsert(replay).collect()))


def test_valid_payloads_are_exactly_the_decoded_rows(spark, folder):
    checked = q.validate_payloads(spark, folder)
    clean = checked.where(F.size("failures") == 0).select("shard_id", "sequence_number")
    assert sorted(map(tuple, clean.collect())) == sorted(
        map(tuple, q.decode_csv(spark, folder).select("shard_id", "sequence_number").collect()))


def test_late_arrival_bands_equal_brute_force(spark, folder):
    got = {(r.stream_name, r.band): (r.records, r.max_lateness_s)
           for r in q.late_arrival_profile(spark, folder).collect()}
    sources = {"orders": ("orders", "updated_at"), "web-access": ("web-access", "request_ts"),
               "host-logs": ("host-logs", "event_ts"), "device-telemetry": ("device-telemetry", "reading_ts")}
    want = {}
    for name, (stream, col) in sources.items():
        rows = ingested(spark, folder, stream).select("arrival_ts", F.col(col).alias("e")).collect()
        lat = [(r.arrival_ts - r.e) for r in rows if r.e is not None]
        top = max(int(x.total_seconds()) if x.total_seconds() >= 0 else -int(-x.total_seconds()) for x in lat)
        for x in lat:
            s = x.total_seconds()
            band = ("negative" if s < 0 else "under_1s" if s < 1 else "1s_1m" if s < 60 else
                    "1m_1h" if s < 3600 else "1h_1d" if s < 86400 else "over_1d")
            n, _ = want.get((name, band), (0, top))
            want[(name, band)] = (n + 1, top)
    assert got == want


def test_heavy_hitters_are_the_true_top_keys(spark, folder):
    counts = (distinct_records(spark, folder, "purchases").groupBy("partition_key").count()
              .orderBy(F.desc("count")).collect())
    tenth = counts[9]["count"]
    exact = {r.partition_key: r["count"] for r in counts}
    got = {r.partition_key: r.est_records for r in q.heavy_hitter_keys_approx(spark, folder).collect()}
    assert len(got) == 10
    assert all(k in got for k, c in exact.items() if c >= 1.02 * tenth)
    assert all(exact[k] >= 0.98 * tenth and abs(v - exact[k]) <= 0.01 * exact[k] for k, v in got.items())


def test_watermarked_counts_drop_late_requests_and_emit_final_windows(spark):
    root = tempfile.mkdtemp(prefix="watermark-")
    landing = f"{root}/landing"
    t0 = dt.datetime(2024, 3, 1, 10, 0, 0)

    def line(minute, status=200):
        ts = (t0 + dt.timedelta(minutes=minute)).strftime("%d/%b/%Y:%H:%M:%S +0000")
        return f'192.0.2.1 - - [{ts}] "GET / HTTP/1.1" {status} 10'.encode()

    def land(seq0, minutes):
        rows = [(str(seq0 + i), "web-01", t0 + dt.timedelta(minutes=m), line(m), "s0")
                for i, m in enumerate(minutes)]
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(landing)

    land(0, [0, 1, 6, 30])        # windows up to 10:20 close after this batch
    land(10, [31, 60])            # the watermark moves to 10:50
    land(20, [2, 7, 40, 61])      # 10:02 and 10:07 are late now; 10:40 is on time
    land(22, [40])                # a redelivered copy of the 10:40 request
    stream = stream_scan(spark, landing, max_files_per_trigger=1)
    requests = strict(STREAMS["web-access"].decode(stream, ["shard_id", "sequence_number"]))
    out = (reports.watermarked_window_counts(requests, dedup_keys=["shard_id", "sequence_number"])
           .writeStream.outputMode("append")
           .format("parquet").option("checkpointLocation", f"{root}/checkpoint")
           .trigger(availableNow=True).start(f"{root}/table"))
    out.awaitTermination()
    written = spark.read.parquet(f"{root}/table").collect()
    got = {(r.window_start.hour, r.window_start.minute): r.requests for r in written}
    assert len(got) == len(written)  # every window is written once, when final
    # Late requests do not reopen closed windows; on-time ones all count.
    assert got[(10, 0)] == 2 and got[(10, 5)] == 1 and got[(10, 30)] == 2 and got[(10, 40)] == 1


def test_log_templates_mask_variable_parts(spark):
    long_word = "trace=" + ",".join(["abc"] * 2000)
    df = spark.createDataFrame(
        [("Failed password for bob from 198.51.100.7 port 22 ssh2",),
         ("eth0: link up, 100 Mbps, full duplex",), (f"Started x service. {long_word}",),
         ("payment 7 declined: «zu na»",)], "message STRING")
    got = [r.t for r in df.select(reports.log_template(F.col("message")).alias("t")).collect()]
    assert got == ["Failed password for bob from <ip> port <*> <*>",
                   "<*> link up, <*> Mbps, full duplex", f"Started x service. {long_word}",
                   "payment <*> declined: <*>"]


PLANNED = ["access_sessions", "order_late_updates", "consumer_lag_by_app", "shard_routing_audit",
           "hot_partition_keys", "producer_retry_duplicates", "telemetry_anomalies",
           "order_status_daily_counts", "access_top_paths_daily", "log_template_mining",
           "payload_size_profile", "resume_from_saved_positions", "telemetry_offline_gaps",
           "duplicate_upload_groups", "shard_peak_second", "checkpoint_regressions"]


@pytest.mark.parametrize("name", PLANNED)
def test_report_plans_have_no_pairwise_joins(spark, folder, name):
    df = getattr(q, name)(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_payloads_are_measured_before_copies_are_dropped(spark, data_dir, capsys):
    folder = f"{data_dir}/sf0.001"
    for query in (q.payload_size_profile, q.shard_minute_traffic, q.shard_peak_second, q.payload_format_sniffing,
                  q.duplicate_upload_groups, q.upload_text_profile):
        query(spark, folder).explain("formatted")
        shuffles = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
        assert shuffles, query.__name__
        assert not [s for s in shuffles if re.search(r"\b(data|body)#", s)], query.__name__
