"""Reference SQL (DuckDB) for the jobs in ``operations``, over the raw tables."""

from __future__ import annotations

from shardline.plans.reference_sql import (
    _ORDER_EVENTS, APPLOG_INGEST_SQL, PRODUCER_RETRY_DUPLICATES_SQL, PURCHASE_STREAM_INGEST_SQL, SEQ, SYSLOG_INGEST_SQL, _all_streams,
)

APP_CONVERSION_FUNNEL_SQL = f"""
WITH e AS ({APPLOG_INGEST_SQL}),
v AS (SELECT user_id, min(arrival_ts) AS viewed FROM e WHERE event_type = 'view' GROUP BY user_id),
a AS (SELECT v.user_id, v.viewed, min(e.arrival_ts) AS added
      FROM v LEFT JOIN e ON e.user_id = v.user_id AND e.event_type = 'add_to_cart' AND e.arrival_ts > v.viewed
      GROUP BY 1, 2),
b AS (SELECT a.user_id, a.viewed, a.added, min(e.arrival_ts) AS bought
      FROM a LEFT JOIN e ON e.user_id = a.user_id AND e.event_type = 'purchase' AND e.arrival_ts > a.added
      GROUP BY 1, 2, 3)
SELECT CAST(viewed AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS viewed, count(added) AS added, count(bought) AS bought
FROM b GROUP BY 1
"""

ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH i AS ({PURCHASE_STREAM_INGEST_SQL}),
b AS (SELECT DISTINCT user, CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE) AS day, item FROM i),
n AS (SELECT item, count(*) AS n FROM b GROUP BY item),
p AS (SELECT x.item AS item_a, y.item AS item_b, count(*) AS baskets
      FROM b x JOIN b y ON x.user = y.user AND x.day = y.day AND x.item < y.item GROUP BY 1, 2)
SELECT item_a, item_b, baskets, na.n AS baskets_a, nb.n AS baskets_b,
       baskets * (SELECT count(*) FROM (SELECT DISTINCT user, day FROM b))::DOUBLE / (na.n * nb.n) AS lift
FROM p JOIN n na ON na.item = item_a JOIN n nb ON nb.item = item_b
"""

ORDER_VERSION_HISTORY_SQL = f"""
WITH {_ORDER_EVENTS},
last AS (SELECT * FROM events QUALIFY 1 = row_number() OVER (
             PARTITION BY order_id, updated_at ORDER BY arrival_ts DESC, {SEQ} DESC)),
seen AS (SELECT *, lag(op) OVER o AS op_before, lag(customer) OVER o AS c, lag(status) OVER o AS s,
                lag(total) OVER o AS t, lag(priority) OVER o AS p
         FROM last WINDOW o AS (PARTITION BY order_id ORDER BY updated_at)),
steps AS (SELECT * FROM seen
          WHERE op = 'D' OR op_before IS NULL OR op_before = 'D' OR customer IS DISTINCT FROM c
                OR status IS DISTINCT FROM s OR total IS DISTINCT FROM t OR priority IS DISTINCT FROM p),
ended AS (SELECT *, lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at) AS valid_to FROM steps)
SELECT order_id, updated_at AS valid_from, valid_to, customer, status, total, priority FROM ended WHERE op <> 'D'
"""

SHARD_THROUGHPUT_LIMITS_SQL = f"""
WITH d AS ({_all_streams(True)} UNION ALL
           SELECT DISTINCT 'meter-readings', sequence_number, partition_key, arrival_ts, data, shard_id FROM meter_records),
s AS (SELECT stream_name, shard_id, date_trunc('second', arrival_ts AT TIME ZONE 'UTC') AS second, count(*) AS records,
             sum(coalesce(octet_length(data), 0) + coalesce(strlen(partition_key), 0)) AS bytes
      FROM d GROUP BY 1, 2, 3)
SELECT stream_name, shard_id, date_trunc('minute', second) AS minute_start, sum(records)::BIGINT AS records,
       sum(bytes)::BIGINT AS bytes, max(greatest(records / 1000.0::DOUBLE, bytes / 1048576.0::DOUBLE)) AS peak_load,
       count(*) FILTER (records >= 1000 OR bytes >= 1048576) AS saturated_seconds
FROM s GROUP BY 1, 2, 3
"""

CONSUMER_LAG_TREND_SQL = f"""
WITH r AS ({_all_streams(True)}),
l AS (SELECT DISTINCT app_name, stream_name, shard_id, saved_ts, lease_counter, checkpoint FROM app_checkpoints),
p AS (SELECT l.*, count(r.arrival_ts) AS pending, min(r.arrival_ts) AS oldest_pending_arrival
      FROM l LEFT JOIN r ON r.stream_name = l.stream_name AND r.shard_id = l.shard_id AND r.arrival_ts <= l.saved_ts
           AND (l.checkpoint = 'TRIM_HORIZON' OR (regexp_full_match(l.checkpoint, '[0-9]+')
                AND lpad(r.sequence_number, 100, '0') > lpad(l.checkpoint, 100, '0')))
      GROUP BY ALL)
SELECT app_name, stream_name, shard_id, saved_ts, lease_counter, checkpoint, pending,
       pending - lag(pending) OVER (PARTITION BY app_name, stream_name, shard_id
                                    ORDER BY saved_ts, lease_counter, checkpoint) AS change,
       oldest_pending_arrival
FROM p
"""

SSH_LOGINS_AFTER_FAILURES_SQL = f"""
WITH i AS (SELECT DISTINCT * FROM ({SYSLOG_INGEST_SQL}) WHERE program = 'sshd'),
e AS (SELECT *, message LIKE 'Accepted %' AS ok,
             regexp_extract(message, ' for ([^ ]+) from ([^ ]+) port', ['usr', 'ip']) AS g
      FROM i WHERE regexp_full_match(message, '(Accepted [^ ]+|Failed password) for [^ ]+ from [^ ]+ port [0-9]+ ssh2')),
n AS (SELECT *, count(*) FILTER (ok) OVER (PARTITION BY g.ip ORDER BY event_ts, arrival_ts, shard_id, {SEQ}
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - ok::INT AS turn FROM e),
f AS (SELECT g.ip AS ip, turn, count(*) AS failures, count(DISTINCT g.usr) AS users_tried,
             count(DISTINCT host) AS hosts_tried, min(event_ts) AS first_failure_ts
      FROM n WHERE NOT ok GROUP BY 1, 2)
SELECT shard_id, sequence_number, f.ip AS source_ip, host, n.g.usr AS user, event_ts, failures, users_tried, hosts_tried,
       first_failure_ts
FROM n JOIN f ON n.ok AND f.ip = n.g.ip AND f.turn = n.turn
"""

METER_DAILY_CONSUMPTION_SQL = f"""
WITH retries AS ({PRODUCER_RETRY_DUPLICATES_SQL.replace("purchase_records", "meter_records")}),
d AS (SELECT DISTINCT * FROM meter_records ANTI JOIN retries USING (shard_id, sequence_number)),
l AS (SELECT arrival_ts, unnest(regexp_split_to_array(regexp_replace(try(decode(data)), '\\r?\\n$', ''), '\\r?\\n')) AS line FROM d),
r AS (SELECT CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE) AS day, regexp_extract(line, '^(.+),(.+)$', ['meter', 'kwh']) AS g
      FROM l WHERE regexp_full_match(line, '[^,\\r\\n]+,[0-9]{{1,9}}(\\.[0-9]{{1,3}})?'))
SELECT g.meter AS meter, day, count(*) AS readings, CAST(sum(CAST(g.kwh AS DECIMAL(12,3))) AS DECIMAL(28,3)) AS kwh
FROM r GROUP BY 1, 2
"""

SHARD_SPLIT_PLAN_SQL = f"""
WITH d AS ({_all_streams(True)}),
h AS (SELECT stream_name, CAST('0x' || md5(partition_key) AS UHUGEINT) AS hash,
             sum(coalesce(octet_length(data), 0) + strlen(partition_key)) AS bytes FROM d GROUP BY 1, 2),
s AS (SELECT DISTINCT stream_name, shard_id, hash_key_start, hash_key_end FROM stream_shards WHERE closed_ts IS NULL),
t AS (SELECT s.stream_name, s.shard_id, h.hash, h.bytes FROM s JOIN h ON h.stream_name = s.stream_name
      AND h.hash BETWEEN CAST(hash_key_start AS UHUGEINT) AND CAST(hash_key_end AS UHUGEINT)),
c AS (SELECT *, sum(bytes) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lower,
             sum(bytes) OVER (PARTITION BY stream_name, shard_id) AS total
      FROM t WINDOW o AS (PARTITION BY stream_name, shard_id ORDER BY hash)),
b AS (SELECT * FROM c WHERE lower IS NOT NULL
      QUALIFY 1 = row_number() OVER (PARTITION BY stream_name, shard_id ORDER BY greatest(lower, total - lower), hash))
SELECT s.stream_name, s.shard_id,
       coalesce((SELECT sum(bytes) FROM t WHERE t.stream_name = s.stream_name AND t.shard_id = s.shard_id), 0)::BIGINT AS bytes,
       b.hash::VARCHAR AS split_hash, b.lower::BIGINT AS lower_bytes, (b.total - b.lower)::BIGINT AS upper_bytes
FROM s LEFT JOIN b USING (stream_name, shard_id)
"""

BY_NAME = {
    "shard_split_plan": SHARD_SPLIT_PLAN_SQL,
    "ssh_logins_after_failures": SSH_LOGINS_AFTER_FAILURES_SQL,
    "meter_daily_consumption": METER_DAILY_CONSUMPTION_SQL,
    "app_conversion_funnel": APP_CONVERSION_FUNNEL_SQL,
    "items_bought_together": ITEMS_BOUGHT_TOGETHER_SQL,
    "order_version_history": ORDER_VERSION_HISTORY_SQL,
    "shard_throughput_limits": SHARD_THROUGHPUT_LIMITS_SQL,
    "consumer_lag_trend": CONSUMER_LAG_TREND_SQL,
}
