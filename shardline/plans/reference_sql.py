"""Reference SQL (DuckDB) for jobs whose result can be stated exactly.

Each constant states, over the raw tables registered as views under their
own names, what one job returns.  It shares no code with the Spark jobs:
sequence numbers are ordered by left-padding, payloads are matched with
DuckDB's own regular expressions, and times are bucketed in UTC.  Tests run
both and compare the rows.
"""

from __future__ import annotations

STREAM_TABLES = {
    "purchases": "purchase_records", "orders": "order_records", "web-access": "access_records",
    "host-logs": "syslog_records", "app-events": "applog_records",
    "device-telemetry": "telemetry_records", "raw-uploads": "upload_records",
}


def _all_streams(distinct: bool) -> str:
    sel = "SELECT DISTINCT" if distinct else "SELECT"
    return " UNION ALL ".join(
        f"{sel} '{name}' AS stream_name, sequence_number, partition_key, arrival_ts, data, shard_id "
        f"FROM {table}" for name, table in STREAM_TABLES.items())


# Sequence numbers ordered numerically by padding to a fixed width.
SEQ = "lpad(sequence_number, 100, '0')"

REDELIVERY_DEDUP_SQL = """
SELECT DISTINCT sequence_number, partition_key, arrival_ts, data, shard_id FROM purchase_records
"""

STREAM_SCAN_SQL = """
SELECT sequence_number, partition_key, arrival_ts, data, shard_id FROM purchase_records
"""

SHARD_PARALLEL_SCAN_SQL = f"""
SELECT shard_id, count(*) AS rows, count(DISTINCT sequence_number) AS records,
       arg_min(sequence_number, {SEQ}) AS first_sequence_number,
       arg_max(sequence_number, {SEQ}) AS last_sequence_number,
       min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM purchase_records GROUP BY shard_id
"""

PAYLOAD_SIZE_PROFILE_SQL = f"""
WITH a AS ({_all_streams(False)}),
d AS (SELECT DISTINCT * FROM a)
SELECT d.stream_name, r.rows, count(*) AS records,
       count(*) FILTER (WHERE data IS NULL) AS null_payloads,
       count(*) FILTER (WHERE octet_length(data) = 0) AS empty_payloads,
       min(octet_length(data)) AS min_bytes, max(octet_length(data)) AS max_bytes,
       avg(octet_length(data)) AS avg_bytes
FROM d JOIN (SELECT stream_name, count(*) AS rows FROM a GROUP BY 1) r USING (stream_name)
GROUP BY d.stream_name, r.rows
"""

SHARD_MINUTE_TRAFFIC_SQL = """
WITH d AS (SELECT DISTINCT * FROM purchase_records)
SELECT shard_id, date_trunc('minute', arrival_ts AT TIME ZONE 'UTC') AS minute_start,
       count(*) AS records,
       sum(coalesce(octet_length(data), 0) + coalesce(strlen(partition_key), 0)) AS bytes
FROM d GROUP BY 1, 2
"""

SHARD_PEAK_SECOND_SQL = f"""
WITH d AS ({_all_streams(True)}),
s AS (SELECT stream_name, shard_id, date_trunc('second', arrival_ts AT TIME ZONE 'UTC') AS sec,
             count(*) AS records, sum(coalesce(octet_length(data), 0)) AS bytes
      FROM d GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY stream_name, shard_id
                                   ORDER BY records DESC, sec ASC) AS rn FROM s)
SELECT stream_name, shard_id, sec AS peak_second, records, bytes FROM r WHERE rn = 1
"""

HOT_PARTITION_KEYS_SQL = f"""
WITH d AS ({_all_streams(True)}),
k AS (SELECT stream_name, shard_id, partition_key, count(*) AS records FROM d GROUP BY 1, 2, 3),
t AS (SELECT *, sum(records) OVER (PARTITION BY stream_name, shard_id) AS total FROM k)
SELECT stream_name, shard_id, partition_key, records, records / total AS share
FROM t WHERE total >= 100 AND records > 0.05 * total
"""

PAYLOAD_FORMAT_SNIFFING_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM upload_records),
t AS (SELECT *, try(decode(data)) AS txt FROM d)
SELECT shard_id, sequence_number,
  CASE WHEN data IS NULL THEN NULL
       WHEN octet_length(data) = 0 THEN 'empty'
       WHEN substr(hex(data), 1, 4) = '1F8B' THEN 'gzip'
       WHEN substr(hex(data), 1, 16) = '89504E470D0A1A0A' THEN 'png'
       WHEN txt IS NOT NULL AND regexp_matches(txt, '^[\x{FEFF}\s]*[\[{]') THEN 'json'
       WHEN txt IS NOT NULL THEN 'text'
       ELSE 'binary' END AS kind,
  coalesce(octet_length(data), 0) AS bytes
FROM t
"""

DUPLICATE_UPLOAD_GROUPS_SQL = """
WITH d AS (SELECT DISTINCT * FROM upload_records WHERE data IS NOT NULL AND octet_length(data) > 0)
SELECT md5(data) AS content_md5, octet_length(data) AS bytes, count(*) AS copies,
       count(DISTINCT partition_key) AS uploaders, min(arrival_ts) AS first_arrival
FROM d GROUP BY data HAVING count(*) >= 2
"""

PRODUCER_RETRY_DUPLICATES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM purchase_records WHERE data IS NOT NULL),
o AS (SELECT *, lag(arrival_ts) OVER w AS prev_ts,
             row_number() OVER w AS rn
      FROM d WINDOW w AS (PARTITION BY partition_key, data ORDER BY arrival_ts, shard_id, {SEQ})),
f AS (SELECT *, prev_ts IS NOT NULL AND epoch_us(arrival_ts) - epoch_us(prev_ts) <= 10000000 AS retry
      FROM o),
c AS (SELECT *, sum(CASE WHEN retry THEN 0 ELSE 1 END) OVER (PARTITION BY partition_key, data
               ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain FROM f),
g AS (SELECT *, first_value(shard_id) OVER (PARTITION BY partition_key, data, chain ORDER BY rn)
                  AS original_shard_id,
             first_value(sequence_number) OVER (PARTITION BY partition_key, data, chain ORDER BY rn)
                  AS original_sequence_number FROM c)
SELECT shard_id, sequence_number, arrival_ts, original_shard_id, original_sequence_number,
       (epoch_us(arrival_ts) - epoch_us(prev_ts)) // 1000 AS gap_ms
FROM g WHERE retry
"""

LATEST_CHECKPOINT_PER_LEASE_SQL = """
WITH d AS (SELECT DISTINCT * FROM app_checkpoints),
r AS (SELECT *, row_number() OVER (PARTITION BY app_name, stream_name, shard_id
                                   ORDER BY saved_ts DESC, lease_counter DESC) AS rn,
             count(*) OVER (PARTITION BY app_name, stream_name, shard_id) AS saves FROM d)
SELECT app_name, stream_name, shard_id, checkpoint, lease_counter, lease_owner, saved_ts, saves
FROM r WHERE rn = 1
"""

CHECKPOINT_REGRESSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM app_checkpoints),
n AS (SELECT *, CASE WHEN regexp_full_match(checkpoint, '0|[1-9][0-9]*')
                     THEN lpad(checkpoint, 100, '0') END AS k FROM d),
p AS (SELECT *, max(k) OVER (PARTITION BY app_name, stream_name, shard_id
                             ORDER BY saved_ts, lease_counter, lpad(checkpoint, 100, '0')
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM n)
SELECT app_name, stream_name, shard_id, saved_ts, lease_counter, checkpoint,
       ltrim(prev, '0') AS previous_max, lease_owner
FROM p WHERE k IS NOT NULL AND prev IS NOT NULL AND k < prev
"""

_LATEST_LEASE = """
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_name, stream_name, shard_id
                                   ORDER BY saved_ts DESC, lease_counter DESC) AS rn
                          FROM (SELECT DISTINCT * FROM app_checkpoints)) WHERE rn = 1)
"""

_BEYOND = """
CASE WHEN l.checkpoint = 'TRIM_HORIZON' THEN true
     WHEN l.checkpoint = 'LATEST' THEN r.arrival_ts > l.saved_ts
     WHEN l.checkpoint = 'SHARD_END' THEN false
     WHEN regexp_full_match(l.checkpoint, '0|[1-9][0-9]*')
          THEN lpad(r.sequence_number, 100, '0') > lpad(l.checkpoint, 100, '0')
     ELSE false END
"""

CONSUMER_LAG_BY_APP_SQL = f"""
WITH {_LATEST_LEASE},
r AS ({_all_streams(True)}),
hit AS (SELECT l.app_name, l.stream_name, l.shard_id, r.arrival_ts
        FROM latest l JOIN r ON r.stream_name = l.stream_name AND r.shard_id = l.shard_id
        WHERE {_BEYOND})
SELECT l.app_name, l.stream_name, l.shard_id, count(h.arrival_ts) AS pending,
       min(h.arrival_ts) AS oldest_pending_arrival
FROM latest l LEFT JOIN hit h USING (app_name, stream_name, shard_id)
GROUP BY 1, 2, 3
"""

RESUME_FROM_SAVED_POSITIONS_SQL = f"""
WITH {_LATEST_LEASE}
SELECT r.sequence_number, r.partition_key, r.arrival_ts, r.data, r.shard_id
FROM purchase_records r
LEFT JOIN (SELECT * FROM latest WHERE app_name = 'fraud-scorer' AND stream_name = 'purchases') l
  ON l.shard_id = r.shard_id
WHERE l.shard_id IS NULL OR {_BEYOND}
"""

VALIDATE_RUN_SETTINGS_SQL = """
WITH s AS (
  SELECT config_id,
    CASE WHEN initial_position IS NULL OR trim(initial_position) = '' THEN 'LATEST'
         WHEN upper(trim(initial_position)) IN ('TRIM_HORIZON', 'LATEST') THEN upper(trim(initial_position))
    END AS start_position,
    CASE WHEN regexp_full_match(duration, '[0-9]+') AND try_cast(duration AS BIGINT) > 0
         THEN try_cast(duration AS BIGINT) END AS interval_ms
  FROM source_configs)
SELECT config_id, start_position, interval_ms,
       start_position IS NOT NULL AND interval_ms IS NOT NULL AS valid FROM s
"""

INLINE_CREDENTIAL_CONFIGS_SQL = """
SELECT config_id, 'access_key_id' AS setting, length(access_key_id) AS value_length
FROM source_configs WHERE access_key_id <> '' AND NOT contains(access_key_id, '${')
UNION ALL
SELECT config_id, 'access_secret', length(access_secret)
FROM source_configs WHERE access_secret <> '' AND NOT contains(access_secret, '${')
"""

SHARD_ANCESTRY_CLOSURE_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT stream_name, shard_id, parent AS ancestor FROM (
    SELECT stream_name, shard_id, parent_shard_id AS parent FROM stream_shards
    UNION ALL SELECT stream_name, shard_id, adjacent_parent_shard_id FROM stream_shards)
  WHERE parent IS NOT NULL),
walk(stream_name, shard_id, ancestor, depth) AS (
  SELECT stream_name, shard_id, ancestor, 1 FROM links
  UNION ALL
  SELECT w.stream_name, w.shard_id, l.ancestor, w.depth + 1
  FROM walk w JOIN links l ON l.stream_name = w.stream_name AND l.shard_id = w.ancestor
  WHERE w.depth < 64)
SELECT stream_name, shard_id, ancestor AS ancestor_shard_id, min(depth) AS depth
FROM walk GROUP BY 1, 2, 3
"""

# Purchases decoded with DuckDB's regular expressions: one RFC 4180 record
# of four fields after one final line ending is dropped.
_CSV_FIELD = r'(?:"((?:[^"]|"")*)"|([^,"\r\n]*))'
_CSV_RECORD = "^" + ",".join([_CSV_FIELD] * 4) + "$"

_DECODED_PURCHASES = rf"""
t AS (SELECT *, regexp_replace(try(decode(data)), '\r?\n$', '') AS body FROM purchase_records),
m AS (SELECT *, regexp_extract(body, '{_CSV_RECORD}',
                 ['q1','u1','q2','u2','q3','u3','q4','u4']) AS g
      FROM t WHERE body IS NOT NULL AND body <> '' AND regexp_matches(body, '{_CSV_RECORD}')),
f AS (SELECT *, nullif(replace(g.q1, '""', '"') || g.u1, '') AS user,
             nullif(replace(g.q2, '""', '"') || g.u2, '') AS item,
             nullif(replace(g.q3, '""', '"') || g.u3, '') AS count_text,
             nullif(replace(g.q4, '""', '"') || g.u4, '') AS price_text FROM m),
decoded AS (
  SELECT shard_id, sequence_number, arrival_ts, partition_key, user, item,
         try_cast(count_text AS INTEGER) AS count, try_cast(price_text AS DOUBLE) AS price
  FROM f
  WHERE user IS NOT NULL AND item IS NOT NULL
    AND regexp_full_match(count_text, '-?[0-9]+') AND try_cast(count_text AS INTEGER) IS NOT NULL
    AND regexp_full_match(price_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND try_cast(price_text AS DOUBLE) IS NOT NULL)
"""

_DECODED_PURCHASES_TEXT = _DECODED_PURCHASES.replace(
    "try_cast(price_text AS DOUBLE) AS price", "try_cast(price_text AS DOUBLE) AS price, price_text")

DECODE_CSV_SQL = f"""
WITH {_DECODED_PURCHASES}
SELECT shard_id, sequence_number, user, item, count, price FROM decoded
"""

PURCHASE_STREAM_INGEST_SQL = f"""
WITH {_DECODED_PURCHASES}
SELECT DISTINCT shard_id, sequence_number, arrival_ts, user, item, count, price FROM decoded
"""

PURCHASE_REVENUE_BY_ITEM_SQL = f"""
WITH {_DECODED_PURCHASES},
i AS (SELECT DISTINCT shard_id, sequence_number, user, item, count, price FROM decoded)
SELECT item, count(*) AS records, sum(count::BIGINT) AS units, sum(count * price) AS revenue
FROM i GROUP BY item
"""

PURCHASE_UNITS_BY_USER_DAY_SQL = f"""
WITH {_DECODED_PURCHASES},
i AS (SELECT DISTINCT shard_id, sequence_number, arrival_ts, user, count, price FROM decoded)
SELECT user, CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS purchases,
       sum(count::BIGINT) AS units, sum(count * price) AS revenue
FROM i GROUP BY 1, 2
"""

# Application events: the named pattern as a DuckDB regular expression.
_APP_EVENT = (r"^([A-Za-z0-9_]+) user=([+-]?[0-9]+) "
              r"value=([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))$")

DECODE_GROK_SQL = rf"""
WITH t AS (SELECT *, regexp_replace(try(decode(data)), '\r?\n$', '') AS body FROM applog_records),
m AS (SELECT *, regexp_extract(body, '{_APP_EVENT}', ['e', 'u', 'v']) AS g FROM t
      WHERE regexp_matches(body, '{_APP_EVENT}'))
SELECT shard_id, sequence_number, g.e AS event_type, try_cast(g.u AS BIGINT) AS user_id,
       CAST(g.v AS DOUBLE) AS value
FROM m WHERE try_cast(g.u AS BIGINT) IS NOT NULL
"""

APPLOG_VALUE_STATS_BY_TYPE_SQL = rf"""
WITH d AS (SELECT DISTINCT * FROM applog_records),
t AS (SELECT *, regexp_replace(try(decode(data)), '\r?\n$', '') AS body FROM d),
m AS (SELECT regexp_extract(body, '{_APP_EVENT}', ['e', 'u', 'v']) AS g FROM t
      WHERE regexp_matches(body, '{_APP_EVENT}')),
e AS (SELECT g.e AS event_type, try_cast(g.u AS BIGINT) AS user_id, CAST(g.v AS DOUBLE) AS value
      FROM m WHERE try_cast(g.u AS BIGINT) IS NOT NULL)
SELECT event_type, count(*) AS events, count(DISTINCT user_id) AS users, sum(value) AS value_sum,
       min(value) AS value_min, max(value) AS value_max, avg(value) AS value_avg
FROM e GROUP BY event_type
"""

# Order events: tab-separated, seven fields, typed and checked.
_ORDER_EVENTS = r"""
t AS (SELECT *, regexp_replace(try(decode(data)), '\r?\n$', '') AS body
      FROM (SELECT DISTINCT * FROM order_records)),
s AS (SELECT *, string_split(body, chr(9)) AS p FROM t
      WHERE body IS NOT NULL AND body <> '' AND NOT regexp_matches(body, '[\r\n]')),
f AS (SELECT shard_id, sequence_number, arrival_ts, nullif(p[1], '') AS op, nullif(p[2], '') AS id_text,
             nullif(p[3], '') AS customer, nullif(p[4], '') AS status, nullif(p[5], '') AS total_text,
             nullif(p[6], '') AS ts_text, nullif(p[7], '') AS priority
      FROM s WHERE len(p) = 7),
events AS (
  SELECT shard_id, sequence_number, arrival_ts, op, try_cast(id_text AS BIGINT) AS order_id,
         customer, status, try_cast(total_text AS DOUBLE) AS total,
         CAST(try_strptime(ts_text, '%Y-%m-%d %H:%M:%S.%g') AS TIMESTAMP) AS updated_at, priority
  FROM f
  WHERE op IN ('I', 'U', 'D') AND status IS NOT NULL
    AND regexp_full_match(id_text, '-?[0-9]+') AND try_cast(id_text AS BIGINT) IS NOT NULL
    AND (total_text IS NULL OR (regexp_full_match(total_text,
         '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND try_cast(total_text AS DOUBLE) IS NOT NULL))
    AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
    AND try_strptime(ts_text, '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL)
"""

_LATEST_ORDER = f"""
{_ORDER_EVENTS},
ranked AS (SELECT *, row_number() OVER (PARTITION BY order_id
             ORDER BY updated_at DESC, arrival_ts DESC, {SEQ} DESC) AS rn FROM events)
"""

ORDER_STATE_UPSERT_SQL = f"""
WITH {_LATEST_ORDER}
SELECT order_id, customer, status, total, priority, updated_at FROM ranked WHERE rn = 1 AND op <> 'D'
"""

CUSTOMER_ORDER_TOTALS_SQL = f"""
WITH {_LATEST_ORDER}
SELECT customer, count(*) AS orders, count(*) FILTER (WHERE status = 'DELIVERED') AS delivered,
       sum(total) AS total_sum
FROM ranked WHERE rn = 1 AND op <> 'D' AND customer IS NOT NULL GROUP BY customer
"""

ORDER_LATE_UPDATES_SQL = f"""
WITH {_ORDER_EVENTS}
SELECT e.order_id, e.shard_id, e.sequence_number, e.op, e.updated_at, e.arrival_ts,
       max(o.updated_at) AS newer_updated_at
FROM events e JOIN events o ON o.order_id = e.order_id AND o.arrival_ts < e.arrival_ts
GROUP BY ALL HAVING max(o.updated_at) > e.updated_at
"""

ORDER_STATUS_DAILY_COUNTS_SQL = f"""
WITH {_ORDER_EVENTS},
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-03-01', DATE '2024-03-31', INTERVAL 1 DAY) t(d)),
st AS (SELECT d.day, e.*, row_number() OVER (PARTITION BY d.day, e.order_id
        ORDER BY e.updated_at DESC, e.arrival_ts DESC, {SEQ} DESC) AS rn
      FROM days d JOIN events e ON e.updated_at < d.day + INTERVAL 1 DAY)
SELECT day, status, count(*) AS orders FROM st WHERE rn = 1 AND op <> 'D' GROUP BY 1, 2
"""

ORDER_EVENT_COMPACTION_SQL = f"""
WITH {_ORDER_EVENTS},
r AS (SELECT *, CAST(updated_at AS DATE) AS day,
             row_number() OVER (PARTITION BY order_id, CAST(updated_at AS DATE)
               ORDER BY updated_at DESC, arrival_ts DESC, {SEQ} DESC) AS rn FROM events)
SELECT order_id, day, op, status, total, updated_at, shard_id, sequence_number FROM r WHERE rn = 1
"""

# Order events with copies kept, typed by the tsv rules only.
DECODE_TSV_SQL = r"""
WITH t AS (SELECT *, regexp_replace(try(decode(data)), '\r?\n$', '') AS body FROM order_records),
s AS (SELECT *, string_split(body, chr(9)) AS p FROM t
      WHERE body IS NOT NULL AND body <> '' AND NOT regexp_matches(body, '[\r\n]')),
f AS (SELECT shard_id, sequence_number, nullif(p[1], '') AS op, nullif(p[2], '') AS id_text,
             nullif(p[3], '') AS customer, nullif(p[4], '') AS status, nullif(p[5], '') AS total_text,
             nullif(p[6], '') AS updated_at, nullif(p[7], '') AS priority
      FROM s WHERE len(p) = 7)
SELECT shard_id, sequence_number, op, try_cast(id_text AS BIGINT) AS order_id, customer, status,
       try_cast(total_text AS DOUBLE) AS total, updated_at, priority
FROM f
WHERE op IS NOT NULL AND status IS NOT NULL AND updated_at IS NOT NULL
  AND regexp_full_match(id_text, '-?[0-9]+') AND try_cast(id_text AS BIGINT) IS NOT NULL
  AND (total_text IS NULL OR (regexp_full_match(total_text,
       '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       AND try_cast(total_text AS DOUBLE) IS NOT NULL))
"""

_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_SYSLOG = (r"(?:<([0-9]{1,3})>)?((?:" + _MONTHS + r") (?:[0-9]{2}| [0-9]) [0-9]{2}:[0-9]{2}:[0-9]{2}) "
           r"([^ ]+) ([^ \[:]+)(?:\[([0-9]+)\])?: ([^\r\n]*)")

_SYSLOG_LINES = rf"""
t AS (SELECT *, regexp_replace(try(decode(data)), '\r?\n$', '') AS body FROM @SOURCE@),
m AS (SELECT *, regexp_extract(body, '^{_SYSLOG}$', ['pri', 'lt', 'host', 'prog', 'pid', 'msg']) AS g
      FROM t WHERE regexp_full_match(body, '{_SYSLOG}')),
lines AS (
  SELECT shard_id, sequence_number, arrival_ts, try_cast(nullif(g.pri, '') AS INTEGER) AS priority,
         g.lt AS log_time, g.host AS host, g.prog AS program,
         try_cast(nullif(g.pid, '') AS INTEGER) AS pid, g.msg AS message
  FROM m
  WHERE (g.pri = '' OR CAST(g.pri AS INTEGER) <= 191)
    AND (g.pid = '' OR try_cast(g.pid AS INTEGER) IS NOT NULL))
"""

DECODE_SYSLOG_SQL = f"""
WITH {_SYSLOG_LINES.replace("@SOURCE@", "syslog_records")}
SELECT shard_id, sequence_number, priority, log_time, host, program, pid, message FROM lines
"""

# Event time: the log time in the arrival's UTC year, or the year before when
# that is more than a day after arrival; dates that do not exist are dropped.
_SYSLOG_EVENTS = f"""
{_SYSLOG_LINES.replace("@SOURCE@", "(SELECT DISTINCT * FROM syslog_records)")},
y AS (SELECT *, year(arrival_ts AT TIME ZONE 'UTC') AS yr,
             list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'],
                           substr(log_time, 1, 3)) AS mon,
             CAST(trim(substr(log_time, 5, 2)) AS INTEGER) AS dom, substr(log_time, 8, 8) AS hms
      FROM lines),
c AS (SELECT *, try_strptime(printf('%04d-%02d-%02d %s', yr, mon, dom, hms), '%Y-%m-%d %H:%M:%S') AS this_year,
             try_strptime(printf('%04d-%02d-%02d %s', yr - 1, mon, dom, hms), '%Y-%m-%d %H:%M:%S') AS last_year
      FROM y),
events AS (
  SELECT *, CASE WHEN this_year IS NULL THEN NULL
                 WHEN this_year > (arrival_ts AT TIME ZONE 'UTC') + INTERVAL 1 DAY THEN last_year
                 ELSE this_year END AS event_ts
  FROM c)
"""

SYSLOG_INGEST_SQL = f"""
WITH {_SYSLOG_EVENTS}
SELECT shard_id, sequence_number, arrival_ts, event_ts, priority // 8 AS facility, priority % 8 AS severity,
       host, program, pid, message
FROM events WHERE event_ts IS NOT NULL
"""

SYSLOG_SEVERITY_DAILY_SQL = f"""
WITH {_SYSLOG_EVENTS}
SELECT host, program, priority % 8 AS severity, CAST(event_ts AS DATE) AS day, count(*) AS lines
FROM events WHERE event_ts IS NOT NULL GROUP BY 1, 2, 3, 4
"""

SSH_FAILED_LOGINS_BY_SOURCE_SQL = f"""
WITH {_SYSLOG_EVENTS},
f AS (SELECT *, regexp_extract(message, '^Failed password for ([^ ]+) from ([^ ]+) port ([0-9]+) ssh2$',
                               ['usr', 'ip', 'port']) AS g
      FROM events WHERE event_ts IS NOT NULL AND program = 'sshd'
        AND regexp_full_match(message, 'Failed password for ([^ ]+) from ([^ ]+) port ([0-9]+) ssh2'))
SELECT g.ip AS source_ip, CAST(event_ts AS DATE) AS day, count(*) AS attempts,
       count(DISTINCT g.usr) AS users, count(DISTINCT host) AS hosts
FROM f GROUP BY 1, 2
"""

# Access-log lines; inside quotes a backslash-quote pair never ends the field.
_Q = r'"((?:\\"|[^"])*)"'
_CLF = (r"([^ ]+) ([^ ]+) ([^ ]+) \[([0-9]{2}/(?:" + _MONTHS + r")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} "
        r"[+-][0-9]{4})\] " + _Q + r" ([0-9]{3}) ([0-9]+|-)( " + _Q + " " + _Q + ")?")

_ACCESS_LINES = rf"""
t AS (SELECT *, regexp_replace(try(decode(data)), '\r?\n$', '') AS body FROM @SOURCE@),
m AS (SELECT *, regexp_extract(body, '^{_CLF}$',
                 ['h', 'i', 'u', 'ts', 'req', 'st', 'b', 'tail', 'ref', 'ua']) AS g
      FROM t WHERE regexp_full_match(body, '{_CLF}')),
requests AS (
  SELECT shard_id, sequence_number, arrival_ts, partition_key, g.h AS remote_host,
         nullif(g.i, '-') AS identity, nullif(g.u, '-') AS auth_user,
         try_strptime(g.ts, '%d/%b/%Y:%H:%M:%S %z') AS request_ts, nullif(g.req, '-') AS request,
         CAST(g.st AS INTEGER) AS status, try_cast(nullif(g.b, '-') AS BIGINT) AS bytes_sent,
         CASE WHEN g.tail <> '' THEN nullif(g.ref, '-') END AS referrer,
         CASE WHEN g.tail <> '' THEN nullif(g.ua, '-') END AS user_agent
  FROM m WHERE try_strptime(g.ts, '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL
    AND (g.b = '-' OR try_cast(g.b AS BIGINT) IS NOT NULL))
"""

DECODE_CLF_SQL = f"""
WITH {_ACCESS_LINES.replace("@SOURCE@", "access_records")}
SELECT shard_id, sequence_number, remote_host, identity, auth_user, request_ts, request, status,
       bytes_sent, referrer, user_agent FROM requests
"""

_INGESTED_ACCESS = _ACCESS_LINES.replace("@SOURCE@", "(SELECT DISTINCT * FROM access_records)")

ACCESS_LOG_INGEST_SQL = f"""
WITH {_INGESTED_ACCESS}
SELECT shard_id, sequence_number, arrival_ts, partition_key AS server, remote_host, identity, auth_user,
       request_ts, request, status, bytes_sent, referrer, user_agent FROM requests
"""

ACCESS_STATUS_BY_WINDOW_SQL = f"""
WITH {_INGESTED_ACCESS}
SELECT time_bucket(INTERVAL 5 MINUTE, request_ts AT TIME ZONE 'UTC') AS window_start, status,
       count(*) AS requests, coalesce(sum(bytes_sent), 0) AS bytes
FROM requests GROUP BY 1, 2
"""

ACCESS_ERROR_RATE_HOURLY_SQL = f"""
WITH {_INGESTED_ACCESS}
SELECT date_trunc('hour', request_ts AT TIME ZONE 'UTC') AS hour_start, count(*) AS requests,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) / count(*) AS server_error_rate
FROM requests GROUP BY 1
"""

ACCESS_TOP_PATHS_DAILY_SQL = f"""
WITH {_INGESTED_ACCESS},
p AS (SELECT CAST(request_ts AT TIME ZONE 'UTC' AS DATE) AS day,
             split_part(string_split(request, ' ')[2], '?', 1) AS path
      FROM requests WHERE len(string_split(request, ' ')) = 3),
c AS (SELECT day, path, count(*) AS requests FROM p GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY requests DESC, path COLLATE "C") AS rank
      FROM c)
SELECT day, rank, path, requests FROM r WHERE rank <= 10
"""

ACCESS_SESSIONS_SQL = f"""
WITH {_INGESTED_ACCESS},
o AS (SELECT remote_host, request_ts, bytes_sent,
             CASE WHEN lag(request_ts) OVER w IS NULL
                    OR request_ts - lag(request_ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
      FROM requests WINDOW w AS (PARTITION BY remote_host ORDER BY request_ts)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY remote_host ORDER BY request_ts
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o)
SELECT remote_host, min(request_ts) AS session_start, max(request_ts) AS session_end,
       count(*) AS requests, coalesce(sum(bytes_sent), 0) AS bytes
FROM s GROUP BY remote_host, sid
"""

DECODE_TEXT_SQL = """
SELECT shard_id, sequence_number, try(decode(data)) AS body FROM upload_records
WHERE data IS NOT NULL AND try(decode(data)) IS NOT NULL
"""

DECODE_BINARY_SQL = """
SELECT shard_id, sequence_number, data AS body FROM upload_records WHERE data IS NOT NULL
"""

DECODE_RAW_SQL = """
SELECT shard_id, sequence_number, data AS payload FROM upload_records
"""

DECODE_PAYLOAD_SQL = """
SELECT shard_id, sequence_number, data AS body FROM upload_records
"""

UPLOAD_RAW_INGEST_SQL = """
SELECT DISTINCT shard_id, sequence_number, arrival_ts, data AS body FROM upload_records
"""

UPLOAD_TEXT_INGEST_SQL = """
SELECT DISTINCT shard_id, sequence_number, arrival_ts, partition_key AS uploader,
       try(decode(data)) AS body
FROM upload_records WHERE data IS NOT NULL AND try(decode(data)) IS NOT NULL
"""

UPLOAD_TEXT_PROFILE_SQL = r"""
WITH d AS (SELECT DISTINCT shard_id, sequence_number, try(decode(data)) AS body FROM upload_records
           WHERE data IS NOT NULL AND try(decode(data)) IS NOT NULL)
SELECT shard_id, sequence_number, length(body) AS chars,
       length(body) - length(replace(body, chr(10), '')) AS line_breaks,
       starts_with(body, chr(65279)) AS has_bom, regexp_matches(body, '[^\x00-\x7F]') AS non_ascii,
       strlen(body) AS bytes
FROM d
"""

APPLOG_INGEST_SQL = rf"""
WITH t AS (SELECT *, regexp_replace(try(decode(data)), '\r?\n$', '') AS body
           FROM (SELECT DISTINCT * FROM applog_records)),
m AS (SELECT *, regexp_extract(body, '{_APP_EVENT}', ['e', 'u', 'v']) AS g FROM t
      WHERE regexp_matches(body, '{_APP_EVENT}'))
SELECT shard_id, sequence_number, arrival_ts, g.e AS event_type, try_cast(g.u AS BIGINT) AS user_id,
       CAST(g.v AS DOUBLE) AS value
FROM m WHERE try_cast(g.u AS BIGINT) IS NOT NULL
"""

NORMALIZE_FIELD_NAMES_SQL = f"""
WITH {_DECODED_PURCHASES}
SELECT shard_id, sequence_number, user AS user_name, item, count, price AS unit_price FROM decoded
"""

PROJECT_TO_SCHEMA_SQL = f"""
WITH {_DECODED_PURCHASES_TEXT}
SELECT shard_id, sequence_number, item, user, try_cast(price_text AS DECIMAL(18, 2)) AS price,
       CAST(count AS BIGINT) AS count, CAST(NULL AS VARCHAR) AS coupon
FROM decoded WHERE try_cast(price_text AS DECIMAL(18, 2)) IS NOT NULL
"""

INGEST_LINEAGE_SQL = f"""
WITH {_ORDER_EVENTS},
c AS (SELECT count(*) AS rows_read, count(op) AS op, count(order_id) AS order_id,
             count(customer) AS customer, count(status) AS status, count(total) AS total,
             count(updated_at) AS updated_at, count(priority) AS priority FROM events),
u AS (UNPIVOT c ON op, order_id, customer, status, total, updated_at, priority
      INTO NAME field VALUE non_null)
SELECT 'orders_events' AS reference_name, 'Read' AS operation, 'orders' AS stream, field,
       CAST(list_position(['op', 'order_id', 'customer', 'status', 'total', 'updated_at', 'priority'],
                          field) AS INTEGER) AS position,
       ['string', 'bigint', 'string', 'string', 'double', 'timestamp', 'string'][
         list_position(['op', 'order_id', 'customer', 'status', 'total', 'updated_at', 'priority'], field)]
         AS field_type,
       rows_read, non_null
FROM u
"""

SHARD_ROUTING_AUDIT_SQL = f"""
WITH r AS ({_all_streams(True)}),
s AS (SELECT stream_name, shard_id, CAST(hash_key_start AS UHUGEINT) AS lo,
             CAST(hash_key_end AS UHUGEINT) AS hi, opened_ts, closed_ts FROM stream_shards)
SELECT r.stream_name, r.shard_id, count(*) AS records,
       count(*) FILTER (WHERE NOT coalesce(
           s.lo IS NOT NULL
           AND CAST('0x' || md5(r.partition_key) AS UHUGEINT) BETWEEN s.lo AND s.hi
           AND r.arrival_ts >= s.opened_ts
           AND (s.closed_ts IS NULL OR r.arrival_ts < s.closed_ts), false)) AS misrouted
FROM r LEFT JOIN s ON s.stream_name = r.stream_name AND s.shard_id = r.shard_id
GROUP BY 1, 2
"""

INGEST_TO_TABLE_SQL = f"""
WITH {_DECODED_PURCHASES}
SELECT shard_id, sequence_number, user, item, count, price FROM decoded WHERE count >= 10
"""

CLICK_TO_PURCHASE_ATTRIBUTION_SQL = rf"""
WITH {_DECODED_PURCHASES},
p AS (SELECT DISTINCT shard_id, sequence_number, arrival_ts, user FROM decoded),
ta AS (SELECT *, regexp_replace(try(decode(data)), '\r?\n$', '') AS body
      FROM (SELECT DISTINCT * FROM applog_records)),
ma AS (SELECT *, regexp_extract(body, '{_APP_EVENT}', ['e', 'u', 'v']) AS g FROM ta
      WHERE regexp_matches(body, '{_APP_EVENT}')),
c AS (SELECT shard_id, sequence_number, arrival_ts, try_cast(g.u AS BIGINT) AS user_id FROM ma
      WHERE g.e = 'click' AND try_cast(g.u AS BIGINT) IS NOT NULL),
pairs AS (SELECT p.shard_id AS purchase_shard_id, p.sequence_number AS purchase_sequence_number,
                 c.user_id, c.shard_id AS click_shard_id, c.sequence_number AS click_sequence_number,
                 (epoch_us(p.arrival_ts) - epoch_us(c.arrival_ts)) // 1000 AS gap_ms,
                 row_number() OVER (PARTITION BY p.shard_id, p.sequence_number
                   ORDER BY c.arrival_ts DESC, c.shard_id DESC, lpad(c.sequence_number, 100, '0') DESC) AS rn
          FROM p JOIN c ON p.user = 'u' || CAST(c.user_id AS VARCHAR) AND c.user_id >= 0
           AND c.arrival_ts BETWEEN p.arrival_ts - INTERVAL 30 MINUTE AND p.arrival_ts)
SELECT purchase_shard_id, purchase_sequence_number, user_id, click_shard_id, click_sequence_number, gap_ms
FROM pairs WHERE rn = 1
"""

# Every purchase payload with all of its failures, in the order they are checked.
_PAYLOAD_FAILURES = rf"""
t AS (SELECT row_number() OVER () AS row_id, shard_id, sequence_number, arrival_ts, data,
             try(decode(data)) AS txt FROM purchase_records),
b AS (SELECT *, regexp_replace(txt, '\r?\n$', '') AS body FROM t),
m AS (SELECT *, CASE WHEN regexp_matches(body, '{_CSV_RECORD}')
                     THEN regexp_extract(body, '{_CSV_RECORD}', ['q1','u1','q2','u2','q3','u3','q4','u4'])
                END AS g FROM b),
f AS (SELECT *, nullif(replace(g.q1, '""', '"') || g.u1, '') AS user,
             nullif(replace(g.q2, '""', '"') || g.u2, '') AS item,
             nullif(replace(g.q3, '""', '"') || g.u3, '') AS count_text,
             nullif(replace(g.q4, '""', '"') || g.u4, '') AS price_text FROM m),
checked AS (
  SELECT row_id, shard_id, sequence_number, arrival_ts,
    CASE WHEN data IS NULL THEN [{{'field': NULL::VARCHAR, 'reason': 'null'}}]
         WHEN txt IS NULL THEN [{{'field': NULL::VARCHAR, 'reason': 'utf8'}}]
         WHEN body = '' THEN [{{'field': NULL::VARCHAR, 'reason': 'empty'}}]
         WHEN g IS NULL THEN [{{'field': NULL::VARCHAR, 'reason': 'fields'}}]
         ELSE list_filter([
           CASE WHEN user IS NULL THEN {{'field': 'user', 'reason': 'required'}} END,
           CASE WHEN item IS NULL THEN {{'field': 'item', 'reason': 'required'}} END,
           CASE WHEN count_text IS NULL THEN {{'field': 'count', 'reason': 'required'}}
                WHEN NOT (regexp_full_match(count_text, '-?[0-9]+')
                          AND try_cast(count_text AS INTEGER) IS NOT NULL)
                THEN {{'field': 'count', 'reason': 'type'}} END,
           CASE WHEN price_text IS NULL THEN {{'field': 'price', 'reason': 'required'}}
                WHEN NOT (regexp_full_match(price_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                          AND try_cast(price_text AS DOUBLE) IS NOT NULL)
                THEN {{'field': 'price', 'reason': 'type'}} END], lambda x: x IS NOT NULL)
    END AS failures
  FROM f)
"""

VALIDATE_PAYLOADS_SQL = f"""
WITH {_PAYLOAD_FAILURES}
SELECT shard_id, sequence_number, failures FROM checked
"""

FAILURE_REASON_SUMMARY_SQL = f"""
WITH {_PAYLOAD_FAILURES},
e AS (SELECT row_id, CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE) AS day, unnest(failures) AS x FROM checked)
SELECT day, x.field AS field, x.reason AS reason, count(*) AS failures,
       count(DISTINCT row_id) AS rows_affected
FROM e GROUP BY 1, 2, 3
"""

# Settings rules, with schema JSON read by DuckDB's JSON functions.
VALIDATE_SOURCE_CONFIGS_SQL = r"""
WITH c AS (
  SELECT *, coalesce(json_valid(schema), false) AS is_json FROM source_configs),
o AS (
  SELECT *, CASE WHEN is_json THEN schema END AS js FROM c),
r AS (
  SELECT *, CASE WHEN json_type(js) = 'OBJECT' THEN js END AS obj FROM o),
j AS (
  SELECT *, coalesce(json_extract_string(obj, '$.type') = 'record'
            AND json_type(obj, '$.fields') = 'ARRAY'
            AND json_array_length(obj, '$.fields') > 0
            AND list_bool_and(list_transform(json_extract(obj, '$.fields[*]'),
                  lambda f: json_type(f) = 'OBJECT' AND json_exists(f, '$.name')
                            AND json_exists(f, '$.type'))), false) AS v4_ok
  FROM r),
fields AS (
  SELECT config_id, format, unnest(json_extract(CASE WHEN v4_ok THEN obj END, '$.fields[*]')) AS f,
         generate_subscripts(json_extract(CASE WHEN v4_ok THEN obj END, '$.fields[*]'), 1) AS pos
  FROM j WHERE v4_ok),
first_type AS (
  SELECT config_id, format, json_extract_string(f, '$.name') AS name, json_extract(f, '$.type') AS t
  FROM fields WHERE pos = 1),
failures AS (
  SELECT config_id, 'V1' AS rule, 'reference_name' AS setting FROM source_configs
  WHERE reference_name IS NULL OR NOT regexp_full_match(reference_name, '[A-Za-z0-9_$.\-]+')
  UNION ALL
  SELECT config_id, 'V2', s.setting FROM (
    SELECT config_id, unnest([{'setting': 'stream_name', 'v': stream_name},
                              {'setting': 'access_key_id', 'v': access_key_id},
                              {'setting': 'access_secret', 'v': access_secret},
                              {'setting': 'region', 'v': region},
                              {'setting': 'app_name', 'v': app_name},
                              {'setting': 'endpoint_url', 'v': endpoint_url}]) AS s
    FROM source_configs) WHERE s.v IS NULL OR s.v = ''
  UNION ALL
  SELECT config_id, 'V3', 'schema' FROM source_configs WHERE schema IS NULL OR schema = ''
  UNION ALL
  SELECT config_id, 'V4', 'schema' FROM j WHERE NOT v4_ok
  UNION ALL
  SELECT config_id, 'V5', json_extract_string(f, '$.name') FROM fields
  WHERE pos > 1 AND (format IS NULL OR format = '')
  UNION ALL
  SELECT config_id, 'V6', name FROM first_type
  WHERE (format IS NULL OR format = '')
    AND NOT ((json_type(t) = 'VARCHAR' AND json_extract_string(t, '$') = 'bytes')
             OR (json_type(t) = 'ARRAY' AND json_array_length(t) = 2
                 AND list_sort(json_extract_string(t, '$[*]')) = ['bytes', 'null']))
  UNION ALL
  SELECT config_id, 'V7', NULL FROM j
  WHERE v4_ok AND format IS NOT NULL AND format <> ''
    AND format NOT IN ('avro', 'binary', 'clf', 'csv', 'grok', 'syslog', 'text', 'tsv'))
SELECT config_id, rule, setting FROM failures
"""

BY_NAME = {
    "redelivery_dedup": REDELIVERY_DEDUP_SQL,
    "stream_scan": STREAM_SCAN_SQL,
    "shard_parallel_scan": SHARD_PARALLEL_SCAN_SQL,
    "payload_size_profile": PAYLOAD_SIZE_PROFILE_SQL,
    "shard_minute_traffic": SHARD_MINUTE_TRAFFIC_SQL,
    "shard_peak_second": SHARD_PEAK_SECOND_SQL,
    "hot_partition_keys": HOT_PARTITION_KEYS_SQL,
    "payload_format_sniffing": PAYLOAD_FORMAT_SNIFFING_SQL,
    "duplicate_upload_groups": DUPLICATE_UPLOAD_GROUPS_SQL,
    "producer_retry_duplicates": PRODUCER_RETRY_DUPLICATES_SQL,
    "latest_checkpoint_per_lease": LATEST_CHECKPOINT_PER_LEASE_SQL,
    "checkpoint_regressions": CHECKPOINT_REGRESSIONS_SQL,
    "consumer_lag_by_app": CONSUMER_LAG_BY_APP_SQL,
    "resume_from_saved_positions": RESUME_FROM_SAVED_POSITIONS_SQL,
    "validate_run_settings": VALIDATE_RUN_SETTINGS_SQL,
    "inline_credential_configs": INLINE_CREDENTIAL_CONFIGS_SQL,
    "shard_ancestry_closure": SHARD_ANCESTRY_CLOSURE_SQL,
    "decode_csv": DECODE_CSV_SQL,
    "purchase_stream_ingest": PURCHASE_STREAM_INGEST_SQL,
    "purchase_revenue_by_item": PURCHASE_REVENUE_BY_ITEM_SQL,
    "purchase_units_by_user_day": PURCHASE_UNITS_BY_USER_DAY_SQL,
    "decode_grok": DECODE_GROK_SQL,
    "applog_value_stats_by_type": APPLOG_VALUE_STATS_BY_TYPE_SQL,
    "order_state_upsert": ORDER_STATE_UPSERT_SQL,
    "customer_order_totals": CUSTOMER_ORDER_TOTALS_SQL,
    "order_late_updates": ORDER_LATE_UPDATES_SQL,
    "order_status_daily_counts": ORDER_STATUS_DAILY_COUNTS_SQL,
    "order_event_compaction": ORDER_EVENT_COMPACTION_SQL,
    "decode_tsv": DECODE_TSV_SQL,
    "decode_syslog": DECODE_SYSLOG_SQL,
    "syslog_ingest": SYSLOG_INGEST_SQL,
    "syslog_severity_daily": SYSLOG_SEVERITY_DAILY_SQL,
    "ssh_failed_logins_by_source": SSH_FAILED_LOGINS_BY_SOURCE_SQL,
    "decode_clf": DECODE_CLF_SQL,
    "access_log_ingest": ACCESS_LOG_INGEST_SQL,
    "access_status_by_window": ACCESS_STATUS_BY_WINDOW_SQL,
    "access_error_rate_hourly": ACCESS_ERROR_RATE_HOURLY_SQL,
    "access_top_paths_daily": ACCESS_TOP_PATHS_DAILY_SQL,
    "access_sessions": ACCESS_SESSIONS_SQL,
    "decode_text": DECODE_TEXT_SQL,
    "decode_binary": DECODE_BINARY_SQL,
    "decode_raw": DECODE_RAW_SQL,
    "decode_payload": DECODE_PAYLOAD_SQL,
    "upload_raw_ingest": UPLOAD_RAW_INGEST_SQL,
    "upload_text_ingest": UPLOAD_TEXT_INGEST_SQL,
    "upload_text_profile": UPLOAD_TEXT_PROFILE_SQL,
    "applog_ingest": APPLOG_INGEST_SQL,
    "normalize_field_names": NORMALIZE_FIELD_NAMES_SQL,
    "project_to_schema": PROJECT_TO_SCHEMA_SQL,
    "ingest_lineage": INGEST_LINEAGE_SQL,
    "shard_routing_audit": SHARD_ROUTING_AUDIT_SQL,
    "ingest_to_table": INGEST_TO_TABLE_SQL,
    "click_to_purchase_attribution": CLICK_TO_PURCHASE_ATTRIBUTION_SQL,
    "validate_payloads": VALIDATE_PAYLOADS_SQL,
    "failure_reason_summary": FAILURE_REASON_SUMMARY_SQL,
    "validate_source_configs": VALIDATE_SOURCE_CONFIGS_SQL,
}
