"""The field at which a log line breaks. All log lines here are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from shardline.operators.decode.line_breaks import CLF_FIELDS, SYSLOG_FIELDS, broken_lines, grok_fields
from shardline.plans.streams import APP_EVENT_PATTERN, APP_EVENT_SCHEMA, STREAMS, landed

KEY = ["shard_id", "sequence_number"]
TIME = "[10/Mar/2024:13:55:36 +0000]"
HEAD = f'1.2.3.4 - bob {TIME} "GET / HTTP/1.1"'
GROK_FIELDS = grok_fields(APP_EVENT_PATTERN, APP_EVENT_SCHEMA)

CLF = {
    f"{HEAD} 200 5": None,
    f'{HEAD} 200 - "a" "b"\r\n': None,
    " - bob": ("field", "remote_host"),
    "1.2.3.4": ("field", "identity"),
    "1.2.3.4 -  ": ("field", "auth_user"),
    '1.2.3.4 - - [10/Foo/2024:13:55:36 +0000] "GET /" 200 5': ("field", "request_ts"),
    '1.2.3.4 - - [31/Feb/2024:13:55:36 +0000] "GET /" x 5': ("field", "request_ts"),
    f'1.2.3.4 - - {TIME}"GET /" 200 5': ("field", "request"),
    f'1.2.3.4 - - {TIME} "GET \\" 200 5': ("field", "request"),
    f"{HEAD} 2000 5": ("field", "status"),
    f"{HEAD} 200": ("field", "bytes_sent"),
    f"{HEAD} 200 99999999999999999999": ("field", "bytes_sent"),
    f'{HEAD} 200 5"a"': ("field", "bytes_sent"),
    f"{HEAD} 200 5 ": ("field", "referrer"),
    f'{HEAD} 200 5 "a"': ("field", "user_agent"),
    f'{HEAD} 200 5 "a" "b" c': ("trailing", None),
    f'{HEAD} 200 5 "a" "b"\0': ("trailing", None),
    "\n": ("empty", None),
    "": ("empty", None),
    None: ("null_payload", None),
    b"\xff": ("utf8", None),
}
SYSLOG = {
    "<13>Mar  1 00:00:01 web sshd[12]: hello": None,
    "Mar 11 00:00:01 web cron: ": None,
    "<192>Mar  1 00:00:01 web sshd: a": ("field", "priority"),
    "<1Mar  1 00:00:01 web sshd: a": ("field", "priority"),
    ">Mar  1 00:00:01 web sshd: a": ("field", "log_time"),
    "<1>Mar 1 00:00:01 web sshd: a": ("field", "log_time"),
    "Mar  1 00:00:01<web sshd: a": ("field", "host"),
    "Mar  1 00:00:01 web : a": ("field", "program"),
    "Mar  1 00:00:01 web sshd[x]: a": ("field", "pid"),
    "Mar  1 00:00:01 web sshd[99999999999]: a": ("field", "pid"),
    "Mar  1 00:00:01 web sshd[1] a": ("field", "message"),
    "Mar  1 00:00:01 web sshd:a": ("field", "message"),
    "Mar  1 00:00:01 web sshd: a\nb": ("field", "message"),
}
GROK = {
    "view user=1 value=.5": None,
    "a-b user=1 value=2": ("field", "event_type"),
    "view user=1.5 value=2": ("field", "user_id"),
    "view user=99999999999999999999 value=2": ("field", "user_id"),
    "view user=1 value=1e5": ("field", "value"),
    "view user=1 value=2 ": ("trailing", None),
}


@pytest.mark.parametrize("fields, lines", [(CLF_FIELDS, CLF), (SYSLOG_FIELDS, SYSLOG), (GROK_FIELDS, GROK)], ids=["clf", "syslog", "grok"])
def test_the_first_broken_field_is_named(spark, fields, lines):
    payloads = [p.encode() if isinstance(p, str) else p for p in lines]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "id int, data binary")
    found = {r.id: (r.reason, r.field) for r in broken_lines(df, fields, keep=["id"]).collect()}
    assert {p: found.get(i) for i, p in enumerate(lines)} == lines


@pytest.mark.parametrize("stream, fields", [("web-access", CLF_FIELDS), ("host-logs", SYSLOG_FIELDS), ("app-events", GROK_FIELDS)])
def test_exactly_the_lines_that_decoding_rejects_break(spark, data_dir, sf001, stream, fields):
    records = landed(spark, sf001, stream)
    rejected = STREAMS[stream].parse(records, KEY).where(F.size("_failures") > 0).select(*KEY)
    broken = broken_lines(records, fields).select(*KEY)
    assert broken.count() > 0
    assert broken.exceptAll(rejected).isEmpty() and rejected.exceptAll(broken).isEmpty()
