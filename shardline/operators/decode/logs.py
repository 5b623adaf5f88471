"""Line-oriented log formats: ``clf``, ``syslog`` and ``grok``.

Each is one literal regular expression, built on the driver, that must match
the whole payload after one final LF or CRLF is dropped.  One pass of it
yields every capture group (see ``regex_groups``); the captures are then
cast with ``try_cast`` so a value out of range is a reported failure.  Java
group names cannot hold ``_``, so groups are numbered.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardline.operators.decode.base import (
    failure, field_failures, finish, group, keep_columns, regex_groups, stage_checks, text_stage,
    whole_failure,
)
from shardline.operators.schema import SchemaError, parse_schema

# English three-letter month names, capitalized, as log timestamps write them.
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

# A quoted access-log field runs to the next quote not preceded by a
# backslash; its text is kept verbatim, backslashes included.
_QUOTED = r'"([^"]*+(?:(?<=\\)"[^"]*+)*+)"'

CLF_TIME = r"[0-9]{2}/(?:" + MONTHS + r")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}"
CLF_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
CLF_PATTERN = (
    r"\A([^ ]+) ([^ ]+) ([^ ]+) \[(" + CLF_TIME + r")\] "
    + _QUOTED + r" ([0-9]{3}) ([0-9]+|-)"
    r"( " + _QUOTED + " " + _QUOTED + r")?\z"
)
# Groups: 1 host, 2 identity, 3 user, 4 time, 5 request, 6 status, 7 size,
# 8 the optional combined tail, 9 referrer, 10 agent.
CLF_GROUPS = 10

CLF_COLUMNS = ["remote_host", "identity", "auth_user", "request_ts", "request",
               "status", "bytes_sent", "referrer", "user_agent"]
CLF_TYPES = {"remote_host": T.StringType(), "identity": T.StringType(),
             "auth_user": T.StringType(), "request_ts": T.TimestampType(),
             "request": T.StringType(), "status": T.IntegerType(),
             "bytes_sent": T.LongType(), "referrer": T.StringType(),
             "user_agent": T.StringType()}

LOG_TIME = r"(?:" + MONTHS + r") (?:[0-9]{2}| [0-9]) [0-9]{2}:[0-9]{2}:[0-9]{2}"
SYSLOG_PATTERN = (
    r"\A(?:<([0-9]{1,3})>)?"
    r"(" + LOG_TIME + r") "
    r"([^ ]+) ([^ \[:]+)(?:\[([0-9]+)\])?: ([^\r\n]*)\z"
)
SYSLOG_COLUMNS = ["priority", "log_time", "host", "program", "pid", "message"]
SYSLOG_TYPES = {"priority": T.IntegerType(), "log_time": T.StringType(),
                "host": T.StringType(), "program": T.StringType(),
                "pid": T.IntegerType(), "message": T.StringType()}
MAX_PRIORITY = 191


def _dash_null(c: Column) -> Column:
    return F.when(c != "-", c)


def _schema_pick(defaults: dict[str, T.DataType], schema) -> list[T.StructField]:
    """The declared fields (by name) of a log format, or all of them."""
    if schema is None:
        return [T.StructField(n, t, True) for n, t in defaults.items()]
    s = parse_schema(schema)
    unknown = [f.name for f in s.struct.fields if f.name not in defaults]
    if unknown:
        raise SchemaError([(f"not a column of this format: {n}", n) for n in unknown])
    return list(s.struct.fields)


def _project(picked: list[T.StructField], values: dict[str, Column], matched: Column):
    """Cast the picked columns and collect type and required failures."""
    fields, entries = [], []
    for f in picked:
        v = values[f.name]
        cast = v if v is None else v.try_cast(f.dataType)
        bad_type = matched & v.isNotNull() & cast.isNull()
        entry = F.when(bad_type, failure(f.name, "type"))
        if not f.nullable:
            entry = entry.when(matched & cast.isNull(), failure(f.name, "required"))
        entries.append(entry)
        fields.append((f.name, F.when(matched, cast)))
    return fields, entries


def parse_clf(df: DataFrame, schema=None, *, keep: list[str] | None = None) -> DataFrame:
    """Common or combined access-log lines to a request table.

    ``request_ts`` is the local time with its offset, as an instant.  A lone
    ``-`` is null in identity, auth_user, request, bytes_sent, referrer and
    user_agent.
    """
    picked = _schema_pick(CLF_TYPES, schema)
    keep = keep_columns(df, keep)
    staged = text_stage(df, keep, lambda body: dict(zip(
        ["_groups", "_matched"], regex_groups(body, CLF_PATTERN, CLF_GROUPS))))
    matched = F.col("_matched")
    request_ts = F.try_to_timestamp(group(4), F.lit(CLF_TIME_FORMAT))
    has_tail = group(8) != ""
    values = {
        "remote_host": group(1),
        "identity": _dash_null(group(2)),
        "auth_user": _dash_null(group(3)),
        "request_ts": request_ts,
        "request": _dash_null(group(5)),
        "status": group(6),
        "bytes_sent": _dash_null(group(7)),
        "referrer": F.when(has_tail, _dash_null(group(9))),
        "user_agent": F.when(has_tail, _dash_null(group(10))),
    }
    fields, entries = _project(picked, values, matched)
    time_bad = F.when(matched & request_ts.isNull(), failure("request_ts", "type"))
    checks = stage_checks() + [(~matched, "no match")]
    fails = whole_failure(checks).otherwise(field_failures([time_bad] + entries))
    return finish(staged, keep, fields, fails)


def parse_syslog(df: DataFrame, schema=None, *, keep: list[str] | None = None) -> DataFrame:
    """RFC 3164 lines: optional ``<PRI>`` (0 to 191), ``Mmm dd hh:mm:ss``,
    host, program, optional ``[pid]``, ``": "`` and the message.

    ``log_time`` keeps the time text as written; the year is not in the line.
    """
    picked = _schema_pick(SYSLOG_TYPES, schema)
    keep = keep_columns(df, keep)
    staged = text_stage(df, keep, lambda body: dict(zip(
        ["_groups", "_matched"], regex_groups(body, SYSLOG_PATTERN, 6))))
    shaped = F.col("_matched")
    pri_text = F.nullif(group(1), F.lit(""))
    pri = pri_text.try_cast("int")
    matched = shaped & (pri_text.isNull() | (pri <= MAX_PRIORITY))
    values = {
        "priority": pri_text,
        "log_time": group(2),
        "host": group(3),
        "program": group(4),
        "pid": F.nullif(group(5), F.lit("")),
        "message": group(6),
    }
    fields, entries = _project(picked, values, matched)
    checks = stage_checks() + [(~shaped, "no match"), (~matched, "priority above 191")]
    fails = whole_failure(checks).otherwise(field_failures(entries))
    return finish(staged, keep, fields, fails)


# Named patterns a grok expression may use.  User definitions are added on
# top and may refer to these.
GROK_DEFINITIONS = {
    "WORD": r"[A-Za-z0-9_]+",
    "INT": r"[+-]?[0-9]+",
    "NUMBER": r"[+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)",
    "NOTSPACE": r"[^ ]+",
    "SPACE": r" *",
    "DATA": r".*?",
    "GREEDYDATA": r".*",
    "IPV4": r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}",
}

_GROK_REF = re.compile(r"%\{([A-Z0-9_]+)(?::([A-Za-z0-9_@.\-]+))?\}")
_REGEX_SPECIAL = set("\\.^$|?*+()[]{}")


def _literal(text: str) -> str:
    return "".join("\\" + ch if ch in _REGEX_SPECIAL else ch for ch in text)


def grok_regex(pattern: str, definitions: dict[str, str] | None = None,
               _within: tuple[str, ...] = ()) -> tuple[str, list[str]]:
    """The Java regex of a grok pattern and the captured names, in order.

    Literal text matches exactly; ``%{NAME:field}`` becomes a numbered group,
    ``%{NAME}`` a non-capturing one.
    """
    defs = dict(GROK_DEFINITIONS)
    defs.update(definitions or {})
    out, names, pos = [], [], 0
    for m in _GROK_REF.finditer(pattern):
        out.append(_literal(pattern[pos:m.start()]))
        name, field = m.group(1), m.group(2)
        if name not in defs:
            raise SchemaError([(f"unknown grok pattern {name}", None)])
        if name in _within:
            raise SchemaError([(f"grok definition {name} contains itself", None)])
        inner, inner_names = grok_regex(defs[name], definitions, (*_within, name)) \
            if "%{" in defs[name] else (defs[name], [])
        if inner_names:
            raise SchemaError([(f"grok definition {name} may not capture", None)])
        if field:
            out.append(f"({inner})")
            names.append(field)
        else:
            out.append(f"(?:{inner})")
        pos = m.end()
    out.append(_literal(pattern[pos:]))
    return "".join(out), names


def parse_grok(df: DataFrame, schema, pattern: str | None = None,
               definitions: dict[str, str] | None = None, *,
               keep: list[str] | None = None) -> DataFrame:
    """Free-form lines to columns by named patterns.

    The pattern must match the whole payload; captures fill the schema's
    fields by name and are cast to their types.  With no pattern the whole
    payload fills the first field.
    """
    s = parse_schema(schema)
    keep = keep_columns(df, keep)
    if pattern is None:
        regex, names = r"([\s\S]*)", [s.struct.fields[0].name]
    else:
        regex, names = grok_regex(pattern, definitions)
    if not names:
        regex = f"({regex})"
    regex = r"\A" + regex + r"\z"
    unknown = [f.name for f in s.struct.fields if f.name not in names]
    if unknown and pattern is not None:
        missing = [f for f in s.struct.fields if f.name in unknown and not f.nullable]
        if missing:
            raise SchemaError([(f"the pattern does not capture {f.name}", f.name) for f in missing])
    staged = text_stage(df, keep, lambda body: dict(zip(
        ["_groups", "_matched"], regex_groups(body, regex, max(len(names), 1)))))
    matched = F.col("_matched")
    values = {}
    for f in s.struct.fields:
        values[f.name] = (group(names.index(f.name) + 1)
                          if f.name in names else F.lit(None).cast("string"))
    fields, entries = _project(list(s.struct.fields), values, matched)
    checks = stage_checks() + [(~matched, "no match")]
    fails = whole_failure(checks).otherwise(field_failures(entries))
    return finish(staged, keep, fields, fails)
