"""Where a log line breaks: the first field that is missing or not as its format wants it.

A line format is a list of ``LineField``, in the order they stand in the line.
They become one regular expression of nested optional parts, which takes as
many fields as it can and leaves the rest. So one pass over a line tells how
far it is sound, and the field after that is the broken one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardline.operators.decode.base import group, keep_columns, regex_groups, text_stage
from shardline.operators.decode.logs import (
    _GROK_REF, _QUOTED, CLF_TIME, CLF_TIME_FORMAT, LOG_TIME, MAX_PRIORITY, grok_regex,
)
from shardline.operators.schema import parse_schema

# The value before it has ended: a space or the end of the line comes next.
ENDED = r"(?![^ ])"


@dataclass(frozen=True)
class LineField:
    """One field of a line: its name, and patterns for what stands before its value, the value, and what ends it.

    ``sound`` checks a value of the right shape further. A field with
    ``only_after`` is read only where the line goes on with that character. Before
    a field with ``may_end`` the line may also be over.
    """

    name: str
    lead: str
    value: str
    end: str = ""
    sound: Callable[[Column], Column] | None = None
    only_after: str | None = None
    may_end: bool = False


def fits(dtype: str | T.DataType, nothing: str | None = None) -> Callable[[Column], Column]:
    """A check that a value can be cast to a type, or is the mark for a missing one."""
    return lambda v: v.try_cast(dtype).isNotNull() | (F.lit(False) if nothing is None else v == nothing)


# A quoted value, without the capture group of the whole line's pattern.
QUOTED = _QUOTED.replace("(", "(?:", 1)

CLF_FIELDS = [
    LineField("remote_host", "", "[^ ]+"),
    LineField("identity", " ", "[^ ]+"),
    LineField("auth_user", " ", "[^ ]+"),
    LineField("request_ts", r" \[", CLF_TIME, r"\]", lambda v: F.try_to_timestamp(v, F.lit(CLF_TIME_FORMAT)).isNotNull()),
    LineField("request", " ", QUOTED),
    LineField("status", " ", "[0-9]{3}", ENDED),
    LineField("bytes_sent", " ", "[0-9]+|-", ENDED, fits("bigint", "-")),
    LineField("referrer", " ", QUOTED, may_end=True),
    LineField("user_agent", " ", QUOTED),
]

SYSLOG_FIELDS = [
    LineField("priority", "<", "[0-9]{1,3}", ">", lambda v: v.try_cast("int") <= MAX_PRIORITY, only_after="<"),
    LineField("log_time", "", LOG_TIME),
    LineField("host", " ", "[^ ]+"),
    LineField("program", " ", r"[^ \[:]+"),
    LineField("pid", r"\[", "[0-9]+", r"\]", fits("int"), only_after="["),
    LineField("message", ": ", r"[^\r\n]*+", r"\z"),
]


def grok_fields(pattern: str, schema, definitions: dict[str, str] | None = None) -> list[LineField]:
    """The fields of a grok pattern whose values hold no spaces."""
    types = {f.name: f.dataType for f in parse_schema(schema).struct.fields}
    out, at = [], 0
    for m in _GROK_REF.finditer(pattern):
        if m.group(2):
            lead, _ = grok_regex(pattern[at:m.start()], definitions)
            value, _ = grok_regex("%{" + m.group(1) + "}", definitions)
            kind = types.get(m.group(2), T.StringType())
            out.append(LineField(m.group(2), lead, value, ENDED, fits(kind)))
            at = m.end()
    return out


def _prefix_pattern(fields: list[LineField]) -> str:
    """Matches every line; two groups for each field (with its lead, and the value alone), and one for what is left."""
    inner = ""
    for f in reversed(fields):
        part = f"({f.lead}({f.value}){f.end})"
        if f.only_after:
            part = f"(?:{part}|(?!\\{f.only_after}))"
        inner = f"(?:{part}{inner})?+"
    return rf"\A{inner}([\s\S]*+)\z"


def broken_lines(df: DataFrame, fields: list[LineField], *, keep: list[str] | None = None) -> DataFrame:
    """The kept columns, ``reason`` and ``field`` of every payload that is no sound line.

    ``reason`` is null_payload, utf8 or empty for a payload without a readable
    line; ``field`` where a field is missing or wrong, which ``field`` then names; and
    ``trailing`` where text follows the last field.
    """
    keep = keep_columns(df, keep)
    staged = text_stage(df, keep, lambda body: {
        "_groups": regex_groups(body, _prefix_pattern(fields), 2 * len(fields) + 1)[0]})
    left = group(2 * len(fields) + 1)
    field = F.when(F.lit(False), F.lit(None).cast("string"))
    for i, f in enumerate(fields):
        missing = group(2 * i + 1) == ""
        if f.may_end:
            field = field.when(missing & (left == ""), F.lit(None))
        if f.sound is not None:
            field = field.when(~missing & ~f.sound(group(2 * i + 2)), f.name)
        if f.only_after:
            missing &= F.startswith(left, F.lit(f.only_after)) & (group(2 * i + 3) == "")
        field = field.when(missing, f.name)
    whole = (F.when(F.col("_null"), "null_payload").when(~F.col("_utf8"), "utf8")
             .when(F.length("_body") == 0, "empty"))
    found = staged.select(*[F.col(f"`{k}`") for k in keep], whole.alias("_whole"), field.alias("_field"), left.alias("_left"))
    reason = F.coalesce("_whole", F.when(F.col("_field").isNotNull(), "field").when(F.col("_left") != "", "trailing"))
    return (found.select(*[F.col(f"`{k}`") for k in keep], reason.alias("reason"),
                         F.when(F.col("_whole").isNull(), F.col("_field")).alias("field"))
            .where(F.col("reason").isNotNull()))
