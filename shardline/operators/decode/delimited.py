"""Comma- and tab-separated payloads (formats ``csv`` and ``tsv``).

csv: one RFC 4180 record per payload, no header, no trimming, ``#`` is an
ordinary character.  A field is unquoted (no comma, quote, CR or LF) or
enclosed in double quotes, inside which ``""`` is one quote and commas and
line breaks are literal.  The whole record is matched by one regular
expression built on the driver from the field count, so a wrong field count,
a stray quote or a second line fails the match instead of being guessed at.
One pass of that expression yields every field.

tsv: the payload splits on TAB into exactly the declared number of fields;
quotes are ordinary characters and no CR or LF may remain.

In both, an empty field is null, which a required field refuses, and the
typed fields must look like their type before they are cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardline.operators.decode.base import (
    STAGE_COLUMNS, extract_once, failure, field_failures, finish, group, keep_columns, regex_groups, stage_checks,
    text_stage, typed_value, whole_failure,
)
from shardline.operators.schema import parse_schema

# One csv field: a quoted field (first group, "" doubled) or an unquoted one
# (second group).  Possessive quantifiers keep the match linear on long fields.
_QUOTED = r'"([^"]*+(?:""[^"]*+)*+)"'
_UNQUOTED = r'([^,"\r\n]*+)'


def csv_record_pattern(n_fields: int) -> str:
    field = f"(?:{_QUOTED}|{_UNQUOTED})"
    return r"\A" + ",".join([field] * n_fields) + r"\z"


def _typed_fields(schema, raw_values):
    fields, entries, texts = [], [], []
    for f, raw in zip(schema.struct.fields, raw_values):
        text = F.nullif(raw, F.lit(""))
        value, ok = typed_value(text, f.dataType)
        bad_type = text.isNotNull() & ~ok
        if f.nullable:
            entry = F.when(bad_type, failure(f.name, "type"))
        else:
            entry = (F.when(text.isNull(), failure(f.name, "required"))
                     .when(bad_type, failure(f.name, "type")))
        entries.append(entry)
        fields.append((f.name, value))
        texts.append(text.alias(f.name))
    return fields, entries, texts


def parse_csv(df: DataFrame, schema, *, keep: list[str] | None = None,
              keep_text: bool = False) -> DataFrame:
    """Parse csv payloads; returns kept columns, fields and ``_failures``.

    ``keep_text`` adds ``_text``, the field texts as written, for casts that
    must follow the written digits (decimals).
    """
    s = parse_schema(schema)
    keep = keep_columns(df, keep)
    n = len(s.struct.fields)
    pattern = csv_record_pattern(n)

    def derive(body):
        groups, matched = regex_groups(body, pattern, 2 * n)
        return {"_groups": groups, "_matched": matched}

    unquoted = [F.concat(F.replace(group(2 * i + 1), F.lit('""'), F.lit('"')), group(2 * i + 2))
                for i in range(n)]
    staged = extract_once(text_stage(df, keep, derive), [*keep, *STAGE_COLUMNS, "_matched"],
                          {"_groups": F.array(*unquoted)})
    matched = F.col("_matched")
    fields, entries, texts = _typed_fields(s, [group(i + 1) for i in range(n)])
    checks = stage_checks() + [(~matched, "fields")]
    failures = whole_failure(checks).otherwise(field_failures(entries))
    extra = [F.struct(*texts).alias("_text")] if keep_text else None
    out_fields = [(name, F.when(matched, value)) for name, value in fields]
    return finish(staged, keep, out_fields, failures, extra)


def parse_tsv(df: DataFrame, schema, *, keep: list[str] | None = None) -> DataFrame:
    """Parse tab-separated payloads; returns kept columns, fields and ``_failures``."""
    s = parse_schema(schema)
    keep = keep_columns(df, keep)
    n = len(s.struct.fields)

    def derive(body):
        return {"_groups": F.split(body, "\t", -1)}

    staged = text_stage(df, keep, derive)
    body = F.col("_body")
    shaped = ((F.size("_groups") == n) & ~F.contains(body, F.lit("\r"))
              & ~F.contains(body, F.lit("\n")))
    raw_values = [F.when(shaped, group(i + 1)) for i in range(n)]
    fields, entries, _ = _typed_fields(s, [F.coalesce(v, F.lit("")) for v in raw_values])
    checks = stage_checks() + [(~shaped, "fields")]
    failures = whole_failure(checks).otherwise(field_failures(entries))
    out_fields = [(name, F.when(shaped, value)) for name, value in fields]
    return finish(staged, keep, out_fields, failures)
