"""Decode jobs: the payload column of the record envelope to typed columns.

Every decoder is a ``DataFrame -> DataFrame`` job that works on batch and
streaming input alike.  ``parse_*`` functions keep every row and add
``_failures``; ``decode_*`` functions keep the well-formed rows only; and
``split_decoded`` returns both ends of one parse, for a table and its
quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shardline.operators.decode.avro import parse_avro
from shardline.operators.decode.base import rejected, strict
from shardline.operators.decode.delimited import parse_csv, parse_tsv
from shardline.operators.decode.logs import parse_clf, parse_grok, parse_syslog
from shardline.operators.decode.whole import parse_binary, parse_raw, parse_text
from shardline.operators.schema import SchemaError

# The format names a stream may declare, matched exactly.
FORMATS = {
    "avro": parse_avro,
    "binary": parse_binary,
    "clf": parse_clf,
    "csv": parse_csv,
    "grok": parse_grok,
    "syslog": parse_syslog,
    "text": parse_text,
    "tsv": parse_tsv,
}

# The schema used when a stream declares neither format nor schema: one
# nullable bytes field named body.
DEFAULT_SCHEMA = ('{"type": "record", "name": "etlSchemaBody", '
                  '"fields": [{"name": "body", "type": ["bytes", "null"]}]}')


def parse_payload(df: DataFrame, format: str | None, schema=None, **options) -> DataFrame:
    """Parse by declared format name; null or empty means raw bytes."""
    if format is None or format == "":
        return parse_raw(df, schema if schema is not None else DEFAULT_SCHEMA,
                         keep=options.get("keep"))
    if format not in FORMATS:
        raise SchemaError([(f"unknown format {format!r}", None)])
    return FORMATS[format](df, schema, **options)


def decode_payload(df: DataFrame, format: str | None, schema=None, **options) -> DataFrame:
    """Well-formed rows of a stream decoded by its declared format."""
    return strict(parse_payload(df, format, schema, **options))


def validate_payloads(df: DataFrame, format: str | None, schema=None, **options) -> DataFrame:
    """Every row with ``failures``: all of its (field, reason) entries, empty
    when the payload is well-formed, so good and bad rows can be split."""
    return parse_payload(df, format, schema, **options).withColumnRenamed("_failures", "failures")


def split_decoded(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(well-formed rows, malformed rows with a reason) of one parse."""
    return strict(parsed), rejected(parsed)


def decode_raw(df: DataFrame, schema, **options) -> DataFrame:
    return strict(parse_raw(df, schema, **options))


def decode_csv(df: DataFrame, schema, **options) -> DataFrame:
    return strict(parse_csv(df, schema, **options))


def decode_tsv(df: DataFrame, schema, **options) -> DataFrame:
    return strict(parse_tsv(df, schema, **options))


def decode_text(df: DataFrame, schema, **options) -> DataFrame:
    return strict(parse_text(df, schema, **options))


def decode_binary(df: DataFrame, schema, **options) -> DataFrame:
    return strict(parse_binary(df, schema, **options))


def decode_avro(df: DataFrame, schema, **options) -> DataFrame:
    return strict(parse_avro(df, schema, **options))


def decode_clf(df: DataFrame, schema=None, **options) -> DataFrame:
    return strict(parse_clf(df, schema, **options))


def decode_syslog(df: DataFrame, schema=None, **options) -> DataFrame:
    return strict(parse_syslog(df, schema, **options))


def decode_grok(df: DataFrame, schema, pattern=None, definitions=None, **options) -> DataFrame:
    return strict(parse_grok(df, schema, pattern, definitions, **options))
