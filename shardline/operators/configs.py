"""Checks of stored source-stage settings, as data jobs over the settings table.

The rules a stage's settings must satisfy, collected per configuration so
that every failure is reported at once:

* V1  the reference name is a valid dataset name (``[A-Za-z0-9_$.-]+``);
* V2  stream, key id, secret, region, application and endpoint are set
      (a ``${macro}`` value counts as set);
* V3  a schema is given;
* V4  the schema is record JSON with a non-empty list of named, typed fields;
* V5  with no format, there is only one field (each extra field fails);
* V6  with no format, that field is bytes, or bytes|null, with no logical type;
* V7  with a format, it is a known one.

Schema text is parsed per row by a small Python helper (the settings table
is small and does not grow with the streams); everything else is column
expressions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardline.operators.schema import SchemaError, avro_to_spark, check_record_json, type_sql
from shardline.functions.shipping import ship_by_value

KNOWN_FORMATS = ("avro", "binary", "clf", "csv", "grok", "syslog", "text", "tsv")
REQUIRED_SETTINGS = ("stream_name", "access_key_id", "access_secret", "region", "app_name",
                     "endpoint_url")
REFERENCE_NAME = r"\A[A-Za-z0-9_$.\-]+\z"
FAILURE_LIST = "array<struct<rule:string,setting:string>>"

FIELD_INFO = T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("spark_type", T.StringType()),
    T.StructField("nullable", T.BooleanType()),
    T.StructField("raw_bytes", T.BooleanType()),
]))


def _first_field_is_raw_bytes(t) -> bool:
    """bytes, or a two-member union of bytes and null, without logical type."""
    members = t if isinstance(t, list) else [t]
    if isinstance(t, list) and (len(t) != 2 or "null" not in t):
        return False
    others = [m for m in members if m != "null"]
    return len(others) == 1 and others[0] in ("bytes", {"type": "bytes"})


def schema_fields(text: str | None):
    """Fields of record JSON as (name, spark_type, nullable, raw_bytes), or
    None when the schema does not pass V4."""
    record = check_record_json(text)
    if record is None:
        return None
    out = []
    for i, f in enumerate(record["fields"]):
        try:
            spark_type, nullable = avro_to_spark(f["type"])
            type_text = type_sql(spark_type)
        except (SchemaError, KeyError, TypeError, ValueError):
            type_text, nullable = None, False
        t = f["type"]
        # Only a union of null and exactly one type is nullable.
        nullable = isinstance(t, list) and len(t) == 2 and "null" in t and bool(nullable)
        out.append((str(f["name"]), type_text, nullable,
                    i == 0 and _first_field_is_raw_bytes(t)))
    return out


_schema_fields_udf = F.udf(schema_fields, FIELD_INFO)


def is_macro(c: Column) -> Column:
    return c.contains("${")


def validate_source_configs(configs: DataFrame) -> DataFrame:
    """One row per failed rule: config_id, rule and the setting or field blamed."""
    fields = _schema_fields_udf(F.col("schema"))
    no_format = F.col("format").isNull() | (F.col("format") == "")
    checks: list[Column] = [
        F.when(F.col("reference_name").isNull() | ~F.col("reference_name").rlike(REFERENCE_NAME),
               F.array(F.struct(F.lit("V1").alias("rule"), F.lit("reference_name").alias("setting")))),
    ]
    for s in REQUIRED_SETTINGS:
        c = F.col(s)
        checks.append(F.when(c.isNull() | ((c == "") & ~is_macro(c)),
                             F.array(F.struct(F.lit("V2").alias("rule"), F.lit(s).alias("setting")))))
    schema = F.col("schema")
    checks.append(F.when(schema.isNull() | (schema == ""),
                         F.array(F.struct(F.lit("V3").alias("rule"), F.lit("schema").alias("setting")))))
    checks.append(F.when(fields.isNull(),
                         F.array(F.struct(F.lit("V4").alias("rule"), F.lit("schema").alias("setting")))))
    empty = F.array().cast(FAILURE_LIST)
    extra = F.transform(F.slice(fields, F.lit(2), F.greatest(F.size(fields), F.lit(0))),
                        lambda f: F.struct(F.lit("V5").alias("rule"), f["name"].alias("setting")))
    first_bad = F.when(~F.get(fields, 0)["raw_bytes"], F.array(F.struct(
        F.lit("V6").alias("rule"), F.get(fields, 0)["name"].alias("setting"))))
    checks.append(F.when(fields.isNotNull() & no_format,
                         F.concat(extra.cast(FAILURE_LIST), F.coalesce(first_bad, empty))))
    checks.append(F.when(fields.isNotNull() & ~no_format & ~F.col("format").isin(*KNOWN_FORMATS),
                         F.array(F.struct(F.lit("V7").alias("rule"),
                                          F.lit(None).cast("string").alias("setting")))))
    all_failures = F.flatten(F.array(*[F.coalesce(c, empty) for c in checks]))
    return configs.select("config_id", F.inline(all_failures))


def validate_run_settings(configs: DataFrame) -> DataFrame:
    """Resolved start position and save interval of each configuration."""
    pos = F.upper(F.trim(F.col("initial_position")))
    start = (F.when(F.col("initial_position").isNull() | (F.col("initial_position") == ""),
                    F.lit("LATEST"))
             .when(pos.isin("TRIM_HORIZON", "LATEST"), pos))
    d = F.col("duration")
    interval = F.when(d.rlike(r"\A[0-9]+\z"), d.try_cast("bigint"))
    interval = F.when(interval > 0, interval)
    return configs.select("config_id", start.alias("start_position"), interval.alias("interval_ms"),
                          (start.isNotNull() & interval.isNotNull()).alias("valid"))


def parse_source_schemas(configs: DataFrame) -> DataFrame:
    """The top-level fields of every parseable declared schema."""
    fields = _schema_fields_udf(F.col("schema"))
    return (configs.select("config_id", F.posexplode(fields).alias("pos", "f"))
            .select("config_id", (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("f.name").alias("field_name"), F.col("f.spark_type").alias("spark_type"),
                    F.col("f.nullable").alias("nullable")))


CREDENTIAL_SETTINGS = ("access_key_id", "access_secret")


def inline_credential_configs(configs: DataFrame) -> DataFrame:
    """Configurations holding literal credentials instead of secure-store
    macros.  Only the length of a value is reported, never the value."""
    entries = F.array(*[F.struct(F.lit(s).alias("setting"), F.col(s).alias("value"))
                        for s in CREDENTIAL_SETTINGS])
    found = configs.select("config_id", F.inline(entries)).where(
        F.col("value").isNotNull() & (F.col("value") != "") & ~is_macro(F.col("value")))
    return found.select("config_id", "setting", F.char_length("value").cast("int").alias("value_length"))


def record_json(fields: list[tuple[str, object]], name: str = "record") -> str:
    return json.dumps({"type": "record", "name": name,
                       "fields": [{"name": n, "type": t} for n, t in fields]})


# Executors run this module's functions; send them by value.
ship_by_value(__name__)
