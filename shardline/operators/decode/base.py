"""Pieces every decoder shares.

A decoder turns the ``data`` column of the record envelope into typed
columns.  Every decoder produces the same shape internally: the kept
envelope columns, the declared fields, and ``_failures``, an array of
``(field, reason)`` entries that is empty for a well-formed payload.  Strict
decoding keeps the rows with no failure; validation keeps the array; the
quarantine keeps the rest.  All three are endings of one code path, so they
cannot disagree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardline.functions.columns import payload_text, strip_line_ending, valid_utf8

DEFAULT_KEEP = ["shard_id", "sequence_number"]
FAILURE_TYPE = T.ArrayType(T.StructType([
    T.StructField("field", T.StringType(), True),
    T.StructField("reason", T.StringType(), True),
]), False)

# Text patterns of the typed values a text payload may carry.
INTEGER_TEXT = r"\A-?[0-9]+\z"
NUMBER_TEXT = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
BOOLEAN_TEXT = r"(?i)\A(?:true|false)\z"


def failure(field: str | None, reason: str) -> Column:
    return F.struct(F.lit(field).cast("string").alias("field"), F.lit(reason).alias("reason"))


def typed_value(text: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(value, ok) for a non-null field text under a declared type.

    The text must look like the type (no spaces, no leading ``+`` on
    integers) before ``try_cast`` turns it into a value; range overflow makes
    ``try_cast`` return null, which is also a failure.
    """
    if isinstance(dtype, (T.StringType,)):
        return text, F.lit(True)
    if isinstance(dtype, T.BinaryType):
        return text.cast("binary"), F.lit(True)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        pattern = INTEGER_TEXT
    elif isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        pattern = NUMBER_TEXT
    elif isinstance(dtype, T.BooleanType):
        pattern = BOOLEAN_TEXT
    else:
        pattern = None
    value = text.try_cast(dtype)
    if pattern is not None:
        value = F.when(text.rlike(pattern), value)
    return value, value.isNotNull()


def whole_failure(checks: list[tuple[Column, str]]) -> Column:
    """The first whole-payload failure as a one-entry array, or null."""
    expr = None
    for cond, reason in checks:
        arr = F.array(failure(None, reason))
        expr = F.when(cond, arr) if expr is None else expr.when(cond, arr)
    return expr


def field_failures(entries: list[Column]) -> Column:
    """Array of the non-null field failure entries, in order.

    ``array_compact`` is interpreted, with all expressions below it, so only
    rows that have a failure go through it.
    """
    none = F.array().cast(FAILURE_TYPE)
    if not entries:
        return none
    return F.when(F.coalesce(*entries).isNull(), none).otherwise(F.array_compact(F.array(*entries)).cast(FAILURE_TYPE))


def reason_text(failures: Column) -> Column:
    """One readable reason string for a non-empty failure array."""
    item = F.transform(failures, lambda e: F.when(
        e["field"].isNull(), e["reason"]).otherwise(F.concat(e["field"], F.lit(": "), e["reason"])))
    return F.nullif(F.array_join(item, "; "), F.lit(""))


def finish(df: DataFrame, keep: list[str], fields: list[tuple[str, Column]],
           failures: Column, extra: list[Column] | None = None) -> DataFrame:
    """Project to kept columns, fields and ``_failures``."""
    parts = [F.col(f"`{k}`").alias(k) for k in keep]
    parts += [expr.alias(name) for name, expr in fields]
    parts += extra or []
    parts.append(failures.cast(FAILURE_TYPE).alias("_failures"))
    return df.select(*parts)


def extract_once(df: DataFrame, keep: list[str], exprs: dict[str, Column]) -> DataFrame:
    """Evaluate the costly per-row expressions (regular expressions) once.

    The result is produced through ``inline(array(struct(...)))``, which
    Catalyst cannot see through: a later filter on the decode failures is
    not copied below it, so each payload is matched exactly once, and the
    cheap casts and checks above it run in whole-stage codegen.
    """
    cols = [F.col(f"`{k}`").alias(k) for k in keep]
    cols += [e.alias(n) for n, e in exprs.items()]
    return df.select(F.inline(F.array(F.struct(*cols))))


# Joins capture groups in one rewritten string; payloads holding it take the
# slower per-group path, so the result is exact for every payload.
GROUP_SEPARATOR = "\u0000"


def regex_groups(body: Column, pattern: str, n_groups: int) -> tuple[Column, Column]:
    """(array of the n capture groups, matched) of an anchored pattern.

    One ``regexp_replace`` rewrites a matching payload into a marker and its
    groups joined by a separator, so a single regex pass yields every group;
    a non-participating group gives ``''`` as ``regexp_extract`` does.
    """
    sep = GROUP_SEPARATOR
    replacement = sep + sep.join(f"${i}" for i in range(1, n_groups + 1))
    rewritten = F.regexp_replace(body, F.lit(pattern), F.lit(replacement))
    fast_match = F.startswith(rewritten, F.lit(sep))
    fast = F.split(F.substr(rewritten, F.lit(2)), sep, -1)
    slow = F.array(*[F.regexp_extract(body, pattern, i) for i in range(1, n_groups + 1)])
    has_sep = F.contains(body, F.lit(sep))
    groups = F.when(has_sep, slow).otherwise(fast)
    matched = F.when(has_sep, body.rlike(pattern)).otherwise(fast_match)
    return groups, matched


STAGE_COLUMNS = ["_null", "_utf8", "_body"]


def text_stage(df: DataFrame, keep: list[str], derive=None) -> DataFrame:
    """Kept columns plus ``_null``, ``_utf8`` and ``_body`` (the payload
    text without one final line ending), and the costly columns ``derive``
    computes from ``_body``, each evaluated once per payload."""
    base = df.select(*[F.col(f"`{k}`").alias(k) for k in keep],
                     F.col("data").isNull().alias("_null"), valid_utf8("data").alias("_utf8"),
                     strip_line_ending(payload_text("data")).alias("_body"))
    extra = derive(F.col("_body")) if derive else {}
    staged = base.select(*[F.col(f"`{c}`") for c in keep + STAGE_COLUMNS],
                         *[e.alias(n) for n, e in extra.items()])
    return extract_once(staged, keep + STAGE_COLUMNS + list(extra), {})


def stage_checks(*, allow_empty: bool = False) -> list[tuple[Column, str]]:
    """Whole-payload failures of a text stage, in order: null, utf8, empty."""
    checks = [(F.col("_null"), "null"), (~F.col("_utf8"), "utf8")]
    if not allow_empty:
        checks.append((F.length("_body") == 0, "empty"))
    return checks


def group(i: int) -> Column:
    """Capture group i (from 1) of a text stage's ``_groups``."""
    return F.get(F.col("_groups"), i - 1)


def strict(parsed: DataFrame) -> DataFrame:
    """Well-formed rows only, without the failure column."""
    return parsed.where(F.size("_failures") == 0).drop("_failures")


def rejected(parsed: DataFrame) -> DataFrame:
    """Malformed rows with one reason string."""
    return (parsed.where(F.size("_failures") > 0)
            .withColumn("reason", reason_text(F.col("_failures"))).drop("_failures"))


def keep_columns(df: DataFrame, keep: list[str] | None) -> list[str]:
    keep = list(DEFAULT_KEEP if keep is None else keep)
    missing = [k for k in keep if k not in df.columns]
    if missing:
        raise ValueError(f"columns to keep are not in the input: {missing}")
    if "data" not in df.columns:
        raise ValueError("the input has no data column")
    return keep
