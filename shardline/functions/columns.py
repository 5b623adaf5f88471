"""Column expressions shared by the decoders and the reports.

Everything here is a built-in Spark expression, so it stays inside whole-stage
codegen and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- positions

def seq_order(c: Column | str) -> Column:
    """Sort key for unbounded decimal sequence numbers.

    Sequence numbers are unpadded decimal integers of any length, so plain
    string order is wrong and DECIMAL(38, 0) is too small.  Ordering by
    (length, text) is numeric order for such strings.
    """
    c = as_col(c)
    return F.struct(F.length(c).alias("len"), c.alias("digits"))


def seq_gt(a: Column | str, b: Column | str) -> Column:
    """a > b as unbounded decimal integers."""
    a, b = as_col(a), as_col(b)
    return (F.length(a) > F.length(b)) | ((F.length(a) == F.length(b)) & (a > b))


def seq_lt(a: Column | str, b: Column | str) -> Column:
    return seq_gt(b, a)


def is_decimal_integer(c: Column | str) -> Column:
    """True for an unsigned decimal integer without leading zeros (or 0)."""
    return as_col(c).rlike(r"\A(?:0|[1-9][0-9]*)\z")


# ---------------------------------------------------------------- time (UTC)

def utc_day(c: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(as_col(c))
    return F.date_from_unix_date(F.floor(micros / (86400 * MICROS_PER_SECOND)).cast("int"))


def utc_floor(c: Column | str, seconds: int) -> Column:
    """Start of the UTC-aligned bucket of `seconds` holding the timestamp."""
    step = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(as_col(c))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def millis_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole milliseconds from `earlier` to `later`, truncated toward zero."""
    diff = F.unix_micros(as_col(later)) - F.unix_micros(as_col(earlier))
    return F.when(diff >= 0, F.floor(diff / 1000)).otherwise(F.ceil(diff / 1000)).cast("bigint")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    diff = F.unix_micros(as_col(later)) - F.unix_micros(as_col(earlier))
    return F.when(diff >= 0, F.floor(diff / MICROS_PER_SECOND)).otherwise(
        F.ceil(diff / MICROS_PER_SECOND)).cast("bigint")


# ---------------------------------------------------------------- payloads

def payload_text(c: Column | str = "data") -> Column:
    """The payload bytes reinterpreted as a string (no validation)."""
    return as_col(c).cast("string")


def valid_utf8(c: Column | str = "data") -> Column:
    """True when the payload bytes are valid UTF-8 (null for a null payload)."""
    return F.is_valid_utf8(payload_text(c))


def strip_line_ending(text: Column) -> Column:
    """Drop one final LF or CRLF, nothing more (no regular expression)."""
    n = F.length(text)
    return (F.when(F.endswith(text, F.lit("\r\n")), F.substr(text, F.lit(1), n - 2))
            .when(F.endswith(text, F.lit("\n")), F.substr(text, F.lit(1), n - 1))
            .otherwise(text))
