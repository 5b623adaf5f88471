"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["purchase_records", "order_records", "access_records", "syslog_records",
          "applog_records", "telemetry_records", "upload_records", "stream_shards",
          "app_checkpoints", "source_configs", "meter_records"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of(df):
    out = []
    for r in df.collect():
        out.append(tuple(_norm(r[c]) for c in df.columns))
    return sorted(out, key=_key)


def compare(spark_df, folder: str, sql: str):
    """(ok, message): same columns and the same multiset of rows."""
    names, duck_rows = duck(folder, sql)
    spark_rows = rows_of(spark_df)
    cols = spark_df.columns
    if names != cols:
        return False, f"columns differ: spark {cols} vs sql {names}"
    d = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    if d == spark_rows:
        return True, f"{len(d)} rows equal"
    ds, ss = set(d), set(spark_rows)
    only_spark = [r for r in spark_rows if r not in ds][:5]
    only_sql = [r for r in d if r not in ss][:5]
    return False, (f"spark {len(spark_rows)} rows, sql {len(d)} rows; only in spark: {only_spark}; "
                   f"only in sql: {only_sql}")
