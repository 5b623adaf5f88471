"""The record envelope that every source returns."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ENVELOPE = T.StructType([
    T.StructField("sequence_number", T.StringType(), True),
    T.StructField("partition_key", T.StringType(), True),
    T.StructField("arrival_ts", T.TimestampType(), True),
    T.StructField("data", T.BinaryType(), True),
    T.StructField("shard_id", T.StringType(), True),
])
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]


def saved_table(spark: SparkSession, path: str) -> DataFrame | None:
    """A table that an earlier run may have saved, or None."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
