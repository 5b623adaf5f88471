"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space between words, as Java and Python patterns write it.
WORD = r"[^\x20\x09-\x0D]+"


def shared_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir``.

    Where that setting is missing, a local session gets a temporary folder; on
    a cluster, executors could not see one, so that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="llm-")
        spark.conf.set("spark.checkpoint.dir", root)
    return f"{root.rstrip('/')}/llm-{uuid.uuid4().hex}"


def written(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back.

    This cuts the lineage, so a lost executor costs no earlier work, and tells
    Spark the true size: it then broadcasts the table only where it is small.
    """
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: str | Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


#: Most ids whose filter is sent to every executor; it takes about four bytes for each.
FILTER_IDS = 4_000_000


def possibly_in(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` may be in the one column of ``ids``: all that are, and about one in nine others.

    Meant to go before a join with few ids, so that other rows are not
    shuffled. The ids set bits by their hash, eight times as many bits as ids, and
    the words of 64 bits go to every executor. Beyond FILTER_IDS, all rows are kept.
    """
    count = ids.count()
    if count > FILTER_IDS:
        return df
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(8 * count + 64))
    word, bit = (lambda at: F.shiftright(at, 6)), (lambda at: F.pmod(at, F.lit(64)).cast("int"))
    known = ids.select(place(ids.columns[0]).alias("_at"))
    one = F.expr("shiftleft(1L, cast(pmod(_at, 64) as int))")
    bits = known.groupBy(word("_at").alias("_word")).agg(F.bit_or(one).alias("_bits"))
    met = df.join(F.broadcast(bits), word(place(key)) == F.col("_word"))
    return met.filter(F.getbit("_bits", bit(place(key))) == 1).select(*df.columns)
