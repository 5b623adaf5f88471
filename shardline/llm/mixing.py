"""Mixing sources to target weights by repeating and dropping documents.

``source_targets`` turns source sizes and weights into a target size per
source, ``repetitions`` gives every document its number of copies. A document
is copied floor(rate) times, and once more with a probability equal to the
fraction, drawn from a hash of its id and a seed: reruns and retried tasks
agree, and no ordering or counting across documents is needed.

Defined results: a null source is a source of its own; a null text has size 0;
rows with the same id draw alike; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardline.llm.tables import written

#: Steps of the 64-bit hash that the uniform draw uses.
DRAW_STEPS = 1 << 53


def source_sizes(docs: DataFrame, size: str, source: str) -> DataFrame:
    """Total size per source."""
    return docs.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"))


def cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``weight``: the given weights, repeated over the sources in code point order, null last.

    One task numbers the sources, of which it holds a name and a size each.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*map(F.lit, map(float, weights)))
    return sizes.withColumn("weight", F.get(values, (place % len(weights)).cast("int")))


def source_targets(weighted: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target``: ``share`` times all sizes, dealt to the sources by weight.

    No target exceeds ``most`` times its source's size; the excess goes to the
    others by weight. With sources ordered by size over weight, the ones that
    stop at their limit come first. Each source then gives the level at which it
    and all later ones would share what is left; the highest one holds.
    """
    limit = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy(F.col("fill"), F.col("source").asc_nulls_first())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    all_rows = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (
        weighted.withColumn("limit", limit)
        .withColumn("fill", F.col("limit") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(all_rows) * F.lit(float(share)))
        .withColumn("level", level)
        .withColumn("target", F.least("limit", F.max("level").over(all_rows) * F.col("weight")))
        .select("source", "source_size", "weight", "target")
    )


def uniform(seed: int, *key: str) -> Column:
    """A draw from [0, 1) that depends only on the key and the seed."""
    return F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(DRAW_STEPS)) / F.lit(float(DRAW_STEPS))


def repetitions(docs: DataFrame, targets: DataFrame, doc_id: str, source: str, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, the times the mix takes each document; columns of these names are replaced.

    ``targets`` has a row per source. It is written first, so Spark knows its
    size and broadcasts it only where that is small.
    """
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    extra = uniform(seed, doc_id) < rate - F.floor(rate)
    side = written(targets.select(F.col("source").alias("_source"), "source_size", "target"))
    docs = docs.drop("source_size", "target", "copies")
    return (
        docs.join(side, docs[source].eqNullSafe(side["_source"]), "left")
        .withColumn("copies", F.floor(rate) + extra.cast("long"))
        .drop("_source")
    )


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as many times as ``copies`` says."""
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).drop("_copy")
