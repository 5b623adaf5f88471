"""Groups of linked rows, and comparison of all rows within a group, at any group size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardline.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b): the smallest node that links lead to.

    Every round ties each node's larger neighbours, then its smaller ones, to
    the smallest one. A round only needs the smallest neighbour of a node, so
    nodes with any number of links stay cheap. Links of a node to itself and nulls count for nothing.
    """
    stars = links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    stars, before = written(stars), None
    while (now := _fingerprint(stars)) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        stars = _tie(both.filter("node <> root"), larger=True)
        stars = written(_tie(stars, larger=False).distinct())
    roots = stars.select("root").distinct().select(F.col("root").alias("node"), F.col("root").alias("component"))
    return stars.select("node", F.col("root").alias("component")).unionByName(roots)


def _tie(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie the larger neighbours of each node, or else the node and its smaller neighbours, to its smallest neighbour."""
    least = edges.groupBy("node").agg(F.min("root").alias("_least"))
    if larger:
        met = edges.join(least, "node").filter("root > node")
        return met.select(F.col("root").alias("node"), F.least("node", "_least").alias("root"))
    met = edges.join(least, "node").filter("root <> _least")
    return met.select(F.col("root").alias("node"), F.col("_least").alias("root")).unionByName(least.toDF("node", "root"))


def _fingerprint(stars: DataFrame) -> tuple:
    """Two numbers that change whenever the links do."""
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % (1 << 40))).first())


def comparison_tasks(members: DataFrame, group: str, node: str, weight: str, most: int) -> DataFrame:
    """Deal the rows of each group to tasks so that every two of them meet in one, and no task outgrows ``most``.

    Groups lighter than ``most`` share tasks. A heavier group is cut into blocks,
    and each two blocks meet in a task of their own. Adds ``task`` (a struct to
    group by), ``side`` (0 or 1; rows of a task with two sides are compared
    across them) and ``paired`` (whether the task has two sides).
    """
    weights = written(members.groupBy(group).agg(F.sum(weight).alias("_weight")))
    total = weights.agg(F.sum("_weight")).first()[0] or 0
    blocks = F.ceil(F.col("_weight") * 2 / most).cast("int")
    rows = members.join(weights.withColumn("_blocks", F.when(F.col("_weight") > most, blocks).otherwise(1)), group)
    own = F.pmod(F.xxhash64(node), F.col("_blocks")).cast("int")
    shared = F.pmod(F.xxhash64(F.lit(1), group), F.lit(2 * total // most + 1))
    rows = rows.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    whole = F.col("_blocks") == 1
    task = F.struct(F.when(whole, shared).otherwise(F.col(group)).alias("at"), whole.alias("whole"), low.alias("low"), high.alias("high"))
    return (
        rows.withColumn("task", task)
        .withColumn("side", (F.col("_own") > F.col("_other")).cast("int"))
        .withColumn("paired", F.col("_own") != F.col("_other"))
        .drop("_weight", "_blocks", "_own", "_other")
    )
