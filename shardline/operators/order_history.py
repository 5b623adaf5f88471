"""History of orders: every version with the period in which it was valid, and a table that keeps it.

Events count by their update time, whenever they arrive, so a late event
takes its place in the history. The history table is only ever added to: each
update writes the orders with new events afresh, and the newest writing of an
order counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardline.functions.columns import utc_day
from shardline.operators.orders import event_order
from shardline.streaming.ingest import BATCH, read_table

VALUES = ["customer", "status", "total", "priority"]
UPDATES = T.StructType([T.StructField("upto", T.IntegerType())])


def _beside(events: DataFrame, values: Column, later: bool) -> DataFrame:
    """Add ``near``: ``values`` of the order's previous event, or of its next one.

    Neighbours are sought within a day, and beyond it among one row per order
    and day, so an order with a huge share of the events fills no single task.
    """
    edge, step = (F.min_by, F.lead) if later else (F.max_by, F.lag)
    days = events.groupBy("order_id", "day").agg(edge(values, F.col("updated_at")).alias("edge"))
    beyond = step("edge").over(Window.partitionBy("order_id").orderBy("day"))
    within = step(values).over(Window.partitionBy("order_id", "day").orderBy("updated_at"))
    found = events.withColumn("within", within).join(days.select("order_id", "day", beyond.alias("beyond")), ["order_id", "day"])
    return found.withColumn("near", F.coalesce("within", "beyond")).drop("within", "beyond")


def order_version_history(events: DataFrame) -> DataFrame:
    """One row per version of each order; ``valid_to`` is null while the version is open."""
    last = events.groupBy("order_id", "updated_at").agg(F.max_by(F.struct("op", *VALUES), event_order()).alias("e"))
    last = last.select("order_id", "updated_at", "e.*", utc_day("updated_at").alias("day"))
    steps = _beside(last, F.struct("op", *VALUES), later=False)
    changed = F.col("near").isNull() | (F.col("near.op") == "D")
    for name in VALUES:
        changed = changed | ~F.col(name).eqNullSafe(F.col(f"near.{name}"))
    steps = steps.withColumn("opens", (F.col("op") != "D") & changed).drop("near")
    ended = _beside(steps.where(F.col("opens") | (F.col("op") == "D")), F.struct("updated_at"), later=True)
    return ended.where("opens").select(
        "order_id", F.col("updated_at").alias("valid_from"), F.col("near.updated_at").alias("valid_to"), *VALUES)


def update_order_history(spark: SparkSession, events: DataFrame, target: str) -> None:
    """Add the batches of an ingested order table that the history at ``target`` does not cover yet."""
    covered = read_table(spark, f"{target}/updates", UPDATES).agg(F.max("upto")).first()[0]
    new = events if covered is None else events.where(F.col(BATCH) > covered)
    upto = new.agg(F.max(BATCH)).first()[0]
    if upto is None:
        return
    orders = new.select("order_id").distinct()
    versions = order_version_history(events.join(orders, "order_id", "left_semi"))
    # An order without versions also needs a row, which hides what was written of it before.
    rows = versions.unionByName(orders, allowMissingColumns=True)
    rows.write.mode("overwrite").parquet(f"{target}/orders/upto={upto}")
    spark.createDataFrame([(upto,)], UPDATES).coalesce(1).write.mode("append").parquet(f"{target}/updates")


def read_order_history(spark: SparkSession, target: str) -> DataFrame:
    """The history as of the last update."""
    covered = spark.read.parquet(f"{target}/updates").distinct()
    rows = spark.read.parquet(f"{target}/orders").join(covered, "upto")
    newest = rows.groupBy("order_id").agg(F.max("upto").alias("upto"))
    current = rows.join(newest, ["order_id", "upto"]).where(F.col("valid_from").isNotNull())
    return current.select("order_id", "valid_from", "valid_to", *VALUES)
