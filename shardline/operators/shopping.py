"""Shopping behaviour: the way from a view to a purchase, and items bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardline.functions.columns import utc_day, utc_floor


def app_conversion_funnel(events: DataFrame) -> DataFrame:
    """Users per day of their first view, and how many of them later added to the cart and then bought.

    A user's events are first summed up per hour, so a user with a huge share
    of all events is spread over many tasks. Only in the hour of the first
    view does the order of single events matter.
    """
    at = lambda kind: F.when(F.col("event_type") == kind, F.col("arrival_ts"))
    steps = events.select("user_id", utc_floor("arrival_ts", 3600).alias("_hour"), at("view").alias("viewed"),
                          at("add_to_cart").alias("added"), at("purchase").alias("bought"))
    steps = steps.withColumn("_seen", F.min("viewed").over(Window.partitionBy("user_id", "_hour")))
    hours = steps.groupBy("user_id", "_hour").agg(
        F.min("viewed").alias("viewed"), F.min("added").alias("added"), F.max("bought").alias("bought"),
        F.min(F.when(F.col("added") > F.col("_seen"), F.col("added"))).alias("_added_after"))
    hours = hours.withColumn("entered", F.min("viewed").over(Window.partitionBy("user_id")))
    entry_hour = utc_floor("entered", 3600)
    added = (F.when(F.col("_hour") == entry_hour, F.col("_added_after"))
             .when(F.col("_hour") > entry_hour, F.col("added")))
    users = hours.where(F.col("entered").isNotNull()).groupBy("user_id", "entered").agg(
        F.min(added).alias("added"), F.max("bought").alias("bought"))
    return users.groupBy(utc_day("entered").alias("day")).agg(
        F.count(F.lit(1)).alias("viewed"),
        F.count("added").alias("added"),
        F.count(F.when(F.col("bought") > F.col("added"), 1)).alias("bought"))


def daily_baskets(purchases: DataFrame) -> DataFrame:
    """The distinct items of each user and UTC day."""
    return purchases.select("user", utc_day("arrival_ts").alias("day"), "item").distinct()


def items_bought_together(baskets: DataFrame) -> DataFrame:
    """Pairs of items that share a basket, and how much more often than by chance.

    ``baskets`` should be a written table, as it is read several times. Every
    pair is returned, so the work of a basket grows with the square of its items.
    """
    total = baskets.select("user", "day").distinct().count()
    pairs = (baskets.withColumnRenamed("item", "item_a")
             .join(baskets.withColumnRenamed("item", "item_b"), ["user", "day"])
             .where(F.col("item_a") < F.col("item_b"))
             .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets")))
    single = baskets.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    return (pairs.join(single.toDF("item_a", "baskets_a"), "item_a")
            .join(single.toDF("item_b", "baskets_b"), "item_b")
            .select("item_a", "item_b", "baskets", "baskets_a", "baskets_b",
                    (F.col("baskets") * F.lit(float(total)) / (F.col("baskets_a") * F.col("baskets_b"))).alias("lift")))
