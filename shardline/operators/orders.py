"""Order event stream: merge into current state, compact, and audit order.

An order's latest event is the one with the greatest ``updated_at``, then
the latest ``arrival_ts``, then the greatest sequence number (numerically).
Choosing by that order, never by arrival alone, is what keeps a late event
from overwriting a newer one, and makes every merge idempotent: merging the
same events again, or in any split, gives the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardline.functions.columns import seq_order, utc_day

EVENT_COLUMNS = ["order_id", "op", "customer", "status", "total", "priority", "updated_at",
                 "arrival_ts", "shard_id", "sequence_number"]


def event_order() -> Column:
    return F.struct("updated_at", "arrival_ts", seq_order("sequence_number").alias("s"))


def latest_events(events: DataFrame, by: list[Column | str]) -> DataFrame:
    """The latest event of each group, as whole rows (one aggregation)."""
    cols = [c for c in EVENT_COLUMNS if c in events.columns]
    latest = events.groupBy(*by).agg(F.max_by(F.struct(*cols), event_order()).alias("e"))
    return latest.select("e.*", *[c for c in latest.columns if c != "e"
                                  and c not in cols])


def merge_order_events(state: DataFrame | None, events: DataFrame) -> DataFrame:
    """Merge events into an order state table keyed by order_id.

    The state keeps delete events as tombstones with their ordering columns,
    so a later merge of an older event cannot resurrect a deleted order.
    Use ``live_orders`` for the current-state view.
    """
    cols = EVENT_COLUMNS
    both = events.select(*cols) if state is None else state.select(*cols).unionByName(events.select(*cols))
    return latest_events(both, ["order_id"]).select(*cols)


def live_orders(state: DataFrame) -> DataFrame:
    """Current orders: the latest event of each order unless it deletes it."""
    return (state.where(F.col("op") != "D")
            .select("order_id", "customer", "status", "total", "priority", "updated_at"))


def order_state_upsert(events: DataFrame) -> DataFrame:
    return live_orders(merge_order_events(None, events))


def order_event_compaction(events: DataFrame) -> DataFrame:
    """The last event per order and UTC day of updated_at, deletes included;
    replaying the result through the merge gives the same state."""
    day = utc_day("updated_at").alias("day")
    latest = latest_events(events.withColumn("day", day), ["order_id", "day"])
    return latest.select("order_id", "day", "op", "status", "total", "updated_at",
                         "shard_id", "sequence_number")


def order_late_updates(events: DataFrame) -> DataFrame:
    """Events that arrived after an event of the same order with a strictly
    greater updated_at (among those that arrived strictly earlier).

    The greatest earlier updated_at is computed in two levels so that one
    order with a huge share of the events does not land in a single task:
    a running maximum within (order, arrival day), and the maximum of all
    earlier days from one summary row per order and day.
    """
    day = utc_day("arrival_ts")
    dated = events.withColumn("_day", day)
    per_day = dated.groupBy("order_id", "_day").agg(F.max("updated_at").alias("_day_max"))
    earlier_days = per_day.select("order_id", "_day", F.max("_day_max").over(
        Window.partitionBy("order_id").orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    within = F.max("updated_at").over(
        Window.partitionBy("order_id", "_day").orderBy(F.unix_micros("arrival_ts"))
        .rangeBetween(Window.unboundedPreceding, -1))
    newer = F.greatest(F.col("_before"), F.col("_within"))
    return (dated.withColumn("_within", within).join(earlier_days, ["order_id", "_day"])
            .withColumn("newer_updated_at", newer)
            .where(F.col("newer_updated_at") > F.col("updated_at"))
            .select("order_id", "shard_id", "sequence_number", "op", "updated_at", "arrival_ts",
                    "newer_updated_at"))


def order_status_daily_counts(events: DataFrame, first_day: str | dt.date,
                              last_day: str | dt.date) -> DataFrame:
    """Live orders per status at the end of each day from first_day to last_day.

    The state of an order at the end of day D is its latest event with
    updated_at before the next midnight, whenever it arrived.  Each order's
    last event per day holds from that day until the day of its next such
    event; those intervals become +1/-1 steps per status, and a running sum
    over days gives the counts.  The work is one aggregation per order and
    day plus a window over the tiny (status, day) table, not a row per order
    and day.
    """
    first = F.lit(first_day).cast("date")
    last = F.lit(last_day).cast("date")
    daily = order_event_compaction(events)
    w = Window.partitionBy("order_id").orderBy("day")
    spans = daily.select(
        "status", "op", F.greatest(F.col("day"), first).alias("from_day"),
        F.least(F.date_sub(F.lead("day").over(w), 1), last).alias("to_day_or_null"),
        "day").withColumn("to_day", F.coalesce("to_day_or_null", last))
    live = spans.where((F.col("op") != "D") & (F.col("from_day") <= F.col("to_day")))
    steps = live.select("status", F.col("from_day").alias("day"), F.lit(1).alias("delta")).unionByName(
        live.select("status", F.date_add("to_day", 1).alias("day"), F.lit(-1).alias("delta")))
    per_day = steps.groupBy("status", "day").agg(F.sum("delta").alias("delta"))
    ws = Window.partitionBy("status").orderBy("day")
    running = F.sum("delta").over(ws.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Each change point holds until the day before the next one.
    changes = per_day.select(
        "status", "day", running.cast("bigint").alias("orders"),
        F.coalesce(F.date_sub(F.lead("day").over(ws), 1), last).alias("until"))
    held = changes.where((F.col("orders") > 0) & (F.col("day") <= last))
    return held.select(F.explode(F.sequence("day", F.least("until", last))).alias("day"),
                       "status", "orders")


def customer_order_totals(live: DataFrame) -> DataFrame:
    return (live.where(F.col("customer").isNotNull()).groupBy("customer").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("status") == "DELIVERED", 1)).alias("delivered"),
        F.sum("total").alias("total_sum")))
