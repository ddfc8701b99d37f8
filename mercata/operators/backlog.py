"""How many orders wait for approval, dispatch and delivery at the end of each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercata.functions import coerce_to_timestamp

STATES = ["awaiting_approval", "awaiting_dispatch", "in_transit"]


def order_backlog(raw_orders: DataFrame) -> DataFrame:
    """One row per day from the first to the last purchase: orders in each state at its end.

    An order's rows are taken together: earliest purchase, latest other times.
    Orders without a purchase time, canceled or unavailable ones and those
    delivered at an unknown time are left out. Each order gives the days on
    which it enters and leaves a state; the running sums of these are the
    counts, so the work does not grow with the time that orders wait.
    """
    def day(name: str) -> Column:
        return coerce_to_timestamp(raw_orders, name).cast("date")

    orders = raw_orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min(day("order_purchase_timestamp")).alias("bought"),
        F.max(day("order_approved_at")).alias("approved"),
        F.max(day("order_delivered_carrier_date")).alias("sent"),
        F.max(day("order_delivered_customer_date")).alias("delivered"),
        F.count_if(F.col("order_status").isin("canceled", "unavailable")).alias("void"),
        F.count_if(F.col("order_status") == "delivered").alias("done"))
    kept = orders.where("bought IS NOT NULL AND void = 0 AND (done = 0 OR delivered IS NOT NULL)")

    # ``least`` and ``greatest`` pass over nulls: a step that never came does not end a state.
    stays = [(F.col("bought"), F.least("approved", "sent", "delivered")),
             (F.when(F.col("approved").isNotNull(), F.greatest("bought", "approved")), F.least("sent", "delivered")),
             (F.when(F.col("sent").isNotNull(), F.greatest("bought", "sent")), F.col("delivered"))]

    def change(when: Column, state: int | None, by: int) -> Column:
        return F.struct(when.alias("day"), *[F.lit(by if i == state else 0).alias(name) for i, name in enumerate(STATES)],
                        F.lit(int(state is None)).alias("purchases"))

    changes = [change(F.col("bought"), None, 0)]
    for state, (start, end) in enumerate(stays):
        stayed = end.isNull() | (start < end)
        changes += [change(F.when(stayed, start), state, 1), change(F.when(stayed & start.isNotNull(), end), state, -1)]
    daily = (kept.select(F.explode(F.array(*changes)).alias("c")).select("c.*").where("day IS NOT NULL")
             .groupBy("day").agg(*[F.sum(name).alias(name) for name in [*STATES, "purchases"]]))

    # From here on there is one row per calendar day at most.
    in_order = Window.partitionBy().orderBy("day")
    last = F.max(F.when(F.col("purchases") > 0, F.col("day"))).over(Window.partitionBy())
    running = daily.select("day", F.lead("day").over(in_order).alias("next"), last.alias("last"),
                           *[F.sum(name).over(in_order).alias(name) for name in STATES]).where("day <= last")
    days = F.sequence("day", F.least(F.date_sub("next", 1), F.col("last")))
    return running.select(F.explode(days).alias("day"), *STATES)
