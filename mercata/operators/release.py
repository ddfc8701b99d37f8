"""Release orders to outsiders so that no person can be singled out by month and place."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.functions import month_start

PLACE = ["month", "customer_state", "customer_city"]
RELEASED = ["order_status", "item_count", "paid_total", "payment_type", "on_time"]


def anonymous_orders(fact: DataFrame, staged_customers: DataFrame, persons: int = 10) -> DataFrame:
    """Orders with month, state and city as far as at least ``persons`` persons share them.

    Rows are released in rounds by month, state and city, by month and state,
    by month, and all together. A round releases the groups that hold enough
    distinct persons among the rows still held back, and blanks what it does
    not group by; rows left after the last round are withheld. Orders without
    a purchase time or a known customer are left out. Every round decides on
    whole places, so only (place, person) pairs take part in it.
    """
    people = staged_customers.select("customer_id", F.col("customer_unique_id").alias("person"))
    rows = (fact.where(F.col("purchased_at").isNotNull()).join(people, "customer_id")
            .select(month_start("purchased_at").alias("month"), *PLACE[1:], *RELEASED, "person"))
    # Structs compare null fields as equal.
    place = F.struct(*PLACE)
    held = rows.select(place.alias("place"), "person").distinct().checkpoint()
    levels = []
    for known in range(len(PLACE), -1, -1):
        group = F.struct(F.lit(known).alias("known"), *[F.col("place")[c].alias(c) for c in PLACE[:known]])
        grouped = held.withColumn("group", group)
        sizes = grouped.groupBy("group").agg(F.count_distinct("person").alias("persons"))
        judged = grouped.join(sizes, "group").select("place", "person", "persons").checkpoint()
        levels.append(judged.where(F.col("persons") >= persons).select("place", F.lit(known).alias("known")).distinct())
        held = judged.where(F.col("persons") < persons).select("place", "person")
    released = rows.withColumn("place", place).join(reduce(DataFrame.unionByName, levels), "place")
    return released.select(*[F.when(F.col("known") > i, F.col(f"place.{c}")).alias(c) for i, c in enumerate(PLACE)], *RELEASED)
