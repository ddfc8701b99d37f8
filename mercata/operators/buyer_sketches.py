"""Distinct buyers of any period, from one small summary per state and month.

A summary is a sketch: it estimates how many different persons it has seen,
and the sketch of several months, merged, counts a person once. Periods are
therefore answered from the stored summaries without reading orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercata.operators.analytics import buyers

# Logarithm of a sketch's cells: a standard error of about 0.8 %, 16 KB at most.
SKETCH_SIZE = 14


def monthly_sketches(fact: DataFrame, staged_customers: DataFrame) -> DataFrame:
    """Rows (customer_state, month, persons): a sketch of the persons who bought; rows without a person are left out."""
    return (buyers(fact, staged_customers).where(F.col("person").isNotNull()).groupBy("customer_state", "month")
            .agg(F.hll_sketch_agg("person", SKETCH_SIZE).alias("persons")))


def buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Rows (customer_state, from_month, to_month, persons_estimate) for every period of months that has buyers.

    ``sketches`` come from :func:`monthly_sketches`; a period may begin and end
    with any month that some state has, both included. Each first month is
    extended month by month, so a period costs one merge.
    """
    # One entry per calendar month.
    months = [F.lit(row[0]) for row in sketches.select("month").distinct().orderBy("month").collect()]
    if not months:
        return sketches.selectExpr("customer_state", "month AS from_month", "month AS to_month", "0D AS persons_estimate")
    stored = sketches.select(F.col("customer_state").alias("state"), F.col("month").alias("of_month"), "persons")
    grid = (sketches.select("customer_state").distinct().withColumn("to_month", F.explode(F.array(*months)))
            .join(stored, F.col("customer_state").eqNullSafe(F.col("state")) & (F.col("to_month") == F.col("of_month")), "left"))
    starts = grid.withColumn("from_month", F.explode(F.filter(F.array(*months), lambda month: month <= F.col("to_month"))))
    so_far = (Window.partitionBy("customer_state", "from_month").orderBy("to_month")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = starts.withColumn("merged", F.hll_union_agg("persons").over(so_far))
    return (merged.select("customer_state", "from_month", "to_month",
                          F.hll_sketch_estimate("merged").cast("double").alias("persons_estimate"))
            .where("persons_estimate > 0"))
