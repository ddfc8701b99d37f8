"""Exact quantiles (linear interpolation) without gathering values in one task.

``F.percentile`` merges a map of every distinct value into a single task per
group. Here the values are first counted per distinct value (a partial
aggregate) and range-partitioned on (group, value). Each row learns how many
values precede it: a running count inside its partition plus the total of all
earlier partitions (one row per partition, broadcast). The quantile then needs
only the rows that hold ranks floor(h) and ceil(h), with h = q (n - 1), as in
the usual linear interpolation between closest ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercata.session import pinned

_PART = "__part"


def exact_quantiles(df: DataFrame, value: str, probabilities: list[float], by: list[str] | None = None,
                    partitions: int | None = None, weight: str | None = None) -> DataFrame:
    """Quantiles of non-null ``value`` per group ``by``: columns (*by, q, value).

    With ``weight`` a row stands for that many equal values. Groups without
    values have no rows.
    """
    keys = list(by or [])
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*keys, F.col(value).cast("double").alias("v"))
              .agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("c")))
    order = [F.col(k).asc_nulls_last() for k in keys] + [F.col("v").asc()]
    return _pick(_ranked_across_tasks(counts, keys, order, partitions), keys, probabilities)


def _ranked_across_tasks(counts: DataFrame, keys: list[str], order: list, partitions: int | None) -> DataFrame:
    """Rows before each (group, value) and the group size, by range partitions."""
    # Range bounds are sampled; the checkpoint pins each row to one partition so
    # the per-partition totals and the running counts come from the same split.
    ranged = counts.repartitionByRange(partitions, *order) if partitions else counts.repartitionByRange(*order)
    tagged = pinned(ranged.withColumn(_PART, F.spark_partition_id()))
    inside = Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sizes = tagged.groupBy(_PART).agg(F.sum("c").alias("__n"))
    offsets = sizes.select(_PART, F.coalesce(
        F.sum("__n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("__offset"))
    ranked = (tagged.withColumn("before", F.coalesce(F.sum("c").over(inside), F.lit(0)))
              .join(F.broadcast(offsets), _PART)
              .withColumn("before", F.col("before") + F.col("__offset")))
    if keys:
        groups = ranked.groupBy(*keys).agg(F.sum("c").alias("n"), F.min("before").alias("start"))
        ranked = ranked.join(groups, keys)
    else:
        total = tagged.agg(F.sum("c")).scalar()
        ranked = ranked.withColumn("n", total).withColumn("start", F.lit(0).cast("long"))
    return ranked.withColumn("lo_rank", F.col("before") - F.col("start"))


def _pick(ranked: DataFrame, keys: list[str], probabilities: list[float]) -> DataFrame:
    """Interpolate between the values holding ranks floor(h) and ceil(h)."""
    ranked = ranked.withColumn("hi_rank", F.col("lo_rank") + F.col("c"))
    qs = F.explode(F.array(*[F.lit(float(p)) for p in probabilities])).alias("q")
    with_q = ranked.select(*keys, "v", "n", "lo_rank", "hi_rank", qs) \
                   .withColumn("h", F.col("q") * (F.col("n") - 1)) \
                   .withColumn("k0", F.floor("h")).withColumn("k1", F.ceil("h"))

    def holds(k: str):
        return (F.col("lo_rank") <= F.col(k)) & (F.col(k) < F.col("hi_rank"))

    picked = (with_q.where(holds("k0") | holds("k1"))
              .groupBy(*keys, "q")
              .agg(F.max(F.when(holds("k0"), F.col("v"))).alias("v0"),
                   F.max(F.when(holds("k1"), F.col("v"))).alias("v1"),
                   F.first("h").alias("h")))
    frac = F.col("h") - F.floor("h")
    return picked.select(*keys, "q", (F.col("v0") + frac * (F.col("v1") - F.col("v0"))).alias("value"))
