"""Gapless numbers within groups, and counts of values, whatever the size of a group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 50_000
# Values are counted in so many hash buckets first; a bucket with more than one row in HOT_SHARE is hot.
COUNT_BUCKETS = 1 << 16
HOT_SHARE = 500


def numbered_within(df: DataFrame, group: str, spread: Column, order: list[Column], name: str, rows: int) -> DataFrame:
    """Add ``name``: numbers from 0 without gaps within each value of ``group``.

    A group may hold a third of all rows, so it is dealt into buckets by
    ``spread``, an evenly spread hash of the row. Each bucket is numbered by
    itself and starts after the rows of the earlier buckets of its group.
    ``rows`` is the rough size of ``df`` and sets the number of buckets.
    """
    dealt = df.withColumn("_bucket", F.pmod(spread, F.lit(rows // ROWS_PER_BUCKET + 1)).cast("int"))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
              .select(group, "_bucket", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start")))
    inside = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)) - 1
    return (dealt.withColumn("_inside", inside).join(starts, [group, "_bucket"])
            .withColumn(name, (F.col("_start") + F.col("_inside")).cast("long"))
            .drop("_bucket", "_inside", "_start"))


def with_value_counts(rows: DataFrame, value: str, name: str) -> DataFrame:
    """The rows whose ``value`` occurs more than once, with its number of rows as ``name``.

    Most values are shuffled once, for counting and joining alike. Those in
    hot buckets are counted with partial sums and joined by themselves, so
    that Spark can split a value that fills many tasks.
    """
    bucket = F.pmod(F.xxhash64(value), F.lit(COUNT_BUCKETS))
    sizes = rows.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    # Fewer than HOT_SHARE buckets can hold more than that share each.
    hot = [row["bucket"] for row in sizes.withColumn("total", total)
           .where(F.col("rows") * HOT_SHARE > F.col("total")).select("bucket").collect()]

    def counted(part: DataFrame) -> DataFrame:
        counts = part.groupBy(value).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)
        return part.join(counts, value)

    if not hot:
        return counted(rows.repartition(value))
    return counted(rows.where(~bucket.isin(hot)).repartition(value)).unionByName(counted(rows.where(bucket.isin(hot))))
