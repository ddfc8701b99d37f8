"""Sequential positions over a total order without an unbounded single task.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned on the sort key and sorted within each
partition; each row's position is its index inside its partition plus the number of rows in
all earlier partitions. The per-partition counts form a
table with one row per partition, a size fixed by the partition count, so it
is broadcast safely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercata.session import pinned

_PART = "__part"
_LOCAL = "__local"


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``name`` column numbering rows in ``order``.

    Rows equal in every sort column get adjacent positions in arbitrary order.    """
    # Without an explicit count AQE may merge neighbouring range partitions,
    # which keeps them in order; the partition ids below are read afterwards.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    tagged = (ranged.sortWithinPartitions(*order)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_LOCAL, F.monotonically_increasing_id()))
    # monotonically_increasing_id packs the partition id in its upper bits and
    # counts rows from 0 within the partition in its lower 33 bits.
    tagged = tagged.withColumn(_LOCAL, F.col(_LOCAL) - F.shiftleft(F.col(_PART).cast("long"), 33))
    # Range bounds come from sampling; two evaluations could draw different
    # bounds. A reliable checkpoint (in the shared checkpoint folder) fixes
    # each row's partition and index once, so sizes and positions agree.
    tagged = pinned(tagged)
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        _PART,
        (F.sum("__n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"))
    out = tagged.join(F.broadcast(offsets), _PART, "left")
    return (out.withColumn(name, F.coalesce(F.col("__offset"), F.lit(0)) + F.col(_LOCAL) + 1)
            .drop(_PART, _LOCAL, "__offset"))


def rank_within(df: DataFrame, group_col: str, order: list[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """0-based rank of each row within ``group_col`` by ``order``.

    Built on :func:`with_position` over (group, order): a row's rank is its
    global position minus the first position of its group. Group starts are
    one row per group, joined back without any window over a whole group.
    """
    positioned = with_position(df, [F.col(group_col).asc_nulls_last(), *order], name="__pos",
                               partitions=partitions)
    starts = positioned.groupBy(group_col).agg(F.min("__pos").alias("__start"))
    return (positioned.join(starts, group_col, "left")
            .withColumn(name, F.col("__pos") - F.col("__start"))
            .drop("__pos", "__start"))
