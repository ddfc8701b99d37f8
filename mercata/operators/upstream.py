"""The newest write upstream of each dataset, without listing all connected pairs.

Every dataset keeps the two newest writes known upstream of it: two, because
one of them may be its own in a cycle. A round hands them on along all edges.
Where a source has a single source of its own, its edges then start there
instead, which halves chains each round; edges from a source that can learn
nothing more are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercata.session import pinned


def _newest_two(writes: DataFrame) -> DataFrame:
    """Of rows (dataset, writer, at), the two newest writers of each dataset; ties go to the smaller name."""
    order = Window.partitionBy("dataset").orderBy(F.col("at").desc(), "writer")
    return writes.distinct().withColumn("rank", F.row_number().over(order)).where("rank <= 2").drop("rank")


def _handed_on(edges: DataFrame, writes: DataFrame) -> DataFrame:
    """What each target learns from its sources."""
    return (edges.join(writes.withColumnRenamed("dataset", "source"), "source")
            .select(F.col("target").alias("dataset"), "writer", "at"))


def _shortened(edges: DataFrame) -> DataFrame:
    """The edges that can still carry something, begun one step earlier where there is only one way back."""
    above = edges.groupBy("target").agg(F.count(F.lit(1)).alias("sources"), F.min("source").alias("above"))
    start = F.when(F.col("sources") == 1, F.col("above")).otherwise(F.col("source"))
    return (edges.join(above.withColumnRenamed("target", "source"), "source")
            .select(start.alias("source"), "target").where("source <> target").distinct())


def newest_upstream(links: DataFrame, written: DataFrame) -> DataFrame:
    """Rows (dataset, newest_upstream, newest_upstream_at) for datasets with a known write upstream.

    ``links`` has the edges (source, target), with or without cycles, and
    ``written`` the times (dataset, last_written_at), null where unknown. A
    dataset's own write does not count.
    """
    links = pinned(links.select("source", "target").where("source <> target").distinct())
    own = pinned(written.where("last_written_at IS NOT NULL")
                 .select("dataset", F.col("dataset").alias("writer"), F.col("last_written_at").alias("at")))
    edges, known = links, own.limit(0)
    while True:
        grown = pinned(_newest_two(known.unionByName(_handed_on(edges, own.unionByName(known)))))
        settled = grown.subtract(known).isEmpty()
        if settled and edges is links:
            break
        # In a cycle edges never run out, so a round along the given edges tells whether anything is missing.
        known, edges = grown, links if settled else pinned(_shortened(edges))
        if edges.isEmpty():
            break
    newest = F.min_by(F.struct("writer", "at"), F.struct(-F.unix_micros("at"), "writer"))
    return (known.where("writer <> dataset").groupBy("dataset").agg(newest.alias("up"))
            .select("dataset", F.col("up.writer").alias("newest_upstream"), F.col("up.at").alias("newest_upstream_at")))
