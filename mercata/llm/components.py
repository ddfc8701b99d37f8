"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.llm.storage import stored


def _followed(labels: DataFrame, joined: DataFrame) -> DataFrame:
    """The labels after each component has joined another one."""
    following = joined.select(F.col("node").alias("component"), F.col("component").alias("next"))
    return (labels.join(following, "component", "left")
            .select("node", F.coalesce("next", "component").alias("component")))


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for all nodes of ``links`` (columns a and b).

    In each round every node joins its first neighbour in an order drawn from
    hashes, or the one that this neighbour joins, the links are redrawn between the merged nodes, and links inside
    one are dropped. The drawn order keeps chains of ids in ascending order from
    moving up one by one, so few rounds remain at any size. Only the rows of
    links and labels move; a node with very many links is reduced before its
    shuffle. A component is named by its smallest node.
    """
    def drawn(node: str) -> Column:
        return F.struct(F.xxhash64(node).alias("place"), F.col(node).alias("node"))

    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    labels = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = stored(both.groupBy("a").agg(F.min(drawn("b")).alias("first"))
                         .select(F.col("a").alias("node"), F.least(drawn("a"), "first")["node"].alias("component")), "labels")
        joined = stored(_followed(nearest, nearest), "labels")
        if labels is None:
            labels = joined
        else:
            labels = stored(_followed(labels, joined), "labels")
        a = joined.select(F.col("node").alias("a"), F.col("component").alias("new_a"))
        b = joined.select(F.col("node").alias("b"), F.col("component").alias("new_b"))
        links = stored(links.join(a, "a").join(b, "b").where("new_a <> new_b")
                       .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(),
                       "links")
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    names = labels.groupBy("component").agg(F.min("node").alias("name"))
    return labels.join(names, "component").select("node", F.col("name").alias("component"))
