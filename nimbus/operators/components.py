"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.session import write_and_read


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    Returns ``node`` and ``component``. Each round every component takes over the
    smallest component it touches, twice over, and only links between different
    components remain, so that even a chain of n nodes takes about log n rounds.
    No component is ever gathered in one place: rounds are joins and grouped
    minimums over stored tables, and run until no link remains.
    """
    links = write_and_read(links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b").distinct(), "links")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    classes = nodes.withColumn("component", F.col("node"))
    while not links.isEmpty():
        ends = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l"))
        to = write_and_read(ends.groupBy(F.col("l.a").alias("old")).agg(F.least(F.col("old"), F.min("l.b")).alias("new")), "hooks")
        again = to.select(F.col("old").alias("new"), F.col("new").alias("newest"))
        to = write_and_read(to.join(again, "new").select("old", F.col("newest").alias("new")), "hooks")
        classes = write_and_read(
            classes.join(to, classes.component == to.old, "left").select("node", F.coalesce("new", "component").alias("component")),
            "components",
        )
        renamed = links.join(to, links.a == to.old).select(F.col("new").alias("a"), "b")
        renamed = renamed.join(to, renamed.b == to.old).select("a", F.col("new").alias("b"))
        links = write_and_read(renamed.where("a <> b").distinct(), "links")
    return classes


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every ``left`` node with the smallest ``left`` node of its component.

    ``edges`` holds (left, right) pairs; both sides must be non-NULL. Returns
    ``left, component``. Comparison is Spark's binary string order.
    """
    edges = write_and_read(edges.select(left, right).distinct(), "edges")
    hubs = edges.groupBy(right).agg(F.min(left).alias("hub"))
    found = connected_components(edges.join(hubs, right), left, "hub")
    nodes = edges.select(F.col(left).alias("node")).distinct().join(found, "node", "left")
    return nodes.select(F.col("node").alias(left), F.coalesce("component", "node").alias("component"))
