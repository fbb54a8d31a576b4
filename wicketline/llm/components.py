"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketline.llm.tables import written


def _smallest_neighbour(links: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours of each node at the smallest node among them and itself.

    With ``larger`` those neighbours that are larger than the node, else the node
    and its smaller neighbours.  Both keep the components as they are, and no step
    makes more links than it gets.
    """
    if larger:
        links = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = written(
        links.groupBy("node").agg(F.min("other").alias("least")).select(
            F.col("node").alias("centre"), F.least("node", "least").alias("least")
        ),
        "least-neighbours",
    )
    joined = links.join(least, links["node"] == least["centre"])
    if larger:
        moved = joined.filter("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    else:
        moved = joined.select("other", "least").union(joined.select("node", "least")).toDF("node", "other")
    return moved.filter("node > other").distinct()


def components(links: DataFrame) -> DataFrame:
    """node, component: the smallest node that each linked node can reach.

    ``links`` has two columns of numbers; direction and repeats do not matter.
    Links are moved in turn to the smallest of each node's larger and smaller
    neighbours, until every node hangs on the smallest of its component.  The
    number of rounds grows with the logarithm of the longest chain.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
    links, before = written(links.filter("node > other").distinct(), "links"), None
    while True:
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, other))")).first()
        if now == before or not now[0]:
            return links.select("node", F.col("other").alias("component"))
        before = now
        larger = written(_smallest_neighbour(links, True), "links")
        links = written(_smallest_neighbour(larger, False), "links")
