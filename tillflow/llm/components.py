"""Connected components of a large graph, without holding any of them whole.

Alternates two steps until the links stop changing: every node's larger
neighbours are linked to its smallest neighbour, then its smaller ones.
Each round writes its links to the shared work area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.tables import materialize


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them and the node.

    ``links`` has ``a > b``.  With ``both_ways`` a node's neighbours are all
    nodes linked to it and only the larger ones move; otherwise they are the
    smaller ones, and the node moves as well.
    """
    near = links.select(F.col("a").alias("node"), F.col("b").alias("near"))
    if both_ways:
        near = near.union(links.select("b", "a"))
    least = near.groupBy("node").agg(F.min("near").alias("least"))
    if both_ways:
        least = least.withColumn("least", F.least("node", "least"))
        moved = near.where("near > node").join(least, "node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    else:
        moved = near.join(least, "node").select(F.col("near").alias("a"), F.col("least").alias("b"))
        moved = moved.union(least.select("node", "least"))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``.

    The component is its smallest node.  Links to oneself and repeated links
    do no harm; nodes without any other link are not returned.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    state = None
    while True:
        links = materialize(links, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        links = _to_smallest(_to_smallest(links, both_ways=True), both_ways=False)
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
