"""Connected components of a graph that no machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.staging import cut


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component_id`` for every end of a link: the smallest id that links reach.

    ``links`` has the columns ``a`` and ``b``.  Rounds of two steps reconnect each node to
    the smallest of its neighbours until every component is a star.  Neighbours are never
    gathered: the smallest one is an aggregate, so a node may have any number of links.
    """
    edges = cut(links.select(F.greatest("a", "b").alias("b"), F.least("a", "b").alias("a")).filter("a < b").distinct())
    before = None
    while True:
        # Larger neighbours of a node move to the smallest neighbour.
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("m").alias("a"), "b").distinct()
        # Then a node's smaller neighbours, and the node itself, move to the smallest of them.
        least = large.groupBy("b").agg(F.min("a").alias("m"))
        moved = large.join(least, "b").select(F.col("m").alias("a"), F.explode(F.array("a", "b")).alias("b"))
        edges = cut(moved.filter("a < b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("a").alias("id")).distinct().select("id", F.col("id").alias("component_id"))
    return edges.select(F.col("b").alias("id"), F.col("a").alias("component_id")).unionByName(roots)
