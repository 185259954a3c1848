"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.llm.scratch import stored


def components(links: DataFrame) -> DataFrame:
    """``id, component_id`` for every id in ``links`` (``a, b``): the smallest id that it reaches.

    Alternately hangs the larger, then the smaller neighbours of every id on its smallest
    neighbour. Long chains halve in each round, and no id's neighbours are gathered in one place.
    """
    edges = links.where("a <> b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct()
    before = None
    while True:
        edges = stored(edges, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.selectExpr("a id", "b component_id").unionByName(edges.selectExpr("b id", "b component_id").distinct())
        before = state
        both = edges.unionByName(edges.selectExpr("b a", "a b"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").selectExpr("b a", "least b").where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        edges = larger.join(least, "a").selectExpr("b a", "least b").unionByName(least.selectExpr("a", "least b")).where("a <> b").distinct()
